"""Stored line tables and logs: reused while the sheets stay, rebuilt when they change."""

import os
import shutil

import pytest

from tests.compare import assert_matches_sql, data_dir
from tillroll.operators import cohorts
from tillroll.plans import customer_jobs
from tillroll.sources import tables


@pytest.fixture()
def sheets(tmp_path):
    for name in ("invoice_log_y1", "invoice_log_y2", "model_metrics"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_cohorts_match_sql(spark):
    d = data_dir("sf0.001")
    assert_matches_sql(customer_jobs.cohort_retention(spark, d), cohorts.COHORT_RETENTION_SQL, d, ordered=True)


def test_stored_rows_are_copied_without_dealing_them_anew(spark, tmp_path):
    """A copy has the rows of each folder in the order in which they were stored."""
    rows = spark.range(1000).selectExpr("(id * 7919) % 1000 AS n", "id % 3 AS part").coalesce(1)
    rows.write.partitionBy("part").parquet(f"{tmp_path}/first")
    stored = spark.read.parquet(f"{tmp_path}/first")
    copy, _ = tables.write_version(stored, str(tmp_path), "copy", ["part"], as_stored=True)
    assert copy.count() == 1000
    for part in range(3):
        assert copy.where(f"part = {part}").collect() == stored.where(f"part = {part}").collect()
    assert spark.conf.get(tables.WRITERS_CONF) == "0"

"""A line table kept by month: one folder per month, named by a manifest.

An update writes new folders only for months whose rows differ, and then a new
manifest.  Readers follow the newest recorded manifest, so they see the table
before the update or after it, and unchanged months keep their files.  Whether a
month differs is told by a digest of its rows that does not depend on their
order: the sum of two hashes of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.schema import LINES_COLUMNS, LINES_SCHEMA
from tillroll.sources.tables import new_version_path, write_as_stored
from tillroll.sources.versions import find_version, record_version

MANIFEST_SCHEMA = "year_month string, folder string, rows bigint, digest string"


def month_digests(lines: DataFrame) -> DataFrame:
    """Row count and order-free digest of each month: equal for equal rows, repeats included."""
    # Nulls leave a hash as it is, so their places are hashed as well.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in LINES_COLUMNS))
    sums = [F.sum(F.xxhash64(F.lit(seed), *LINES_COLUMNS, nulls).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return lines.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"), F.concat_ws("/", *sums).alias("digest"))


def read_manifest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The months of table ``name`` as they are now; None before its first update."""
    path = find_version(spark, root, f"{name}_by_month")
    return spark.read.schema(MANIFEST_SCHEMA).json(path) if path else None


def read_months(spark: SparkSession, root: str, name: str, months: list[str] | None = None) -> DataFrame:
    """The rows of table ``name``, or of some of its months, from their folders only."""
    manifest = read_manifest(spark, root, name)
    if manifest is None:
        raise FileNotFoundError(f"table {name!r} has no months under {root}")
    if months is not None:
        manifest = manifest.where(F.col("year_month").isin(months))
    folders = [row["folder"] for row in manifest.orderBy("year_month").collect()]
    if not folders:
        return spark.createDataFrame([], LINES_SCHEMA)
    stored = spark.read.schema(LINES_SCHEMA).parquet(*folders)
    return stored.withColumn("year_month", year_month("invoice_date")).select(*LINES_COLUMNS)


def update_months(lines: DataFrame, root: str, name: str) -> DataFrame:
    """Make table ``name`` equal to ``lines``, writing only the months that differ.

    Returns one row per month of ``lines``: year_month, rows_before, rows_after
    and changed.  ``lines`` is read twice, so start it from rows stored by month.
    """
    spark = lines.sparkSession
    current = read_manifest(spark, root, name)
    before = {row["year_month"]: row for row in current.collect()} if current else {}
    after = {row["year_month"]: row for row in month_digests(lines).collect()}
    changed = [m for m, row in after.items() if m not in before or row["digest"] != before[m]["digest"]]
    path = new_version_path(root, f"{name}_by_month")
    if changed:
        write_as_stored(lines.where(F.col("year_month").isin(changed)), f"{path}/rows", "year_month")
    if changed or before.keys() != after.keys():
        manifest = [
            (m, f"{path}/rows/year_month={m}" if m in changed else before[m]["folder"], row["rows"], row["digest"])
            for m, row in sorted(after.items())
        ]
        spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.json(f"{path}/manifest")
        record_version(spark, root, f"{name}_by_month", "", f"{path}/manifest")
    report = [(m, before[m]["rows"] if m in before else 0, row["rows"], m in changed) for m, row in sorted(after.items())]
    return spark.createDataFrame(report, "year_month string, rows_before bigint, rows_after bigint, changed boolean")

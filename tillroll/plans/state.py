"""Results shared by jobs: model runs and the current metrics log.

A model run (a clustering, a churn fit) feeds several published tables; the
jobs of one application reuse the run as long as the source files stay as they
are.  The metrics log is the stored one with the changes that model runs have
recorded since, also those of other applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.plans.lines import lines_state, metrics_log
from tillroll.schema import METRICS_COLUMNS
from tillroll.session import output_dir
from tillroll.sources.tables import new_version_path, publish_table, read_optional, write_version
from tillroll.sources.versions import find_version, record_version, source_state

METRICS_TABLE = "model_metrics"

_results: dict = {}


def shared(spark: SparkSession, source_dir: str, name: str, build):
    """The result ``name``, built once per application and state of the sheet files."""
    key = (spark.sparkContext.applicationId, output_dir(spark), name)
    state = lines_state(spark, source_dir)
    if key not in _results or _results[key][0] != state:
        _results[key] = state, build()
    return _results[key][1]


def stored_result(spark: SparkSession, source_dir: str, name: str, build, partition_by=None) -> DataFrame:
    """The published table ``name`` that matches the sheet files as they are now, built if there is none."""
    state, root = lines_state(spark, source_dir), output_dir(spark)
    path = find_version(spark, root, name, state)
    if path is None:
        table = build()
        _, path = write_version(table, root, name, partition_by)
        record_version(spark, root, name, state, path)
    return spark.read.parquet(path)


def _stored_log_state(spark: SparkSession, source_dir: str) -> str:
    return source_state(spark, [f"{source_dir.rstrip('/')}/{METRICS_TABLE}.parquet"])


def _changes_folder(spark: SparkSession, source_dir: str) -> str:
    return f"{output_dir(spark)}/{METRICS_TABLE}_changes/{_stored_log_state(spark, source_dir)}"


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes below ``folder``, in whole; none if nothing was merged yet."""
    return read_optional(spark, f"{folder}/*/*", metrics.CHANGES_SCHEMA)


def add_change(scores: DataFrame, folder: str, prefix: str | None = None) -> None:
    """Record the scores of one model run in a folder of their own.

    Writers never touch each other's folders or the log itself, so runs that
    merge at the same time all survive.
    """
    if prefix is not None:
        scores = scores.where(F.col("model").startswith(prefix))
    path = new_version_path(folder, "change")
    rows = scores.select(*METRICS_COLUMNS, F.lit(prefix).cast("string").alias("prefix"), F.lit(path.rsplit("/", 1)[1]).alias("change"))
    rows.coalesce(1).write.parquet(path)


def current_metrics_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored log with all changes that were merged into it."""
    return metrics.apply_changes(metrics_log(spark, source_dir), read_changes(spark, _changes_folder(spark, source_dir)))


def merge_metrics(spark: SparkSession, source_dir: str, scores: DataFrame, prefix: str | None = None) -> DataFrame:
    """Merge the scores of one model run into the log and publish the log as a new version.

    They replace the rows of the same models, or of the whole family ``prefix``.
    """
    add_change(scores, _changes_folder(spark, source_dir), prefix)
    return publish_table(current_metrics_log(spark, source_dir), output_dir(spark), METRICS_TABLE)

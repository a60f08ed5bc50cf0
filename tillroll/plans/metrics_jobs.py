"""Jobs over the model score log: merges, lookups, winners and the scoreboard."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics
from tillroll.plans.lines import metrics_log
from tillroll.plans.state import add_change, read_changes
from tillroll.session import output_dir
from tillroll.sources.tables import new_version_path, publish_table

# Families whose steps replace all earlier scores of the family.
FAMILY_PREFIXES = ("sales_forecast", "demand_", "recommendation")


def metrics_upsert_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the batch into the log by exact model name; written as a new version."""
    merged = metrics.upsert_exact(metrics_log(spark, source_dir), metrics_log(spark, source_dir, "metrics_batch"))
    return publish_table(merged, output_dir(spark), "model_metrics_exact_merge")


def metrics_upsert_prefix(spark: SparkSession, source_dir: str, prefix: str = "sales_forecast") -> DataFrame:
    """Merge one family of the batch into the log by name prefix; written as a new version."""
    merged = metrics.upsert_prefix(
        metrics_log(spark, source_dir), metrics_log(spark, source_dir, "metrics_batch"), prefix)
    return publish_table(merged, output_dir(spark), "model_metrics_family_merge")


def metric_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One value per (model, metric) of the log."""
    return metrics.metric_lookup(metrics_log(spark, source_dir))


def model_winner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competing model of each forecast family."""
    return metrics.model_winner(metrics_log(spark, source_dir))


def model_scores_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoreboard of all models as one record."""
    return metrics.model_scores(metrics_log(spark, source_dir))


def metrics_merge_run(spark: SparkSession, source_dir: str, prefixes=FAMILY_PREFIXES) -> DataFrame:
    """Merge a whole rerun's scores into the log, all model steps at the same time.

    Each family with scores is one step, all other models together are one more.
    The merged log is written as a new version.
    """
    log, batch = metrics_log(spark, source_dir), metrics_log(spark, source_dir, "metrics_batch")
    folder = new_version_path(output_dir(spark), "metrics_rerun")
    in_family = F.lit(False)
    for prefix in prefixes:
        in_family = in_family | F.col("model").startswith(prefix)
    steps = [(batch, prefix) for prefix in prefixes] + [(batch.where(~in_family), None)]
    with ThreadPool(len(steps)) as pool:
        pool.map(inheritable_thread_target(spark)(lambda step: add_change(step[0], folder, step[1])), steps)
    merged = metrics.apply_changes(log, read_changes(spark, folder))
    return publish_table(merged, output_dir(spark), "model_metrics_rerun")

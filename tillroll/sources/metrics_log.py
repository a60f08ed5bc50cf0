"""Reader for the model score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import METRICS_SCHEMA
from tillroll.sources.checks import conform


def read_metrics_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a score log (model, metric, value), failing unless value is numeric."""
    return conform(spark.read.parquet(path), METRICS_SCHEMA, path)

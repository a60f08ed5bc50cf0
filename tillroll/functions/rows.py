"""Turning one-row aggregates into long (model, metric, value) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_rows(stats: DataFrame, model: str | Column, metrics: dict[str, Column], digits: int | None = None) -> DataFrame:
    """One (model, metric, value) row per entry of ``metrics`` for each row of ``stats``."""
    model_col = F.lit(model) if isinstance(model, str) else model
    entries = []
    for name, value in metrics.items():
        v = value.cast("double")
        if digits is not None:
            v = F.round(v, digits)
        entries.append(
            F.struct(model_col.alias("model"), F.lit(name).alias("metric"), v.alias("value"))
        )
    return stats.select(F.inline(F.array(*entries)))

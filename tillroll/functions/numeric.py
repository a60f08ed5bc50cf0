"""Numeric expressions: null-safe ratios, NaN scrubbing, guarded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when ``den`` is zero or null."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 × num / den as double, null when ``den`` is zero."""
    return F.lit(100.0) * ratio(num, den)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that documents can be written as strict JSON."""
    c = as_col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))

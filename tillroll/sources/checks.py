"""Schema checks applied before any work is planned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """An input lacks a required column or carries it with another type."""


def require_columns(df: DataFrame, columns, source: str) -> DataFrame:
    """Fail when any of ``columns`` is missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{source} is missing columns {missing}")
    return df


def conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one.

    A missing column is an error rather than a null column, and no value is
    cast: a column stored with another type means the input is not what the
    job was written for.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])

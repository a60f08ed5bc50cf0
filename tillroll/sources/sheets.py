"""Reader for the yearly invoice-line sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import RAW_SCHEMA, SHEET_TABLES
from tillroll.sources.checks import conform


def sheet_paths(source_dir: str, names=SHEET_TABLES, suffix: str = ".parquet") -> list[str]:
    """Paths of the sheets under ``source_dir``, in sheet order."""
    root = source_dir.rstrip("/")
    return [f"{root}/{name}{suffix}" for name in names]


def read_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one sheet with the declared eight-column schema.

    Parquet carries its own schema in the file footers; it is checked against the
    declared one before any data is read, so a missing path, a missing column or
    a column of another type fails here.  CSV has no stored types and is parsed
    with the declared schema (header row required).
    """
    if fmt == "parquet":
        return conform(spark.read.parquet(path), RAW_SCHEMA, path)
    if fmt == "csv":
        return (
            spark.read.schema(RAW_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
    raise ValueError(f"unsupported sheet format {fmt!r}")


def read_sheets(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Stack the sheets by column name; every row of every sheet is kept."""
    sheets = [read_sheet(spark, p, fmt) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), sheets)

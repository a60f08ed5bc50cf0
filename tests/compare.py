"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("invoice_log_y1", "invoice_log_y2", "model_metrics", "metrics_batch")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        # dates arrive as midnight timestamps from DuckDB and as dates from Spark
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else f"{v:+.6e}") for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual, expected, columns=None, ordered=False, rel=1e-9, abs_tol=1e-6):
    """Rows of two pandas frames match, as multisets unless ``ordered``."""
    if columns is not None:
        assert list(actual.columns) == list(columns), (list(actual.columns), columns)
    a = rows_of(actual)
    e = rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_)
        for j, (va, ve) in enumerate(zip(ra, re_)):
            assert _close(va, ve, rel, abs_tol), f"row {i} column {j}: {va!r} != {ve!r}\n{ra}\n{re_}"


def assert_matches_sql(spark_df, sql: str, folder: str, ordered=False, rel=1e-9, abs_tol=1e-6):
    """The Spark result equals the DuckDB statement over the tables in ``folder``."""
    expected = duck(folder).execute(sql).df()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (
        list(actual.columns), list(expected.columns))
    assert_frames_match(actual, expected, ordered=ordered, rel=rel, abs_tol=abs_tol)

"""Exact order statistics of a numeric column without sorting all of it.

A mergeable quantile sketch (``percentile_approx``) brackets each wanted rank
between two values; one counting pass gives the exact ranks of both, ties
included.  Only if the wanted rank lies strictly between them are the rows
there, about 4n/accuracy of them, ordered to pick the exact value.  Nothing the size of the column passes through
one task or the driver.  Should a bracket miss its rank, it is widened until it
holds it, ending at the whole column, so the result is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _accuracy(n: int) -> int:
    return int(min(max(n // 1000, 10_000), 1_000_000))


def kth_smallest(df: DataFrame, col: str, ks) -> list:
    """Exact k-th smallest values (1-based ranks ``ks``) of non-null ``col``.

    Equal values share ranks; a rank beyond the row count gives None.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    ks = [int(k) for k in ks]
    if n == 0:
        return [None for _ in ks]
    accuracy = _accuracy(n)
    results = {}
    pending = sorted({k for k in ks if 1 <= k <= n})
    slack = 2.0 / accuracy
    while pending:
        lows = [max(0.0, (k - 1) / n - slack) for k in pending]
        highs = [min(1.0, k / n + slack) for k in pending]
        if slack >= 1.0:
            brackets = [(None, None)] * len(pending)
        else:
            approx = values.agg(
                F.percentile_approx("v", lows + highs, accuracy).alias("q")
            ).first()["q"]
            brackets = list(zip(approx[: len(pending)], approx[len(pending):]))
        below = []
        inside = []
        for i, (lo, hi) in enumerate(brackets):
            lo_c = F.col("v") < F.lit(lo) if lo is not None else F.lit(False)
            in_c = F.lit(True)
            if lo is not None:
                in_c = in_c & (F.col("v") >= F.lit(lo))
            if hi is not None:
                in_c = in_c & (F.col("v") <= F.lit(hi))
            below.append(F.count_if(lo_c).alias(f"b{i}"))
            if lo is not None:
                below += [F.count_if(F.col("v") == F.lit(end)).alias(f"{name}{i}") for name, end in (("lo", lo), ("hi", hi))]
            inside.append(F.count_if(in_c).alias(f"i{i}"))
        counts = values.agg(*below, *inside).first()
        retry = []
        for i, k in enumerate(pending):
            lo, hi = brackets[i]
            b, m = counts[f"b{i}"], counts[f"i{i}"]
            if lo is not None and b < k <= b + counts[f"lo{i}"]:
                results[k] = lo
            elif lo is not None and b + m - counts[f"hi{i}"] < k <= b + m:
                results[k] = hi
            elif b < k <= b + m:
                window = values
                if lo is not None:
                    window = values.where((F.col("v") > F.lit(lo)) & (F.col("v") < F.lit(hi)))
                    b += counts[f"lo{i}"]
                row = window.orderBy("v").offset(k - b - 1).limit(1).first()
                results[k] = row["v"]
            else:
                retry.append(k)
        pending = retry
        slack *= 8
    return [results.get(k) for k in ks]


def exact_quantiles(df: DataFrame, col: str, probs) -> list:
    """Quantiles with linear interpolation at position p·(n−1) of the sorted values."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({math.floor(x) + 1 for x in positions} | {math.ceil(x) + 1 for x in positions})
    values = dict(zip(ranks, kth_smallest(df, col, ranks)))
    out = []
    for x in positions:
        lo, hi = values[math.floor(x) + 1], values[math.ceil(x) + 1]
        out.append(float(lo) + (x - math.floor(x)) * (float(hi) - float(lo)))
    return out


def median(df: DataFrame, col: str):
    """Exact median (mean of the two middle values for an even count)."""
    return exact_quantiles(df, col, [0.5])[0]

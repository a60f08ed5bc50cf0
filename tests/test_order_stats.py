import random

import numpy as np
import pytest

from tillroll.functions.order_stats import exact_quantiles, kth_smallest


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 25000])
def test_kth_smallest_matches_sorting(spark, n):
    rng = random.Random(n)
    values = [rng.choice([rng.random() * 100, float(rng.randint(0, 20))]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    ks = sorted({1, n, (n + 1) // 2, max(1, n // 4), min(n, 3)})
    expected = sorted(values)
    assert kth_smallest(df, "x", ks) == [expected[k - 1] for k in ks]
    assert kth_smallest(df, "x", [n + 1]) == [None]


def test_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 50) for _ in range(501)] + [10**6]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "x", probs)
    assert got == pytest.approx(list(np.quantile(values, probs)))

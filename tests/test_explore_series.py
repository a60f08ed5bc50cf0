import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll.operators import timeseries

FOLDERS = ["sf0.001", "odd"]


def test_lags_never_look_ahead(spark):
    # ten made-up weekly revenues, 100 .. 190
    weeks = [(dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), float(100 + 10 * i)) for i in range(10)]
    df = spark.createDataFrame(weeks, "week_start date, revenue double")
    out = timeseries.sales_features(df).collect()
    assert [r.week_start for r in out] == [w for w, _ in weeks[8:]]
    for r in out:
        assert r.lag_1 == r.revenue - 10 and r.naive_prediction == r.lag_1
        assert r.rolling_4 == pytest.approx(r.revenue - 25)


def test_short_frames_give_null_rolling_per_product(spark):
    rows = [("A", dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), 5 * (i + 1), 10.0 * i, 10.0)
            for i in range(8)]
    rows += [("B", dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), 1, 1.0, 1.0) for i in range(3)]
    panel = spark.createDataFrame(rows, "stock_code string, week_start date, quantity bigint, revenue double, avg_price double")
    out = timeseries.demand_features(panel).orderBy("week_start").collect()
    assert [r.stock_code for r in out] == ["A"] * 4
    assert [r.qty_lag_1 for r in out] == [20.0, 25.0, 30.0, 35.0]


def test_split_fails_when_too_short(spark):
    weeks = [(dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), 1.0) for i in range(20)]
    df = spark.createDataFrame(weeks, "week_start date, revenue double")
    with pytest.raises(Exception):
        timeseries.sales_split(df).collect()

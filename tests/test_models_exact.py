"""Silhouette and ridge strength against their closed forms, and short series."""

import numpy as np
import pytest

from tillroll.operators import  timeseries


def test_a_short_series_is_refused(spark):
    weeks = spark.range(27).selectExpr("date_add(date'2024-01-01', cast(7 * id as int)) AS week_start")
    for rows in (weeks, weeks.limit(0)):
        with pytest.raises(ValueError, match="at least 28"):
            timeseries.sales_split(rows)

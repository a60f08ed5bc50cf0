"""Distinct active customers of any period from one small summary per day.

Distinct counts of days do not add up, because customers return.  A sketch of a
day's customers takes a few kilobytes however many there are, and the sketches
of a period's days merge into the sketch of the period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import completed

# 2^14 registers: a standard error of 0.8 %.
REGISTERS = 14


def daily_sketches(cleaned: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """One row per day with completed lines of known customers: day and sketch."""
    known = completed(cleaned).where(F.col("customer_id").isNotNull())
    return known.groupBy(F.to_date("invoice_date").alias("day")).agg(F.hll_sketch_agg("customer_id", registers).alias("sketch"))


def active_in_period(sketches: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct customers of one period, both days included; 0 if nobody was active."""
    merged = sketches.where(F.col("day").between(first_day, last_day)).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day"), _estimate("sketch"))


def active_before_each_day(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimates for the ``days`` days up to every day from the first to the last summary."""
    span = sketches.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.where("lo IS NOT NULL").select(F.explode(F.sequence("lo", "hi")).alias("last_day"))
    # Each summary counts for ``days`` periods.
    counted = sketches.select("sketch", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last_day"))
    merged = counted.groupBy("last_day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return calendar.join(merged, "last_day", "left").select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day", _estimate("sketch"))


def _estimate(sketch: str):
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("active_customers_estimate")

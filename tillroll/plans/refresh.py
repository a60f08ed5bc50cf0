"""The full refresh: every job in dependency order, from raw sheets to dashboard documents.

Each step runs to completion before the next starts; the first failure stops
the run with its error, so later steps never read a half-built input.  The
returned table lists the finished steps with their row counts and seconds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    business,
    cleaning_jobs,
    customer_jobs,
    explore_jobs,
    forecast_jobs,
    mart_jobs,
    price_jobs,
    recommend_jobs,
    series_jobs,
)

STEPS = (
    ("clean_transactions", cleaning_jobs.clean_transactions),
    ("build_purchases", cleaning_jobs.build_purchases),
    ("clean_audit", cleaning_jobs.clean_audit),
    ("load_transactions_table", cleaning_jobs.load_transactions_table),
    ("run_business_queries", business.run_business_queries),
    ("weekly_orders", explore_jobs.weekly_orders),
    ("order_frequency_hist", explore_jobs.order_frequency_hist),
    ("spend_hist_log", explore_jobs.spend_hist_log),
    ("cancellation_rate_by_month", explore_jobs.cancellation_rate_by_month),
    ("aov_by_month", explore_jobs.aov_by_month),
    ("sales_features", series_jobs.sales_features),
    ("sales_forecast", forecast_jobs.sales_forecast),
    ("demand_features", series_jobs.demand_features),
    ("demand_forecast", forecast_jobs.demand_forecast),
    ("segments_kmeans", customer_jobs.segments_kmeans),
    ("churn_models", customer_jobs.churn_models),
    ("price_model", price_jobs.price_model),
    ("price_examples", price_jobs.price_examples),
    ("popular_similar_examples", recommend_jobs.popular_similar_examples),
    ("customer_recommendation_examples", recommend_jobs.customer_recommendation_examples),
    ("hit_rate", recommend_jobs.hit_rate),
    ("mart_checks", mart_jobs.mart_checks),
)


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every step in order; stops at the first failure. One row per finished step."""
    done = []
    for order, (name, job) in enumerate(STEPS, start=1):
        start = time.perf_counter()
        rows = job(spark, source_dir).count()
        done.append((order, name, rows, round(time.perf_counter() - start, 3)))
    return spark.createDataFrame(done, "step int, job string, result_rows bigint, seconds double")

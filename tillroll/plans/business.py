"""The named business queries as jobs, and the runner that saves all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kpis
from tillroll.plans.cleaning_jobs import (
    TRANSACTIONS_TABLE,
    load_transactions_table,
    require_table,
)
from tillroll.plans.lines import cleaned_lines
from tillroll.session import output_dir
from tillroll.sources.tables import publish_table


def _on_cleaned(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(cleaned_lines(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


total_revenue = _on_cleaned(kpis.total_revenue)
order_count = _on_cleaned(kpis.order_count)
active_customers = _on_cleaned(kpis.active_customers)
monthly_revenue = _on_cleaned(kpis.monthly_revenue)
average_order_value = _on_cleaned(kpis.average_order_value)
top_products_by_quantity = _on_cleaned(kpis.top_products_by_quantity)
top_products_by_revenue = _on_cleaned(kpis.top_products_by_revenue)
revenue_by_country = _on_cleaned(kpis.revenue_by_country)
top_customers_by_revenue = _on_cleaned(kpis.top_customers_by_revenue)
repeat_customer_rate = _on_cleaned(kpis.repeat_customer_rate)
cancellation_rate = _on_cleaned(kpis.cancellation_rate)
revenue_by_weekday = _on_cleaned(kpis.revenue_by_weekday)
revenue_by_hour = _on_cleaned(kpis.revenue_by_hour)
monthly_active_customers = _on_cleaned(kpis.monthly_active_customers)


def revenue_year_over_year(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    """Each month's revenue against the same month a year earlier, for all years or one."""
    return kpis.revenue_year_over_year(monthly_revenue(spark, source_dir), year)


def run_all(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Run every named query against the published transactions table.

    Fails before running anything when the table is missing.  Each result is
    published under the query's name as a new version; the returned frame gives
    the saved row count of each.
    """
    transactions = require_table(spark, TRANSACTIONS_TABLE)
    root = root or output_dir(spark)
    counts = []
    for name, query in kpis.BUSINESS_QUERIES.items():
        saved = publish_table(query(transactions), root, name)
        counts.append((name, saved.count()))
    return spark.createDataFrame(counts, "query string, result_rows bigint")


def run_business_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, publish the transactions table, then run and save every named query."""
    load_transactions_table(spark, source_dir)
    return run_all(spark).select("query", F.col("result_rows").cast("bigint"))

"""Customer cohorts by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEANED_LINES_SQL


def _month_number(month: F.Column) -> F.Column:
    """Months since year 0 of a 'yyyy-MM' string."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month return in every later month, and their revenue.

    Every cohort has a row for each month up to the latest purchase of all,
    also for months in which none of its customers bought.  Lines are summed
    per customer and month first, so later steps see one row for each.
    """
    monthly = purchases.groupBy("customer_id", "year_month").agg(F.sum("revenue").alias("revenue"))
    starts = monthly.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    since = (_month_number(F.col("year_month")) - _month_number(F.col("cohort_month"))).alias("months_since")
    active = (
        monthly.join(starts, "customer_id")
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    last = monthly.agg(F.max("year_month").alias("last_month"))
    grid = (
        starts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
        .crossJoin(last)
        .select("cohort_month", "cohort_customers", F.explode(F.sequence(
            F.lit(0), _month_number(F.col("last_month")) - _month_number(F.col("cohort_month")))).alias("months_since"))
    )
    seen = F.coalesce("active_customers", F.lit(0))
    return (
        grid.join(active, ["cohort_month", "months_since"], "left")
        .select(
            "cohort_month", "months_since", "cohort_customers", seen.alias("active_customers"),
            (100 * seen / F.col("cohort_customers")).alias("retention_pct"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        )
        .orderBy("cohort_month", "months_since")
    )


COHORT_RETENTION_SQL = CLEANED_LINES_SQL + """
, numbered AS (
  SELECT customer_id, revenue, year_month, year(invoice_date) * 12 + month(invoice_date) AS m FROM purchases
),
starts AS (SELECT customer_id, min(m) AS m0, min(year_month) AS cohort_month FROM numbered GROUP BY customer_id),
cohorts AS (SELECT cohort_month, m0, count(*) AS cohort_customers FROM starts GROUP BY cohort_month, m0),
grid AS (
  SELECT *, unnest(range(0, CAST((SELECT max(m) FROM numbered) - m0 + 1 AS BIGINT))) AS months_since FROM cohorts
),
active AS (
  SELECT cohort_month, m - m0 AS months_since, count(DISTINCT customer_id) AS n, sum(revenue) AS revenue
  FROM numbered JOIN starts USING (customer_id) GROUP BY ALL
)
SELECT g.cohort_month, CAST(g.months_since AS INT) AS months_since, cohort_customers, coalesce(n, 0) AS active_customers,
       100.0 * coalesce(n, 0) / cohort_customers AS retention_pct, coalesce(revenue, 0) AS revenue
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since
ORDER BY 1, 2
"""

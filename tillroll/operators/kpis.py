"""The fourteen named business queries over the cleaned lines.

Every query reads the cleaned lines ('transactions'); 'completed' lines are
those of invoices that are not cancellations.  Cancelled lines are excluded,
not netted.  Top-k results break ties on the key so that they are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import pct, ratio
from tillroll.operators.cleaning import CLEANED_LINES_SQL, completed


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def total_revenue(transactions: DataFrame) -> DataFrame:
    """Gross revenue of completed lines, rounded to 2 decimals."""
    return completed(transactions).agg(F.round(F.sum("revenue"), 2).alias("total_revenue"))


def order_count(transactions: DataFrame) -> DataFrame:
    """Distinct completed invoices."""
    return completed(transactions).agg(F.countDistinct("invoice").alias("order_count"))


def active_customers(transactions: DataFrame) -> DataFrame:
    """Distinct known customers with a completed line."""
    return _known(completed(transactions)).agg(
        F.countDistinct("customer_id").alias("active_customers")
    )


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Revenue (rounded to 2) and distinct invoices per 'yyyy-MM' month."""
    return (
        completed(transactions)
        .groupBy("year_month")
        .agg(
            F.round(F.sum("revenue"), 2).alias("monthly_revenue"),
            F.countDistinct("invoice").alias("order_count"),
        )
        .orderBy("year_month")
    )


def revenue_year_over_year(monthly: DataFrame, year: int | None = None) -> DataFrame:
    """``monthly_revenue`` next to the same month a year earlier, for one ``year`` or all.

    The change is in percent; it is null without revenue in the earlier month.
    """
    month = F.to_date(F.concat("year_month", F.lit("-01")))
    earlier = monthly.select(
        F.date_format(F.add_months(month, 12), "yyyy-MM").alias("year_month"),
        F.col("monthly_revenue").alias("previous_year_revenue"),
    )
    shown = monthly if year is None else monthly.where(F.col("year_month").startswith(f"{year:04d}-"))
    gain = F.col("monthly_revenue") - F.col("previous_year_revenue")
    return (
        shown.join(earlier, "year_month", "left")
        .withColumn("change_pct", F.try_divide(100 * gain, F.col("previous_year_revenue")))
        .select("year_month", "monthly_revenue", "order_count", "previous_year_revenue", "change_pct")
        .orderBy("year_month")
    )


def average_order_value(transactions: DataFrame) -> DataFrame:
    """Revenue per distinct completed invoice, rounded to 2 after dividing."""
    return completed(transactions).agg(
        F.round(ratio(F.sum("revenue"), F.countDistinct("invoice")), 2).alias(
            "average_order_value"
        )
    )


def top_products_by_quantity(transactions: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` (code, description) pairs with most units on completed positive lines."""
    return (
        completed(transactions)
        .where(F.col("quantity") > 0)
        .groupBy("stock_code", "description")
        .agg(F.sum("quantity").alias("total_units_sold"))
        .orderBy(F.desc("total_units_sold"), "stock_code", "description")
        .limit(n)
    )


def top_products_by_revenue(transactions: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` (code, description) pairs with most rounded revenue on completed positive lines."""
    return (
        completed(transactions)
        .where(F.col("quantity") > 0)
        .groupBy("stock_code", "description")
        .agg(F.round(F.sum("revenue"), 2).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "stock_code", "description")
        .limit(n)
    )


def revenue_by_country(transactions: DataFrame, n: int = 20) -> DataFrame:
    """Revenue and distinct invoices of the ``n`` countries with most revenue."""
    return (
        completed(transactions)
        .groupBy("country")
        .agg(
            F.round(F.sum("revenue"), 2).alias("total_revenue"),
            F.countDistinct("invoice").alias("order_count"),
        )
        .orderBy(F.desc("total_revenue"), "country")
        .limit(n)
    )


def top_customers_by_revenue(transactions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` known customers with most completed revenue.

    A customer may show several countries; the smallest is reported.
    """
    return (
        _known(completed(transactions))
        .groupBy("customer_id")
        .agg(
            F.min("country").alias("country"),
            F.round(F.sum("revenue"), 2).alias("total_revenue"),
            F.countDistinct("invoice").alias("order_count"),
        )
        .orderBy(F.desc("total_revenue"), "customer_id")
        .limit(n)
    )


def repeat_customer_rate(transactions: DataFrame) -> DataFrame:
    """Known customers with more than one completed invoice, and their share."""
    per_customer = (
        _known(completed(transactions))
        .groupBy("customer_id")
        .agg(F.countDistinct("invoice").alias("orders"))
    )
    return per_customer.agg(
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).select(
        "repeat_customers",
        "total_customers",
        F.round(pct("repeat_customers", "total_customers"), 2).alias("repeat_customer_pct"),
    )


def cancellation_rate(transactions: DataFrame) -> DataFrame:
    """Share of distinct invoices that are cancellations, over all cleaned lines."""
    invoices = transactions.select("invoice", "is_cancelled").distinct()
    return invoices.agg(
        F.countDistinct(F.when(F.col("is_cancelled"), F.col("invoice"))).alias(
            "cancelled_invoices"
        ),
        F.countDistinct("invoice").alias("total_invoices"),
    ).select(
        "cancelled_invoices",
        "total_invoices",
        F.round(pct("cancelled_invoices", "total_invoices"), 2).alias("cancellation_pct"),
    )


def revenue_by_weekday(transactions: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per weekday name, most revenue first."""
    return (
        completed(transactions)
        .groupBy("day_of_week")
        .agg(
            F.round(F.sum("revenue"), 2).alias("total_revenue"),
            F.countDistinct("invoice").alias("order_count"),
        )
        .orderBy(F.desc("total_revenue"), "day_of_week")
    )


def revenue_by_hour(transactions: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per hour of day."""
    return (
        completed(transactions)
        .groupBy("hour")
        .agg(
            F.round(F.sum("revenue"), 2).alias("total_revenue"),
            F.countDistinct("invoice").alias("order_count"),
        )
        .orderBy("hour")
    )


def monthly_active_customers(transactions: DataFrame) -> DataFrame:
    """Distinct known customers with a completed line, per month."""
    return (
        _known(completed(transactions))
        .groupBy("year_month")
        .agg(F.countDistinct("customer_id").alias("active_customers"))
        .orderBy("year_month")
    )


# The named business queries, in the order they are run and saved.
BUSINESS_QUERIES = {
    "order_count": order_count,
    "active_customers": active_customers,
    "monthly_revenue": monthly_revenue,
    "average_order_value": average_order_value,
    "top_products_by_quantity": top_products_by_quantity,
    "top_products_by_revenue": top_products_by_revenue,
    "revenue_by_country": revenue_by_country,
    "top_customers_by_revenue": top_customers_by_revenue,
    "repeat_customer_rate": repeat_customer_rate,
    "cancellation_rate": cancellation_rate,
    "revenue_by_weekday": revenue_by_weekday,
    "revenue_by_hour": revenue_by_hour,
    "monthly_active_customers": monthly_active_customers,
}


TOTAL_REVENUE_SQL = CLEANED_LINES_SQL + (
    "SELECT round(sum(revenue), 2) AS total_revenue FROM completed"
)

ORDER_COUNT_SQL = CLEANED_LINES_SQL + (
    "SELECT count(DISTINCT invoice) AS order_count FROM completed"
)

ACTIVE_CUSTOMERS_SQL = CLEANED_LINES_SQL + (
    "SELECT count(DISTINCT customer_id) AS active_customers FROM completed"
)

MONTHLY_REVENUE_SQL = CLEANED_LINES_SQL + """
SELECT year_month, round(sum(revenue), 2) AS monthly_revenue, count(DISTINCT invoice) AS order_count
FROM completed GROUP BY year_month ORDER BY year_month
"""

REVENUE_YEAR_OVER_YEAR_SQL = CLEANED_LINES_SQL + """
, monthly AS (
  SELECT year_month, round(sum(revenue), 2) AS monthly_revenue, count(DISTINCT invoice) AS order_count
  FROM completed GROUP BY year_month
)
SELECT m.year_month, m.monthly_revenue, m.order_count, p.monthly_revenue AS previous_year_revenue,
       100 * (m.monthly_revenue - p.monthly_revenue) / nullif(p.monthly_revenue, 0) AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')
ORDER BY m.year_month
"""

AVERAGE_ORDER_VALUE_SQL = CLEANED_LINES_SQL + """
SELECT round(sum(revenue) / count(DISTINCT invoice), 2) AS average_order_value FROM completed
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = CLEANED_LINES_SQL + """
SELECT stock_code, description, sum(quantity) AS total_units_sold
FROM completed WHERE quantity > 0 GROUP BY stock_code, description
ORDER BY total_units_sold DESC, stock_code, description LIMIT 15
"""

TOP_PRODUCTS_BY_REVENUE_SQL = CLEANED_LINES_SQL + """
SELECT stock_code, description, round(sum(revenue), 2) AS total_revenue
FROM completed WHERE quantity > 0 GROUP BY stock_code, description
ORDER BY total_revenue DESC, stock_code, description LIMIT 15
"""

REVENUE_BY_COUNTRY_SQL = CLEANED_LINES_SQL + """
SELECT country, round(sum(revenue), 2) AS total_revenue, count(DISTINCT invoice) AS order_count
FROM completed GROUP BY country ORDER BY total_revenue DESC, country LIMIT 20
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = CLEANED_LINES_SQL + """
SELECT customer_id, min(country) AS country, round(sum(revenue), 2) AS total_revenue,
       count(DISTINCT invoice) AS order_count
FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY total_revenue DESC, customer_id LIMIT 20
"""

REPEAT_CUSTOMER_RATE_SQL = CLEANED_LINES_SQL + """
SELECT count(*) FILTER (WHERE orders > 1) AS repeat_customers, count(*) AS total_customers,
       round(100.0 * count(*) FILTER (WHERE orders > 1) / count(*), 2) AS repeat_customer_pct
FROM (SELECT customer_id, count(DISTINCT invoice) AS orders FROM completed
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

CANCELLATION_RATE_SQL = CLEANED_LINES_SQL + """
SELECT count(DISTINCT invoice) FILTER (WHERE is_cancelled) AS cancelled_invoices,
       count(DISTINCT invoice) AS total_invoices,
       round(100.0 * count(DISTINCT invoice) FILTER (WHERE is_cancelled)
             / count(DISTINCT invoice), 2) AS cancellation_pct
FROM cleaned
"""

REVENUE_BY_WEEKDAY_SQL = CLEANED_LINES_SQL + """
SELECT day_of_week, round(sum(revenue), 2) AS total_revenue, count(DISTINCT invoice) AS order_count
FROM completed GROUP BY day_of_week ORDER BY total_revenue DESC
"""

REVENUE_BY_HOUR_SQL = CLEANED_LINES_SQL + """
SELECT hour, round(sum(revenue), 2) AS total_revenue, count(DISTINCT invoice) AS order_count
FROM completed GROUP BY hour ORDER BY hour
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = CLEANED_LINES_SQL + """
SELECT year_month, count(DISTINCT customer_id) AS active_customers
FROM completed WHERE customer_id IS NOT NULL GROUP BY year_month ORDER BY year_month
"""

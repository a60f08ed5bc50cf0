"""Dashboard documents: one-row nested records built from the published results.

Every input is a bounded result (one row per month, a top-n list, a
scoreboard), so each document is a single small record; the work that grows
with the log happened in the jobs that produced those results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.documents import field_checks, ordered_records, without_nan
from tillroll.operators import metrics
from tillroll.schema import NON_PRODUCT_CODES

OVERVIEW_FIELDS = (
    "total_revenue", "orders", "active_customers", "average_order_value",
    "repeat_customer_rate", "cancellation_rate",
)
SALES_FIELDS = (
    "monthly_revenue", "years", "revenue_by_country", "top_products_by_revenue", "top_products_by_quantity",
)
CUSTOMERS_FIELDS = ("segments", "churn", "churn_feature_importance")
MODELS_FIELDS = ("sales_forecast", "demand_prediction", "price_estimation", "churn")
RECOMMENDATIONS_FIELDS = ("products", "popularity_baseline_hit_rate", "item_item_hit_rate")

DOCUMENT_FIELDS = {
    "overview": OVERVIEW_FIELDS,
    "sales": SALES_FIELDS,
    "customers": CUSTOMERS_FIELDS,
    "models": MODELS_FIELDS,
    "recommendations": RECOMMENDATIONS_FIELDS,
}


def overview(total_revenue: DataFrame, order_count: DataFrame, active_customers: DataFrame,
             average_order_value: DataFrame, repeat_rate: DataFrame, cancellation: DataFrame) -> DataFrame:
    """The six headline numbers as one record."""
    return (
        total_revenue.select(F.col("total_revenue").cast("double"))
        .crossJoin(order_count.select(F.col("order_count").cast("bigint").alias("orders")))
        .crossJoin(active_customers.select(F.col("active_customers").cast("bigint")))
        .crossJoin(average_order_value.select(F.col("average_order_value").cast("double")))
        .crossJoin(repeat_rate.select(F.col("repeat_customer_pct").cast("double").alias("repeat_customer_rate")))
        .crossJoin(cancellation.select(F.col("cancellation_pct").cast("double").alias("cancellation_rate")))
    )


def require_complete(doc: DataFrame, fields, name: str) -> dict:
    """The document's one row as a dict; fails when it is missing or any field is null or NaN."""
    rows = doc.collect()
    if len(rows) != 1:
        raise ValueError(f"the {name} document has {len(rows)} rows, expected one")
    row = rows[0].asDict()
    for field in fields:
        value = row.get(field)
        if value is None or (isinstance(value, float) and value != value):
            raise ValueError(f"{name} number '{field}' is missing or NaN")
    return row


def _top_products(rows: DataFrame, value: str, n: int = 10, service_codes=NON_PRODUCT_CODES) -> DataFrame:
    """Product rows without service codes, merged per code, the ``n`` largest kept.

    A merged code takes the description of its highest-valued row (ties:
    smallest description) and the sum of the values.
    """
    products = rows.where(~F.col("stock_code").isin(*service_codes))
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col("description").alias("d")))["d"]
    merged = products.groupBy("stock_code").agg(best.alias("description"), F.sum(value).alias(value))
    return merged.orderBy(F.desc(value), "stock_code").limit(n)


def sales(monthly: DataFrame, by_country: DataFrame, top_revenue: DataFrame, top_quantity: DataFrame,
          countries: int = 15, products: int = 10) -> DataFrame:
    """Monthly series, years, top countries and top products as one record."""
    series = monthly.agg(
        ordered_records(("year_month", "monthly_revenue", "order_count"), [("year_month", False)])
        .alias("monthly_revenue"),
        F.sort_array(F.collect_set(F.substring("year_month", 1, 4))).alias("years"),
    )
    country_rows = by_country.orderBy(F.desc("total_revenue"), "country").limit(countries)
    country_doc = country_rows.agg(ordered_records(
        ("country", "total_revenue", "order_count"), [("total_revenue", True), ("country", False)],
    ).alias("revenue_by_country"))
    revenue_doc = _top_products(top_revenue, "total_revenue", products).agg(ordered_records(
        ("stock_code", "description", "total_revenue"), [("total_revenue", True), ("stock_code", False)],
    ).alias("top_products_by_revenue"))
    quantity_doc = _top_products(top_quantity, "total_units_sold", products).agg(ordered_records(
        ("stock_code", "description", "total_units_sold"), [("total_units_sold", True), ("stock_code", False)],
    ).alias("top_products_by_quantity"))
    return without_nan(series.crossJoin(country_doc).crossJoin(revenue_doc).crossJoin(quantity_doc))


def customers(summary: DataFrame, log: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Segment summary, churn scores and churn coefficients as one record."""
    segments = summary.agg(ordered_records(
        ("cluster", "segment_name", "customers", "avg_recency", "avg_frequency", "avg_monetary"),
        [("cluster", False)],
    ).alias("segments"))
    churn = metrics.model_scores(log).select("churn")
    importance = coefficients.agg(ordered_records(
        ("feature", "coefficient"), [("coefficient", False), ("feature", False)],
    ).alias("churn_feature_importance"))
    return without_nan(segments.crossJoin(churn).crossJoin(importance))


def models(log: DataFrame, sales_results: DataFrame, demand_results: DataFrame) -> DataFrame:
    """The scoreboard with the sales test-week series and each example product's demand series.

    ``demand_results`` holds the test rows of the example products with their description.
    """
    scores = metrics.model_scores(log)
    weeks = sales_results.agg(ordered_records(
        ("week_start", "actual_revenue", "predicted_revenue", "naive_prediction"), [("week_start", False)],
    ).alias("test_weeks"))
    per_product = (
        demand_results.groupBy("stock_code")
        .agg(
            F.first("description").alias("description"),
            ordered_records(("week_start", "actual_quantity", "predicted_quantity", "naive_prediction"),
                            [("week_start", False)]).alias("_rows"),
        )
        .select(
            "stock_code",
            F.struct(
                "description",
                F.transform("_rows", lambda r: r["week_start"]).alias("weeks"),
                F.transform("_rows", lambda r: r["actual_quantity"].cast("double")).alias("actual"),
                F.transform("_rows", lambda r: r["predicted_quantity"]).alias("predicted"),
                F.transform("_rows", lambda r: r["naive_prediction"]).alias("naive"),
            ).alias("series"),
        )
    )
    products = per_product.agg(F.map_from_entries(F.collect_list(F.struct("stock_code", "series"))).alias("products"))
    doc = scores.crossJoin(weeks).crossJoin(products).select(
        F.col("sales_forecast").withField("test_weeks", F.col("test_weeks")).alias("sales_forecast"),
        F.col("demand_prediction").withField("products", F.col("products")).alias("demand_prediction"),
        "price_estimation",
        "churn",
    )
    return without_nan(doc)


def recommendations(examples: DataFrame, log: DataFrame, digits: int = 3) -> DataFrame:
    """Similar products of each popular product and both hit rates as one record."""
    per_source = examples.withColumn("similarity", F.round("similarity", digits)).groupBy("source_stock_code").agg(
        F.first("source_description").alias("description"),
        ordered_records(("stock_code", "description", "similarity"),
                        [("similarity", True), ("stock_code", False)]).alias("recommendations"),
    )
    products = per_source.agg(F.map_from_entries(F.collect_list(F.struct(
        "source_stock_code", F.struct("description", "recommendations")))).alias("products"))
    lookup = metrics.metric_lookup(log)

    def rate(model):
        return F.max(F.when((F.col("model") == model) & (F.col("metric") == "HitRate@5"), F.col("value")))

    rates = lookup.agg(
        rate("recommendation_popularity_baseline").alias("popularity_baseline_hit_rate"),
        rate("recommendation_item_item").alias("item_item_hit_rate"),
    )
    empty = F.create_map().cast("map<string,struct<description:string,recommendations:array<struct<"
                                "stock_code:string,description:string,similarity:double>>>>")
    return without_nan(products.crossJoin(rates)).select(
        F.coalesce("products", empty).alias("products"), "popularity_baseline_hit_rate", "item_item_hit_rate")


def document_checks(documents: dict) -> DataFrame:
    """Field checks of every document, by document and field."""
    checks = None
    for name, doc in documents.items():
        part = field_checks(doc, name, DOCUMENT_FIELDS[name])
        checks = part if checks is None else checks.unionByName(part)
    return checks.orderBy("document", "field")


def require_publishable(checks: DataFrame) -> list:
    """The check rows; fails when a field is missing or there are no recommendation products."""
    rows = checks.collect()
    missing = [f"{r['document']}.{r['field']}" for r in rows if not r["present"]]
    if missing:
        raise ValueError(f"dashboard fields missing: {', '.join(missing)}")
    products = [r for r in rows if r["document"] == "recommendations" and r["field"] == "products"]
    if not products or not products[0]["non_empty"]:
        raise ValueError("the recommendations document has no products")
    return rows

"""Dashboard jobs: the five JSON documents, their checks and their joint publication.

Each document job writes its own document to a fresh version folder.  The
publish job builds all five, checks them, writes them side by side into one
version folder and only then records that folder as the published set, so a
reader sees all five documents of one run or none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpis, marts
from tillroll.plans import customer_jobs, forecast_jobs, price_jobs, recommend_jobs
from tillroll.plans.lines import cleaned_lines
from tillroll.plans.state import current_metrics_log
from tillroll.session import output_dir
from tillroll.sources.tables import new_version_path
from tillroll.sources.versions import find_version, record_version

DOCUMENTS_DIR = "dashboard"
PUBLISHED = "dashboard_published"


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row document as strict JSON (nulls kept, NaN already scrubbed)."""
    doc.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def _write_new(spark: SparkSession, doc: DataFrame, name: str) -> None:
    write_document(doc, new_version_path(f"{output_dir(spark)}/{DOCUMENTS_DIR}", name))


def overview_document(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = cleaned_lines(spark, source_dir)
    doc = marts.overview(
        kpis.total_revenue(lines), kpis.order_count(lines), kpis.active_customers(lines),
        kpis.average_order_value(lines), kpis.repeat_customer_rate(lines), kpis.cancellation_rate(lines),
    )
    values = marts.require_complete(doc, marts.OVERVIEW_FIELDS, "overview")
    return spark.createDataFrame([values], doc.schema)


def sales_document(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = cleaned_lines(spark, source_dir)
    return marts.sales(
        kpis.monthly_revenue(lines), kpis.revenue_by_country(lines),
        kpis.top_products_by_revenue(lines), kpis.top_products_by_quantity(lines),
    )


def customers_document(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = customer_jobs.clustering(spark, source_dir).summary
    churn = customer_jobs.churn_run(spark, source_dir)
    return marts.customers(summary, current_metrics_log(spark, source_dir), churn.coefficients)


def models_document(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = forecast_jobs.sales_forecast_run(spark, source_dir)
    demand = forecast_jobs.demand_forecast_run(spark, source_dir)
    price_jobs.price_estimation(spark, source_dir)
    customer_jobs.churn_run(spark, source_dir)
    return marts.models(current_metrics_log(spark, source_dir), sales.results, demand.results)


def recommendations_document(spark: SparkSession, source_dir: str) -> DataFrame:
    examples = recommend_jobs.popular_similar_examples(spark, source_dir)
    recommend_jobs.hit_rate(spark, source_dir)
    return marts.recommendations(examples, current_metrics_log(spark, source_dir))


DOCUMENT_BUILDERS = {
    "overview": overview_document,
    "sales": sales_document,
    "customers": customers_document,
    "models": models_document,
    "recommendations": recommendations_document,
}


def overview_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six headline numbers; fails and writes nothing when one is missing."""
    doc = overview_document(spark, source_dir)
    _write_new(spark, doc, "overview")
    return doc


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly series, years, top countries and top products; written as a document."""
    doc = sales_document(spark, source_dir).checkpoint()
    _write_new(spark, doc, "sales")
    return doc


def customers_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment summary, churn scores and coefficients; written as a document."""
    doc = customers_document(spark, source_dir).checkpoint()
    _write_new(spark, doc, "customers")
    return doc


def models_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoreboard with forecast series; written as a document."""
    doc = models_document(spark, source_dir).checkpoint()
    _write_new(spark, doc, "models")
    return doc


def recommendations_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Similar products of popular products and both hit rates; written as a document."""
    doc = recommendations_document(spark, source_dir).checkpoint()
    _write_new(spark, doc, "recommendations")
    return doc


def publish_documents(spark: SparkSession, documents: dict) -> DataFrame:
    """Check all documents, then write them into one version folder and record it as published.

    Nothing is written when a check fails.  Returns the check rows.
    """
    checks = marts.document_checks(documents)
    marts.require_publishable(checks)
    folder = new_version_path(f"{output_dir(spark)}/{DOCUMENTS_DIR}", "published")
    for name, doc in documents.items():
        write_document(doc, f"{folder}/{name}.json")
    record_version(spark, output_dir(spark), PUBLISHED, "", folder)
    return checks


def published_documents(spark: SparkSession) -> str | None:
    """Folder of the newest published set of documents, also of earlier applications."""
    return find_version(spark, output_dir(spark), PUBLISHED)


def mart_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field checks of the five documents; all five are published together or the job fails."""
    documents = {name: build(spark, source_dir).checkpoint() for name, build in DOCUMENT_BUILDERS.items()}
    return publish_documents(spark, documents)

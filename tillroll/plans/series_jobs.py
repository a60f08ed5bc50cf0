"""Weekly revenue and product-demand series, features, splits and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import timeseries as ts
from tillroll.plans.lines import cleaned_lines, purchase_lines


def weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue per week, the latest week dropped."""
    return ts.weekly_revenue(cleaned_lines(spark, source_dir))


def sales_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lag and trailing-mean features of the weekly revenue."""
    return ts.sales_features(weekly_revenue(spark, source_dir))


def sales_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chronological split labels of the weekly feature rows."""
    return ts.sales_split(sales_features(spark, source_dir))


def sales_naive_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the last-week baseline on the test weeks."""
    features = sales_features(spark, source_dir)
    return ts.sales_naive_metrics(features, ts.sales_split(features))


class DemandInputs:
    """The demand lines, boundaries, top products, panel and features of one log."""

    def __init__(self, purchases: DataFrame, n_products: int = 50, test_weeks: int = 10, val_weeks: int = 18):
        self.lines = ts.demand_lines(purchases)
        self.bounds = ts.week_boundaries(self.lines, test_weeks, val_weeks)
        self.top = ts.demand_top_products(self.lines, self.bounds, n_products)
        self.panel = ts.demand_panel(self.lines, self.top)
        self.features = ts.demand_features(self.panel)
        self.split = ts.demand_split(self.features, self.bounds)


def demand_inputs(spark: SparkSession, source_dir: str) -> DemandInputs:
    return DemandInputs(purchase_lines(spark, source_dir))


def demand_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 codes with most units before the test period."""
    return demand_inputs(spark, source_dir).top


def demand_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled product x week panel for the top demand products."""
    return demand_inputs(spark, source_dir).panel


def demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product lag and trailing-mean features of the panel."""
    return demand_inputs(spark, source_dir).features


def demand_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar split labels of the demand feature rows."""
    return demand_inputs(spark, source_dir).split


def demand_naive_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the last-week baseline on the demand test rows."""
    d = demand_inputs(spark, source_dir)
    return ts.demand_naive_metrics(d.features, d.split)


def demand_example_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight modelled products with most training units."""
    d = demand_inputs(spark, source_dir)
    return ts.demand_example_products(d.features, d.split, d.panel)

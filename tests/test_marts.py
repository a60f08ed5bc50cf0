import json
import math
import os
import tempfile

import pytest
from tillroll.operators import marts
from tillroll.sources.tables import read_optional


# Made-up scores of every model family.
SCORES = [
    ("sales_forecast_baseline", "MAE", 9.0), ("sales_forecast_linear", "MAE", 7.0), ("demand_baseline", "MAE", 4.0),
    ("churn_logistic_regression", "F1", 0.5), ("churn_random_forest", "F1", float("nan")),
    ("recommendation_item_item", "HitRate@5", 0.25), ("recommendation_popularity_baseline", "HitRate@5", 0.125),
]


def metrics_log(spark):
    return spark.createDataFrame(SCORES, "model string, metric string, value double")


def test_customer_document_with_and_without_coefficients(spark):
    summary = spark.createDataFrame(
        [(1, "Lost", 3, 200.0, 1.0, 10.0), (0, "Best", 2, 5.0, 9.5, float("nan"))],
        "cluster int, segment_name string, customers bigint, avg_recency double, avg_frequency double, avg_monetary double")
    schema = "feature string, coefficient double"
    coefficients = spark.createDataFrame([("b", -0.5), ("a", -0.5), ("c", 2.0)], schema)
    row = marts.customers(summary, metrics_log(spark), coefficients).first()
    assert [(s["cluster"], s["segment_name"], s["avg_monetary"]) for s in row["segments"]] == [(0, "Best", None), (1, "Lost", 10.0)]
    assert [c["feature"] for c in row["churn_feature_importance"]] == ["a", "b", "c"]
    assert row["churn"]["logistic_regression"]["f1"] == 0.5 and row["churn"]["random_forest"]["f1"] is None
    absent = read_optional(spark, os.path.join(tempfile.mkdtemp(prefix="doc-"), "absent"), schema)
    row = marts.customers(summary, metrics_log(spark), absent).first()
    assert row["churn_feature_importance"] == [] and len(row["segments"]) == 2


def test_recommendation_document_ranks_and_keeps_both_rates(spark):
    schema = ("source_stock_code string, source_description string, stock_code string, description string, similarity double")
    examples = spark.createDataFrame(
        [("A", "ay", "C", "sea", 0.12349), ("A", "ay", "B", "bee", 0.5), ("A", "ay", "D", "dee", 0.1231)], schema)
    row = marts.recommendations(examples, metrics_log(spark)).first()
    assert [(r["stock_code"], r["similarity"]) for r in row["products"]["A"]["recommendations"]] == [("B", 0.5), ("C", 0.123), ("D", 0.123)]
    assert (row["popularity_baseline_hit_rate"], row["item_item_hit_rate"]) == (0.125, 0.25)
    assert marts.recommendations(examples.limit(0), metrics_log(spark)).first()["products"] == {}

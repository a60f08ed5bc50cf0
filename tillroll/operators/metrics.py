"""The model score log: merging new scores, looking values up, finding winners.

The log is small and fixed in shape (model, metric, value).  A merge always
produces a new version; the log being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import METRICS_COLUMNS, METRICS_SCHEMA
from tillroll.sources.checks import conform

# Forecast families whose competing models are found by name prefix:
# (family, prefix, baseline model).
FORECAST_FAMILIES = (
    ("sales_forecast", "sales_forecast_", "sales_forecast_baseline"),
    ("demand", "demand_", "demand_baseline"),
)


def upsert_exact(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Log rows of models not named in ``batch``, plus every ``batch`` row.

    Model names compare exactly; repeated rows and NaN values of kept rows stay.
    """
    log = conform(log, METRICS_SCHEMA, "metrics log")
    batch = conform(batch, METRICS_SCHEMA, "metrics batch")
    names = batch.select("model").distinct()
    return log.join(F.broadcast(names), "model", "left_anti").select(*METRICS_COLUMNS).unionByName(batch)


def upsert_prefix(log: DataFrame, batch: DataFrame, prefix: str = "sales_forecast") -> DataFrame:
    """Log rows outside the family ``prefix``, plus the ``batch`` rows inside it."""
    log = conform(log, METRICS_SCHEMA, "metrics log")
    batch = conform(batch, METRICS_SCHEMA, "metrics batch")
    in_family = F.col("model").startswith(prefix)
    return log.where(~in_family).unionByName(batch.where(in_family))


CHANGES_SCHEMA = "model string, metric string, value double, prefix string, change string"


def apply_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The log after all ``changes``, whichever of them was written first.

    A change is the scores of one model run: its rows share ``change``, which
    sorts by time, and ``prefix``.  It replaces all earlier rows of the models
    that start with the prefix, or of exactly its own models where it is null.
    """
    rule = changes.select(
        F.col("change").alias("_change"), F.col("prefix").alias("_prefix"), F.when(F.col("prefix").isNull(), F.col("model")).alias("_model")
    ).distinct()
    rows = log.select(*METRICS_COLUMNS, F.lit("").alias("change")).unionByName(changes.select(*METRICS_COLUMNS, "change"))
    replaced = (F.col("_change") > F.col("change")) & (
        F.coalesce(F.col("model").startswith(F.col("_prefix")), F.lit(False)) | F.coalesce(F.col("model") == F.col("_model"), F.lit(False)))
    # Both sides hold a few rows per model run.
    return rows.join(F.broadcast(rule), replaced, "left_anti").select(*METRICS_COLUMNS)


def metric_lookup(log: DataFrame) -> DataFrame:
    """One value per (model, metric): NaN is missing, differing values are a conflict."""
    value = F.when(~F.isnan("value"), F.col("value"))
    agg = log.groupBy("model", "metric").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    conflict = F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
    return agg.select(
        "model", "metric",
        F.when(conflict, F.lit(None).cast("double")).otherwise(F.col("lo")).alias("value"),
        conflict.alias("conflict"),
    ).orderBy("model", "metric")


def model_winner(log: DataFrame, families=FORECAST_FAMILIES) -> DataFrame:
    """The competing model of each forecast family besides its baseline (smallest name if several)."""
    spark = log.sparkSession
    fam = spark.createDataFrame(list(families), "family string, prefix string, baseline string")
    models = log.select("model").distinct()
    candidates = models.join(
        F.broadcast(fam),
        F.col("model").startswith(F.col("prefix")) & (F.col("model") != F.col("baseline")),
    )
    winners = candidates.groupBy("family").agg(F.min("model").alias("winner"))
    return (
        fam.join(winners, "family", "left")
        .select(
            "family", "winner",
            F.when(F.col("winner").isNotNull(),
                   F.expr("substring(winner, length(prefix) + 1)")).alias("model_name"),
        )
        .orderBy(F.desc("family"))
    )


def _value(model, metric):
    return F.max(F.when((F.col("model") == model) & (F.col("metric") == metric), F.col("value")))


def model_scores(log: DataFrame) -> DataFrame:
    """The scoreboard of every model family as one row of nested records."""
    lookup = metric_lookup(log)
    winners = model_winner(log)
    w = winners.agg(
        F.max(F.when(F.col("family") == "sales_forecast", F.col("winner"))).alias("sales_winner"),
        F.max(F.when(F.col("family") == "sales_forecast", F.col("model_name"))).alias("sales_name"),
        F.max(F.when(F.col("family") == "demand", F.col("winner"))).alias("demand_winner"),
        F.max(F.when(F.col("family") == "demand", F.col("model_name"))).alias("demand_name"),
    )
    joined = lookup.crossJoin(w)
    scores = joined.agg(
        F.first("sales_name").alias("sales_name"),
        F.first("demand_name").alias("demand_name"),
        _value("sales_forecast_baseline", "MAE").alias("s_b_mae"),
        _value("sales_forecast_baseline", "RMSE").alias("s_b_rmse"),
        _value(F.col("sales_winner"), "MAE").alias("s_m_mae"),
        _value(F.col("sales_winner"), "RMSE").alias("s_m_rmse"),
        _value("demand_baseline", "MAE").alias("d_b_mae"),
        _value("demand_baseline", "RMSE").alias("d_b_rmse"),
        _value(F.col("demand_winner"), "MAE").alias("d_m_mae"),
        _value(F.col("demand_winner"), "RMSE").alias("d_m_rmse"),
        _value("price_baseline", "MAE").alias("p_b_mae"),
        _value("price_baseline", "RMSE").alias("p_b_rmse"),
        _value("price_prediction", "MAE").alias("p_m_mae"),
        _value("price_prediction", "RMSE").alias("p_m_rmse"),
        _value("price_prediction", "R2").alias("p_m_r2"),
        *[_value(f"churn_{m}", metric).alias(f"c_{m}_{metric}")
          for m in ("logistic_regression", "random_forest")
          for metric in ("precision", "recall", "F1", "ROC_AUC")],
        _value("recommendation_item_item", "HitRate@5").alias("ii_hit"),
        _value("recommendation_popularity_baseline", "HitRate@5").alias("pop_hit"),
    )

    def churn(m):
        return F.struct(
            F.col(f"c_{m}_precision").alias("precision"),
            F.col(f"c_{m}_recall").alias("recall"),
            F.col(f"c_{m}_F1").alias("f1"),
            F.col(f"c_{m}_ROC_AUC").alias("roc_auc"),
        )

    return scores.select(
        F.struct(
            F.col("sales_name").alias("model_name"), F.col("s_b_mae").alias("baseline_mae"),
            F.col("s_b_rmse").alias("baseline_rmse"), F.col("s_m_mae").alias("model_mae"),
            F.col("s_m_rmse").alias("model_rmse"),
        ).alias("sales_forecast"),
        F.struct(
            F.col("demand_name").alias("model_name"), F.col("d_b_mae").alias("baseline_mae"),
            F.col("d_b_rmse").alias("baseline_rmse"), F.col("d_m_mae").alias("model_mae"),
            F.col("d_m_rmse").alias("model_rmse"),
        ).alias("demand_prediction"),
        F.struct(
            F.col("p_b_mae").alias("baseline_mae"), F.col("p_b_rmse").alias("baseline_rmse"),
            F.col("p_m_mae").alias("model_mae"), F.col("p_m_rmse").alias("model_rmse"),
            F.col("p_m_r2").alias("model_r2"),
        ).alias("price_estimation"),
        F.struct(churn("logistic_regression").alias("logistic_regression"),
                 churn("random_forest").alias("random_forest")).alias("churn"),
        F.col("ii_hit").alias("item_item_hit_rate"),
        F.col("pop_hit").alias("popularity_baseline_hit_rate"),
    )


METRICS_UPSERT_EXACT_SQL = """
SELECT model, metric, value FROM model_metrics
WHERE model NOT IN (SELECT DISTINCT model FROM metrics_batch)
UNION ALL
SELECT model, metric, value FROM metrics_batch
"""

METRICS_UPSERT_PREFIX_SQL = """
SELECT model, metric, value FROM model_metrics WHERE NOT starts_with(model, 'sales_forecast')
UNION ALL
SELECT model, metric, value FROM metrics_batch WHERE starts_with(model, 'sales_forecast')
"""

METRIC_LOOKUP_SQL = """
SELECT model, metric,
       CASE WHEN min(v) = max(v) THEN min(v) END AS value,
       coalesce(min(v) <> max(v), false) AS conflict
FROM (SELECT model, metric,
             CASE WHEN lower(CAST(value AS VARCHAR)) = 'nan' THEN NULL ELSE value END AS v
      FROM model_metrics)
GROUP BY model, metric ORDER BY model, metric
"""

MODEL_WINNER_SQL = """
WITH fam AS (
  SELECT * FROM (VALUES ('sales_forecast', 'sales_forecast_', 'sales_forecast_baseline'),
                        ('demand', 'demand_', 'demand_baseline')) AS t(family, prefix, baseline)
),
w AS (
  SELECT f.family, f.prefix, min(m.model) AS winner
  FROM fam f LEFT JOIN (SELECT DISTINCT model FROM model_metrics) m
    ON starts_with(m.model, f.prefix) AND m.model <> f.baseline
  GROUP BY f.family, f.prefix
)
SELECT family, winner, CASE WHEN winner IS NOT NULL THEN substr(winner, length(prefix) + 1) END AS model_name
FROM w ORDER BY family DESC
"""

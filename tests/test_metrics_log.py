import pytest

from tests.compare import assert_matches_sql, data_dir
from tillroll.operators import metrics
from tillroll.plans import metrics_jobs

FOLDERS = ["sf0.001", "odd"]

CASES = [
    (metrics_jobs.metrics_upsert_exact, metrics.METRICS_UPSERT_EXACT_SQL),
    (metrics_jobs.metrics_upsert_prefix, metrics.METRICS_UPSERT_PREFIX_SQL),
    (metrics_jobs.metric_lookup, metrics.METRIC_LOOKUP_SQL),
    (metrics_jobs.model_winner, metrics.MODEL_WINNER_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_scoreboard(spark):
    d = data_dir("sf0.001")
    row = metrics_jobs.model_scores_mart(spark, d).collect()
    assert len(row) == 1
    r = row[0]
    assert r.sales_forecast.model_name == "random_forest"
    assert r.sales_forecast.baseline_mae is not None
    # demand_random_forest MAE has a second row with NaN: NaN counts as missing
    assert r.demand_prediction.model_mae == pytest.approx(205.2286)
    assert r.demand_prediction.baseline_mae == pytest.approx(257.6575)
    assert r.churn.logistic_regression.precision is not None


def test_steps_that_merge_at_the_same_time(spark):
    d = data_dir("sf0.001")
    log = metrics_jobs.metrics_log(spark, d).collect()
    batch = metrics_jobs.metrics_log(spark, d, "metrics_batch").collect()
    prefixes = [p for p in metrics_jobs.FAMILY_PREFIXES if any(r.model.startswith(p) for r in batch)]
    names = {r.model for r in batch if not r.model.startswith(tuple(metrics_jobs.FAMILY_PREFIXES))}
    expected = [r for r in log if not r.model.startswith(tuple(prefixes)) and r.model not in names] + batch
    got = metrics_jobs.metrics_merge_run(spark, d).collect()
    assert sorted(map(str, got)) == sorted(map(str, expected)) and len(got) != len(log)


def test_later_changes_replace_earlier_ones(spark):
    log = spark.createDataFrame([("demand_a", "MAE", 1.0), ("x", "MAE", float("nan")), ("x", "MAE", 2.0), ("xy", "MAE", 3.0)], "model string, metric string, value double")
    changes = [("demand_b", "MAE", 4.0, "demand_", "1"), ("x", "F1", 5.0, None, "2"), ("demand_c", "MAE", 6.0, "demand_", "3"), ("x", "F1", 7.0, None, "4"), ("x", "R2", 7.0, None, "4")]
    merged = metrics.apply_changes(log, spark.createDataFrame(changes, metrics.CHANGES_SCHEMA))
    assert sorted(map(tuple, merged.collect())) == [("demand_c", "MAE", 6.0), ("x", "F1", 7.0), ("x", "R2", 7.0), ("xy", "MAE", 3.0)]

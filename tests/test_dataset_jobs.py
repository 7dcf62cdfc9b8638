"""Training-set and forecast-metric jobs: SQL statements where the result
is fixed, properties where it is a seeded choice."""

import pytest
from pyspark.sql import functions as F

from barkit.plans import dataset_jobs as dj
from barkit.plans import metric_jobs as mj
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (dj.time_series_folds, dj.TIME_SERIES_FOLDS_SQL, ["symbol", "fold", "bar_date"]),
    (dj.chronological_split, dj.CHRONOLOGICAL_SPLIT_SQL, ["scenario_id", "symbol", "bar_date"]),
    (dj.sequence_windows, dj.SEQUENCE_WINDOWS_SQL, ["symbol", "bar_date"]),
    (dj.future_business_days, dj.FUTURE_BUSINESS_DAYS_SQL, ["symbol", "bar_date"]),
    (mj.regression_errors, mj.REGRESSION_ERRORS_SQL, ["symbol"]),
    (mj.forecast_correlation, mj.FORECAST_CORRELATION_SQL, ["symbol"]),
    (mj.volatility_forecast_losses, mj.VOLATILITY_FORECAST_LOSSES_SQL, ["symbol"]),
    (mj.anova_selection, mj.ANOVA_SELECTION_SQL, ["feature"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, keys):
    tables = request.getfixturevalue(which)
    got = spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, keys, rel=1e-7)


def test_seeded_shuffle_is_a_reproducible_permutation(spark, odd):
    a = dj.seeded_shuffle(spark, odd, seed=3)
    b = dj.seeded_shuffle(spark.createDataFrame(a.rdd, a.schema).sparkSession, odd, seed=3)
    per = a.groupBy("symbol").agg(F.count("*").alias("n"), F.min("position").alias("lo"),
                                  F.max("position").alias("hi"), F.countDistinct("position").alias("d"))
    assert per.filter((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0
    assert a.exceptAll(b).count() == 0
    in_order = a.withColumn("r", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("symbol").orderBy("bar_date")) - 1)
    assert in_order.filter(F.col("r") != F.col("position")).count() > 0
    other = dj.seeded_shuffle(spark, odd, seed=4)
    assert a.join(other, ["symbol", "bar_date"]).filter(a.position != other.position).count() > 0


def test_param_candidates(spark, sf001):
    trials = dj.param_candidates(spark, sf001)
    counts = {r["model"]: r["n"] for r in trials.groupBy("model").agg(F.count("*").alias("n")).collect()}
    assert counts == {"boosted": 729, "forest": 72, "tuned": 50}
    ids = trials.groupBy("model").agg(F.min("trial_id").alias("lo"), F.max("trial_id").alias("hi")).collect()
    assert all(r["lo"] == 0 and r["hi"] == counts[r["model"]] - 1 for r in ids)
    grid = trials.filter("model = 'boosted'").select(F.to_json("params").alias("p")).distinct().count()
    assert grid == 729
    first = trials.filter("model = 'boosted' AND trial_id = 0").first()["params"]
    assert first == {"column_fraction": 0.6, "learning_rate": 0.02, "max_depth": 3.0, "min_gain": 0.0,
                     "n_trees": 100.0, "row_fraction": 0.6}
    second = trials.filter("model = 'boosted' AND trial_id = 1").first()["params"]
    assert second["row_fraction"] == 0.75 and second["column_fraction"] == 0.6
    tuned = trials.filter("model = 'tuned'").select(F.explode("params").alias("k", "v"))
    bounds = {"learning_rate": (0.01, 0.3), "max_depth": (2, 12), "n_trees": (50, 600), "row_fraction": (0.5, 1.0)}
    for k, (lo, hi) in bounds.items():
        vals = [r["v"] for r in tuned.filter(F.col("k") == k).collect()]
        assert len(vals) == 50 and all(lo <= v <= hi for v in vals)
    assert all(v % 50 == 0 for v in [r["v"] for r in tuned.filter("k = 'n_trees'").collect()])
    again = dj.param_candidates(spark, sf001)
    assert trials.select("model", "trial_id", F.to_json("params")).exceptAll(
        again.select("model", "trial_id", F.to_json("params"))).count() == 0

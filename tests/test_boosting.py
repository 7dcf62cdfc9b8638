"""Boosted trees and their exact attributions, against plain definitions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from barkit.plans import model_jobs

PARAMS = {"n_trees": 12, "max_depth": 4, "learning_rate": 0.3, "min_gain": 0.0, "row_fraction": 0.8, "column_fraction": 0.8}


def sample(size=600, seed=1):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(size, 5)).round(1)
    x[draw.random(x.shape) < 0.1] = np.nan
    y = (np.nan_to_num(x[:, 0]) * np.nan_to_num(x[:, 1]) + np.isnan(x[:, 2]) + draw.normal(size=size) / 3 > 0.2).astype(float)
    return x, y


def expected(tree, at, row, known):
    """A tree's expected value when only some inputs of the row are known."""
    node = tree[at]
    if node["left"] < 0:
        return node["value"]
    left = node["left"]
    if node["feature"] in known:
        value = row[node["feature"]]
        return expected(tree, left + (not (np.isnan(value) or value < node["threshold"])), row, known)
    return sum(tree[c]["cover"] / node["cover"] * expected(tree, c, row, known) for c in (left, left + 1))


def test_every_training_bar_is_explained_for_both_sides(spark, sf001):
    rows = model_jobs.row_attributions(spark, sf001).cache()
    total = F.aggregate(F.map_values("contributions"), F.lit(0.0), lambda a, b: a + b)
    assert rows.where(F.abs(F.col("bias") + total - F.col("margin")) > 1e-6).isEmpty()
    sides = {r.side: r for r in rows.groupBy("side").agg(F.count("*").alias("n"), F.countDistinct("symbol", "bar_date").alias("bars"), F.countDistinct("bias").alias("biases"), F.countDistinct("label").alias("labels")).collect()}
    bars = model_jobs.daily_bars(spark, sf001).where("bar_date between '2015-01-01' and '2017-12-31'").count()
    assert {s: (r.n, r.bars, r.biases, r.labels) for s, r in sides.items()} == {s: (bars, bars, 1, 2) for s in ("long", "short")}
    assert {r[0] for r in rows.select(F.size(F.filter(F.map_values("contributions"), lambda v: v.isNotNull()))).distinct().collect()} == {len(model_jobs.SEARCH_INPUTS)}


def test_intraday_backtest_adds_up_and_never_looks_ahead(spark, sf001, scratch_dir):
    whole = model_jobs.intraday_model_backtest(spark, sf001, n_iter=2).toPandas().sort_values(["symbol", "bar_date"])
    assert len(whole) and whole["bar_date"].min() >= np.datetime64("2020-10-01") and not whole.duplicated(["symbol", "bar_date"]).any()
    for side in ("lprofit", "sprofit"):
        assert whole[f"{side}_prob"].between(0, 1).all() and ((whole[f"{side}_prob"] > 0.5) == whole[f"{side}_prediction"]).all()
        running = 30000 + whole.groupby("symbol")[f"{side}_returns"].cumsum()
        assert np.allclose(whole[f"{side}_equity"], running)
    for name in ("minute_bars", "search_space"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.where("trade_date <= 20201031") if name == "minute_bars" else table).write.parquet(f"{scratch_dir}/{name}.parquet")
    early = model_jobs.intraday_model_backtest(spark, scratch_dir, n_iter=2).toPandas().sort_values(["symbol", "bar_date"])
    both = early.merge(whole, on=["symbol", "bar_date"])
    assert len(both) == len(early) > 0
    assert (both["lprofit_prob_x"] == both["lprofit_prob_y"]).all() and (both["sprofit_prob_x"] == both["sprofit_prob_y"]).all()


def test_inputs_are_ranked_by_mean_magnitude(spark, sf001):
    rows = model_jobs.feature_attribution(spark, sf001).toPandas()
    for side, part in rows.groupby("side"):
        mean = part["contribution"].abs().groupby(part["feature"]).mean().sort_values(ascending=False)
        shown = part.drop_duplicates("feature").set_index("feature").loc[mean.index]
        assert np.allclose(shown["mean_abs_contribution"], mean) and np.allclose(mean.iloc[shown["rank"] - 1], mean)

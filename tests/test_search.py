"""Seeded random search: the weighted AUC against a pair count over the
expanded rows, the choice of the best candidate, and a whole run over a
small tables folder of random-walk bars."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from barkit.ml import search
from barkit.operators import metrics
from barkit.plans import model_jobs
from barkit.sources.tables import newest_run
from tests.built_tables import write_model_tables


def test_weighted_roc_auc_matches_expanded_pair_count(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(3):
        for _ in range(50):
            score = float(np.round(rng.random(), 1))  # rounded: many tied scores
            rows.append((g, score, float(rng.integers(0, 4)), float(rng.integers(0, 4))))
    rows.append((0, 0.99999, 0.0, 0.0))  # a row standing for nobody
    rows.append((3, 0.5, 2.0, 0.0))  # a group with positives only
    df = spark.createDataFrame(rows, "g int, score double, w1 double, w0 double")
    got = {r["g"]: r["auc"] for r in metrics.weighted_roc_auc(df, ["g"], "score", "w1", "w0").collect()}
    for g in range(3):
        pos = [s for gg, s, w1, _ in rows if gg == g for _ in range(int(w1))]
        neg = [s for gg, s, _, w0 in rows if gg == g for _ in range(int(w0))]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))
    assert got[3] is None


def test_best_candidate_prefers_high_score_then_small_id(spark):
    rows = [
        ("a", 7, 0.61), ("a", 3, 0.61), ("a", 9, 0.55),  # tie on score: smaller id wins
        ("b", 2, None), ("b", 5, 0.40),  # a null score ranks last
        ("c", 4, None),  # only a null score: still one pick
    ]
    df = spark.createDataFrame(rows, "period string, trial_id int, auc double")
    got = {r["period"]: (r["trial_id"], r["auc"]) for r in metrics.best_candidate(df, ["period"]).collect()}
    assert got == {"a": (3, 0.61), "b": (5, 0.40), "c": (4, None)}


def test_random_search_predicts_every_test_bar_with_a_drawn_candidate(spark, scratch_dir):
    days, period = write_model_tables(spark, scratch_dir)
    results = os.path.join(scratch_dir, "results")
    out = model_jobs.random_search(spark, scratch_dir, n_iter=3, out_dir=results)
    assert out.columns == ["scenario_id", "symbol", "bar_date", "side", "trial_id", "cv_auc", "prob", "cls"]
    found = out.collect()
    # every test bar of both contracts, for both scenarios and both sides, exactly once
    test_days = [d for d in days if period[2] <= d <= period[3]]
    assert len(found) == len({r[:4] for r in found}) == len(test_days) * 2 * 2 * 2
    assert all(0 < r.prob < 1 and r.cls == (r.prob > 0.5) for r in found)
    # all five folds of every candidate are stored, and the best mean won
    scores = spark.read.parquet(newest_run(spark, "search_scores_0", results)).toPandas()
    assert len(scores) == 3 * 5 * 2 and sorted(scores["fold"].unique()) == [0, 1, 2, 3, 4]
    means = scores.groupby(["side", "trial_id"])["auc"].mean()
    for side in ("long", "short"):
        (pick,) = {(r.trial_id, r.cv_auc) for r in found if r.side == side}
        assert pick == (means[side].idxmax(), pytest.approx(means[side].max()))


def test_folds_are_the_expanding_ones_of_each_series(spark):
    start = dt.date(2020, 1, 1)
    rows = [(s, start + dt.timedelta(days=i)) for s, n in (("A", 17), ("B", 3), ("C", 6)) for i in range(n)]
    found = search.with_folds(spark.createDataFrame(rows, "symbol string, bar_date date"), [], 5).orderBy("symbol", "bar_date").collect()
    folds = {s: [r.fold for r in found if r.symbol == s] for s in "ABC"}
    # the last five blocks of size n // 6; a series shorter than that only trains
    assert folds == {"A": [-1] * 7 + [f for f in range(5) for _ in range(2)], "B": [-1] * 3, "C": [-1, 0, 1, 2, 3, 4]}

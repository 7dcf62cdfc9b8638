"""Time-ordered validation: AUCs from one shared ranking against a pair
count, and a run over a small tables folder (one AUC per scenario and
expanding fold, and the fold -1 row as their mean)."""

import itertools

import numpy as np
import pytest

from barkit.operators import metrics
from barkit.plans import model_jobs
from tests.built_tables import write_model_tables


def test_time_series_cv_one_row_per_fold_and_the_mean(spark, scratch_dir):
    write_model_tables(spark, scratch_dir)
    out = model_jobs.time_series_cv(spark, scratch_dir)
    assert out.columns == ["scenario_id", "fold", "auc"]
    by_scenario: dict[int, dict[int, float | None]] = {}
    for r in out.collect():
        folds = by_scenario.setdefault(r["scenario_id"], {})
        assert r["fold"] not in folds  # (scenario_id, fold) is a key
        folds[r["fold"]] = r["auc"]
    assert set(by_scenario) == {1, 2}
    for folds in by_scenario.values():
        assert set(folds) == {-1, 0, 1, 2, 3, 4}
        known = [folds[f] for f in range(5) if folds[f] is not None]
        assert known and all(0.0 <= a <= 1.0 for a in known)
        assert folds[-1] == pytest.approx(sum(known) / len(known))


def test_a_bar_is_stored_once_a_period_for_all_folds_and_scenarios(spark, scratch_dir, monkeypatch):
    write_model_tables(spark, scratch_dir)
    base, scen = model_jobs._base(spark, scratch_dir)
    stored = []
    monkeypatch.setattr(model_jobs, "cut_lineage", lambda rows: stored.append(rows) or rows)
    assert model_jobs.fold_aucs(base, scen, "lprofit_ind").count() == 10
    (rows,) = stored
    assert rows.count() == rows.select(*model_jobs.models.PERIOD, "symbol", "bar_date").distinct().count() > 0


def test_shared_mid_ranks_give_each_groups_pair_count_auc(spark):
    rng = np.random.default_rng(7)
    bars = {(p, b): float(np.round(rng.random(), 1)) for p in range(2) for b in range(40)}  # rounded: ties
    bars[(1, 40)] = 0.0  # the lowest possible score
    bars[(1, 41)] = 1.0  # the highest, beyond the last bucket's lower edge
    scored = spark.createDataFrame([(p, b, s) for (p, b), s in bars.items()], "period int, bar int, score double")
    labels = []
    for sid in range(6):
        p = sid % 2
        for (pp, b) in bars:
            if pp == p:
                labels.append((sid, p, b, int(rng.random() < 0.3 + 0.1 * sid)))
    labels.append((6, 0, 0, 1))  # a scenario with one class only
    lab = spark.createDataFrame(labels, "scenario_id int, period int, bar int, label int")
    ranked = metrics.mid_ranks(scored, ["period"])
    got = {r["scenario_id"]: r["auc"] for r in metrics.rank_sum_auc(ranked.join(lab, ["period", "bar"]), ["scenario_id"]).collect()}
    for sid in range(6):
        rows = [(bars[(p, b)], y) for s_, p, b, y in labels if s_ == sid]
        pos = [x for x, y in rows if y == 1]
        neg = [x for x, y in rows if y == 0]
        wins = sum(1.0 if a > c else 0.5 if a == c else 0.0 for a, c in itertools.product(pos, neg))
        assert got[sid] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    assert got[6] is None

"""Models and pattern codes on small inputs built here, with planted
signals, brute-force checks and hand-worked bars."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barkit.ml import naive_bayes, regimes, seasonal
from barkit.operators import metrics


def test_roc_auc_matches_pair_count(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(3):
        for _ in range(60):
            y = int(rng.random() < 0.4)
            score = float(np.round(rng.random() * (1.3 if y else 1.0), 1))  # rounded: many ties
            rows.append((g, y, min(score, 1.0)))
    rows.append((3, 1, 0.5))  # a group with one class only
    df = spark.createDataFrame(rows, "g int, label int, score double")
    got = {r["g"]: r for r in metrics.roc_auc(df, ["g"]).collect()}
    for g in range(3):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert got[g]["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
        assert (got[g]["n_pos"], got[g]["n_neg"]) == (len(pos), len(neg))
    assert got[3]["auc"] is None


def test_naive_bayes_recovers_planted_signal_and_weights(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        y = i % 2
        rows.append((0, y, float(rng.normal(2.0 * y, 1.0)), float(rng.normal(0, 1))))
    df = spark.createDataFrame(rows, "g int, label int, x1 double, x2 double")
    model = naive_bayes.fit(df, ["g"], ["x1", "x2"])
    scored = naive_bayes.score(df, model, ["g"], ["x1", "x2"])
    auc = metrics.roc_auc(scored, ["g"]).first()["auc"]
    assert auc > 0.8
    weighted = df.withColumns({"w1": F.col("label").cast("double"), "w0": (1 - F.col("label")).cast("double")})
    wmodel = naive_bayes.fit_weighted(weighted, ["g"], ["x1", "x2"], "w1", "w0")
    a = naive_bayes.score(df, model, ["g"], ["x1", "x2"]).select("score").collect()
    b = naive_bayes.score(df, wmodel, ["g"], ["x1", "x2"]).select("score").collect()
    assert all(math.isclose(x[0], y[0], rel_tol=1e-6, abs_tol=1e-9) for x, y in zip(a, b))


def test_regimes_recover_planted_clusters(spark):
    rng = np.random.default_rng(2)
    centres = [10.0, 50.0, 100.0, 200.0]
    rows = []
    day = dt.date(2020, 1, 1)
    for i in range(200):
        c = centres[i % 4]
        p = c + rng.normal(0, 0.5)
        rows.append(("AAA", day + dt.timedelta(days=i), p, p + 0.2, p - 0.2, p, c * 10))
    rows.append(("AAA", day + dt.timedelta(days=500), 10.0, 10.2, 9.8, 10.0, None))  # missing volume: left out
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, close double, volume double")
    out = {r["bar_date"]: r["regime"] for r in regimes.market_regimes(bars).collect()}
    assert len(out) == 200
    for k in range(4):
        labels = {out[day + dt.timedelta(days=i)] for i in range(k, 200, 4)}
        assert len(labels) == 1
    assert len(set(out.values())) == 4


def test_seasonal_forecast_follows_planted_trend_and_week(spark):
    start = dt.date(2018, 1, 1)
    rows = []
    for i in range(900):
        d = start + dt.timedelta(days=i)
        if d.weekday() < 5:
            rows.append(("AAA", d, 100 + 0.05 * i + (2.0 if d.weekday() == 0 else 0.0)))
    history = spark.createDataFrame(rows, "symbol string, bar_date date, close double")
    future = spark.createDataFrame([("AAA", start + dt.timedelta(days=903))], "symbol string, bar_date date")
    out = seasonal.seasonal_forecast(history, future).collect()
    fitted = [r for r in out if r["actual"] is not None]
    err = np.mean([abs(r["forecast"] - r["actual"]) for r in fitted])
    assert err < 1.0
    nxt = [r for r in out if r["actual"] is None][0]
    assert nxt["forecast"] == pytest.approx(100 + 0.05 * 903, abs=2.5)


def _bars(spark, ohlc):
    day = dt.date(2021, 1, 1)
    rows = [("AAA", day + dt.timedelta(days=i), *map(float, r)) for i, r in enumerate(ohlc)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, close double")

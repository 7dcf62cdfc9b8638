"""Intraday jobs against their plain-SQL statements, and hand-made days."""

import datetime as dt

import pytest

from barkit.operators import replay
from barkit.plans import intraday_jobs as jobs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (jobs.session_features, jobs.SESSION_FEATURES_SQL, ["symbol", "bar_date"]),
    (jobs.intraday_replay, jobs.INTRADAY_REPLAY_SQL, ["symbol", "scenario_id", "call_date"]),
    (jobs.replay_trade_stats, jobs.REPLAY_TRADE_STATS_SQL, ["symbol", "scenario_id"]),
    (jobs.opening_volatility, jobs.OPENING_VOLATILITY_SQL, ["symbol", "phase"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_intraday_job_matches_sql(spark, request, scratch_dir, which, job, sql, keys):
    tables = request.getfixturevalue(which)
    if "out_dir" in job.__code__.co_varnames:
        got = spark_frame(job(spark, tables, out_dir=scratch_dir))
    else:
        got = spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, keys)


def _minute_rows(day, rows):
    out = []
    for hhmm, o, h, low, c in rows:
        ts = dt.datetime(day.year, day.month, day.day, hhmm // 100, hhmm % 100)
        out.append(("AAA", int(day.strftime("%Y%m%d")), hhmm, ts, float(o), float(h), float(low), float(c)))
    return out


def test_barrier_rules(spark):
    d1, d2, d3 = dt.date(2020, 1, 6), dt.date(2020, 1, 7), dt.date(2020, 1, 8)
    rows = (
        # day 1: both barriers in one minute -> the stop wins for a long
        _minute_rows(d1, [(900, 50, 50, 50, 50), (901, 100, 100, 100, 100), (902, 100, 101, 98, 99)])
        # day 2: opens through the target -> exit at the open
        + _minute_rows(d2, [(905, 100, 100, 100, 100), (1000, 101, 101.5, 100.9, 101)])
        # day 3: no touch, last minute before the cutoff closes; later minutes ignored
        + _minute_rows(d3, [(930, 100, 100, 100, 100), (1514, 100.2, 100.3, 100.1, 100.25), (1515, 90, 90, 90, 90)])
    )
    minutes = spark.createDataFrame(rows, "symbol string, trade_date int, hhmm int, ts timestamp_ntz, open double, high double, low double, close double")
    calls = spark.createDataFrame(
        [("AAA", d1, 1, "long"), ("AAA", d2, 1, "long"), ("AAA", d3, 1, "short")],
        "symbol string, call_date date, scenario_id long, side string",
    )
    trades = {r["call_date"]: r for r in replay.replay_trades(replay.day_exits(minutes), calls).collect()}
    assert trades[d1]["exit_reason"] == "stop" and trades[d1]["exit_price"] == pytest.approx(99.0)
    assert trades[d1]["entry_price"] == 100
    assert trades[d2]["exit_reason"] == "target" and trades[d2]["exit_price"] == 101
    assert trades[d3]["exit_reason"] == "time" and trades[d3]["exit_price"] == 100.25
    assert trades[d3]["pnl"] == pytest.approx(-0.25)


def test_streaks(spark):
    t0 = dt.datetime(2020, 1, 1, 9, 1)
    pnl = [1.0, 2.0, -1.0, 0.0, 3.0, 4.0, 5.0, -2.0, -3.0]
    rows = [("AAA", 1, t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=i, minutes=10), p) for i, p in enumerate(pnl)]
    trades = spark.createDataFrame(rows, "symbol string, scenario_id long, entry_ts timestamp_ntz, exit_ts timestamp_ntz, pnl double")
    r = replay.trade_stats(trades).first()
    assert (r["n_trades"], r["wins"], r["losses"]) == (9, 5, 3)
    assert (r["longest_win_streak"], r["longest_loss_streak"]) == (3, 2)
    assert r["mean_hold_minutes"] == 10.0

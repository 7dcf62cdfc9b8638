"""Ingest and roll-up jobs against their plain-SQL statements."""

import pytest

from barkit.plans import bar_jobs as jobs
from barkit.sources.tables import newest_run
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (jobs.minute_bar_ingest, jobs.MINUTE_BAR_INGEST_SQL, ["symbol", "ts"]),
    (jobs.daily_bars_from_minutes, jobs.DAILY_BARS_FROM_MINUTES_SQL, ["symbol", "bar_date"]),
    (jobs.hourly_bars_from_minutes, jobs.HOURLY_BARS_FROM_MINUTES_SQL, ["symbol", "ts"]),
    (jobs.session_daily_bars, jobs.SESSION_DAILY_BARS_SQL, ["symbol", "bar_date"]),
    (jobs.stamped_daily_bars, jobs.STAMPED_DAILY_BARS_SQL, ["symbol", "bar_date"]),
    (jobs.stamped_hourly_bars, jobs.STAMPED_HOURLY_BARS_SQL, ["symbol", "ts"]),
    (jobs.daily_bar_ingest, jobs.DAILY_BAR_INGEST_SQL, ["symbol", "bar_date"]),
    (jobs.adjusted_daily_bars, jobs.ADJUSTED_DAILY_BARS_SQL, ["symbol", "bar_date"]),
    (jobs.instrument_master, jobs.INSTRUMENT_MASTER_SQL, ["symbol"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bar_job_matches_sql(spark, request, scratch_dir, which, job, sql, keys):
    tables = request.getfixturevalue(which)
    got = spark_frame(job(spark, tables, out_dir=scratch_dir)) if "out_dir" in job.__code__.co_varnames else spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, keys)


def test_rerun_is_idempotent(spark, sf001, scratch_dir):
    first = jobs.minute_bar_ingest(spark, sf001, out_dir=scratch_dir).count()
    second = jobs.minute_bar_ingest(spark, sf001, out_dir=scratch_dir).count()
    assert first == second


def test_hourly_volume_adds_up_to_daily(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    hourly = jobs.hourly_bars_from_minutes(spark, sf001, out_dir=scratch_dir)
    daily = jobs.daily_bars_from_minutes(spark, sf001, out_dir=scratch_dir)
    per_day = hourly.groupBy("symbol", F.to_date("ts").alias("bar_date")).agg(F.sum("volume").alias("v"))
    diff = per_day.join(daily, ["symbol", "bar_date"], "full").filter(
        F.col("v").isNull() | F.col("volume").isNull() | (F.abs(F.col("v") - F.col("volume")) > 1e-6)
    )
    assert diff.count() == 0


def test_quarantine_has_reasons(spark, odd, scratch_dir):
    assert newest_run(spark, "minute_bars_quarantine", scratch_dir) is None
    jobs.minute_bar_ingest(spark, odd, out_dir=scratch_dir)
    q = spark.read.parquet(newest_run(spark, "minute_bars_quarantine", scratch_dir))
    assert q.count() > 0
    assert q.filter("reason IS NULL").count() == 0

"""Series jobs against their plain-SQL statements."""

import pytest

from barkit.plans import series_jobs as jobs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (jobs.price_sma_signals, jobs.PRICE_SMA_SIGNALS_SQL, ["symbol", "bar_date", "n"]),
    (jobs.sma_crossover_signals, jobs.SMA_CROSSOVER_SIGNALS_SQL, ["symbol", "bar_date"]),
    (jobs.position_value, jobs.POSITION_VALUE_SQL, ["symbol", "bar_date"]),
    (jobs.drawdown_profile, jobs.DRAWDOWN_PROFILE_SQL, ["symbol", "bar_date"]),
    (jobs.sharpe_ratio, jobs.SHARPE_RATIO_SQL, ["symbol"]),
    (jobs.rolling_demean, jobs.ROLLING_DEMEAN_SQL, ["symbol", "bar_date"]),
    (jobs.rolling_zscore, jobs.ROLLING_ZSCORE_SQL, ["symbol", "bar_date"]),
    (jobs.pct_change, jobs.PCT_CHANGE_SQL, ["symbol", "bar_date"]),
    (jobs.trailing_volatility, jobs.TRAILING_VOLATILITY_SQL, ["symbol", "bar_date"]),
    (jobs.robust_scale, jobs.ROBUST_SCALE_SQL, ["symbol", "bar_date"]),
    (jobs.instrument_pair_correlation, jobs.INSTRUMENT_PAIR_CORRELATION_SQL, ["symbol_a", "symbol_b"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_job_matches_sql(spark, request, which, job, sql, keys):
    tables = request.getfixturevalue(which)
    got = spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, keys)


def test_robust_scale_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from barkit.operators.transforms import robust_scale_inverse
    from barkit.plans.inputs import daily_bars

    scaled = jobs.robust_scale(spark, sf001).join(daily_bars(spark, sf001), ["symbol", "bar_date"])
    back = scaled.withColumn("back", robust_scale_inverse("scaled"))
    assert back.filter(F.abs(F.col("back") - F.col("close")) > 1e-9 * F.abs(F.col("close"))).count() == 0

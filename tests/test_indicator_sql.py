"""Indicator tables against their plain-SQL statements, on the clean tables
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from barkit.plans import indicator_jobs as jobs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (jobs.sma_table, jobs.SMA_SQL),
    (jobs.momentum_table, jobs.MOMENTUM_SQL),
    (jobs.rate_of_change_table, jobs.RATE_OF_CHANGE_SQL),
    (jobs.bollinger_table, jobs.BOLLINGER_SQL),
    (jobs.pivot_points_table, jobs.PIVOT_POINTS_SQL),
    (jobs.stoch_single_bar_table, jobs.STOCH_SINGLE_BAR_SQL),
    (jobs.stoch_k_d_table, jobs.STOCH_K_D_SQL),
    (jobs.stoch_slow_sma_table, jobs.STOCH_SLOW_SMA_SQL),
    (jobs.vortex_table, jobs.VORTEX_SQL),
    (jobs.kst_table, jobs.KST_SQL),
    (jobs.accdist_roc_table, jobs.ACCDIST_ROC_SQL),
    (jobs.money_flow_table, jobs.MONEY_FLOW_SQL),
    (jobs.obv_mean_table, jobs.OBV_MEAN_SQL),
    (jobs.force_index_table, jobs.FORCE_INDEX_SQL),
    (jobs.ease_of_movement_table, jobs.EASE_OF_MOVEMENT_SQL),
    (jobs.cci_zscore_table, jobs.CCI_ZSCORE_SQL),
    (jobs.keltner_table, jobs.KELTNER_SQL),
    (jobs.ultimate_oscillator_table, jobs.ULTIMATE_OSCILLATOR_SQL),
    (jobs.donchian_width_table, jobs.DONCHIAN_WIDTH_SQL),
    (jobs.rolling_std_table, jobs.ROLLING_STD_SQL),
    (jobs.cci_table, jobs.CCI_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_indicator_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    got = spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, ["symbol", "bar_date"], rel=1e-7, abs_=1e-9)

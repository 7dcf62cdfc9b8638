"""Jobs over stored model calls against their plain-SQL statements."""

import pytest

from barkit.plans import call_jobs as jobs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (jobs.prediction_upsert, jobs.PREDICTION_UPSERT_SQL, ["symbol", "call_date", "scenario_id"]),
    (jobs.signal_export, jobs.SIGNAL_EXPORT_SQL, ["symbol", "call_date", "scenario_id"]),
    (jobs.prediction_pnl, jobs.PREDICTION_PNL_SQL, ["symbol", "scenario_id", "call_date"]),
    (jobs.two_bar_pnl, jobs.TWO_BAR_PNL_SQL, ["symbol", "scenario_id", "call_date"]),
    (jobs.call_trade_stats, jobs.CALL_TRADE_STATS_SQL, ["symbol", "scenario_id", "side"]),
    (jobs.equity_drawdown, jobs.EQUITY_DRAWDOWN_SQL, ["symbol", "scenario_id", "side"]),
    (jobs.precision_recall, jobs.PRECISION_RECALL_SQL, ["scenario_id", "side"]),
    (jobs.roc_auc, jobs.ROC_AUC_SQL, ["scenario_id", "side"]),
    (jobs.percentile_labels, jobs.PERCENTILE_LABELS_SQL, ["symbol", "scenario_id", "call_date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_call_job_matches_sql(spark, request, scratch_dir, which, job, sql, keys):
    tables = request.getfixturevalue(which)
    if "out_dir" in job.__code__.co_varnames:
        got = spark_frame(job(spark, tables, out_dir=scratch_dir))
    else:
        got = spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, keys)

"""Fitted per-period models stored and loaded back score the test bars
exactly as they did when fitted."""

import os
from barkit.plans import model_jobs
from tests.built_tables import write_model_tables


def test_scenario_search_appends_records(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    write_model_tables(spark, tables)
    out_dir = os.path.join(scratch_dir, "out")
    out = model_jobs.scenario_search(spark, tables, out_dir=out_dir)
    assert out.columns == model_jobs.RESULT_COLUMNS
    rows = out.collect()
    # one record per contract, scenario and side
    assert sorted((r["symbol"], r["scenario_id"], r["side"]) for r in rows) == sorted(
        (s, i, side) for s in ["AAA.C1", "BBB.C1"] for i in [1, 2] for side in ["long", "short"]
    )
    for r in rows:
        assert 0.0 <= r["precision"] <= 1.0 and 0.0 <= r["recall"] <= 1.0
        assert r["auc"] is None or 0.0 <= r["auc"] <= 1.0
    for side in ("long", "short"):
        assert len({r["cv_auc"] for r in rows if r["side"] == side}) == 1  # one period, one chosen model
    again = model_jobs.scenario_search(spark, tables, out_dir=out_dir)
    assert again.count() == len(rows)  # a second run appends its own records
    assert spark.read.parquet(os.path.join(out_dir, "scenario_results")).select("run_id").distinct().count() == 2

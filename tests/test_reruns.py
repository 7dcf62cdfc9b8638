"""Table builds run again on other input, and model inputs without look-ahead."""

import os

import pytest
from pyspark.sql import functions as F

from barkit.ml.features import FEATURE_COLUMNS, feature_table
from barkit.plans import bar_jobs, label_jobs
from barkit.plans.inputs import daily_bars
from tests.conftest import data_root


@pytest.mark.parametrize("job", [label_jobs.label_table_build, bar_jobs.daily_bar_ingest, bar_jobs.stamped_daily_bars])
def test_a_second_run_returns_only_its_own_rows(spark, sf001, scratch_dir, job):
    other = os.path.join(data_root(), "sf0.001")
    first = job(spark, sf001, out_dir=os.path.join(scratch_dir, "shared"))
    n_first = first.count()
    second = job(spark, other, out_dir=os.path.join(scratch_dir, "shared"))
    fresh = job(spark, other, out_dir=os.path.join(scratch_dir, "fresh"))
    assert second.exceptAll(fresh).isEmpty() and fresh.exceptAll(second).isEmpty()
    assert first.count() == n_first


def test_later_bars_do_not_change_earlier_features(spark):
    bars = daily_bars(spark, os.path.join(data_root(), "sf0.001"))
    symbol = bars.agg(F.min("symbol")).first()[0]
    bars = bars.where((F.col("symbol") == symbol) & (F.col("bar_date") < "2012-09-01"))
    later = F.col("bar_date") > "2012-03-01"
    changed = bars.withColumns({c: F.when(later, F.col(c) * 3).otherwise(F.col(c)) for c in ("open", "high", "low", "close")})
    columns = ["bar_date", *FEATURE_COLUMNS, "prev_open_change_pct", "prev_1day_ret"]
    before, after = (feature_table(b, fill_back=False).where(~later).select(*columns).orderBy("bar_date").collect() for b in (bars, changed))
    assert len(before) > 20 and before == after

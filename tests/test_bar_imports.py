"""Bars as they were known on each delivery date, and bars from CSV files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barkit.plans import bar_jobs
from barkit.sources.tables import newest_run, read_table
from tests.oracle import assert_frames_match, spark_frame

BAR = ["symbol", "bar_date", *bar_jobs.OHLCV]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_versions_equal_bars_built_from_what_had_arrived(spark, request, scratch_dir, which):
    tables = request.getfixturevalue(which)
    found = bar_jobs.daily_bar_versions(spark, tables).cache()
    assert found.count() == found.select("symbol", "bar_date", "known_on").distinct().count()
    raw = read_table(spark, tables, "minute_bars")
    days = sorted(r.known_on for r in found.select("known_on").distinct().collect())
    for day in [days[len(days) // 3], days[-1]]:
        folder = os.path.join(scratch_dir, str(day))
        raw.where(F.to_date("received_at") <= F.lit(day)).write.parquet(f"{folder}/minute_bars.parquet")
        wanted = bar_jobs.daily_bars_from_minutes(spark, folder)
        last = found.where(F.col("known_on") <= F.lit(day)).groupBy("symbol", "bar_date").agg(F.max_by(F.struct(*bar_jobs.OHLCV), "version").alias("b"))
        assert_frames_match(spark_frame(last.select("symbol", "bar_date", "b.*").where("open IS NOT NULL")), spark_frame(wanted), ["symbol", "bar_date"])


def test_a_correction_makes_a_version_and_may_take_a_bar_away(spark, scratch_dir):
    at = lambda day: dt.datetime(2020, 3, day, 12)
    rows = [
        ("A", "X", 20200302, 930, 1.0, 2.0, 1.0, 1.5, 5.0, at(2)), (" a", "X", 20200302, 930, 1.0, 2.0, 1.0, 1.7, 5.0, at(3)),
        ("A", "X", 20200302, 930, 1.0, 2.0, 1.0, None, 5.0, at(5)), ("A", "X", 20200302, 1805, 1.0, 2.0, 1.0, 1.5, 5.0, at(6)),
    ]
    spark.createDataFrame(rows, bar_jobs.read_table(spark, os.environ["TEST_DATA_DIR"] + "/odd", "minute_bars").schema).write.parquet(f"{scratch_dir}/minute_bars.parquet")
    found = bar_jobs.daily_bar_versions(spark, scratch_dir).orderBy("version").collect()
    assert [(r.known_on.day, r.version, r.close) for r in found] == [(2, 1, 1.5), (3, 2, 1.7), (5, 3, None)]


# made up for the test
FILES = {
    "a.csv": "Symbol,Date,Open,High,Low,Close,Volume,Note\nA.C1,2020-01-02,1,2,0.5,1.5,10,x\nA.C1,2020-01-03\nA.C1,2020-01-06,1,2,0.5,closed,10,x\nA.C1,2020-01-07,1,2,0.5,NaN,10,x\n",
    "b.csv": 'Close,Date,Note,Volume,Low,High,Open,Symbol\n1.6,2020-01-02,"a, b",11,0.5,2,1,a.c1 \n1.7,2020-01-08,,,0.5,2,1,A.C1\n1.7,soon,,,0.5,2,1,A.C1\n1.8,2020-01-09,,NaN,0.5,2,1,A.C1\n',
}


def test_csv_columns_go_by_name_and_bad_lines_are_set_apart(spark, scratch_dir):
    for name, text in FILES.items():
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "w") as file:
            file.write(text)
    for _ in range(2):  # loading again changes nothing
        found = bar_jobs.import_csv_bars(spark, f"{scratch_dir}/in", scratch_dir).orderBy("bar_date").collect()
        assert [(r.symbol, r.bar_date.day, r.open, r.high, r.low, r.close, r.volume) for r in found] == [
            ("A.C1", 2, 1.0, 2.0, 0.5, 1.6, 11.0), ("A.C1", 8, 1.0, 2.0, 0.5, 1.7, None), ("A.C1", 9, 1.0, 2.0, 0.5, 1.8, None),
        ]
    rejected = spark.read.parquet(newest_run(spark, "csv_bars_quarantine", scratch_dir))
    assert sorted(r.reason for r in rejected.collect()) == ["no date in Date", "text in Close", "wrong number of fields"]

from pyspark.sql import functions as F

from barkit.plans import inputs
from tests.built_tables import write_model_tables


def test_tasks_of_daily_series_grow_in_number_with_the_bars(spark, scratch_dir, monkeypatch):
    days, _ = write_model_tables(spark, scratch_dir)
    monkeypatch.setattr(inputs, "BARS_A_TASK", 50)
    series = inputs.daily_series(spark, scratch_dir)
    assert series.rdd.getNumPartitions() >= 2 * len(days) / 50
    placed = series.withColumn("task", F.spark_partition_id())
    tasks = placed.groupBy("symbol").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks")).collect()
    assert {(r.symbol, r.n, r.tasks) for r in tasks} == {(s, len(days), 1) for s in ("AAA.C1", "BBB.C1")}

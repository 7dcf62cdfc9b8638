"""Clean inputs shared by the jobs: each function reads a raw table from the
tables folder and applies the validation rules of :mod:`barkit.sources`."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from barkit.sources.bars import clean_daily_bars, clean_minutes, clean_stamped_minutes
from barkit.sources.calls import current_calls
from barkit.sources.tables import read_table

BAR_COLUMNS = ("symbol", "bar_date", "open", "high", "low", "close", "volume")
BARS_A_TASK = 200_000


def daily_bars(spark: SparkSession, tables_dir: str, all_columns: bool = False) -> DataFrame:
    """One valid daily bar per (symbol, bar_date)."""
    bars = clean_daily_bars(read_table(spark, tables_dir, "daily_bars"))
    return bars if all_columns else bars.select(*BAR_COLUMNS)


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily bars dealt by contract over enough tasks that each holds a
    bounded number of them: a chain of windows sorts its task's rows many times.
    Many small tasks would be slow, as each prepares the whole chain."""
    rows = read_table(spark, tables_dir, "daily_bars").count()
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows / BARS_A_TASK))
    return daily_bars(spark, tables_dir).repartition(tasks, "symbol")


def minute_bars(spark: SparkSession, tables_dir: str, keep_keys: bool = False) -> DataFrame:
    """Valid minute bars, latest delivery per minute."""
    return clean_minutes(read_table(spark, tables_dir, "minute_bars"), keep_keys=keep_keys)


def stamped_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_stamped_minutes(read_table(spark, tables_dir, "stamped_minutes"))


def scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenarios")


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current model call per (symbol, call_date, scenario_id)."""
    return current_calls(read_table(spark, tables_dir, "daily_predictions"), scenarios(spark, tables_dir))

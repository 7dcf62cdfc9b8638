"""Training-set jobs: folds, date splits, shuffles, sample windows, future
dates and the parameter trials table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.operators import datasets
from barkit.plans.indicator_jobs import with_clean_bars
from barkit.plans.inputs import daily_bars, scenarios
from barkit.sources.tables import read_table

TIME_SERIES_FOLDS_SQL = with_clean_bars("""
t AS (
  SELECT symbol, bar_date, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS t,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM bars
),
f AS (SELECT *, n // 6 AS m, unnest(range(0, 5)) AS fold FROM t)
SELECT symbol, CAST(fold AS INTEGER) AS fold, bar_date,
       CASE WHEN t >= n - (5 - fold) * m THEN 'test' ELSE 'train' END AS role
FROM f WHERE m > 0 AND t < n - (5 - fold) * m + m
""")


def time_series_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over each contract's bars."""
    return daily_bars(spark, tables_dir).transform(datasets.time_series_folds, k=k).select(
        "symbol", F.col("fold").cast("int"), "bar_date", "role"
    )


CHRONOLOGICAL_SPLIT_SQL = with_clean_bars("""
SELECT s.scenario_id, b.symbol, b.bar_date,
       CASE WHEN b.bar_date BETWEEN s.train_start AND s.train_end THEN 'train' ELSE 'test' END AS split
FROM bars b JOIN scenarios s
  ON b.bar_date BETWEEN s.train_start AND s.train_end OR b.bar_date BETWEEN s.test_start AND s.test_end
""")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's bars tagged 'train' or 'test' by every scenario's
    inclusive date ranges."""
    bars = daily_bars(spark, tables_dir).select("symbol", "bar_date")
    return datasets.chronological_split(bars, scenarios(spark, tables_dir)).select(
        "scenario_id", "symbol", "bar_date", "split"
    )


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = 42, before: str = "2017-01-01") -> DataFrame:
    """Training bars (before ``before``) in a reproducible seeded order per
    contract; each row keeps its inputs and target together."""
    train = daily_bars(spark, tables_dir).filter(F.col("bar_date") < F.lit(before).cast("date"))
    return datasets.seeded_permutation(train, seed).select("symbol", "bar_date", "close", "position")


def sequence_windows(spark: SparkSession, tables_dir: str, lookback: int = 30, horizon: int = 5) -> DataFrame:
    """Samples of the previous 30 bars' [close, volume] and the next 5 closes."""
    return datasets.sequence_windows(
        daily_bars(spark, tables_dir), ["close", "volume"], "close", lookback, horizon
    ).select("symbol", "bar_date", "x", "y")


SEQUENCE_WINDOWS_SQL = with_clean_bars("""
c AS (SELECT * FROM bars WHERE volume IS NOT NULL),
w AS (
  SELECT symbol, bar_date,
         list([close, volume]) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x,
         list(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS y
  FROM c
)
SELECT symbol, bar_date, x, y FROM w WHERE len(x) = 30 AND len(y) = 5
""")

FUTURE_BUSINESS_DAYS_SQL = with_clean_bars("""
last AS (SELECT symbol, max(bar_date) AS last FROM bars GROUP BY symbol),
cal AS (
  SELECT symbol, CAST(d AS DATE) AS bar_date,
         row_number() OVER (PARTITION BY symbol ORDER BY d) AS k
  FROM last, unnest(generate_series(last + INTERVAL 1 DAY, last + INTERVAL 30 DAY, INTERVAL 1 DAY)) AS g(d)
  WHERE isodow(d) <= 5
)
SELECT symbol, bar_date, 0 AS is_future FROM bars
UNION ALL
SELECT symbol, bar_date, 1 FROM cal WHERE k <= 15
""")


def future_business_days(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """History dates plus the next n weekdays after each contract's last bar."""
    return datasets.future_business_days(daily_bars(spark, tables_dir), n)


def param_candidates(spark: SparkSession, tables_dir: str, draws: int = 50, seed: int = 7) -> DataFrame:
    """The grid points and seeded draws of the model search space."""
    return datasets.param_candidates(read_table(spark, tables_dir, "search_space"), draws, seed)

"""Label jobs: the label table and the summaries built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.operators import labels
from barkit.plans.indicator_jobs import with_clean_bars
from barkit.plans.inputs import daily_bars
from barkit.sources.tables import run_path, write_table

LABEL_TABLE_COLUMNS = [
    "symbol", "bar_date", "open", "high", "low", "close", "volume",
    "next_nhigh", "next_nlow", "next_nclose",
    "prev_1open", "prev_1high", "prev_1low", "prev_1close",
    "prev_open_change_pct", "prev_1day_ret",
    "long_spread", "short_spread", "long_short_spread_diff",
    "next_nhigh_idx", "next_nlow_idx", "lprofit_ind", "sprofit_ind",
]

# The label table in SQL, horizon 5 and thresholds 2.
LABELS_SQL_BODY = """
f AS (
  SELECT *,
         row_number() OVER w - 1 AS t,
         max(high) OVER fw AS next_nhigh,
         min(low) OVER fw AS next_nlow,
         lead(close, 4) OVER w AS next_nclose,
         lag(open) OVER w AS prev_1open, lag(high) OVER w AS prev_1high,
         lag(low) OVER w AS prev_1low, lag(close) OVER w AS prev_1close,
         100 * open / nullif(lag(close) OVER w, 0) - 100 AS gap,
         100 * lag(close) OVER w / nullif(lag(open) OVER w, 0) - 100 AS prev_1day_ret,
         list(high) OVER fw AS highs, list(low) OVER fw AS lows
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date),
         fw AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
g AS (
  SELECT *,
         CASE WHEN t = 0 THEN lead(gap) OVER (PARTITION BY symbol ORDER BY bar_date) ELSE gap END AS prev_open_change_pct,
         100 * round_even((next_nhigh - open) / nullif(open, 0), 4) AS long_spread,
         100 * round_even((open - next_nlow) / nullif(open, 0), 4) AS short_spread,
         list_position(highs, next_nhigh) - 1 AS next_nhigh_idx,
         list_position(lows, next_nlow) - 1 AS next_nlow_idx
  FROM f
),
labels AS (
  SELECT symbol, bar_date, open, high, low, close, volume, next_nhigh, next_nlow, next_nclose,
         prev_1open, prev_1high, prev_1low, prev_1close, prev_open_change_pct, prev_1day_ret,
         long_spread, short_spread, long_spread - short_spread AS long_short_spread_diff,
         CAST(next_nhigh_idx AS INTEGER) AS next_nhigh_idx, CAST(next_nlow_idx AS INTEGER) AS next_nlow_idx,
         CASE WHEN long_spread > 2 THEN 1 ELSE 0 END AS lprofit_ind,
         CASE WHEN short_spread > 2 THEN 1 ELSE 0 END AS sprofit_ind
  FROM g
)"""

LABEL_TABLE_BUILD_SQL = with_clean_bars(LABELS_SQL_BODY + "\nSELECT * FROM labels")


def label_frame(spark: SparkSession, tables_dir: str, n: int = 5, long_thr: float = 2.0, short_thr: float = 2.0) -> DataFrame:
    """Clean daily bars with the label columns (not written)."""
    return daily_bars(spark, tables_dir).transform(
        labels.label_table, n=n, long_thr=long_thr, short_thr=short_thr
    ).select(*LABEL_TABLE_COLUMNS)


def label_table_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add forward extremes, lags, gap returns, spreads and profit labels
    (horizon 5, thresholds 2) to the clean daily bars and write them."""
    target = run_path(spark, "label_table", out_dir)
    write_table(label_frame(spark, tables_dir).withColumn("year", F.year("bar_date")), target, partition_by=["year"])
    return spark.read.parquet(target).select(*LABEL_TABLE_COLUMNS)


LABEL_CROSSTAB_SQL = with_clean_bars(LABELS_SQL_BODY + """
SELECT symbol, CAST(year(bar_date) AS INTEGER) AS year, lprofit_ind, sprofit_ind, count(*) AS n
FROM labels GROUP BY ALL
""")


def label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint counts of the long and short labels per contract and year."""
    return (
        label_frame(spark, tables_dir)
        .groupBy("symbol", F.year("bar_date").alias("year"), "lprofit_ind", "sprofit_ind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


YEARLY_LABEL_STATS_SQL = with_clean_bars(LABELS_SQL_BODY + """
SELECT symbol, CAST(year(bar_date) AS INTEGER) AS year, avg(lprofit_ind) AS long_rate,
       avg(sprofit_ind) AS short_rate, median(long_spread) AS median_long_spread
FROM labels GROUP BY ALL
""")


def yearly_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract and year: both label rates and the median long spread.

    How often did the price move more than 2% up or down within five
    sessions? One shuffle for the series windows, one for the yearly
    aggregate (partial, map-side)."""
    return (
        label_frame(spark, tables_dir)
        .groupBy("symbol", F.year("bar_date").alias("year"))
        .agg(
            F.avg("lprofit_ind").alias("long_rate"),
            F.avg("sprofit_ind").alias("short_rate"),
            F.median("long_spread").alias("median_long_spread"),
        )
    )


TWO_BAR_LABELS_SQL = with_clean_bars("""
n AS (SELECT *, lead(high) OVER w AS nh, lead(low) OVER w AS nl
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date))
SELECT symbol, bar_date,
  CASE WHEN nh IS NULL THEN 0 WHEN greatest(high, nh) >= open * (1 + 1.0 / 100) THEN 1 ELSE 0 END AS long_1,
  CASE WHEN nl IS NULL THEN 0 WHEN least(low, nl) <= open * (1 - 1.0 / 100) THEN 1 ELSE 0 END AS short_1,
  CASE WHEN nh IS NULL THEN 0 WHEN greatest(high, nh) >= open * (1 + 1.25 / 100) THEN 1 ELSE 0 END AS long_1_25,
  CASE WHEN nl IS NULL THEN 0 WHEN least(low, nl) <= open * (1 - 1.25 / 100) THEN 1 ELSE 0 END AS short_1_25,
  CASE WHEN nh IS NULL THEN 0 WHEN greatest(high, nh) >= open * (1 + 2.0 / 100) THEN 1 ELSE 0 END AS long_2,
  CASE WHEN nl IS NULL THEN 0 WHEN least(low, nl) <= open * (1 - 2.0 / 100) THEN 1 ELSE 0 END AS short_2
FROM n
""")


def two_bar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-bar labels at 1, 1.25 and 2 percent from the open."""
    return daily_bars(spark, tables_dir).transform(labels.two_bar_labels).select(
        "symbol", "bar_date", "long_1", "short_1", "long_1_25", "short_1_25", "long_2", "short_2"
    )

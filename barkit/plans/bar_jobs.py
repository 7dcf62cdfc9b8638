"""Ingest and roll-up jobs for the raw bar feeds.

Every job writes its table under the shared output folder (see
:func:`barkit.sources.tables.shared_dir`) and returns the written table.
Writes replace whole partitions, so running a job again over the same input
gives the same table, and a run that was stopped and restarted neither loses
nor doubles rows.

Minute-level jobs cluster the raw rows once by (symbol, trade_date): the
latest-delivery step and the daily or hourly roll-up then run in the same
tasks without a second shuffle, and no task holds more than whole days of
one contract, however large that contract's share of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.functions import date_from_yyyymmdd, hhmm_minutes, normalise_symbol
from barkit.operators import adjustment, resample
from barkit.sources import csv_bars
from barkit.sources.bars import (
    clean_daily_bars,
    clean_stamped_minutes,
    daily_bars_checked,
    minutes_checked,
    with_minute_ts,
)
from barkit.sources.tables import cut_lineage, run_path, read_table, write_table

MINUTE_COLUMNS = ["symbol", "venue", "ts", "open", "high", "low", "close", "volume"]
OHLCV = ["open", "high", "low", "close", "volume"]
VERSION_COLUMNS = ["symbol", "bar_date", "known_on", "version", *OHLCV]

# Valid minutes in SQL: placeholders dropped, latest delivery per minute,
# then rows with bad values dropped.
VALID_MINUTES_SQL = """
latest AS (
  SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, venue, trade_date, hhmm, open, high, low, close, volume, received_at,
           row_number() OVER (
             PARTITION BY upper(trim(symbol)), trade_date, hhmm
             ORDER BY received_at DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                      low DESC NULLS LAST, volume DESC NULLS LAST, venue DESC NULLS LAST
           ) AS rn
    FROM minute_bars WHERE hhmm <> 1805
  ) WHERE rn = 1
),
minutes AS (
  SELECT symbol, venue, trade_date, hhmm,
         make_timestamp(trade_date // 10000, trade_date // 100 % 100, trade_date % 100, hhmm // 100, hhmm % 100, 0) AS ts,
         open, high, low, close, volume
  FROM latest
  WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND high >= low AND volume IS NOT NULL AND NOT isnan(volume) AND volume >= 0
)"""


def _valid_minutes(spark: SparkSession, tables_dir: str, clustered: bool = True) -> DataFrame:
    raw = read_table(spark, tables_dir, "minute_bars")
    if clustered:
        raw = raw.withColumn("symbol", normalise_symbol("symbol")).repartition("symbol", "trade_date")
    checked = minutes_checked(raw)
    return with_minute_ts(checked.filter(F.col("reason").isNull()))


MINUTE_BAR_INGEST_SQL = "WITH " + VALID_MINUTES_SQL + """
SELECT symbol, venue, ts, open, high, low, close, volume FROM minutes
"""


def minute_bar_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw minute feed, keep the latest delivery of every minute,
    quarantine rows with bad values (with a reason) and write the valid
    minute bars partitioned by trade date."""
    raw = read_table(spark, tables_dir, "minute_bars")
    checked = with_minute_ts(minutes_checked(raw))
    target = run_path(spark, "minute_bars_clean", out_dir)
    quarantine = run_path(spark, "minute_bars_quarantine", out_dir)
    write_table(checked.filter(F.col("reason").isNotNull()), quarantine)
    write_table(
        checked.filter(F.col("reason").isNull()).select(*MINUTE_COLUMNS, "trade_date"),
        target,
        partition_by=["trade_date"],
    )
    return spark.read.parquet(target).select(*MINUTE_COLUMNS)


DAILY_BARS_FROM_MINUTES_SQL = "WITH " + VALID_MINUTES_SQL + """
SELECT symbol, CAST(ts AS DATE) AS bar_date,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume
FROM minutes GROUP BY symbol, CAST(ts AS DATE)
"""


def daily_bars_from_minutes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily OHLCV bars from the valid minutes, written partitioned by year."""
    bars = resample.daily(_valid_minutes(spark, tables_dir))
    target = run_path(spark, "daily_bars_from_minutes", out_dir)
    write_table(bars.withColumn("year", F.year("bar_date")), target, partition_by=["year"])
    return spark.read.parquet(target).select("symbol", "bar_date", *OHLCV)


HOURLY_BARS_FROM_MINUTES_SQL = "WITH " + VALID_MINUTES_SQL + """
SELECT symbol, date_trunc('hour', ts) AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume
FROM minutes GROUP BY symbol, date_trunc('hour', ts)
"""


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV bars from the valid minutes (not written)."""
    return resample.hourly(_valid_minutes(spark, tables_dir)).select("symbol", "ts", *OHLCV)


def hourly_bars_from_minutes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly OHLCV bars stamped with the start of the hour, written."""
    target = run_path(spark, "hourly_bars_from_minutes", out_dir)
    monthly = hourly_bars(spark, tables_dir).withColumn("month", F.date_format("ts", "yyyyMM").cast("int"))
    write_table(monthly, target, partition_by=["month"])
    return spark.read.parquet(target).select("symbol", "ts", *OHLCV)


SESSION_DAILY_BARS_SQL = "WITH " + VALID_MINUTES_SQL + """
SELECT symbol, CAST(ts AS DATE) AS bar_date,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume
FROM minutes WHERE hhmm > 900 AND hhmm < 1530
GROUP BY symbol, CAST(ts AS DATE)
"""


def session_daily_bars(spark: SparkSession, tables_dir: str, start: int = 900, end: int = 1530) -> DataFrame:
    """Daily bars from the minutes strictly between ``start`` and ``end``
    (HHmm), the input of the intraday model."""
    minutes = resample.session_filter(_valid_minutes(spark, tables_dir), start, end)
    return resample.daily(minutes).select("symbol", "bar_date", *OHLCV)


# Stamped minutes in SQL: placeholders dropped, exact repeats once, bad rows dropped.
STAMPED_SQL = """
stamped AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, stamp, open, high, low, close, volume
  FROM stamped_minutes
  WHERE NOT (hour(stamp) = 18 AND minute(stamp) = 5)
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND high >= low
),
s AS (SELECT *, date_trunc('minute', stamp) AS minute FROM stamped)"""

STAMPED_DAILY_BARS_SQL = "WITH " + STAMPED_SQL + """
SELECT symbol, CAST(minute AS DATE) AS bar_date,
       arg_min(open, (minute, -open)) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, (minute, close)) AS close, sum(volume) AS volume
FROM s GROUP BY symbol, CAST(minute AS DATE)
"""


def stamped_daily_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily bars from the second vendor's stamped minutes, written."""
    minutes = clean_stamped_minutes(read_table(spark, tables_dir, "stamped_minutes"))
    bars = resample.daily(minutes, ts="minute")
    target = run_path(spark, "stamped_daily_bars", out_dir)
    write_table(bars.withColumn("year", F.year("bar_date")), target, partition_by=["year"])
    return spark.read.parquet(target).select("symbol", "bar_date", *OHLCV)


STAMPED_HOURLY_BARS_SQL = "WITH " + STAMPED_SQL + """
SELECT symbol, date_trunc('hour', minute) AS ts,
       arg_min(open, (minute, -open)) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, (minute, close)) AS close, sum(volume) AS volume
FROM s GROUP BY symbol, date_trunc('hour', minute)
"""


def stamped_hourly_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly bars from the second vendor's stamped minutes, written."""
    minutes = clean_stamped_minutes(read_table(spark, tables_dir, "stamped_minutes"))
    bars = resample.hourly(minutes, ts="minute")
    target = run_path(spark, "stamped_hourly_bars", out_dir)
    write_table(bars.withColumn("month", F.date_format("ts", "yyyyMM").cast("int")), target, partition_by=["month"])
    return spark.read.parquet(target).select("symbol", "ts", *OHLCV)


DAILY_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume", "open_interest"]

DAILY_BAR_INGEST_SQL = """
SELECT symbol, bar_date, open, high, low, close, adj_close, volume, open_interest FROM (
  SELECT upper(trim(symbol)) AS symbol, bar_date, open, high, low, close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(open_interest) THEN NULL ELSE open_interest END AS open_interest,
         row_number() OVER (
           PARTITION BY upper(trim(symbol)), bar_date
           ORDER BY CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST, close DESC,
                    open DESC, high DESC, low DESC,
                    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END DESC NULLS LAST,
                    CASE WHEN isnan(open_interest) THEN NULL ELSE open_interest END DESC NULLS LAST
         ) AS rn
  FROM daily_bars
  WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND high >= low
) WHERE rn = 1
"""


def daily_bar_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate the raw daily bars; invalid rows go to a
    quarantine table with a reason; the clean table is written by year."""
    raw = read_table(spark, tables_dir, "daily_bars")
    quarantine = run_path(spark, "daily_bars_quarantine", out_dir)
    write_table(daily_bars_checked(raw).filter(F.col("reason").isNotNull()), quarantine)
    target = run_path(spark, "daily_bars_clean", out_dir)
    clean = clean_daily_bars(raw).withColumn("year", F.year("bar_date"))
    write_table(clean, target, partition_by=["year"])
    return spark.read.parquet(target).select(*DAILY_COLUMNS)



ADJUSTED_COLUMNS = ["symbol", "bar_date", "adj_open", "adj_high", "adj_low", "adj_close", "volume", "factor", "roll"]

ADJUSTED_DAILY_BARS_SQL = "WITH bars AS (" + DAILY_BAR_INGEST_SQL + """),
f AS (SELECT *, CASE WHEN close > 0 AND adj_close > 0 THEN adj_close / close END AS factor FROM bars),
g AS (
  SELECT *, last_value(factor IGNORE NULLS) OVER (
    PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM f
)
SELECT symbol, bar_date, open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low,
       CASE WHEN factor IS NOT NULL THEN adj_close END AS adj_close, volume, factor,
       coalesce(abs(factor / before - 1) > 0.001, false) AS roll
FROM g
"""


def adjusted_daily_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily bars on the back-adjusted price scale, with the factor between the
    two scales and the dates on which the contract rolled, written by year."""
    bars = adjustment.back_adjusted(clean_daily_bars(read_table(spark, tables_dir, "daily_bars")))
    target = run_path(spark, "daily_bars_adjusted", out_dir)
    write_table(bars.select(*ADJUSTED_COLUMNS, F.year("bar_date").alias("year")), target, partition_by=["year"])
    return spark.read.parquet(target).select(*ADJUSTED_COLUMNS)


INSTRUMENT_MASTER_SQL = """
SELECT upper(trim(symbol)) AS symbol, root, venue, currency, tick_size, multiplier,
       session_open, session_close, feed, listed_on,
       trim(regexp_replace(description, '\\s+', ' ', 'g')) AS description,
       (session_close // 100 * 60 + session_close % 100) - (session_open // 100 * 60 + session_open % 100) + 1
         AS session_minutes
FROM instruments
"""


def instrument_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contract reference data keyed by normalised symbol, descriptions with
    white space collapsed, and the session length in minutes."""
    raw = read_table(spark, tables_dir, "instruments")
    table = raw.select(
        normalise_symbol("symbol").alias("symbol"),
        "root", "venue", "currency", "tick_size", "multiplier", "session_open", "session_close",
        "feed", "listed_on",
        F.trim(F.regexp_replace("description", r"\s+", " ")).alias("description"),
        (hhmm_minutes("session_close") - hhmm_minutes("session_open") + 1).cast("int").alias("session_minutes"),
    )
    target = run_path(spark, "instruments_master", out_dir)
    write_table(table, target)
    return spark.read.parquet(target)


def daily_bar_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every daily bar as it was known at the end of each UTC date on which
    minutes of it arrived, so that a backtest can leave out what came later.

    A delivery of a minute holds from its date until the next date with one; of
    one date's deliveries the latest counts. Each version is rolled up from what
    holds on its date. A bar without a valid minute by then has null prices."""
    raw = read_table(spark, tables_dir, "minute_bars")
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    latest = minutes_checked(raw.withColumn("known_on", arrived), ["known_on"])
    # how long each delivery holds; an invalid one, too, replaces those before
    later = F.lead("known_on").over(Window.partitionBy("symbol", "trade_date", "hhmm").orderBy("known_on"))
    held = cut_lineage(latest.withColumn("until", later))
    day = ["symbol", "trade_date"]
    dates = held.groupBy(*day).agg(F.array_sort(F.collect_set("known_on")).alias("dates"))
    versions = dates.select(*day, F.posexplode("dates").alias("at", "known_on")).withColumn("version", F.col("at") + 1)
    valid = with_minute_ts(held.where("reason IS NULL")).withColumnRenamed("known_on", "since").join(dates, day)
    known = F.filter("dates", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    bars = resample.ohlcv(valid.withColumn("known_on", F.explode(known)), [*day, "known_on"], {})
    target = run_path(spark, "daily_bar_versions", out_dir)
    found = versions.join(bars, [*day, "known_on"], "left").withColumn("bar_date", date_from_yyyymmdd("trade_date"))
    write_table(found.select(*VERSION_COLUMNS, F.year("bar_date").alias("year")), target, partition_by=["year"])
    return spark.read.parquet(target).select(*VERSION_COLUMNS)


def import_csv_bars(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load daily bars from headed CSV files into the clean bar table.

    Columns are taken by header name, so their order may differ by file and
    unknown ones are ignored. Lines with too few or too many fields, or with text
    where a date or number belongs, go to the table ``csv_bars_quarantine`` with
    a reason. The rest follows the rules of :func:`daily_bar_ingest`."""
    lines = csv_bars.read_lines(spark, csv_dir)
    quarantine, target = run_path(spark, "csv_bars_quarantine", out_dir), run_path(spark, "csv_bars", out_dir)
    write_table(lines.where("reason IS NOT NULL"), quarantine)
    bars = clean_daily_bars(csv_bars.parsed(lines.where("reason IS NULL")))
    write_table(bars.select("symbol", "bar_date", *OHLCV, F.year("bar_date").alias("year")), target, partition_by=["year"])
    return spark.read.parquet(target).select("symbol", "bar_date", *OHLCV)

"""Structured Streaming jobs over the minute feed.

* :func:`run_hourly_bars` stores the minutes of each micro-batch by month and
  builds the hours that it touches anew from the stored minutes. It keeps no
  state, so the order of the files does not matter, and a busy contract is
  spread over its hours.
* :func:`sma_signal_stream` keeps, per symbol, the last 20 accepted closes,
  the position and the last accepted timestamp, and emits one row per
  accepted minute.

Both write through ``foreachBatch`` into a table partitioned by batch id:
a replayed micro-batch overwrites its own partition, so a query restarted
from its checkpoint neither loses nor doubles rows. Readers take the latest
version of each key (hourly bars) or every row (signals).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from barkit.functions import normalise_symbol, ts_from_date_hhmm
from barkit.operators.resample import hourly
from barkit.operators.series import PRICE_SCALE, price_units
from barkit.sources.bars import PLACEHOLDER_HHMM, clean_minute_rows, clean_minutes
from barkit.sources.schemas import MINUTE_BARS
from barkit.sources.tables import output_path, source_tag

HOUR_MS = 3_600_000
LATE_AFTER_MS = 2 * HOUR_MS


def read_minute_stream(spark: SparkSession, source_dir: str, pattern: str = "minute_bars.parquet", max_files: int | None = None) -> DataFrame:
    """The minute feed as a stream, read with the declared schema: Parquet
    files in ``source_dir`` whose name matches ``pattern``, or the files of
    matching folders, as Spark writes a table."""
    reader = spark.readStream.schema(MINUTE_BARS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a stream takes a single file only where its path is a pattern
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}")


def _hour_start_ms() -> F.Column:
    """Start of the bar's hour, the exchange wall clock read as UTC, in ms."""
    days = F.unix_date(F.make_date((F.col("trade_date") / 10000).cast("int"), (F.col("trade_date") / 100).cast("int") % 100, F.col("trade_date") % 100))
    return days.cast("long") * 86_400_000 + (F.col("hhmm") / 100).cast("long") * HOUR_MS


def drop_late(minutes: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Drop rows received more than ``late_after_ms`` after the end of their
    bar's hour; the rule depends on the row alone, so batch and stream
    agree on it whatever the arrival order."""
    hour_end = _hour_start_ms() + HOUR_MS
    received = F.unix_millis(F.col("received_at"))
    return minutes.withColumn("hour_ms", _hour_start_ms()).filter(received <= hour_end + late_after_ms)


def write_hourly_bars(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store a micro-batch's minutes by month, then build every hour that it
    touches anew from all minutes stored for it."""
    spark = batch.sparkSession
    hour = F.date_trunc("hour", ts_from_date_hhmm("trade_date", "hhmm"))
    batch = batch.withColumn("symbol", normalise_symbol("symbol")).filter(~F.col("hhmm").isin(*PLACEHOLDER_HHMM))
    month = (F.col("trade_date") / 100).cast("int").alias("month")
    minutes = drop_late(batch).select(*MINUTE_BARS.names, month)
    minutes.write.partitionBy("month").mode("overwrite").parquet(f"{table}/minutes/batch_id={batch_id}")

    folders = [StructField("batch_id", LongType()), StructField("month", IntegerType())]
    stored = spark.read.schema(StructType([*MINUTE_BARS.fields, *folders])).parquet(f"{table}/minutes")
    new = stored.filter(F.col("batch_id") == batch_id)
    months = [row.month for row in new.select("month").distinct().collect()]  # as many as the calendar has
    touched = new.select("symbol", hour.alias("ts")).distinct()
    minutes = stored.filter(F.col("month").isin(months)).withColumn("ts", hour).join(touched, ["symbol", "ts"], "left_semi")
    bars = hourly(clean_minutes(minutes.drop("ts")))
    versions = touched.join(bars, ["symbol", "ts"], "left").withColumn("has_bar", F.col("open").isNotNull())
    versions.write.mode("overwrite").parquet(f"{table}/bars/batch_id={batch_id}")


def run_hourly_bars(minutes: DataFrame, table: str, checkpoint: str) -> None:
    """Run the stream of raw minutes over all input available now. Files may
    arrive in any order: an hour is always built from all of its minutes."""
    run_batches(minutes, lambda batch, batch_id: write_hourly_bars(batch, batch_id, table), checkpoint, "append")


SMA_STATE = "closes array<double>, position int, last_ts long"
SMA_OUT = "symbol string, ts timestamp_ntz, close double, sma double, position int, change int"


def _trailing_means(values: np.ndarray, n: int) -> np.ndarray:
    """Mean of each value and the n-1 before it (NaN with fewer), summed
    left to right like a window ``avg``, so equal prices give an exactly
    equal mean."""
    out = np.full(len(values), np.nan)
    if len(values) < n:
        return out
    windows = np.lib.stride_tricks.sliding_window_view(values, n)
    total = windows[:, 0].copy()
    for j in range(1, n):
        total += windows[:, j]
    out[n - 1:] = total / n
    return out


def _sma_signals(key, pdfs: Iterator[pd.DataFrame], state: GroupState, n: int = 20) -> Iterator[pd.DataFrame]:
    """Vectorised per batch: order the symbol's new rows by arrival, accept
    those later than every earlier timestamp, then rolling mean, carried
    position and its change, continuing from the state."""
    (symbol,) = key
    frames = [p for p in pdfs]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    rows = rows.assign(_recv=pd.to_datetime(rows["received_at"], utc=True).astype("int64"),
                       _ts=pd.to_datetime(rows["ts"]).astype("int64") // 1000)
    rows = rows.sort_values(["_recv", "trade_date", "hhmm", "close"], kind="mergesort").reset_index(drop=True)
    closes, position, last_ts = (list(state.get[0]), int(state.get[1]), int(state.get[2])) if state.exists else ([], 0, None)
    ts = rows["_ts"].to_numpy()
    prior = np.maximum.accumulate(np.concatenate([[last_ts if last_ts is not None else np.iinfo(np.int64).min], ts]))[:-1]
    acc = rows[ts > prior]
    if acc.empty:
        return
    history = np.asarray(closes[-(n - 1):] + acc["close"].astype("float64").tolist(), dtype="float64")
    sma = _trailing_means(history, n)[-len(acc):]
    close = acc["close"].to_numpy(dtype="float64")
    # decide close against the mean exactly, on integer price units
    units = np.rint(history * PRICE_SCALE).astype("int64")
    totals = np.full(len(units), np.iinfo(np.int64).min)
    if len(units) >= n:
        totals[n - 1:] = np.lib.stride_tricks.sliding_window_view(units, n).sum(axis=1)
    totals = totals[-len(acc):]
    full = ~np.isnan(sma)
    diff = units[-len(acc):] * n - totals
    decision = np.where(full & (diff > 0), 1.0, np.where(full & (diff < 0), 0.0, np.nan))
    pos = pd.Series(np.concatenate([[position], decision])).ffill().to_numpy()
    change = np.diff(pos).astype("int32")
    pos = pos[1:].astype("int32")
    state.update((history[-(n - 1):].tolist(), int(pos[-1]), int(acc["_ts"].iloc[-1])))
    yield pd.DataFrame(
        {
            "symbol": symbol,
            "ts": pd.to_datetime(acc["ts"]).to_numpy(),
            "close": close,
            "sma": sma,
            "position": pos,
            "change": change,
        }
    )


def sma_signal_stream(minutes: DataFrame, n: int = 20) -> DataFrame:
    """Streaming long-or-flat signals per symbol (append mode)."""
    df = clean_minute_rows(minutes).select("symbol", "ts", "close", "received_at", "trade_date", "hhmm")

    def step(key, pdfs, state):
        return _sma_signals(key, pdfs, state, n)

    return df.groupBy("symbol").applyInPandasWithState(step, SMA_OUT, SMA_STATE, "append", GroupStateTimeout.NoTimeout)


def sma_signals_batch(minutes: DataFrame, n: int = 20) -> DataFrame:
    """The same signals computed in one batch with windows (the stream's
    twin): a row is accepted when its ts is later than every earlier row's
    ts in arrival order."""
    df = clean_minute_rows(minutes)
    arrival = Window.partitionBy("symbol").orderBy("received_at", "trade_date", "hhmm", "close")
    df = df.withColumn("_prior", F.max("ts").over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
    acc = df.filter(F.col("_prior").isNull() | (F.col("ts") > F.col("_prior")))
    w = Window.partitionBy("symbol").orderBy("ts")
    frame = w.rowsBetween(-(n - 1), 0)
    acc = acc.withColumn("sma", F.when(F.count("close").over(frame) == n, F.avg("close").over(frame)))
    side = F.signum(price_units("close") * n - F.sum(price_units("close")).over(frame))
    acc = acc.withColumn("_side", F.when(F.col("sma").isNotNull(), side))
    decision = F.when(F.col("_side") == 1, 1).when(F.col("_side") == -1, 0)
    acc = acc.withColumn(
        "position", F.coalesce(F.last(decision, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast("int")
    )
    change = F.col("position") - F.coalesce(F.lag("position").over(w), F.col("position"))
    return acc.withColumn("change", change.cast("int")).select("symbol", "ts", "close", "sma", "position", "change")


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str) -> None:
    """Hand each micro-batch of the input available now to ``write``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def run_to_table(stream: DataFrame, sink: str, checkpoint: str, output_mode: str) -> None:
    """Run a stream over all input available now, writing each micro-batch
    to its own partition of ``sink`` (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_batches(stream, write, checkpoint, output_mode)


def latest_hourly_bars(spark: SparkSession, table: str) -> DataFrame:
    """Final hourly bars: the latest version of every (symbol, ts)."""
    versions = spark.read.parquet(f"{table}/bars")
    latest = versions.groupBy("symbol", "ts").agg(F.max_by(F.struct(*[c for c in versions.columns if c not in ("symbol", "ts")]), "batch_id").alias("b"))
    return latest.filter(F.col("b.has_bar")).select(
        "symbol", "ts", *[F.col(f"b.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")]
    )


def _stream_dirs(spark: SparkSession, name: str, source_dir: str, out_dir: str | None) -> tuple[str, str]:
    base = output_path(spark, f"streams/{name}/{source_tag(source_dir)}", out_dir)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_hourly_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None, pattern: str = "minute_bars.parquet") -> DataFrame:
    """Hourly bars built continuously from the minute feed; returns the
    final bars once all available input is processed."""
    sink, checkpoint = _stream_dirs(spark, "hourly_bars", tables_dir, out_dir)
    run_hourly_bars(read_minute_stream(spark, tables_dir, pattern), sink, checkpoint)
    return latest_hourly_bars(spark, sink)


def stream_sma_signals(spark: SparkSession, tables_dir: str, out_dir: str | None = None, pattern: str = "minute_bars.parquet") -> DataFrame:
    """Long-or-flat signals per arriving minute; returns every emitted row
    once all available input is processed."""
    sink, checkpoint = _stream_dirs(spark, "sma_signals", tables_dir, out_dir)
    run_to_table(sma_signal_stream(read_minute_stream(spark, tables_dir, pattern)), sink, checkpoint, "append")
    return spark.read.parquet(sink).drop("batch_id")


STREAM_HOURLY_BARS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT upper(trim(symbol)) AS symbol, trade_date, hhmm, open, high, low, close, volume, received_at,
           row_number() OVER (PARTITION BY upper(trim(symbol)), trade_date, hhmm
                              ORDER BY received_at DESC, close DESC NULLS LAST) AS rn
    FROM minute_bars
    WHERE hhmm <> 1805
      AND epoch_ms(received_at) <= epoch_ms(make_timestamp(trade_date // 10000, trade_date // 100 % 100, trade_date % 100,
                                                           hhmm // 100, 0, 0)) + 3 * 3600000
  ) WHERE rn = 1
),
minutes AS (
  SELECT symbol, make_timestamp(trade_date // 10000, trade_date // 100 % 100, trade_date % 100, hhmm // 100, hhmm % 100, 0) AS ts,
         open, high, low, close, volume
  FROM latest
  WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND high >= low AND volume IS NOT NULL AND NOT isnan(volume) AND volume >= 0
)
SELECT symbol, date_trunc('hour', ts) AS ts, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume
FROM minutes GROUP BY symbol, date_trunc('hour', ts)
"""

STREAM_SMA_SIGNALS_SQL = """
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, trade_date, hhmm, close, received_at,
         make_timestamp(trade_date // 10000, trade_date // 100 % 100, trade_date % 100, hhmm // 100, hhmm % 100, 0) AS ts
  FROM minute_bars
  WHERE hhmm <> 1805
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND high >= low AND volume IS NOT NULL AND NOT isnan(volume) AND volume >= 0
),
o AS (
  SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY received_at, trade_date, hhmm, close
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM c
),
a AS (SELECT * FROM o WHERE prior IS NULL OR ts > prior),
s AS (
  SELECT symbol, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS sma,
         CASE WHEN count(close) OVER w = 20 THEN
           sign(CAST(round(close * 1e8) AS BIGINT) * 20 - sum(CAST(round(close * 1e8) AS BIGINT)) OVER w) END AS side
  FROM a WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT *, CAST(coalesce(last(CASE WHEN side = 1 THEN 1 WHEN side = -1 THEN 0 END IGNORE NULLS) OVER (
              PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS position
  FROM s
)
SELECT symbol, ts, close, sma, position,
       CAST(position - coalesce(lag(position) OVER (PARTITION BY symbol ORDER BY ts), position) AS INTEGER) AS change
FROM p
"""

__all__ = [
    "drop_late",
    "latest_hourly_bars",
    "read_minute_stream",
    "run_hourly_bars",
    "run_to_table",
    "sma_signal_stream",
    "sma_signals_batch",
    "stream_hourly_bars",
    "stream_sma_signals",
]

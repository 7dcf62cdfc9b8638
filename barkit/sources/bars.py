"""Validation and de-duplication of the raw bar feeds.

Each ``*_checked`` function returns the input with a normalised symbol and a
``reason`` column (NULL for a valid row); the ``clean_*`` functions keep the
valid rows and resolve repeats. Repeats are resolved with ``groupBy`` +
``max(struct(...))``: the struct puts the ordering fields first and carries
the payload behind them, so the winning row comes out whole, and the partial
aggregation removes repeats before the shuffle, even for a hot contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkit.functions import (
    date_from_yyyymmdd,
    is_bad,
    nan_to_null,
    normalise_symbol,
    ts_from_date_hhmm,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
PLACEHOLDER_HHMM = (1805,)


def _price_reason() -> Column:
    reason = None
    for c in PRICE_COLUMNS:
        cond = is_bad(c)
        reason = F.when(cond, F.lit(f"null or NaN {c}")) if reason is None else reason.when(cond, F.lit(f"null or NaN {c}"))
    return reason.when(F.col("high") < F.col("low"), F.lit("high below low"))


# ---------------------------------------------------------------- daily bars


def daily_bars_checked(raw: DataFrame) -> DataFrame:
    """Raw daily bars with ``symbol`` normalised and a rejection ``reason``."""
    return raw.withColumn("symbol", normalise_symbol("symbol")).withColumn("reason", _price_reason())


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """One valid bar per (symbol, bar_date).

    Rows with a missing or NaN price or with high < low are dropped; of the
    rest, the row with the greatest volume (NULL lowest), then the greatest
    close, is kept. NaN in the other columns becomes NULL."""
    good = daily_bars_checked(raw).filter(F.col("reason").isNull())
    good = good.select(
        "symbol",
        "bar_date",
        *PRICE_COLUMNS,
        nan_to_null("adj_close").alias("adj_close"),
        nan_to_null("volume").alias("volume"),
        nan_to_null("open_interest").alias("open_interest"),
    )
    best = F.max(
        F.struct(
            F.col("volume").isNotNull().alias("has_volume"),
            F.col("volume"),
            F.col("close"),
            F.col("open"),
            F.col("high"),
            F.col("low"),
            F.col("adj_close"),
            F.col("open_interest"),
        )
    ).alias("b")
    return good.groupBy("symbol", "bar_date").agg(best).select(
        "symbol",
        "bar_date",
        *(F.col(f"b.{c}").alias(c) for c in PRICE_COLUMNS),
        F.col("b.adj_close").alias("adj_close"),
        F.col("b.volume").alias("volume"),
        F.col("b.open_interest").alias("open_interest"),
    )


# ---------------------------------------------------------- minute bars


def _latest_minutes(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Drop placeholders, then keep the latest delivery of every minute (of
    every minute and ``per`` value, such as a delivery date).

    Exact repeats collapse; between two deliveries with the same arrival
    time the greater close wins."""
    df = raw.withColumn("symbol", normalise_symbol("symbol")).filter(
        ~F.col("hhmm").isin(*PLACEHOLDER_HHMM)
    )
    latest = F.max(
        F.struct(
            F.col("received_at"),
            F.col("close"),
            F.col("open"),
            F.col("high"),
            F.col("low"),
            F.col("volume"),
            F.col("venue"),
        )
    ).alias("m")
    return df.groupBy("symbol", "trade_date", "hhmm", *per).agg(latest).select(
        "symbol",
        *per,
        F.col("m.venue").alias("venue"),
        "trade_date",
        "hhmm",
        *(F.col(f"m.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "received_at")),
    )


def minutes_checked(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Latest deliveries with a rejection ``reason`` (NULL when valid)."""
    reason = _price_reason()
    reason = reason.when(F.col("volume").isNull(), F.lit("null volume")).when(
        F.col("volume") < 0, F.lit("negative volume")
    ).when(F.isnan("volume"), F.lit("NaN volume"))
    return _latest_minutes(raw, per).withColumn("reason", reason)


def with_minute_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", ts_from_date_hhmm("trade_date", "hhmm"))


def clean_minutes(raw: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Valid minute bars, one per (symbol, ts).

    Columns: symbol, venue, ts, open, high, low, close, volume (plus
    trade_date, hhmm and received_at with ``keep_keys``)."""
    df = with_minute_ts(minutes_checked(raw).filter(F.col("reason").isNull()))
    cols = ["symbol", "venue", "ts", "open", "high", "low", "close", "volume"]
    if keep_keys:
        cols += ["trade_date", "hhmm", "received_at"]
    return df.select(*cols)


def clean_minute_rows(raw: DataFrame) -> DataFrame:
    """Row-level cleaning without the latest-wins step, for consumers that
    see deliveries one at a time (a stream). Placeholders and rows with bad
    values are dropped; every delivery stays."""
    df = raw.withColumn("symbol", normalise_symbol("symbol")).filter(
        ~F.col("hhmm").isin(*PLACEHOLDER_HHMM)
    )
    bad = (
        is_bad("open") | is_bad("high") | is_bad("low") | is_bad("close")
        | (F.col("high") < F.col("low"))
        | is_bad("volume") | (F.col("volume") < 0)
    )
    return with_minute_ts(df.filter(~bad))


# ------------------------------------------------------ stamped minutes


def clean_stamped_minutes(raw: DataFrame) -> DataFrame:
    """Second vendor's bars: placeholders (18:05, any seconds) and invalid
    rows dropped, exact repeats once; ``minute`` is the stamp truncated to
    its minute, so stray seconds do not move a bar."""
    df = raw.withColumn("symbol", normalise_symbol("symbol"))
    placeholder = (F.hour("stamp") == 18) & (F.minute("stamp") == 5)
    bad = (
        is_bad("open") | is_bad("high") | is_bad("low") | is_bad("close")
        | (F.col("high") < F.col("low"))
    )
    return (
        df.filter(~placeholder & ~bad)
        .dropDuplicates()
        .withColumn("minute", F.date_trunc("minute", F.col("stamp")))
    )


def minutes_with_dates(df: DataFrame) -> DataFrame:
    """Add ``bar_date`` for clean minutes that carry ``ts``."""
    return df.withColumn("bar_date", F.to_date("ts"))


__all__ = [
    "clean_daily_bars",
    "clean_minute_rows",
    "clean_minutes",
    "clean_stamped_minutes",
    "daily_bars_checked",
    "date_from_yyyymmdd",
    "minutes_checked",
]

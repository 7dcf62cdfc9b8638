"""Normalisations and series transforms: back-fill, de-meaning, z-scores,
percent changes, trailing volatility and robust scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions import div
from barkit.operators.series import KEYS, ORDER, c, full, lag, previous, rolling_mean
from barkit.plans.sizing import broadcast_if_small


def backfill(df: DataFrame, columns: Sequence[str], keys=KEYS, order=ORDER) -> DataFrame:
    """Replace each NULL with the next non-null value of its series.

    One pass over a descending running frame (``last(x, ignorenulls)``)
    for all columns; a forward-looking frame ``first(x)`` over
    ``(0, unboundedFollowing)`` would be quadratic."""
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({x: F.last(F.col(x), ignorenulls=True).over(desc) for x in columns})


def rolling_demean(bars: DataFrame, n: int = 20, src: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``value`` = x minus its n-bar mean, the mean back-filled into the
    warm-up rows (a series shorter than n stays NULL)."""
    df = bars.withColumn("_m", rolling_mean(src, n, keys, order))
    df = backfill(df, ["_m"], keys, order)
    return df.withColumn("value", c(src) - F.col("_m")).drop("_m")


def rolling_zscore(bars: DataFrame, n: int = 20, src: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``z`` of x against the mean and population deviation of the n bars
    before it (not itself); NULL when the deviation is 0; back-filled."""
    w = previous(n, keys, order)
    m = full(F.avg(c(src)), src, w, n)
    sd = full(F.stddev_pop(c(src)), src, w, n)
    df = bars.withColumn("z", div(c(src) - m, sd))
    return backfill(df, ["z"], keys, order)


def pct_change(bars: DataFrame, src: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``chg`` = 100*(x/x[-1] - 1); 0 on the first bar and where x[-1] is 0."""
    return bars.withColumn("chg", F.coalesce(100 * (div(c(src), lag(src, 1, keys, order)) - 1), F.lit(0.0)))


def trailing_volatility(bars: DataFrame, n: int = 30, src: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """``sd`` = population deviation of the n values before this bar."""
    return bars.withColumn("sd", full(F.stddev_pop(c(src)), src, previous(n, keys, order), n))


def robust_scale_fit(df: DataFrame, keys: Sequence[str], src: str = "close") -> DataFrame:
    """Per group: median, q1, q3 (linear interpolation) and iqr = q3 - q1,
    taken as 1 when 0. Groups are series over a bounded training window."""
    stats = df.groupBy(*keys).agg(
        F.percentile(c(src), F.lit(0.5)).alias("median"),
        F.percentile(c(src), F.lit(0.25)).alias("_q1"),
        F.percentile(c(src), F.lit(0.75)).alias("_q3"),
    )
    iqr = F.col("_q3") - F.col("_q1")
    return stats.select(*keys, "median", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def robust_scale_apply(df: DataFrame, stats: DataFrame, keys: Sequence[str], src: str = "close") -> DataFrame:
    """``scaled = (x - median) / iqr`` for rows whose group was fitted."""
    return df.join(broadcast_if_small(stats), list(keys)).withColumn(
        "scaled", (c(src) - F.col("median")) / F.col("iqr")
    )


def robust_scale_inverse(scaled: Column | str, median: Column | str = "median", iqr: Column | str = "iqr") -> Column:
    """Back from the scaled value: scaled * iqr + median."""
    return c(scaled) * c(iqr) + c(median)


def rebase(df: DataFrame, src: str = "close", out: str = "rebased", keys=KEYS, order=ORDER) -> DataFrame:
    """Value relative to the first bar of the series."""
    first = F.first(c(src)).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(out, div(c(src), first))


def calendar_features(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """``tday_gap``: calendar days since the previous bar (the first bar
    takes the next bar's gap); ``day_of_week``: Monday = 0."""
    gap = F.datediff(F.col(order), lag(order, 1, keys, order))
    df = bars.withColumn("tday_gap", gap)
    nxt = F.lead("tday_gap", 1).over(Window.partitionBy(*keys).orderBy(order))
    first = F.lag(F.lit(1), 1).over(Window.partitionBy(*keys).orderBy(order)).isNull()
    return df.withColumn("tday_gap", F.when(first, nxt).otherwise(F.col("tday_gap")).cast("int")).withColumn(
        "day_of_week", F.weekday(F.col(order)).cast("int")
    )

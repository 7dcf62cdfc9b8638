"""Profit and loss of model calls, equity curves and drawdowns.

Calls are joined to the bars of their contract and to their scenario row;
the horizon differs by scenario, so each bar carries the highs, lows and
closes of the next ``max_horizon`` bars as arrays (one sliding window over
the series), and each call slices them to its own horizon. No order book or
cash account is kept: every call is valued on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions import div, round_half_even
from barkit.operators.series import KEYS, ORDER, ahead, lead


def with_forward_paths(bars: DataFrame, max_horizon: int, keys=KEYS, order=ORDER) -> DataFrame:
    """Add ``fwd_high``, ``fwd_low``, ``fwd_close``: arrays over the bar and
    the next max_horizon-1 bars (shorter at the end of a series)."""
    w = ahead(max_horizon, keys, order)
    return bars.withColumns(
        {
            "fwd_high": F.collect_list("high").over(w),
            "fwd_low": F.collect_list("low").over(w),
            "fwd_close": F.collect_list("close").over(w),
            "next_high": lead("high", 1, keys, order),
            "next_low": lead("low", 1, keys, order),
            "next_close": lead("close", 1, keys, order),
        }
    )


def horizon_extremes(horizon: Column) -> dict[str, Column]:
    """hi, lo over the first ``horizon`` bars of the forward paths and the
    close ``horizon - 1`` bars ahead (NULL when the path is shorter)."""
    return {
        "hi": F.array_max(F.slice("fwd_high", F.lit(1), horizon)),
        "lo": F.array_min(F.slice("fwd_low", F.lit(1), horizon)),
        "nc": F.try_element_at("fwd_close", horizon),
    }


def stop_fraction() -> Column:
    """Stop distance as a fraction: loss_thr, or profit_thr + 1, over 100."""
    return F.coalesce(F.col("loss_thr"), F.col("profit_thr") + 1) / 100


def horizon_pnl(df: DataFrame) -> DataFrame:
    """``long_pnl`` and ``short_pnl`` of calls carrying hi, lo, nc, open and
    the scenario columns. A side trades only when it alone is called. A
    reached target wins over the stop (the label decides), then a stop
    strictly beyond, else the close at the horizon."""
    o = F.col("open")
    p = F.col("profit_thr") / 100
    q = stop_fraction()
    units, commission = F.col("units"), F.col("commission")
    lp, sp = F.col("lprofit_prediction"), F.col("sprofit_prediction")
    long_hit = 100 * round_half_even(div(F.col("hi") - o, o), 4) > F.col("profit_thr")
    short_hit = 100 * round_half_even(div(o - F.col("lo"), o), 4) > F.col("profit_thr")
    long_move = F.when(long_hit, o * p).when(F.col("lo") < o * (1 - q), -o * q).otherwise(F.col("nc") - o)
    short_move = F.when(short_hit, o * p).when(F.col("hi") > o * (1 + q), -o * q).otherwise(o - F.col("nc"))
    return df.withColumns(
        {
            "long_pnl": F.when((lp == 1) & (sp == 0), long_move * units - commission).otherwise(F.lit(0.0)),
            "short_pnl": F.when((lp == 0) & (sp == 1), short_move * units - commission).otherwise(F.lit(0.0)),
        }
    )


def two_bar_pnl(df: DataFrame) -> DataFrame:
    """Two-bar P&L: each side trades when called, without a veto from the
    other side. Uses this bar and the next; NULL on a series' last bar."""
    o = F.col("open")
    r = F.col("profit_thr") / 100
    q = stop_fraction()
    units, commission = F.col("units"), F.col("commission")
    last = F.col("next_close").isNull()
    hi2 = F.greatest(F.col("high"), F.col("next_high"))
    lo2 = F.least(F.col("low"), F.col("next_low"))
    long_move = (
        F.when(last, F.lit(None))
        .when(hi2 >= o * (1 + r), o * r)
        .when(lo2 < o * (1 - q), -o * q)
        .otherwise(F.col("next_close") - o)
    )
    short_move = (
        F.when(last, F.lit(None))
        .when(lo2 <= o * (1 - r), o * r)
        .when(hi2 > o * (1 + q), -o * q)
        .otherwise(o - F.col("next_close"))
    )
    return df.withColumns(
        {
            "long_pnl": F.when(F.col("lprofit_prediction") == 1, long_move * units - commission).otherwise(F.lit(0.0)),
            "short_pnl": F.when(F.col("sprofit_prediction") == 1, short_move * units - commission).otherwise(F.lit(0.0)),
        }
    )


def equity_curves(df: DataFrame, keys: Sequence[str], order: str, sides=("long", "short")) -> DataFrame:
    """``<side>_equity = capital + running sum of <side>_pnl``; a NULL P&L is
    skipped by the sum but gives NULL on its own row. ``total_equity`` adds
    the sides (so it holds the capital once per side)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cols = {}
    for s in sides:
        pnl = F.col(f"{s}_pnl")
        cols[f"{s}_equity"] = F.when(
            pnl.isNotNull(), F.col("capital") + F.coalesce(F.sum(pnl).over(w), F.lit(0.0))
        )
    df = df.withColumns(cols)
    total = None
    for s in sides:
        total = F.col(f"{s}_equity") if total is None else total + F.col(f"{s}_equity")
    return df.withColumn("total_equity", total)


def max_drawdown(curves: DataFrame, keys: Sequence[str], order: str, value: str = "equity") -> DataFrame:
    """Largest drawdown per series: (peak, trough, fraction) at the first
    row where (running max - x)/running max is largest; the running max
    starts at the first value; (0, 0, 0) without a decline; fraction
    rounded to 2 decimals, ties to even. NULL values are skipped."""
    df = curves.filter(F.col(value).isNotNull())
    w = Window.partitionBy(*keys).orderBy(order)
    df = df.withColumn("_peak", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("_t", F.row_number().over(w)).withColumn(
        "_dd", div(F.col("_peak") - F.col(value), F.col("_peak"))
    )
    worst = F.max(
        F.struct(
            F.coalesce(F.col("_dd"), F.lit(0.0)).alias("dd"),
            (-F.col("_t")).alias("neg_t"),
            F.col("_peak").alias("peak"),
            F.col(value).alias("trough"),
        )
    )
    out = df.groupBy(*keys).agg(worst.alias("w"))
    declined = F.col("w.dd") > 0
    return out.select(
        *keys,
        F.when(declined, F.col("w.peak")).otherwise(F.lit(0.0)).alias("peak"),
        F.when(declined, F.col("w.trough")).otherwise(F.lit(0.0)).alias("trough"),
        F.when(declined, round_half_even(F.col("w.dd"), 2)).otherwise(F.lit(0.0)).alias("fraction"),
    )

"""Forward-looking labels and the lagged columns of the label table.

Forward extremes use a frame of the bar and the n-1 bars after it (fewer at
the end of a series). The offset of the first extreme comes from the same
frame: ``max(struct(high, -t))`` picks the greatest high and, among equal
highs, the earliest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.functions import div, round_half_even
from barkit.operators.series import KEYS, ORDER, ahead, is_first, lag, lead
from barkit.operators.smoothing import ROW_INDEX, with_row_index

LABEL_COLUMNS = [
    "next_nhigh", "next_nlow", "next_nclose",
    "prev_1open", "prev_1high", "prev_1low", "prev_1close",
    "prev_open_change_pct", "prev_1day_ret",
    "long_spread", "short_spread", "long_short_spread_diff",
    "next_nhigh_idx", "next_nlow_idx", "lprofit_ind", "sprofit_ind",
]


def forward_extremes(bars: DataFrame, n: int = 5, keys=KEYS, order=ORDER) -> DataFrame:
    """next_nhigh / next_nlow over the bar and n-1 after it, the 0-based
    offsets of their first occurrence, and next_nclose = close[+(n-1)]."""
    df = with_row_index(bars, keys, order)
    w = ahead(n, keys, order)
    t = F.col(ROW_INDEX)
    hi = F.max(F.struct(F.col("high").alias("v"), (-t).alias("i"))).over(w)
    lo = F.min(F.struct(F.col("low").alias("v"), t.alias("i"))).over(w)
    df = df.withColumn("_hi", hi).withColumn("_lo", lo)
    return df.withColumns(
        {
            "next_nhigh": F.col("_hi.v"),
            "next_nlow": F.col("_lo.v"),
            "next_nclose": lead("close", n - 1, keys, order),
            "next_nhigh_idx": (-F.col("_hi.i") - t).cast("int"),
            "next_nlow_idx": (F.col("_lo.i") - t).cast("int"),
        }
    ).drop("_hi", "_lo")


def spread(numerator, open_col="open"):
    """100 * round(numerator / open, 4), ties to even."""
    return 100 * round_half_even(div(numerator, F.col(open_col)), 4)


def label_table(
    bars: DataFrame,
    n: int = 5,
    long_thr: float = 2.0,
    short_thr: float = 2.0,
    inclusive: bool = False,
    keys=KEYS,
    order=ORDER,
) -> DataFrame:
    """Bars plus forward extremes, one-bar lags, gap returns, spreads and
    0/1 profit labels (spread > threshold, or >= with ``inclusive``)."""
    df = forward_extremes(bars, n, keys, order)
    prev_close = lag("close", 1, keys, order)
    gap = 100 * div(F.col("open"), prev_close) - 100
    df = df.withColumns(
        {
            "prev_1open": lag("open", 1, keys, order),
            "prev_1high": lag("high", 1, keys, order),
            "prev_1low": lag("low", 1, keys, order),
            "prev_1close": prev_close,
            "_gap": gap,
            "prev_1day_ret": 100 * div(prev_close, lag("open", 1, keys, order)) - 100,
            "long_spread": spread(F.col("next_nhigh") - F.col("open")),
            "short_spread": spread(F.col("open") - F.col("next_nlow")),
        }
    )
    df = df.withColumn(
        "prev_open_change_pct",
        F.when(is_first(keys, order), lead("_gap", 1, keys, order)).otherwise(F.col("_gap")),
    ).drop("_gap")
    above = (lambda x, thr: x >= thr) if inclusive else (lambda x, thr: x > thr)
    return df.withColumns(
        {
            "long_short_spread_diff": F.col("long_spread") - F.col("short_spread"),
            "lprofit_ind": F.when(above(F.col("long_spread"), long_thr), 1).otherwise(0),
            "sprofit_ind": F.when(above(F.col("short_spread"), short_thr), 1).otherwise(0),
        }
    )


def two_bar_labels(bars: DataFrame, rates=(1.0, 1.25, 2.0), keys=KEYS, order=ORDER) -> DataFrame:
    """Did this or the next bar reach open*(1 +- r/100)? Unrounded; 0 on the
    last bar of a series. Columns long_<r>, short_<r> with '.' as '_'."""
    nh = lead("high", 1, keys, order)
    nl = lead("low", 1, keys, order)
    cols = {}
    for r in rates:
        tag = f"{r:g}".replace(".", "_")
        up = F.when(nh.isNull(), 0).when(F.greatest(F.col("high"), nh) >= F.col("open") * (1 + r / 100), 1).otherwise(0)
        dn = F.when(nl.isNull(), 0).when(F.least(F.col("low"), nl) <= F.col("open") * (1 - r / 100), 1).otherwise(0)
        cols[f"long_{tag}"] = up
        cols[f"short_{tag}"] = dn
    return bars.withColumns(cols)

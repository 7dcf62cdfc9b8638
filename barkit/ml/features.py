"""The model feature table and the per-scenario training frames.

Features at bar t use bars up to t-1 (every indicator and candle code is
lagged one bar) plus the open of t; missing values are back-filled. The
whole table is one chain of windows over each contract's series, so the
bars are shuffled once, by symbol. Scenario labels come from forward price
paths carried as arrays on the same rows, sliced to each scenario's horizon
after a broadcast join with the (small) scenario grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkit.functions import div
from barkit.operators import indicators as ind
from barkit.operators.candles import CANDLE_COLUMNS, candle_codes
from barkit.operators.datasets import chronological_split
from barkit.operators.labels import spread
from barkit.operators.outcomes import horizon_extremes, with_forward_paths
from barkit.operators.series import KEYS, ORDER, is_first, lag, lead
from barkit.operators.smoothing import ROW_INDEX
from barkit.operators.transforms import backfill
from barkit.plans.sizing import broadcast_if_small

TECHNICAL_COLUMNS = [
    "ema_slow_close", "ema_fast_close", "macd_close", "macd_signal_close", "rsi_close",
    "stoch", "stoch_signal", "adx", "atr", "cci",
]
FEATURE_COLUMNS = TECHNICAL_COLUMNS + CANDLE_COLUMNS


def technical_features(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """EMA 25 and 10, MACD and signal, RSI, %K and %D, ADX, ATR and CCI."""
    df = bars.transform(ind.ema, n=25, out="ema_slow_close", keys=keys, order=order)
    df = df.transform(ind.ema, n=10, out="ema_fast_close", keys=keys, order=order)
    df = df.transform(ind.macd, out=("macd_close", "macd_signal_close", "_macd_hist"), keys=keys, order=order)
    df = df.transform(ind.rsi, out="rsi_close", keys=keys, order=order)
    df = df.transform(ind.stoch_k_d, keys=keys, order=order).withColumnsRenamed({"stoch_k": "stoch", "stoch_d": "stoch_signal"})
    df = df.transform(ind.adx, keys=keys, order=order).transform(ind.atr, keys=keys, order=order)
    df = df.transform(ind.cci, keys=keys, order=order)
    return df.drop("_macd_hist")


def feature_table(bars: DataFrame, keys=KEYS, order=ORDER, fill_back: bool = True) -> DataFrame:
    """Bars plus the 22 model features, lagged one bar and (by default)
    back-filled, and the two gap returns the models also use. Without the
    back-fill no column of a bar depends on later bars."""
    df = technical_features(bars, keys, order).transform(candle_codes, keys=keys, order=order)
    df = df.withColumns({c: lag(c, 1, keys, order) for c in FEATURE_COLUMNS})
    prev_close = lag("close", 1, keys, order)
    gap = 100 * div(F.col("open"), prev_close) - 100
    df = df.withColumn("_gap", gap).withColumns(
        {
            "prev_open_change_pct": F.when(is_first(keys, order), lead("_gap", 1, keys, order)).otherwise(F.col("_gap"))
            if fill_back
            else F.col("_gap"),
            "prev_1day_ret": 100 * div(prev_close, lag("open", 1, keys, order)) - 100,
        }
    ).drop("_gap")
    if fill_back:
        df = backfill(df, FEATURE_COLUMNS, keys, order)
    return df.drop(ROW_INDEX) if ROW_INDEX in df.columns else df


def bar_base(bars: DataFrame, max_horizon: int, fill_back: bool = False) -> DataFrame:
    """One row per bar: features plus forward paths of ``max_horizon`` bars."""
    return feature_table(bars, fill_back=fill_back).transform(with_forward_paths, max_horizon)


def spreads_by_horizon(label: str, max_horizon: int) -> Column:
    """For a row of :func:`bar_base`, the spread that ``label`` compares with
    a scenario's threshold, for each horizon from 1 to ``max_horizon``."""

    def at(horizon: Column) -> Column:
        ends = horizon_extremes(horizon)
        return spread(ends["hi"] - F.col("open") if label == "lprofit_ind" else F.col("open") - ends["lo"])

    return F.transform(F.sequence(F.lit(1), F.lit(max_horizon)), at)


def scenario_frame(base: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per (scenario, bar) in the scenario's train or test range,
    with the features, ``split``, and the scenario's targets:
    ``lprofit_ind`` / ``sprofit_ind`` (spread over the horizon strictly
    above the threshold) and ``long_short_spread_diff``. ``base`` is the
    output of :func:`bar_base`."""
    rows = chronological_split(base, scenarios)
    params = scenarios.select(
        "scenario_id", "horizon", "profit_thr", "loss_thr", "train_start", "train_end", "test_start", "test_end"
    )
    rows = rows.join(broadcast_if_small(params), "scenario_id")
    rows = rows.withColumns(horizon_extremes(F.col("horizon")))
    long_spread = spread(F.col("hi") - F.col("open"))
    short_spread = spread(F.col("open") - F.col("lo"))
    return rows.withColumns(
        {
            "lprofit_ind": F.when(long_spread > F.col("profit_thr"), 1).otherwise(0),
            "sprofit_ind": F.when(short_spread > F.col("profit_thr"), 1).otherwise(0),
            "long_short_spread_diff": long_spread - short_spread,
        }
    ).drop("fwd_high", "fwd_low", "fwd_close", "next_high", "next_low", "next_close", "hi", "lo", "nc")

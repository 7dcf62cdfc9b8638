"""Rule-based positions and per-bar portfolio analytics.

Positions are carried forward with ``last(state, ignorenulls=True)`` over a
running frame: a bar that neither opens nor closes a position has a NULL
state and inherits the last decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions import div
from barkit.operators.series import KEYS, ORDER, above_mean, lag, price_units, rolling_mean, running, series_window, trailing


def carried_position(state: Column, keys=KEYS, order=ORDER) -> Column:
    """1/0 decisions carried forward over NULLs, starting flat (0)."""
    return F.coalesce(F.last(state, ignorenulls=True).over(running(keys, order)), F.lit(0)).cast("int")


def price_sma_positions(bars: DataFrame, periods: Sequence[int] = (10, 20, 50), keys=KEYS, order=ORDER) -> DataFrame:
    """Long (1) once the close is above its n-bar mean, flat (0) once below,
    unchanged when equal or while the mean is NULL; one set of columns per
    n: ``sma_<n>``, ``position_<n>``, ``change_<n>``."""
    df = bars.withColumns({f"sma_{n}": rolling_mean("close", n, keys, order) for n in periods})
    states = {}
    for n in periods:
        side = above_mean("close", n, keys, order)
        states[f"position_{n}"] = carried_position(
            F.when(side == 1, F.lit(1)).when(side == -1, F.lit(0)), keys, order
        )
    df = df.withColumns(states)
    return df.withColumns(
        {
            f"change_{n}": (F.col(f"position_{n}") - F.coalesce(lag(f"position_{n}", 1, keys, order), F.col(f"position_{n}"))).cast("int")
            for n in periods
        }
    )


def sma_crossovers(bars: DataFrame, fast: int = 10, slow: int = 30, keys=KEYS, order=ORDER) -> DataFrame:
    """``diff`` = fast mean minus slow mean; ``cross`` = +1 when diff turns
    positive from its last non-zero value, -1 when it turns negative;
    ``position`` = 1 from an up cross until the next down cross."""
    df = bars.withColumn("diff", rolling_mean("close", fast, keys, order) - rolling_mean("close", slow, keys, order))
    # the sign of the difference, decided exactly on integer price units
    units = price_units("close")
    sum_fast = F.sum(units).over(trailing(fast, keys, order))
    sum_slow = F.sum(units).over(trailing(slow, keys, order))
    df = df.withColumn("_sign", F.when(F.col("diff").isNotNull(), F.signum(sum_fast * slow - sum_slow * fast)))
    before = series_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    prev_nz = F.last(F.when(F.col("_sign") != 0, F.col("_sign")), ignorenulls=True).over(before)
    cross = F.when((F.col("_sign") > 0) & (prev_nz < 0), 1).when((F.col("_sign") < 0) & (prev_nz > 0), -1).otherwise(0)
    df = df.withColumn("cross", cross.cast("int"))
    last_cross = F.last(F.when(F.col("cross") != 0, F.col("cross")), ignorenulls=True).over(running(keys, order))
    return df.withColumn("position", F.when(last_cross == 1, 1).otherwise(0).cast("int")).drop("_sign")


def position_value(
    bars: DataFrame, position: str, capital: float = 10_000.0, keys=KEYS, order=ORDER
) -> DataFrame:
    """Hold yesterday's position, trading one unit at today's open:
    ``units`` = previous position; ``cash`` = capital minus the running cost
    of unit changes at the open; ``value`` = cash + units * close."""
    df = bars.withColumn("units", F.coalesce(lag(position, 1, keys, order), F.lit(0)).cast("int"))
    traded = (F.col("units") - F.coalesce(lag("units", 1, keys, order), F.lit(0))) * F.col("open")
    df = df.withColumn("_traded", traded)
    df = df.withColumn("cash", F.lit(capital) - F.sum("_traded").over(running(keys, order)))
    return df.withColumn("value", F.col("cash") + F.col("units") * F.col("close")).drop("_traded")


def drawdown_profile(bars: DataFrame, value: str = "close", keys=KEYS, order=ORDER) -> DataFrame:
    """Per bar: drawdown from the running peak in money and percent, bars
    since the latest bar at the peak, and the running maxima of the three."""
    run = running(keys, order)
    df = bars.withColumn("_t", F.row_number().over(series_window(keys, order)))
    df = df.withColumn("_peak", F.max(value).over(run))
    df = df.withColumns(
        {
            "dd": F.col("_peak") - F.col(value),
            "dd_pct": 100 * div(F.col("_peak") - F.col(value), F.col("_peak")),
            "_at_peak": F.last(F.when(F.col(value) == F.col("_peak"), F.col("_t")), ignorenulls=True).over(run),
        }
    )
    df = df.withColumn("bars_since_peak", (F.col("_t") - F.col("_at_peak")).cast("int"))
    return df.withColumns(
        {
            "max_dd": F.max("dd").over(run),
            "max_dd_pct": F.max("dd_pct").over(run),
            "max_bars": F.max("bars_since_peak").over(run).cast("int"),
        }
    ).drop("_t", "_peak", "_at_peak")


def sharpe(bars: DataFrame, rf: float = 0.0, keys=KEYS, order=ORDER) -> DataFrame:
    """Per series: mean over population deviation of one-bar returns in
    excess of ``rf``; NULL with fewer than 2 returns or no deviation."""
    r = div(F.col("close"), lag("close", 1, keys, order)) - 1 - rf
    per = bars.withColumn("_r", r).groupBy(*keys).agg(
        F.count("_r").alias("n"), F.avg("_r").alias("_m"), F.stddev_pop("_r").alias("_s")
    )
    return per.select(*keys, "n", F.when(F.col("n") >= 2, div(F.col("_m"), F.col("_s"))).alias("sharpe"))

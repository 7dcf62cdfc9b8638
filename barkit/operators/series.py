"""Window helpers for ordered bar series.

A series is the rows of one contract (``keys``) ordered by ``order``; every
window here is ``partitionBy(keys).orderBy(order)`` with a row frame, so
periods are counted in bars (holidays are skipped, never filled).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

KEYS: tuple[str, ...] = ("symbol",)
ORDER = "bar_date"


def series_window(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    """The bar and the n-1 before it."""
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def previous(n: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    """The n bars before this one, this one excluded."""
    return series_window(keys, order).rowsBetween(-n, -1)


def ahead(n: int, keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    """This bar and the n-1 after it."""
    return series_window(keys, order).rowsBetween(0, n - 1)


def running(keys: Sequence[str] = KEYS, order: str = ORDER) -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full(agg: Column, x: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over ``w`` only where the frame holds n non-null ``x``."""
    return F.when(F.count(c(x)).over(w) == n, agg.over(w))


def rolling_mean(x: str | Column, n: int, keys=KEYS, order=ORDER) -> Column:
    return full(F.avg(c(x)), x, trailing(n, keys, order), n)


def rolling_sum(x: str | Column, n: int, keys=KEYS, order=ORDER) -> Column:
    return full(F.sum(c(x)), x, trailing(n, keys, order), n)


def rolling_max(x: str | Column, n: int, keys=KEYS, order=ORDER) -> Column:
    return full(F.max(c(x)), x, trailing(n, keys, order), n)


def rolling_min(x: str | Column, n: int, keys=KEYS, order=ORDER) -> Column:
    return full(F.min(c(x)), x, trailing(n, keys, order), n)


def rolling_std(x: str | Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Sample standard deviation over the bar and n-1 before."""
    return full(F.stddev_samp(c(x)), x, trailing(n, keys, order), n)


PRICE_SCALE = 100_000_000


def price_units(x: str | Column) -> Column:
    """A price as an exact integer count of 1e-8 units, so that comparisons
    of a price with a mean of prices are decided exactly (a flat series
    equals its mean) rather than by the last bit of a float sum."""
    return F.round(c(x) * PRICE_SCALE).cast("long")


def above_mean(x: str | Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Sign of x minus its n-bar mean (1, 0 or -1), exact on prices;
    NULL until the window is full."""
    w = trailing(n, keys, order)
    units = price_units(x)
    total = F.sum(units).over(w)
    return F.when(F.count(c(x)).over(w) == n, F.signum(units * n - total).cast("int"))


def lag(x: str | Column, k: int = 1, keys=KEYS, order=ORDER) -> Column:
    return F.lag(c(x), k).over(series_window(keys, order))


def lead(x: str | Column, k: int = 1, keys=KEYS, order=ORDER) -> Column:
    return F.lead(c(x), k).over(series_window(keys, order))


def is_first(keys=KEYS, order=ORDER) -> Column:
    return F.lag(F.lit(1), 1).over(series_window(keys, order)).isNull()


def row_index(keys=KEYS, order=ORDER) -> Column:
    """0-based position of the bar in its series."""
    return F.row_number().over(series_window(keys, order)) - 1

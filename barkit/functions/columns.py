"""Column expressions shared by every operator.

All helpers return Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, which would
    otherwise win max() and pass `x > threshold` tests."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_bad(c: str | Column) -> Column:
    """True when a value is NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL (never inf, never an ANSI error)."""
    return F.try_divide(col(a), col(b))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals, ties to even, on the binary value.

    Equals NumPy's ``np.round`` (rint of the scaled value); ``bround``
    rounds the decimal expansion instead and differs on binary ties."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def normalise_symbol(c: str | Column = "symbol") -> Column:
    """Contract symbols are compared trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def hhmm_minutes(c: str | Column) -> Column:
    """Minutes after midnight of an unpadded HHmm integer (930 -> 570)."""
    c = col(c)
    return (c / 100).cast("int") * 60 + c % 100


def date_from_yyyymmdd(c: str | Column) -> Column:
    c = col(c)
    return F.make_date((c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100)


def ts_from_date_hhmm(date_int: str | Column, hhmm: str | Column) -> Column:
    """Naive exchange wall-clock timestamp from yyyyMMdd and HHmm integers."""
    d = col(date_int)
    t = col(hhmm)
    return F.make_timestamp_ntz(
        (d / 10000).cast("int"),
        (d / 100).cast("int") % 100,
        d % 100,
        (t / 100).cast("int"),
        t % 100,
        F.lit(0),
    )


def sign(c: str | Column) -> Column:
    return F.signum(col(c))

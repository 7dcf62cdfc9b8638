"""Column-level helpers (Catalyst expressions only)."""

from barkit.functions.columns import (
    col,
    date_from_yyyymmdd,
    div,
    hhmm_minutes,
    is_bad,
    nan_to_null,
    normalise_symbol,
    round_half_even,
    sign,
    ts_from_date_hhmm,
)

__all__ = [
    "col",
    "date_from_yyyymmdd",
    "div",
    "hhmm_minutes",
    "is_bad",
    "nan_to_null",
    "normalise_symbol",
    "round_half_even",
    "sign",
    "ts_from_date_hhmm",
]

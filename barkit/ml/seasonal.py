"""Trend plus weekly and yearly seasonality, fitted per contract.

The model is ridge regression on a design of a linear trend, hinge terms
at evenly spaced change points of the history's first 80%, and Fourier
terms of the day of week and of the year (a point-forecast form of
additive trend-seasonal models). Each contract's history is one bounded
group (a few thousand days): the design and the ridge solve run with NumPy
inside ``applyInPandas``, so Spark spreads contracts and cutoffs over the
cluster and nothing passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_POINTS = 10
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
RIDGE = 1.0


def design(days: np.ndarray, origin: float, span: float) -> np.ndarray:
    """Columns for days since an origin, scaled by the history span."""
    t = (days - origin) / max(span, 1.0)
    cols = [np.ones_like(t), t]
    for c in np.linspace(0.0, 0.8, CHANGE_POINTS + 2)[1:-1]:
        cols.append(np.maximum(0.0, t - c))
    dow = np.mod(days + 3, 7)  # days since 1970-01-01 (a Thursday): Monday = 0
    for k in range(1, WEEKLY_ORDER + 1):
        cols += [np.sin(2 * np.pi * k * dow / 7), np.cos(2 * np.pi * k * dow / 7)]
    for k in range(1, YEARLY_ORDER + 1):
        cols += [np.sin(2 * np.pi * k * days / 365.25), np.cos(2 * np.pi * k * days / 365.25)]
    return np.column_stack(cols)


def fit_predict(train_days: np.ndarray, y: np.ndarray, predict_days: np.ndarray) -> np.ndarray:
    """Ridge fit on (train_days, y); point forecasts at predict_days."""
    origin, span = float(train_days.min()), float(train_days.max() - train_days.min())
    x = design(train_days, origin, span)
    mu, sd = y.mean(), y.std() or 1.0
    penalty = RIDGE * np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    coef = np.linalg.solve(x.T @ x + penalty, x.T @ ((y - mu) / sd))
    return design(predict_days, origin, span) @ coef * sd + mu


def _days(dates: pd.Series) -> np.ndarray:
    return (pd.to_datetime(dates).to_numpy().astype("datetime64[D]").astype("int64")).astype(float)


def _forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date")
    hist = pdf[pdf["is_future"] == 0]
    days = _days(pdf["bar_date"])
    forecast = fit_predict(_days(hist["bar_date"]), hist["close"].to_numpy(dtype=float), days)
    actual = np.where(pdf["is_future"].to_numpy() == 0, pdf["close"].to_numpy(dtype=float), np.nan)
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "bar_date": pdf["bar_date"].to_numpy(),
                         "forecast": forecast, "actual": actual})


def seasonal_forecast(history: DataFrame, future: DataFrame) -> DataFrame:
    """``history``: (symbol, bar_date, close); ``future``: (symbol,
    bar_date) of dates to forecast. One row per date with the forecast and
    the actual close (NULL on future dates)."""
    rows = history.select("symbol", "bar_date", "close", F.lit(0).alias("is_future")).unionByName(
        future.select("symbol", "bar_date", F.lit(None).cast("double").alias("close"), F.lit(1).alias("is_future"))
    )
    return rows.groupBy("symbol").applyInPandas(
        _forecast_group, "symbol string, bar_date date, forecast double, actual double"
    )


def _cutoffs(days: np.ndarray, initial: int, period: int, horizon: int) -> list[float]:
    first, last = days.min(), days.max()
    out = []
    cut = last - horizon
    while cut - first >= initial:
        out.append(cut)
        cut -= period
    return out


def _rolling_group(pdf: pd.DataFrame, initial: int, period: int, horizon: int) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date")
    days = _days(pdf["bar_date"])
    y = pdf["close"].to_numpy(dtype=float)
    parts = []
    for cut in _cutoffs(days, initial, period, horizon):
        train = days <= cut
        test = (days > cut) & (days <= cut + horizon)
        if not test.any() or train.sum() < 2:
            continue
        parts.append(pd.DataFrame({
            "symbol": pdf["symbol"].to_numpy()[test],
            "cutoff": np.datetime64("1970-01-01") + np.timedelta64(int(cut), "D"),
            "bar_date": pdf["bar_date"].to_numpy()[test],
            "forecast": fit_predict(days[train], y[train], days[test]),
            "actual": y[test],
        }))
    if not parts:
        return pd.DataFrame({"symbol": [], "cutoff": [], "bar_date": [], "forecast": [], "actual": []})
    out = pd.concat(parts, ignore_index=True)
    out["cutoff"] = pd.to_datetime(out["cutoff"]).dt.date
    return out


def rolling_origin_cv(history: DataFrame, initial: int = 730, period: int = 90, horizon: int = 30) -> DataFrame:
    """Refit at cutoffs stepping back by ``period`` days from ``last -
    horizon`` while ``initial`` days of history precede; predict the dates
    in (cutoff, cutoff + horizon]."""
    rows = history.select("symbol", "bar_date", "close")
    return rows.groupBy("symbol").applyInPandas(
        lambda pdf: _rolling_group(pdf, initial, period, horizon),
        "symbol string, cutoff date, bar_date date, forecast double, actual double",
    )

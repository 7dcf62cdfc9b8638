"""Market regimes: a four-component Gaussian mixture per contract.

Each contract's daily bars are one bounded group (a few thousand rows), so
the mixture is fitted inside ``applyInPandas`` with NumPy: spherical
components, expectation-maximisation from seeded starts, the best
log-likelihood kept. Spark spreads the contracts over the cluster; no
contract's rows leave its task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

INPUTS = ["open", "high", "low", "close", "volume"]


def _em_spherical(x: np.ndarray, k: int, seed: int, iters: int = 200) -> tuple[float, np.ndarray]:
    """Spherical Gaussian mixture by EM; returns (log-likelihood, labels)."""
    n, d = x.shape
    rng = np.random.default_rng(seed)
    means = x[rng.choice(n, size=k, replace=False)].astype(float)
    var = np.full(k, x.var(axis=0).mean() + 1e-9)
    weights = np.full(k, 1.0 / k)
    loglik = -np.inf
    for _ in range(iters):
        dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
        logp = np.log(weights)[None, :] - 0.5 * d * np.log(2 * np.pi * var)[None, :] - dist / (2 * var[None, :])
        top = logp.max(axis=1, keepdims=True)
        resp = np.exp(logp - top)
        total = resp.sum(axis=1, keepdims=True)
        new_loglik = float((top[:, 0] + np.log(total[:, 0])).sum())
        resp /= total
        nk = resp.sum(axis=0) + 1e-12
        weights = nk / n
        means = (resp.T @ x) / nk[:, None]
        dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
        var = (resp * dist).sum(axis=0) / (d * nk) + 1e-9
        if abs(new_loglik - loglik) < 1e-8 * max(1.0, abs(new_loglik)):
            loglik = new_loglik
            break
        loglik = new_loglik
    return loglik, resp.argmax(axis=1)


def _fit_group(pdf: pd.DataFrame, k: int, seeds: tuple[int, ...]) -> pd.DataFrame:
    x = pdf[INPUTS].to_numpy(dtype=float)
    if len(x) < k:
        labels = np.zeros(len(x), dtype=int)
    else:
        best = max((_em_spherical(x, k, s) for s in seeds), key=lambda r: r[0])
        labels = best[1]
    return pd.DataFrame({"symbol": pdf["symbol"], "bar_date": pdf["bar_date"], "regime": labels.astype("int32")})


def market_regimes(bars: DataFrame, k: int = 4, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Regime 0..k-1 per bar from a mixture fitted per symbol on unscaled
    OHLCV; rows with a missing input are left out. Equal bars get equal
    regimes (a bar's label is a function of its values and its symbol's
    fitted mixture)."""
    rows = bars.select("symbol", "bar_date", *INPUTS).na.drop(subset=INPUTS)
    return rows.groupBy("symbol").applyInPandas(
        lambda pdf: _fit_group(pdf.sort_values("bar_date"), k, seeds),
        schema="symbol string, bar_date date, regime int",
    )


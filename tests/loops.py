"""Plain NumPy loops of the recursive indicators, written straight from
their definitions, to check the window-based Spark versions."""

from __future__ import annotations

import numpy as np

NAN = np.nan


def ewm(x, span, min_periods):
    """Adjusted exponential mean; NaN ages the weights and repeats the
    last result; NaN until max(min_periods, 1) values were seen."""
    b = 1 - 2 / (span + 1)
    out = np.full(len(x), NAN)
    num = den = 0.0
    seen = 0
    last = NAN
    for t, v in enumerate(x):
        num *= b
        den *= b
        if not np.isnan(v):
            num += v
            den += 1
            seen += 1
            if seen >= max(min_periods, 1):
                last = num / den
        out[t] = last
    return out


def lag(x, k=1):
    out = np.full(len(x), NAN)
    if k < len(x):
        out[k:] = x[: len(x) - k]
    return out


def lead(x, k=1):
    out = np.full(len(x), NAN)
    if k < len(x):
        out[: len(x) - k] = x[k:]
    return out


def rolling(x, n, fn):
    out = np.full(len(x), NAN)
    for t in range(n - 1, len(x)):
        w = x[t - n + 1 : t + 1]
        if not np.isnan(w).any():
            out[t] = fn(w)
    return out


def sdiv(a, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(b == 0, NAN, a / np.where(b == 0, 1, b))
    return r


def true_range(h, l, c):
    pc = lag(c)
    tr = np.maximum(h, pc) - np.minimum(l, pc)
    tr[0] = 0.0
    return tr


def seeded(x, start, seed, beta, gain):
    out = np.full(len(x), NAN)
    if start >= len(x):
        return out
    out[start] = seed
    for t in range(start + 1, len(x)):
        out[t] = beta * out[t - 1] + gain * x[t]
    return out


def ema_seeded(x, n):
    a = 2 / (n + 1)
    if len(x) < n:
        return np.full(len(x), NAN)
    return seeded(x, n - 1, x[:n].mean(), 1 - a, a)


def macd(c):
    out = np.full((3, len(c)), NAN)
    if len(c) < 34:
        return out
    e12 = seeded(c, 25, c[14:26].mean(), 1 - 2 / 13, 2 / 13)
    e26 = seeded(c, 25, c[0:26].mean(), 1 - 2 / 27, 2 / 27)
    line = e12 - e26
    sig = seeded(line, 33, line[25:34].mean(), 0.8, 0.2)
    line[:33] = NAN
    return np.vstack([line, sig, line - sig])


def rsi(c):
    out = np.full(len(c), NAN)
    if len(c) < 15:
        return out
    d = np.diff(c)
    g, lo = np.maximum(d, 0), np.maximum(-d, 0)
    G, L = g[:14].mean(), lo[:14].mean()
    for t in range(14, len(c)):
        if t > 14:
            G = G + (g[t - 1] - G) / 14
            L = L + (lo[t - 1] - L) / 14
        out[t] = 0.0 if G + L == 0 else 100 * G / (G + L)
    return out


def atr(h, l, c):
    out = np.full(len(c), NAN)
    if len(c) < 15:
        return out
    tr = true_range(h, l, c)
    a = tr[1:15].mean()
    out[14] = a
    for t in range(15, len(c)):
        a = a + (tr[t] - a) / 14
        out[t] = a
    return out


def adx(h, l, c):
    n = len(c)
    out = np.full(n, NAN)
    if n < 28:
        return out
    tr = true_range(h, l, c)
    up = h - lag(h)
    dn = lag(l) - l
    pdm = np.where((up > dn) & (up > 0), up, 0.0)
    mdm = np.where((dn > up) & (dn > 0), dn, 0.0)
    s_tr, s_p, s_m = tr[1:14].sum(), pdm[1:14].sum(), mdm[1:14].sum()
    dx = np.full(n, NAN)
    for t in range(14, n):
        s_tr = s_tr * 13 / 14 + tr[t]
        s_p = s_p * 13 / 14 + pdm[t]
        s_m = s_m * 13 / 14 + mdm[t]
        dip, dim = 100 * s_p / s_tr, 100 * s_m / s_tr
        dx[t] = 100 * abs(dip - dim) / (dip + dim)
    a = dx[14:28].mean()
    out[27] = a
    for t in range(28, n):
        a = a + (dx[t] - a) / 14
        out[t] = a
    return out

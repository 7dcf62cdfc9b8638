"""Recursive indicators against plain loops over the same clean bars."""

import numpy as np
import pytest

from barkit.plans import indicator_jobs as jobs
from tests import loops as lp
from tests.oracle import duckdb_frame, spark_frame


def _bars(tables):
    return duckdb_frame(tables, "WITH " + jobs.CLEAN_DAILY_BARS_SQL + " SELECT * FROM bars ORDER BY symbol, bar_date")


def _expected(name, g):
    h, l, c, v = (g[x].to_numpy(dtype=float) for x in ("high", "low", "close", "volume"))
    if name == "ema_adjusted":
        return {"ema": lp.ewm(c, 10, 9)}
    if name == "atr_ewm":
        return {"atr": lp.ewm(lp.true_range(h, l, c), 14, 14)}
    if name == "trix":
        e = lp.ewm(lp.ewm(lp.ewm(c, 15, 14), 15, 14), 15, 14)
        t = lp.sdiv(e - lp.lag(e), lp.lag(e))
        t[0] = 0.0
        return {"trix": t}
    if name == "adx_ewm":
        up, dn = lp.lead(h) - h, l - lp.lead(l)
        pdm = np.where(np.isnan(up), np.nan, np.where((up > dn) & (up > 0), up, 0.0))
        mdm = np.where(np.isnan(up), np.nan, np.where((dn > up) & (dn > 0), dn, 0.0))
        a = lp.ewm(lp.true_range(h, l, c), 14, 14)
        dp, dm = lp.sdiv(lp.ewm(pdm, 14, 13), a), lp.sdiv(lp.ewm(mdm, 14, 13), a)
        return {"adx": lp.ewm(lp.sdiv(np.abs(dp - dm), dp + dm), 14, 13)}
    if name == "macd_ewm":
        line = lp.ewm(c, 12, 25) - lp.ewm(c, 26, 25)
        sig = lp.ewm(line, 9, 8)
        return {"line": line, "signal": sig, "diff": line - sig}
    if name == "mass_index":
        e = lp.ewm(h - l, 9, 8)
        return {"mass": lp.rolling(lp.sdiv(e, lp.ewm(e, 9, 8)), 25, np.sum)}
    if name == "rsi_directional":
        up, dn = h - lp.lag(h), lp.lag(l) - l
        pdm = np.where((up > dn) & (up > 0), up, 0.0)
        mdm = np.where((dn > up) & (dn > 0), dn, 0.0)
        p, q = lp.ewm(pdm, 14, 13), lp.ewm(mdm, 14, 13)
        return {"rsi": lp.sdiv(p, p + q)}
    if name == "tsi":
        dc = c - lp.lag(c)

        def f(x):
            return lp.ewm(lp.ewm(x, 25, 24), 13, 12)

        return {"tsi": lp.sdiv(f(dc), f(np.abs(dc)))}
    if name == "chaikin":
        mfv = lp.sdiv(v * (2 * c - h - l), h - l)
        return {"chaikin": lp.ewm(mfv, 3, 2) - lp.ewm(mfv, 10, 9)}
    if name == "coppock":
        r = lp.sdiv(c - lp.lag(c, 10), lp.lag(c, 10)) + lp.sdiv(c - lp.lag(c, 13), lp.lag(c, 13))
        return {"coppock": lp.ewm(r, 10, 10)}
    if name == "stoch_slow_ewm":
        hh, ll = lp.rolling(h, 14, np.max), lp.rolling(l, 14, np.min)
        k = lp.sdiv(c - ll, hh - ll)
        d = lp.ewm(k, 3, 2)
        return {"slow_k": lp.ewm(k, 3, 2), "slow_d": lp.ewm(d, 3, 2)}
    if name == "ema":
        return {"ema": lp.ema_seeded(c, 10)}
    if name == "macd":
        m, s, hst = lp.macd(c)
        return {"macd": m, "signal": s, "hist": hst}
    if name == "rsi":
        return {"rsi": lp.rsi(c)}
    if name == "atr":
        return {"atr": lp.atr(h, l, c)}
    if name == "adx":
        return {"adx": lp.adx(h, l, c)}
    raise KeyError(name)


CASES = {
    "ema_adjusted": jobs.ema_adjusted_table,
    "atr_ewm": jobs.atr_ewm_table,
    "trix": jobs.trix_table,
    "adx_ewm": jobs.adx_ewm_table,
    "macd_ewm": jobs.macd_ewm_table,
    "mass_index": jobs.mass_index_table,
    "rsi_directional": jobs.rsi_directional_table,
    "tsi": jobs.tsi_table,
    "chaikin": jobs.chaikin_table,
    "coppock": jobs.coppock_table,
    "stoch_slow_ewm": jobs.stoch_slow_ewm_table,
    "ema": jobs.ema_table,
    "macd": jobs.macd_table,
    "rsi": jobs.rsi_table,
    "atr": jobs.atr_table,
    "adx": jobs.adx_table,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recursive_indicator_matches_loop(spark, request, which, name):
    tables = request.getfixturevalue(which)
    bars = _bars(tables)
    got = spark_frame(CASES[name](spark, tables)).sort_values(["symbol", "bar_date"]).reset_index(drop=True)
    assert len(got) == len(bars)
    for sym, g in bars.groupby("symbol", sort=True):
        mine = got[got.symbol == sym]
        for col, want in _expected(name, g.reset_index(drop=True)).items():
            have = mine[col].to_numpy(dtype=float)
            assert np.array_equal(np.isnan(have), np.isnan(want)), (sym, col, np.flatnonzero(np.isnan(have) != np.isnan(want))[:5])
            m = ~np.isnan(want)
            np.testing.assert_allclose(have[m], want[m], rtol=1e-8, atol=1e-10, err_msg=f"{sym} {col}")

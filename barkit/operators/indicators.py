"""Technical indicators over daily (or any) bar series.

Every function takes a bar DataFrame with ``open, high, low, close, volume``
plus the series keys and order column, and returns it with the indicator
columns added. Values are NULL until their windows are full and on division
by zero. All of them are built-in window expressions and the linear
recursions of :mod:`barkit.operators.smoothing`; the plans contain no Python
UDF, and every window is partitioned by the series keys so a whole chain of
indicators shuffles the bars once.

Two families are provided:

* the adjusted exponential form (``ewm``) used by the research scripts'
  own indicator module (``*_ewm`` names, ``trix``, ``tsi`` ...);
* the seeded, Wilder-style forms used by the feature table (``ema``,
  ``macd``, ``rsi``, ``adx``, ``atr``, ``cci``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.functions import div
from barkit.operators.series import (
    KEYS,
    ORDER,
    c,
    full,
    is_first,
    lag,
    lead,
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_std,
    rolling_sum,
    trailing,
)
from barkit.operators.smoothing import ROW_INDEX, ewm_means, seeded_recursions, with_row_index



def _tp():
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def true_range(keys=KEYS, order=ORDER):
    """max(H, C[-1]) - min(L, C[-1]); 0 on the first bar."""
    pc = lag("close", 1, keys, order)
    return F.when(pc.isNull(), F.lit(0.0)).otherwise(F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc))


def money_flow_volume():
    return div(F.col("volume") * (2 * F.col("close") - F.col("high") - F.col("low")), F.col("high") - F.col("low"))


def directional_moves(ahead_one: bool, keys=KEYS, order=ORDER):
    """(+DM, -DM). With ``ahead_one`` the move is read from this bar to the
    next (NULL on the last bar); otherwise from the previous bar to this
    one (0 on the first bar)."""
    if ahead_one:
        up = lead("high", 1, keys, order) - F.col("high")
        dn = F.col("low") - lead("low", 1, keys, order)
    else:
        up = F.col("high") - lag("high", 1, keys, order)
        dn = lag("low", 1, keys, order) - F.col("low")
    plus = F.when(up.isNull() | dn.isNull(), F.lit(None)).when((up > dn) & (up > 0), up).otherwise(F.lit(0.0))
    minus = F.when(up.isNull() | dn.isNull(), F.lit(None)).when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0))
    if not ahead_one:
        plus = F.coalesce(plus, F.lit(0.0))
        minus = F.coalesce(minus, F.lit(0.0))
    return plus.cast("double"), minus.cast("double")


def roc(x, k: int, keys=KEYS, order=ORDER):
    """(x - x[-k]) / x[-k]."""
    prev = lag(x, k, keys, order)
    return div(c(x) - prev, prev)


# ------------------------------------------------------------ simple windows


def sma(bars: DataFrame, n: int = 10, src: str = "close", out: str = "sma", keys=KEYS, order=ORDER) -> DataFrame:
    return bars.withColumn(out, rolling_mean(src, n, keys, order))


def momentum(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    return bars.withColumn("momentum", F.col("close") - lag("close", n, keys, order))


def rate_of_change(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    """Fraction, with a lag of n-1 bars."""
    return bars.withColumn("roc", roc("close", n - 1, keys, order))


def bollinger(bars: DataFrame, n: int = 20, keys=KEYS, order=ORDER) -> DataFrame:
    m = rolling_mean("close", n, keys, order)
    s = rolling_std("close", n, keys, order)
    df = bars.withColumn("_m", m).withColumn("_s", s)
    return df.withColumn("width", div(4 * F.col("_s"), F.col("_m"))).withColumn(
        "pct_b", div(F.col("close") - F.col("_m") + 2 * F.col("_s"), 4 * F.col("_s"))
    ).drop("_m", "_s")


def pivot_points(bars: DataFrame) -> DataFrame:
    pp = (F.col("high") + F.col("low") + F.col("close")) / 3
    return bars.withColumns(
        {
            "pp": pp,
            "r1": 2 * pp - F.col("low"),
            "s1": 2 * pp - F.col("high"),
            "r2": pp + F.col("high") - F.col("low"),
            "s2": pp - F.col("high") + F.col("low"),
            "r3": F.col("high") + 2 * (pp - F.col("low")),
            "s3": F.col("low") - 2 * (F.col("high") - pp),
        }
    )


def stoch_single_bar(bars: DataFrame) -> DataFrame:
    return bars.withColumn("k", div(F.col("close") - F.col("low"), F.col("high") - F.col("low")))


def stoch_k_d(bars: DataFrame, n: int = 14, d_n: int = 3, fillna: bool = False, keys=KEYS, order=ORDER) -> DataFrame:
    """%K on a 0-100 scale and its d_n-bar mean; ``fillna`` puts 50 into
    missing values before and after smoothing."""
    hh = rolling_max("high", n, keys, order)
    ll = rolling_min("low", n, keys, order)
    k = 100 * div(F.col("close") - ll, hh - ll)
    if fillna:
        k = F.coalesce(k, F.lit(50.0))
    df = bars.withColumn("stoch_k", k)
    d = rolling_mean("stoch_k", d_n, keys, order)
    if fillna:
        d = F.coalesce(d, F.lit(50.0))
    return df.withColumn("stoch_d", d)


def _unit_stoch(n: int, keys, order):
    hh = rolling_max("high", n, keys, order)
    ll = rolling_min("low", n, keys, order)
    return div(F.col("close") - ll, hh - ll)


def stoch_slow_ewm(bars: DataFrame, nk: int = 14, nd: int = 3, ns: int = 3, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_k", _unit_stoch(nk, keys, order))
    df = ewm_means(df, {"_d": ("_k", nd, nd - 1), "slow_k": ("_k", ns, ns - 1)}, keys, order)
    df = ewm_means(df, {"slow_d": ("_d", ns, ns - 1)}, keys, order)
    return df.drop("_k", "_d")


def stoch_slow_sma(bars: DataFrame, nk: int = 14, nd: int = 3, ns: int = 3, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_k", _unit_stoch(nk, keys, order))
    df = df.withColumn("_d", rolling_mean("_k", nd, keys, order)).withColumn(
        "slow_k", rolling_mean("_k", ns, keys, order)
    )
    return df.withColumn("slow_d", rolling_mean("_d", ns, keys, order)).drop("_k", "_d")


def vortex(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    vm = F.abs(F.col("high") - lag("low", 1, keys, order)) - F.abs(F.col("low") - lag("high", 1, keys, order))
    df = bars.withColumn("_vm", F.coalesce(vm, F.lit(0.0))).withColumn("_tr", true_range(keys, order))
    return df.withColumn(
        "vortex", div(rolling_sum("_vm", n, keys, order), rolling_sum("_tr", n, keys, order))
    ).drop("_vm", "_tr")


def kst(bars: DataFrame, r=(10, 15, 20, 30), n=(10, 10, 10, 15), keys=KEYS, order=ORDER) -> DataFrame:
    """Weighted sum of four summed rates of change (sums, not means)."""
    df = bars.withColumns({f"_roc{j}": roc("close", rj - 1, keys, order) for j, rj in enumerate(r)})
    total = None
    for j, nj in enumerate(n):
        term = (j + 1) * rolling_sum(f"_roc{j}", nj, keys, order)
        total = term if total is None else total + term
    return df.withColumn("kst", total).drop(*[f"_roc{j}" for j in range(len(r))])


def accdist_roc(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_mfv", money_flow_volume())
    return df.withColumn("value", roc("_mfv", n - 1, keys, order)).drop("_mfv")


def money_flow(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    """Mean of pos/(TP*V) over n bars, pos = TP*V on bars where TP rose."""
    df = bars.withColumn("_tp", _tp())
    prev = lag("_tp", 1, keys, order)
    pos = F.when(prev.isNotNull() & (F.col("_tp") > prev), F.col("_tp") * F.col("volume")).otherwise(F.lit(0.0))
    df = df.withColumn("_ratio", div(pos, F.col("_tp") * F.col("volume")))
    return df.withColumn("mfi", rolling_mean("_ratio", n, keys, order)).drop("_tp", "_ratio")


def obv_mean(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    term = F.when(is_first(keys, order), F.lit(0.0)).otherwise(
        F.signum(F.col("close") - lag("close", 1, keys, order)) * F.col("volume")
    )
    df = bars.withColumn("_term", term)
    return df.withColumn("obv", rolling_mean("_term", n, keys, order)).drop("_term")


def force_index(bars: DataFrame, n: int = 13, keys=KEYS, order=ORDER) -> DataFrame:
    return bars.withColumn(
        "force", (F.col("close") - lag("close", n, keys, order)) * (F.col("volume") - lag("volume", n, keys, order))
    )


def ease_of_movement(bars: DataFrame, n: int = 14, fillna: bool = False, keys=KEYS, order=ORDER) -> DataFrame:
    term = div(((F.col("high") - lag("high", 1, keys, order)) + (F.col("low") - lag("low", 1, keys, order))) * (F.col("high") - F.col("low")), 2 * F.col("volume"))
    df = bars.withColumn("_term", term)
    eom = rolling_mean("_term", n, keys, order)
    if fillna:
        eom = F.coalesce(eom, F.lit(0.0))
    return df.withColumn("eom", eom).drop("_term")


def cci_zscore(bars: DataFrame, n: int = 20, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_tp", _tp())
    return df.withColumn(
        "cci",
        div(F.col("_tp") - rolling_mean("_tp", n, keys, order), rolling_std("_tp", n, keys, order)),
    ).drop("_tp")


def keltner(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumns(
        {
            "_mid": (F.col("high") + F.col("low") + F.col("close")) / 3,
            "_up": (4 * F.col("high") - 2 * F.col("low") + F.col("close")) / 3,
            "_lo": (-2 * F.col("high") + 4 * F.col("low") + F.col("close")) / 3,
        }
    )
    return df.withColumns(
        {
            "middle": rolling_mean("_mid", n, keys, order),
            "upper": rolling_mean("_up", n, keys, order),
            "lower": rolling_mean("_lo", n, keys, order),
        }
    ).drop("_mid", "_up", "_lo")


def ultimate_oscillator(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """4*a7 + 2*a14 + a28 with a_n = sum(BP, n)/sum(TR, n); scale 0 to 7."""
    pc = lag("close", 1, keys, order)
    bp = F.when(pc.isNull(), F.lit(0.0)).otherwise(F.col("close") - F.least(F.col("low"), pc))
    df = bars.withColumn("_bp", bp).withColumn("_tr", true_range(keys, order))

    def a(n):
        return div(rolling_sum("_bp", n, keys, order), rolling_sum("_tr", n, keys, order))

    return df.withColumn("uo", 4 * a(7) + 2 * a(14) + a(28)).drop("_bp", "_tr")


def donchian_width(bars: DataFrame, n: int = 20, keys=KEYS, order=ORDER) -> DataFrame:
    """max(H) - min(L) over n bars, delayed n-1 bars: NULL before n-1, 0 for
    n-1 <= t < 2n-2, NULL on the series' last bar."""
    df = with_row_index(bars, keys, order)
    df = df.withColumn("_w", rolling_max("high", n, keys, order) - rolling_min("low", n, keys, order))
    t = F.col(ROW_INDEX)
    last = lead(F.lit(1), 1, keys, order).isNull()
    value = (
        F.when(last, F.lit(None))
        .when(t < n - 1, F.lit(None))
        .when(t < 2 * n - 2, F.lit(0.0))
        .otherwise(lag("_w", n - 1, keys, order))
    )
    return df.withColumn("donchian", value.cast("double")).drop("_w", ROW_INDEX)


def rolling_std_close(bars: DataFrame, n: int = 20, keys=KEYS, order=ORDER) -> DataFrame:
    return bars.withColumn("std", rolling_std("close", n, keys, order))


# ------------------------------------------------- adjusted exponential family


def ema_adjusted(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    return ewm_means(bars, {"ema": ("close", n, n - 1)}, keys, order)


def atr_ewm(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_tr", true_range(keys, order))
    return ewm_means(df, {"atr": ("_tr", n, n)}, keys, order).drop("_tr")


def trix(bars: DataFrame, n: int = 15, keys=KEYS, order=ORDER) -> DataFrame:
    df = ewm_means(bars, {"_e1": ("close", n, n - 1)}, keys, order)
    df = ewm_means(df, {"_e2": ("_e1", n, n - 1)}, keys, order)
    df = ewm_means(df, {"_e3": ("_e2", n, n - 1)}, keys, order)
    value = F.when(is_first(keys, order), F.lit(0.0)).otherwise(roc("_e3", 1, keys, order))
    return df.withColumn("trix", value).drop("_e1", "_e2", "_e3")


def adx_ewm(bars: DataFrame, n: int = 14, n_adx: int = 14, causal: bool = False, keys=KEYS, order=ORDER) -> DataFrame:
    """DI and ADX from adjusted exponential means. By default the directional
    move of bar t is read from t to t+1 (the research code's alignment);
    ``causal=True`` reads it from t-1 to t."""
    plus, minus = directional_moves(not causal, keys, order)
    df = bars.withColumns({"_tr": true_range(keys, order), "_pdm": plus, "_mdm": minus})
    df = ewm_means(
        df,
        {"_atr": ("_tr", n, n), "_ep": ("_pdm", n, n - 1), "_em": ("_mdm", n, n - 1)},
        keys,
        order,
    )
    df = df.withColumn("_dp", div(F.col("_ep"), F.col("_atr"))).withColumn(
        "_dm", div(F.col("_em"), F.col("_atr"))
    )
    df = df.withColumn("_dx", div(F.abs(F.col("_dp") - F.col("_dm")), F.col("_dp") + F.col("_dm")))
    df = ewm_means(df, {"adx": ("_dx", n_adx, n_adx - 1)}, keys, order)
    return df.drop("_tr", "_pdm", "_mdm", "_atr", "_ep", "_em", "_dp", "_dm", "_dx")


def macd_ewm(bars: DataFrame, fast: int = 12, slow: int = 26, sig: int = 9, keys=KEYS, order=ORDER) -> DataFrame:
    df = ewm_means(bars, {"_f": ("close", fast, slow - 1), "_s": ("close", slow, slow - 1)}, keys, order)
    df = df.withColumn("line", F.col("_f") - F.col("_s"))
    df = ewm_means(df, {"signal": ("line", sig, sig - 1)}, keys, order)
    return df.withColumn("diff", F.col("line") - F.col("signal")).drop("_f", "_s")


def mass_index(bars: DataFrame, n_ewm: int = 9, n_sum: int = 25, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_range", F.col("high") - F.col("low"))
    df = ewm_means(df, {"_e": ("_range", n_ewm, n_ewm - 1)}, keys, order)
    df = ewm_means(df, {"_ee": ("_e", n_ewm, n_ewm - 1)}, keys, order)
    df = df.withColumn("_ratio", div(F.col("_e"), F.col("_ee")))
    return df.withColumn("mass", rolling_sum("_ratio", n_sum, keys, order)).drop("_range", "_e", "_ee", "_ratio")


def rsi_directional(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    plus, minus = directional_moves(False, keys, order)
    df = bars.withColumns({"_pdm": plus, "_mdm": minus})
    df = ewm_means(df, {"_p": ("_pdm", n, n - 1), "_q": ("_mdm", n, n - 1)}, keys, order)
    return df.withColumn("rsi", div(F.col("_p"), F.col("_p") + F.col("_q"))).drop("_pdm", "_mdm", "_p", "_q")


def tsi(bars: DataFrame, r: int = 25, s: int = 13, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_dc", F.col("close") - lag("close", 1, keys, order)).withColumn("_adc", F.abs(F.col("_dc")))
    df = ewm_means(df, {"_m1": ("_dc", r, r - 1), "_a1": ("_adc", r, r - 1)}, keys, order)
    df = ewm_means(df, {"_m2": ("_m1", s, s - 1), "_a2": ("_a1", s, s - 1)}, keys, order)
    return df.withColumn("tsi", div(F.col("_m2"), F.col("_a2"))).drop("_dc", "_adc", "_m1", "_a1", "_m2", "_a2")


def chaikin(bars: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    df = bars.withColumn("_mfv", money_flow_volume())
    df = ewm_means(df, {"_e3": ("_mfv", 3, 2), "_e10": ("_mfv", 10, 9)}, keys, order)
    return df.withColumn("chaikin", F.col("_e3") - F.col("_e10")).drop("_mfv", "_e3", "_e10")


def coppock(bars: DataFrame, n: int = 10, keys=KEYS, order=ORDER) -> DataFrame:
    r1 = roc("close", (11 * n) // 10 - 1, keys, order)
    r2 = roc("close", (14 * n) // 10 - 1, keys, order)
    df = bars.withColumn("_sum", r1 + r2)
    return ewm_means(df, {"coppock": ("_sum", n, n)}, keys, order).drop("_sum")


# ---------------------------------------------- seeded (Wilder-style) family


def ema(bars: DataFrame, n: int = 10, src: str = "close", out: str = "ema", keys=KEYS, order=ORDER) -> DataFrame:
    """Seeded at t = n-1 with the mean of the first n values, then
    ``e = e[-1] + a*(x - e[-1])`` with ``a = 2/(n+1)``."""
    a = 2.0 / (n + 1)
    seed = rolling_mean(src, n, keys, order)
    df = with_row_index(bars, keys, order)
    return seeded_recursions(df, {out: (F.col(src), n - 1, seed, 1.0 - a, a)}, keys, order)


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, sig: int = 9, src: str = "close",
         out: Sequence[str] = ("macd", "signal", "hist"), keys=KEYS, order=ORDER) -> DataFrame:
    """Both averages seeded at t = slow-1 from their own trailing means; the
    signal is seeded at t = slow+sig-2 from the mean of the line."""
    start = slow - 1
    af, as_ = 2.0 / (fast + 1), 2.0 / (slow + 1)
    df = with_row_index(bars, keys, order)
    df = seeded_recursions(
        df,
        {
            "_ef": (F.col(src), start, rolling_mean(src, fast, keys, order), 1 - af, af),
            "_es": (F.col(src), start, rolling_mean(src, slow, keys, order), 1 - as_, as_),
        },
        keys,
        order,
    )
    line, signal, hist = out
    df = df.withColumn("_line", F.col("_ef") - F.col("_es"))
    s_start = start + sig - 1
    a = 2.0 / (sig + 1)
    df = seeded_recursions(
        df, {"_sig": (F.col("_line"), s_start, rolling_mean("_line", sig, keys, order), 1 - a, a)}, keys, order
    )
    t = F.col(ROW_INDEX)
    return df.withColumns(
        {
            line: F.when(t >= s_start, F.col("_line")),
            signal: F.col("_sig"),
            hist: F.when(t >= s_start, F.col("_line") - F.col("_sig")),
        }
    ).drop("_ef", "_es", "_line", "_sig")


def rsi(bars: DataFrame, n: int = 14, src: str = "close", out: str = "rsi", keys=KEYS, order=ORDER) -> DataFrame:
    """Wilder RSI, 0-100; 0 when gains and losses are both 0."""
    prev = lag(src, 1, keys, order)
    df = with_row_index(bars, keys, order)
    df = df.withColumn("_g", F.greatest(F.col(src) - prev, F.lit(0.0))).withColumn(
        "_l", F.greatest(prev - F.col(src), F.lit(0.0))
    )
    df = df.withColumn("_g", F.when(prev.isNotNull(), F.col("_g"))).withColumn(
        "_l", F.when(prev.isNotNull(), F.col("_l"))
    )
    b = (n - 1.0) / n
    df = seeded_recursions(
        df,
        {
            "_G": (F.col("_g"), n, rolling_mean("_g", n, keys, order), b, 1.0 / n),
            "_L": (F.col("_l"), n, rolling_mean("_l", n, keys, order), b, 1.0 / n),
        },
        keys,
        order,
    )
    total = F.col("_G") + F.col("_L")
    value = F.when(total == 0, F.lit(0.0)).otherwise(100 * div(F.col("_G"), total))
    return df.withColumn(out, value).drop("_g", "_l", "_G", "_L")


def atr(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    """Wilder ATR: the mean of TR over t = 1..n at t = n, then
    ``atr = atr[-1] + (TR - atr[-1])/n``."""
    pc = lag("close", 1, keys, order)
    df = with_row_index(bars, keys, order)
    df = df.withColumn("_tr", F.when(pc.isNotNull(), F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc)))
    b = (n - 1.0) / n
    df = seeded_recursions(
        df, {"atr": (F.col("_tr"), n, rolling_mean("_tr", n, keys, order), b, 1.0 / n)}, keys, order
    )
    return df.drop("_tr")


def adx(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    """Wilder ADX: +DM, -DM and TR summed over t = 1..n-1, then
    ``S = S[-1]*(n-1)/n + x``; DX from t = n; ADX the mean of n DX at
    t = 2n-1, then Wilder smoothing."""
    pc = lag("close", 1, keys, order)
    up = F.col("high") - lag("high", 1, keys, order)
    dn = lag("low", 1, keys, order) - F.col("low")
    df = with_row_index(bars, keys, order)
    df = df.withColumns(
        {
            "_tr": F.when(pc.isNotNull(), F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc)),
            "_pdm": F.when(pc.isNotNull(), F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0))),
            "_mdm": F.when(pc.isNotNull(), F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0))),
        }
    )
    b = (n - 1.0) / n
    start = n - 1
    df = seeded_recursions(
        df,
        {
            "_str": (F.col("_tr"), start, rolling_sum("_tr", n - 1, keys, order), b, 1.0),
            "_spdm": (F.col("_pdm"), start, rolling_sum("_pdm", n - 1, keys, order), b, 1.0),
            "_smdm": (F.col("_mdm"), start, rolling_sum("_mdm", n - 1, keys, order), b, 1.0),
        },
        keys,
        order,
    )
    dip = 100 * div(F.col("_spdm"), F.col("_str"))
    dim = 100 * div(F.col("_smdm"), F.col("_str"))
    t = F.col(ROW_INDEX)
    df = df.withColumn("_dx", F.when(t >= n, 100 * div(F.abs(dip - dim), dip + dim)))
    a_start = 2 * n - 1
    df = seeded_recursions(
        df, {"adx": (F.col("_dx"), a_start, rolling_mean("_dx", n, keys, order), b, 1.0 / n)}, keys, order
    )
    return df.drop("_tr", "_pdm", "_mdm", "_str", "_spdm", "_smdm", "_dx")


def cci(bars: DataFrame, n: int = 14, keys=KEYS, order=ORDER) -> DataFrame:
    """(TP - m)/(0.015 * mean |TP_i - m|) over n bars; 0 when that deviation
    is 0. The mean absolute deviation folds the frame's values with
    ``aggregate`` over ``collect_list`` (n values per row)."""
    df = bars.withColumn("_tp", _tp())
    w = trailing(n, keys, order)
    df = df.withColumn("_m", rolling_mean("_tp", n, keys, order)).withColumn(
        "_vals", F.collect_list("_tp").over(w)
    )
    dev = F.aggregate("_vals", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))) / n
    df = df.withColumn("_dev", F.when(F.col("_m").isNotNull(), dev))
    value = F.when(F.col("_dev") == 0, F.lit(0.0)).otherwise(
        div(F.col("_tp") - F.col("_m"), 0.015 * F.col("_dev"))
    )
    return df.withColumn("cci", value).drop("_tp", "_m", "_vals", "_dev")


__all__ = [
    "accdist_roc", "adx", "adx_ewm", "atr", "atr_ewm", "bollinger", "cci", "cci_zscore",
    "chaikin", "coppock", "donchian_width", "ease_of_movement", "ema", "ema_adjusted",
    "force_index", "keltner", "kst", "macd", "macd_ewm", "mass_index", "momentum",
    "money_flow", "obv_mean", "pivot_points", "rate_of_change", "rolling_std_close", "rsi",
    "rsi_directional", "sma", "stoch_k_d", "stoch_single_bar", "stoch_slow_ewm",
    "stoch_slow_sma", "trix", "true_range", "tsi", "ultimate_oscillator", "vortex",
    "full",
]

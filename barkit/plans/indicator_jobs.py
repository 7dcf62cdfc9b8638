"""Indicator tables: one job per indicator over the clean daily bars.

Each job returns ``symbol, bar_date`` and the indicator's columns, one row
per bar. The ``*_SQL`` constants state the same results in plain SQL over
the raw ``daily_bars`` table; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barkit.operators import indicators as ind
from barkit.plans.inputs import daily_bars

# Clean daily bars in SQL: the same validation and de-duplication rule.
CLEAN_DAILY_BARS_SQL = """
bars AS (
  SELECT symbol, bar_date, open, high, low, close, volume FROM (
    SELECT upper(trim(symbol)) AS symbol, bar_date, open, high, low, close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           row_number() OVER (
             PARTITION BY upper(trim(symbol)), bar_date
             ORDER BY CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST, close DESC
           ) AS rn
    FROM daily_bars
    WHERE open IS NOT NULL AND NOT isnan(open)
      AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low)
      AND close IS NOT NULL AND NOT isnan(close)
      AND high >= low
  ) WHERE rn = 1
)"""


def with_clean_bars(body: str) -> str:
    """Prefix a query with the clean ``bars`` CTE (``body`` may add CTEs)."""
    body = body.strip()
    sep = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + CLEAN_DAILY_BARS_SQL + sep + body


def _table(spark: SparkSession, tables_dir: str, fn, cols, **kw) -> DataFrame:
    return daily_bars(spark, tables_dir).transform(fn, **kw).select("symbol", "bar_date", *cols)


SMA_SQL = with_clean_bars("""
SELECT symbol, bar_date,
       CASE WHEN count(close) OVER w = 10 THEN avg(close) OVER w END AS sma
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
""")


def sma_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Simple moving average of the close over n bars."""
    return _table(spark, tables_dir, ind.sma, ["sma"], n=n)


MOMENTUM_SQL = with_clean_bars("""
SELECT symbol, bar_date, close - lag(close, 10) OVER w AS momentum
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
""")


def momentum_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Close minus the close n bars earlier."""
    return _table(spark, tables_dir, ind.momentum, ["momentum"], n=n)


RATE_OF_CHANGE_SQL = with_clean_bars("""
SELECT symbol, bar_date,
       (close - lag(close, 9) OVER w) / nullif(lag(close, 9) OVER w, 0) AS roc
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
""")


def rate_of_change_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Fractional change of the close over n-1 bars."""
    return _table(spark, tables_dir, ind.rate_of_change, ["roc"], n=n)


BOLLINGER_SQL = with_clean_bars("""
s AS (
  SELECT symbol, bar_date, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS m,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS s
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date, 4 * s / nullif(m, 0) AS width, (close - m + 2 * s) / nullif(4 * s, 0) AS pct_b FROM s
""")


def bollinger_table(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Band width 4s/m and %b over n bars."""
    return _table(spark, tables_dir, ind.bollinger, ["width", "pct_b"], n=n)


PIVOT_POINTS_SQL = with_clean_bars("""
p AS (SELECT symbol, bar_date, high, low, (high + low + close) / 3 AS pp FROM bars)
SELECT symbol, bar_date, pp, 2 * pp - low AS r1, 2 * pp - high AS s1, pp + high - low AS r2,
       pp - high + low AS s2, high + 2 * (pp - low) AS r3, low - 2 * (high - pp) AS s3
FROM p
""")


def pivot_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor pivot and three resistance and support levels per bar."""
    return _table(spark, tables_dir, ind.pivot_points, ["pp", "r1", "s1", "r2", "s2", "r3", "s3"])


STOCH_SINGLE_BAR_SQL = with_clean_bars("""
SELECT symbol, bar_date, (close - low) / nullif(high - low, 0) AS k FROM bars
""")


def stoch_single_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of the close in the bar's own range."""
    return _table(spark, tables_dir, ind.stoch_single_bar, ["k"])


STOCH_K_D_SQL = with_clean_bars("""
k AS (
  SELECT symbol, bar_date,
         CASE WHEN count(close) OVER w = 14 THEN
           100 * (close - min(low) OVER w) / nullif(max(high) OVER w - min(low) OVER w, 0) END AS stoch_k
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date, stoch_k,
       CASE WHEN count(stoch_k) OVER w = 3 THEN avg(stoch_k) OVER w END AS stoch_d
FROM k WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")


def stoch_k_d_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """%K over 14 bars and its 3-bar mean %D."""
    return _table(spark, tables_dir, ind.stoch_k_d, ["stoch_k", "stoch_d"])


STOCH_SLOW_SMA_SQL = with_clean_bars("""
k AS (
  SELECT symbol, bar_date,
         CASE WHEN count(close) OVER w = 14 THEN
           (close - min(low) OVER w) / nullif(max(high) OVER w - min(low) OVER w, 0) END AS k
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
d AS (
  SELECT symbol, bar_date, k, CASE WHEN count(k) OVER w = 3 THEN avg(k) OVER w END AS d
  FROM k WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date,
       CASE WHEN count(k) OVER w = 3 THEN avg(k) OVER w END AS slow_k,
       CASE WHEN count(d) OVER w = 3 THEN avg(d) OVER w END AS slow_d
FROM d WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")


def stoch_slow_sma_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow stochastic, simple-average smoothing, 0-1 scale."""
    return _table(spark, tables_dir, ind.stoch_slow_sma, ["slow_k", "slow_d"])


def stoch_slow_ewm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow stochastic, exponential smoothing, 0-1 scale."""
    return _table(spark, tables_dir, ind.stoch_slow_ewm, ["slow_k", "slow_d"])


VORTEX_SQL = with_clean_bars("""
t AS (
  SELECT symbol, bar_date,
         CASE WHEN lag(close) OVER w IS NULL THEN 0
              ELSE greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) END AS tr,
         coalesce(abs(high - lag(low) OVER w) - abs(low - lag(high) OVER w), 0) AS vm
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date,
       CASE WHEN count(vm) OVER w = 14 THEN sum(vm) OVER w END
         / nullif(CASE WHEN count(tr) OVER w = 14 THEN sum(tr) OVER w END, 0) AS vortex
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
""")


def vortex_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Summed vortex movement over summed true range."""
    return _table(spark, tables_dir, ind.vortex, ["vortex"], n=n)


KST_SQL = with_clean_bars("""
r AS (
  SELECT symbol, bar_date,
         (close - lag(close, 9) OVER w) / nullif(lag(close, 9) OVER w, 0) AS r1,
         (close - lag(close, 14) OVER w) / nullif(lag(close, 14) OVER w, 0) AS r2,
         (close - lag(close, 19) OVER w) / nullif(lag(close, 19) OVER w, 0) AS r3,
         (close - lag(close, 29) OVER w) / nullif(lag(close, 29) OVER w, 0) AS r4
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date,
       1 * CASE WHEN count(r1) OVER w10 = 10 THEN sum(r1) OVER w10 END
     + 2 * CASE WHEN count(r2) OVER w10 = 10 THEN sum(r2) OVER w10 END
     + 3 * CASE WHEN count(r3) OVER w10 = 10 THEN sum(r3) OVER w10 END
     + 4 * CASE WHEN count(r4) OVER w15 = 15 THEN sum(r4) OVER w15 END AS kst
FROM r
WINDOW w10 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w15 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
""")


def kst_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Know-sure-thing as weighted sums of four summed rates of change."""
    return _table(spark, tables_dir, ind.kst, ["kst"])


ACCDIST_ROC_SQL = with_clean_bars("""
m AS (SELECT symbol, bar_date, volume * (2 * close - high - low) / nullif(high - low, 0) AS mfv FROM bars)
SELECT symbol, bar_date, (mfv - lag(mfv, 9) OVER w) / nullif(lag(mfv, 9) OVER w, 0) AS value
FROM m WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
""")


def accdist_roc_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rate of change of money-flow volume over n-1 bars."""
    return _table(spark, tables_dir, ind.accdist_roc, ["value"], n=n)


MONEY_FLOW_SQL = with_clean_bars("""
t AS (SELECT symbol, bar_date, volume, (high + low + close) / 3 AS tp FROM bars),
r AS (
  SELECT symbol, bar_date,
         CASE WHEN lag(tp) OVER w IS NOT NULL AND tp > lag(tp) OVER w THEN tp * volume ELSE 0 END
           / nullif(tp * volume, 0) AS ratio
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date, CASE WHEN count(ratio) OVER w = 14 THEN avg(ratio) OVER w END AS mfi
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
""")


def money_flow_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Share of up-bar money flow over n bars."""
    return _table(spark, tables_dir, ind.money_flow, ["mfi"], n=n)


OBV_MEAN_SQL = with_clean_bars("""
t AS (
  SELECT symbol, bar_date,
         CASE WHEN lag(close) OVER w IS NULL THEN 0 ELSE sign(close - lag(close) OVER w) * volume END AS term
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date, CASE WHEN count(term) OVER w = 10 THEN avg(term) OVER w END AS obv
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
""")


def obv_mean_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Mean signed volume over n bars."""
    return _table(spark, tables_dir, ind.obv_mean, ["obv"], n=n)


FORCE_INDEX_SQL = with_clean_bars("""
SELECT symbol, bar_date,
       (close - lag(close, 13) OVER w) * (volume - lag(volume, 13) OVER w) AS force
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
""")


def force_index_table(spark: SparkSession, tables_dir: str, n: int = 13) -> DataFrame:
    """n-bar close change times n-bar volume change."""
    return _table(spark, tables_dir, ind.force_index, ["force"], n=n)


EASE_OF_MOVEMENT_SQL = with_clean_bars("""
t AS (
  SELECT symbol, bar_date,
         ((high - lag(high) OVER w) + (low - lag(low) OVER w)) * (high - low) / nullif(2 * volume, 0) AS term
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date, CASE WHEN count(term) OVER w = 14 THEN avg(term) OVER w END AS eom
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
""")


def ease_of_movement_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Mean range-weighted price change per unit of volume."""
    return _table(spark, tables_dir, ind.ease_of_movement, ["eom"], n=n)


CCI_ZSCORE_SQL = with_clean_bars("""
t AS (SELECT symbol, bar_date, (high + low + close) / 3 AS tp FROM bars)
SELECT symbol, bar_date,
       (tp - CASE WHEN count(tp) OVER w = 20 THEN avg(tp) OVER w END)
         / nullif(CASE WHEN count(tp) OVER w = 20 THEN stddev_samp(tp) OVER w END, 0) AS cci
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
""")


def cci_zscore_table(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """z-score of the typical price over n bars."""
    return _table(spark, tables_dir, ind.cci_zscore, ["cci"], n=n)


KELTNER_SQL = with_clean_bars("""
SELECT symbol, bar_date,
       CASE WHEN count(close) OVER w = 10 THEN avg((high + low + close) / 3) OVER w END AS middle,
       CASE WHEN count(close) OVER w = 10 THEN avg((4 * high - 2 * low + close) / 3) OVER w END AS upper,
       CASE WHEN count(close) OVER w = 10 THEN avg((-2 * high + 4 * low + close) / 3) OVER w END AS lower
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
""")


def keltner_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Keltner channel means over n bars."""
    return _table(spark, tables_dir, ind.keltner, ["middle", "upper", "lower"], n=n)


ULTIMATE_OSCILLATOR_SQL = with_clean_bars("""
t AS (
  SELECT symbol, bar_date,
         CASE WHEN lag(close) OVER w IS NULL THEN 0
              ELSE greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) END AS tr,
         CASE WHEN lag(close) OVER w IS NULL THEN 0 ELSE close - least(low, lag(close) OVER w) END AS bp
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
SELECT symbol, bar_date,
   4 * (CASE WHEN count(bp) OVER w7 = 7 THEN sum(bp) OVER w7 END / nullif(CASE WHEN count(tr) OVER w7 = 7 THEN sum(tr) OVER w7 END, 0))
 + 2 * (CASE WHEN count(bp) OVER w14 = 14 THEN sum(bp) OVER w14 END / nullif(CASE WHEN count(tr) OVER w14 = 14 THEN sum(tr) OVER w14 END, 0))
 + (CASE WHEN count(bp) OVER w28 = 28 THEN sum(bp) OVER w28 END / nullif(CASE WHEN count(tr) OVER w28 = 28 THEN sum(tr) OVER w28 END, 0)) AS uo
FROM t
WINDOW w7 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w28 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
""")


def ultimate_oscillator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """4*a7 + 2*a14 + a28 of buying pressure over true range."""
    return _table(spark, tables_dir, ind.ultimate_oscillator, ["uo"])


DONCHIAN_WIDTH_SQL = with_clean_bars("""
t AS (
  SELECT symbol, bar_date,
         row_number() OVER w - 1 AS t,
         lead(close) OVER w IS NULL AS is_last,
         CASE WHEN count(close) OVER w20 = 20 THEN max(high) OVER w20 - min(low) OVER w20 END AS wd
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date),
         w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date,
       CASE WHEN is_last THEN NULL WHEN t < 19 THEN NULL WHEN t < 38 THEN 0.0
            ELSE lag(wd, 19) OVER w END AS donchian
FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
""")


def donchian_width_table(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Donchian width, delayed n-1 bars."""
    return _table(spark, tables_dir, ind.donchian_width, ["donchian"], n=n)


ROLLING_STD_SQL = with_clean_bars("""
SELECT symbol, bar_date, CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS std
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
""")


def rolling_std_table(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Sample standard deviation of the close over n bars."""
    return _table(spark, tables_dir, ind.rolling_std_close, ["std"], n=n)


CCI_SQL = with_clean_bars("""
t AS (SELECT symbol, bar_date, (high + low + close) / 3 AS tp FROM bars),
m AS (
  SELECT symbol, bar_date, tp,
         CASE WHEN count(tp) OVER w = 14 THEN avg(tp) OVER w END AS m,
         list(tp) OVER w AS vals
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
d AS (SELECT *, list_sum(list_transform(vals, lambda v: abs(v - m))) / 14 AS dev FROM m)
SELECT symbol, bar_date,
       CASE WHEN m IS NULL THEN NULL WHEN dev = 0 THEN 0.0 ELSE (tp - m) / (0.015 * dev) END AS cci
FROM d
""")


def cci_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Commodity channel index with mean absolute deviation."""
    return _table(spark, tables_dir, ind.cci, ["cci"], n=n)


# ------------------------------------------------------- recursive indicators


def ema_adjusted_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Adjusted exponential mean of the close, span n."""
    return _table(spark, tables_dir, ind.ema_adjusted, ["ema"], n=n)


def atr_ewm_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """True range averaged with adjusted exponential weights."""
    return _table(spark, tables_dir, ind.atr_ewm, ["atr"], n=n)


def trix_table(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """One-bar rate of change of a triple exponential mean."""
    return _table(spark, tables_dir, ind.trix, ["trix"], n=n)


def adx_ewm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directional movement index from adjusted exponential means."""
    return _table(spark, tables_dir, ind.adx_ewm, ["adx"])


def macd_ewm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and difference from adjusted exponential means."""
    return _table(spark, tables_dir, ind.macd_ewm, ["line", "signal", "diff"])


def mass_index_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """25-bar sum of single over double exponential mean of the range."""
    return _table(spark, tables_dir, ind.mass_index, ["mass"])


def rsi_directional_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Relative strength of directional moves of highs and lows, 0-1."""
    return _table(spark, tables_dir, ind.rsi_directional, ["rsi"], n=n)


def tsi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True strength index, not scaled by 100."""
    return _table(spark, tables_dir, ind.tsi, ["tsi"])


def chaikin_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential means 3 and 10 of money-flow volume, differenced."""
    return _table(spark, tables_dir, ind.chaikin, ["chaikin"])


def coppock_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Exponential mean of two rates of change of the close."""
    return _table(spark, tables_dir, ind.coppock, ["coppock"], n=n)


def ema_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Seeded exponential moving average of the close."""
    return _table(spark, tables_dir, ind.ema, ["ema"], n=n)


def macd_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram from seeded averages."""
    return _table(spark, tables_dir, ind.macd, ["macd", "signal", "hist"])


def rsi_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Wilder RSI of the close, 0-100."""
    return _table(spark, tables_dir, ind.rsi, ["rsi"], n=n)


def adx_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Wilder ADX."""
    return _table(spark, tables_dir, ind.adx, ["adx"], n=n)


def atr_table(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Wilder ATR."""
    return _table(spark, tables_dir, ind.atr, ["atr"], n=n)

"""Per-contract series jobs on the clean daily bars: positions, portfolio
value, drawdown, Sharpe ratio, normalisations and contract comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.functions import div, normalise_symbol
from barkit.operators import signals, transforms
from barkit.plans.indicator_jobs import with_clean_bars
from barkit.plans.inputs import daily_bars
from barkit.sources.tables import read_table

SMA_PERIODS = (10, 20, 50)

# The position rule in SQL for one period n: the last strict decision, else 0.
_SMA_POSITION_SQL = """
s{n} AS (
  SELECT symbol, bar_date, close,
         CASE WHEN count(close) OVER w{n} = {n} THEN avg(close) OVER w{n} END AS sma,
         CASE WHEN count(close) OVER w{n} = {n} THEN
           sign(CAST(round(close * 1e8) AS BIGINT) * {n} - sum(CAST(round(close * 1e8) AS BIGINT)) OVER w{n}) END AS side
  FROM bars WINDOW w{n} AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN {m} PRECEDING AND CURRENT ROW)
),
p{n} AS (
  SELECT symbol, bar_date, sma,
         coalesce(last(CASE WHEN side = 1 THEN 1 WHEN side = -1 THEN 0 END IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position
  FROM s{n}
)"""

PRICE_SMA_SIGNALS_SQL = with_clean_bars(
    ",\n".join(_SMA_POSITION_SQL.format(n=n, m=n - 1) for n in SMA_PERIODS)
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT symbol, bar_date, {n} AS n, sma, CAST(position AS INTEGER) AS position,
       CAST(position - coalesce(lag(position) OVER (PARTITION BY symbol ORDER BY bar_date), position) AS INTEGER) AS change
FROM p{n}"""
        for n in SMA_PERIODS
    )
)


def price_sma_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-or-flat positions from the close against its 10, 20 and 50-bar
    means, one row per (symbol, bar_date, n). The three periods are computed
    side by side in one pass over each series, then stacked."""
    df = daily_bars(spark, tables_dir).transform(signals.price_sma_positions, periods=SMA_PERIODS)
    stacked = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(n).alias("n"),
                    F.col(f"sma_{n}").alias("sma"),
                    F.col(f"position_{n}").alias("position"),
                    F.col(f"change_{n}").alias("change"),
                )
                for n in SMA_PERIODS
            )
        )
    )
    return df.select("symbol", "bar_date", stacked.alias("s")).select("symbol", "bar_date", "s.*")


SMA_CROSSOVER_SIGNALS_SQL = with_clean_bars("""
d AS (
  SELECT symbol, bar_date,
         CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END
           - CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS diff,
         CASE WHEN count(close) OVER w30 = 30 THEN
           sign(sum(CAST(round(close * 1e8) AS BIGINT)) OVER w10 * 30 - sum(CAST(round(close * 1e8) AS BIGINT)) OVER w30 * 10) END AS sgn
  FROM bars
  WINDOW w10 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
x AS (
  SELECT *, last(CASE WHEN sgn <> 0 THEN sgn END IGNORE NULLS) OVER (
              PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_nz
  FROM d
),
c AS (
  SELECT symbol, bar_date, diff,
         CAST(CASE WHEN sgn > 0 AND prev_nz < 0 THEN 1 WHEN sgn < 0 AND prev_nz > 0 THEN -1 ELSE 0 END AS INTEGER) AS "cross"
  FROM x
)
SELECT symbol, bar_date, diff, "cross",
       CAST(CASE WHEN last(CASE WHEN "cross" <> 0 THEN "cross" END IGNORE NULLS) OVER (
         PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 1 THEN 1 ELSE 0 END AS INTEGER) AS position
FROM c
""")


def sma_crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10/30-bar mean crossovers and the long position between an up and a
    down cross."""
    return daily_bars(spark, tables_dir).transform(signals.sma_crossovers).select(
        "symbol", "bar_date", "diff", "cross", "position"
    )


POSITION_VALUE_SQL = with_clean_bars(
    _SMA_POSITION_SQL.format(n=20, m=19) + """,
u AS (
  SELECT p.symbol, p.bar_date, b.open, b.close,
         CAST(coalesce(lag(position) OVER (PARTITION BY p.symbol ORDER BY p.bar_date), 0) AS INTEGER) AS units
  FROM p20 p JOIN bars b USING (symbol, bar_date)
),
t AS (
  SELECT *, (units - coalesce(lag(units) OVER (PARTITION BY symbol ORDER BY bar_date), 0)) * open AS traded FROM u
)
SELECT symbol, bar_date, units,
       10000.0 - sum(traded) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash,
       10000.0 - sum(traded) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         + units * close AS value
FROM t
""")


def position_value(spark: SparkSession, tables_dir: str, capital: float = 10_000.0) -> DataFrame:
    """Value per bar of the 20-bar close-over-mean position, trading one
    unit at the next open from a capital of 10,000."""
    df = daily_bars(spark, tables_dir).transform(signals.price_sma_positions, periods=(20,))
    return df.transform(signals.position_value, position="position_20", capital=capital).select(
        "symbol", "bar_date", "units", "cash", "value"
    )


DRAWDOWN_PROFILE_SQL = with_clean_bars("""
p AS (
  SELECT symbol, bar_date, close, row_number() OVER w AS t,
         max(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
),
q AS (
  SELECT symbol, bar_date, peak - close AS dd, 100 * (peak - close) / nullif(peak, 0) AS dd_pct,
         CAST(t - last(CASE WHEN close = peak THEN t END IGNORE NULLS) OVER (
           PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS bars_since_peak
  FROM p
)
SELECT symbol, bar_date, dd, dd_pct, bars_since_peak,
       max(dd) OVER r AS max_dd, max(dd_pct) OVER r AS max_dd_pct, CAST(max(bars_since_peak) OVER r AS INTEGER) AS max_bars
FROM q WINDOW r AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def drawdown_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar drawdown of each contract's close."""
    return daily_bars(spark, tables_dir).transform(signals.drawdown_profile).select(
        "symbol", "bar_date", "dd", "dd_pct", "bars_since_peak", "max_dd", "max_dd_pct", "max_bars"
    )


SHARPE_RATIO_SQL = with_clean_bars("""
r AS (SELECT symbol, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) - 1 - 0.0 AS r FROM bars)
SELECT symbol, count(r) AS n,
       CASE WHEN count(r) >= 2 THEN avg(r) / nullif(stddev_pop(r), 0) END AS sharpe
FROM r GROUP BY symbol
""")


def sharpe_ratio(spark: SparkSession, tables_dir: str, rf: float = 0.0) -> DataFrame:
    """Sharpe ratio of one-bar close returns per contract (no annualising)."""
    return daily_bars(spark, tables_dir).transform(signals.sharpe, rf=rf)


ROLLING_DEMEAN_SQL = with_clean_bars("""
m AS (
  SELECT symbol, bar_date, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS m
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, bar_date,
       close - first(m IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value
FROM m
""")


def rolling_demean(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Close minus its n-bar mean, the mean back-filled into warm-up."""
    return daily_bars(spark, tables_dir).transform(transforms.rolling_demean, n=n).select("symbol", "bar_date", "value")


ROLLING_ZSCORE_SQL = with_clean_bars("""
z AS (
  SELECT symbol, bar_date,
         (close - CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END)
           / nullif(CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END, 0) AS z
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, bar_date,
       first(z IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_date
                                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS z
FROM z
""")


def rolling_zscore(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """z-score of the close against the previous n bars, back-filled."""
    return daily_bars(spark, tables_dir).transform(transforms.rolling_zscore, n=n).select("symbol", "bar_date", "z")


PCT_CHANGE_SQL = with_clean_bars("""
SELECT symbol, bar_date,
       coalesce(100 * (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) - 1), 0.0) AS chg
FROM bars
""")


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change of the close, 0 where undefined."""
    return daily_bars(spark, tables_dir).transform(transforms.pct_change).select("symbol", "bar_date", "chg")


TRAILING_VOLATILITY_SQL = with_clean_bars("""
SELECT symbol, bar_date,
       CASE WHEN count(close) OVER w = 30 THEN stddev_pop(close) OVER w END AS sd
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
""")


def trailing_volatility(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Population deviation of the previous n closes."""
    return daily_bars(spark, tables_dir).transform(transforms.trailing_volatility, n=n).select("symbol", "bar_date", "sd")


ROBUST_SCALE_SQL = with_clean_bars("""
s AS (
  SELECT symbol, quantile_cont(close, 0.5) AS median,
         quantile_cont(close, 0.75) - quantile_cont(close, 0.25) AS iqr0
  FROM bars WHERE bar_date BETWEEN DATE '2012-01-01' AND DATE '2016-12-31' GROUP BY symbol
)
SELECT b.symbol, b.bar_date, (b.close - s.median) / CASE WHEN s.iqr0 = 0 THEN 1.0 ELSE s.iqr0 END AS scaled,
       s.median, CASE WHEN s.iqr0 = 0 THEN 1.0 ELSE s.iqr0 END AS iqr
FROM bars b JOIN s USING (symbol)
""")


def robust_scale(spark: SparkSession, tables_dir: str, train_start: str = "2012-01-01", train_end: str = "2016-12-31") -> DataFrame:
    """Scale closes by median and IQR fitted per contract on a training
    window and applied to all its bars (fit and apply kept apart)."""
    bars = daily_bars(spark, tables_dir)
    train = bars.filter(F.col("bar_date").between(F.lit(train_start).cast("date"), F.lit(train_end).cast("date")))
    stats = transforms.robust_scale_fit(train, ["symbol"])
    return transforms.robust_scale_apply(bars, stats, ["symbol"]).select("symbol", "bar_date", "scaled", "median", "iqr")


INSTRUMENT_PAIR_CORRELATION_SQL = with_clean_bars("""
inst AS (SELECT DISTINCT upper(trim(symbol)) AS symbol, venue FROM instruments),
pairs AS (
  SELECT venue, symbol AS symbol_a, lead(symbol) OVER (PARTITION BY venue ORDER BY symbol) AS symbol_b FROM inst
),
j AS (
  SELECT p.venue, p.symbol_a, p.symbol_b, a.bar_date, a.close AS ca, b.close AS cb
  FROM pairs p JOIN bars a ON a.symbol = p.symbol_a JOIN bars b ON b.symbol = p.symbol_b AND b.bar_date = a.bar_date
)
SELECT venue, symbol_a, symbol_b, count(*) AS shared_days, min(bar_date) AS first_date,
       arg_max(ca, bar_date) / nullif(arg_min(ca, bar_date), 0) AS rebased_a,
       arg_max(cb, bar_date) / nullif(arg_min(cb, bar_date), 0) AS rebased_b,
       CASE WHEN count(*) >= 2 THEN covar_samp(ca, cb) / nullif(stddev_samp(ca) * stddev_samp(cb), 0) END AS corr
FROM j GROUP BY ALL
""")


def instrument_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract against the next one on its venue (by symbol): shared
    sessions, first shared date, rebased end values and close correlation."""
    inst = read_table(spark, tables_dir, "instruments").select(
        normalise_symbol("symbol").alias("symbol"), "venue"
    ).distinct()
    pairs = inst.select(
        "venue",
        F.col("symbol").alias("symbol_a"),
        F.lead("symbol").over(Window.partitionBy("venue").orderBy("symbol")).alias("symbol_b"),
    ).filter(F.col("symbol_b").isNotNull())
    bars = daily_bars(spark, tables_dir).select("symbol", "bar_date", "close")
    a = bars.select(F.col("symbol").alias("symbol_a"), "bar_date", F.col("close").alias("ca"))
    b = bars.select(F.col("symbol").alias("symbol_b"), "bar_date", F.col("close").alias("cb"))
    joined = pairs.join(a, "symbol_a").join(b, ["symbol_b", "bar_date"])
    out = joined.groupBy("venue", "symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.min("bar_date").alias("first_date"),
        div(F.max_by("ca", "bar_date"), F.min_by("ca", "bar_date")).alias("rebased_a"),
        div(F.max_by("cb", "bar_date"), F.min_by("cb", "bar_date")).alias("rebased_b"),
        F.covar_samp("ca", "cb").alias("_cov"),
        F.stddev_samp("ca").alias("_sa"),
        F.stddev_samp("cb").alias("_sb"),
    )
    corr = F.when(F.col("shared_days") >= 2, div(F.col("_cov"), F.col("_sa") * F.col("_sb")))
    return out.select("venue", "symbol_a", "symbol_b", "shared_days", "first_date", "rebased_a", "rebased_b", corr.alias("corr"))

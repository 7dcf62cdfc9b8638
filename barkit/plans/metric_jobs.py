"""Forecast-quality jobs on the clean daily bars: naive forecasts scored
with the error, correlation and variance-loss measures, and ANOVA feature
ranking. The naive forecasts (previous value, previous path, trailing
variance) give every measure a deterministic input derived from the bars."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.functions import div
from barkit.operators import labels, metrics
from barkit.operators.series import full, lag, previous, series_window
from barkit.plans.indicator_jobs import with_clean_bars
from barkit.plans.inputs import daily_bars
from barkit.plans.label_jobs import LABELS_SQL_BODY

REGRESSION_ERRORS_SQL = with_clean_bars(LABELS_SQL_BODY + """,
e AS (
  SELECT symbol, long_short_spread_diff AS actual,
         lag(long_short_spread_diff) OVER (PARTITION BY symbol ORDER BY bar_date) AS forecast
  FROM labels
)
SELECT symbol, count(*) AS n, avg((forecast - actual) * (forecast - actual)) AS mse,
       avg(abs(forecast - actual)) AS mae,
       avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / abs(actual) END) AS mape
FROM e WHERE forecast IS NOT NULL AND actual IS NOT NULL GROUP BY symbol
""")


def regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and MAPE of the previous bar's long-minus-short spread as a
    forecast of this bar's."""
    df = daily_bars(spark, tables_dir).transform(labels.label_table)
    df = df.withColumn("forecast", lag("long_short_spread_diff"))
    return metrics.point_errors(df, ["symbol"], "forecast", "long_short_spread_diff").select(
        "symbol", "n", "mse", "mae", "mape"
    )


FORECAST_CORRELATION_SQL = with_clean_bars("""
p AS (
  SELECT symbol,
         list(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS f,
         list(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS a
  FROM bars
),
r AS (
  SELECT symbol,
         CASE WHEN list_min(f) = list_max(f) OR list_min(a) = list_max(a) THEN NULL
              ELSE list_sum(list_transform(range(1, 6), lambda i: (f[i] - list_avg(f)) * (a[i] - list_avg(a))))
                   / sqrt(list_sum(list_transform(f, lambda v: (v - list_avg(f)) ^ 2))
                          * list_sum(list_transform(a, lambda v: (v - list_avg(a)) ^ 2))) END AS r
  FROM p WHERE len(f) = 5 AND len(a) = 5
)
SELECT symbol, count(r) AS paths, median(r) AS median_r FROM r GROUP BY symbol
""")


def forecast_correlation(spark: SparkSession, tables_dir: str, length: int = 5) -> DataFrame:
    """Median over 5-bar paths of the correlation between the previous 5
    closes (a naive forecast path) and the next 5."""
    w = series_window()
    df = daily_bars(spark, tables_dir).withColumns(
        {
            "_f": F.collect_list("close").over(w.rowsBetween(-length, -1)),
            "_a": F.collect_list("close").over(w.rowsBetween(0, length - 1)),
        }
    )
    df = df.filter((F.size("_f") == length) & (F.size("_a") == length)).withColumn(
        "_r", metrics.array_pearson("_f", "_a")
    )
    return df.groupBy("symbol").agg(F.count("_r").alias("paths"), F.median("_r").alias("median_r"))


VOLATILITY_FORECAST_LOSSES_SQL = with_clean_bars("""
r AS (SELECT symbol, bar_date, ln(close / lag(close) OVER w) AS ret FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
y AS (SELECT *, ret * ret AS y, lag(ret) OVER w AS f FROM r WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
p AS (
  SELECT *, CASE WHEN count(y) OVER pw = 20 THEN least(greatest(avg(y) OVER pw, 1e-9), 1 - 1e-9) END AS p
  FROM y WINDOW pw AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol,
  avg(CASE WHEN p IS NOT NULL AND y IS NOT NULL THEN ln(p) + y / p END) AS qlike,
  avg(CASE WHEN p IS NOT NULL AND y > 0 THEN (ln(y) - ln(p)) ^ 2 END) AS log_mse,
  avg(CASE WHEN p IS NOT NULL AND y IS NOT NULL THEN (y - sqrt(p)) ^ 2 END) AS sd_mse,
  avg(CASE WHEN p IS NOT NULL AND y IS NOT NULL THEN (y / p - 1) ^ 2 END) AS hmse,
  avg(CASE WHEN ret IS NOT NULL AND f IS NOT NULL THEN
        CASE WHEN ret * f < 0 THEN 100 * f * f - sign(ret) * f + abs(ret) ELSE abs(ret - f) END END) AS directional
FROM p GROUP BY symbol
""")


def volatility_forecast_losses(spark: SparkSession, tables_dir: str, n: int = 20, eps: float = 1e-9) -> DataFrame:
    """Loss functions of the trailing mean squared log return (previous n
    bars, clipped to [eps, 1-eps]) as a forecast of the squared return,
    and the directional loss of the previous return."""
    bars = daily_bars(spark, tables_dir)
    df = bars.withColumn("ret", F.log(div(F.col("close"), lag("close"))))
    df = df.withColumns({"y": F.col("ret") * F.col("ret"), "prev_ret": lag("ret")})
    p = full(F.avg("y"), "y", previous(n), n)
    df = df.withColumn("p", F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))))
    return metrics.variance_forecast_losses(df, ["symbol"], "ret", "prev_ret", "y", "p")


ANOVA_FEATURES = ["prev_1open", "prev_1high", "prev_1low", "prev_1close", "prev_open_change_pct", "prev_1day_ret"]


def anova_selection(spark: SparkSession, tables_dir: str, percentile: float = 37.0) -> DataFrame:
    """Rank the lagged bar features by ANOVA F against the long label and
    keep the top ``percentile`` percent (rounded up)."""
    df = daily_bars(spark, tables_dir).transform(labels.label_table)
    scores = metrics.anova_f(df, ANOVA_FEATURES, "lprofit_ind")
    keep_n = math.ceil(percentile / 100 * len(ANOVA_FEATURES))
    ranked = scores.withColumn("rank", F.rank().over(Window.orderBy(F.col("f").desc_nulls_last())).cast("int"))
    return ranked.withColumn("keep", F.col("rank") <= keep_n).select("feature", "f", "rank", "keep")


ANOVA_SELECTION_SQL = with_clean_bars(LABELS_SQL_BODY + """,
l AS (
  SELECT lprofit_ind AS y, unnest([
    {'feature': 'prev_1open', 'v': prev_1open}, {'feature': 'prev_1high', 'v': prev_1high},
    {'feature': 'prev_1low', 'v': prev_1low}, {'feature': 'prev_1close', 'v': prev_1close},
    {'feature': 'prev_open_change_pct', 'v': prev_open_change_pct}, {'feature': 'prev_1day_ret', 'v': prev_1day_ret}
  ]) AS s
  FROM labels
  WHERE prev_1open IS NOT NULL AND prev_1high IS NOT NULL AND prev_1low IS NOT NULL AND prev_1close IS NOT NULL
    AND prev_open_change_pct IS NOT NULL AND prev_1day_ret IS NOT NULL
),
v AS (SELECT y, s.feature AS feature, s.v AS v FROM l),
gm AS (SELECT feature, avg(v) AS grand, count(*) AS n_all, count(DISTINCT y) AS k FROM v GROUP BY feature),
c AS (SELECT feature, y, count(*) AS n, avg(v) AS m, var_pop(v) AS vp FROM v GROUP BY feature, y),
fs AS (
  SELECT c.feature,
         (sum(c.n * (c.m - gm.grand) ^ 2) / (max(gm.k) - 1)) / nullif(sum(c.n * c.vp) / (max(gm.n_all) - max(gm.k)), 0) AS f
  FROM c JOIN gm USING (feature) GROUP BY c.feature
)
SELECT feature, f, CAST(rank() OVER (ORDER BY f DESC NULLS LAST) AS INTEGER) AS rank,
       rank() OVER (ORDER BY f DESC NULLS LAST) <= 3 AS keep
FROM fs
""")

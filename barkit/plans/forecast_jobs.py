"""Forecasting and regime jobs on the clean daily bars."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.functions import div
from barkit.ml import regimes, seasonal
from barkit.ml.models import run_parallel
from barkit.operators import datasets
from barkit.plans.inputs import daily_bars
from barkit.sources.tables import cut_lineage


def market_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One of four regimes per daily bar from a mixture of unscaled OHLCV
    fitted per contract."""
    return regimes.market_regimes(daily_bars(spark, tables_dir))


def multi_horizon_forecast(spark: SparkSession, tables_dir: str, split: str = "2019-01-01", steps: int = 5) -> DataFrame:
    """From 30-bar windows of [close, volume], forecast each of the next
    ``steps`` closes with one linear model per step, trained on samples
    whose last target lies before ``split`` and scoring those from then on."""
    bars = daily_bars(spark, tables_dir).na.drop(subset=["close", "volume"])
    last_target = F.lead("bar_date", steps - 1).over(Window.partitionBy("symbol").orderBy("bar_date"))
    samples = datasets.sequence_windows(bars.withColumn("last_target", last_target), ["close", "volume"], "close", 30, steps)
    samples = samples.withColumn("features", array_to_vector(F.flatten("x")))
    samples = cut_lineage(samples.select("symbol", "bar_date", "last_target", "features", "y"))
    train = samples.filter(F.col("last_target") < F.lit(split).cast("date"))
    test = samples.filter(F.col("bar_date") >= F.lit(split).cast("date"))

    def step_task(step: int):
        def task() -> DataFrame:
            labelled = train.withColumn("label", F.element_at("y", step))
            model = LinearRegression(regParam=1e-3, solver="normal").fit(labelled.select("features", "label"))
            scored = model.transform(test)
            return scored.select("symbol", "bar_date", F.lit(step).alias("step"),
                                 F.col("prediction").alias("forecast"), F.element_at("y", step).alias("actual"))

        return task

    parts = run_parallel([step_task(s) for s in range(1, steps + 1)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(~F.isnan("forecast"))


def seasonal_forecast(spark: SparkSession, tables_dir: str, days_ahead: int = 15) -> DataFrame:
    """Each contract's close forecast over its history and the next
    ``days_ahead`` weekdays from trend and weekly and yearly seasonality."""
    bars = daily_bars(spark, tables_dir)
    dates = datasets.future_business_days(bars, days_ahead)
    future = dates.filter(F.col("is_future") == 1).select("symbol", "bar_date")
    return seasonal.seasonal_forecast(bars.select("symbol", "bar_date", "close"), future)


def rolling_origin_cv(spark: SparkSession, tables_dir: str, initial: int = 730, period: int = 90, horizon: int = 30) -> DataFrame:
    """Refits of the seasonal model at cutoffs stepping back from the end,
    each predicting the following ``horizon`` days."""
    return seasonal.rolling_origin_cv(daily_bars(spark, tables_dir).select("symbol", "bar_date", "close"), initial, period, horizon)


def mape_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute percentage error of the rolling-origin forecasts per
    contract and days ahead."""
    cv = rolling_origin_cv(spark, tables_dir)
    ape = div(F.abs(F.col("forecast") - F.col("actual")), F.abs(F.col("actual")))
    return cv.withColumn("days_ahead", F.datediff("bar_date", "cutoff")).groupBy("symbol", "days_ahead").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ape).alias("mape")
    )

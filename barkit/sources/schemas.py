"""Declared schemas of the raw market tables.

Every reader passes one of these to ``spark.read.schema``, so a drifting file
fails loudly instead of being re-inferred."""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("multiplier", T.DoubleType()),
        T.StructField("session_open", T.IntegerType()),
        T.StructField("session_close", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

MINUTE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("trade_date", T.IntegerType()),
        T.StructField("hhmm", T.IntegerType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STAMPED_MINUTES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("stamp", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

DAILY_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("open_interest", T.DoubleType()),
    ]
)

DAILY_PREDICTIONS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("lprofit_prediction", T.IntegerType()),
        T.StructField("sprofit_prediction", T.IntegerType()),
        T.StructField("lprofit_prob", T.DoubleType()),
        T.StructField("sprofit_prob", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("profit_thr", T.DoubleType()),
        T.StructField("loss_thr", T.DoubleType()),
        T.StructField("train_start", T.DateType()),
        T.StructField("train_end", T.DateType()),
        T.StructField("test_start", T.DateType()),
        T.StructField("test_end", T.DateType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("commission", T.DoubleType()),
        T.StructField("capital", T.DoubleType()),
    ]
)

SEARCH_SPACE = T.StructType(
    [
        T.StructField("param_key", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("choices", T.ArrayType(T.DoubleType())),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
    ]
)

BY_NAME = {
    "instruments": INSTRUMENTS,
    "minute_bars": MINUTE_BARS,
    "stamped_minutes": STAMPED_MINUTES,
    "daily_bars": DAILY_BARS,
    "daily_predictions": DAILY_PREDICTIONS,
    "scenarios": SCENARIOS,
    "search_space": SEARCH_SPACE,
}

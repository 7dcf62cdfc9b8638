"""Daily model calls: validation and the keyed upsert.

A call is keyed by (symbol, call_date, scenario_id). Restated calls arrive in
later files; the valid call with the latest ``written_at`` wins. The merge is
an aggregate of ``max(struct(written_at, predictions, probabilities))`` over
the union of the stored table and the new rows, so it is associative and
commutative: any split of the input into batches merges to the same table,
and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.functions import is_bad, normalise_symbol
from barkit.plans.sizing import broadcast_if_small

CALL_KEYS = ("symbol", "call_date", "scenario_id")
CALL_COLUMNS = (
    "symbol",
    "call_date",
    "scenario_id",
    "lprofit_prediction",
    "sprofit_prediction",
    "lprofit_prob",
    "sprofit_prob",
    "written_at",
)


def calls_checked(raw: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Raw calls with normalised symbol and a rejection ``reason``.

    The scenario check is a left join to the scenario ids; the grid is a
    small fixed table, broadcast only after its size is checked."""
    ids = broadcast_if_small(
        scenarios.select(F.col("scenario_id").alias("_sid")).distinct()
    )
    df = raw.withColumn("symbol", normalise_symbol("symbol")).join(
        ids, F.col("scenario_id") == F.col("_sid"), "left"
    )
    reason = F.when(F.col("lprofit_prediction").isNull(), F.lit("null lprofit_prediction"))
    reason = reason.when(~F.col("lprofit_prediction").isin(0, 1), F.lit("lprofit_prediction not 0 or 1"))
    reason = reason.when(F.col("sprofit_prediction").isNull(), F.lit("null sprofit_prediction"))
    reason = reason.when(~F.col("sprofit_prediction").isin(0, 1), F.lit("sprofit_prediction not 0 or 1"))
    for p in ("lprofit_prob", "sprofit_prob"):
        reason = reason.when(is_bad(p), F.lit(f"null or NaN {p}"))
        reason = reason.when((F.col(p) < 0) | (F.col(p) > 1), F.lit(f"{p} outside [0, 1]"))
    reason = reason.when(F.col("_sid").isNull(), F.lit("unknown scenario_id"))
    return df.withColumn("reason", reason).drop("_sid")


def latest_calls(valid: DataFrame) -> DataFrame:
    """Latest call per key. Ties on ``written_at`` keep the greatest
    (lprofit_prediction, sprofit_prediction, lprofit_prob, sprofit_prob)."""
    best = F.max(
        F.struct(
            "written_at",
            "lprofit_prediction",
            "sprofit_prediction",
            "lprofit_prob",
            "sprofit_prob",
        )
    ).alias("c")
    return valid.groupBy(*CALL_KEYS).agg(best).select(
        *CALL_KEYS,
        "c.lprofit_prediction",
        "c.sprofit_prediction",
        "c.lprofit_prob",
        "c.sprofit_prob",
        "c.written_at",
    ).select(*CALL_COLUMNS)


def current_calls(raw: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The call table as a one-shot merge of every raw row."""
    valid = calls_checked(raw, scenarios).filter(F.col("reason").isNull())
    return latest_calls(valid.select(*CALL_COLUMNS))


def merge_calls(stored: DataFrame | None, batch: DataFrame, scenarios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert one batch of raw calls into the stored call table.

    Returns (new table, quarantined rows of the batch). Invalid rows never
    reach the table, so they cannot overwrite a valid call."""
    checked = calls_checked(batch, scenarios)
    valid = checked.filter(F.col("reason").isNull()).select(*CALL_COLUMNS)
    rejected = checked.filter(F.col("reason").isNotNull())
    merged = valid if stored is None else stored.select(*CALL_COLUMNS).unionByName(valid)
    return latest_calls(merged), rejected


def trading_signal(long_pred: str = "lprofit_prediction", short_pred: str = "sprofit_prediction"):
    """'Long' for (1, 0), 'Short' for (0, 1), the string 'None' otherwise."""
    lp, sp = F.col(long_pred), F.col(short_pred)
    return (
        F.when((lp == 1) & (sp == 0), F.lit("Long"))
        .when((lp == 0) & (sp == 1), F.lit("Short"))
        .otherwise(F.lit("None"))
    )

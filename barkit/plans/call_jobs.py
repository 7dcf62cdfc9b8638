"""Jobs over the stored daily model calls: the keyed call table, signal
export, P&L, equity and drawdown, and the quality of the calls.

Calls are joined to the clean daily bars on (symbol, call_date = bar_date)
and to their scenario. The scenario grid is a small fixed table and is
broadcast after a size check; bars and calls shuffle once on the contract.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkit.operators import metrics, outcomes, replay
from barkit.operators.labels import spread
from barkit.plans import inputs
from barkit.plans.sizing import broadcast_if_small
from barkit.sources.calls import CALL_COLUMNS, merge_calls, trading_signal
from barkit.sources.tables import output_path, read_table, run_path, source_tag, write_table

# The current calls in SQL: valid rows only, latest written_at per key.
CALLS_SQL = """
calls AS (
  SELECT symbol, call_date, scenario_id, lprofit_prediction, sprofit_prediction, lprofit_prob, sprofit_prob, written_at
  FROM (
    SELECT upper(trim(symbol)) AS symbol, call_date, scenario_id, lprofit_prediction, sprofit_prediction,
           lprofit_prob, sprofit_prob, written_at,
           row_number() OVER (
             PARTITION BY upper(trim(symbol)), call_date, scenario_id
             ORDER BY written_at DESC, lprofit_prediction DESC, sprofit_prediction DESC,
                      lprofit_prob DESC, sprofit_prob DESC
           ) AS rn
    FROM daily_predictions
    WHERE lprofit_prediction IN (0, 1) AND sprofit_prediction IN (0, 1)
      AND lprofit_prob IS NOT NULL AND NOT isnan(lprofit_prob) AND lprofit_prob BETWEEN 0 AND 1
      AND sprofit_prob IS NOT NULL AND NOT isnan(sprofit_prob) AND sprofit_prob BETWEEN 0 AND 1
      AND scenario_id IN (SELECT scenario_id FROM scenarios)
  ) WHERE rn = 1
)"""


def _latest_version(spark: SparkSession, path: str) -> int | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(jvm_path)
        if s.isDirectory() and s.getPath().getName().startswith("version=")
        and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    return max(versions) if versions else None


def upsert_calls(spark: SparkSession, batch: DataFrame, scenarios: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch of raw calls into the keyed call table at
    ``table_path``.

    Each merge writes a new complete version (``version=N``) next to the old
    ones; a version counts only once its ``_SUCCESS`` marker is written, so a
    merge stopped half-way leaves the previous version current. Rejected
    rows of the batch go to ``<table>_quarantine/version=N`` with a reason.
    Returns the new current table."""
    current = _latest_version(spark, table_path)
    stored = None if current is None else spark.read.parquet(f"{table_path}/version={current}")
    merged, rejected = merge_calls(stored, batch, scenarios)
    nxt = 0 if current is None else current + 1
    write_table(rejected, f"{table_path}_quarantine/version={nxt}")
    write_table(merged, f"{table_path}/version={nxt}")
    return spark.read.parquet(f"{table_path}/version={nxt}").select(*CALL_COLUMNS)


PREDICTION_UPSERT_SQL = "WITH " + CALLS_SQL + "\nSELECT * FROM calls"


def prediction_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stored daily calls into the keyed call table (one table per
    source folder); merging the same input again changes nothing."""
    table = output_path(spark, f"calls/{source_tag(tables_dir)}", out_dir)
    raw = read_table(spark, tables_dir, "daily_predictions")
    return upsert_calls(spark, raw, inputs.scenarios(spark, tables_dir), table)


SIGNAL_EXPORT_SQL = "WITH " + CALLS_SQL + """
SELECT symbol, call_date, scenario_id,
       CASE WHEN lprofit_prediction = 1 AND sprofit_prediction = 0 THEN 'Long'
            WHEN lprofit_prediction = 0 AND sprofit_prediction = 1 THEN 'Short'
            ELSE 'None' END AS signal
FROM calls
"""

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("signal", T.StringType()),
    ]
)


def signal_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the current calls into Long / Short / None signals and export
    them as CSV with a header row; returns the file read back."""
    signals = inputs.calls(spark, tables_dir).select(
        "symbol", "call_date", "scenario_id", trading_signal().alias("signal")
    )
    target = run_path(spark, "signals_csv", out_dir)
    signals.write.mode("overwrite").option("header", True).csv(target)
    return spark.read.schema(SIGNAL_SCHEMA).option("header", True).csv(target)


def _max_horizon(scen: DataFrame) -> int:
    """The longest horizon of the grid (one scalar from a small table)."""
    return int(scen.agg(F.max("horizon")).first()[0] or 1)


def calls_with_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current calls joined to their bar and scenario, with the bar's
    forward paths and the horizon's hi, lo and close."""
    scen = inputs.scenarios(spark, tables_dir)
    bars = inputs.daily_bars(spark, tables_dir).transform(outcomes.with_forward_paths, _max_horizon(scen))
    calls = inputs.calls(spark, tables_dir)
    joined = calls.join(
        bars.withColumnRenamed("bar_date", "call_date"), ["symbol", "call_date"]
    ).join(broadcast_if_small(scen), "scenario_id")
    return joined.withColumns(outcomes.horizon_extremes(F.col("horizon")))


PNL_SQL_BODY = """
paths AS (
  SELECT symbol, bar_date, open, high, low, close,
         list(high) OVER fw AS fh, list(low) OVER fw AS fl, list(close) OVER fw AS fc,
         lead(high) OVER w AS next_high, lead(low) OVER w AS next_low, lead(close) OVER w AS next_close
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_date),
         fw AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
),
j AS (
  SELECT c.*, p.open, p.high, p.low, p.close, p.next_high, p.next_low, p.next_close,
         s.horizon, s.profit_thr, s.units, s.commission, s.capital,
         coalesce(s.loss_thr, s.profit_thr + 1) / 100 AS q,
         list_max(list_slice(p.fh, 1, s.horizon)) AS hi,
         list_min(list_slice(p.fl, 1, s.horizon)) AS lo,
         p.fc[s.horizon] AS nc
  FROM calls c JOIN paths p ON c.symbol = p.symbol AND c.call_date = p.bar_date
  JOIN scenarios s ON c.scenario_id = s.scenario_id
),
pnl AS (
  SELECT *,
    CASE WHEN lprofit_prediction = 1 AND sprofit_prediction = 0 THEN
      (CASE WHEN 100 * round_even((hi - open) / nullif(open, 0), 4) > profit_thr THEN open * (profit_thr / 100)
            WHEN lo < open * (1 - q) THEN -open * q
            ELSE nc - open END) * units - commission
    ELSE 0.0 END AS long_pnl,
    CASE WHEN lprofit_prediction = 0 AND sprofit_prediction = 1 THEN
      (CASE WHEN 100 * round_even((open - lo) / nullif(open, 0), 4) > profit_thr THEN open * (profit_thr / 100)
            WHEN hi > open * (1 + q) THEN -open * q
            ELSE open - nc END) * units - commission
    ELSE 0.0 END AS short_pnl
  FROM j
),
eq AS (
  SELECT symbol, scenario_id, call_date, long_pnl, short_pnl,
    CASE WHEN long_pnl IS NOT NULL THEN capital + coalesce(sum(long_pnl) OVER cw, 0) END AS long_equity,
    CASE WHEN short_pnl IS NOT NULL THEN capital + coalesce(sum(short_pnl) OVER cw, 0) END AS short_equity
  FROM pnl
  WINDOW cw AS (PARTITION BY symbol, scenario_id ORDER BY call_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def _with_calls_and_bars(body: str) -> str:
    from barkit.plans.indicator_jobs import CLEAN_DAILY_BARS_SQL

    return "WITH " + CALLS_SQL + ",\n" + CLEAN_DAILY_BARS_SQL + ",\n" + body


PREDICTION_PNL_SQL = _with_calls_and_bars(PNL_SQL_BODY + """
SELECT symbol, scenario_id, call_date, long_pnl, short_pnl, long_equity, short_equity,
       long_equity + short_equity AS total_equity
FROM eq
""")

PNL_COLUMNS = ["symbol", "scenario_id", "call_date", "long_pnl", "short_pnl", "long_equity", "short_equity", "total_equity"]


def prediction_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-call long and short P&L over the scenario's horizon and the
    running equity per (symbol, scenario)."""
    pnl = outcomes.horizon_pnl(calls_with_outcomes(spark, tables_dir))
    return outcomes.equity_curves(pnl, ["symbol", "scenario_id"], "call_date").select(*PNL_COLUMNS)


CALL_TRADE_STATS_SQL = _with_calls_and_bars(PNL_SQL_BODY + """,
trades AS (
  SELECT symbol, scenario_id, call_date, 'long' AS side, long_pnl AS pnl FROM pnl
  WHERE lprofit_prediction = 1 AND sprofit_prediction = 0 AND long_pnl IS NOT NULL
  UNION ALL
  SELECT symbol, scenario_id, call_date, 'short' AS side, short_pnl AS pnl FROM pnl
  WHERE lprofit_prediction = 0 AND sprofit_prediction = 1 AND short_pnl IS NOT NULL
),
marks AS (
  SELECT *,
    sum(CASE WHEN pnl > 0 THEN 0 ELSE 1 END) OVER w AS win_break,
    sum(CASE WHEN pnl < 0 THEN 0 ELSE 1 END) OVER w AS loss_break
  FROM trades
  WINDOW w AS (PARTITION BY symbol, scenario_id, side ORDER BY call_date ROWS UNBOUNDED PRECEDING)
),
win_runs AS (
  SELECT symbol, scenario_id, side, win_break, count(*) FILTER (WHERE pnl > 0) AS n FROM marks GROUP BY ALL
),
loss_runs AS (
  SELECT symbol, scenario_id, side, loss_break, count(*) FILTER (WHERE pnl < 0) AS n FROM marks GROUP BY ALL
)
SELECT t.symbol, t.scenario_id, t.side, count(*) AS n_trades,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl < 0) AS losses,
       sum(pnl) AS total_pnl, avg(pnl) AS mean_pnl, max(pnl) AS best_pnl, min(pnl) AS worst_pnl,
       CAST(any_value(w.longest) AS INTEGER) AS longest_win_streak,
       CAST(any_value(l.longest) AS INTEGER) AS longest_loss_streak
FROM trades t
JOIN (SELECT symbol, scenario_id, side, max(n) AS longest FROM win_runs GROUP BY ALL) w USING (symbol, scenario_id, side)
JOIN (SELECT symbol, scenario_id, side, max(n) AS longest FROM loss_runs GROUP BY ALL) l USING (symbol, scenario_id, side)
GROUP BY t.symbol, t.scenario_id, t.side
""")

CALL_TRADE_STATS_COLUMNS = [
    "symbol", "scenario_id", "side", "n_trades", "wins", "losses", "total_pnl", "mean_pnl", "best_pnl",
    "worst_pnl", "longest_win_streak", "longest_loss_streak",
]


def call_trade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses, totals, extremes and streaks of the stored calls'
    horizon P&L per contract, scenario and side. A trade is a call of one
    side alone whose horizon outcome is known; streaks run in call-date
    order and a zero P&L breaks both."""
    pnl = outcomes.horizon_pnl(calls_with_outcomes(spark, tables_dir))
    lp, sp = F.col("lprofit_prediction"), F.col("sprofit_prediction")
    sides = F.array(
        F.struct(F.lit("long").alias("side"), ((lp == 1) & (sp == 0)).alias("called"), F.col("long_pnl").alias("pnl")),
        F.struct(F.lit("short").alias("side"), ((lp == 0) & (sp == 1)).alias("called"), F.col("short_pnl").alias("pnl")),
    )
    trades = pnl.select("symbol", "scenario_id", "call_date", F.inline(sides)).filter(
        F.col("called") & F.col("pnl").isNotNull()
    )
    stats = replay.trade_stats(trades, keys=("symbol", "scenario_id", "side"), order="call_date", hold_minutes=False)
    return stats.select(*CALL_TRADE_STATS_COLUMNS)


TWO_BAR_PNL_SQL = _with_calls_and_bars(PNL_SQL_BODY + """
SELECT symbol, scenario_id, call_date,
  CASE WHEN lprofit_prediction = 1 THEN
    (CASE WHEN next_close IS NULL THEN NULL
          WHEN greatest(high, next_high) >= open * (1 + profit_thr / 100) THEN open * (profit_thr / 100)
          WHEN least(low, next_low) < open * (1 - q) THEN -open * q
          ELSE next_close - open END) * units - commission
  ELSE 0.0 END AS long_pnl,
  CASE WHEN sprofit_prediction = 1 THEN
    (CASE WHEN next_close IS NULL THEN NULL
          WHEN least(low, next_low) <= open * (1 - profit_thr / 100) THEN open * (profit_thr / 100)
          WHEN greatest(high, next_high) > open * (1 + q) THEN -open * q
          ELSE open - next_close END) * units - commission
  ELSE 0.0 END AS short_pnl
FROM j
""")


def two_bar_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-bar P&L of each side on its own, without the other side's veto."""
    return outcomes.two_bar_pnl(calls_with_outcomes(spark, tables_dir)).select(
        "symbol", "scenario_id", "call_date", "long_pnl", "short_pnl"
    )


EQUITY_DRAWDOWN_SQL = _with_calls_and_bars(PNL_SQL_BODY + """,
curves AS (
  SELECT symbol, scenario_id, call_date, side, x FROM (
    SELECT symbol, scenario_id, call_date, 'long' AS side, long_equity AS x FROM eq
    UNION ALL SELECT symbol, scenario_id, call_date, 'short', short_equity FROM eq
    UNION ALL SELECT symbol, scenario_id, call_date, 'total', long_equity + short_equity FROM eq
  ) WHERE x IS NOT NULL
),
r AS (
  SELECT *, max(x) OVER cw AS peak, row_number() OVER cw AS t
  FROM curves
  WINDOW cw AS (PARTITION BY symbol, scenario_id, side ORDER BY call_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
d AS (SELECT *, coalesce((peak - x) / nullif(peak, 0), 0) AS dd FROM r),
best AS (SELECT symbol, scenario_id, side, arg_max((dd, -t, peak, x), (dd, -t)) AS b FROM d GROUP BY ALL)
SELECT symbol, scenario_id, side,
       CASE WHEN b[1] > 0 THEN b[3] ELSE 0.0 END AS peak,
       CASE WHEN b[1] > 0 THEN b[4] ELSE 0.0 END AS trough,
       CASE WHEN b[1] > 0 THEN round_even(b[1], 2) ELSE 0.0 END AS fraction
FROM best
""")


def equity_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest drawdown of the long, short and total equity curves per
    (symbol, scenario)."""
    curves = prediction_pnl(spark, tables_dir)
    stacked = curves.select(
        "symbol",
        "scenario_id",
        "call_date",
        F.explode(
            F.array(
                F.struct(F.lit("long").alias("side"), F.col("long_equity").alias("equity")),
                F.struct(F.lit("short").alias("side"), F.col("short_equity").alias("equity")),
                F.struct(F.lit("total").alias("side"), F.col("total_equity").alias("equity")),
            )
        ).alias("c"),
    ).select("symbol", "scenario_id", "call_date", "c.side", "c.equity")
    return outcomes.max_drawdown(stacked, ["symbol", "scenario_id", "side"], "call_date")


def calls_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls with the labels they predicted, one row per side: ``label``,
    ``pred`` and ``score`` (the class-1 probability)."""
    df = calls_with_outcomes(spark, tables_dir)
    thr = F.col("profit_thr")
    df = df.withColumns(
        {
            "_long": F.when(spread(F.col("hi") - F.col("open")) > thr, 1).otherwise(0),
            "_short": F.when(spread(F.col("open") - F.col("lo")) > thr, 1).otherwise(0),
        }
    )
    sides = F.explode(
        F.array(
            F.struct(
                F.lit("long").alias("side"),
                F.col("_long").alias("label"),
                F.col("lprofit_prediction").alias("pred"),
                F.col("lprofit_prob").alias("score"),
            ),
            F.struct(
                F.lit("short").alias("side"),
                F.col("_short").alias("label"),
                F.col("sprofit_prediction").alias("pred"),
                F.col("sprofit_prob").alias("score"),
            ),
        )
    )
    return df.select("symbol", "call_date", "scenario_id", sides.alias("s")).select(
        "symbol", "call_date", "scenario_id", "s.*"
    )


LABELLED_CALLS_SQL = PNL_SQL_BODY + """,
lab AS (
  SELECT scenario_id, 'long' AS side,
         CASE WHEN 100 * round_even((hi - open) / nullif(open, 0), 4) > profit_thr THEN 1 ELSE 0 END AS label,
         lprofit_prediction AS pred, lprofit_prob AS score FROM j
  UNION ALL
  SELECT scenario_id, 'short',
         CASE WHEN 100 * round_even((open - lo) / nullif(open, 0), 4) > profit_thr THEN 1 ELSE 0 END,
         sprofit_prediction, sprofit_prob FROM j
)"""

PRECISION_RECALL_SQL = _with_calls_and_bars(LABELLED_CALLS_SQL + """
SELECT scenario_id, side,
       count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn,
       count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn,
       coalesce(count(*) FILTER (WHERE pred = 1 AND label = 1) / nullif(count(*) FILTER (WHERE pred = 1), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (WHERE pred = 1 AND label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0), 0.0) AS recall
FROM lab GROUP BY ALL
""")


def precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per (scenario, side)."""
    return metrics.confusion(calls_with_labels(spark, tables_dir), ["scenario_id", "side"])


ROC_AUC_SQL = _with_calls_and_bars(LABELLED_CALLS_SQL + """,
ranked AS (SELECT *, rank() OVER (PARTITION BY scenario_id, side ORDER BY score) AS r,
                  count(*) OVER (PARTITION BY scenario_id, side, score) AS ties FROM lab),
avg_rank AS (SELECT *, r + (ties - 1) / 2.0 AS ar FROM ranked)
SELECT scenario_id, side,
       count(*) FILTER (WHERE label = 1) AS n_pos,
       count(*) FILTER (WHERE label = 0) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (sum(ar) FILTER (WHERE label = 1)
           - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS auc
FROM avg_rank GROUP BY ALL
""")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the call probabilities per (scenario, side)."""
    return metrics.roc_auc(calls_with_labels(spark, tables_dir), ["scenario_id", "side"])


PERCENTILE_LABELS_SQL = "WITH " + CALLS_SQL + """
SELECT symbol, scenario_id, call_date,
       quantile_cont(lprofit_prob, 0.75) OVER (PARTITION BY symbol, scenario_id) AS q,
       CASE WHEN lprofit_prob > quantile_cont(lprofit_prob, 0.75) OVER (PARTITION BY symbol, scenario_id)
            THEN 1 ELSE 0 END AS top
FROM calls
"""


def percentile_labels(spark: SparkSession, tables_dir: str, pct: float = 0.75) -> DataFrame:
    """Flag calls whose long probability is strictly above the (symbol,
    scenario) group's interpolated percentile."""
    calls = inputs.calls(spark, tables_dir)
    return metrics.above_percentile(calls, ["symbol", "scenario_id"], "lprofit_prob", pct).select(
        "symbol", "scenario_id", "call_date", "q", "top"
    )

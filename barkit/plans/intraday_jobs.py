"""Intraday jobs on the minute feed: session features per day, replay of
the daily signals on minute bars, and the statistics of the replayed trades.

All three start from the valid minutes clustered once by (symbol,
trade_date); hourly and daily roll-ups, the entry window and the barrier
scan then run inside those clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.functions import div, hhmm_minutes, normalise_symbol
from barkit.operators import replay, transforms
from barkit.plans.bar_jobs import VALID_MINUTES_SQL, _valid_minutes
from barkit.plans.call_jobs import CALLS_SQL
from barkit.plans.inputs import calls
from barkit.sources.tables import read_table, run_path, write_table

SESSION_FEATURES_SQL = "WITH " + VALID_MINUTES_SQL + """,
h AS (
  SELECT symbol, CAST(ts AS DATE) AS bar_date, hhmm // 100 AS hour,
         arg_min(open, ts) AS open, arg_max(close, ts) AS close
  FROM minutes GROUP BY ALL
),
d AS (
  SELECT symbol, bar_date,
         CAST(sum(CASE WHEN close > 1.002 * open THEN 1 ELSE 0 END) AS INTEGER) AS positive_hours,
         CAST(max(CASE WHEN open > 1.002 * close THEN 1 ELSE 0 END) AS INTEGER) AS any_negative,
         CAST(coalesce(max(CASE WHEN hour = 17 THEN CASE WHEN close > 1.002 * open THEN 1 ELSE 0 END END), 0) AS INTEGER) AS last_hour_positive
  FROM h GROUP BY ALL
),
g AS (SELECT *, bar_date - lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS gap,
             row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rn FROM d)
SELECT symbol, bar_date,
       CAST(CASE WHEN rn = 1 THEN lead(gap) OVER (PARTITION BY symbol ORDER BY bar_date) ELSE gap END AS INTEGER) AS tday_gap,
       CAST(isodow(bar_date) - 1 AS INTEGER) AS day_of_week,
       positive_hours, any_negative, last_hour_positive
FROM g
"""


def session_features(spark: SparkSession, tables_dir: str, last_hour: int = 17, band: float = 1.002) -> DataFrame:
    """Per contract and day: days since the previous session, weekday, the
    count of up hours, whether any hour fell, and whether the ``last_hour``
    bar rose. Hourly bars are rolled up inside each (symbol, day) cluster,
    and the day's row is an aggregate of its hours, so no join is needed."""
    m = _valid_minutes(spark, tables_dir).withColumn("hour", (F.col("hhmm") / 100).cast("int"))
    hourly = m.groupBy("symbol", "trade_date", "hour").agg(
        F.min_by("open", "ts").alias("open"), F.max_by("close", "ts").alias("close"), F.min("ts").alias("_ts")
    )
    pos = (F.col("close") > band * F.col("open")).cast("int")
    neg = (F.col("open") > band * F.col("close")).cast("int")
    daily = hourly.groupBy("symbol", "trade_date").agg(
        F.to_date(F.min("_ts")).alias("bar_date"),
        F.sum(pos).cast("int").alias("positive_hours"),
        F.max(neg).cast("int").alias("any_negative"),
        F.coalesce(F.max(F.when(F.col("hour") == last_hour, pos)), F.lit(0)).cast("int").alias("last_hour_positive"),
    )
    return daily.transform(transforms.calendar_features).select(
        "symbol", "bar_date", "tday_gap", "day_of_week", "positive_hours", "any_negative", "last_hour_positive"
    )


def _signalled_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = calls(spark, tables_dir)
    side = (
        F.when((F.col("lprofit_prediction") == 1) & (F.col("sprofit_prediction") == 0), F.lit("long"))
        .when((F.col("lprofit_prediction") == 0) & (F.col("sprofit_prediction") == 1), F.lit("short"))
    )
    return c.withColumn("side", side).filter(F.col("side").isNotNull()).select("symbol", "call_date", "scenario_id", "side")


TRADE_COLUMNS = ["symbol", "scenario_id", "call_date", "side", "entry_ts", "entry_price", "exit_ts", "exit_price", "exit_reason", "pnl"]


def replayed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the signalled calls replayed on the valid minutes (not written)."""
    exits = replay.day_exits(_valid_minutes(spark, tables_dir))
    return replay.replay_trades(exits, _signalled_calls(spark, tables_dir)).select(*TRADE_COLUMNS)


def intraday_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay each signalled day: enter at the first minute from 09:01,
    exit at the first +0.5% / -1% barrier touch or at the 15:14 cutoff;
    the trades are written and returned."""
    target = run_path(spark, "intraday_trades", out_dir)
    write_table(replayed_trades(spark, tables_dir).withColumn("year", F.year("call_date")), target, partition_by=["year"])
    return spark.read.parquet(target).select(*TRADE_COLUMNS)


TRADES_SQL = "WITH " + VALID_MINUTES_SQL + ",\n" + CALLS_SQL + """,
sig AS (
  SELECT symbol, call_date, scenario_id,
         CASE WHEN lprofit_prediction = 1 AND sprofit_prediction = 0 THEN 'long'
              WHEN lprofit_prediction = 0 AND sprofit_prediction = 1 THEN 'short' END AS side
  FROM calls
),
md AS (SELECT *, CAST(ts AS DATE) AS d FROM minutes),
ent AS (SELECT symbol, d, arg_min(ts, ts) AS e_ts, arg_min(open, ts) AS e_px, arg_min(close, ts) AS e_close
        FROM md WHERE hhmm >= 901 GROUP BY symbol, d),
t AS (
  SELECT s.symbol, s.scenario_id, s.call_date, s.side, e.e_ts, e.e_px, e.e_close,
         CASE WHEN s.side = 'long' THEN 1.0 ELSE -1.0 END AS dir
  FROM sig s JOIN ent e ON e.symbol = s.symbol AND e.d = s.call_date
  WHERE s.side IS NOT NULL
),
touch AS (
  SELECT t.symbol, t.scenario_id, t.call_date, m.ts, m.open, m.high, m.low,
         CASE WHEN t.side = 'long' THEN
              CASE WHEN m.low <= t.e_px * (1 - 0.01) THEN 'stop' WHEN m.high >= t.e_px * (1 + 0.005) THEN 'target' END
              ELSE CASE WHEN m.high >= t.e_px * (1 + 0.01) THEN 'stop' WHEN m.low <= t.e_px * (1 - 0.005) THEN 'target' END
         END AS why,
         t.side, t.e_px
  FROM t JOIN md m ON m.symbol = t.symbol AND m.d = t.call_date AND m.ts > t.e_ts AND m.hhmm <= 1514
),
first_touch AS (
  SELECT symbol, scenario_id, call_date, arg_min(ts, ts) AS x_ts,
         arg_min(CASE
           WHEN side = 'long' AND why = 'stop' THEN CASE WHEN open < e_px * (1 - 0.01) THEN open ELSE e_px * (1 - 0.01) END
           WHEN side = 'long' AND why = 'target' THEN CASE WHEN open > e_px * (1 + 0.005) THEN open ELSE e_px * (1 + 0.005) END
           WHEN side = 'short' AND why = 'stop' THEN CASE WHEN open > e_px * (1 + 0.01) THEN open ELSE e_px * (1 + 0.01) END
           ELSE CASE WHEN open < e_px * (1 - 0.005) THEN open ELSE e_px * (1 - 0.005) END END, ts) AS x_px,
         arg_min(why, ts) AS x_why
  FROM touch WHERE why IS NOT NULL GROUP BY ALL
),
time_exit AS (
  SELECT t.symbol, t.scenario_id, t.call_date, arg_max(m.ts, m.ts) AS tt, arg_max(m.close, m.ts) AS tc
  FROM t JOIN md m ON m.symbol = t.symbol AND m.d = t.call_date AND m.ts >= t.e_ts AND m.hhmm <= 1514
  GROUP BY ALL
),
trades AS (
  SELECT t.symbol, t.scenario_id, t.call_date, t.side, t.e_ts AS entry_ts, t.e_px AS entry_price,
         coalesce(f.x_ts, x.tt, t.e_ts) AS exit_ts,
         coalesce(f.x_px, x.tc, t.e_close) AS exit_price,
         coalesce(f.x_why, 'time') AS exit_reason,
         t.dir * (coalesce(f.x_px, x.tc, t.e_close) - t.e_px) AS pnl
  FROM t LEFT JOIN first_touch f USING (symbol, scenario_id, call_date)
         LEFT JOIN time_exit x USING (symbol, scenario_id, call_date)
)"""

INTRADAY_REPLAY_SQL = TRADES_SQL + "\nSELECT * FROM trades"


REPLAY_TRADE_STATS_SQL = TRADES_SQL + """,
o AS (
  SELECT *, sign(pnl) AS o,
         row_number() OVER (PARTITION BY symbol, scenario_id ORDER BY entry_ts)
           - row_number() OVER (PARTITION BY symbol, scenario_id, sign(pnl) ORDER BY entry_ts) AS run
  FROM trades
),
runs AS (SELECT symbol, scenario_id, o, run, count(*) AS len FROM o GROUP BY ALL),
streaks AS (
  SELECT symbol, scenario_id,
         CAST(coalesce(max(CASE WHEN o = 1 THEN len END), 0) AS INTEGER) AS longest_win_streak,
         CAST(coalesce(max(CASE WHEN o = -1 THEN len END), 0) AS INTEGER) AS longest_loss_streak
  FROM runs GROUP BY ALL
)
SELECT symbol, scenario_id, count(*) AS n_trades,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl < 0) AS losses,
       sum(pnl) AS total_pnl, avg(pnl) AS mean_pnl, max(pnl) AS best_pnl, min(pnl) AS worst_pnl,
       any_value(longest_win_streak) AS longest_win_streak, any_value(longest_loss_streak) AS longest_loss_streak,
       avg(date_diff('minute', entry_ts, exit_ts)) AS mean_hold_minutes
FROM trades JOIN streaks USING (symbol, scenario_id) GROUP BY symbol, scenario_id
"""

TRADE_STATS_COLUMNS = [
    "symbol", "scenario_id", "n_trades", "wins", "losses", "total_pnl", "mean_pnl", "best_pnl",
    "worst_pnl", "longest_win_streak", "longest_loss_streak", "mean_hold_minutes",
]


def replay_trade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses, totals, extremes, streaks and holding time of the
    replayed trades per (symbol, scenario)."""
    return replay.trade_stats(replayed_trades(spark, tables_dir)).select(*TRADE_STATS_COLUMNS)


OPENING_VOLATILITY_SQL = "WITH " + VALID_MINUTES_SQL + """,
p AS (
  SELECT m.*, (hhmm // 100 - session_open // 100) * 60 + hhmm % 100 - session_open % 100 AS k
  FROM minutes m JOIN instruments i ON m.symbol = upper(trim(i.symbol)) WHERE open > 0
),
s AS (
  SELECT symbol, CASE WHEN k < 5 THEN 'first_5' WHEN k < 10 THEN 'next_5' ELSE 'rest' END AS phase,
         count(*) AS n, count(DISTINCT trade_date) AS days,
         avg(100 * (high - low) / open) AS mean_range_pct, avg(100 * abs(close - open) / open) AS mean_move_pct
  FROM p WHERE k >= 0 GROUP BY ALL
)
SELECT s.*, s.mean_range_pct / nullif(r.mean_range_pct, 0) AS ratio_to_rest
FROM s LEFT JOIN s r ON r.symbol = s.symbol AND r.phase = 'rest'
"""


def opening_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a contract moves more just after its session opens: the mean range
    and move of a minute in the first five minutes, the next five and the rest.

    Minutes are placed on the clock of their own contract's session. They are
    summed within each day first, so a contract with very many minutes sends
    three rows a day to the final sums."""
    opens = read_table(spark, tables_dir, "instruments").select(normalise_symbol("symbol").alias("symbol"), "session_open")
    since = hhmm_minutes("hhmm") - hhmm_minutes("session_open")
    minutes = _valid_minutes(spark, tables_dir).where("open > 0").join(opens, "symbol").withColumn("since", since).where("since >= 0")
    phase = F.when(F.col("since") < 5, "first_5").when(F.col("since") < 10, "next_5").otherwise("rest")
    daily = minutes.groupBy("symbol", "trade_date", phase.alias("phase")).agg(
        F.count("*").alias("n"),
        F.sum(100 * (F.col("high") - F.col("low")) / F.col("open")).alias("range"),
        F.sum(100 * F.abs(F.col("close") - F.col("open")) / F.col("open")).alias("move"),
    )
    found = daily.groupBy("symbol", "phase").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("days"),
        (F.sum("range") / F.sum("n")).alias("mean_range_pct"),
        (F.sum("move") / F.sum("n")).alias("mean_move_pct"),
    )
    rest = F.max(F.when(F.col("phase") == "rest", F.col("mean_range_pct"))).over(Window.partitionBy("symbol"))
    return found.withColumn("ratio_to_rest", div("mean_range_pct", rest))

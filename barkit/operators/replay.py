"""Intraday replay of daily signals on minute bars, and trade statistics.

A signalled day is replayed as a table computation, not an event loop:
minutes are clustered by (symbol, trading day), the entry minute comes from
a window over the day, every later minute is tested against both sides'
barriers, and one aggregate per day keeps the first touching minute of each
side. Days are independent, so the work spreads over (symbol, day) groups of
at most one session's minutes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEYS = ("symbol", "trade_date")


def day_exits(
    minutes: DataFrame,
    entry_hhmm: int = 901,
    cutoff_hhmm: int = 1514,
    target: float = 0.005,
    stop: float = 0.01,
) -> DataFrame:
    """Per (symbol, trade_date): the entry (first minute at or after
    ``entry_hhmm``) and, for each side, the first later minute up to
    ``cutoff_hhmm`` that touches a barrier, with its exit price and reason;
    plus the time exit (last minute up to the cutoff, or the entry minute).

    Exit at the barrier, or at the minute's open when it opened beyond the
    barrier; when one minute touches both barriers the stop wins."""
    day = Window.partitionBy(*DAY_KEYS)
    entry = F.min(F.when(F.col("hhmm") >= entry_hhmm, F.struct("ts", "open", "close"))).over(day)
    df = minutes.withColumn("_e", entry).filter(F.col("_e").isNotNull())
    e_ts, e_px = F.col("_e.ts"), F.col("_e.open")
    later = (F.col("ts") > e_ts) & (F.col("hhmm") <= cutoff_hhmm)
    o, h, lo = F.col("open"), F.col("high"), F.col("low")

    long_stop, long_target = e_px * (1 - stop), e_px * (1 + target)
    short_stop, short_target = e_px * (1 + stop), e_px * (1 - target)
    long_exit = (
        F.when(lo <= long_stop, F.struct(F.col("ts"), F.when(o < long_stop, o).otherwise(long_stop).alias("px"), F.lit("stop").alias("why")))
        .when(h >= long_target, F.struct(F.col("ts"), F.when(o > long_target, o).otherwise(long_target).alias("px"), F.lit("target").alias("why")))
    )
    short_exit = (
        F.when(h >= short_stop, F.struct(F.col("ts"), F.when(o > short_stop, o).otherwise(short_stop).alias("px"), F.lit("stop").alias("why")))
        .when(lo <= short_target, F.struct(F.col("ts"), F.when(o < short_target, o).otherwise(short_target).alias("px"), F.lit("target").alias("why")))
    )
    in_time = (F.col("ts") >= e_ts) & (F.col("hhmm") <= cutoff_hhmm)
    return df.groupBy(*DAY_KEYS).agg(
        F.first("_e").alias("entry"),
        F.min(F.when(later, long_exit)).alias("long_exit"),
        F.min(F.when(later, short_exit)).alias("short_exit"),
        F.max(F.when(in_time, F.struct(F.col("ts"), F.col("close")))).alias("time_exit"),
    )


def replay_trades(exits: DataFrame, calls: DataFrame) -> DataFrame:
    """Join signalled calls (``side`` 'long' or 'short', ``call_date``) to
    their day's exits: entry, exit, reason and one-unit P&L per call."""
    day = exits.withColumn("call_date", F.to_date(F.col("entry.ts"))).drop("trade_date")
    df = calls.join(day, ["symbol", "call_date"])
    barrier = F.when(F.col("side") == "long", F.col("long_exit")).otherwise(F.col("short_exit"))
    time_ts = F.coalesce(F.col("time_exit.ts"), F.col("entry.ts"))
    time_px = F.coalesce(F.col("time_exit.close"), F.col("entry.close"))
    df = df.withColumn("_b", barrier)
    direction = F.when(F.col("side") == "long", F.lit(1.0)).otherwise(F.lit(-1.0))
    df = df.select(
        "symbol",
        "scenario_id",
        "call_date",
        "side",
        F.col("entry.ts").alias("entry_ts"),
        F.col("entry.open").alias("entry_price"),
        F.coalesce(F.col("_b.ts"), time_ts).alias("exit_ts"),
        F.coalesce(F.col("_b.px"), time_px).alias("exit_price"),
        F.coalesce(F.col("_b.why"), F.lit("time")).alias("exit_reason"),
        direction.alias("_dir"),
    )
    return df.withColumn("pnl", F.col("_dir") * (F.col("exit_price") - F.col("entry_price"))).drop("_dir")


def trade_stats(trades: DataFrame, keys=("symbol", "scenario_id"), order: str = "entry_ts", hold_minutes: bool = True) -> DataFrame:
    """Per group: trade count, wins (pnl > 0), losses (pnl < 0), total,
    mean, best and worst P&L, the longest runs of consecutive wins and of
    losses (a zero P&L breaks both) and, with ``hold_minutes``, the mean
    holding time in minutes from ``entry_ts`` to ``exit_ts``.

    Runs are islands of equal outcome: the difference of two row numbers is
    constant along a run. Each run is aggregated once (length, P&L sums and
    extremes), and every statistic of the group is rolled up from its runs,
    so the trades are read once; the windows and both aggregations are
    clustered on ``keys`` and share one shuffle."""
    w = Window.partitionBy(*keys).orderBy(order)
    outcome = F.signum("pnl").cast("int")
    df = trades.withColumn("_o", outcome).withColumn(
        "_run", F.row_number().over(w) - F.row_number().over(Window.partitionBy(*keys, "_o").orderBy(order))
    )
    run_aggs = [
        F.count(F.lit(1)).alias("_len"),
        F.count("pnl").alias("_np"),
        F.sum("pnl").alias("_sum"),
        F.max("pnl").alias("_max"),
        F.min("pnl").alias("_min"),
    ]
    if hold_minutes:
        hold = F.timestamp_diff("MINUTE", F.col("entry_ts"), F.col("exit_ts")).cast("double")
        run_aggs += [F.sum(hold).alias("_hold"), F.count(hold).alias("_nh")]
    runs = df.groupBy(*keys, "_o", "_run").agg(*run_aggs)

    def outcome_len(o: int):
        return F.coalesce(F.sum(F.when(F.col("_o") == o, F.col("_len"))), F.lit(0)).cast("long")

    def longest(o: int):
        return F.coalesce(F.max(F.when(F.col("_o") == o, F.col("_len"))), F.lit(0)).cast("int")

    aggs = [
        F.sum("_len").alias("n_trades"),
        outcome_len(1).alias("wins"),
        outcome_len(-1).alias("losses"),
        F.sum("_sum").alias("total_pnl"),
        F.try_divide(F.sum("_sum"), F.sum("_np")).alias("mean_pnl"),
        F.max("_max").alias("best_pnl"),
        F.min("_min").alias("worst_pnl"),
        longest(1).alias("longest_win_streak"),
        longest(-1).alias("longest_loss_streak"),
    ]
    if hold_minutes:
        aggs.append(F.try_divide(F.sum("_hold"), F.sum("_nh")).alias("mean_hold_minutes"))
    return runs.groupBy(*keys).agg(*aggs)

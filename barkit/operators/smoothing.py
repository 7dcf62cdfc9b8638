"""Linear recursions over ordered rows: ``s[t] = beta * s[t-1] + u[t]``.

Spark SQL has no recursive window function, but a first-order linear
recursion has the closed form ``s[t] = sum_{i<=t} beta^(t-i) * u[i]``, which
ordinary windows evaluate in linear time and without a Python UDF:

* each series is cut into blocks of ``K`` rows, ``K`` chosen so that
  ``beta^K < 1e-17``; ``j`` is the offset of a row in its block;
* inside a block, ``s`` is ``beta^j`` times the running sum of
  ``u * beta^-j`` (a running ``sum`` over the block window);
* the previous block enters through its total, fetched with ``lag(total, K)``
  (the row K places back lies in the previous block); older blocks weigh
  less than 1e-17 and are dropped.

``K`` is bounded so that ``beta^-K`` cannot overflow; scans whose betas
allow a shared ``K`` run in the same window operators. All windows are
partitioned by the series keys, so a chain of scans and indicators adds no
shuffle after the first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TAIL = 1e-17
MAX_LOG_SCALE = 600.0  # keep beta^-K below e^600 (doubles overflow at e^709)

ROW_INDEX = "_t"


def block_size(beta: float) -> int:
    """Rows per block: the smallest K with beta^K < 1e-17."""
    return max(1, math.ceil(math.log(TAIL) / math.log(beta)))


def _groups(betas: Sequence[float]) -> list[tuple[int, list[int]]]:
    """Group scans that can share one block size."""
    order = sorted(range(len(betas)), key=lambda i: -block_size(betas[i]))
    groups: list[tuple[int, list[int]]] = []
    for i in order:
        b = betas[i]
        for k, members in groups:
            if k * -math.log(b) <= MAX_LOG_SCALE:
                members.append(i)
                break
        else:
            groups.append((block_size(b), [i]))
    return groups


def with_row_index(df: DataFrame, keys: Sequence[str], order: str, name: str = ROW_INDEX) -> DataFrame:
    """0-based position of each row within its series."""
    if name in df.columns:
        return df
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, F.row_number().over(w) - 1)


def decay_scans(
    df: DataFrame,
    scans: dict[str, tuple[Column, float]],
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Add one column per entry ``name -> (u, beta)``: ``s = beta*s[-1] + u``.

    A NULL ``u`` counts as 0; callers mask rows themselves. ``beta`` must be
    in [0, 1)."""
    df = with_row_index(df, keys, order)
    t = F.col(ROW_INDEX)
    w = Window.partitionBy(*keys).orderBy(order)
    names = list(scans)
    zero_beta = [n for n in names if scans[n][1] == 0.0]
    positive = [n for n in names if scans[n][1] != 0.0]
    out = df
    for n in zero_beta:
        out = out.withColumn(n, F.coalesce(scans[n][0], F.lit(0.0)).cast("double"))
    groups = _groups([scans[n][1] for n in positive])
    for gi, (k, members) in enumerate(groups):
        blk, off = f"_blk{gi}", f"_off{gi}"
        out = out.withColumn(blk, F.floor(t / k)).withColumn(off, t % k)
        wb = Window.partitionBy(*keys, blk).orderBy(order)
        wb_all = Window.partitionBy(*keys, blk)
        scaled = {}
        for i in members:
            n = positive[i]
            u, beta = scans[n]
            scaled[n] = F.coalesce(u, F.lit(0.0)) * F.pow(F.lit(1.0 / beta), F.col(off))
        out = out.select(
            "*",
            *(
                F.sum(scaled[positive[i]]).over(wb.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_a_{positive[i]}")
                for i in members
            ),
            *(F.sum(scaled[positive[i]]).over(wb_all).alias(f"_tot_{positive[i]}") for i in members),
        )
        out = out.select(
            "*",
            *(
                F.coalesce(F.lag(f"_tot_{positive[i]}", k).over(w), F.lit(0.0)).alias(f"_p_{positive[i]}")
                for i in members
            ),
        )
        for i in members:
            n = positive[i]
            beta = scans[n][1]
            s = F.pow(F.lit(beta), F.col(off)) * (
                F.col(f"_a_{n}") + F.lit(beta**k) * F.col(f"_p_{n}")
            )
            out = out.withColumn(n, s).drop(f"_a_{n}", f"_tot_{n}", f"_p_{n}")
        out = out.drop(blk, off)
    return out


def ewm_means(
    df: DataFrame,
    specs: dict[str, tuple[str | Column, float, int]],
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Exponentially weighted means with adjusted weights.

    ``name -> (x, span, min_periods)``: the mean of the non-null ``x[-i]``
    weighted ``beta^i``, ``beta = 1 - 2/(span+1)``. Nulls still age the
    weights; a NULL ``x`` repeats the last result; the result is NULL until
    ``max(min_periods, 1)`` values were seen."""
    cols = {n: (F.col(x) if isinstance(x, str) else x) for n, (x, _, _) in specs.items()}
    staged = df.select("*", *(c.alias(f"_x_{n}") for n, c in cols.items()))
    scans = {}
    for n, (_, span, _) in specs.items():
        beta = 1.0 - 2.0 / (span + 1.0)
        x = F.col(f"_x_{n}")
        scans[f"_num_{n}"] = (F.coalesce(x, F.lit(0.0)), beta)
        scans[f"_den_{n}"] = (F.when(x.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)), beta)
    staged = decay_scans(staged, scans, keys, order)
    w = Window.partitionBy(*keys).orderBy(order)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.select(
        "*", *(F.count(f"_x_{n}").over(cum).alias(f"_cnt_{n}") for n in specs)
    )
    raw = {}
    for n, (_, _, mp) in specs.items():
        x = F.col(f"_x_{n}")
        ok = x.isNotNull() & (F.col(f"_cnt_{n}") >= max(mp, 1))
        raw[n] = F.when(ok, F.col(f"_num_{n}") / F.col(f"_den_{n}"))
    staged = staged.select("*", *(r.alias(f"_r_{n}") for n, r in raw.items()))
    staged = staged.select(
        "*", *(F.last(f"_r_{n}", ignorenulls=True).over(cum).alias(n) for n in specs)
    )
    drop = [f"_{p}_{n}" for n in specs for p in ("x", "num", "den", "cnt", "r")]
    return staged.drop(*drop)


def seeded_recursions(
    df: DataFrame,
    specs: dict[str, tuple[Column, int, Column, float, float]],
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Recursions started from a seed value at a fixed row.

    ``name -> (x, start, seed, beta, gain)``: NULL before row ``start``,
    ``seed`` at ``start``, then ``s = beta*s[-1] + gain*x``. A NULL ``x``
    or seed makes the result NULL from there on. Rows are counted in the
    ``_t`` column (0-based position in the series)."""
    df = with_row_index(df, keys, order)
    t = F.col(ROW_INDEX)
    staged = df
    scans = {}
    guards = {}
    for n, (x, start, seed, beta, gain) in specs.items():
        u = F.when(t < start, F.lit(0.0)).when(t == start, seed).otherwise(F.lit(gain) * x)
        staged = staged.withColumn(f"_u_{n}", u)
        scans[f"_s_{n}"] = (F.col(f"_u_{n}"), beta)
        guards[n] = F.when(t >= start, F.col(f"_u_{n}").isNull().cast("int"))
    staged = decay_scans(staged, scans, keys, order)
    w = Window.partitionBy(*keys).orderBy(order)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.select(
        "*", *(F.max(g).over(cum).alias(f"_bad_{n}") for n, g in guards.items())
    )
    for n, (_, start, _, _, _) in specs.items():
        staged = staged.withColumn(
            n, F.when((t >= start) & (F.col(f"_bad_{n}") == 0), F.col(f"_s_{n}"))
        )
    return staged.drop(*[f"_{p}_{n}" for n in specs for p in ("u", "s", "bad")])

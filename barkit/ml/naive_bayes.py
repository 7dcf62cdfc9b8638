"""Gaussian naive Bayes fitted for many groups in one aggregation.

Fitting is a ``groupBy(group keys, label)`` of per-feature means and
variances (map-side partial aggregation, one small row per group and
class); scoring is a join of the rows to be scored with their group's two
class rows and a closed-form log-likelihood ratio. Hundreds of small
time-ordered models (periods x folds) therefore cost one shuffle of
statistics instead of one MLlib job chain each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VAR_FLOOR = 1e-9


def fit(train: DataFrame, keys: Sequence[str], features: Sequence[str], label: str = "label") -> DataFrame:
    """Per group and class: count, feature means and variances."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, x in enumerate(features):
        aggs += [F.avg(x).alias(f"_m{i}"), F.var_pop(x).alias(f"_v{i}")]
    per_class = train.groupBy(*keys, F.col(label).cast("int").alias("_y")).agg(*aggs)
    wide = per_class.groupBy(*keys).pivot("_y", [0, 1]).agg(
        *[F.first(c).alias(c) for c in ["_n", *[f"_{s}{i}" for i in range(len(features)) for s in ("m", "v")]]]
    )
    return wide


def score(rows: DataFrame, model: DataFrame, keys: Sequence[str], features: Sequence[str], out: str = "score") -> DataFrame:
    """Class-1 probability of each row under its group's model (NULL when
    the group saw only one class)."""
    joined = rows.join(model, list(keys))
    n0, n1 = F.col("0__n"), F.col("1__n")
    ll = F.log(n1) - F.log(n0)
    for i, x in enumerate(features):
        for cls, sign in (("1", 1.0), ("0", -1.0)):
            v = F.greatest(F.coalesce(F.col(f"{cls}__v{i}"), F.lit(0.0)), F.lit(0.0)) + VAR_FLOOR
            m = F.col(f"{cls}__m{i}")
            term = -0.5 * F.log(2 * math.pi * v) - F.pow(F.col(x) - m, 2) / (2 * v)
            ll = ll + sign * term
    prob = F.when(n0.isNotNull() & n1.isNotNull(), 1 / (1 + F.exp(-F.least(F.greatest(ll, F.lit(-700.0)), F.lit(700.0)))))
    drop = [c for c in model.columns if c not in keys]
    return joined.withColumn(out, prob).drop(*drop)


def weighted_sums(rows: DataFrame, keys: Sequence[str], features: Sequence[str], w1: str, w0: str) -> DataFrame:
    """What :func:`from_sums` needs of rows that stand for ``w1`` class-1 and
    ``w0`` class-0 observations each (for example one bar shared by many
    scenarios with different labels). The sums of two sets of rows add up to
    those of both."""
    aggs = [F.sum(w1).alias("1__n"), F.sum(w0).alias("0__n")]
    for i, x in enumerate(features):
        for cls, w in (("1", w1), ("0", w0)):
            aggs += [F.sum(F.col(w) * F.col(x)).alias(f"{cls}__s{i}"), F.sum(F.col(w) * F.col(x) * F.col(x)).alias(f"{cls}__q{i}")]
    return rows.groupBy(*keys).agg(*aggs)


def from_sums(sums: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """The same model as :func:`fit`, from weighted sums."""
    cols = [*keys, "1__n", "0__n"]
    out = sums
    for i in range(len(features)):
        for cls in ("1", "0"):
            n = F.col(f"{cls}__n")
            mean = F.try_divide(F.col(f"{cls}__s{i}"), n)
            out = out.withColumn(f"{cls}__m{i}", mean).withColumn(
                f"{cls}__v{i}", F.try_divide(F.col(f"{cls}__q{i}"), n) - mean * mean
            )
            cols += [f"{cls}__m{i}", f"{cls}__v{i}"]
    return out.select(*cols).withColumns(
        {"1__n": F.when(F.col("1__n") > 0, F.col("1__n")), "0__n": F.when(F.col("0__n") > 0, F.col("0__n"))}
    )


def fit_weighted(rows: DataFrame, keys: Sequence[str], features: Sequence[str], w1: str, w0: str) -> DataFrame:
    """The model of each group of weighted rows."""
    return from_sums(weighted_sums(rows, keys, features, w1, w0), keys, features)

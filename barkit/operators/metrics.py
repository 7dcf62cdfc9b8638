"""Classification and forecast metrics as grouped aggregates.

Every metric is computed per group (scenario and side, contract, ...) with
map-side partial aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkit.functions import div

AUC_BUCKETS = 4096


def confusion(df: DataFrame, keys: Sequence[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """tp, fp, fn, tn, precision (0 when nothing is predicted) and recall (0
    when no label is 1) per group."""
    y, p = F.col(label), F.col(pred)
    out = df.groupBy(*keys).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )
    return out.withColumns(
        {
            "precision": F.coalesce(div(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)),
            "recall": F.coalesce(div(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)),
        }
    )


def roc_auc(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group (Mann-Whitney U): the share
    of (positive, negative) pairs where the positive scores higher, a tie
    counting one half. NULL when a class is absent.

    Scores are first reduced to (score, positives, negatives) counts. To
    count the negatives below each score without ordering a whole group in
    one task, scores are bucketed on a fixed grid of [0, 1]: bucket totals
    are accumulated over at most ``AUC_BUCKETS`` rows per group, and the
    exact order is only needed within a bucket."""
    y = F.col(label)
    per_score = df.groupBy(*keys, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    bucket = F.least(F.greatest(F.floor(F.col(score) * AUC_BUCKETS), F.lit(0)), F.lit(AUC_BUCKETS - 1))
    per_score = per_score.withColumn("_b", bucket.cast("int"))
    per_bucket = per_score.groupBy(*keys, "_b").agg(F.sum("neg").alias("_bneg"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_below_bucket", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)))
    ws = Window.partitionBy(*keys, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_below_in", F.coalesce(F.sum("neg").over(ws), F.lit(0)))
    joined = per_score.join(per_bucket.select(*keys, "_b", "_below_bucket"), [*keys, "_b"])
    wins = F.col("pos") * (F.col("_below_bucket") + F.col("_below_in") + 0.5 * F.col("neg"))
    out = joined.groupBy(*keys).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(wins).alias("_u")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")))
    return out.select(*keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def above_percentile(df: DataFrame, keys: Sequence[str], value: str, pct: float) -> DataFrame:
    """``q``: the group's percentile of ``value`` (linear interpolation
    between order statistics); ``top``: 1 where value > q."""
    q = F.percentile(F.col(value), F.lit(pct)).over(Window.partitionBy(*keys))
    return df.withColumn("q", q).withColumn("top", F.when(F.col(value) > F.col("q"), 1).otherwise(0))


def point_errors(df: DataFrame, keys: Sequence[str], forecast: str, actual: str) -> DataFrame:
    """Per group over rows with both values: ``n``, ``mse``, ``mae`` and
    ``mape`` (mean |error|/|actual| as a fraction, over rows with a non-zero
    actual)."""
    both = df.filter(F.col(forecast).isNotNull() & F.col(actual).isNotNull())
    err = F.col(forecast) - F.col(actual)
    return both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col(actual) != 0, F.abs(err) / F.abs(F.col(actual)))).alias("mape"),
    )


def array_pearson(xs: str, ys: str) -> Column:
    """Pearson correlation of two equal-length arrays; NULL when either is
    constant."""
    n = F.size(xs)
    mx = F.aggregate(xs, F.lit(0.0), lambda a, v: a + v) / n
    my = F.aggregate(ys, F.lit(0.0), lambda a, v: a + v) / n
    dx = F.transform(xs, lambda v: v - mx)
    dy = F.transform(ys, lambda v: v - my)
    sxy = F.aggregate(F.zip_with(dx, dy, lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)
    sxx = F.aggregate(dx, F.lit(0.0), lambda a, v: a + v * v)
    syy = F.aggregate(dy, F.lit(0.0), lambda a, v: a + v * v)
    constant = (F.array_min(xs) == F.array_max(xs)) | (F.array_min(ys) == F.array_max(ys))
    return F.when(~constant, div(sxy, F.sqrt(sxx * syy)))


def variance_forecast_losses(df: DataFrame, keys: Sequence[str], ret: str, prev_ret: str, y: str, p: str) -> DataFrame:
    """QLIKE, log MSE, SD MSE and HMSE of a variance forecast ``p`` of the
    squared return ``y`` (over rows with p; log MSE over y > 0), and the
    directional loss of the previous return as a forecast of the return."""
    yc, pc, r, f = F.col(y), F.col(p), F.col(ret), F.col(prev_ret)
    has_p = pc.isNotNull() & yc.isNotNull()
    directional = F.when(
        r.isNotNull() & f.isNotNull(),
        F.when(r * f < 0, 100 * f * f - F.signum(r) * f + F.abs(r)).otherwise(F.abs(r - f)),
    )
    return df.groupBy(*keys).agg(
        F.avg(F.when(has_p, F.log(pc) + yc / pc)).alias("qlike"),
        F.avg(F.when(has_p & (yc > 0), F.pow(F.log(yc) - F.log(pc), 2))).alias("log_mse"),
        F.avg(F.when(has_p, F.pow(yc - F.sqrt(pc), 2))).alias("sd_mse"),
        F.avg(F.when(has_p, F.pow(yc / pc - 1, 2))).alias("hmse"),
        F.avg(directional).alias("directional"),
    )


def anova_f(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One-way ANOVA F of each feature across the label's classes:
    between-class over within-class mean square, over rows where every
    feature and the label are present. One row per feature (``f``)."""
    rows = df.na.drop(subset=[*features, label])
    long = rows.select(
        F.col(label).alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(x).alias("feature"), F.col(x).cast("double").alias("v")) for x in features])
        ).alias("_f"),
    ).select("_y", "_f.feature", "_f.v")
    per_class = long.groupBy("feature", "_y").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("v").alias("_m"), F.var_pop("v").alias("_vp")
    )
    per_feature = per_class.groupBy("feature").agg(
        F.sum("_n").alias("_N"),
        F.count(F.lit(1)).alias("_k"),
        (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_grand"),
        F.collect_list(F.struct("_n", "_m", "_vp")).alias("_cls"),
    )
    ssb = F.aggregate("_cls", F.lit(0.0), lambda a, s: a + s["_n"] * F.pow(s["_m"] - F.col("_grand"), 2))
    ssw = F.aggregate("_cls", F.lit(0.0), lambda a, s: a + s["_n"] * s["_vp"])
    msb = div(ssb, F.col("_k") - 1)
    msw = div(ssw, F.col("_N") - F.col("_k"))
    return per_feature.select("feature", div(msb, msw).alias("f"))


def weighted_roc_auc(df: DataFrame, keys: Sequence[str], score: str, w1: str, w0: str) -> DataFrame:
    """ROC AUC per group where each row stands for ``w1`` positives and
    ``w0`` negatives with the same score (ties count one half); the same
    bucketed running sums as :func:`roc_auc`."""
    per_score = df.groupBy(*keys, score).agg(F.sum(w1).alias("pos"), F.sum(w0).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col(score) * AUC_BUCKETS), F.lit(0)), F.lit(AUC_BUCKETS - 1))
    per_score = per_score.withColumn("_b", bucket.cast("int"))
    per_bucket = per_score.groupBy(*keys, "_b").agg(F.sum("neg").alias("_bneg"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_below_bucket", F.coalesce(F.sum("_bneg").over(wb), F.lit(0.0)))
    ws = Window.partitionBy(*keys, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_below_in", F.coalesce(F.sum("neg").over(ws), F.lit(0.0)))
    joined = per_score.join(per_bucket.select(*keys, "_b", "_below_bucket"), [*keys, "_b"])
    wins = F.col("pos") * (F.col("_below_bucket") + F.col("_below_in") + 0.5 * F.col("neg"))
    out = joined.groupBy(*keys).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum(wins).alias("_u"))
    return out.select(*keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"))


def best_candidate(scores: DataFrame, keys: Sequence[str], score: str = "auc", candidate: str = "trial_id") -> DataFrame:
    """The best-scoring candidate per group: highest ``score`` first (a null
    score ranks last), ties to the smallest ``candidate`` id."""
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc_nulls_last(), F.col(candidate))
    return scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def mid_ranks(df: DataFrame, keys: Sequence[str], score: str = "score", out: str = "rank") -> DataFrame:
    """``df`` with the 1-based rank of ``score`` within its group, tied
    scores sharing their mean rank. Rows with a NULL score are dropped.

    Counted like :func:`roc_auc`: rows are reduced to counts per score,
    bucket totals accumulate over at most ``AUC_BUCKETS`` rows per group,
    and exact order is only needed within a bucket, so no task sorts a
    whole group."""
    per_score = df.filter(F.col(score).isNotNull()).groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_c"))
    bucket = F.least(F.greatest(F.floor(F.col(score) * AUC_BUCKETS), F.lit(0)), F.lit(AUC_BUCKETS - 1))
    per_score = per_score.withColumn("_b", bucket.cast("int"))
    per_bucket = per_score.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_below_bucket", F.coalesce(F.sum("_bc").over(wb), F.lit(0)))
    ws = Window.partitionBy(*keys, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_below_in", F.coalesce(F.sum("_c").over(ws), F.lit(0)))
    ranks = per_score.join(per_bucket.select(*keys, "_b", "_below_bucket"), [*keys, "_b"]).select(
        *keys, score, (F.col("_below_bucket") + F.col("_below_in") + (F.col("_c") + 1) / 2.0).alias(out)
    )
    return df.join(ranks, [*keys, score])


def rank_sum_auc(df: DataFrame, keys: Sequence[str], label: str = "label", rank: str = "rank") -> DataFrame:
    """Exact ROC AUC per group from each row's label and the mid-rank of its
    score among the group's rows (Mann-Whitney U: ties count one half).

    The ranks may come from a coarser grouping whose rows every group
    shares: scenarios scored on the same bars reuse one ranking, and each
    scenario's AUC is then a single aggregation over its labels."""
    y = F.col(label)
    s = df.groupBy(*keys).agg(
        F.count_if(y == 1).alias("n_pos"),
        F.count_if(y == 0).alias("n_neg"),
        F.sum(F.when(y == 1, F.col(rank))).alias("_r1"),
    )
    n1, n0 = F.col("n_pos"), F.col("n_neg")
    u = F.col("_r1") - n1 * (n1 + 1) / 2.0
    return s.select(*keys, "n_pos", "n_neg", F.when((n1 > 0) & (n0 > 0), u / (n1 * n0)).alias("auc"))

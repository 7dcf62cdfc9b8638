"""Parameter search by time-ordered validation, refit and stored results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkit.ml import boosting
from barkit.operators import datasets, metrics
from barkit.sources.tables import cut_lineage, newest_run, run_path

# candidates whose scores are stored at a time: what a stopped search has to do again
BATCH = 25


def drawn_candidates(space: DataFrame, model: str, count: int, seed: int) -> dict[int, dict[str, float]]:
    """``count`` different points of a model's grid (all, if it has fewer),
    drawn under a seed."""
    trials = datasets.param_candidates(space).where(F.col("model") == model)
    drawn = trials.orderBy(F.xxhash64(F.lit(seed), "trial_id"), "trial_id").limit(count)
    return {r.trial_id: dict(r.params) for r in drawn.collect()}


def with_folds(rows: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Add ``fold``, the expanding time-series fold that tests the row: the
    last k blocks of each contract's rows, each trained on all rows before it.
    Rows before the first block have -1."""
    series = Window.partitionBy(*keys, "symbol")
    place, n = F.row_number().over(series.orderBy("bar_date")) - 1, F.count("*").over(series)
    block = F.floor(n / (k + 1))
    fold = F.when((block > 0) & (place >= n - k * block), F.floor((place - (n - k * block)) / block)).otherwise(-1)
    return rows.withColumn("fold", fold.cast("int"))


def search(
    rows: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    label: str,
    weight: str | None,
    candidates: Mapping[int, Mapping[str, float]],
    k: int,
    seed: int,
    name: str,
    out_dir: str | None = None,
    resume: bool = False,
) -> tuple[dict[tuple, tuple[int, float | None]], dict[tuple, np.ndarray]]:
    """For each set of training rows, score every candidate on ``k`` folds and
    refit the one with the best mean AUC on all rows: its id and AUC, and its
    trees, by set.

    Fold scores go to the tables ``<name>_scores_<batch>`` and the refitted
    models to ``<name>_models``. With ``resume``, batches that an earlier
    search with the same arguments finished are taken from there."""
    spark = rows.sparkSession
    ready = cut_lineage(boosting.training_rows(with_folds(rows, keys, k), keys, inputs, label, weight))
    numbers, scores = sorted(candidates), []
    for i in range(0, len(numbers), BATCH):
        table = f"{name}_scores_{i // BATCH}"
        path = newest_run(spark, table, out_dir) if resume else None
        if path is None:
            path = run_path(spark, table, out_dir)
            boosting.fold_scores(ready, keys, {n: candidates[n] for n in numbers[i : i + BATCH]}, seed).write.parquet(path)
        scores.append(path)
    means = spark.read.parquet(*scores).groupBy(*keys, "trial_id").agg(F.avg("auc").alias("auc"))
    best = {tuple(r[c] for c in keys): (r.trial_id, r.auc) for r in metrics.best_candidate(means, keys).collect()}
    # a set too short for folds takes the first candidate
    best |= {s: (numbers[0], None) for s in map(tuple, ready.select(*keys).distinct().collect()) if s not in best}
    path = run_path(spark, f"{name}_models", out_dir)
    boosting.fitted(ready, keys, {s: candidates[trial] for s, (trial, _) in best.items()}, seed).write.parquet(path)
    return best, boosting.loaded(spark.read.parquet(path), keys)

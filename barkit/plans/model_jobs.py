"""Model jobs: the feature table, the per-scenario modelling set, the
classifiers and regressor fitted per training period, and time-ordered
cross-validation.

The per-bar base (features plus forward price paths, one row per bar) is
computed once per job and stored in the checkpoint folder; the scenario
expansion (a broadcast join with the scenario grid) is recomputed from it
for each period, so the wide (scenario x bar) rows are never materialised.
"""

from __future__ import annotations

import math
import time
import uuid
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkit.ml import attribution, boosting, ica, models, naive_bayes, search, shared_boosting
from barkit.ml.features import FEATURE_COLUMNS, bar_base, feature_table, scenario_frame, spreads_by_horizon
from barkit.operators import datasets, metrics, outcomes
from barkit.operators.labels import label_table, two_bar_labels
from barkit.plans.bar_jobs import session_daily_bars
from barkit.plans.sizing import broadcast_if_small
from barkit.plans.inputs import daily_bars, daily_series, scenarios
from barkit.sources.tables import cut_lineage, output_path, read_table, run_path, write_table

SEED = 42
# drawn from the grid by a search over all scenarios
CANDIDATES = 5
# what the scenario models know of a bar
BAR_INPUTS = FEATURE_COLUMNS + ["open", "prev_open_change_pct"]


def feature_table_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lagged, back-filled technical and candlestick features per contract
    and day, written by year for the model jobs."""
    feats = feature_table(daily_series(spark, tables_dir)).select(
        "symbol", "bar_date", *FEATURE_COLUMNS, "prev_open_change_pct", "prev_1day_ret"
    )
    target = run_path(spark, "feature_table", out_dir)
    write_table(feats.withColumn("year", F.year("bar_date")), target, partition_by=["year"])
    return spark.read.parquet(target).drop("year")


def _frame(spark: SparkSession, tables_dir: str, fill_back: bool = False) -> DataFrame:
    """The scenario frame over a stored per-bar base."""
    base, scen = _base(spark, tables_dir, fill_back)
    return scenario_frame(base, scen)


MODELING_COLUMNS = [
    "scenario_id", "symbol", "bar_date", "split", *FEATURE_COLUMNS, "open", "prev_open_change_pct",
    "prev_1day_ret", "horizon", "profit_thr", "lprofit_ind", "sprofit_ind", "long_short_spread_diff",
]


def modeling_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, open, gap returns and targets per scenario, contract and
    day, tagged 'train' or 'test' by the scenario's date ranges."""
    return _frame(spark, tables_dir, fill_back=True).select(*MODELING_COLUMNS)


def _boosted(
    spark: SparkSession, tables_dir: str, inputs: list[str], targets: list[Column], n_trees: int, max_depth: int, regression: bool = False
) -> DataFrame:
    """(scenario_id, symbol, bar_date, fitted) for the test bars of every
    scenario, with one value for each of ``targets`` (spreads by horizon): boosted
    trees for each training period, with horizon and threshold as inputs."""
    base, scen = _base(spark, tables_dir)
    scen, terms = shared_boosting.numbered(scen, models.PERIOD)
    first, last = F.least("train_start", "test_start"), F.greatest("train_end", "test_end")
    years = scen.select("period", *models.PERIOD).distinct().withColumn("_year", F.explode(F.sequence(F.year(first), F.year(last))))
    bars = base.select("symbol", "bar_date", F.year("bar_date").alias("_year"), F.concat(*targets).alias("spreads"), shared_boosting.inputs(inputs))
    rows = bars.join(broadcast_if_small(years), "_year")
    in_training = F.col("bar_date").between(F.col("train_start"), F.col("train_end"))
    in_test = F.col("bar_date").between(F.col("test_start"), F.col("test_end"))
    train = rows.where(in_training).select("period", "symbol", "bar_date", "spreads", "x")
    cuts = shared_boosting.period_cuts(train)
    trees = shared_boosting.fit(train, cuts, terms, len(targets), n_trees, max_depth, regression)
    tests = rows.where(in_test & ~in_training).select("period", "symbol", "bar_date", "x")
    margins = shared_boosting.fitted(tests, cuts, terms, trees, len(targets))
    each = margins.join(broadcast_if_small(scen.select("period", "scenario_id", "cell")), "period")
    return each.select("scenario_id", "symbol", "bar_date", F.get("margins", F.col("cell")).alias("fitted"))


def boosted_classifier(spark: SparkSession, tables_dir: str, max_iter: int = 10, max_depth: int = 3) -> DataFrame:
    """Gradient-boosted trees per side and training period; test bars of
    every scenario scored with probability and class."""
    max_h = _longest_horizon(scenarios(spark, tables_dir))
    targets = [spreads_by_horizon(label, max_h) for label in models.SIDES.values()]
    found = _boosted(spark, tables_dir, BAR_INPUTS, targets, max_iter, max_depth)
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.coalesce(F.get("fitted", F.lit(i)), F.lit(0.0)).alias("margin")) for i, s in enumerate(models.SIDES)))
    prob = 1 / (1 + F.exp(-2 * F.col("margin")))
    return found.select("scenario_id", "symbol", "bar_date", F.inline(sides)).select(
        "scenario_id", "symbol", "bar_date", "side", prob.alias("prob"), F.when(prob > 0.5, 1).otherwise(0).alias("cls")
    )


def forest_params(spark: SparkSession, tables_dir: str, trial_id: int = 0) -> dict[str, float]:
    """One point of the 'forest' grid of the search space (a small map)."""
    trials = datasets.param_candidates(read_table(spark, tables_dir, "search_space"))
    row = trials.filter((F.col("model") == "forest") & (F.col("trial_id") == trial_id)).first()
    return dict(row["params"]) if row else {}


def _forest(params: dict, weight: str | None = None) -> RandomForestClassifier:
    """A random forest for one point of the 'forest' grid. Node ids are
    cached between levels and up to 1 GB of split statistics is gathered
    per pass, so deep trees take fewer, cheaper passes over the rows; the
    fitted trees are the same."""
    kw = dict(
        numTrees=int(params.get("n_trees", 50)),
        maxDepth=int(params.get("max_depth", 5)),
        minInstancesPerNode=int(params.get("min_leaf", 1)),
        bootstrap=bool(params.get("bootstrap", 1.0)),
        impurity="entropy" if params.get("impurity", 0.0) else "gini",
        cacheNodeIds=True,
        maxMemoryInMB=1024,
        seed=SEED,
    )
    if weight:
        kw["weightCol"] = weight
    return RandomForestClassifier(**kw)


def forest_classifier(spark: SparkSession, tables_dir: str, trial_id: int = 0) -> DataFrame:
    """Random forests per side and training period with the parameters of
    one point of the search space's 'forest' grid."""
    p = forest_params(spark, tables_dir, trial_id)
    frame = _frame(spark, tables_dir)
    return models.classify_sides(frame, lambda: _forest(p)).drop("label")


def spread_regressor(spark: SparkSession, tables_dir: str, max_iter: int = 10, max_depth: int = 3) -> DataFrame:
    """Boosted regression of long minus short spread on the lagged features
    and the previous day's return, per training period."""
    max_h = _longest_horizon(scenarios(spark, tables_dir))
    long, short = (spreads_by_horizon(label, max_h) for label in models.SIDES.values())
    target = F.zip_with(long, short, lambda up, down: up - down)
    found = _boosted(spark, tables_dir, BAR_INPUTS + ["prev_1day_ret"], [target], max_iter, max_depth, regression=True)
    return found.select("scenario_id", "symbol", "bar_date", F.get("fitted", F.lit(0)).alias("prediction")).where("prediction IS NOT NULL")


# known at a day's open
SEARCH_INPUTS = FEATURE_COLUMNS + ["open", "prev_open_change_pct", "prev_1day_ret"]
NB_INPUTS = FEATURE_COLUMNS + ["open", "prev_open_change_pct"]


def fold_aucs(base: DataFrame, scen: DataFrame, label: str, k: int = 5) -> DataFrame:
    """AUC per (scenario, fold) of a classifier fitted per (period, fold)
    on expanding folds of each contract's training bars.

    The scenarios of a period share their training bars and differ only in
    horizon and threshold, which are constant within a scenario and so do
    not change its AUC. The model is therefore fitted on bar-level rows,
    each standing for as many class-1 and class-0 observations as the
    period's scenarios give it (Gaussian naive Bayes from weighted sums).
    A fold's training bars are those of all earlier folds, so bars are summed
    once, by the fold that tests them, and the sums are added up. A bar
    carries its spreads to the end, where each scenario's label is read from
    them: rows per scenario are only ever counted, never shuffled."""
    keys = [*models.PERIOD, "fold"]
    max_h = int(scen.agg(F.max("horizon")).first()[0] or 1)
    # as in scenario_frame, a scenario listed twice counts four times
    terms = scen.select("scenario_id").join(
        scen.select("scenario_id", *models.PERIOD, F.col("horizon").cast("int"), "profit_thr"), "scenario_id"
    ).dropna(subset=models.PERIOD)

    def above(horizon: Column, threshold: Column) -> Column:
        return F.get("_spreads", horizon - 1) > threshold

    periods = terms.groupBy(*models.PERIOD).agg(F.collect_list(F.struct("horizon", "profit_thr")).alias("_terms"))
    years = periods.withColumn("_year", F.explode(F.sequence(F.year("train_start"), F.year("train_end"))))
    bars = base.select("symbol", "bar_date", *NB_INPUTS, spreads_by_horizon(label, max_h).alias("_spreads")).na.fill(0.0, NB_INPUTS)
    train = bars.withColumn("_year", F.year("bar_date")).join(broadcast_if_small(years), "_year").filter(
        F.col("bar_date").between(F.col("train_start"), F.col("train_end"))
    )
    ones = F.size(F.filter("_terms", lambda t: above(t["horizon"], t["profit_thr"]))).cast("double")
    train = train.withColumn("_w1", ones).withColumn("_w0", F.size("_terms") - F.col("_w1")).drop("_year", "_terms")
    series = Window.partitionBy(*models.PERIOD, "symbol")
    train = train.withColumns({"_t": F.row_number().over(series.orderBy("bar_date")) - 1, "_n": F.count(F.lit(1)).over(series)})
    train = train.withColumn("_m", (F.col("_n") / (k + 1)).cast("int")).filter(F.col("_m") > 0)
    # the fold that tests the bar, -1 for the bars before the first
    fold = F.floor((F.col("_t") - F.col("_n") + k * F.col("_m")) / F.col("_m"))
    rows = cut_lineage(train.withColumn("fold", F.greatest(fold, F.lit(-1)).cast("int")).drop("_t", "_n", "_m"))
    sums = naive_bayes.weighted_sums(rows.filter(F.col("fold") < k - 1), keys, NB_INPUTS, "_w1", "_w0")
    later = sums.withColumn("fold", F.explode(F.sequence(F.col("fold") + 1, F.lit(k - 1))))
    seen = later.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums.columns if c not in keys))
    tests = rows.filter(F.col("fold") >= 0)
    scored = naive_bayes.score(tests, naive_bayes.from_sums(seen, keys, NB_INPUTS), keys, NB_INPUTS)
    # every scenario of a period is scored on the same test bars of a fold,
    # so the scores are ranked once per (period, fold), not per scenario
    ranked = metrics.mid_ranks(scored.select(*keys, "score", "_spreads"), keys)
    per_row = ranked.join(broadcast_if_small(terms), models.PERIOD).select(
        "scenario_id", "fold", "rank", F.when(above(F.col("horizon"), F.col("profit_thr")), 1).otherwise(0).alias("label")
    )
    aucs = metrics.rank_sum_auc(per_row, ["scenario_id", "fold"])
    # a fold whose training or test rows have one class only has a null AUC
    folds = tests.select(*keys).distinct().join(scen.select("scenario_id", *models.PERIOD), models.PERIOD)
    return folds.join(aucs, ["scenario_id", "fold"], "left").select("scenario_id", "fold", "auc")


def _longest_horizon(scen: DataFrame) -> int:
    return int(scen.agg(F.max("horizon")).first()[0] or 1)


def _base(spark: SparkSession, tables_dir: str, fill_back: bool = False) -> tuple[DataFrame, DataFrame]:
    """Features and forward paths per bar, and the scenarios. What models
    learn from is not back-filled: no feature holds a later bar."""
    scen = scenarios(spark, tables_dir)
    return cut_lineage(bar_base(daily_series(spark, tables_dir), _longest_horizon(scen), fill_back)), scen


def time_series_cv(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds within each scenario's training bars (per
    contract, as time_series_folds cuts them), a classifier per (period,
    fold) on the long target: one row per (scenario, fold) with the AUC of
    the fold's test rows, and fold -1 with the mean of the non-null fold
    AUCs."""
    base, scen = _base(spark, tables_dir)
    per_fold = cut_lineage(fold_aucs(base, scen, "lprofit_ind", k))
    mean = per_fold.groupBy("scenario_id").agg(F.avg("auc").alias("auc")).select(
        "scenario_id", F.lit(-1).cast("int").alias("fold"), "auc"
    )
    return per_fold.unionByName(mean)


def _period_rows(frame: DataFrame, base: DataFrame) -> DataFrame:
    """One row per (period, split, bar, side): how many of the period's
    scenarios it stands for (``n``), the share of them labelled 1, and the
    inputs."""
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.avg(c).alias("label")) for s, c in models.SIDES.items()))
    counts = frame.groupBy(*models.PERIOD, "split", "symbol", "bar_date").agg(F.count("*").alias("n"), sides.alias("sides"))
    stacked = counts.select(*models.PERIOD, "split", "symbol", "bar_date", "n", F.inline("sides"))
    return stacked.join(base.select("symbol", "bar_date", *SEARCH_INPUTS), ["symbol", "bar_date"])


def searched_calls(
    spark: SparkSession, tables_dir: str, base: DataFrame, scen: DataFrame, n_iter: int, k: int, seed: int,
    out_dir: str | None = None, resume: bool = False,
) -> DataFrame:
    """Every scenario's test bars scored by the best boosted model of its
    training period and side: (scenario_id, symbol, bar_date, side, label,
    trial_id, cv_auc, prob, cls).

    ``n_iter`` points of the 'boosted' grid are compared by their mean AUC over
    ``k`` expanding folds of the period's training bars. A bar stands for all
    scenarios of the period, so they share a model."""
    frame = scenario_frame(base, scen)
    rows = cut_lineage(_period_rows(frame, base))
    keys = [*models.PERIOD, "side"]
    candidates = search.drawn_candidates(read_table(spark, tables_dir, "search_space"), "boosted", n_iter, seed)
    train = rows.where("split = 'train'")
    best, fitted = search.search(train, keys, SEARCH_INPUTS, "label", "n", candidates, k, seed, "search", out_dir, resume)
    test = rows.where("split = 'test'").select(*keys, "symbol", "bar_date", *SEARCH_INPUTS)
    probs = boosting.scored(test, keys, SEARCH_INPUTS, fitted)
    schema = ", ".join([f"{c} date" for c in models.PERIOD] + ["side string", "trial_id int", "cv_auc double"])
    chosen = spark.createDataFrame([(*s, *b) for s, b in best.items()], schema)
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(c).alias("label")) for s, c in models.SIDES.items()))
    tests = frame.where("split = 'test'").select("scenario_id", *models.PERIOD, "symbol", "bar_date", F.inline(sides))
    return tests.join(probs, [*keys, "symbol", "bar_date"]).join(chosen, keys, "left").select(
        "scenario_id", "symbol", "bar_date", "side", "label", "trial_id", "cv_auc", "prob",
        F.when(F.col("prob") > 0.5, 1).otherwise(0).alias("cls"),
    )


def random_search(
    spark: SparkSession, tables_dir: str, n_iter: int = CANDIDATES, k: int = 5, seed: int = SEED,
    out_dir: str | None = None, resume: bool = False,
) -> DataFrame:
    """Seeded random search over the 'boosted' grid, per training period and
    side: ``n_iter`` candidates, each scored on all ``k`` expanding folds; the
    best is refitted on all training bars and predicts the test period. Fold
    scores and models are stored; ``resume`` goes on with a stopped search."""
    base, scen = _base(spark, tables_dir)
    return searched_calls(spark, tables_dir, base, scen, n_iter, k, seed, out_dir, resume).drop("label")


RESULT_COLUMNS = [
    "symbol", "scenario_id", "side", "horizon", "profit_thr", "train_start", "train_end", "test_start", "test_end",
    "duration_s", "cv_auc", "precision", "recall", "auc", "final_equity", "dd_peak", "dd_trough", "dd_fraction",
]


def scenario_results(
    spark: SparkSession, tables_dir: str, n_iter: int = CANDIDATES, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Per contract, scenario and side: the chosen model's validation AUC, the
    precision, recall and AUC of its test-period calls, and the final equity and
    largest drawdown of the calls' P&L (the scorecard's input)."""
    started = time.time()
    base, scen = _base(spark, tables_dir)
    preds = cut_lineage(searched_calls(spark, tables_dir, base, scen, n_iter, k, SEED, out_dir))
    cv = preds.groupBy("scenario_id", "side").agg(F.max("cv_auc").alias("cv_auc"))
    quality = metrics.confusion(preds.withColumnRenamed("cls", "pred"), ["symbol", "scenario_id", "side"]).join(
        metrics.roc_auc(preds.withColumnRenamed("prob", "score"), ["symbol", "scenario_id", "side"]),
        ["symbol", "scenario_id", "side"],
    )
    calls = preds.groupBy("scenario_id", "symbol", "bar_date").agg(
        F.max(F.when(F.col("side") == "long", F.col("cls"))).alias("lprofit_prediction"),
        F.max(F.when(F.col("side") == "short", F.col("cls"))).alias("sprofit_prediction"),
    )
    max_h = int(scen.agg(F.max("horizon")).first()[0] or 1)
    paths = daily_bars(spark, tables_dir).transform(outcomes.with_forward_paths, max_h)
    joined = calls.join(paths, ["symbol", "bar_date"]).join(broadcast_if_small(scen), "scenario_id")
    pnl = outcomes.horizon_pnl(joined.withColumns(outcomes.horizon_extremes(F.col("horizon"))))
    eq = outcomes.equity_curves(pnl, ["symbol", "scenario_id"], "bar_date")
    stacked = eq.select(
        "symbol", "scenario_id", "bar_date",
        F.explode(F.array(
            F.struct(F.lit("long").alias("side"), F.col("long_equity").alias("equity")),
            F.struct(F.lit("short").alias("side"), F.col("short_equity").alias("equity")),
        )).alias("e"),
    ).select("symbol", "scenario_id", "bar_date", "e.side", "e.equity")
    final = stacked.filter(F.col("equity").isNotNull()).groupBy("symbol", "scenario_id", "side").agg(
        F.max_by("equity", "bar_date").alias("final_equity")
    )
    dd = outcomes.max_drawdown(stacked, ["symbol", "scenario_id", "side"], "bar_date").withColumnsRenamed(
        {"peak": "dd_peak", "trough": "dd_trough", "fraction": "dd_fraction"}
    )
    out = (
        quality.join(cv, ["scenario_id", "side"], "left")
        .join(final, ["symbol", "scenario_id", "side"], "left")
        .join(dd, ["symbol", "scenario_id", "side"], "left")
        .join(broadcast_if_small(scen.select("scenario_id", "horizon", "profit_thr", *models.PERIOD)), "scenario_id")
    )
    out = cut_lineage(out)
    return out.withColumn("duration_s", F.lit(round(time.time() - started, 3))).select(*RESULT_COLUMNS)


def scenario_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_iter: int = CANDIDATES) -> DataFrame:
    """For every scenario and side: label, search parameters by time-ordered
    validation, refit, predict the test period, evaluate, and append one result
    record per contract to the results table (tagged with a run id). Returns
    this run's records."""
    run = uuid.uuid4().hex
    results = scenario_results(spark, tables_dir, n_iter, out_dir=out_dir).withColumn("run_id", F.lit(run))
    target = output_path(spark, "scenario_results", out_dir)
    results.write.mode("append").partitionBy("run_id").parquet(target)
    return spark.read.parquet(target).filter(F.col("run_id") == run).select(*RESULT_COLUMNS)


def scenario_scorecard(spark: SparkSession, tables_dir: str, n_iter: int = CANDIDATES) -> DataFrame:
    """Scenario results ranked per contract by final equity (highest
    first), then drawdown fraction (smallest first)."""
    results = scenario_results(spark, tables_dir, n_iter)
    w = Window.partitionBy("symbol").orderBy(F.col("final_equity").desc_nulls_last(), F.col("dd_fraction").asc_nulls_last())
    return results.withColumn("rank", F.rank().over(w).cast("int")).select(
        "symbol", "scenario_id", "side", "rank", "final_equity", "dd_fraction", "cv_auc", "precision", "recall", "auc"
    )


ICA_INPUTS = FEATURE_COLUMNS + ["prev_open_change_pct", "prev_1day_ret"]


def _ica_model(feats: DataFrame, fit_before: str, seed: int = SEED) -> dict:
    """FastICA fitted on the feature rows dated before ``fit_before`` (so no
    test period of the grid contributes to the rotation)."""
    train = feats.filter(F.col("bar_date") < F.lit(fit_before).cast("date"))
    return ica.fit(train, ICA_INPUTS, seed=seed)


def ica_features(spark: SparkSession, tables_dir: str, fit_before: str = "2017-01-01") -> DataFrame:
    """The lagged feature table whitened and rotated to independent
    components (``ic_1`` ...), fitted on bars before ``fit_before``."""
    feats = cut_lineage(feature_table(daily_series(spark, tables_dir)).select("symbol", "bar_date", *ICA_INPUTS))
    model = _ica_model(feats, fit_before)
    comps = [f"ic_{i + 1}" for i in range(len(model["unmixing"]))]
    return ica.transform(feats, model).select("symbol", "bar_date", *comps)


def weighted_anova(rows: DataFrame, keys: list[str], features: list[str], w1: str, w0: str) -> DataFrame:
    """One-way ANOVA F of each feature between two classes given as row
    weights: per (keys, feature), between- over within-class mean square."""
    long = rows.select(
        *keys, w1, w0,
        F.explode(F.array(*[F.struct(F.lit(x).alias("feature"), F.col(x).alias("v")) for x in features])).alias("_f"),
    ).select(*keys, w1, w0, "_f.feature", "_f.v")
    w_1, w_0, v = F.col(w1), F.col(w0), F.col("v")
    s = long.groupBy(*keys, "feature").agg(
        F.sum(w_1).alias("n1"), F.sum(w_0).alias("n0"),
        F.sum(w_1 * v).alias("s1"), F.sum(w_0 * v).alias("s0"),
        F.sum(w_1 * v * v).alias("q1"), F.sum(w_0 * v * v).alias("q0"),
    )
    m1, m0 = F.try_divide(F.col("s1"), F.col("n1")), F.try_divide(F.col("s0"), F.col("n0"))
    n = F.col("n1") + F.col("n0")
    grand = F.try_divide(F.col("s1") + F.col("s0"), n)
    ssb = F.col("n1") * F.pow(m1 - grand, 2) + F.col("n0") * F.pow(m0 - grand, 2)
    ssw = F.col("q1") - F.col("n1") * m1 * m1 + F.col("q0") - F.col("n0") * m0 * m0
    return s.select(*keys, "feature", F.try_divide(ssb, F.try_divide(ssw, n - 2)).alias("f"))


def ica_forest_model(spark: SparkSession, tables_dir: str, keep_pct: float = 37.0, fit_before: str = "2017-01-01") -> DataFrame:
    """Independent components, ANOVA selection of the top ``keep_pct``
    percent of them per (training period, side), then 100 entropy trees on
    10 percent of the selected inputs with leaf size 9. Each bar of a
    period is one row standing for its scenarios' class-1 and class-0
    labels (instance weights), so a period's fit sees every scenario without
    replicating bars. One row per (scenario, contract, test bar, side)."""
    base, scen = _base(spark, tables_dir)
    model = _ica_model(base, fit_before)
    comps = [f"ic_{i + 1}" for i in range(len(model["unmixing"]))]
    scored_base = ica.transform(base.na.fill(0.0, ICA_INPUTS), model).select("symbol", "bar_date", *comps)
    frame = scenario_frame(base, scen)
    outs = []
    for side, label in models.SIDES.items():
        counts = frame.groupBy(*models.PERIOD, "split", "symbol", "bar_date").agg(
            F.sum(label).cast("double").alias("_w1"), F.count(F.lit(1)).cast("double").alias("_all")
        ).withColumn("_w0", F.col("_all") - F.col("_w1"))
        rows = cut_lineage(counts.join(scored_base, ["symbol", "bar_date"]))
        train = rows.filter(F.col("split") == "train")
        scores = weighted_anova(train, models.PERIOD, comps, "_w1", "_w0").collect()
        chosen: dict[tuple, list[str]] = {}
        for r in sorted(scores, key=lambda r: (-(r["f"] if r["f"] is not None else -1.0), r["feature"])):
            chosen.setdefault(tuple(r[c] for c in models.PERIOD), []).append(r["feature"])

        def task_for(period: tuple, side=side):
            def task() -> DataFrame:
                ranked = chosen.get(period, comps)
                inputs = ranked[: max(1, math.ceil(keep_pct / 100 * len(ranked)))]
                part = models._in_period(rows, period)
                fit_rows = part.filter(F.col("split") == "train")
                stacked = fit_rows.select(*inputs, F.lit(1.0).alias("label"), F.col("_w1").alias("weight")).unionByName(
                    fit_rows.select(*inputs, F.lit(0.0).alias("label"), F.col("_w0").alias("weight"))
                ).filter(F.col("weight") > 0)
                vec = VectorAssembler(inputCols=inputs, outputCol="features")
                forest = RandomForestClassifier(
                    numTrees=100, impurity="entropy", featureSubsetStrategy="0.1", minInstancesPerNode=9,
                    weightCol="weight", seed=SEED,
                )
                fitted = forest.fit(vec.transform(stacked))
                test = vec.transform(part.filter(F.col("split") == "test"))
                out = fitted.transform(test).withColumn("prob", models.vector_to_array("probability")[1])
                return out.select(*models.PERIOD, "symbol", "bar_date", F.lit(side).alias("side"), "prob")

            return task

        parts = models.run_parallel([task_for(p) for p in models.periods(frame)])
        for p in parts:
            outs.append(p)
    probs = outs[0]
    for p in outs[1:]:
        probs = probs.unionByName(p)
    tests = frame.filter(F.col("split") == "test").select("scenario_id", *models.PERIOD, "symbol", "bar_date")
    return tests.join(probs, [*models.PERIOD, "symbol", "bar_date"]).select(
        "scenario_id", "symbol", "bar_date", "side", "prob", F.when(F.col("prob") > 0.5, 1).otherwise(0).alias("cls")
    )


EXPLAINED = {"n_trees": 100, "max_depth": 4, "learning_rate": 0.06, "min_gain": 0.02, "row_fraction": 1.0, "column_fraction": 1.0}


def row_attributions(
    spark: SparkSession, tables_dir: str, first: str = "2015-01-01", last: str = "2017-12-31", rate: float = 1.25
) -> DataFrame:
    """What each input adds to the score of every training bar, per side: a
    boosted model of whether this or the next bar moves by ``rate`` percent,
    fitted on the bars from ``first`` to ``last`` and explained by exact Shapley
    values. The bias is the mean margin along the trees' paths."""
    tag = f"{rate:g}".replace(".", "_")
    bars = daily_series(spark, tables_dir)
    labels = two_bar_labels(bars, (rate,)).select("symbol", "bar_date", F.inline(F.array(
        *(F.struct(F.lit(s).alias("side"), F.col(f"{s}_{tag}").alias("label")) for s in models.SIDES)
    )))
    feats = feature_table(bars, fill_back=False).select("symbol", "bar_date", *SEARCH_INPUTS)
    training = F.col("bar_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    rows = cut_lineage(labels.join(feats, ["symbol", "bar_date"]).where(training))
    ready = boosting.training_rows(rows, ["side"], SEARCH_INPUTS, "label")
    fitted = boosting.loaded(boosting.fitted(ready, ["side"], {(s,): EXPLAINED for s in models.SIDES}, SEED), ["side"])
    parts = [attribution.contributions(rows.where(F.col("side") == s), SEARCH_INPUTS, model) for (s,), model in sorted(fitted.items())]
    if not parts:
        return attribution.contributions(rows, SEARCH_INPUTS, boosting.NO_TREES)
    return reduce(DataFrame.unionByName, parts).select("side", "symbol", "bar_date", "label", "margin", "bias", "contributions")


def feature_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contributions of :func:`row_attributions`, one row per side, bar and
    input, with the input's mean magnitude over all bars and its rank by it."""
    rows = cut_lineage(row_attributions(spark, tables_dir))
    each = rows.select("side", "symbol", "bar_date", F.explode("contributions").alias("feature", "contribution"))
    size = each.groupBy("side", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    order = Window.partitionBy("side").orderBy(F.desc("mean_abs_contribution"), "feature")
    return each.join(size.withColumn("rank", F.row_number().over(order)), ["side", "feature"])


INTRADAY_COLUMNS = [
    "symbol", "bar_date", "open", "lprofit_ind", "sprofit_ind", "lprofit_prob", "sprofit_prob", "lprofit_prediction",
    "sprofit_prediction", "lprofit_returns", "sprofit_returns", "lprofit_equity", "sprofit_equity",
]


def intraday_model_backtest(
    spark: SparkSession, tables_dir: str, test_from: str = "2020-10-01", n_iter: int = 100, k: int = 3,
    profit_thr: float = 0.5, loss_thr: float = 1.0, capital: float = 30000.0, seed: int = SEED,
    out_dir: str | None = None, resume: bool = False,
) -> DataFrame:
    """From session minutes to equity: daily bars of the active session, labels
    for moves of ``profit_thr`` percent within the day, a search over ``n_iter``
    boosted candidates per side on the bars before ``test_from``, and the calls,
    returns and equity of the best refitted models on the bars from then on.
    Inputs are known at the day's open. Fold scores and models are stored;
    ``resume`` goes on with a stopped search."""
    bars = cut_lineage(session_daily_bars(spark, tables_dir))
    labels = label_table(bars, 1, profit_thr, profit_thr).select("symbol", "bar_date", *models.SIDES.values())
    feats = feature_table(bars, fill_back=False).select("symbol", "bar_date", *SEARCH_INPUTS)
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(c).alias("label")) for s, c in models.SIDES.items()))
    rows = cut_lineage(feats.join(labels, ["symbol", "bar_date"]).select("*", F.inline(sides)))
    is_test = F.col("bar_date") >= F.lit(test_from).cast("date")
    candidates = search.drawn_candidates(read_table(spark, tables_dir, "search_space"), "boosted", n_iter, seed)
    _, fitted = search.search(rows.where(~is_test), ["side"], SEARCH_INPUTS, "label", None, candidates, k, seed, "intraday", out_dir, resume)
    test = rows.where(is_test).select("side", "symbol", "bar_date", *models.SIDES.values(), *SEARCH_INPUTS)
    probs = boosting.scored(test, ["side"], SEARCH_INPUTS, fitted).groupBy("symbol", "bar_date", *models.SIDES.values()).agg(
        *(F.max(F.when(F.col("side") == s, F.col("prob"))).alias(c.replace("ind", "prob")) for s, c in models.SIDES.items())
    )
    called = {c.replace("ind", "prediction"): F.when(F.col(c.replace("ind", "prob")) > 0.5, 1).otherwise(0) for c in models.SIDES.values()}
    terms = {"profit_thr": profit_thr, "loss_thr": loss_thr, "units": 1, "commission": 0.0, "capital": capital}
    calls = probs.withColumns(called).join(outcomes.with_forward_paths(bars, 1), ["symbol", "bar_date"])
    calls = calls.withColumns({c: F.lit(v) for c, v in terms.items()} | outcomes.horizon_extremes(F.lit(1)))
    curves = outcomes.equity_curves(outcomes.horizon_pnl(calls), ["symbol"], "bar_date")
    names = {"long_pnl": "lprofit_returns", "short_pnl": "sprofit_returns", "long_equity": "lprofit_equity", "short_equity": "sprofit_equity"}
    return curves.withColumnsRenamed(names).select(*INTRADAY_COLUMNS)

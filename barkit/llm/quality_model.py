"""A quality classifier by co-training on two views of a document.

One view sees only the text (how varied, loud or cluttered it is), the other
only the page metadata (source, language, stated length). Both start from the
labelled rows. In every round each classifier labels the unlabelled documents
it is sure about, and these go to the other one as further training rows. At
the end each view is calibrated on labelled rows that training left out, and
the calibrated views are combined into one score for every document.

All unlabelled documents take part in every round: their measures are stored
once, and each step of a fit adds them up in Spark. Together they weigh at most
as much as the labelled rows, however many they are. Of the labelled documents
about ``MOST_LABELLED`` are used, drawn by a hash of their id, or all if fewer.

A document labelled more than once counts with its lowest label, an id with
several texts with one of them; NULL labels are ignored. Without labels of both
classes there is nothing to learn: every score is 1 and every document is kept.
NULL texts count as empty, NULL metadata as a value of its own.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage, words
from barkit.llm.characters import LETTER, NUMBER, SIGN, byte_kinds

MOST_LABELLED = 20_000
ROUNDS = 4
STEPS = 2
SURE = 0.98
KEEP = 0.5
CATEGORIES = 32
METADATA = ("source", "lang", "n_chars")
VIEWS = ("content", "metadata")


def content_view(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Measures of each text; none depends on its length alone."""
    n = len(offsets) - 1
    kind, blank = byte_kinds(raw), words.BLANK[raw]
    starts, ends = words.runs(~blank, offsets)
    n_words = words.counts_per_text(starts, offsets)
    owner = np.repeat(np.arange(n), n_words)
    hashes = words.span_hashes(words.LOWER[raw], starts, ends)
    distinct = np.unique(hashes ^ words.mixed(np.arange(1, n + 1, dtype=np.uint64))[owner], return_index=True)[1]
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    letters = words.marked_per_text(kind == LETTER, offsets)
    signs = words.marked_per_text(kind == SIGN, offsets)
    plain = words.marked_per_text(np.isin(raw, list(b".,;:'\"()-?")), offsets)
    upper = words.marked_per_text((raw >= 65) & (raw <= 90), offsets)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(n_words, 1)
    return np.column_stack(
        [
            upper / np.maximum(letters, 1),
            np.minimum((signs - plain) / count, 2),
            plain / size,
            words.marked_per_text(kind == NUMBER, offsets) / size,
            # long texts repeat words anyway: distinct words against the root of the count
            np.minimum(np.bincount(owner[distinct], minlength=n) / np.sqrt(count), 12),
            np.bincount(owner[distinct], minlength=n) / count,
            np.bincount(owner[again], minlength=n) / count,
            np.minimum(letters / count, 30),
            np.minimum(count, 20) / 20,
        ]
    )


def metadata_view(rows: pa.RecordBatch) -> np.ndarray:
    """One-hot source and language (hashed) and the stated length."""
    columns = []
    for i, name in enumerate(("source", "lang")):
        values = rows.column(name).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        data = values.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        slot = (words.span_hashes(raw, ends[:-1] - ends[0], ends[1:] - ends[0]) % np.uint64(CATEGORIES)).astype(np.int64)
        columns.append(np.eye(CATEGORIES)[slot])
    stated = rows.column("n_chars").cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    columns.append(np.log1p(np.maximum(stated, 0))[:, None])
    return np.hstack(columns)


class Logistic:
    """Ridge logistic regression on standardised columns.

    A step solves for the weights with the curvature of a quadratic bound on the
    loss, so that no step makes the fit worse. Slopes and curvatures of separate
    rows add up."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale + 1e-9
        self.weights = np.zeros(len(mean) + 1)

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)])

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The rows' curvature and, as its last column, their slope."""
        z = self._columns(x)
        odds = np.abs(z @ self.weights) + 1e-9
        bend = np.tanh(odds / 2) / (2 * odds)
        return np.column_stack([(z * bend[:, None]).T @ z, z.T @ (self.chance(x) - y)])

    def step(self, sums: np.ndarray, ridge: float = 1.0) -> float:
        """Move the weights; the largest change."""
        penalty = np.full(len(self.weights), ridge)
        penalty[0] = 1e-6
        change = np.linalg.solve(sums[:, :-1] + np.diag(penalty), sums[:, -1] + penalty * self.weights)
        self.weights = self.weights - change
        return np.abs(change).max()

    def fit(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        for _ in range(200):
            if self.step(self.sums(x, y)) < 1e-4:
                break
        return self

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        return self._columns(x) @ self.weights

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x), -30, 30)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(measures: DataFrame, measure: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of ``measure``, an array of fixed size, over all rows; empty
    without rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            if len(batch):
                found = measure([matrix(batch.column(v)) for v in VIEWS])
                total = total + found if len(total) else found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = measures.select(*VIEWS).mapInArrow(parts, "place long, value double")
    return np.array([r.value for r in rows.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])


class CoTrained:
    """The two views' classifiers and their calibrated combination."""

    def __init__(self, views: list[np.ndarray], label: np.ndarray, measures: DataFrame, unlabelled: DataFrame):
        """Train on labelled rows, then on those of ``unlabelled`` that the
        other view is sure about. ``measures`` holds all rows, for the scales."""
        kept_back = np.concatenate([np.flatnonzero(label == c)[::4] for c in (0, 1)])
        train = np.setdiff1d(np.arange(len(label)), kept_back)
        if len(set(label[train])) < 2:  # too few to keep any back
            train = np.arange(len(label))
        widths = [view.shape[1] for view in views]
        moments = summed(measures, lambda both: np.concatenate([[len(both[0])], *(m for v in both for m in (v.sum(axis=0), (v**2).sum(axis=0)))]))
        self.models = []
        for view, sums in zip(views, np.split(moments[1:] / moments[0], [2 * widths[0]])):
            mean, squares = np.split(sums, 2)
            model = Logistic(mean, np.sqrt(np.maximum(squares - mean**2, 0)))
            self.models.append(model.fit(view[train], label[train]))
        for _ in range(ROUNDS):
            givers = copy.deepcopy(self.models)
            for _ in range(STEPS):
                self._learn_from(givers, unlabelled, [v[train] for v in views], label[train])
        odds = [m.odds(v[kept_back])[:, None] for m, v in zip(self.models, views)]
        truth = label[kept_back]
        self.scales = [standardised(o).fit(o, truth) for o in odds]
        calibrated = np.hstack([s.odds(o)[:, None] for s, o in zip(self.scales, odds)])
        self.final = standardised(calibrated).fit(calibrated, truth)

    def _learn_from(self, givers: list[Logistic], unlabelled: DataFrame, views: list[np.ndarray], label: np.ndarray) -> None:
        """One step of both views on the labelled rows and on the unlabelled
        ones that the other view's giver is sure about."""
        takers = self.models

        def exchanged(both: list[np.ndarray]) -> np.ndarray:
            found = []
            for i, taker in enumerate(takers):
                chance = givers[1 - i].chance(both[1 - i])
                sure = (chance >= SURE) | (chance <= 1 - SURE)
                found += [[sure.sum()], taker.sums(both[i][sure], chance[sure] > 0.5).ravel()]
            return np.concatenate(found)

        size = len(takers[0].weights)
        sums = summed(unlabelled, exchanged)
        for taker, view, given in zip(takers, views, np.split(sums, [1 + size * (size + 1)])):
            own = taker.sums(view, label)
            if len(given) and given[0]:
                own += given[1:].reshape(own.shape) * min(1, len(label) / given[0])
            taker.step(own)

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combined, text and metadata chance of good quality."""
        odds = [m.odds(v)[:, None] for m, v in zip(self.models, views)]
        calibrated = np.hstack([s.odds(o)[:, None] for s, o in zip(self.scales, odds)])
        each = [s.chance(o) for s, o in zip(self.scales, odds)]
        return self.final.chance(calibrated), *each


def standardised(x: np.ndarray) -> Logistic:
    return Logistic(x.mean(axis=0), x.std(axis=0))


def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offsets in words.text_slices(batch):
            both = [
                pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * v.shape[1], np.ascontiguousarray(v).ravel())
                for v in (content_view(raw, offsets), metadata_view(rows))
            ]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *both], ["doc_id", *VIEWS])


def fit(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Train on a bounded sample of the labelled and on all other documents."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    measured = docs.select("doc_id", "text", *METADATA).mapInArrow(views, "doc_id long, content array<double>, metadata array<double>")
    measures = storage.stored(measured.join(known, "doc_id", "left"), "quality-measures")
    labelled = measures.where("label IS NOT NULL")
    share = MOST_LABELLED / max(labelled.agg(F.count_distinct("doc_id")).first()[0], 1)
    order = F.xxhash64("doc_id")
    drawn = labelled.where(F.pmod(order, F.lit(1_000_000_007)) < share * 1_000_000_007)
    one_each = drawn.groupBy("doc_id", "label").agg(F.min(F.struct(*VIEWS)).alias("views"))
    sample = one_each.orderBy(order, "doc_id").select("label", "views.*").toPandas()
    label = sample["label"].to_numpy()
    if not {0, 1} <= set(label):
        return None
    return CoTrained([np.stack(sample[v]) for v in VIEWS], label, measures, measures.where("label IS NULL"))


def rated(model: CoTrained | None, rows: pa.RecordBatch, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    if model is None:
        return (np.ones(len(rows)),) * 3
    return model.scores([content_view(raw, offsets), metadata_view(rows)])


def score(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """The combined score of every document and the two views' own."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch):
                scores = map(pa.array, rated(model, rows, raw, offsets))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), *scores], ["doc_id", "quality_score", "text_score", "metadata_score"]
                )

    schema = "doc_id long, quality_score double, text_score double, metadata_score double"
    return docs.select("doc_id", "text", *METADATA).mapInArrow(rate, schema)


def good_documents(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """The documents that the model keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch):
                yield rows.filter(pa.array(rated(model, rows, raw, offsets)[0] >= KEEP))

    return docs.mapInArrow(keep, docs.schema)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    docs = storage.documents(spark, tables_dir)
    model = fit(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return score(docs, model).withColumn("kept", F.col("quality_score") >= KEEP)

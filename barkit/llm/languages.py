"""Languages of documents by mixture inference.

Character trigrams are counted per language over all labelled training
documents. A text is cut into short segments, each segment gets its
likelihood under every language, and expectation-maximisation estimates the
shares of the languages in the document. The document's language set starts
with the strongest language and grows while the likelihood gains more than a
penalty for each further language; the prediction is the largest share.

A NULL text or one without a letter is ``und`` with score 0, as is every text
when no training document has a language. Training skips NULL languages and
texts. Repeated rows get the same answer each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage, words
from barkit.llm.characters import LETTER, byte_kinds

BUCKETS = 1 << 15
SEGMENT_BYTES = 48
PASSES = 12
PENALTY = 3.0  # log-likelihood per further language and logarithm of the segments
SMOOTHING = 0.5
UNKNOWN = "und"
PREDICTION = "doc_id long, lang_pred string, score double, languages array<string>"


def trigrams(raw: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte; upper case counts as lower
    and any white space as a blank."""
    low = np.where(words.BLANK[raw], 32, words.LOWER[raw]).astype(np.uint32)
    padded = np.concatenate([[np.uint32(32)], low, [np.uint32(32)]])
    code = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).astype(np.uint32)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 15)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, raw, offsets in words.text_slices(batch):
            names = rows.column("lang").dictionary_encode()
            size = len(names.dictionary)
            owner = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            grams = trigrams(raw)
            letters = byte_kinds(raw) == LETTER
            counts = np.bincount(owner[letters] * BUCKETS + grams[letters], minlength=size * BUCKETS).reshape(size, BUCKETS)
            for name, row in zip(names.dictionary.to_pylist(), counts):
                totals[name] = totals.get(name, 0) + row
    for name, row in totals.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])], ["lang", "bucket", "n"]
        )


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their log-probabilities of each trigram bucket. The
    counts come from all rows; what reaches the driver is one number per
    language and bucket."""
    training = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = training.mapInArrow(count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    names = sorted(table["lang"].unique())
    totals = np.full((len(names), BUCKETS), SMOOTHING)
    totals[table["lang"].map({name: i for i, name in enumerate(names)}), table["bucket"]] += table["n"]
    return names, np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)


def shares(scores: np.ndarray, owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares of each document's languages and the log-likelihood, by
    expectation-maximisation from ``start``; a share of 0 stays 0. Segments
    (rows of ``scores``) are sorted by ``owner``, and every document has one."""
    firsts = np.searchsorted(owner, np.arange(len(start)))
    sizes = np.diff(np.append(firsts, len(owner)))[:, None]
    top = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - top)
    share = start
    for _ in range(PASSES):
        joint = share[owner] * likely
        total = joint.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(joint / total, firsts, axis=0) / sizes
    total = (share[owner] * likely).sum(axis=1) + 1e-300
    return share, np.add.reduceat(np.log(total) + top[:, 0], firsts)


def mixtures(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Shares of the selected languages of each of ``n`` documents."""
    n_languages = scores.shape[1]
    full, _ = shares(scores, owner, np.full((n, n_languages), 1 / n_languages))
    rank = np.argsort(np.argsort(-full, axis=1), axis=1)
    cost = PENALTY * np.log(np.bincount(owner, minlength=n) + 1)
    best, best_value = None, None
    for size in range(1, n_languages + 1):
        allowed = np.where(rank < size, np.maximum(full, 1e-6), 0)
        share, likelihood = shares(scores, owner, allowed / allowed.sum(axis=1, keepdims=True))
        value = likelihood - size * cost
        if best is None:
            best, best_value = share, value
            continue
        better = value > best_value
        if not better.any():
            break
        best[better], best_value[better] = share[better], value[better]
    return best


def predict(docs: DataFrame, names: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, languages): the main language with its share
    and all languages of the selected set, largest share first."""
    sc = docs.sparkSession.sparkContext
    table = sc.broadcast(log_probabilities)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch):
                n = len(rows)
                letters = byte_kinds(raw) == LETTER
                found = np.flatnonzero((words.marked_per_text(letters, offsets) > 0) & (len(names) > 0))
                label, score, sets = np.full(n, UNKNOWN, object), np.zeros(n), [[] for _ in range(n)]
                if len(found):
                    # segments end with their text; the last one may be short
                    size = np.diff(offsets)[found]
                    many = -(-size // SEGMENT_BYTES)
                    owner = np.repeat(np.arange(len(found)), many)
                    nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
                    starts = offsets[:-1][found][owner] + nth * SEGMENT_BYTES
                    stops = np.minimum(starts + SEGMENT_BYTES, offsets[1:][found][owner])
                    grams = trigrams(raw)
                    scores = np.empty((len(starts), len(names)))
                    for i in range(len(names)):
                        sums = np.concatenate([[0.0], np.cumsum(np.where(letters, table.value[i][grams], 0), dtype=np.float64)])
                        scores[:, i] = sums[stops] - sums[starts]
                    share = mixtures(scores, owner, len(found))
                    label[found] = np.array(names, object)[share.argmax(axis=1)]
                    score[found] = np.clip(share.max(axis=1), 0, 1)
                    for i, row in zip(found, share):
                        sets[i] = [names[j] for j in np.argsort(-row, kind="stable") if row[j] > 1e-3]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(label, pa.string()), pa.array(score), pa.array(sets, pa.list_(pa.string()))],
                    ["doc_id", "lang_pred", "score", "languages"],
                )

    return docs.select("doc_id", "text").mapInArrow(infer, PREDICTION)


def held_out() -> Column:
    """A fixed quarter of the documents, by their id, that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from those not held out."""
    docs = storage.documents(spark, tables_dir)
    names, table = learn(docs.where(~held_out()))
    return predict(docs, names, table).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")

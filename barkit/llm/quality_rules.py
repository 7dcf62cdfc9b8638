"""Quality rules as a ledger of bits.

Every rule is evaluated once per document and leaves its measurement and one
bit of ``failed_rules`` (set: the document fails the rule). A policy is a
named, versioned mask of rules, so applying or changing a policy, and asking
what a rule would keep or cost, is bit arithmetic over the stored ledger and
never reads the texts again.

A NULL or empty text measures 0 everywhere and fails only ``few_words``.
Repeated rows each get their row. Columns besides ``doc_id`` and ``text``
are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 8

# The rules in the order of their bits: when a document fails, given its
# measurements as columns of a table or as arrays.
RULES: dict[str, Callable] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] >= 4) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    "word_length": lambda m: (m["n_words"] >= 20) & ((m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    "shouting": lambda m: (m["n_words"] >= 20) & (2 * m["n_upper"] > m["word_chars"]),
}
BASE_RULES = ("few_words", "repeated_passages")

# Policies by version; a version is never edited, a new one is added.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "symbols", "repeated_lines", "word_length", "shouting"),
}

LEDGER = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_lines long, n_upper long"
)


def mask(policy: str) -> int:
    """The policy's rules as bits."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a value stands more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def later_copies(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per owner, how many of its keys equal an earlier one."""
    unique, first = np.unique(keys, return_index=True)
    return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)


def measured(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    blank = words.BLANK[raw]
    starts, ends = words.runs(~blank, offsets)
    owner = np.repeat(np.arange(n), words.counts_per_text(starts, offsets))
    own_mark = words.mixed(np.arange(1, n + 1, dtype=np.uint64))

    # words inside windows that the same text holds twice or more
    hashes = words.span_hashes(raw, starts, ends)
    width = REPEAT_WINDOW
    covered = np.zeros(len(starts) + 1, np.int64)
    windows = words.window_hashes(hashes, width)
    if len(windows):
        inside = np.flatnonzero(owner[: len(windows)] == owner[width - 1 :])
        twice = inside[repeated(windows[inside] ^ own_mark[owner[inside]])]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + width, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0

    # lines that hold a word
    line_starts, line_ends = words.runs(raw != 10, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    lines = words.span_hashes(raw, line_starts, line_ends) ^ own_mark[line_owner]

    characters = (raw & 0xC0) != 0x80
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": words.marked_per_text(characters & ~blank, offsets),
        "n_symbols": words.marked_per_text(SYMBOLS[raw], offsets),
        "n_dup_lines": later_copies(lines, line_owner, n),
        "n_repeat_words": np.bincount(owner[in_repeat], minlength=n),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_upper": words.marked_per_text((raw >= 65) & (raw <= 90), offsets),
    }


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, raw, offsets in words.text_slices(batch):
            columns = measured(raw, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), *(pa.array(v, pa.int64()) for v in columns.values())],
                ["doc_id", *columns],
            )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: the measurements and ``failed_rules``, the bits
    of the rules that it fails."""
    ledger = docs.select("doc_id", "text").mapInArrow(measure_batches, LEDGER)
    bits = [F.when(fails(ledger), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return ledger.withColumn("failed_rules", total.cast("long"))


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """True for documents that no rule of the policy rejects."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def kept_documents(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that the policy keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch):
                found = measured(raw, offsets)
                failed = sum(fails(found).astype(np.int64) << i for i, fails in enumerate(RULES.values()))
                yield rows.filter(pa.array(failed & mask(policy) == 0))

    return docs.mapInArrow(keep, docs.schema)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and documents
    that only it rejects (dropping the rule would keep them). The ledger is
    first counted by failure pattern, of which there are at most two to the
    power of the number of rules."""
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("pattern")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in POLICIES[policy]))
    each = patterns.select("pattern", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
    )


def rule_report(spark: SparkSession, tables_dir: str, policy: str = "v1") -> DataFrame:
    """The measurements and the policy's verdict for every document."""
    ledger = rule_ledger(storage.documents(spark, tables_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes(policy).alias("kept"), "failed_rules",
    )

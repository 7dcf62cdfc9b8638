"""Packing documents into fixed-length training sequences along a
space-filling curve.

Each document's words are hashed into a vector, the vector is projected to
four dimensions, and the point's place on a Hilbert curve is the document's
key. Documents are laid end to end in key order and the stream is cut every
``length`` tokens, so a sequence holds similar documents and only the very
last sequence is shorter than ``length``.

The order is made total by document id and row number: ties and copies of
one text, however many, are spread over tasks like any other rows. A NULL or
empty text is its end token alone. Repeated rows are packed as often as they
occur. An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage, token_ids, words
from barkit.llm.ordering import running_starts

SEQUENCE_TOKENS = 4096
END_ID = 2
DIMENSIONS, BITS = 4, 15
BUCKETS = 256
ENCODED_BYTES = 2 << 20
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"

# orthogonal directions on which the hashed word counts are projected
AXES = np.linalg.qr(np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS)))[0]


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``BITS`` bits
    a coordinate: coordinates are turned into the curve's transposed index
    from the highest bit down, then its bits are interleaved."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (BITS - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap if i else 0
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> b) & 1)
    return keys


def curve_keys(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The curve key of each text; texts without words get the centre's."""
    n = len(offsets) - 1
    starts, ends = words.runs(~words.BLANK[raw], offsets)
    owner = np.repeat(np.arange(n), words.counts_per_text(starts, offsets))
    bucket = (words.span_hashes(words.LOWER[raw], starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.sqrt(np.bincount(owner * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS))
    norm = np.linalg.norm(counts, axis=1, keepdims=True)
    place = (counts @ AXES) / np.maximum(norm, 1)
    return hilbert_keys(np.clip((place + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1))


def encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(row, doc_id, key, n_tokens, ids) per document; ids are little-endian
    unsigned integers of 2 bytes, or 4 where an id needs them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.encoder(tokenizer_path)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch, size=ENCODED_BYTES):
                ids, bounds = token_ids.with_end(*encoder.encode(raw, offsets), end_id)
                # hashing takes more memory a byte than encoding, so smaller slices
                keys = [curve_keys(part, ends) for _, part, ends in words.text_slices(rows)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(rows))),
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(np.concatenate(keys)),
                        pa.array(np.diff(bounds)),
                        binary_rows(ids.astype(encoder.id_type), bounds),
                    ],
                    ["row", "doc_id", "key", "n_tokens", "ids"],
                )
                row += len(rows)

    return docs.select("doc_id", "text").mapInArrow(encode, "row long, doc_id long, key long, n_tokens long, ids binary")


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run values[bounds[i]:bounds[i + 1]]."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def cut(length: int, id_bytes: int):
    """Cut documents where sequences end."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch.column("start").to_numpy()
            n = batch.column("n_tokens").to_numpy()
            ids = batch.column("ids").cast(pa.large_binary())
            ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
            flat = np.frombuffer(ids.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(f"<u{id_bytes}").astype("<u4")
            many = (start + n - 1) // length - start // length + 1
            owner = np.repeat(np.arange(len(n)), many)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            sequence = start[owner] // length + nth
            first = np.maximum(sequence * length, start[owner])
            bounds = np.append((np.cumsum(n) - n)[owner] + first - start[owner], n.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array(first - start[owner]),
                    binary_rows(flat, bounds),
                    pa.array(n[owner]),
                    pa.array(sequence),
                    pa.array(first - sequence * length),
                ],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return pieces


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all packed sequences: which document's ids (little-endian
    unsigned 32-bit, from ``start`` on) lie at ``offset`` of which sequence."""
    ids = storage.stored(encoded(docs, tokenizer_path, end_id), "packing-ids")
    starts = running_starts(ids.select("key", "doc_id", "row", "n_tokens"), ["key", "doc_id", "row"], "n_tokens")
    placed = ids.select("row", "doc_id", "n_tokens", "ids").join(starts.select("row", "start"), "row")
    return placed.mapInArrow(cut(length, token_ids.id_bytes(tokenizer_path)), PIECES)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every token of every document went, with a checksum per piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(storage.documents(spark, tables_dir), path)
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )

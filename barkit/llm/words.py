"""Texts as flat byte arrays: word boundaries and hashes without a Python
loop over words.

The Arrow buffer of a text column is cut into slices of about half a megabyte
(a longer text is a slice of its own), as the arrays made from a slice take many
times its size. Every function works on one slice:
``raw`` holds the UTF-8 bytes, ``offsets`` where each text starts. Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
# for encoders, which look up each distinct word once a slice
ENCODED_BYTES = 4 << 20
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, raw, offsets) for runs of rows with at most about ``size`` bytes of text."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield (
            batch.slice(first, last - first),
            raw[ends[first] : ends[last]],
            ends[first : last + 1] - ends[first],
        )
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes; a run never crosses
    from one text into the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(inside)]
    start[firsts] = inside[firsts]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    stop[lasts] = inside[lasts]
    return np.flatnonzero(start), np.flatnonzero(stop) + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n (at least) of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n, SLICE_BYTES), base, np.uint64)]))
            for base in (_BASE, np.uint64(pow(int(_BASE), -1, 2**64)))
        )
    return _powers


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal spans
    wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes (fewer words: none)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i : i + n]
    return mixed(total)


def counts_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions fall into each text."""
    return np.diff(np.searchsorted(positions, offsets))


def marked_per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many true bytes each text has."""
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return np.diff(sums[offsets])

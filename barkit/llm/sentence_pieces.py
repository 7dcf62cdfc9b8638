"""SentencePiece encoding and decoding over a suffix array.

A text is cut where no piece can cross: before a run of blanks, around line
breaks, and before a word's closing comma or full stop. The distinct parts of
a slice that are new to the worker are joined into texts of bounded length, and
the suffixes of each are sorted by as many characters as the longest piece has.
Binary search finds for every piece of the model the range of suffixes that
begin with it, which gives all places where pieces occur, as edges from where
they begin to where they end. The edges are sorted by position and relaxed
once: a piece is taken if its begin is reached and the merges would leave it
and the piece before side by side. Exactly one piece ends at each reached place
then, so following them back from the end gives the merge rules' own
segmentation.

Models are BPE models with byte fallback and no normalisation. Parts with
several blanks in a row, whose merges tie, are encoded by the library. A NULL
or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage, words
from barkit.llm.packing import binary_rows

BLANK = "▁"
KNOWN_PARTS = 500_000
KNOWN_NEIGHBOURS = 1_000_000
TEXT_CHARACTERS = 100_000  # joined into one text, but for a longer part


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` characters from each on (rounded up
    to a power of two), by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    reach = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[: max(len(text) - reach, 0)] = rank[reach:]
        key = rank << 32 | following
        order = np.argsort(key)
        reach *= 2
        if reach >= depth:
            return order
        ranked = key[order]
        rank[order] = np.cumsum(np.append(1, ranked[1:] != ranked[:-1]))


def occurrence_ranges(text: np.ndarray, order: np.ndarray, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece (a row of characters) the range of ``order`` whose
    suffixes begin with it: binary search, character by character, for all
    pieces at once."""
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order))
    padded = np.append(text, np.zeros(pieces.shape[1], text.dtype))
    for depth in range(pieces.shape[1]):
        active = np.flatnonzero((sizes > depth) & (low < high))
        letter = pieces[active, depth]
        bounds = []
        for upper in (False, True):
            a, b = low[active], high[active]
            while (open_ := a < b).any():
                middle = (a + b) // 2
                seen = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                right = open_ & ((seen <= letter) if upper else (seen < letter))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            bounds.append(a)
        low[active], high[active] = bounds
    return low, high


class PieceModel:
    """Encodes and decodes with one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} normalises texts or has no byte fallback")
        rules.add_dummy_prefix = False  # parts of a text are encoded as they stand
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        kinds = model.SentencePiece
        normal = [(p.piece, i) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL and BLANK * 2 not in p.piece]
        if any(BLANK in piece[1:] or "\n" in piece or re.search("[A-Za-z][,.]", piece) for piece, _ in normal):
            raise ValueError(f"{path} has pieces across words or their closing marks")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.names, self.piece_ids = [p for p, _ in normal], [i for _, i in normal]
        self.single = {p for p in self.names if len(p) == 1}
        self.sizes = np.array([len(p) for p in self.names])
        self.table = np.zeros((len(normal), self.sizes.max()), np.uint32)
        for row, piece in zip(self.table, self.names):
            row[: len(piece)] = [ord(c) for c in piece]
        surface = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type in (kinds.NORMAL, kinds.USER_DEFINED):
                surface[i] = p.piece.replace(BLANK, " ").encode()
            elif p.type == kinds.BYTE:
                surface[i] = bytes([int(p.piece[1:-1], 16)])
        self.surface_ends = np.concatenate([[0], np.cumsum([len(s) for s in surface])])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.fits: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1, np.int64)

    def follows(self, before: int, piece: int) -> bool:
        """True if the merges leave two pieces side by side as they are
        (``before`` -1: nothing that could merge stands before)."""
        text = (self.names[before] if before >= 0 else "") + self.names[piece]
        wanted = ([self.piece_ids[before]] if before >= 0 else []) + [self.piece_ids[piece]]
        return self.library.encode(text) == wanted

    def segment(self, parts: list[str]) -> list[list[int]]:
        """The ids of parts that have at most one blank, at their start."""
        joined = "\0".join(parts) + "\0"
        text = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        order = suffix_order(text, int(self.sizes.max()))
        low, high = occurrence_ranges(text, order, self.table, self.sizes)
        many = high - low
        piece = np.repeat(np.arange(len(many)), many)
        begin = order[np.arange(len(piece)) + np.repeat(low - (np.cumsum(many) - many), many)]
        by_place = np.argsort(begin, kind="stable")
        begin, piece = begin[by_place], piece[by_place]
        edges = zip(begin.tolist(), piece.tolist(), (begin + self.sizes[piece]).tolist())
        # what ends at each place: a piece, or -1 for the start of a part and
        # after a character without a piece
        last: list[int | None] = [None] * (len(joined) + 1)
        follows, fits, width = self.follows, self.fits, len(self.names)
        breaks = iter([i for i, c in enumerate(joined) if c == "\0" or c not in self.single] + [len(joined)])
        last[0] = -1
        gap = next(breaks)
        for start, number, stop in edges:
            while gap < start:
                last[gap + 1] = -1
                gap = next(breaks)
            before = last[start]
            if before is not None:
                pair = before * width + number
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = follows(before, number)
                if fit:
                    last[stop] = number
        found, place = [], 0
        for part in parts:
            ids, at = [], place + len(part)
            while at > place:
                number = last[at]
                if number is None or number < 0 or joined[at - 1] not in self.single:
                    ids += [self.bytes[b] for b in reversed(joined[at - 1].encode())]
                    at -= 1
                else:
                    ids.append(self.piece_ids[number])
                    at -= len(self.names[number])
            found.append(ids[::-1])
            place += len(part) + 1
        return found

    def learn(self, new: list[bytes]) -> None:
        texts = [part.decode().replace(" ", BLANK) for part in new]
        plain = [i for i, t in enumerate(texts) if BLANK not in t[1:] and "\0" not in t]
        found: list[list[int]] = [[]] * len(texts)
        if len(self.fits) > KNOWN_NEIGHBOURS:
            self.fits.clear()
        groups = np.cumsum([len(texts[i]) + 1 for i in plain]) // TEXT_CHARACTERS
        for group in np.split(np.array(plain, int), np.flatnonzero(np.diff(groups)) + 1) if plain else []:
            for i, ids in zip(group, self.segment([texts[i] for i in group])):
                found[i] = ids
        rest = sorted(set(range(len(texts))) - set(plain))
        for i, ids in zip(rest, self.library.encode([texts[i] for i in rest], num_threads=1) if rest else []):
            found[i] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        used = int(self.ends[-1])
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)])
        self.ids[used : used + len(flat)] = flat
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ends = np.concatenate([self.ends, used + np.cumsum(sizes)])

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]]."""
        filled = np.diff(offsets) > 0
        if not filled.any():
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = np.insert(raw, offsets[:-1][filled], 32)  # the blank before a text
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        blank, line = raw == 32, raw == 10
        mark = np.zeros(len(raw), bool)  # the sign that stands for a blank, found in a text
        mark[2:] = (raw[:-2] == 0xE2) & (raw[1:-1] == 0x96) & (raw[2:] == 0x81)
        letter = words.LETTERS[raw]
        start = np.ones(len(raw), bool)
        start[1:] = (blank[1:] & ~blank[:-1] & ~mark[:-1]) | line[1:] | line[:-1]
        start[1:] |= letter[:-1] & ((raw[1:] == 44) | (raw[1:] == 46))
        start[offsets[:-1][filled]] = True
        starts = np.flatnonzero(start)
        cuts = np.append(starts, len(raw)).astype(np.int32)
        coded = pc.dictionary_encode(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(raw)]))
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KNOWN_PARTS:
            self.forget()
        self.learn([part for part in distinct if part not in self.known])
        places = np.fromiter((self.known[p] for p in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        ids, bounds = gathered(self.ids, self.ends, places)
        return ids, bounds[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(raw, offsets) of the texts, without the blank before each."""
        raw, ends = gathered(self.surface, self.surface_ends, ids.astype(np.int64))
        offsets = ends[bounds]
        filled = np.diff(offsets) > 0
        return np.delete(raw, offsets[:-1][filled]), offsets - np.concatenate([[0], np.cumsum(filled)])


def gathered(values: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[ends[p]:ends[p + 1]] for each place, end to end, and
    where each begins."""
    first, size = ends[places], ends[places + 1] - ends[places]
    bounds = np.concatenate([[0], np.cumsum(size)])
    return values[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], size)], bounds


@lru_cache(maxsize=2)
def model(path: str) -> PieceModel:
    """One model per Python worker and file."""
    return PieceModel(path)


def encode(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """(doc_id, text, ids) with the ids as little-endian unsigned 32-bit. With
    ``decoded``, the same worker also decodes them again, as ``decode`` does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_path)
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch, size=words.ENCODED_BYTES):
                ids, bounds = pieces.encode(raw, offsets)
                columns = [rows.column("doc_id").cast(pa.int64()), rows.column("text"), binary_rows(ids.astype("<u4"), bounds)]
                if decoded:
                    columns.append(binary_rows(*pieces.decode(ids, bounds)))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "text", "ids", *(["decoded"] if decoded else [])]
    encoded = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, ids binary" + ", decoded binary" * decoded)
    return encoded.withColumn("decoded", F.col("decoded").cast("string")) if decoded else encoded


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encode`` with the text that the ids stand for, ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_path)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                ids = batch.column("ids").cast(pa.large_binary())
                ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
                flat = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view("<u4")
                raw, offsets = pieces.decode(flat, (ends - ends[0]) // 4)
                yield pa.RecordBatch.from_arrays([*batch.columns, binary_rows(raw, offsets)], ["doc_id", "text", "ids", "decoded"])

    schema = "doc_id long, text string, ids binary, decoded binary"
    return encoded.mapInArrow(run, schema).withColumn("decoded", F.col("decoded").cast("string"))


def encoded_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every document, with a checksum of the ids and whether they
    decode to the same text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = encode(storage.documents(spark, tables_dir), path, decoded=True)
    return both.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )

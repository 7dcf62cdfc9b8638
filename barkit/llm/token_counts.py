"""Token counts by finite-state transducers, for byte-level BPE files.

Two deterministic machines replace the tokenizer:

* The splitter reads one symbol a byte and tells where pieces (a word with
  its leading blank, a number, a run of signs, white space) begin. A slice of
  text is cut into chunks; each chunk's state map (for every entry state, the
  state it ends in) is computed for all chunks at once, the maps are composed
  by a parallel prefix scan, and a second sweep from the known entry states
  marks the boundaries. No chunk waits for another, however long a text is.
* The counter reads a piece byte by byte. A state holds the places where a
  token may still begin or go on, and the token before each; every transition
  carries the change in the number of tokens. States are compiled when a text
  first reaches them and kept by the Python worker, as are the counts of
  whole pieces.

Texts that hold a special token's string are counted by the tokenizers
library itself. A NULL or empty text has no bytes and no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barkit.llm import storage, words
from barkit.llm.characters import LETTER, MORE, NUMBER, SIGN, SPACE, byte_kinds

TOKEN_LIMIT = 1024
CHUNK = 64
KNOWN_PIECES = 600_000
KNOWN_STATES = 200_000

# Symbols besides the kinds of characters: white space and apostrophes with
# what follows folded in.
LEAD, LONE, SHORT, LONG = range(5, 9)
# States: what the current piece is.
CLOSED, IN_LETTERS, IN_NUMBER, IN_SIGNS, AFTER_BLANK, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)
FIRST = 9  # added to the symbol of a text's first byte


def split_machine() -> tuple[np.ndarray, np.ndarray]:
    """(next state, piece begins) by symbol and state."""
    after = np.zeros((18, 8), np.uint8)
    begins = np.zeros((18, 8), bool)
    goes_on = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, SIGN: IN_SIGNS}
    opens = {LEAD: AFTER_BLANK, LONE: CLOSED, SPACE: IN_SPACE, SHORT: ONE_LEFT, LONG: TWO_LEFT, MORE: CLOSED, **goes_on}
    for state in range(8):
        for symbol, opened in opens.items():
            after[symbol + FIRST, state], begins[symbol + FIRST, state] = opened, True
            to, new = opened, True
            if symbol == MORE:  # the rest of a character
                to, new = state, False
            elif symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):  # inside 's or 'll
                to, new = (CLOSED if state == ONE_LEFT else ONE_LEFT), False
            elif symbol in goes_on and state in (AFTER_BLANK, goes_on[symbol]):
                new = False
            elif symbol in (SHORT, LONG) and state in (AFTER_BLANK, IN_SIGNS):
                to, new = IN_SIGNS, False
            elif symbol == SPACE and state == IN_SPACE:
                new = False
            after[symbol, state], begins[symbol, state] = to, new
    return after, begins


AFTER, BEGINS = split_machine()


def symbols(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The splitter's symbol for each byte."""
    symbol = byte_kinds(raw)
    firsts = offsets[:-1][np.diff(offsets) > 0]
    last = np.zeros(len(raw) + 1, bool)
    last[firsts] = last[-1] = True
    # white space: is the next character of the same text white space, or is there none?
    space = np.flatnonzero(symbol == SPACE)
    width = np.where(raw[space] < 0x80, 1, np.where(raw[space] < 0xE0, 2, 3))
    follow = space + width
    before_text = ~last[follow] & (np.append(symbol, SPACE)[follow] != SPACE)
    symbol[space[before_text]] = np.where(raw[space[before_text]] == 32, LEAD, LONE)
    # an apostrophe before one of the endings that form pieces of their own
    quote = np.flatnonzero(raw == 39)
    if len(quote):
        padded = np.append(raw, np.zeros(2, np.uint8))
        one, two = padded[quote + 1], padded[quote + 2]
        same = ~last[quote + 1]
        same_two = same & ~last[np.minimum(quote + 2, len(raw))]
        symbol[quote[same & np.isin(one, list(b"stmd"))]] = SHORT
        pair = one.astype(np.int64) << 8 | two
        symbol[quote[same_two & np.isin(pair, [int.from_bytes(e, "big") for e in (b"re", b"ve", b"ll")])]] = LONG
    symbol[firsts] += FIRST
    return symbol


def piece_starts(symbol: np.ndarray) -> np.ndarray:
    """Byte positions where pieces begin."""
    n = len(symbol)
    chunks = -(-n // CHUNK)
    grid = np.ascontiguousarray(np.pad(symbol, (0, chunks * CHUNK - n)).reshape(chunks, CHUNK).T)
    after = AFTER.reshape(-1)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for row in grid:
        maps = after[(row.astype(np.uint8) * np.uint8(8))[:, None] | maps]
    reach = 1
    while reach < chunks:  # maps[i] becomes the map of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    state = np.append(np.uint8(CLOSED), maps[:-1, CLOSED]).astype(np.uint8)
    marks = np.empty((CHUNK, chunks), bool)
    begins = BEGINS.reshape(-1)
    for i, row in enumerate(grid):
        at = (row * np.uint8(8)) | state
        marks[i] = begins[at]
        state = after[at]
    return np.flatnonzero(marks.T.reshape(-1)[:n])


def byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class CountingMachine:
    """Counts the tokens of pieces of text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if described["pre_tokenizer"]["type"] != "ByteLevel" or described["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE without normaliser")
        self.special = [t["content"] for t in described["added_tokens"]]
        self.tokens = set(described["model"]["vocab"])
        self.openings = {t[:i] for t in self.tokens for i in range(len(t))}
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        start = ((("", ""), 0),)
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: dict[int, tuple[int, int]] = {}
        self.known: dict[bytes, int] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def follows(self, before: str, token: str) -> bool:
        """True if the tokens stay as they are when merged side by side."""
        key = (before, token)
        if key not in self.fits:
            found = [t.value for t in self.tokenizer.model.tokenize(before + token)]
            self.fits[key] = found == ([before, token] if before else [token])
        return self.fits[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition (next state, change in the number of tokens)."""
        letter = self.letters[byte]
        grown = [((part + letter, before), count) for (part, before), count in self.states[state]]
        token, change = next(
            (part, count + 1) for (part, before), count in grown if part in self.tokens and self.follows(before, part)
        )
        live = [(place, count - change) for place, count in grown if place[0] in self.openings]
        reached = (*live, (("", token), 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in piece:
            state, change = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total

    def counts(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a slice."""
        if not len(raw):
            return np.zeros(len(offsets) - 1, np.int64)
        starts = piece_starts(symbols(raw, offsets))
        cuts = np.append(starts, len(raw)).astype(np.int32)
        coded = pc.dictionary_encode(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(raw)]))
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_PIECES or len(self.states) > KNOWN_STATES:
            self.forget()
        known = self.known
        for piece in distinct:
            if piece not in known:
                known[piece] = self.count(piece)
        each = np.fromiter((known[p] for p in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sums = np.concatenate([[0], np.cumsum(each)])
        return np.diff(sums[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def machine(path: str) -> CountingMachine:
    """One machine per Python worker and file."""
    return CountingMachine(path)


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = machine(tokenizer_path)
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch, size=words.ENCODED_BYTES):
                n_tokens = counter.counts(raw, offsets)
                for special in counter.special:
                    for i in pc.indices_nonzero(pc.match_substring(rows.column("text"), special).fill_null(False)).to_pylist():
                        n_tokens[i] = len(counter.tokenizer.encode(rows.column("text")[i].as_py(), add_special_tokens=False).ids)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(n_tokens)],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def counted_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(storage.documents(spark, tables_dir), path)
    return counts.withColumn("over_limit", counts.n_tokens > TOKEN_LIMIT)

"""Token ids of whole texts from a tokenizer file whose tokens never hold
white space.

Such a tokenizer splits a text at white space first, so a word has the same
ids wherever it stands. Each slice of text is cut into words (and a word's
closing comma or full stop), every distinct one is encoded once, and the ids
are gathered by position. Python workers keep what they have encoded.
:func:`encoder` checks on sample strings that the file behaves this way.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barkit.llm import words

LETTERS = re.compile("[a-z]+")
CACHE_WORDS = 700_000
# the library's result for a word takes about a kilobyte until its ids are read
WORDS_A_CALL = 10_000

# what a byte is for cutting: 1 white space, 2 ASCII letter, 3 comma or full stop
_KIND = words.BLANK.astype(np.uint8)
_KIND[65:91] = _KIND[97:123] = 2
_KIND[[44, 46]] = 3


class WordEncoder:
    """Encodes slices of text; remembers the ids of words between calls."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # Special strings are found before letters change case, so a word that
        # may hold one goes to the library as it stands.
        self.special = np.zeros(256, bool)
        self.special[[t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()]] = True
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)
        sample = "The  end, of.\n\tIT was x,y 'tis don't 12 a.b"
        parts = [self.library_ids([w])[0] for w in ("the", "end", ",", "of", ".", "it", "was", "x", ",y", "'tis", "don't", "12", "a", ".b")]
        if self.library_ids([sample])[0] != [i for part in parts for i in part]:
            raise ValueError(f"{path}: its tokens depend on white space or letter case")

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, new: list[bytes]) -> None:
        """Encode words not met before."""
        found: list[list[int]] = []
        rest: list[int] = []
        tokenize = self.tokenizer.model.tokenize
        for i, word in enumerate(new):
            text = word.decode()
            if LETTERS.fullmatch(text):  # one piece as it stands: only the merges remain
                found.append([t.id for t in tokenize(text)])
            else:
                found.append([])
                rest.append(i)
        for first in range(0, len(rest), WORDS_A_CALL):
            part = rest[first : first + WORDS_A_CALL]
            for i, ids in zip(part, self.library_ids([new[i].decode() for i in part])):
                found[i] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        used = int(self.ends[-1])
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)])
        self.ids[used : used + len(flat)] = flat
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ends = np.concatenate([self.ends, used + np.cumsum(lengths)])

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]]."""
        kind = _KIND[raw]
        start = np.ones(len(raw), bool)
        start[1:] = (kind[:-1] == 1) | ((kind[1:] == 3) & (kind[:-1] == 2))
        start[offsets[:-1][offsets[:-1] < len(raw)]] = True
        keep = kind != 1
        start &= keep
        per_text = words.counts_per_text(np.flatnonzero(start), offsets)
        kept, starts = raw[keep], np.flatnonzero(start[keep])
        cuts = np.append(starts, len(kept)).astype(np.int32)
        as_it_stands = np.repeat(np.logical_or.reduceat(self.special[kept], starts), np.diff(cuts)) if len(starts) else False
        kept = np.where(as_it_stands, kept, words.LOWER[kept])
        parts = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(kept)])
        coded = pc.dictionary_encode(parts)
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:  # start over with the words of this slice
            self.known, self.ids, self.ends = {}, np.zeros(1 << 20, np.uint32), np.zeros(1, np.int64)
            new = distinct
        self.learn(new)
        places = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64)
        first, length = self.ends[places], self.ends[places + 1] - self.ends[places]
        bounds = np.concatenate([[0], np.cumsum(length)])
        index = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], length)
        return self.ids[index], bounds[np.concatenate([[0], np.cumsum(per_text)])]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    return WordEncoder(path)


def id_bytes(path: str) -> int:
    """Bytes that hold any id of the tokenizer: 2 or 4."""
    return int(encoder(path).id_type[-1])


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Close every text with ``end_id``."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

"""What kind of character each byte of a UTF-8 text belongs to."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

# MORE: a later byte of a character
MORE, LETTER, NUMBER, SIGN, SPACE = range(5)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, white space as SPACE."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    for point in range(0x110000):
        group = unicodedata.category(chr(point))[0]
        if group == "L":
            kinds[point] = LETTER
        elif group == "N":
            kinds[point] = NUMBER
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def byte_kinds(raw: np.ndarray) -> np.ndarray:
    """The kind of the character that begins at each byte."""
    kinds = character_kinds()
    kind = kinds[raw]
    wide = np.flatnonzero(raw >= 0xC0)
    if len(wide):
        kind[raw >= 0x80] = MORE
        byte = np.append(raw, np.zeros(3, np.uint8)).astype(np.int64)
        lead, b, c, d = (byte[wide + i] for i in range(4))
        point = np.where(
            lead < 0xE0,
            (lead & 0x1F) << 6 | b & 0x3F,
            np.where(lead < 0xF0, (lead & 0xF) << 12 | (b & 0x3F) << 6 | c & 0x3F, (lead & 7) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F),
        )
        kind[wide] = kinds[point]
    return kind

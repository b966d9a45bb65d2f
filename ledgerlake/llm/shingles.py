"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np

WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash's information over all its bits."""
    h = (h ^ (h >> _HALF)) * _MIX
    return (h ^ (h >> _HALF)) * _MIX


@cache
def _word_characters() -> np.ndarray:
    """For each code point, whether it belongs to words."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for run in WORD.finditer("".join(map(chr, range(len(table))))):
        table[run.start() : run.end()] = True
    return table


def word_hashes(text: str) -> np.ndarray:
    """The hashes of a text's words, in order; case and punctuation don't count.

    A word's hash is a polynomial of its code points, computed for all words of the text at once.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    inside = _word_characters()[points]
    borders = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(borders):
        return np.empty(0, "u8")
    lengths = borders[1::2] - borders[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _STEP))
    return mix(np.add.reduceat((points[inside] + np.uint64(1)) * powers[place], first))


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is a single run."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, "u8")
    n = len(words) - width + 1
    h = words[:n].copy()
    for i in range(1, width):
        h = h * _STEP + words[i : i + n]
    return mix(h)

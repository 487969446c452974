"""Words of a text as 64-bit numbers, and sets of word shingles.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return); A-Z count as
a-z unless asked otherwise.  Numbers depend on the word alone, so they can be compared across tasks.
Two different words get the same number with a chance of about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 15
_SPACES = re.compile(rb"[\t-\r ]")
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUE = (np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1), modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a byte array."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _piece_hashes(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8)
    size = 1 << max(15, int(len(data)).bit_length())
    starts, ends = _edges(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def _pieces(raw: bytes) -> Iterator[bytes]:
    """Cut a text at white space, so that work on a piece needs little memory."""
    at = 0
    while at < len(raw):
        end = at + _PIECE
        gap = _SPACES.search(raw, end) if end < len(raw) else None
        end = gap.start() if gap else len(raw)
        yield raw[at:end]
        at = end


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One number per word, in text order; empty for null and for texts without words.

    With ``fold_case`` unset, A-Z and a-z differ.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    found = [_piece_hashes(piece) for piece in _pieces(raw.lower() if fold_case else raw)]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def word_lengths(text: str | None) -> np.ndarray:
    """Characters of each word, in text order."""
    found = []
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass")):
        data = np.frombuffer(piece, np.uint8)
        before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        starts, ends = _edges(data)
        found.append(before[ends] - before[starts])
    return np.concatenate(found) if found else np.empty(0, np.int64)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One number per run of ``width`` consecutive words, by a rolling polynomial."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle of all its words."""
    hashes = word_hashes(text)
    found = np.sort(windows(hashes, min(width, len(hashes)))) if len(hashes) else hashes
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found

"""Counts of word sequences as weighted acyclic automata over word codes.

An automaton reads a sequence of up to four words and gives its weight, how
often the sequence occurs.  It is built from sorted sequences: each shares the
states of the words that it has in common with the one before, so only its
other words become arcs.  Automata over the same range of sequences are united
by summing the weights of equal sequences.  The weight of a shorter sequence is
the sum over the range of those that begin with it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WORDS = 4


def summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort sequences, the columns of ``words``, and add up the counts of equal ones; 0 stands for no word."""
    if not counts.size:
        return words, counts
    order = np.lexsort(words[::-1])
    words = words[:, order]
    starts = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0)))
    return words[:, starts], np.add.reduceat(counts[order], starts)


def build(words: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """The automaton of sorted different sequences: its alphabet, shared words per sequence, arcs, and weights."""
    same = np.cumprod(words[:, 1:] == words[:, :-1], axis=0, dtype=np.uint8).sum(axis=0, dtype=np.uint8)
    shared = np.append(np.uint8(0), same)
    alphabet, arcs = np.unique(words, return_inverse=True)
    kind = np.uint16 if len(alphabet) <= 1 << 16 else np.uint32
    new = np.arange(WORDS)[:, None] >= shared
    return alphabet.tobytes(), shared.tobytes(), arcs.reshape(words.shape)[new].astype(kind).tobytes(), counts.astype(np.uint32).tobytes()


def sequences(alphabet: bytes, shared: bytes, arcs: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that an automaton reads, in order, and their weights."""
    letters, common = np.frombuffer(alphabet, np.uint64), np.frombuffer(shared, np.uint8)
    kind = np.uint16 if len(letters) <= 1 << 16 else np.uint32
    new = np.arange(WORDS)[:, None] >= common
    found = np.zeros(new.shape, np.int64)
    found[new] = np.frombuffer(arcs, kind)
    # A shared word is that of the last sequence which had an arc of its own there.
    last = np.maximum.accumulate(np.where(new, np.arange(new.shape[1]), 0), axis=1)
    return letters[np.take_along_axis(found, last, axis=1)], np.frombuffer(weights, np.uint32).astype(np.int64)


def union(automata: Iterable[tuple[bytes, bytes, bytes, bytes]], held: int) -> tuple[np.ndarray, np.ndarray]:
    """Unite automata one after the other; equal sequences are added up whenever ``held`` more have come."""
    words, counts = np.empty((WORDS, 0), np.uint64), np.empty(0, np.int64)
    waiting, size = [], 0
    for automaton in automata:
        waiting.append(sequences(*automaton))
        size += len(waiting[-1][1])
        if size >= held:
            words, counts = summed(np.hstack([words, *(w for w, _ in waiting)]), np.concatenate([counts, *(c for _, c in waiting)]))
            waiting, size = [], 0
    return summed(np.hstack([words, *(w for w, _ in waiting)]), np.concatenate([counts, *(c for _, c in waiting)]))


def prefix_weights(words: np.ndarray, counts: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes of ``size`` words with a weight of ``least`` or more, and the first and last one whatever their weight.

    A prefix whose sequences lie in several ranges is the last one of one range
    and the first one of the next, so adding up the ranges' weights gives its own.
    """
    starts = np.flatnonzero(np.append(True, (words[:size, 1:] != words[:size, :-1]).any(axis=0)))
    weights = np.add.reduceat(counts, starts)
    kept = weights >= least
    kept[[0, -1]] = True
    kept &= words[size - 1, starts] != 0
    found = words[:, starts[kept]].copy()
    found[size:] = 0
    return found, weights[kept]


def cut_places(words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where sorted sequences are cut so that every part begins at its cut or after it."""
    text = [np.ascontiguousarray(w.T.astype(">u8")).view(f"S{8 * WORDS}").ravel() for w in (words, cuts)]
    return np.searchsorted(*text)

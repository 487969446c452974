"""Range asymmetric numeral coding of token ids with static frequencies.

A block's tokens are dealt over interleaved lanes, whose 64-bit states are
coded side by side as arrays and share one stream of 32-bit words.  At regular
steps the block keeps a checkpoint: the states and the place in the stream, so
that decoding can start there without the part before.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

PROB_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PROB_BITS)
_MASK = np.uint64((1 << PROB_BITS) - 1)


@dataclass(frozen=True)
class Frequencies:
    """Scaled frequencies of the tokens that occur, shared by many blocks."""

    tokens: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(ids: np.ndarray) -> Frequencies:
        """Frequencies that sum to 2**PROB_BITS, at least one for each id that occurs."""
        seen = np.bincount(ids)
        tokens = np.flatnonzero(seen)
        total = 1 << PROB_BITS
        if len(tokens) > total:
            raise ValueError(f"more than {total} distinct ids")
        if not len(tokens):
            return Frequencies(tokens.astype(np.uint32), tokens.astype(np.uint32))
        spare = total - len(tokens)
        counts = 1 + np.floor(seen[tokens] * (spare / len(ids))).astype(np.int64)
        counts[np.argmax(counts)] += total - counts.sum()
        return Frequencies(tokens.astype(np.uint32), counts.astype(np.uint32))

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.tokens, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(gaps.tobytes() + self.counts.astype("<u4").tobytes())

    @staticmethod
    def from_bytes(data: bytes) -> Frequencies:
        gaps, counts = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return Frequencies(np.cumsum(gaps, dtype=np.uint32), counts)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts, dtype=np.uint64) - self.counts


class Encoder:
    def __init__(self, frequencies: Frequencies) -> None:
        size = int(frequencies.tokens[-1]) + 1 if len(frequencies.tokens) else 0
        self._count = np.zeros(size, np.uint64)
        self._start = np.zeros(size, np.uint64)
        self._count[frequencies.tokens] = frequencies.counts
        self._start[frequencies.tokens] = frequencies.starts()

    def encode(self, ids: np.ndarray, lanes: int, checkpoint_steps: int) -> bytes:
        """One block: header, checkpoints, stream of words and a checksum of all that."""
        steps = -(-len(ids) // lanes)
        states = np.full(lanes, _LOW, np.uint64)
        words, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            row = ids[step * lanes : (step + 1) * lanes]
            count, start, state = self._count[row], self._start[row], states[: len(row)]
            full = state >= count << np.uint64(63 - PROB_BITS)
            if full.any():
                out = (state[full] & np.uint64(0xFFFFFFFF)).astype("<u4")
                words.append(out)
                written += len(out)
                state = np.where(full, state >> _WORD, state)
            quotient = state // count
            states[: len(row)] = (quotient << _BITS) + (state - quotient * count) + start
            if step % checkpoint_steps == 0:
                marks.append((written, states.copy()))
        head = np.array([len(ids), lanes, checkpoint_steps, written], "<u4").tobytes()
        places = np.array([written - at for at, _ in reversed(marks)], "<u4").tobytes()
        kept = b"".join(x.astype("<u8").tobytes() for _, x in reversed(marks))
        body = head + places + kept + b"".join(x.tobytes() for x in reversed(words))
        return body + zlib.crc32(body).to_bytes(4, "little")


class Decoder:
    def __init__(self, frequencies: Frequencies) -> None:
        self._slots = np.repeat(np.arange(len(frequencies.tokens), dtype=np.uint32), frequencies.counts)
        self._tokens = frequencies.tokens
        self._count = frequencies.counts.astype(np.uint64)
        self._start = frequencies.starts()

    def decode(self, block: bytes, first_checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids of a block, or those from one checkpoint on, for so many checkpoints."""
        if zlib.crc32(memoryview(block)[:-4]) != int.from_bytes(block[-4:], "little"):
            raise ValueError("a block of token ids is damaged: its checksum differs")
        total, lanes, every, n_words = np.frombuffer(block, "<u4", 4).tolist()
        steps = -(-total // lanes)
        marks = -(-steps // every)
        if first_checkpoint >= marks:
            return np.empty(0, np.uint32)
        places = np.frombuffer(block, "<u4", marks, 16)
        at = 16 + 4 * marks
        states = np.frombuffer(block, "<u8", lanes, at + 8 * lanes * first_checkpoint).astype(np.uint64)
        words = np.frombuffer(block, "<u4", n_words, at + 8 * lanes * marks)
        read = int(places[first_checkpoint])
        last = marks if checkpoints is None else min(marks, first_checkpoint + checkpoints)
        found = np.empty((min(last * every, steps) - first_checkpoint * every, lanes), np.uint32)
        for row in range(len(found)):
            live = min(lanes, total - (first_checkpoint * every + row) * lanes)
            state = states[:live]
            slot = state & _MASK
            symbol = self._slots[slot]
            found[row, :live] = symbol
            state = self._count[symbol] * (state >> _BITS) + slot - self._start[symbol]
            low = np.flatnonzero(state < _LOW)
            if len(low):
                state[low] = (state[low] << _WORD) | words[read : read + len(low)]
                read += len(low)
            states[:live] = state
        ids = found.ravel()[: total - first_checkpoint * every * lanes]
        return self._tokens[ids]

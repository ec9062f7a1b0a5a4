"""Word and word-sequence hashes of many texts at once, in numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes depend only on the word's bytes, so tasks on different machines agree.
Texts are worked through in blocks of a quarter of a megabyte, which bounds the memory
of a task whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODE[_SEPARATOR] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_block(data: np.ndarray) -> np.ndarray:
    gap = _SEPARATOR[data]
    first = ~gap
    first[1:] &= gap[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    codes = _BYTE_CODE[data] * powers(int(place.max()) + 1)[place]
    return scramble(np.add.reduceat(codes, starts))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word of ``text``; ``lower`` folds the letters A to Z first."""
    data = np.frombuffer(text, np.uint8)
    if lower:
        data = _LOWER[data]
    parts, at = [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data):  # end a block between words
            gaps = np.flatnonzero(_SEPARATOR[data[end:end + BLOCK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += BLOCK_BYTES
        parts.append(_hash_block(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def sequence_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if seed:
        words = scramble(words ^ np.uint64(seed))
    total, span, done, at = None, 1, 0, words
    # Join runs of 1, 2, 4, ... words; each set bit of the length appends one run.
    while length:
        if length & 1:
            part = at[done:done + n]
            total = part.copy() if total is None else total + part * powers(done + 1)[done]
            done += span
        length >>= 1
        if length:
            at = at[:-span] + at[span:] * powers(span + 1)[span]
            span *= 2
    return scramble(total)


def small_batches(arrays: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The rows of ``arrays`` in small groups, so that a worker holds few results at a time."""
    for array in arrays:
        for at in range(0, len(array), rows):
            yield array[at:at + rows]

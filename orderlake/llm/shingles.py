"""Distinct word shingles of whole texts as 64-bit hashes, computed a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderlake.llm.tables import text_buffer, text_slices

WORDS = 5
# Bytes of text hashed in one numpy pass; bounds a task's memory to a few dozen megabytes.
SLICE_BYTES = 1 << 20

_draw = np.random.default_rng(20240501)
_LETTER = _draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = int(_draw.integers(1 << 62, 1 << 63)) | 1
_PLACES = _draw.integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def step_powers(length: int) -> list[np.ndarray]:
    """Powers of the rolling hash's step and of its inverse, at least ``length`` of each."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, SLICE_BYTES + 1)
        _powers[:] = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and for each text the index of its first word (one more at the end)."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = step_powers(len(data) + 1)
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = word[last]
    stops = np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[: len(data)], out=total[1:])
    return mixed((total[stops] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, ascending.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer than five words has one shingle, its whole word sequence; a text
    without words, or a null, has none.
    """
    for start, end in text_slices(texts, SLICE_BYTES):
        words, first = word_hashes(*text_buffer(texts[start:end]))
        count = max(len(words) - WORDS + 1, 0)
        rolled = np.zeros(count, np.uint64)
        for place in range(WORDS):
            rolled += words[place : place + count] * _PLACES[place]
        rolled = mixed(rolled)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= WORDS:
                yield np.unique(rolled[a : b - WORDS + 1])
            elif b > a:
                yield mixed(np.sum(words[a:b] * _PLACES[: b - a], keepdims=True), int(b - a))
            else:
                yield np.zeros(0, np.uint64)

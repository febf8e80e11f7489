"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  Works on the UTF-8 bytes of a whole slice of
texts, so the cost per text is a few numpy passes.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SOLID = np.ones(256, dtype=bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLOCK = 1 << 18
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK, 1 << max(0, n - 1).bit_length())
    if size not in _powers:
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        pair = np.cumprod(up), np.cumprod(down)
        if size > _BLOCK:  # only for a single huge word; not worth keeping
            return pair
        _powers[size] = pair
    return _powers[size]


def word_spans(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray = _SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the text it belongs to.

    ``solid`` tells for each byte value whether words are made of it.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = solid[data]
    first = np.zeros(len(data), dtype=bool)
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | first[1:]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | first[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, equal for words that differ in A-Z case only."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        lo, hi = starts[i], ends[j - 1]
        up, down = _power_tables(int(hi - lo))
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[data[lo:hi]]] * up[:hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the ``k``-word shingles of every text.

    A text with fewer than ``k`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    starts, ends, text = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    n = len(offsets) - 1
    counts = np.bincount(text, minlength=n)
    firsts = np.cumsum(counts) - counts

    def joined(at: np.ndarray, length: int) -> np.ndarray:
        h = np.full(len(at), length, dtype=np.uint64)
        for j in range(length):
            h = mix(h * _BASE + words[at + j])
        return h

    at = np.arange(max(0, len(words) - k + 1))
    full = joined(at[text[at] == text[at + k - 1]], k) if len(at) else np.zeros(0, np.uint64)
    have = np.maximum(counts - k + 1, 0)
    stops = np.cumsum(have)
    sets = [np.unique(full[b - m:b]) if m else np.zeros(0, np.uint64) for m, b in zip(have, stops)]
    for length in range(1, k):
        short = np.flatnonzero(counts == length)
        for i, h in zip(short, joined(firsts[short], length)):
            sets[i] = np.array([h], dtype=np.uint64)
    return sets

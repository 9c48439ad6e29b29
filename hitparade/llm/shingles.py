"""Hashes of words and of word shingles, computed for many texts at once.

A word is a run of bytes other than white space (space, tab to carriage
return) in the text's UTF-8 form. All arithmetic is modulo 2**64 on numpy
arrays, in blocks of bounded size, so one very long text needs no more working
memory per byte than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 5
_BLOCK = 1 << 18
_U = np.uint64
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers: near inputs give unrelated outputs."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = powers(_BASE, _BLOCK)
_DOWN = powers(pow(_BASE, -1, 2**64), _BLOCK)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts in them; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (and one past the last)."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    inside = ~_SPACE[data[lo:hi]]
    before = np.zeros(hi - lo + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(hi - lo + 1, dtype=bool)
    after[:-1] = inside
    cuts = offsets - lo
    before[cuts] = False
    starts = np.flatnonzero(after & ~before) + lo
    after[cuts] = False
    before[1:] = inside
    ends = np.flatnonzero(before & ~after) + lo
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK - 1)))
        lo, hi = int(starts[i]), int(ends[j - 1])
        n = hi - lo
        up, down = (_UP, _DOWN) if n < _BLOCK else (powers(_BASE, n + 1), powers(pow(_BASE, -1, 2**64), n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data[lo:hi]] * up[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mix(out)


def hash_shingles(hashes: np.ndarray, firsts: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, with the number of its text.

    A text of fewer words has one shingle, made of all of them; a text without words has none.
    """
    counts = np.diff(firsts)
    text_of = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(hashes))
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(width):
        part = np.zeros(len(hashes), dtype=np.uint64)
        part[:len(hashes) - k] = hashes[k:] * _PLACES[k]
        total += np.where(left > k, part, _U(0))
    whole = left >= width
    short = firsts[:-1][(counts > 0) & (counts < width)]
    whole[short] = True
    return mix(total[whole]), text_of[whole]


def text_slices(offsets: np.ndarray, limit: int = 2_000_000):
    """Ranges of texts holding at most ``limit`` bytes together (or one longer text)."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = j

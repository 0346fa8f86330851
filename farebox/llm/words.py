"""Hashes of the words and shingles of whole columns of text."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A-Z become a-z; ASCII white space separates words.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)
HASHED_BYTES = 500_000  # of text at once, since hashing takes some forty times the memory
BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))  # undoes a multiplication by STEP


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers in which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a space, and where each ends. Null counts as empty."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    ends = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1].astype(np.int64)
    return np.frombuffer(joined.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def stretches_hashed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``sizes`` bytes from each of ``starts`` on."""
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers(STEP, len(data)), out=upto[1:])
    return mixed((upto[starts + sizes] - upto[starts]) * _powers(BACK, len(data))[starts])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, those of the usual number of bytes from memory."""
    return _usual_powers(base)[:n] if n <= 2 * HASHED_BYTES else np.cumprod(np.append(np.uint64(1), np.full(n - 1, base)))


@functools.cache
def _usual_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(2 * HASHED_BYTES - 1, base)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and how many words lie before each text and in all."""
    data, ends = text_bytes(texts)
    data = FOLDED[data]
    edges = np.flatnonzero(np.diff(data != 32, prepend=False))  # where words start and end in turn
    starts = edges[::2]
    return stretches_hashed(data, starts, edges[1::2] - starts), np.searchsorted(starts, ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` successive words, sorted; fewer words make one shingle, no words none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        total = mixed(total + words[k:k + n] + STEP)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]

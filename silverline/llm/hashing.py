"""Hashes of words and word runs of many texts at once, with array operations."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20_240_607))
#: A random value per byte makes the polynomial hash below well mixed.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return _powers(base, 1 << max(n, 1).bit_length())[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    h = h + np.uint64((seed * _BASE + _BASE) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


#: Which bytes belong to words: all but ASCII white space, or letters and digits only.
NOT_BLANK = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def word_bounds(data: np.ndarray, bounds: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end: runs of the bytes that ``inner`` marks."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = inner[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    starts[cuts] = inside[cuts]
    ends = inside[:-1] & ~inside[1:]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def value_hashes(values: np.ndarray, first: np.ndarray, final: np.ndarray) -> np.ndarray:
    """Hashes of the runs of 64-bit ``values`` from ``first`` to ``final``, in constant time each."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[final] - sums[first]) * powers(_INVERSE, len(values) + 1)[first])


def span_hashes(data: np.ndarray, first: np.ndarray, final: np.ndarray, table: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hashes of the byte strings from ``first`` to ``final``."""
    return value_hashes(table[data], first, final)


def word_hashes(texts: pa.Array, inner: np.ndarray = NOT_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text's words start (with the end).

    Words are runs of the bytes that ``inner`` marks; A-Z are lower-cased.
    """
    data, bounds = text_bytes(texts)
    first, final = word_bounds(data, bounds, inner)
    table = BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    return span_hashes(data, first, final, table), np.searchsorted(first, bounds)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that start at each word (``len - n + 1`` of them)."""
    count = len(words) - n + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(n if count > 0 else 0):
        total = (total + words[k:k + count]) * np.uint64(_BASE)
    return mix(total, n)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """For each text the hashes of its ``n``-word runs; one hash of all its words if fewer."""
    runs = run_hashes(words, n)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n:
            out.append(runs[a:b - n + 1])
        else:
            out.append(run_hashes(words[a:b], b - a) if b > a else words[:0])
    return out



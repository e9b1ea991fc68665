"""Texts of an Arrow batch as one NumPy byte array, with words and hashes worked out for all of them at once.

Texts are taken in slices of a megabyte, so temporary arrays stay small whatever the batch holds; a single text
longer than that makes a slice of its own. A separator byte stands behind every text, so nothing spans two texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def slices(texts: pa.Array, lower: bool = True, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of bytes and text offsets for successive slices of ``texts``; null counts as empty.

    Text ``i`` of a slice holds the bytes ``offsets[i]`` to ``offsets[i + 1] - 1``; the last one is the separator.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = 0
    while at < len(texts):
        end = at + max(1, int(np.searchsorted(np.cumsum(lengths[at:] + 1), slice_bytes, "right")))
        joined = b"\n".join([t or b"" for t in texts[at:end].cast(pa.binary()).to_pylist()] + [b""])
        offsets = np.concatenate([[0], np.cumsum(lengths[at:end] + 1)])
        yield np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8), offsets
        at = end


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the runs of bytes that ``in_word``, a table of 256 booleans, marks."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


@functools.cache
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The hash base, or its inverse, to the powers 0 to n - 1 modulo 2**64."""
    return _powers(1 << int(n).bit_length(), pow(_BASE, -1, 1 << 64) if inverse else _BASE)[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of ``values``; equal runs have equal hashes wherever they stand.

    Differences of one running polynomial sum give all runs at once. Matches by hash are to be verified.
    """
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(n + 1, inverse=True)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    return hashes ^ (hashes >> np.uint64(29))

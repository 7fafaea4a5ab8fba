"""Vectorised word and shingle hashes over the UTF-8 bytes of an Arrow text column.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial in the bytes
modulo 2**64, taken from running sums, so no Python code runs per word; the sums are built in
blocks, which bounds memory for very long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 18
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Odd multipliers of the two independent polynomials; any odd 64-bit numbers do.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_TABLES = {b: (_powers(b, _BLOCK), _powers(pow(b, -1, 1 << 64), _BLOCK)) for b in BASES}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, base: int = BASES[0]) -> np.ndarray:
        return mix(_span_sums(self.data, self.starts, self.ends, base))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray | None = None) -> Words:
    """Words within texts; a text's end also ends its last word.

    ``in_word`` marks the bytes that belong to words, if not all but white space.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data] if in_word is None else in_word
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]]
    begins[joined] = ends[joined] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))


def _span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """For each span the sum of (byte + 1) * base**(position in the span), modulo 2**64."""
    powers, inverses = _TABLES[base]
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    undo = np.zeros(len(starts), np.uint64)
    total, scale, unscale = np.uint64(0), np.uint64(1), np.uint64(1)
    step, unstep = np.uint64(pow(base, _BLOCK, 1 << 64)), np.uint64(pow(base, -_BLOCK, 1 << 64))
    with np.errstate(over="ignore"):
        for low in range(0, len(data) + 1, _BLOCK):
            block = data[low:low + _BLOCK]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((block + np.uint64(1)) * powers[:len(block)], out=sums[1:])
            sums = sums * scale + total
            for points, out in ((starts, at_start), (ends, at_end)):
                a, b = np.searchsorted(points, (low, low + _BLOCK))
                out[a:b] = sums[points[a:b] - low]
            a, b = np.searchsorted(starts, (low, low + _BLOCK))
            undo[a:b] = inverses[starts[a:b] - low] * unscale
            total, scale, unscale = sums[-1], scale * step, unscale * unstep
        return (at_end - at_start) * undo


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of one text.

    Returns the hashes and the offset of each text in them.  Texts with fewer words have none.
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    n = max(len(hashes) - width + 1, 0)
    runs = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            runs = runs * np.uint64(BASES[1]) + hashes[k:k + n]
        runs = mix(runs)
    return runs[positions(first[:-1], counts)], bounds


def positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i]`` to ``starts[i] + counts[i]``, in order."""
    bounds = np.cumsum(counts) - counts
    return np.arange(int(np.sum(counts))) + np.repeat(starts - bounds, counts)

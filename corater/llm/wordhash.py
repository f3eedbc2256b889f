"""Words of whole texts as 64-bit hashes, computed with numpy over slices of an Arrow column.

A word is a maximal run of bytes of one class; ``A-Z`` count as ``a-z``.  Words never cross
texts.  The hash of a word is a polynomial of its bytes modulo 2^64, taken from prefix sums, then
mixed; equal words have equal hashes, and different ones differ but for a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words of digits, Latin letters and everything beyond ASCII: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
#: Words between white space: ``[^\x20\x09-\x0D]+``.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> _U(shift)
        x *= _U(factor)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2^64, kept between calls up to one slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), _U(base))
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``[start, end)`` from prefix sums of ``value * base**position``, free of the position."""
    inverse = powers(len(prefix), pow(_BASE, -1, 1 << 64))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values)), out=total[1:])
    return total


@dataclass
class Slice:
    """Whole texts next to each other: row numbers ``first..``, their bytes and where each text starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow column in slices of about ``limit`` bytes; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Slice(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """``hashes`` of all words of a slice in order; those of text ``i`` are ``bounds[i]:bounds[i+1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words(part: Slice, kind: np.ndarray = ALPHANUMERIC, stem: int = 0) -> Words:
    """The words of each text of a slice; with ``stem``, also the hashes of their first so many bytes."""
    inside = np.zeros(len(part.data) + 1, dtype=bool)
    inside[:-1] = kind[part.data]
    before = np.zeros(len(part.data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    edge = inside != before
    # two texts that touch: a word ends and another starts at the border
    border = part.offsets[1:-1]
    border = np.unique(border[inside[border] & before[border]])
    starts = np.flatnonzero(edge & inside)
    ends = np.flatnonzero(edge & before)
    if len(border):
        starts = np.sort(np.concatenate([starts, border]))
        ends = np.sort(np.concatenate([ends, border]))
    prefix = prefix_sums(_BYTES[_LOWER[part.data]])
    stems = range_hashes(prefix, starts, np.minimum(ends, starts + stem)) if stem else None
    return Words(range_hashes(prefix, starts, ends), np.searchsorted(starts, part.offsets), stems)


def grams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and the index of each one's first word."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _U(_BASE) + found.hashes[i:i + n]
    owner = found.text_of
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mix(total[first]), first


def hash_text(text: str, kind: np.ndarray = ALPHANUMERIC) -> np.ndarray:
    """Word hashes of one short text."""
    part = next(slices(pa.array([text])), None)
    return words(part, kind).hashes if part else np.empty(0, np.uint64)

"""Stretches of text that repeat themselves word by word, and texts with the repetitions taken out.

A *run* of period ``q`` is a stretch in which words ``q`` apart are equal, ``q`` is the smallest such
distance, it is at least ``2 * q`` and :data:`MIN_LENGTH` words long, and no word beside it goes on in the same way.

Runs are found on diagonals: a word and its earlier occurrence ``q`` words before lie on diagonal ``q``,
and a diagonal counts how many words in a row have matched.  One that ends with enough of them is a run.
To keep diagonals few, they are counted in blocks.  A run of period ``q`` needs at least ``q`` matches in a row, so
some whole aligned block of about ``q / 2`` words is among them; only earlier occurrences of such
blocks, and only some ``q`` words back, open or lengthen a diagonal.  That is at most four cells a word for each
doubling of the period, even for one word repeated throughout, and next to nothing in ordinary text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corater.llm.tables import texts
from corater.llm.wordhash import mix, prefix_sums, range_hashes

#: The least number of words in a run.
MIN_LENGTH = 12
#: Words of the first blocks: a run of any period up to 11 has a match of 6 words, which holds a whole block.
BLOCK = 3
#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20


def _matches(prefix: np.ndarray, one: np.ndarray, other: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``one`` and ``other`` on (or before them) are equal, up to ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        a, b = (one - middle, other - middle) if back else (one, other)
        equal = range_hashes(prefix, a, a + middle) == range_hashes(prefix, b, b + middle)
        low, high = np.where(open_ & equal, middle, low), np.where(open_ & ~equal, middle - 1, high)
    return low


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows ``text, start, length, period``, sorted in this order but by period before length.

    ``words`` are numbers, equal for equal words; those of text ``i`` are ``bounds[i]:bounds[i+1]``,
    and ``start`` counts from the first of them.
    """
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begin, end = bounds[:-1][text], bounds[1:][text]
    prefix = prefix_sums(mix(words.astype(np.uint64)))
    own = mix(text.astype(np.uint64))  # equal words of different texts have nothing in common
    at, size, nearest, found = np.arange(n), BLOCK, 1, []
    while True:
        # places whose next ``size`` words occur again in the same text, together and in order
        at = at[at + size <= end[at]]
        key = range_hashes(prefix, at, at + size) ^ own[at]
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        again = np.append(same, False) | np.insert(same, 0, False) if len(at) else np.zeros(0, dtype=bool)
        group = np.cumsum(np.insert(~same, 0, True))[:len(at)][again]
        at = at[order][again]
        if not len(at):
            break
        # cells: a block and each earlier occurrence of its words, ``nearest`` to ``4 * size - 1`` words back
        block = (at - begin[at]) % size == 0
        here, base = at[block], group[block] * n
        place = group * n + at
        first = np.searchsorted(place, base + np.maximum(here - 4 * size + 1, begin[here]))
        count = np.maximum(np.searchsorted(place, base + here - nearest, side="right") - first, 0)
        cell = np.repeat(here, count)
        earlier = at[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        lag = cell - earlier
        order = np.lexsort((cell, lag))
        cell, lag = cell[order], lag[order]
        # each cell lengthens its diagonal's match if the block before it matched as well
        fresh = np.ones(len(cell), dtype=bool)
        fresh[1:] = (np.diff(lag) != 0) | (np.diff(cell) != size) | (np.diff(text[cell]) != 0)
        opened = np.flatnonzero(fresh)
        closed = np.append(opened[1:], len(cell))[:len(opened)] - 1
        start, stop, lag = cell[opened], cell[closed] + size, lag[opened]
        # the words of half-matched blocks at both ends
        start = start - _matches(prefix, start, start - lag, np.minimum(size - 1, start - lag - begin[start]), back=True)
        stop = stop + _matches(prefix, stop, stop - lag, np.minimum(size - 1, end[start] - stop), back=False)
        length = stop - start + lag
        enough = length >= np.maximum(MIN_LENGTH, 2 * lag)
        start, lag = start[enough] - lag[enough], lag[enough]
        found.append(np.stack([text[start], start - begin[start], length[enough], lag]))
        at, size, nearest = np.sort(at), 2 * size, 4 * size
    runs = np.concatenate(found, axis=1).T if found else np.zeros((0, 4), dtype=np.int64)
    # a stretch of period q also matches at 2q, 3q, ..
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (np.diff(runs[:, :3], axis=0) != 0).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words a run contains after its first period."""
    first = bounds[runs[:, 0]] + runs[:, 1]
    depth = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(depth, first + runs[:, 3], 1)
    np.add.at(depth, first + runs[:, 2], -1)
    return np.cumsum(depth)[:-1] > 0


def _collapse(batches):
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            b, at = batch.slice(at, to - at), to
            split = [t.split() for t in b.column("text").cast(pa.binary()).to_pylist()]  # at the six ASCII blanks only
            numbers: dict[bytes, int] = {}
            words = np.array([numbers.setdefault(w, len(numbers)) for ws in split for w in ws], dtype=np.int64)
            bounds = np.cumsum([0, *map(len, split)])
            runs = find_runs(words, bounds)
            keep = ~repeated_words(runs, bounds)
            for i in np.unique(runs[:, 0]).tolist():
                split[i] = list(compress(split[i], keep[bounds[i]:bounds[i + 1]].tolist()))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], np.arange(len(b) + 1)).astype(np.int32)), fields)
            collapsed = pa.array([b" ".join(ws) for ws in split], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), lists, collapsed], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each whole text, and its words without what they repeat.

    Words are parted by ASCII blanks and compared case by case; ``runs`` has ``start`` (a word's number, from 0), ``length`` and
    ``period`` in words, by start and then period.  ``collapsed`` keeps a run's first period and joins words by one
    blank.  A null or blank text has no runs and an empty ``collapsed``.  Repeated rows give repeated
    results; rows without a ``doc_id`` are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(
        _collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")

"""Removing long passages that occur more than once anywhere in a corpus.

Every string of ``LENGTH`` bytes that starts at two places counts, within a document or across
documents.  Comparing all strings would shuffle the corpus many times over, so they are narrowed down:

1. Each string is represented by its least ``GRAM``-byte part (by hash).  Equal strings have equal
   parts, and neighbouring strings mostly share theirs, so there are about 70 times fewer of them.
2. A run of strings that share their part repeats as a whole if its bytes occur more than once.
3. Only runs whose part also occurs with other bytes around it are taken apart, one run for all that
   have equal bytes.  Their strings are first compared in bands of neighbours, by the bytes that all
   strings of a band have in common.  Bands that occur more than once are put next to each other in
   blocks, and the order of a block's suffixes brings equal strings together.  One of each kind is
   then hashed and counted over all blocks.

All counts are grouped by hash, with partial sums first, so a passage that a third of all documents
share is as cheap as a rare one, and of equal documents only one is taken apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.suffixorder import suffix_order
from corater.llm.tables import join, settle, texts
from corater.llm.wordhash import Slice, prefix_sums, range_hashes, slices

LENGTH, GRAM = 200, 64
#: Bands into which the strings around one part fall.
BANDS = 4
#: Bands whose suffixes are ordered at once.
BLOCK = 2000
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_U = np.uint64


def least_parts(part: Slice, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of strings of a slice that share their least part: text, first and last start, the part's place, hashes of part and run."""
    n = len(part.data) - gram + 1
    width = length - gram + 1
    if n < width:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    at = np.arange(n)
    prefix = prefix_sums(_BYTES[part.data])
    hashes = range_hashes(prefix, at, at + gram)
    # the hash's upper half, then the place from the end: of equal parts the last one counts
    least = hashes >> _U(32) << _U(32) | _U(0xFFFFFFFF) - at.astype(np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    text = np.searchsorted(part.offsets, np.arange(len(least)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(least)) + length <= part.offsets[text + 1])
    if not len(inside):
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    place, text = (_U(0xFFFFFFFF) - (least[inside] & _U(0xFFFFFFFF))).astype(np.int64), text[inside]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(inside)) - 1
    start = part.offsets[text[first]]
    runs = range_hashes(prefix, inside[first], inside[last] + length)
    return text[first], inside[first] - start, inside[last] - start, place[first] - start, hashes[place[first]], runs


def _parts(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches):
        for b in batches:
            for part in slices(b.column("text")):
                text, *places, grams, runs = least_parts(part, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(pa.array(text + part.first)), *(pa.array(p.astype(np.int32)) for p in places),
                     *(pa.array(h.view(np.int64)) for h in (grams, runs))],
                    names=["doc_id", "first", "last", "place", "gram", "run"])

    return docs.mapInArrow(run, "doc_id long, first int, last int, place int, gram long, run long")


def _within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ..`` for ``sizes[i]`` numbers, one row after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) - np.repeat(before - starts, sizes)


def _band_step(length: int, gram: int) -> int:
    """Most strings that one band has; all of them share ``length - step + 1`` bytes."""
    return -(-(length - gram + 1) // BANDS)


def _bands(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """The strings of ``runs`` (first and last start, place of the part) in bands of neighbours.

    ``common``: hash of bytes that all strings of such a band have; ``doc_id``, ``first``: the first
    string; ``around``: the bytes of all of them but the common ones; ``ahead``: how many of these come first.
    """
    step = _band_step(length, gram)
    shared = length - step + 1

    def run(batches):
        for b in batches:
            for part in slices(b.column("text")):
                prefix = prefix_sums(_BYTES[part.data])
                runs = b.column("runs").slice(part.first, len(part))
                text = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy())
                first, last, place = (runs.flatten().field(k).to_numpy() + part.offsets[text] for k in ("first", "last", "place"))
                for before in range(0, length - gram + 1, step):
                    low, high = np.maximum(first, place - before - step + 1), np.minimum(last, place - before)
                    own = low <= high
                    low, high, at = low[own], high[own], place[own] - before
                    common = range_hashes(prefix, at, at + shared)
                    pieces = np.stack([at - low, high + length - at - shared], axis=1).ravel()
                    ends = np.concatenate([[0], np.cumsum(pieces)[1::2]]).astype(np.int32)
                    around = part.data[_within(np.stack([low, at + shared], axis=1).ravel(), pieces)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(common.view(np.int64)), b.column("doc_id").take(pa.array(text[own] + part.first)),
                         pa.array((low - part.offsets[text[own]]).astype(np.int32)), pa.array((at - low).astype(np.int32)),
                         pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(ends), pa.py_buffer(around)])],
                        names=["common", "doc_id", "first", "ahead", "around"])

    return docs.select("doc_id", "text", "runs").mapInArrow(run, "common long, doc_id long, first int, ahead int, around binary")


def equal_strings(symbols: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All strings of ``length`` symbols inside texts that stand next to each other (``ends``), equal ones together.

    Returns their starts in the order of the suffixes there, and the places in it where another string
    begins.  Symbols are integers from 1.
    """
    at = np.arange(len(symbols))
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    apart = np.zeros(len(symbols) + len(ends), np.int64)  # a zero ends each text
    apart[at + text] = symbols
    start = np.full(len(apart), -1)
    start[at + text] = np.where(at + length <= ends[text], at, -1)
    start = start[suffix_order(apart)]
    start = start[start >= 0]
    new = np.ones(len(start), bool)
    if len(start) > 1:
        string = np.lib.stride_tricks.sliding_window_view(symbols, length)
        for k in range(1, len(start), 10_000):
            own = start[k:k + 10_000]
            new[k:k + 10_000] = (string[own] != string[start[k - 1:k - 1 + len(own)]]).any(axis=1)
    return start, np.flatnonzero(new)


def _strings(bands: DataFrame, length: int, gram: int) -> DataFrame:
    """``hash, n, places`` (``doc_id, first``) of the strings of ``bands``, equal ones of one block in one row.

    The common bytes of a band count as one symbol.
    """
    width = _band_step(length, gram)

    def run(batches):
        for b in batches:
            for at in range(0, len(b), BLOCK):
                part = b.slice(at, BLOCK)
                common, first, ahead = (part.column(c).to_numpy() for c in ("common", "first", "ahead"))
                around = part.column("around")
                ends = np.frombuffer(around.buffers()[1], np.int32)[around.offset:around.offset + len(part) + 1].astype(np.int64)
                data, ends = np.frombuffer(around.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]
                where = ends[:-1] + ahead
                symbols = np.insert(data.astype(np.int64) + 1, where, 257 + np.unique(common, return_inverse=True)[1])
                prefix = prefix_sums(np.insert(_BYTES[data], where, common.view(np.uint64)))
                ends += np.arange(len(ends))
                start, new = equal_strings(symbols, ends[1:], width)
                row = np.searchsorted(ends, start, side="right") - 1
                places = pa.StructArray.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array((first[row] + start - ends[row]).astype(np.int32))],
                    names=["doc_id", "first"])
                bounds = np.append(new, len(start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range_hashes(prefix, start[new], start[new] + width).view(np.int64)), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), places)], names=["hash", "n", "places"])

    return bands.select("common", "doc_id", "first", "ahead", "around").mapInArrow(
        run, "hash long, n long, places array<struct<doc_id: long, first: int>>")


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every text without the bytes that repeated strings of ``length`` bytes cover.

    Texts count as UTF-8 bytes, null as empty; strings never cross documents and are judged on the
    input.  One row per document (``doc_id`` is a unique 64-bit integer): ``doc_id, n_bytes, n_removed``;
    ``n_spans``: maximal removed runs; ``kept_bytes``: what remains (a cut may fall inside a character);
    ``kept_sha256``: its digest.
    """
    own = texts(docs)
    parts = settle(_parts(own, length, gram), "parts")
    # a part that occurs once has no repeated string around it
    often = settle(parts.groupBy("gram").agg(F.count("*").alias("n"), (F.min("run") != F.max("run")).alias("mixed"))
                   .where("n > 1").select("gram", "mixed"), "repeated-parts")
    found = settle(join(parts, often, "gram"), "runs")
    mixed = found.where("mixed")
    kinds = settle(mixed.groupBy("gram", "run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last", "place")).alias("one")),
                   "mixed-runs")
    apart = settle(kinds.select("one.*").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "place")).alias("runs")),
                   "runs-by-document")
    bands = settle(_bands(join(own, apart, "doc_id"), length, gram), "bands")
    shared = settle(bands.groupBy("common").agg(F.count("*").alias("n")).where("n > 1").select("common"), "shared-bands")
    strings = settle(_strings(join(bands, shared, "common"), length, gram), "strings")
    repeated = settle(strings.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash"), "repeated-strings")
    single = join(strings, repeated, "hash").select(F.explode("places").alias("at")).select(
        "at.doc_id", "at.first", F.col("at.first").alias("last"))
    copied = join(mixed, settle(kinds.where("n > 1").select("gram", "run"), "repeated-runs"), ["gram", "run"])
    whole = found.where("not mixed").select("doc_id", "first", "last").unionByName(copied.select("doc_id", "first", "last"))
    marks = (single.unionByName(whole).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    return join(own, settle(marks, "repeated-ranges"), "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")


def _cut(length: int):
    def run(batches):
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.slice(at, 500)
                rows = []
                for text, ranges in zip(part.column("text"), part.column("ranges")):
                    data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_py()) else np.empty(0, np.uint8)
                    edge = np.zeros(len(data) + 1, np.int64)
                    if ranges.values is not None:
                        first, last = (ranges.values.field(k).to_numpy() for k in ("first", "last"))
                        np.add.at(edge, first, 1)
                        np.add.at(edge, last + length, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = data[~gone].tobytes()
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])

    return run

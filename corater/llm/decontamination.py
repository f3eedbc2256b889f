"""Benchmark passages in a corpus, found with a positional inverted index.

The index is split by document: each of its rows is a segment of some thousand documents with the
sorted terms and, for each term, the positions at which it stands.  Building a segment and searching
it need nothing from any other segment, so neither step shuffles, and a phrase or document that is
very common cannot gather in one task.  A stored index serves any number of benchmarks.

A search goes from the rarest term of a phrase: its positions, less its place in the phrase, are the
possible starts, and the lists of the other terms cut them down, the next rarest first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import settle, texts, without
from corater.llm.wordhash import Slice, hash_text, slices, words

WINDOW = 13
#: Bytes of text in a segment of the index.
SEGMENT_BYTES = 4 << 20
#: Segments in a file of the stored index, which a task decodes at once.
SEGMENTS_PER_FILE = 8
#: Largest benchmark, in bytes of text, that is sent to every task.
BENCHMARK_BYTES = 256 << 20


def build_index(docs: DataFrame) -> DataFrame:
    """Positional postings of all words of ``docs``, one row per segment.

    ``doc_ids``; ``starts``: where each document's words begin, and the end; ``terms``: sorted word
    hashes; ``bounds``: where each term's postings begin, and the end; ``gaps``: the positions of each
    term, each as the distance from the one before.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segment(part: Slice, ids: pa.Array) -> pa.RecordBatch:
        found = words(part)
        order = np.argsort(found.hashes, kind="stable").astype(np.int32)
        terms, bounds = np.unique(found.hashes[order], return_index=True)
        gaps = np.diff(order, prepend=np.int32(0))
        gaps[bounds] = order[bounds]
        lists = (found.bounds.astype(np.int32), terms.view(np.int64), np.append(bounds, len(order)).astype(np.int32), gaps)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.to_pylist()], pa.list_(ids.type)), *(pa.array([x]) for x in lists)],
            names=["doc_ids", "starts", "terms", "bounds", "gaps"])

    def run(batches):
        for b in batches:
            for part in slices(b.column("text"), SEGMENT_BYTES):
                yield segment(part, b.column("doc_id").slice(part.first, len(part)))

    return texts(docs).mapInArrow(run, f"doc_ids array<{kind}>, starts array<int>, terms array<long>, "
                                       "bounds array<int>, gaps array<int>")


class Postings:
    """One segment's positions by term."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, gaps: np.ndarray):
        self.terms, self.bounds, self.gaps = terms, bounds, gaps
        self.read: dict[int, np.ndarray] = {}

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted term, -1 where the segment lacks it."""
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        return np.where(self.terms[at] == wanted, at, -1)

    def positions(self, at: int) -> np.ndarray:
        if at not in self.read:
            self.read[at] = np.cumsum(self.gaps[self.bounds[at]:self.bounds[at + 1]], dtype=np.int64)
        return self.read[at]


def phrase_starts(index: Postings, places: np.ndarray, slop: int = 0) -> np.ndarray:
    """Positions at which a phrase starts, each of its terms at most ``slop`` words out of place."""
    if (places < 0).any():
        return np.empty(0, np.int64)
    sizes = index.bounds[places + 1] - index.bounds[places]
    starts = None
    for i in np.argsort(sizes, kind="stable"):
        positions = index.positions(int(places[i])) - i
        if starts is None:
            starts = positions
            continue
        nearest = np.searchsorted(positions, starts - slop)
        inside = nearest < len(positions)
        starts = starts[inside][positions[nearest[inside]] <= starts[inside] + slop]
        if not len(starts):
            break
    return starts


def benchmark_windows(benchmark: DataFrame, window: int) -> list[tuple[str | None, np.ndarray]]:
    """``(item, word hashes)`` of every ``window`` consecutive words; a shorter item is one window."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of up to {BENCHMARK_BYTES}")
    found = {}
    for r in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").collect():
        terms = hash_text(r["text"]).view(np.int64)
        for i in range(max(1, len(terms) - window + 1) if len(terms) else 0):
            part = terms[i:i + window]
            found[r["item_id"], part.tobytes()] = part
    return [(item, part) for (item, _), part in found.items()]


def search(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 2) -> DataFrame:
    """Which documents of an index hold passages of a benchmark (``item_id, text``).

    A document word inside any occurrence of a window (``window`` consecutive words of an item, or a
    whole shorter item) is hit.  One row per document: ``doc_id, n_words, n_hit``, ``item_ids`` (sorted
    strings; the items of which a window occurs), ``near_item_ids`` (items of which a window occurs
    with each word up to ``slop`` places off, the exact ones included) and ``spans`` (first word and
    end of each run of hit words).  Null texts never match; items without an id count as hits but are not listed; an empty benchmark hits nothing.
    """
    phrases = benchmark_windows(benchmark, window)
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()

    def one(row: dict) -> pa.RecordBatch:
        starts, bounds = np.asarray(row["starts"]), np.asarray(row["bounds"])
        postings = Postings(np.asarray(row["terms"]).view(np.uint64), bounds, np.asarray(row["gaps"]))
        n, total = len(starts) - 1, int(starts[-1])
        cover = np.zeros(total + 1, dtype=np.int64)
        exact, near = [set() for _ in range(n)], [set() for _ in range(n)]
        phrases = shared.value if total else []
        lengths = np.array([len(p) for _, p in phrases], dtype=np.int64)
        every = postings.places(np.concatenate([p for _, p in phrases]).view(np.uint64)) if phrases else np.empty(0)
        for (item, _), end, size in zip(phrases, np.cumsum(lengths), lengths):
            places = every[end - size:end]
            if (places < 0).any():
                continue
            for limit, items in ((0, exact), (slop, near)):
                at = phrase_starts(postings, places, limit)
                at = at[at >= 0]
                doc = np.searchsorted(starts, at, side="right") - 1
                # the lists know nothing of where a document ends
                at, doc = at[at + size <= starts[doc + 1]], doc[at + size <= starts[doc + 1]]
                for d in np.unique(doc) if item is not None else ():
                    items[d].add(item)
                if not limit:
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + size, -1)
        hit = np.cumsum(cover[:-1]) > 0
        hits = np.concatenate([[0], np.cumsum(hit)])
        spans = []
        for a, b in zip(starts[:-1], starts[1:]):
            if hits[b] == hits[a]:
                spans.append([])
                continue
            own = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]])))
            spans.append([{"start": int(x), "end": int(y)} for x, y in zip(own[::2], own[1::2])])
        strings = pa.list_(pa.string())
        return pa.RecordBatch.from_arrays(
            [row["doc_ids"], pa.array(np.diff(starts).astype(np.int64)), pa.array(hits[starts[1:]] - hits[starts[:-1]]),
             pa.array([sorted(s) for s in exact], strings), pa.array([sorted(s) for s in near], strings),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["doc_id", "n_words", "n_hit", "item_ids", "near_item_ids", "spans"])

    def run(batches):
        for b in batches:
            for i in range(len(b)):
                yield one({c: b.column(c)[i].values for c in b.schema.names})

    return index.mapInArrow(run, f"doc_id {id_type}, n_words long, n_hit long, item_ids array<string>, "
                                 "near_item_ids array<string>, spans array<struct<start: long, end: long>>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """:func:`search` over all of ``docs`` with ``contaminated``: at least ``percent`` in a hundred words are hit."""
    found = search(settle(build_index(docs), "postings", SEGMENTS_PER_FILE), benchmark, window)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """``docs`` without the documents that :func:`contamination` marks."""
    return without(docs, contamination(docs, benchmark, window, percent).where("contaminated"), "contaminated")

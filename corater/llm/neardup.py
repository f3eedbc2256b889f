"""Near duplicates: an LSH forest of MinHash signatures proposes, full shingle sets decide.

* Documents with equal sets count as one from the start.
* The forest has ``TREES`` orders of the signatures.  In each, documents with a common prefix of at
  least ``DEPTH`` values form a region, and each is compared with its neighbours in the order, which
  have the longest prefixes in common.  In a crowded region that reaches as deep as is needed.
* Neighbours whose whole signatures are alike at ``LOOSE`` or more are joined into clusters.  That is
  far below the similarity asked for, so both ends of a real link are in one cluster.
* Inside a cluster the full sets are compared, all with all, in blocks of bounded size.  Blocks of a
  larger cluster share some documents, which ties their parts together.
* Whatever then is outside a cluster's main part finds its links by its rarest shingles: two sets that
  are alike enough always have one of them in common.  No link between two parts can be missed that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.components import components, least_reachable
from corater.llm.tables import join, settle, texts, without
from corater.llm.wordhash import SPACED, Slice, grams, mix, slices, words

SHINGLE = 5
PERCENT = 80
TREES, DEPTH, VALUES = 16, 4, 6
LOOSE = 0.62
#: Neighbours in an order, and first documents of its region, that each document is compared with.
NEIGHBOURS, FIRST = 12, 6
#: Documents, and shingles, of one block of a cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000
SHARED = 32
ORDER_ROWS = 200_000
#: Counters that tell rare shingles from common ones; those that share a counter only cost time.
COUNTERS = 1 << 20

_U = np.uint64
_SALTS = mix(np.arange(1, TREES * VALUES + 1, dtype=np.uint64)) | _U(1)


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice's texts in order (repeats included) and their bounds by text.

    A text of fewer words than ``size`` has its whole word sequence as one shingle; one without
    words has none.
    """
    found = words(part, SPACED)
    hashes, first = grams(found, size)
    bounds = np.searchsorted(first, found.bounds)
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        whole = np.array([int.from_bytes(blake2b(found.hashes[found.bounds[i]:found.bounds[i + 1]].tobytes(),
                                                 digest_size=8).digest()) for i in short], dtype=np.uint64)
        hashes = np.insert(hashes, bounds[short], whole)
        bounds = bounds + np.searchsorted(short, np.arange(len(bounds)))
    return hashes, bounds


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, key_a, key_b`` (of the set), ``signature`` (a byte a value), ``regions, orders`` (by tree)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    count = TREES * VALUES

    def run(batches):
        for b in batches:
            for part in slices(b.column("text")):
                hashes, bounds = shingle_sets(part, size)
                n = len(part)
                sizes, keys = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
                for i in range(n):
                    own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                    sizes[i] = len(own)
                    keys[0, i], keys[1, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
                full = np.flatnonzero(sizes)
                values = np.zeros((n, count), np.uint64)
                if len(full):
                    for k in range(count):
                        least = np.minimum.reduceat((hashes ^ _SALTS[k - 1]) * _SALTS[k], bounds[full])
                        values[full, k] = least >> _U(24)
                trees = values.reshape(n, TREES, VALUES)
                region = np.repeat(np.arange(1, TREES + 1, dtype=np.uint64)[None], n, axis=0)
                for d in range(DEPTH):
                    region = mix(region + trees[:, :, d])
                order = trees[:, :, DEPTH] >> _U(10) << _U(31) | trees[:, :, DEPTH + 1] >> _U(9)
                as_lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64()))
                marks = (values & _U(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(part.first, n), pa.array(sizes), pa.array(keys[0].view(np.int64)),
                     pa.array(keys[1].view(np.int64)), pa.array([m.tobytes() for m in marks], pa.binary()),
                     as_lists(region), as_lists(order)],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "signature", "regions", "orders"])

    return texts(docs).mapInArrow(run, f"doc_id {kind}, n_shingles long, key_a long, key_b long, signature binary, "
                                       "regions array<long>, orders array<long>")


def _neighbours(borders: bool):
    """Links that tie together like neighbours of sorted rows; with ``borders``, also rows of regions that another task may hold."""
    names = ["a", "b", "region", "signature"]

    def run(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        ids, region = rows["doc_id"].to_numpy(), rows["region"].to_numpy()
        marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        start = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
        first = np.repeat(start, np.diff(np.append(start, len(ids))))
        at = np.arange(len(ids))
        nodes, node = np.unique(ids, return_inverse=True)
        pairs = [np.empty((2, 0), np.int64)]
        for other in [*(at - i for i in range(1, NEIGHBOURS + 1)), *(first + i for i in range(FIRST))]:
            near = np.flatnonzero((other >= first) & (other < at))
            for k in range(0, len(near), 100_000):
                x, y = near[k:k + 100_000], other[near[k:k + 100_000]]
                alike = (marks[x] == marks[y]).mean(axis=1) >= LOOSE
                pairs.append(np.stack([node[x[alike]], node[y[alike]]]))
        root = least_reachable(len(nodes), *np.concatenate(pairs, axis=1))
        x = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[x]), pa.array(nodes[root[x]]), pa.nulls(len(x), pa.int64()),
                                          pa.nulls(len(x), pa.binary())], names=names)
        if borders:
            edge = np.flatnonzero(((region == region[0]) | (region == region[-1])) & (at - first < 2 * FIRST))
            yield pa.RecordBatch.from_arrays([pa.array(ids[edge]), pa.nulls(len(edge), pa.int64()), pa.array(region[edge]),
                                              pa.array([marks[i].tobytes() for i in edge], pa.binary())], names=names)

    return run


def candidate_links(signed: DataFrame) -> DataFrame:
    """``a, b``: neighbours in some order of the forest with alike signatures."""
    schema = "a long, b long, region long, signature binary"
    placed = signed.select("doc_id", "signature", F.explode(F.arrays_zip("regions", "orders")).alias("t")).select(
        "doc_id", "signature", F.col("t.regions").alias("region"), F.col("t.orders").alias("order"))
    shared = placed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1").select("region")
    crowded = settle(join(placed, settle(shared, "regions"), "region"), "forest")
    parts = -(-crowded.count() // ORDER_ROWS) or 1
    parts = max(parts, signed.sparkSession.sparkContext.defaultParallelism)
    found = settle(crowded.repartitionByRange(parts, "region", "order", "doc_id")
                   .sortWithinPartitions("region", "order", "doc_id")
                   .mapInArrow(_neighbours(True), schema), "neighbours")
    border = found.where("b is null").select(F.col("a").alias("doc_id"), "region", "signature")
    across = border.repartition("region").sortWithinPartitions("region", "doc_id").mapInArrow(_neighbours(False), schema)
    return found.where("b is not null").select("a", "b").unionByName(across.select("a", "b"))


def groups_of(batches, keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches sorted by ``keys``."""
    kept: list[pa.RecordBatch] = []
    last = None
    for b in batches:
        if not len(b):
            continue
        columns = [b.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *change], [*change, len(b)]):
            key = tuple(c[start] for c in columns)
            if key != last and kept:
                yield pa.Table.from_batches(kept)
                kept = []
            last = key
            kept.append(b.slice(start, end - start))
    if kept:
        yield pa.Table.from_batches(kept)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or not, by exact Jaccard similarity."""
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    shingle, every = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    holders, bounds = owner[order], np.searchsorted(every[order], np.arange(len(shingle) + 1))
    at = 0
    for i, size in enumerate(sizes):
        own, at = every[at:at + size], at + size
        counts = bounds[own + 1] - bounds[own]
        own, counts = own[counts > 1], counts[counts > 1]
        if not len(own):
            continue
        where = np.repeat(bounds[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(holders[where], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes + size - common))
        if len(roots := np.unique(root[near])) > 1:
            root[np.isin(root, roots)] = roots[0]
    return root


def _confirm(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that tie together what belongs together in each ``cluster, block``."""

    def run(batches):
        for group in groups_of(batches, ["cluster", "block"]):
            ids, once = np.unique(group["doc_id"].to_numpy(), return_index=True)
            sets = []
            for part in slices(group["text"].combine_chunks().take(pa.array(once))):
                hashes, bounds = shingle_sets(part, size)
                sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            root = linked(sets, percent)
            tied = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], names=["a", "b"])

    return (members.repartition("cluster", "block").sortWithinPartitions("cluster", "block")
            .select("cluster", "block", "doc_id", "text").mapInArrow(run, "a long, b long"))


def _shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """About how often each shingle occurs, by its remainder modulo ``COUNTERS``."""

    def run(batches):
        n = np.zeros(COUNTERS, np.int64)
        for b in batches:
            for part in slices(b.column("text")):
                n += np.bincount((shingle_sets(part, size)[0] % _U(COUNTERS)).view(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["at", "n"])

    found = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


def links_by_rare_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """All links ``a, b`` between ``outside`` documents and those of other components (``doc_id, text, component, outside``).

    With all shingles in one order, two sets of ``m`` and ``n`` that are alike enough have at least
    ``percent * (m + n) / (100 + percent)`` in common, so the first common one has as many places from
    it to the end of either set.  The order puts rare shingles first, which few documents share.
    """
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, size))

    def rarest(batches):
        for b in batches:
            for part in slices(b.column("text")):
                hashes, bounds = shingle_sets(part, size)
                rows, keys, left, sizes = [], [], [], []
                for i in range(len(part)):
                    own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                    n = len(own)
                    first = n - -(-percent * n // 100) + 1 if n else 0
                    keys.append(own[np.lexsort((own, counts.value[own % _U(COUNTERS)]))[:first]])
                    rows.append(np.full(first, part.first + i))
                    left.append(n - np.arange(first))
                    sizes.append(np.full(first, n))
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c).take(at) for c in ("doc_id", "component", "outside")),
                     pa.array(np.concatenate(keys).view(np.int64)), *(pa.array(np.concatenate(x).astype(np.int64)) for x in (left, sizes))],
                    names=["doc_id", "component", "outside", "shingle", "left", "size"])

    rare = settle(docs.mapInArrow(rarest, "doc_id long, component long, outside boolean, shingle long, left long, size long"), "rare")
    mine = rare.where("outside").select("shingle", *(F.col(c).alias(f"my_{c}") for c in ("doc_id", "component", "left", "size")))
    near = F.least("left", "my_left") * (100 + percent) >= (F.col("size") + F.col("my_size")) * percent
    pairs = join(mine, rare, "shingle").where(near & (F.col("component") != F.col("my_component"))).select(
        F.least("doc_id", "my_doc_id").alias("a"), F.greatest("doc_id", "my_doc_id").alias("b")).distinct()
    text = docs.select("doc_id", "text")
    both = join(settle(pairs, "rare-pairs"), text.toDF("a", "text_a"), "a")
    both = join(both, text.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def alike(batches):
        for b in batches:
            sets = []
            for c in ("text_a", "text_b"):
                sets.append([])
                for part in slices(b.column(c)):
                    hashes, bounds = shingle_sets(part, size)
                    sets[-1] += [np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
            near = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(common, *sets)]
            yield b.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(alike, "a long, b long")


def confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links on full sets among the documents of each cluster (``doc_id, cluster, n_shingles``)."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).select(
        "cluster", F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("s") / BLOCK_SHINGLES)).alias("blocks"), "n")
    clusters = join(clusters, settle(sizes, "cluster-sizes"), "cluster")
    members = settle(join(texts(docs), settle(clusters, "clusters"), "doc_id"), "members")
    own = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    large = members.where("blocks > 1")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    shared = large.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), "n") < SHARED).withColumn("block", everywhere)
    links = settle(_confirm(own.unionByName(shared), size, percent), "confirmed")
    if large.isEmpty():
        return links
    part = components(links)
    held = large.select("doc_id", "cluster").join(part.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "cluster", F.coalesce("component", "doc_id").alias("component"))
    held = settle(held, "parts")
    main = (held.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster")
            .agg(F.max(F.struct("n", "component"))["component"].alias("main")))
    outside = settle(held.join(settle(main, "main-parts"), "cluster").where("component <> main").select("doc_id"), "outside")
    touched = held.join(held.join(outside, "doc_id", "left_semi").select("cluster").distinct(), "cluster", "left_semi")
    touched = touched.join(outside.withColumn("outside", F.lit(True)), "doc_id", "left").select(
        "doc_id", "component", F.coalesce("outside", F.lit(False)).alias("outside"))
    rest = settle(join(large.select("doc_id", "text"), settle(touched, "touched"), "doc_id"), "rest")
    return links.unionByName(links_by_rare_shingles(rest, size, percent))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of documents tied by links of at least ``percent`` in a hundred Jaccard similarity.

    Sets are the distinct ``shingle``-word runs between white space, ``A-Z`` lower-cased; a shorter
    text is one run.  One row per document: ``doc_id`` (a unique 64-bit integer), ``n_shingles``,
    ``component_id`` (the smallest id of its group), ``kept`` (is it that one).  Texts without words
    and null texts have no shingles and stay alone.
    """
    signed = settle(signatures(docs, shingle), "signatures")
    full = signed.where("n_shingles > 0")
    copies = settle(full.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first")), "copies")
    firsts = join(full, copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    clusters = components(candidate_links(firsts)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = join(signed.select("doc_id", "n_shingles"), clusters, "doc_id")
    groups = components(confirmed_links(docs, clusters, shingle, percent)).withColumnRenamed("node", "first")
    named = settle(copies.join(groups, "first", "left").select("key_a", "key_b", F.coalesce("component", "first").alias("group")),
                   "groups")
    rows = join(full.select("doc_id", "n_shingles", "key_a", "key_b"), named, ["key_a", "key_b"]).select(
        "doc_id", "n_shingles", F.col("group").alias("component_id"))
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.unionByName(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    return without(docs, near_duplicates(docs, shingle, percent).where("not kept"), "near-copies")

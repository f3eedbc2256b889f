"""Connected components of a link table.

Links are tied up in pieces: a task takes up to ``PIECE`` links and gives each of their nodes one link
instead, to the smallest node that the piece leads to.  If a single piece holds all links, that is the result.
Otherwise the pieces are brought together by alternating large-star and small-star steps, whose
number grows with the logarithm of the number of nodes.  Each step is a stage table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import join, settle

#: Links that one task ties up at once.
PIECE = 1_000_000


def least_reachable(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``x, y`` lead to."""
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[x], root[y])
        np.minimum.at(root, x, least)
        np.minimum.at(root, y, least)
        root = root[root]
    return root


def _tied(links: DataFrame, pieces: int) -> DataFrame:
    """``links`` with each piece of them replaced by links to its smallest nodes."""
    most = PIECE if pieces > 1 else float("inf")

    def stars(rows: pa.Table) -> pa.RecordBatch:
        nodes, ends = np.unique(np.concatenate([rows["a"].to_numpy(), rows["b"].to_numpy()]), return_inverse=True)
        root = least_reachable(len(nodes), ends[:len(rows)], ends[len(rows):])
        tied = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], names=["a", "b"])

    def run(batches):
        held, rows = [], 0
        for b in batches:
            held.append(b)
            rows += len(b)
            if rows >= most:
                yield stars(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield stars(pa.Table.from_batches(held))

    return links.coalesce(pieces).mapInArrow(run, "a long, b long")


def _with_least(links: DataFrame) -> DataFrame:
    """``a, b`` with ``least``: the smallest neighbour of ``a``, or ``a`` itself."""
    least = settle(links.groupBy("a").agg(F.min("b").alias("m")), "least")
    return join(links, least, "a").withColumn("least", F.least("a", "m"))


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node it is linked with, directly or not) for links ``a, b``.

    Every node with a link to another one has a row; others have none.  Nodes are 64-bit integers.
    """
    current = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while (now := _state(current)) != before:
        before, pieces = now, -(-now[0] // PIECE)
        current = settle(_tied(current, max(1, pieces)), "tied")
        if pieces <= 1:
            break
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = settle(_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .where("a <> b").distinct(), "large-star")
        small = _with_least(large)
        current = settle(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .unionByName(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct(),
                         "small-star")
    roots = current.select(F.col("b").alias("a")).distinct().withColumn("b", F.col("a"))
    return current.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))

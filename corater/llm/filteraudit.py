"""How document filters interact: what each one removes, whatever the order in which they run.

A set of filters removes every document that fails at least one of them.  How many that are is
known for each of the ``2**n`` sets once documents are counted by the exact set of filters that
they fail.  Two such counts give every step of every order as a difference.

A filter's share over all orders is its Shapley value.  It follows from the potential of the game
"how many documents does this set remove" (Hart and Mas-Colell): the potential of a set is the mean,
over its members, of what the set removes and of the potentials without one member, and the share of
a filter is the potential of all filters less that without it.

Texts are read once, inside tasks.  After that only small rows are shuffled, and a part that holds
most documents is counted map-side.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import join, settle

#: The filters, in the order of their bits: too short, repetitive, shouting, markup, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
#: Percent of words that must be distinct, and of characters that may be capitals.
MIN_DISTINCT, MAX_CAPITALS = 50, 2
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = re.compile(rb"[#$%&*|]")
COPY = 1 << FILTERS.index("E")
#: Parts whose steps one output batch holds.
BATCH_PARTS = 50


def _judged(batches):
    """``doc_id, part, failed`` (bits of the filters that look at one text only) and ``digest`` of each text."""
    for b in batches:
        length = pc.utf8_length(b.column("text")).to_pylist()
        failed, digests = [], []
        for text, characters in zip(b.column("text").cast(pa.binary()), length):
            text = text.as_py()
            words = text.split()  # bytes split at the six ASCII blanks only
            capitals = len(text) - len(text.translate(None, CAPITALS))
            fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT * len(words),
                     100 * capitals > MAX_CAPITALS * characters, MARKUP.search(text) is not None)
            failed.append(sum(bit << i for i, bit in enumerate(fails)))
            digests.append(hashlib.blake2b(text, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("part"), pa.array(failed, pa.int32()),
                                          pa.array(digests, pa.binary())], names=["doc_id", "part", "failed", "digest"])


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed``: for each row of ``docs`` its source and the set of :data:`FILTERS` that it fails.

    A null text is empty and a null source is the part ``''``.  A document is a copy if a smaller
    ``doc_id`` has the same text; rows that share one ``doc_id`` are not copies of each other, and
    a row without a ``doc_id`` is never one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = settle(rows.mapInArrow(_judged, f"doc_id {kind}, part string, failed int, digest binary"), "filter-failures")
    # the join is by document: however many share a text, no key is frequent
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), F.lit(COPY)).otherwise(0)
    return (join(judged, first, ["doc_id", "digest"], "left")
            .select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed")))


def coalition_sums(counts: np.ndarray) -> np.ndarray:
    """From counts by exact set of failed filters (last axis) to what each set of filters removes."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets) != 0).astype(np.int64)


def shares(removed: np.ndarray, n: int) -> np.ndarray:
    """Each filter's removals summed over all ``n!`` orders, from the potentials of the sets of filters.

    Potentials are held times ``n!``, which every division below leaves whole.
    """
    potential = np.zeros_like(removed)
    for members in range(1, 1 << n):
        without = [members ^ 1 << i for i in range(n) if members >> i & 1]
        potential[..., members] = (factorial(n) * removed[..., members] + potential[..., without].sum(-1)) // len(without)
    every = (1 << n) - 1
    return np.stack([potential[..., every] - potential[..., every ^ 1 << i] for i in range(n)], axis=-1)


def interaction_audit(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``failed`` is as from :func:`failures`; ``labels`` has ``doc_id, quality, toxic``.  A document
    counts as good (toxic) if any of its labels says so.  Rows: ``part, filter_order, step`` (from 1), then counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail
    no other filter), ``good_lost``, ``toxic_lost`` and ``shapley``, the filter's removals summed over all orders.
    Without documents there are no parts and no rows.
    """
    n = len(filters)
    orders = list(permutations(range(n)))
    bit = np.array([1 << i for order in orders for i in order])
    before = np.array([sum(1 << i for i in order[:k]) for order in orders for k in range(n)])
    names = np.repeat(["".join(filters[i] for i in order) for order in orders], n)
    which = np.array([i for order in orders for i in order])
    step = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    every = (1 << n) - 1

    def audit(batches):
        for batch in batches:
            for at in range(0, len(batch), BATCH_PARTS):
                b = batch.slice(at, BATCH_PARTS)
                counts = np.zeros((3, len(b), 1 << n), dtype=np.int64)
                for row, sets in enumerate(b.column("sets").to_pylist()):
                    for s in sets:
                        counts[:, row, s["failed"]] = s["docs"], s["good"], s["toxic"]
                removed, good, toxic = games = coalition_sums(counts)
                gone, good_lost, toxic_lost = games[..., before | bit] - games[..., before]
                alone = removed[:, [every]] - removed[:, every ^ bit]
                columns = [counts[0].sum(-1)[:, None] - removed[:, before | bit], gone, removed[:, bit] - gone, alone,
                           good_lost, toxic_lost, shares(removed, n)[:, which]]
                yield pa.RecordBatch.from_arrays(
                    [b.column("part").take(pa.array(np.repeat(np.arange(len(b)), len(bit)))),
                     pa.array(np.tile(names, len(b))), pa.array(np.tile(step, len(b))), *(pa.array(c.ravel()) for c in columns)],
                    names=["part", "filter_order", "step", *COUNTS])

    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    number = lambda mark: F.count(F.when(F.col(mark), 1))
    sets = (join(failed, marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("docs"), number("good").alias("good"), number("bad").alias("toxic"))
            .groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets")))  # at most 2**n
    return sets.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

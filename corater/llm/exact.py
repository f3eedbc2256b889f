"""Exact duplicates by two passes over text digests with a Bloom filter between them.

The first pass counts how many digests fall into each cell of a Bloom filter; a digest that occurs
twice has a count of two or more in all of its cells.  The second pass looks every digest up.  The
few that are possibly repeated are shuffled and grouped; all others are known to be single and
pass straight through.

A filter has at most ``2**CELL_BITS`` cells.  Larger inputs are split by digest into as many slices
as are needed and go through one filter after another, so that neither the driver nor a task holds
more than one filter (32 MB), and the share of false candidates stays the same at any size.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import join, new_folder, settle, texts, without

CELL_BITS = 28
CELLS_PER_ROW = 16
HASHES = 3


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, text_sha256``: SHA-256 of the text with ``A-Z`` lower-cased; null counts as empty."""

    def run(batches):
        for b in batches:
            sums = [hashlib.sha256((t or "").encode("utf-8", "surrogatepass").lower()).hexdigest()
                    for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(sums, pa.string())],
                                             names=["doc_id", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, text_sha256 string")


def _cell(i: int, cells: int):
    """Cell ``i`` of a digest, from 15 hex digits (60 bits) of it."""
    return F.conv(F.substring("text_sha256", 1 + 15 * i, 15), 16, 10).cast("long") % cells


def possibly_repeated(sums: DataFrame, cells: int) -> DataFrame:
    """``sums`` with ``maybe``: false only where the digest certainly occurs once."""
    spark = sums.sparkSession
    places = [_cell(i, cells).alias(f"c{i}") for i in range(HASHES)]
    full = (sums.select(F.explode(F.array_distinct(F.array(*places))).alias("cell"))
            .groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
            .groupBy(F.shiftright("cell", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits")))
    filled = np.zeros(max(1, cells // 64), dtype=np.int64)
    rows = full.toArrow()  # at most cells / 64 rows
    filled[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(filled)

    def look_up(batches):
        bits = shared.value
        for b in batches:
            maybe = np.ones(len(b), dtype=bool)
            for i in range(HASHES):
                at = b.column(f"c{i}").to_numpy()
                maybe &= (bits[at >> 6] >> (at & 63)) & 1 == 1
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_sha256"), pa.array(maybe)],
                                             names=["doc_id", "text_sha256", "maybe"])

    kind = sums.schema["doc_id"].dataType.simpleString()
    return sums.select("*", *places).mapInArrow(look_up, f"doc_id {kind}, text_sha256 string, maybe boolean")


def exact_duplicates(docs: DataFrame, cell_bits: int = CELL_BITS) -> DataFrame:
    """Groups of equal texts (equal but for the case of ``A-Z``; null counts as empty).

    One row per document: ``doc_id, keep_id`` (the largest id of the group, which stays),
    ``group_size, kept, text_sha256``.  ``doc_id`` has to be unique and not null.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    rows = max(1, docs.count())
    slices = math.ceil(rows * CELLS_PER_ROW / (1 << cell_bits))
    cells = 1 << max(6, math.ceil(math.log2(rows * CELLS_PER_ROW / slices)))
    part = F.conv(F.substring("text_sha256", 50, 15), 16, 10).cast("long") % slices
    stored = new_folder(spark, "digests")
    digests(docs).withColumn("slice", part).write.partitionBy("slice").option("compression", "zstd").parquet(stored)
    sums = spark.read.schema("doc_id " + docs.schema["doc_id"].dataType.simpleString()
                             + ", text_sha256 string, slice long").parquet(stored)
    marked = new_folder(spark, "marked")
    for i in range(slices):
        found = possibly_repeated(sums.where(F.col("slice") == i).drop("slice"), cells)
        found.write.mode("append").option("compression", "zstd").parquet(marked)
    rows = spark.read.schema(found.schema).parquet(marked)
    maybe = rows.where("maybe")
    groups = settle(maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "groups")
    grouped = join(maybe, groups, "text_sha256", "left")
    single = rows.where("not maybe").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return grouped.unionByName(single).select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger ``doc_id`` repeats."""
    return without(docs, exact_duplicates(docs).where("not kept"), "copies")

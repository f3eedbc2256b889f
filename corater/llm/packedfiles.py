"""Packed training rows with their token ids, by best-fit-decreasing.

Lengths are placed from the longest to the shortest, each piece into the fullest row that still has
room for it.  A segment tree over the free space finds that row.  Rows with equal free space are
handled together, so the plan depends on the number of different lengths and not on the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.packing import CAPACITY, Run, pack, token_pieces
from corater.llm.tables import settle


class FreeSpace:
    """Segment tree over free space: how many groups of rows have exactly that much."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.groups = [0] * (2 * self.size)

    def add(self, free: int, n: int) -> None:
        at = free + self.size
        while at:
            self.groups[at] += n
            at >>= 1

    def least(self, wanted: int) -> int | None:
        """The smallest free space of at least ``wanted`` that any row has."""
        at = wanted + self.size
        if self.groups[at]:
            return wanted
        while at > 1:
            if not at & 1 and self.groups[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.groups[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Each piece, longest first, in the fullest row with room for it; ``counts``: pieces by length."""
    tree = FreeSpace(capacity)
    open_rows: dict[int, list[tuple[int, int]]] = {}
    runs, rows = [], 0

    def keep(free: int, first: int, n: int) -> None:
        if free and n:
            open_rows.setdefault(free, []).append((first, n))
            tree.add(free, 1)

    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free = tree.least(length)
            if free is None:
                free, first = capacity, rows
                n = -(-(count - rank) // (capacity // length))
                rows += n
            else:
                first, n = open_rows[free].pop()
                tree.add(free, -1)
            # a row that takes one piece is the fullest for the next one too, as long as it has room
            each = free // length
            placed = min(count - rank, n * each)
            runs.append((length, rank, placed, first, each, capacity - free))
            full, rest = divmod(placed, each)
            keep(free - each * length, first, full)
            if rest:
                keep(free - rest * length, first + full, 1)
            keep(free, first + full + (rest > 0), n - full - (rest > 0))
            rank += placed
    return runs


def packed_rows(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The token-id matrix of the whole corpus, one row per packed sequence.

    * ``sequence_id``, ``n_tokens``;
    * ``doc_ids``, ``pieces``: the document of each segment and which piece of it this is (documents
      longer than ``capacity`` are split without loss);
    * ``cumulative_lengths``: 0, then the end of each segment;
    * ``input_ids``: ``n_tokens`` little-endian unsigned 16-bit ids;
    * ``position_ids``: as many 16-bit positions, starting from 0 again at each segment.

    Null text is empty and still has its end id.  An empty table gives no rows.
    """
    pieces = settle(token_pieces(docs, tokenizer_file, capacity, with_ids=True), "token-pieces")
    placed = pack(pieces.select("doc_id", "piece", "length", "ids"), capacity, best_fit_decreasing)
    segment = F.struct("offset", "doc_id", "piece", "ids")
    rows = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(segment)).alias("s"))
    rows = rows.select("sequence_id", F.col("s.doc_id").alias("doc_ids"), F.col("s.piece").alias("pieces"),
                       F.col("s.ids").alias("ids"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def join_ids(batches):
        for b in batches:
            ends, ids, positions = [], [], []
            for parts in b.column("ids").to_pylist():
                lengths = [len(p) // 2 for p in parts]
                ends.append(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                ids.append(b"".join(parts))
                positions.append(np.concatenate([np.arange(n, dtype="<u2") for n in lengths]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column("sequence_id"), pa.array([int(e[-1]) for e in ends], pa.int64()), b.column("doc_ids"),
                 b.column("pieces"), pa.array(ends, pa.list_(pa.int32())), pa.array(ids, pa.binary()),
                 pa.array(positions, pa.binary())],
                names=["sequence_id", "n_tokens", "doc_ids", "pieces", "cumulative_lengths", "input_ids", "position_ids"])

    return rows.mapInArrow(join_ids, f"sequence_id long, n_tokens long, doc_ids array<{kind}>, pieces array<int>, "
                                     "cumulative_lengths array<int>, input_ids binary, position_ids binary")


def write_packed_rows(docs: DataFrame, path: str, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Write :func:`packed_rows` as Parquet files of binary rows at a new ``path`` and read them back."""
    rows = packed_rows(docs, tokenizer_file, capacity)
    rows.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)

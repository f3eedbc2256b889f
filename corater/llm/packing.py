"""Packing token sequences into rows of a fixed length, by minimum bin slack.

How many pieces there are of each length is all that a packing needs to know, and that is at most
``capacity`` numbers at any size of the corpus.  The plan is made from them on the driver; Spark
counts the lengths, numbers the pieces of each length and gives every piece its place.

Minimum bin slack fills one row after another: around the longest piece left, a subset-sum over a
bitset finds the fullest combination of the lengths that are left.  As long as they last, the same
combination stays the fullest, so it is taken for as many rows as possible at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corater.llm.tables import settle, texts
from corater.llm.wordtokens import default_file, load

CAPACITY = 4096
#: Ends every document.
END_ID = 1
#: Pieces of one length that one task numbers.
PART_ROWS = 10_000

#: Pieces ``first_rank .. first_rank+count-1`` of ``length``: ``per_row`` in each row from ``first_row`` on, the first at ``offset``.
Run = tuple[int, int, int, int, int, int]


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """The token ids of every whole text and the end id, cut into pieces only where longer than ``capacity``.

    ``doc_id, piece, start, length, ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and, if asked for, ``ids`` (little-endian unsigned 16-bit).  Null text is empty, so
    every document has a piece.
    """
    path = tokenizer_file or default_file()
    end = np.array([END_ID], dtype="<u4").tobytes()
    width = 4 * capacity

    def run(batches):
        encoder = load(path)
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                rows, ids = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    all_ids = encoder.encode(text) + end
                    for k, start in enumerate(range(0, len(all_ids), width)):
                        piece = all_ids[start:start + width]
                        rows.append((i, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                        if with_ids:
                            wide = np.frombuffer(piece, "<u4")
                            if wide.max() > 0xFFFF:
                                raise ValueError(f"token id {wide.max()} does not fit into 16 bits")
                            ids.append(wide.astype("<u2").tobytes())
                at_row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                out = [part.column("doc_id").take(pa.array(at_row)), pa.array(columns[0].astype(np.int32)),
                       *(pa.array(c) for c in columns[1:])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out, names = [*out, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(out, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                                  + ", ids binary" * with_ids)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many to take of each length (descending keys) so that the sum is the largest up to ``room``."""
    reach, within, steps = 1, (1 << (room + 1)) - 1, []
    for length, count in counts.items():
        count, batch = min(count, room // length), 1
        while count:
            take = min(batch, count)
            steps.append((length, take, reach))
            reach |= (reach << (take * length)) & within
            count, batch = count - take, batch * 2
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + take
            total -= take * length
    return taken


def minimum_slack(counts: dict[int, int], capacity: int) -> list[Run]:
    """Rows filled as full as possible around the longest piece left; ``counts``: pieces by length."""
    left = dict(sorted(counts.items(), reverse=True))
    used = dict.fromkeys(left, 0)
    runs, row = [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest({n: c for n, c in left.items() if c and n <= capacity - longest}, capacity - longest)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in taken.items()), 0
        for length, k in taken.items():
            runs.append((length, used[length], times * k, row, k, offset))
            offset += k * length
            used[length] += times * k
            left[length] -= times * k
            if not left[length]:
                del left[length]
        row += times
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY,
         plan: Callable[[dict[int, int], int], list[Run]] = minimum_slack) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its row of at most ``capacity`` tokens and its place there.

    ``pieces`` has ``doc_id, piece, length`` (1 to ``capacity``); no piece is dropped or cut, and the
    pieces of a row follow each other without gaps.  ``pieces`` is read several times: settle it first.
    """
    counted = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most ``capacity`` rows
    counts = {r["length"]: r["n"] for r in counted}
    runs = np.array(plan(counts, capacity), dtype=np.int64).reshape(-1, 6)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    parts = -(-sum(counts.values()) // PART_ROWS) or 1

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
                      .alias("before")))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = (dealt.withColumn("own", own).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("own") - 1).select(*pieces.columns, "rank"))

    names = pieces.columns

    def place(batches):
        top = int(runs[:, 1].max(initial=0)) + 1
        first = runs[:, 0] * top + runs[:, 1]
        for b in batches:
            length, rank = (b.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            key = length * top + np.minimum(rank, top - 1)
            run = runs[np.searchsorted(first, key, side="right") - 1]
            at = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in names), pa.array(run[:, 3] + at // run[:, 4]), pa.array(run[:, 5] + at % run[:, 4] * length)],
                names=[*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document of ``docs`` in as few rows of ``capacity`` tokens as the method finds.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    return pack(settle(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)

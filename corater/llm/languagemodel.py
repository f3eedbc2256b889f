"""Scoring documents by cross-entropy difference between two matched n-gram models.

One model is fitted to a target part of the corpus, the other to all of it.  Each has single words and
words given the one before (a text's end follows its last word), with one vocabulary, the same
smoothing (``SMOOTHING`` more occurrences of everything), and the larger corpus's counts scaled to the size of the
target's, so that the losses differ by content alone.  A document's score is its mean loss under the
target model less that under the background model: the lower, the more it is like the target.

All words and word pairs count, however rare.  A document is compared with the others only: its own
occurrences are taken off both models, as rare words would otherwise tell members of the target from
others by themselves.  What occurs in a single document therefore adds nothing to its score.

Words come first and pairs in ``PAIR_PARTS`` parts after them.  Each part is a passing table of what every document
has, from which the counts and then the documents' gains by them are worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import join, passing, settle, texts
from corater.llm.wordhash import Slice, mix, slices, words

#: Occurrences that everything has on top of those counted.
SMOOTHING = 1.0
#: Word pairs are counted in so many parts, one after the other, to need less disk.
PAIR_PARTS = 2
#: The key under which a document's number of words stands.
LENGTH = 0

_U = np.uint64


def text_grams(part: Slice, pairs: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, key and count of every different word of each text, or of the word pairs of one part, and its number of words."""
    found = words(part)
    keys, text = found.hashes, found.text_of
    if pairs is not None:
        after = np.append(keys[1:], _U(0))
        after[found.bounds[1:][found.counts > 0] - 1] = 0
        keys = mix(mix(keys) + after)
        own = np.flatnonzero(keys % _U(PAIR_PARTS) == pairs)
        keys, text = keys[own], text[own]
    _, at, n = np.unique(keys + mix(text), return_index=True, return_counts=True)
    at, n = (x[np.argsort(at)] for x in (at, n))  # text by text, which packs better
    return text[at], keys[at].view(np.int64), n, found.counts


def document_grams(known: DataFrame, pairs: int | None = None) -> DataFrame:
    """``doc_id, target, key, own``: how often each document has each of its words, or pairs of one part; under :data:`LENGTH` all words."""
    kind = known.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for b in batches:
            for part in slices(b.column("text")):
                text, key, own, length = text_grams(part, pairs)
                at = pa.array(part.first + np.concatenate([np.arange(len(part)), text]))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(at), b.column("target").take(at),
                     pa.array(np.concatenate([np.full(len(part), LENGTH), key])),
                     pa.array(np.concatenate([length, own]).astype(np.int32))], names=["doc_id", "target", "key", "own"])

    return known.select("doc_id", "target", "text").mapInArrow(run, f"doc_id {kind}, target int, key long, own int")


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """How much every document is like the ``target`` documents (``doc_id``, unique in ``docs``).

    One row per document: ``doc_id, n_words, target_loss, background_loss`` (nats, the mean over its
    words and word pairs) and ``score``, their difference.  Texts without words and null texts have
    losses and score null.  Without any target document the target model knows nothing and all losses
    are those of a uniform guess.
    """
    marked = settle(target.select("doc_id").distinct().withColumn("target", F.lit(1)), "targets")
    known = join(texts(docs), marked, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(0)))
    gains, lengths, vocabulary = None, None, 0
    for pairs in (None, *range(PAIR_PARTS)):
        with passing(document_grams(known, pairs), "grams") as stored:
            if pairs is None:
                lengths = settle(stored.where(F.col("key") == LENGTH).select("doc_id", "target", F.col("own").cast("long").alias("n_words")),
                                 "lengths")
                total, in_target = lengths.agg(F.coalesce(F.sum("n_words"), F.lit(0)),
                                               F.coalesce(F.sum(F.col("n_words") * F.col("target")), F.lit(0))).first()
                scale = in_target / max(1, total)  # the background as large as the target
            grams = stored.where(F.col("key") != LENGTH)
            counts = grams.groupBy("key").agg(F.sum("own").alias("n"), F.sum(F.col("own") * F.col("target")).alias("n_target"),
                                              F.count("*").alias("docs"))
            if pairs is None:
                counts = settle(counts, "words")
                vocabulary = counts.count()
            shared = settle(counts.where("docs > 1").drop("docs"), "counts")

            def gain(count: Column) -> Column:
                """What known occurrences take off the loss; a word is also what its next word depends on."""
                count = count / SMOOTHING
                return F.col("own") * (F.log1p(count) - (F.log1p(count / (vocabulary + 1)) if pairs is None else 0.0))

            # one row for each key: no partition of the counts can be much larger than the others
            rows = grams.join(shared.hint("shuffle_hash"), "key").select(
                "doc_id", gain(F.col("n_target") - F.col("own") * F.col("target")).alias("target_gain"),
                gain((F.col("n") - F.col("own")) * scale).alias("background_gain"))
            part = settle(rows.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in rows.columns[1:])), "gains")
            gains = part if gains is None else gains.unionByName(part)
    gains = settle(gains.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in gains.columns[1:])), "all-gains")

    def loss(size: Column, gain: str) -> Column:
        n = F.col("n_words")
        return F.when(n > 0, (F.log(size / SMOOTHING + vocabulary) + F.log(F.lit(vocabulary + 1.0)) - F.coalesce(gain, F.lit(0.0)) / n) / 2)

    return join(lengths, gains, "doc_id", "left").select(
        "doc_id", "n_words", loss(in_target - F.col("n_words") * F.col("target"), "target_gain").alias("target_loss"),
        loss((total - F.col("n_words")) * scale, "background_gain").alias("background_loss"),
    ).withColumn("score", F.col("target_loss") - F.col("background_loss"))

"""Jobs over a folder of tables: each reads its tables, applies an operator and returns the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.llm import (decontamination, exact, filteraudit, language, languagemodel, licenses, neardup, packedfiles, packing,
                         quality, repeats, subwords)
from corater.sources.tables import read_table


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, good``: labelled as of quality and not toxic."""
    labels = read_table(spark, folder, "labels").where("quality is not null or toxic is not null")
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.groupBy("doc_id").agg(F.min(good).alias("good"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which one of each group stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's part in its language."""
    return quality.quality_scores(read_table(spark, folder, "documents"), good_labels(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in rows of 4096."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as packed rows of token ids with segment ends and positions."""
    return packedfiles.packed_rows(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        "near_item_ids", "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)


def likeness_to_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document is like those labelled as good, by cross-entropy difference."""
    good = good_labels(spark, folder).where("good")
    return languagemodel.cross_entropy_difference(read_table(spark, folder, "documents"), good)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept_bytes")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, by source."""
    failed = filteraudit.failures(read_table(spark, folder, "documents"))
    return filteraudit.interaction_audit(failed, read_table(spark, folder, "labels"))


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = subwords.decode_ids(subwords.encode_texts(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))

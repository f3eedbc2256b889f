"""Jobs over raw rating files (the ``rating_lines`` table: path, offset, line).

Two file layouts are read:

* the batch job's input, ``ratings/*.dat`` at the top level, parsed by digit
  runs (the greatest rating of a user for an item wins);
* '::' files whose fourth field is a sequence number ordering repeated ratings
  (the greatest ``seq`` wins, null lowest, ties to the greater rating).

Jobs that must not lose data on a malformed line either fail with an error
naming the line, or set the line aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.formatting import bracket_line, text_lists, tuple_line
from corater.operators import cooccurrence as co
from corater.operators import preferences as pf
from corater.plans.recommend import prepared_matrix, rank_rated_items, recommend
from corater.session import work_folder
from corater.sources import lines as ln
from corater.sources.files import cut_lineage, materialize, write_lines
from corater.sources.tables import read_table


def rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_lines", ["path", "offset", "line"])


def select_lines_by_path(spark: SparkSession, root: str, pattern: str = r".*\.dat",
                         recursive: bool = False) -> DataFrame:
    """Lines of files whose whole path matches ``pattern``, optionally at any depth."""
    return ln.select_lines(rating_lines(spark, root), pattern, recursive)


def parse_lines_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the top-level '::' files; an unreadable line fails the query."""
    return ln.parse_strict(ln.top_level_rating_files(rating_lines(spark, root)), "delimited")


def parse_lines_digits(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of ``imports/`` and top-level ``ratings/*.dat`` by their first three digit runs."""
    lines = rating_lines(spark, root)
    picked = lines.where(F.col("path").startswith("imports/") | ln.top_level_dat_column())
    return ln.parse_strict(picked, "digits")


def validate_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line classified as 'delimited', 'digits' or 'bad', with the values read."""
    classified = ln.classify(rating_lines(spark, root))
    return classified.select("path", "offset", "status", "user_id", "item_id", "rating")


def rating_line_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, how many read as '::' rows, only by digit runs, or not at all."""
    classified = ln.classify(rating_lines(spark, root))
    return classified.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "delimited").alias("delimited"),
        F.count_if(F.col("status") == "digits").alias("digits"),
        F.count_if(F.col("status") == "bad").alias("bad"),
        F.count_if(F.length("line") == 0).alias("empty"),
    )


def ingest_rating_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All visible files to a typed ratings table; unreadable lines go to quarantine."""
    good, bad = ln.ingest(ln.visible(rating_lines(spark, root)))
    base = out or work_folder(spark, "ingested_lines", root)
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    return materialize(good, base + "/ratings")


def build_user_vectors_from_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage one of the batch job: user vectors from ``ratings/*.dat``, saved for later stages."""
    parsed = ln.parse_strict(ln.top_level_rating_files(rating_lines(spark, root)), "digits")
    vectors = pf.user_vectors(pf.greatest_ratings(parsed))
    return materialize(vectors, out or work_folder(spark, "user_vectors", root))


def recommend_from_lines(spark: SparkSession, root: str, out: str | None = None, k: int = 2) -> DataFrame:
    """The batch job end to end: ``ratings/*.dat`` to each user's top-k as text lines.

    Stage tables (user vectors, co-occurrence rows) are written to the work
    folder; an unreadable line fails the job before any output is written.
    """
    base = out or work_folder(spark, "batch_job", root)
    parsed = ln.parse_strict(ln.top_level_rating_files(rating_lines(spark, root)), "digits")
    vectors = materialize(pf.user_vectors(pf.greatest_ratings(parsed)), base + "/user_vectors")
    prefs, cooc = prepared_matrix(pf.split_user_vectors(vectors))
    materialize(co.cooccurrence_rows(cooc), base + "/cooccurrence")
    ranked = materialize(recommend(prefs, k), base + "/ranked")
    _write_bracket(ranked, base + "/recommendations")
    return ranked


def _write_bracket(ranked: DataFrame, path: str) -> None:
    lists = text_lists(ranked)
    write_lines(lists.select(bracket_line(F.col("user_id"), F.col("items")).alias("line")), path, replace=True)


def _seq_prefs(parsed: DataFrame) -> DataFrame:
    return pf.nonzero_prefs(parsed.select("user_id", "item_id", "rating", "seq"), order="seq")


def recommend_from_delimited_lines(spark: SparkSession, root: str, out: str | None = None,
                                   k: int = 2) -> DataFrame:
    """Flagship over '::' files where the newest ``seq`` of a repeated rating wins."""
    parsed = ln.parse_strict(ln.top_level_rating_files(rating_lines(spark, root)), "delimited")
    base = out or work_folder(spark, "delimited_recommendations", root)
    ranked = materialize(recommend(_seq_prefs(parsed), k), base + "/ranked")
    _write_bracket(ranked, base + "/text")
    return ranked


def recommend_from_ingested_lines(spark: SparkSession, root: str, out: str | None = None,
                                  k: int = 2) -> DataFrame:
    """Flagship over every readable line of every visible file; the rest is set aside."""
    base = out or work_folder(spark, "ingested_recommendations", root)
    good, bad = ln.ingest(ln.visible(rating_lines(spark, root)))
    bad.write.mode("overwrite").parquet(base + "/set_aside")
    return materialize(recommend(_seq_prefs(good), k), base + "/ranked")


def rank_rated_from_lines(spark: SparkSession, root: str, out: str | None = None, k: int = 2) -> DataFrame:
    """Own-item ranking from '::' files: top-k per user, written as tuple text.

    The text write refuses an existing folder; each run gets a fresh one unless
    ``out`` is given.
    """
    parsed = ln.parse_strict(ln.top_level_rating_files(rating_lines(spark, root)), "delimited")
    base = out or work_folder(spark, "own_item_text", root, fresh=True)
    ranked = materialize(rank_rated_items(parsed.select("user_id", "item_id", "rating"), k), base + "/ranked")
    lists = text_lists(ranked)
    path = base + "/out"
    write_lines(lists.select(tuple_line(F.col("user_id"), F.col("items")).alias("line")), path, replace=False)
    return ranked


def recommend_from_text_files(spark: SparkSession, folder: str, out: str, k: int = 2) -> DataFrame:
    """The batch job over real files: ``folder/ratings/*.dat`` in, recommendation lines at ``out``.

    Lines are read by digit runs; an unreadable one fails the job before anything is written.  An
    existing output is replaced.  Returns the written lines as ``line``.
    """
    lines = ln.top_level_rating_files(ln.read_lines(spark, folder, recursive=True))
    prefs = pf.drop_zeros(pf.greatest_ratings(ln.parse_strict(lines, "digits")))
    _write_bracket(cut_lineage(recommend(prefs, k)), out)
    return spark.read.text(out).withColumnRenamed("value", "line")

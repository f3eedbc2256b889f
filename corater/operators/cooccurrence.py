"""Item-by-item co-occurrence: how many users prefer both items.

``C(i, j)`` counts the users with non-zero current ratings of both ``i`` and
``j``; the matrix is symmetric and its diagonal is each item's rater count.
The bag variant counts raw rows instead: ``B(i, j) = sum_u n(u,i) * n(u,j)``.

Pairs are made by a self-join on ``user_id`` through :func:`block_join`, so a
user with very many items is spread over several tasks, and counted with a hash
aggregate whose partial step collapses each task's pairs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.skew import CELL_OUTPUT_BUDGET, attach_small, block_join, output_partitions
from corater.session import work_folder
from corater.sources.files import cut_lineage, write_rows


def _user_split_plan(rows: DataFrame, budget: int):
    """Split factors for users whose pair count exceeds one cell's budget."""
    block = max(1, int(budget ** 0.5))
    sizes = cut_lineage(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    total_pairs = sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    splits = sizes.where(F.col("n") > block).select(
        "user_id",
        F.ceil(F.col("n") / block).cast("int").alias("left_splits"),
        F.ceil(F.col("n") / block).cast("int").alias("right_splits"),
    )
    return splits, total_pairs


def weighted_pairs(rows: DataFrame, weight: str | None = None,
                   budget: int = CELL_OUTPUT_BUDGET, first: str = "true") -> DataFrame:
    """Every ordered pair of one user's items: ``user_id, item_id, other_item_id[, w, other_w]``.

    ``rows`` holds ``user_id, item_id`` (unique per user) and optionally a weight
    column carried to both sides of the pair.  A user with ``n`` items gives
    ``n * n`` rows, self-pairs included.  ``first`` is a condition on the rows that
    may be the first of a pair.
    """
    spark = rows.sparkSession
    cols = ["user_id", "item_id"] + ([weight] if weight else [])
    rows = rows.select(*cols)
    splits, total_pairs = _user_split_plan(rows, budget)
    left = rows.where(first)
    right = rows.withColumnRenamed("item_id", "other_item_id")
    if weight:
        right = right.withColumnRenamed(weight, "other_" + weight)
    return block_join(left, right, "user_id", "item_id", "other_item_id", splits,
                      output_partitions(spark, total_pairs))


def item_pairs(prefs: DataFrame) -> DataFrame:
    """``user_id, item_id, other_item_id`` for every ordered pair of a user's preferences."""
    return weighted_pairs(prefs.select("user_id", "item_id"))


def _both_orders(half: DataFrame) -> DataFrame:
    """Cells counted for ``item_id <= other_item_id`` only, given in both orders."""
    cell = F.struct("item_id", "other_item_id")
    mirrored = F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"))
    cells = F.when(F.col("item_id") == F.col("other_item_id"), F.array(cell)).otherwise(F.array(cell, mirrored))
    return half.select(F.explode(cells).alias("cell"), "count").select("cell.item_id", "cell.other_item_id", "count")


def pairs_with(rows: DataFrame, others: DataFrame, budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """``user_id, item_id, other_item_id``: each item of a user in ``rows`` with each of theirs in ``others``.

    ``others`` has ``user_id, other_item_id``; very active users are spread over several tasks.
    """
    rows, block = rows.select("user_id", "item_id"), max(1, int(budget ** 0.5))
    sizes = cut_lineage(rows.groupBy("user_id").agg(F.count("*").alias("n")).join(
        others.groupBy("user_id").agg(F.count("*").alias("m")), "user_id"))
    total_pairs = sizes.agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0
    splits = sizes.where(F.col("n") * F.col("m") > budget).select(
        "user_id", F.ceil(F.col("n") / block).cast("int").alias("left_splits"),
        F.ceil(F.col("m") / block).cast("int").alias("right_splits"))
    return block_join(rows, others, "user_id", "item_id", "other_item_id", splits, output_partitions(rows.sparkSession, total_pairs))


def cooccurrence_columns(prefs: DataFrame, items: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The cells of :func:`cooccurrence` whose ``other_item_id`` is among ``items``, and ``item_id`` among ``rows`` if given.

    Both are stored tables with ``item_id``.  Only pairs with such an item are made.
    """
    others = attach_small(prefs, items.select("item_id"), "item_id", "left_semi").select(
        "user_id", F.col("item_id").alias("other_item_id"))
    firsts = prefs if rows is None else attach_small(prefs, rows.select("item_id"), "item_id", "left_semi")
    return pairs_with(firsts, others).groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("count"))


# Most rated items whose pairs with each other are summed before they are shuffled.
HEAD_ITEMS = 1024


def popular_first(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """One stored row per user: ``items``, the most rated first, how many of them are among all users' ``head`` items,
    and with ``weight`` also ``weights`` in the same order.
    """
    rows = rows.dropna(subset=["user_id", "item_id"])
    raters = cut_lineage(rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters")))
    top = raters.orderBy(F.desc("raters")).limit(HEAD_ITEMS + 1).agg(F.count("*"), F.min("raters")).first()
    bound = top[1] if top[0] > HEAD_ITEMS else 0
    entry = F.struct((-F.col("raters")).alias("place"), "item_id", *([F.col(weight)] if weight else []))
    lists = rows.join(raters, "item_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(entry)).alias("list"), F.count_if(F.col("raters") > bound).alias("head"))
    weights = [F.col(f"list.{weight}").alias("weights")] if weight else []
    return cut_lineage(lists.select("user_id", F.col("list.item_id").alias("items"), *weights, "head"))


def pair_counts(rows: DataFrame, weight: str | None = None, budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """The cells of :func:`cooccurrence` with ``item_id <= other_item_id``, which stand for the mirrored ones too.

    With ``weight`` each pair counts as the product of its two weights.  ``rows`` is read twice.

    Most pairs occur once or twice, so summing them before the shuffle saves little.  Instead each item of a user is sent
    once, with the list of the user's more popular items: a few bytes a pair, and no item gets very many, as a
    popular one has few that are more popular.  Pairs of two ``head`` items repeat often and are summed first.  The items of
    a user with more than ``budget`` pairs are spread over several tasks.
    """
    lists, n, head = popular_first(rows, weight), F.size("items").cast("long"), F.col("head")
    total, late = lists.agg(F.sum(n * (n + 1) / 2), F.sum((n * (n + 1) - head * (head + 1)) / 2)).first()
    share = F.ceil(n * (n + 1) / (2 * budget)).cast("int")
    dealt = lists.withColumn("shares", share).withColumn("share", F.explode(F.sequence(F.lit(1), "shares"))).repartition(
        output_partitions(rows.sparkSession, total or 0), "user_id", "share")
    placed = dealt.select("*", F.posexplode("items").alias("place", "item_id")).where("place % shares = share - 1")
    up_to = [F.slice(c, F.lit(1), F.col("place") + 1).alias(c) for c in (["items", "weights"] if weight else ["items"])]

    def summed(lists: DataFrame) -> DataFrame:
        pairs = lists.select("*", F.posexplode_outer("items").alias("at", "other_item_id"))
        # an item that a user has in several rows pairs with itself in both orders
        times = F.when((F.col("item_id") == F.col("other_item_id")) & (F.col("at") < F.size("items") - 1), 2).otherwise(1)
        if weight:
            times = times * F.get("weights", F.col("at")) * F.get("weights", F.size("weights") - 1)
        return pairs.select("item_id", "other_item_id", times.alias("times")).groupBy("item_id", "other_item_id").agg(
            F.sum("times").alias("count"))

    often = summed(placed.where("place < head").select("item_id", *up_to))
    # all pairs of an item are in one partition, so they are summed without another shuffle
    seldom = summed(placed.where("place >= head").select("item_id", *up_to).repartition(
        output_partitions(rows.sparkSession, late or 0), "item_id"))
    return often.unionByName(seldom).select(
        F.least("item_id", "other_item_id").alias("item_id"), F.greatest("item_id", "other_item_id").alias("other_item_id"), "count")


def cooccurrence(prefs: DataFrame, store: bool = False) -> DataFrame:
    """``item_id, other_item_id, count``: users preferring both items, diagonal included.

    The matrix is symmetric: each pair is counted in one order, and the counts are mirrored.  With
    ``store`` the counts are written before that, for jobs that read the matrix several times.
    """
    half = pair_counts(prefs)
    if store:
        half = write_rows(half, work_folder(prefs.sparkSession, "matrix", fresh=True))
    return _both_orders(half)


def matrix_report(cooc: DataFrame) -> DataFrame:
    """One row about a stored matrix: ``cells, total, asymmetric, above_diagonal``.

    ``asymmetric`` counts the cells that differ from their mirrored cell, ``above_diagonal`` those greater than one of
    their two diagonal cells.  Rows and columns are first compared as a whole, by their greatest count and a 64-bit
    fingerprint, so only the cells of items that fail there are joined with others.
    """
    row = cooc.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("count").alias("total"), F.max("count").alias("most"),
        F.max(F.when(F.col("item_id") == F.col("other_item_id"), F.col("count"))).alias("diagonal"),
        F.bit_xor(F.xxhash64("other_item_id", "count")).alias("print"))
    column = cooc.groupBy(F.col("other_item_id").alias("item_id")).agg(
        F.max("count").alias("column_most"), F.bit_xor(F.xxhash64("item_id", "count")).alias("column_print"))
    items = cut_lineage(row.join(column, "item_id", "full_outer").withColumn("diagonal", F.coalesce("diagonal", F.lit(0))))
    odd = cut_lineage(items.where(~F.col("print").eqNullSafe(F.col("column_print")) | (
        F.greatest("most", "column_most") > F.col("diagonal"))).select("item_id", F.lit(True).alias("odd")))
    sizes = items.agg(F.sum("cells").alias("cells"), F.sum("total").alias("total"))
    if odd.isEmpty():
        return sizes.select("*", F.lit(0).alias("asymmetric"), F.lit(0).alias("above_diagonal"))
    cells = attach_small(attach_small(cooc, odd, "item_id"), odd.toDF("other_item_id", "odd_other"), "other_item_id").where(
        "odd or odd_other").select("item_id", "other_item_id", "count")
    mirrored = cells.toDF("other_item_id", "item_id", "mirror")
    diagonal = items.select("item_id", "diagonal")
    checked = (cells.join(mirrored, ["item_id", "other_item_id"], "left").join(diagonal, "item_id", "left")
               .join(diagonal.toDF("other_item_id", "other_diagonal"), "other_item_id", "left"))
    return sizes.crossJoin(checked.agg(
        F.count_if(~F.col("mirror").eqNullSafe(F.col("count"))).alias("asymmetric"),
        F.count_if(F.col("count") > F.least("diagonal", "other_diagonal")).alias("above_diagonal")))


def row_counts(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, n, total``: rows and rating sum per user and item (the bag view)."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def bag_cooccurrence(ratings: DataFrame) -> DataFrame:
    """``B(i, j) = sum_u n(u,i) * n(u,j)`` over raw rows: repeats multiply, zeros count.

    ``ratings`` is read once; like :func:`cooccurrence`, each pair is made in one order.
    """
    counts = cut_lineage(row_counts(ratings).select("user_id", "item_id", "n"))
    return _both_orders(pair_counts(counts, "n"))


def cooccurrence_rows(cooc: DataFrame) -> DataFrame:
    """One sparse row per item: ``neighbors`` = (other_item_id, count) sorted by other item.

    Lists of plain numbers take half the room of lists of pairs while they are shuffled.
    """
    columns = [F.collect_list(c).alias(c) for c in ("other_item_id", "count")]
    return cooc.groupBy("item_id").agg(*columns).select(
        "item_id", F.sort_array(F.arrays_zip("other_item_id", "count")).alias("neighbors"))


def explode_rows(rows: DataFrame) -> DataFrame:
    """Cells ``item_id, other_item_id, count`` of matrix rows stored as arrays."""
    cells = rows.select("item_id", F.explode("neighbors").alias("c"))
    return cells.select("item_id", "c.other_item_id", "c.count")

"""Scoring: the sparse product of user preferences with a co-occurrence matrix.

``S(u, j) = sum_i r(u,i) * C(i,j)``: every preference scales its item's matrix
row, and the partial products are summed per user and candidate.  The join on
``item_id`` is a :func:`block_join`: the blockbuster item (many raters, a long
row) is split into a grid of tasks, each bounded in output.  The sum has a
partial step in the join's own stage, so partial products are pipelined into
a hash aggregate and never written out whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators import block_product
from corater.operators.cooccurrence import row_counts
from corater.operators.ranking import top_k
from corater.operators.skew import CELL_OUTPUT_BUDGET, MAX_BROADCAST_ROWS, attach_small, block_join, output_partitions
from corater.sources.files import cut_lineage


def _item_split_plan(left: DataFrame, cooc: DataFrame, budget: int):
    """Split factors for items whose raters x row length exceed one cell's budget."""
    block = max(1, int(budget ** 0.5))
    raters = left.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    cells = cooc.groupBy("item_id").agg(F.count(F.lit(1)).alias("cells"))
    stats = cut_lineage(raters.join(cells, "item_id").withColumn("products", F.col("raters") * F.col("cells")))
    total = stats.agg(F.sum("products")).first()[0] or 0
    left_splits = F.ceil(F.col("raters") / block).cast("int")
    splits = stats.where(F.col("products") > budget).select(
        "item_id",
        left_splits.alias("left_splits"),
        F.ceil(F.col("products") / F.lit(budget) / left_splits).cast("int").alias("right_splits"),
    )
    return splits, total


def join_cooccurrence(ratings: DataFrame, cooc: DataFrame,
                      budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """Inner join of each rating row with every cell of its item's matrix row.

    ``ratings`` carries ``user_id, item_id, rating`` and any extra columns;
    ``cooc`` carries ``item_id, other_item_id, count``.  Ratings of items with no
    matrix row are dropped.  A popular item's ratings are told apart by all their
    columns, so even one user's many events on it go to several tasks.
    """
    spark = ratings.sparkSession
    cells = cooc.select("item_id", "other_item_id", "count")
    splits, total = _item_split_plan(ratings, cells, budget)
    return block_join(ratings, cells, "item_id", ratings.columns, "other_item_id", splits,
                      output_partitions(spark, total))


def partial_products(prefs: DataFrame, cooc: DataFrame) -> DataFrame:
    """``user_id, source_item_id, item_id, contribution = r(u,i) * C(i,j)``."""
    joined = join_cooccurrence(prefs.select("user_id", "item_id", "rating"), cooc)
    return joined.select(
        "user_id",
        F.col("item_id").alias("source_item_id"),
        F.col("other_item_id").alias("item_id"),
        (F.col("rating") * F.col("count")).alias("contribution"),
    )


# Sizing of the block-product grid: preferences one task may hold, matrix-row copies
# and partial products aimed at per task.
TASK_PREFS = 5_000_000
TASK_PRODUCTS = 50_000_000
TASK_COPIES = 4_000_000


def _user_split_plan(prefs: DataFrame, cells: DataFrame):
    """Per-user partial products and matrix totals.

    Returns (per-user products, number of preferences, total products, total
    cells, largest per-user products).
    """
    row_len = cut_lineage(cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("cells")))
    total_cells = row_len.agg(F.sum("cells")).first()[0] or 0
    per_user = cut_lineage(prefs.join(row_len, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cells").alias("products")))
    n_prefs, total, most = per_user.agg(F.sum("n"), F.sum("products"), F.max("products")).first()
    return per_user, n_prefs or 0, total or 0, total_cells, most or 0


def grid_shape(spark, n_prefs: int, total: int, total_cells: int, max_user_products: int):
    """(user partitions, column blocks, hot-user threshold) of the block product.

    User partitions only as many as preference memory needs, since every user
    partition needs its own copy of the popular matrix rows; parallelism and
    the per-task product bound come from column blocks, which split the matrix
    without copying it, as long as the preferences copied to them are no more than its cells.  A user whose products per column block still exceed
    the task bound is spread over several user partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    parts = max(1, math.ceil(n_prefs / TASK_PREFS))
    copies = min(parts * total_cells, total)
    # Enough cells to occupy every core, unless the copied preferences would outweigh the products.
    for_cores = min(math.ceil(cores / parts), max(1, total // max(n_prefs, 1)))
    # Preferences are copied to every block: more blocks than this, and their copies, which are about
    # twice as large, outweigh the matrix rows'.
    balanced = math.ceil(copies / max(2 * n_prefs, 1))
    blocks = max(math.ceil(copies / parts / TASK_COPIES), min(math.ceil(total / parts / TASK_PRODUCTS), balanced),
                 for_cores, 1)
    user_splits = math.ceil(max_user_products / blocks / TASK_PRODUCTS)
    return max(parts, user_splits), blocks, blocks * TASK_PRODUCTS


def routed(prefs: DataFrame, cells: DataFrame, budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """A copy of each preference for every column block ``jc`` in which its item has matrix cells, and no other.

    ``cells`` has ``item_id, other_item_id, jc``.  The list of blocks by item is broadcast only where
    its counted rows are few; beyond that, a popular item's preferences are spread over several tasks.
    """
    blocks = cut_lineage(cells.select("item_id", "jc").distinct())
    if blocks.count() <= MAX_BROADCAST_ROWS:
        return prefs.join(F.broadcast(blocks), "item_id")
    splits, total = _item_split_plan(prefs, blocks, budget)
    return block_join(prefs, blocks, "item_id", "user_id", "jc", splits, output_partitions(prefs.sparkSession, total))


def _grid(prefs: DataFrame, cooc: DataFrame, kernel, schema: str, budget: int, split_users: bool = True,
          factors: tuple[DataFrame, DataFrame] | None = None):
    """Runs a kernel on every grid cell; also whether any user's preferences are spread over several cells.

    ``prefs`` holds ``user_id, item_id, rating`` and what else the kernel needs.  Without ``split_users``
    the most active users are spread by column blocks only, and ``factors`` can be given: tables with
    ``user_id, factors`` and ``item_id, factors``, whose rows go to the grid cells that hold the user or the column.
    """
    spark = prefs.sparkSession
    columns = prefs.columns
    cells = cooc.select("item_id", "other_item_id", "count")
    per_user, n_prefs, total, total_cells, max_user = _user_split_plan(prefs, cells)
    parts, blocks, user_bound = grid_shape(spark, n_prefs, total, total_cells, max_user)
    if not split_users:
        blocks = max(blocks, math.ceil(max_user / TASK_PRODUCTS))
        user_bound = max(user_bound, max_user)
    hot = per_user.where(F.col("products") > user_bound).select(
        "user_id", F.ceil(F.col("products") / F.lit(user_bound)).cast("int").alias("splits"))
    copies_bound = min(parts * total_cells, total)

    splits = F.coalesce(F.col("splits"), F.lit(1))
    bucket = F.pmod(F.xxhash64("item_id"), splits)
    tagged = attach_small(prefs, hot, "user_id").select(
        *columns, splits.alias("splits"), F.pmod(F.xxhash64("user_id", bucket), F.lit(parts)).cast("int").alias("p"))
    cells = cells.withColumn("jc", F.pmod(F.xxhash64("other_item_id"), F.lit(blocks)).cast("int"))
    left = routed(tagged, cells, budget)
    if parts == 1:
        # One user partition needs every row: route the cells without copying them.
        copies = cells.withColumn("p", F.lit(0))
    else:
        needed = tagged.select("p", "item_id").distinct()
        row_splits, _ = _item_split_plan(needed, cells, budget)
        copies = block_join(needed, cells, "item_id", "p", "other_item_id", row_splits,
                            output_partitions(spark, min(copies_bound, total)))

    names, cell_names = [*columns, "splits"], ["item_id", "other_item_id", "count"]
    if factors:
        none, no_item = F.lit(None).cast("array<float>").alias("factors"), F.lit(0).cast("long")
        part = F.pmod(F.xxhash64("user_id", F.lit(0).cast("long")), F.lit(parts)).cast("int")
        left = left.select("user_id", "item_id", "rating", "splits", "p", "jc", none).unionByName(factors[0].select(
            "user_id", no_item.alias("item_id"), F.lit(0.0).alias("rating"), F.lit(1).alias("splits"), part.alias("p"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("jc"), "factors"))
        copies = copies.select(*cell_names, "p", "jc", none).unionByName(factors[1].select(
            no_item.alias("item_id"), F.col("item_id").alias("other_item_id"), no_item.alias("count"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("p"),
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("jc"), "factors"))
        names, cell_names = [*names, "factors"], [*cell_names, "factors"]

    def dealt(side: DataFrame, *names: str):
        """Each grid cell in a partition of its own, so that no task gets several by chance."""
        # fresh column identities: both sides descend from the same preferences
        fresh = [F.col(c).alias(c) for c in names]
        return side.select(*fresh, (F.col("p") * blocks + F.col("jc")).alias("cell")).repartitionById(
            parts * blocks, F.col("cell")).groupBy("cell")

    out = dealt(left, *names).cogroup(dealt(copies, *cell_names)).applyInPandas(kernel, schema)
    return out, max_user > user_bound


def _grid_scores(prefs: DataFrame, cooc: DataFrame, k: int | None, exclude_rated: bool,
                 budget: int, decimals: int | None = None) -> DataFrame:
    """``user_id, item_id, score`` from the block product (every score, or per-user top k)."""
    prefs = prefs.select("user_id", "item_id", "rating")
    kernel = block_product.kernel(block_product.block_scores, k, exclude_rated, decimals)
    out, spread = _grid(prefs, cooc, kernel, block_product.OUT_SCHEMA, budget)
    if not spread:
        return out.select("user_id", "item_id", "score")
    out = cut_lineage(out)  # read twice: users of one partition, and sums of those that are spread
    whole = out.where(~F.col("partial")).select("user_id", "item_id", "score")
    score = F.sum("score") if decimals is None else F.round(F.sum("score"), decimals)
    merged = (
        out.where(F.col("partial")).groupBy("user_id", "item_id").agg(score.alias("score"))
        .where(F.col("score") != 0)
    )
    if exclude_rated:
        merged = exclude_rated_items(merged, prefs)
    return whole.unionByName(merged)


def score_items(prefs: DataFrame, cooc: DataFrame, budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """``user_id, item_id, score``: ``S(u,j)`` for every candidate with a non-zero score.

    Computed by the block product (see :mod:`corater.operators.block_product`):
    preferences go to the grid cells (user partition, column block) that hold
    matrix cells of their items, and each grid cell accumulates its scores densely in one task.
    Already-rated items stay candidates; exact cancellations to 0 are left out.
    """
    return _grid_scores(prefs, cooc, None, False, budget)


# Matrix columns with the greatest counts, which are scored for every user before all others, and the cells
# up to which a matrix is scored in one go.
HEAD_COLUMNS = 256
ONE_GO_CELLS = 20_000_000


def top_scores(prefs: DataFrame, cooc: DataFrame, k: int = 2, exclude_rated: bool = False,
               budget: int = CELL_OUTPUT_BUDGET, decimals: int | None = None, head: int = HEAD_COLUMNS) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's k best non-zero scores, ties to the lower item.

    Each grid cell keeps only its per-user top k, so at most ``k`` rows per user
    and column block leave the tasks; the final ranking merges those.  With ``decimals``
    scores are rounded before they are ranked.

    In a large matrix the ``head`` columns with the greatest counts are scored first.  The others are
    scored only for users of whom one of them could still be among the k best (see :func:`settled_users`).
    With ``head=0`` all columns are scored at once, for matrices whose columns are much alike.
    """
    prefs, cells = prefs.select("user_id", "item_id", "rating"), cooc.select("item_id", "other_item_id", "count")
    if not head or cells.count() <= ONE_GO_CELLS:
        return top_k(_grid_scores(prefs, cells, k, exclude_rated, budget, decimals), k)
    greatest = cells.groupBy("other_item_id").agg(F.max(F.abs("count")).alias("most")).orderBy(F.desc("most")).limit(head)
    columns = F.broadcast(cut_lineage(greatest.select("other_item_id")))
    first, rest = (cells.join(columns, "other_item_id", how) for how in ("left_semi", "left_anti"))
    best = cut_lineage(top_k(_grid_scores(prefs, first, k, exclude_rated, budget, decimals), k))
    least = best.where(F.col("rank") == k).select("user_id", "score")
    open_prefs = cut_lineage(prefs.join(settled_users(least, prefs, rest, decimals), "user_id", "left_anti"))
    needed = attach_small(rest, cut_lineage(open_prefs.select("item_id").distinct()), "item_id", "left_semi")
    others = _grid_scores(open_prefs, needed, k, exclude_rated, budget, decimals)
    return top_k(best.select("user_id", "item_id", "score").unionByName(others), k)


def settled_users(least: DataFrame, prefs: DataFrame, cells: DataFrame, decimals: int | None = None) -> DataFrame:
    """``user_id`` of those for whom no column of ``cells`` can reach the score that ``least`` has for them.

    ``S(u,j) = sum_i r(u,i) C(i,j)`` is at most ``sum_i |r(u,i)| max_j |C(i,j)|``, which needs one number per matrix row.
    """
    most = cells.groupBy("item_id").agg(F.max(F.abs("count")).alias("most"))
    reach = prefs.join(most, "item_id").groupBy("user_id").agg(F.sum(F.abs("rating") * F.col("most")).alias("reach"))
    # sums of doubles are exact to far more than nine digits; rounding adds up to half a unit
    bound = F.coalesce("reach", F.lit(0.0)) * (1 + 1e-9) + (0.0 if decimals is None else 10.0 ** -decimals)
    return least.join(reach, "user_id", "left").where(bound < F.col("score")).select("user_id")


def best_candidates(prefs: DataFrame, cooc: DataFrame, users: DataFrame, items: DataFrame, k: int = 2,
                    budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """``user_id, item_id``: among others each user's k best unrated items by a factor model.

    Candidates are all items that co-occur with one that the user prefers.  ``users`` and ``items`` hold the model's
    ``factors`` by ``user_id`` and ``item_id``.  Candidates are found and compared in the grid cells, and each cell
    gives only its k best for each user, so the candidates themselves are never written.
    """
    reachable = prefs.select("user_id", "item_id", F.lit(1.0).alias("rating"))  # so that no score cancels out
    out, _ = _grid(reachable, cooc, block_product.kernel(block_product.best_by_factors, k), "user_id bigint, item_id bigint",
                   budget, split_users=False, factors=(users, items))
    return out


def target_cells(targets: DataFrame, prefs: DataFrame, cooc: DataFrame) -> DataFrame:
    """``user_id, target_item, rating, count``: each user's preferences with their items' cells for one target item.

    ``targets`` has one ``user_id, target_item`` row per user, so no more rows result than there are preferences.
    ``cooc`` is symmetric: only its cells with ``item_id <= other_item_id`` are read, and no others need be there.
    """
    cells = cooc.where("item_id <= other_item_id").select("item_id", "other_item_id", "count")
    asked = prefs.select("user_id", "item_id", "rating").join(targets.select("user_id", "target_item"), "user_id").select(
        "user_id", "target_item", "rating", F.least("item_id", "target_item").alias("item_id"),
        F.greatest("item_id", "target_item").alias("other_item_id"))
    return asked.join(cells, ["item_id", "other_item_id"]).select("user_id", "target_item", "rating", "count")


def target_ranks(targets: DataFrame, prefs: DataFrame, cooc: DataFrame, budget: int = CELL_OUTPUT_BUDGET) -> DataFrame:
    """``user_id, target_item, rank, unrated_rank``: where one item stands in each user's full ranking.

    ``rank`` is its place among all items with a non-zero score, ``unrated_rank`` that among items that the user
    does not prefer; both are null where the item's own score is 0.  Better items are counted in
    the grid cells: no ranking is sorted or stored.
    """
    scored = cut_lineage(target_cells(targets, prefs, cooc).groupBy("user_id", "target_item").agg(
        F.sum(F.col("rating") * F.col("count")).alias("target_score")).where("target_score != 0"))
    asked = cut_lineage(prefs.select("user_id", "item_id", "rating").join(scored, "user_id"))
    better, _ = _grid(asked, cooc, block_product.kernel(block_product.better_items), block_product.BETTER_SCHEMA, budget,
                      split_users=False)
    ahead = better.groupBy("user_id").agg(F.sum("better").alias("better"), F.sum("better_unrated").alias("better_unrated"))
    return targets.select("user_id", "target_item").join(ahead, "user_id", "left").select(
        "user_id", "target_item", (F.col("better") + 1).alias("rank"), (F.col("better_unrated") + 1).alias("unrated_rank"))


def summed_scores(prefs: DataFrame, cooc: DataFrame) -> DataFrame:
    """``S(u,j)`` by a plain join and sum: the plain form the block product must equal."""
    joined = prefs.select("user_id", "item_id", "rating").join(cooc.select("item_id", "other_item_id", "count"),
                                                               "item_id")
    sums = joined.groupBy("user_id", F.col("other_item_id").alias("item_id")).agg(
        F.sum(F.col("rating") * F.col("count")).alias("score"))
    return sums.where(F.col("score") != 0)


def score_rated_items(ratings: DataFrame) -> DataFrame:
    """Own-item scores ``A(u,i) = t(u,i) * sum_j B(i,j)`` for every item a user has rows for.

    ``sum_j B(i,j) = sum_v n(v,i) * N(v)`` with ``N(v)`` the user's row count, so
    no item pairs are needed and the job is linear in its input.  Zero scores
    are kept.  ``ratings`` is read once.
    """
    counts = cut_lineage(row_counts(ratings))
    per_user = counts.groupBy("user_id").agg(F.sum("n").alias("user_rows"))
    weights = (
        counts.join(per_user, "user_id")
        .groupBy("item_id")
        .agg(F.sum(F.col("n") * F.col("user_rows")).alias("row_sum"))
    )
    scored = counts.join(weights, "item_id")
    return scored.select("user_id", "item_id", (F.col("total") * F.col("row_sum")).alias("score"))


def item_profiles(rows: DataFrame, prefs: DataFrame) -> DataFrame:
    """Each matrix row with its raters: ``item_id, neighbors, raters``.

    A row with no raters keeps an empty list; preferences of items without a
    row are dropped (a left outer join from the rows).
    """
    raters = prefs.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("user_id", "rating"))).alias("raters")
    )
    joined = rows.join(raters, "item_id", "left")
    empty = F.array().cast("array<struct<user_id:bigint,rating:double>>")
    return joined.select("item_id", "neighbors", F.coalesce("raters", empty).alias("raters"))


def duplicate_matrix_rows(rows: DataFrame) -> DataFrame:
    """``item_id, rows``: items stored in more than one matrix row."""
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def exclude_rated_items(scores: DataFrame, prefs: DataFrame) -> DataFrame:
    """Scores of items the user does not already prefer (a left anti join)."""
    return scores.join(prefs.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def with_titles(ranked: DataFrame, titles: DataFrame) -> DataFrame:
    """Adds each item's trimmed catalog title, null when the item is not in the catalog."""
    names = titles.select("item_id", F.regexp_replace("title", r"^\s+|\s+$", "").alias("title"))
    return ranked.join(names, "item_id", "left")

"""Jobs over the typed rating feed (``rating_events``) and the item catalog.

Each job takes a session and the folder holding the tables, and returns a lazy
DataFrame.  Rules shared by all of them:

* copies of an event (same ``event_id``) count once;
* rows whose rating is null or NaN are ignored, other values are used as given;
* the current rating of a user for an item comes from the row with the greatest
  ``event_time``, ties to the greater rating; a current 0 means "not rated".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corater.functions.formatting import bracket_line, text_lists, tuple_line
from corater.operators import approx
from corater.operators.associations import association_rules
from corater.operators.best_items import best_items
from corater.operators import cooccurrence as co
from corater.operators import factorization as fz
from corater.operators import preferences as pf
from corater.operators.history import totals_before
from corater.operators.ranking import recommendation_lists, top_k
from corater.operators.scoring import (
    best_candidates, join_cooccurrence, partial_products, score_items, with_titles,
)
from corater.plans.recommend import prepared_matrix, rank_rated_items, recommend
from corater.session import work_folder
from corater.sources.files import cut_lineage, materialize, write_lines
from corater.sources.tables import RATING_EVENT_COLUMNS, read_table


def events(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "rating_events", columns)


def usable(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a usable rating; copies are harmless to 'latest' so they stay."""
    return pf.usable_ratings(events(spark, root, ["user_id", "item_id", "rating", "event_time"]))


def feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per event with a usable rating (for jobs that count rows)."""
    return pf.feed_ratings(events(spark, root))


def current_prefs(spark: SparkSession, root: str) -> DataFrame:
    return pf.nonzero_prefs(usable(spark, root))


def stored_prefs(spark: SparkSession, root: str) -> DataFrame:
    """:func:`current_prefs`, computed once for jobs that read them several times."""
    return cut_lineage(current_prefs(spark, root))


# --- preferences -----------------------------------------------------------

def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Current rating per user and item, withdrawals (0) kept."""
    return pf.latest_ratings(usable(spark, root))


def nonzero_prefs(spark: SparkSession, root: str) -> DataFrame:
    """Current non-zero preferences."""
    return current_prefs(spark, root)


def user_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One sorted sparse vector per user; empty when every current rating is 0."""
    return pf.user_vectors(pf.latest_ratings(usable(spark, root)))


def user_histories(spark: SparkSession, root: str) -> DataFrame:
    """Every usable rating of each user, repeats and zeros included."""
    return pf.user_histories(feed(spark, root))


def materialize_latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Latest ratings with their event time, saved as a stage table and read back."""
    latest = pf.latest_ratings(usable(spark, root), keep_order=True)
    return materialize(latest, work_folder(spark, "latest_ratings", root))


# --- co-occurrence -----------------------------------------------------------

def item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair of one user's preferred items, self-pairs included."""
    return co.item_pairs(stored_prefs(spark, root))


def cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Users preferring both items, per ordered item pair."""
    return co.cooccurrence(stored_prefs(spark, root))


def bag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurrence over raw rows: repeats multiply, zero ratings count."""
    return co.bag_cooccurrence(feed(spark, root))


def cooccurrence_rows(spark: SparkSession, root: str) -> DataFrame:
    """One sorted sparse matrix row per preferred item."""
    return co.cooccurrence_rows(co.cooccurrence(stored_prefs(spark, root)))


def item_rater_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users currently preferring each item (the matrix diagonal) and their rating sum."""
    return current_prefs(spark, root).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("raters"), F.sum("rating").alias("rating_sum")
    )


def similar_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each item's ``k`` most co-occurring other items."""
    cooc = co.cooccurrence(stored_prefs(spark, root))
    others = cooc.where(F.col("item_id") != F.col("other_item_id"))
    return top_k(others, k, group="item_id", item="other_item_id", score="count")


def cooccurrence_check(spark: SparkSession, root: str) -> DataFrame:
    """One-row sanity report of a rebuilt matrix against the preferences."""
    prefs, cooc = prepared_matrix(current_prefs(spark, root))
    per_user = prefs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pref_side = per_user.agg(F.sum("n").alias("prefs"), F.count("user_id").alias("users"),
                             F.sum(F.col("n") * F.col("n")).alias("square_sum"))
    items = prefs.select("item_id").distinct().agg(F.count("item_id").alias("items"))
    names = ["prefs", "users", "items", "cells", "total", "square_sum", "asymmetric", "above_diagonal"]
    values = {**pref_side.first().asDict(), **items.first().asDict(), **co.matrix_report(cooc).first().asDict()}
    row = [int(values[n] or 0) for n in names]
    schema = ", ".join(f"{n} bigint" for n in names)
    return spark.createDataFrame([row], schema)


def pair_fanout_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: preferences, item pairs and partial products the flagship will make."""
    prefs = stored_prefs(spark, root)
    row_len = co.cooccurrence(prefs).groupBy("item_id").agg(F.count(F.lit(1)).alias("row_cells"))
    joined = prefs.join(row_len, "item_id")
    out = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("row_cells").alias("products"))
    return out.select("user_id", "n", (F.col("n") * F.col("n")).alias("pairs"), "products")


# --- scoring and ranking -----------------------------------------------------

def partial_products_job(spark: SparkSession, root: str) -> DataFrame:
    """One contribution per user, rated item and neighbouring item."""
    prefs, cooc = prepared_matrix(current_prefs(spark, root))
    return partial_products(prefs, cooc)


def score_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Full recommendation scores, already-rated items included."""
    prefs, cooc = prepared_matrix(current_prefs(spark, root))
    return score_items(prefs, cooc)


def recommend_from_events(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Flagship: each user's k best items by co-occurrence-weighted latest rating."""
    return recommend(current_prefs(spark, root), k)


def top_k_scores(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Each user's k highest flagship scores."""
    return recommend(current_prefs(spark, root), k)


def recommend_excluding_rated(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Top-k among items the user does not currently prefer."""
    return recommend(current_prefs(spark, root), k, exclude_rated=True)


def recommend_capped_users(spark: SparkSession, root: str, m: int = 500, k: int = 2) -> DataFrame:
    """Flagship with each user's preferences limited to the ``m`` most recently rated.

    The cap bounds the pairs of very active users; ties in time go to the
    greater item id.  With ``m`` at least every user's count it equals the
    flagship.
    """
    latest = pf.drop_zeros(pf.latest_ratings(usable(spark, root), keep_order=True))
    order = Window.partitionBy("user_id").orderBy(F.col("event_time").desc(), F.col("item_id").desc())
    kept = latest.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= m)
    return recommend(kept.select("user_id", "item_id", "rating"), k)


def recommend_with_titles(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Flagship rows with each item's trimmed catalog title."""
    ranked = recommend(current_prefs(spark, root), k)
    titles = read_table(spark, root, "titles", ["item_id", "title"])
    return with_titles(ranked, titles).select("user_id", "rank", "item_id", "score", "title")


def recommendation_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top-2 recommendations as one ordered list."""
    return recommendation_lists(recommend(current_prefs(spark, root), 2))


def bracket_text_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top-2 per user as ``user<TAB>[item:score,item:score]``, written as text."""
    lists = text_lists(recommend(current_prefs(spark, root), 2))
    lines = lists.select("user_id", bracket_line(F.col("user_id"), F.col("items")).alias("line"))
    base = out or work_folder(spark, "bracket_text", root)
    lines = materialize(lines, base + "/lines")
    write_lines(lines, base + "/text", replace=True)
    return lines


def join_ratings_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Each usable event joined with every cell of its item's bag co-occurrence row."""
    rows = cut_lineage(feed(spark, root).select("event_id", "user_id", "item_id", "rating"))
    bag = co.bag_cooccurrence(rows)
    joined = join_cooccurrence(rows, bag)
    return joined.select("event_id", "user_id", "item_id", "rating", "other_item_id", "count")


def score_rated_items(spark: SparkSession, root: str) -> DataFrame:
    """Own-item scores of every item a user has rows for, zeros kept."""
    from corater.operators.scoring import score_rated_items as scored

    return scored(feed(spark, root))


def rank_rated_from_events(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Each user's k own items with the highest rating total times row sum."""
    return rank_rated_items(feed(spark, root), k)


def tuple_text_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top-2 own items per user as ``(user,(item,score) (item,score))``, written as text.

    The write refuses an existing folder, so each run gets a fresh one unless
    ``out`` is given.
    """
    ranked = rank_rated_items(feed(spark, root), 2)
    lists = text_lists(ranked)
    lines = lists.select("user_id", tuple_line(F.col("user_id"), F.col("items")).alias("line"))
    base = out or work_folder(spark, "tuple_text", root, fresh=True)
    lines = materialize(lines, base + "/lines")
    write_lines(lines, base + "/text", replace=False)
    return lines


# --- feed quality and activity -----------------------------------------------

def dedupe_rating_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per event id, nothing else dropped; written as a table and read back."""
    deduped = pf.dedupe_events(events(spark, root, RATING_EVENT_COLUMNS))
    return materialize(deduped, out or work_folder(spark, "deduped_events", root))


def validate_rating_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine rows with a null, NaN, out-of-range rating or an unknown item.

    The quarantined rows and the clean feed are both written; the quarantine is
    returned.
    """
    deduped = pf.dedupe_events(events(spark, root, RATING_EVENT_COLUMNS))
    known = read_table(spark, root, "titles", ["item_id"]).distinct().withColumn("_known", F.lit(True))
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), "null_rating")
        .when(F.isnan(r), "nan_rating")
        .when((r < 0) | (r > 5) | (F.pmod(r * 2, F.lit(1.0)) != 0), "out_of_range")
        .when(F.col("_known").isNull(), "unknown_item")
    )
    checked = deduped.join(known, "item_id", "left").withColumn("reason", reason)
    base = out or work_folder(spark, "validated_events", root)
    quarantine = materialize(
        checked.where(F.col("reason").isNotNull()).select("event_id", "user_id", "item_id", "rating", "reason"),
        base + "/quarantine",
    )
    clean = checked.where(F.col("reason").isNull()).select(*RATING_EVENT_COLUMNS)
    clean.write.mode("overwrite").parquet(base + "/clean")
    return quarantine


def item_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per item: users with a current rating, withdrawals, and the mean of the rest."""
    latest = pf.latest_ratings(usable(spark, root))
    nonzero = F.col("rating") != 0
    return latest.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("latest"),
        F.count_if(~nonzero).alias("withdrawn"),
        F.avg(F.when(nonzero, F.col("rating"))).alias("mean_rating"),
    )


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: rows, distinct items, zero rows, active period and current items."""
    rows = feed(spark, root)
    volume = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("rating") == 0).alias("zeros"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    latest = pf.latest_ratings(rows.select("user_id", "item_id", "rating", "event_time"))
    breadth = latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("rating") != 0).alias("current")
    )
    out = volume.join(breadth, "user_id")
    return out.select("user_id", "events", "items", "zeros", "first_event", "last_event", "current")


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of event time: events, those landing over a day late, and the worst delay."""
    rows = pf.dedupe_events(events(spark, root, ["event_id", "event_time", "ingest_time"]))
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    day_micros = 24 * 3600 * 1_000_000
    # from the instant itself, so that the session's time zone doesn't matter
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("event_time") / day_micros).cast("int"))
    return rows.groupBy(day.alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > day_micros).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def orphan_item_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated items missing from the catalog, with rows, users and first and last time."""
    rows = pf.dedupe_events(events(spark, root, ["event_id", "user_id", "item_id", "event_time"]))
    per_user = rows.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("lo"), F.max("event_time").alias("hi")
    )
    per_item = per_user.groupBy("item_id").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("users"),
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
    )
    titles = read_table(spark, root, "titles", ["item_id"])
    return per_item.join(titles, "item_id", "left_anti")


# --- sketches and latent factors --------------------------------------------

def approx_item_raters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters per item over all feed rows, from mergeable sketches."""
    rows = events(spark, root, ["item_id", "user_id"])
    return approx.distinct_estimate(rows, "item_id", "user_id", "raters_estimate")


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count, approximate median and 90th percentile of each item's current ratings."""
    return approx.quantiles(current_prefs(spark, root), "item_id", "rating", [0.5, 0.9], ["median", "p90"])


def als_recommend(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Top-k unrated items per user by a latent-factor model of the current ratings.

    Candidates are all items that co-occur with an item the user prefers and that the user has not
    rated; the model's predicted rating ranks them.
    """
    prefs = cut_lineage(current_prefs(spark, root))
    data = fz.IndexedRatings(prefs)
    model = fz.train(data.ratings)
    known = cut_lineage(data.ratings.select("user_id", "item_id", "rating"))
    candidates = best_candidates(known, co.cooccurrence(known, store=True), *fz.factors(model, data), k)
    scored = fz.predict(model, data.attach(candidates)).select(
        "user_id", "item_id", F.col("prediction").cast("double").alias("score")
    )
    return top_k(scored, k)


def als_rating_prediction(spark: SparkSession, root: str, test_percent: int = 10) -> DataFrame:
    """Accuracy of a factorization model on held-out current ratings, as a one-row report.

    A stable hash of (user, item) holds out ``test_percent`` percent of the
    preferences; the model is trained on the rest.  ``baseline_rmse`` is the
    error of predicting the training mean, for comparison.
    """
    prefs = cut_lineage(current_prefs(spark, root))
    data = fz.IndexedRatings(prefs)
    train_rows, test_rows = fz.held_out(data.ratings, test_percent)
    model = fz.train(train_rows)
    predicted = cut_lineage(fz.predict(model, test_rows))
    metrics = fz.accuracy(predicted)
    row = (train_rows.count(), test_rows.count(), predicted.count(), metrics["rmse"], metrics["mae"],
           fz.baseline_rmse(train_rows, test_rows))
    schema = ("train_rows bigint, test_rows bigint, predicted bigint, rmse double, mae double, "
              "baseline_rmse double")
    return spark.createDataFrame([row], schema)


def explain_recommendations(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Because you rated: the user's own ratings behind each recommended item, strongest first."""
    prefs = stored_prefs(spark, root)
    ranked = cut_lineage(best_items(prefs, k).select("user_id", "rank", "item_id"))
    cooc = co.cooccurrence_columns(prefs, cut_lineage(ranked.select("item_id").distinct()))
    own = prefs.select("user_id", F.col("item_id").alias("source_item_id"), "rating")
    cells = cooc.select(F.col("item_id").alias("source_item_id"), F.col("other_item_id").alias("item_id"), "count")
    # k rows per user meet the user's preferences: no more than k times the preferences
    reasons = ranked.join(own, "user_id").join(cells, ["source_item_id", "item_id"]).withColumn(
        "contribution", F.col("rating") * F.col("count"))
    order = Window.partitionBy("user_id", "rank").orderBy(F.desc("contribution"), "source_item_id")
    return reasons.select("user_id", "rank", "item_id", F.row_number().over(order).alias("reason"), "source_item_id",
                          "contribution")


def recommend_for_new_items(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Each user's best items among those first rated after the stored matrix was built.

    Only the matrix columns of new items are counted, from the users who rated one.
    """
    prefs = stored_prefs(spark, root)
    known = read_table(spark, root, "cooc_snapshot", ["item_id"]).distinct()
    return best_items(prefs, k, among=cut_lineage(prefs.select("item_id").distinct().join(known, "item_id", "left_anti")))


def core_preferences(spark: SparkSession, root: str, least: int = 5) -> DataFrame:
    """A dense data set for comparing recommenders: every user and every item left has at least ``least`` preferences."""
    return pf.dense_core(current_prefs(spark, root), least)


def item_association_rules(spark: SparkSession, root: str, percent: int = 2) -> DataFrame:
    """Users who prefer two items also prefer a third: how often, and how much more than others do."""
    return association_rules(current_prefs(spark, root), percent)


def rating_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Each non-zero rating with the number and mean of its user's and its item's ratings that had landed before it."""
    columns = ["event_id", "user_id", "item_id", "rating", "event_time", "ingest_time"]
    kept = cut_lineage(pf.drop_zeros(pf.usable_ratings(pf.dedupe_events(events(spark, root, columns)))))
    rows = kept.select("event_id", "user_id", "item_id", "rating", F.unix_micros("event_time").alias("at"))
    for key, name in (("user_id", "user"), ("item_id", "item")):
        facts = kept.select(key, F.unix_micros("ingest_time").alias("at"), F.col("rating").alias("value"))
        known = totals_before(rows, facts, key)
        mean = F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias(f"{name}_mean")
        rows = known.select(*rows.columns, F.col("n").cast("long").alias(f"{name}_ratings"), mean)
    return rows.drop("at")

"""Jobs without a fixed result: sketches against exact answers, ALS against a held-out baseline."""

import math

from pyspark.sql import functions as F

from conftest import rows_of
from corater.plans import events


def test_rater_estimates_are_exact_for_small_items(spark, tiny):
    est = dict(rows_of(events.approx_item_raters(spark, tiny)))
    feed = spark.read.parquet(f"{tiny}/rating_events.parquet")
    exact = dict(rows_of(feed.groupBy("item_id").agg(F.countDistinct("user_id"))))
    assert est.keys() == exact.keys()
    for item, n in exact.items():
        if n <= 100:
            assert est[item] == n
        else:
            assert abs(est[item] - n) <= 0.15 * n


def test_rating_quantiles_pick_the_exact_ranks_for_small_items(spark, tiny):
    prefs = events.current_prefs(spark, tiny)
    by_item = {}
    for _, item, rating in rows_of(prefs):
        by_item.setdefault(item, []).append(rating)
    for item, n, median, p90 in rows_of(events.approx_rating_quantiles(spark, tiny)):
        values = sorted(by_item[item])
        assert n == len(values)
        if n <= 100:
            assert median == values[math.ceil(0.5 * n) - 1] and p90 == values[math.ceil(0.9 * n) - 1]

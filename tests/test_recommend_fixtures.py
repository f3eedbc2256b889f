"""Small hand-made rating sets with worked-out results for both recommenders."""

import pytest

from conftest import rows_of
from corater.operators import cooccurrence as co
from corater.operators import preferences as pf
from corater.operators.scoring import score_items, score_rated_items
from corater.plans.recommend import rank_rated_items, recommend

SCHEMA = "user_id bigint, item_id bigint, rating double, seq bigint"

# Four users: 1 and 2 share items 10 and 20, 3 links 20, 30 and 40, 4 stands alone.
SMALL = [(1, 10, 5.0, None), (1, 20, 3.0, None), (2, 10, 4.0, None), (2, 20, 1.0, None), (2, 30, 2.0, None),
         (3, 20, 2.0, None), (3, 30, 5.0, None), (3, 40, 1.0, None), (4, 50, 4.0, None)]

# Repeats ordered by seq, withdrawals (0) and a tie between items 20 and 30 for user 2.
REPEATS = [(1, 10, 2.0, 1), (1, 10, 4.0, 2), (1, 20, 0.0, 3), (2, 10, 1.0, 4), (2, 20, 1.0, 5),
           (2, 30, 1.0, 6), (3, 30, 5.0, 7), (3, 30, 0.0, 8)]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, SCHEMA)


@pytest.fixture()
def repeats(spark):
    return spark.createDataFrame(REPEATS, SCHEMA)


def test_cooccurrence_of_small_set(small):
    prefs = pf.nonzero_prefs(small, order="seq")
    cells = {(i, j): c for i, j, c in rows_of(co.cooccurrence(prefs))}
    assert len(cells) == 15
    assert cells[(20, 20)] == 3 and cells[(10, 20)] == 2 and cells[(20, 40)] == 1 and cells[(50, 50)] == 1
    assert all(cells[(j, i)] == c for (i, j), c in cells.items())
    assert len(rows_of(co.item_pairs(prefs))) == 23


def test_scores_and_flagship_of_small_set(small):
    prefs = pf.nonzero_prefs(small, order="seq")
    scores = {(u, j): s for u, j, s in rows_of(score_items(prefs, co.cooccurrence(prefs)))}
    assert scores[(1, 10)] == 16 and scores[(1, 20)] == 19 and scores[(1, 30)] == 11 and scores[(1, 40)] == 3
    assert scores[(3, 20)] == 17 and scores[(4, 50)] == 4
    ranked = rows_of(recommend(prefs, 2))
    assert ranked == [(1, 1, 20, 19.0), (1, 2, 10, 16.0), (2, 1, 20, 15.0), (2, 2, 10, 12.0),
                      (3, 1, 20, 17.0), (3, 2, 30, 15.0), (4, 1, 50, 4.0)]


def test_own_item_ranking_of_small_set(small):
    scores = {(u, i): s for u, i, s in rows_of(score_rated_items(small))}
    assert scores[(1, 10)] == 25 and scores[(1, 20)] == 24 and scores[(3, 30)] == 30 and scores[(2, 20)] == 8
    assert rows_of(rank_rated_items(small, 2)) == [
        (1, 1, 10, 25.0), (1, 2, 20, 24.0), (2, 1, 10, 20.0), (2, 2, 30, 12.0),
        (3, 1, 30, 30.0), (3, 2, 20, 16.0), (4, 1, 50, 4.0)]


def test_repeats_zeros_and_ties(repeats):
    latest = pf.latest_ratings(repeats, order="seq")
    assert rows_of(pf.user_vectors(latest)) == [(1, ((10, 4.0),)), (2, ((10, 1.0), (20, 1.0), (30, 1.0))), (3, ())]
    prefs = pf.drop_zeros(latest)
    assert rows_of(recommend(prefs, 2)) == [(1, 1, 10, 8.0), (1, 2, 20, 4.0), (2, 1, 10, 4.0), (2, 2, 20, 3.0)]


def test_repeats_in_own_item_ranking(repeats):
    ranked = rows_of(rank_rated_items(repeats.select("user_id", "item_id", "rating"), 2))
    assert ranked == [(1, 1, 10, 54.0), (1, 2, 20, 0.0), (2, 1, 10, 9.0), (2, 2, 30, 7.0), (3, 1, 30, 35.0)]


def test_bag_cooccurrence_counts_repeats(repeats):
    cells = {(i, j): c for i, j, c in rows_of(co.bag_cooccurrence(repeats))}
    assert cells[(10, 10)] == 5 and cells[(10, 20)] == 3 and cells[(30, 30)] == 5 and cells[(20, 30)] == 1


def test_top_k_is_prefix_of_top_k_plus_one(small):
    prefs = pf.nonzero_prefs(small, order="seq")
    two = rows_of(recommend(prefs, 2))
    three = rows_of(recommend(prefs, 3))
    assert [r for r in three if r[1] <= 2] == two


def test_latest_zero_erases_earlier_rating(spark):
    rows = spark.createDataFrame([(1, 10, 5.0, 1), (1, 10, 0.0, 2), (1, 20, 0.0, 3), (1, 20, 3.0, 4)], SCHEMA)
    assert rows_of(pf.nonzero_prefs(rows, order="seq")) == [(1, 20, 3.0)]

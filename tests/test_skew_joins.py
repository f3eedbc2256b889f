"""Block joins must give exactly the plain join, whatever the split factors."""

import itertools
import random

import pytest

from pyspark.sql import functions as F

from conftest import rows_of
from corater.operators import block_product, scoring
from corater.operators import cooccurrence as co
from corater.operators.ranking import top_k
from corater.operators.scoring import join_cooccurrence, score_items


def _prefs(spark, seed=3):
    rng = random.Random(seed)
    # One very active user and one very popular item stand in for hot keys.
    rows = {(1, i, float(rng.randint(1, 5))) for i in range(60)}
    rows |= {(u, 7, 4.0) for u in range(2, 80)}
    rows |= {(rng.randint(2, 40), rng.randint(0, 90), float(rng.randint(1, 5))) for _ in range(300)}
    latest = {}
    for u, i, r in sorted(rows):
        latest[(u, i)] = r
    return spark.createDataFrame([(u, i, r) for (u, i), r in latest.items()], "user_id bigint, item_id bigint, rating double")


def _brute_pairs(rows):
    by_user = {}
    for u, i, _ in rows:
        by_user.setdefault(u, []).append(i)
    counts = {}
    for items in by_user.values():
        for a, b in itertools.product(items, items):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_split_pairs_equal_brute_force(spark):
    prefs = _prefs(spark)
    expected = _brute_pairs(rows_of(prefs))
    tiny_budget = co.weighted_pairs(prefs.select("user_id", "item_id"), budget=16)
    cells = {}
    for _, i, j in rows_of(tiny_budget):
        cells[(i, j)] = cells.get((i, j), 0) + 1
    assert cells == expected


@pytest.mark.parametrize("head", [0, 5, 1000])
@pytest.mark.parametrize("weight", [None, "n"])
def test_pairs_sent_as_lists_equal_brute_force(spark, monkeypatch, head, weight):
    monkeypatch.setattr(co, "HEAD_ITEMS", head)
    # made up for this test: some users have an item in several rows
    dice = random.Random(3)
    rows = [(dice.randrange(20), int(dice.paretovariate(0.6)) % 40, dice.randrange(1, 4)) for _ in range(300)]
    want = {}
    for (u, i, n), (v, j, m) in itertools.product(rows, rows):
        if u == v and i <= j:
            want[i, j] = want.get((i, j), 0) + (n * m if weight else 1)
    found = co.pair_counts(spark.createDataFrame(rows, "user_id bigint, item_id bigint, n bigint"), weight, budget=50)
    assert {(i, j): n for i, j, n in rows_of(found)} == want


def test_split_scoring_join_equals_plain_scores(spark):
    prefs = _prefs(spark)
    cooc = co.cooccurrence(prefs)
    split = join_cooccurrence(prefs, cooc, budget=25)
    plain = prefs.join(cooc, "item_id")
    cols = ["user_id", "item_id", "rating", "other_item_id", "count"]
    assert rows_of(split, cols) == rows_of(plain, cols)
    assert len(rows_of(score_items(prefs, cooc))) > 0


def test_one_users_events_on_a_popular_item_go_to_several_tasks(spark):
    events = spark.createDataFrame([(k, 1, 7, 3.0) for k in range(400)] + [(999, 2, 7, 1.0)],
                                   "event_id bigint, user_id bigint, item_id bigint, rating double")
    cooc = spark.createDataFrame([(7, j, 1) for j in range(50)], "item_id bigint, other_item_id bigint, count bigint")
    joined = join_cooccurrence(events, cooc, budget=400)
    per_task = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in per_task) == 401 * 50
    assert len(per_task) > 3 and max(r[1] for r in per_task) < 401 * 50 / 2


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_preferences_go_only_where_their_item_has_cells(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_ROWS", broadcast_rows)
    prefs = _prefs(spark)
    # item i has cells in the blocks below i % 6; items divisible by 6 have none
    cells = spark.createDataFrame([(i, 100 * i + n, j) for i in range(90) for j in range(i % 6) for n in range(3)],
                                  "item_id bigint, other_item_id bigint, jc int")
    want = sorted((u, i, r, j) for u, i, r in rows_of(prefs) for j in range(i % 6))
    found = scoring.routed(prefs, cells, budget=20)
    assert rows_of(found, ["user_id", "item_id", "rating", "jc"]) == sorted(want, key=repr)
    assert len(want) < prefs.count() * 5


def test_raw_row_pairs_multiply_and_read_their_input_once(spark, tmp_path):
    rows = [(1, 10, 1.0)] * 3 + [(1, 20, 0.0)] * 2 + [(2, 10, 2.0), (2, 30, 1.0)]
    spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double").write.parquet(str(tmp_path / "rows"))
    bag = co.bag_cooccurrence(spark.read.parquet(str(tmp_path / "rows")))
    assert rows_of(bag) == [(10, 10, 10), (10, 20, 6), (10, 30, 1), (20, 10, 6), (20, 20, 4), (30, 10, 1), (30, 30, 1)]
    assert "FileScan" not in bag._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("shape", [
    {"TASK_PREFS": 30, "TASK_PRODUCTS": 500, "TASK_COPIES": 10**9},
    {"TASK_PREFS": 10**9, "TASK_PRODUCTS": 400, "TASK_COPIES": 60},
])
@pytest.mark.parametrize("dense_fill, dense_cells", [(0, 1), (1.5, 10**6), (10**6, 10**6)])
def test_block_product_equals_plain_sum(spark, monkeypatch, shape, dense_fill, dense_cells):
    # no, some and all matrix rows laid out densely
    monkeypatch.setattr(block_product, "DENSE_FILL", dense_fill)
    monkeypatch.setattr(block_product, "DENSE_CELLS", dense_cells)

    prefs = _prefs(spark, seed=11)
    cooc = co.cooccurrence(prefs)
    want = rows_of(scoring.summed_scores(prefs, cooc))
    # Tiny task bounds force hot-user splits, several user partitions or many column blocks.
    for name, value in shape.items():
        monkeypatch.setattr(scoring, name, value)
    assert rows_of(scoring.score_items(prefs, cooc, budget=8)) == want
    got_top = rows_of(scoring.top_scores(prefs, cooc, 3, budget=8))
    assert got_top == rows_of(top_k(scoring.summed_scores(prefs, cooc), 3))
    excluded = scoring.exclude_rated_items(scoring.summed_scores(prefs, cooc), prefs)
    assert rows_of(scoring.top_scores(prefs, cooc, 2, exclude_rated=True, budget=8)) == rows_of(top_k(excluded, 2))


@pytest.mark.parametrize("exclude", [False, True])
def test_columns_scored_for_some_users_only_lose_no_recommendation(spark, monkeypatch, exclude):
    monkeypatch.setattr(scoring, "ONE_GO_CELLS", 0)
    rows = rows_of(_prefs(spark, seed=5)) + [(200, 500, 1.0), (201, 7, -1.0), (202, 7, 5.0), (202, 8, -6.0)]
    prefs = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    cooc = co.cooccurrence(prefs)
    scores = scoring.summed_scores(prefs, cooc)
    want = rows_of(top_k(scoring.exclude_rated_items(scores, prefs) if exclude else scores, 2))
    assert rows_of(scoring.top_scores(prefs, cooc, 2, exclude, head=3)) == want


def test_users_are_settled_only_below_what_other_columns_can_reach(spark):
    prefs = spark.createDataFrame([(u, 1, 2.0) for u in (1, 2, 3)], "user_id bigint, item_id bigint, rating double")
    cells = spark.createDataFrame([(1, 5, 3), (1, 6, 2)], "item_id bigint, other_item_id bigint, count bigint")
    # item 5 scores 6 for everybody: an equal score may still lose to a lower item id
    least = spark.createDataFrame([(1, 5.0), (2, 6.0), (3, 7.0)], "user_id bigint, score double")
    assert rows_of(scoring.settled_users(least, prefs, cells)) == [(3,)]


def test_preferences_are_not_copied_more_often_than_the_matrix_has_cells(spark):
    prefs, cells = 1_000_000, 40_000_000
    parts, blocks, _ = scoring.grid_shape(spark, prefs, 40_000_000_000, cells, 30_000_000)
    assert parts * blocks * prefs <= max(cells, prefs * spark.sparkContext.defaultParallelism)

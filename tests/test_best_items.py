"""Best items found from some matrix columns only, against the whole product."""

import pytest

from conftest import rows_of
from corater.operators import best_items as bi
from corater.operators import block_product
from corater.operators import cooccurrence as co
from corater.operators import scoring
from corater.operators.ranking import top_k
from test_skew_joins import _prefs


@pytest.mark.parametrize("exclude", [False, True])
def test_best_items_need_only_some_columns_of_the_matrix(spark, monkeypatch, exclude):
    monkeypatch.setattr(bi, "WHOLE_PAIRS", 0)
    monkeypatch.setattr(bi.column_blocks, "__defaults__", ((3, 12),))
    made = []
    count = co.cooccurrence_columns
    monkeypatch.setattr(bi, "cooccurrence_columns", lambda *a: made.append(count(*a)) or made[-1])
    # made up for this test: users with one rare item, and negative and cancelling ratings
    rare = [(200, 500, 1.0), (201, 7, -1.0), (202, 7, 5.0), (202, 8, -6.0)]
    prefs = spark.createDataFrame(rows_of(_prefs(spark, seed=5)) + rare, "user_id bigint, item_id bigint, rating double")
    cooc = co.cooccurrence(prefs)
    scores = scoring.summed_scores(prefs, cooc)
    want = rows_of(top_k(scoring.exclude_rated_items(scores, prefs) if exclude else scores, 2))
    assert rows_of(bi.best_items(prefs, 2, exclude)) == want
    assert len(made) == 3 and sum(cells.count() for cells in made) <= cooc.count()


def test_only_candidates_are_ranked(spark, monkeypatch):
    monkeypatch.setattr(bi, "WHOLE_PAIRS", 0)
    monkeypatch.setattr(bi.column_blocks, "__defaults__", ((3, 12),))
    prefs = _prefs(spark, seed=5)
    among = prefs.select("item_id").distinct().where("item_id % 3 = 1")
    scores = scoring.summed_scores(prefs, co.cooccurrence(prefs)).where("item_id % 3 = 1")
    assert rows_of(bi.best_items(prefs, 2, among=among)) == rows_of(top_k(scores, 2))
    assert bi.best_items(prefs, 2, among=among.where("false")).isEmpty()


def test_columns_are_dealt_by_number_of_raters(spark):
    raters = spark.createDataFrame([(1, 9), (2, 7), (3, 7), (4, 2), (5, 1), (6, 1)], "item_id bigint, raters bigint")
    assert bi.column_blocks(raters, (2, 4)) == [7, 2, 1]
    assert bi.column_blocks(raters, (100,)) == [1]
    assert bi.column_blocks(raters.where("false")) == []


class Ranked(Exception):
    """Raised where a job ranks its users' items."""


def test_workers_need_no_copy_of_the_package(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(block_product, "kernel", lambda function, *_: sent.append(function) or (lambda prefs, rows: prefs))
    cells = spark.createDataFrame([(1, 1, 1)], "item_id bigint, other_item_id bigint, count bigint")
    bi.narrow_scores(spark.createDataFrame([(1, 1, 1.0)], "user_id bigint, item_id bigint, rating double"), cells, 2)
    # the code of this module is sent along with its functions
    assert [f.__module__ for f in sent] == [block_product.__name__]


@pytest.mark.parametrize("places_per_product", [0, 10**9])
@pytest.mark.parametrize("exclude", [False, True])
def test_stored_matrix_is_read_and_not_counted_again(spark, monkeypatch, exclude, places_per_product):
    monkeypatch.setattr(bi, "WHOLE_PAIRS", 0)
    monkeypatch.setattr(bi.column_blocks, "__defaults__", ((3, 12),))
    monkeypatch.setattr(bi, "PLACES_PER_PRODUCT", places_per_product)
    monkeypatch.setattr(bi, "cooccurrence_columns", None)
    if not places_per_product:
        monkeypatch.setattr(bi, "top_scores", None)  # few products are summed by a join
    prefs = _prefs(spark, seed=5)
    cooc = co.cooccurrence(prefs, store=True)
    scores = scoring.summed_scores(prefs, cooc)
    want = rows_of(top_k(scoring.exclude_rated_items(scores, prefs) if exclude else scores, 2))
    assert rows_of(bi.best_items(prefs, 2, exclude, matrix=cooc)) == want

"""Jobs that use the co-occurrence matrix without keeping, joining or listing more of it than they need."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from corater.operators import cooccurrence as co
from corater.operators import scoring
from corater.operators.ranking import top_k

CELLS = "item_id bigint, other_item_id bigint, count bigint"


def refuse(*_, **__):
    raise AssertionError("not needed here")


def test_report_counts_the_cells_that_break_the_laws(spark):
    cells = [(1, 1, 2), (2, 2, 1), (1, 2, 1), (2, 1, 3), (3, 3, 1), (3, 1, 1), (4, 5, 1), (5, 4, 1), (5, 5, 1), (6, 6, 9)]
    found = co.matrix_report(spark.createDataFrame(cells, CELLS)).first().asDict()
    assert found == {"cells": 10, "total": 21, "asymmetric": 3, "above_diagonal": 3}


def test_report_joins_no_cells_of_a_sound_matrix(spark, monkeypatch):
    monkeypatch.setattr(co, "attach_small", refuse)
    cells = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (1, 2, 1), (2, 1, 1)], CELLS)
    assert tuple(co.matrix_report(cells).first()) == (4, 5, 0, 0)


def test_own_item_scores_read_the_ratings_once(spark, tmp_path):
    rows = [(1, 10, 2.0), (1, 10, 3.0), (2, 10, 1.0)]
    spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double").write.parquet(str(tmp_path / "r"))
    scored = scoring.score_rated_items(spark.read.parquet(str(tmp_path / "r")))
    assert not scored.inputFiles()
    assert rows_of(scored) == [(1, 10, 25.0), (2, 10, 5.0)]


@pytest.mark.parametrize("task_prefs", [5_000_000, 60])
def test_best_candidates_of_a_factor_model(spark, monkeypatch, task_prefs):
    monkeypatch.setattr(scoring, "TASK_PREFS", task_prefs)  # the lower one deals users out to several parts
    dice, k = random.Random(5), 2
    rated = {(u, u % 5 * 10 + dice.randrange(12)) for u in range(40) for _ in range(6)}
    users = {u: [dice.random(), dice.random()] for u, _ in rated}
    items = {i: [dice.random(), dice.random()] for _, i in rated}
    prefs = spark.createDataFrame([(u, i, 1.0) for u, i in rated], "user_id bigint, item_id bigint, rating double")
    factors = (spark.createDataFrame(list(side.items()), f"{key} bigint, factors array<float>")
               for side, key in ((users, "user_id"), (items, "item_id")))
    found = scoring.best_candidates(prefs, co.cooccurrence(prefs), *factors, k)
    score = F.udf(lambda u, i: sum(a * b for a, b in zip(users[u], items[i])), "double")
    best = top_k(found.withColumn("score", score("user_id", "item_id")), k).select("user_id", "rank", "item_id")

    of_user = {u: {i for v, i in rated if v == u} for u in users}
    want = []
    for u, own in of_user.items():
        near = set().union(*(theirs for theirs in of_user.values() if theirs & own)) - own
        order = sorted(near, key=lambda i: -sum(a * b for a, b in zip(users[u], items[i])))
        want += [(u, n + 1, i) for n, i in enumerate(order[:k])]
    assert rows_of(best) == sorted(want, key=repr)


def test_copied_preferences_do_not_outweigh_the_matrix(spark):
    prefs, cells = 1_000_000, 400_000_000
    parts, blocks, _ = scoring.grid_shape(spark, prefs, 400_000_000_000, cells, 30_000_000)
    assert 2 * parts * blocks * prefs <= cells

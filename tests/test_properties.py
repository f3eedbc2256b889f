"""Laws of the co-occurrence matrix and the scores on random rating sets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of
from corater.operators import cooccurrence as co
from corater.operators import preferences as pf
from corater.operators.scoring import score_items, score_rated_items

ratings = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 8), st.sampled_from([0.0, 0.5, 1.0, 3.0, 5.0]), st.integers(0, 5)),
    min_size=1, max_size=30,
)
SCHEMA = "user_id bigint, item_id bigint, rating double, seq bigint"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings)
def test_matrix_laws(spark, rows):
    prefs = pf.nonzero_prefs(spark.createDataFrame(rows, SCHEMA), order="seq")
    plist = rows_of(prefs)
    cells = {(i, j): c for i, j, c in rows_of(co.cooccurrence(prefs))}
    for (i, j), c in cells.items():
        assert cells[(j, i)] == c
        assert c <= min(cells[(i, i)], cells[(j, j)])
    per_user = {}
    for u, _, _ in plist:
        per_user[u] = per_user.get(u, 0) + 1
    assert sum(cells.values()) == sum(n * n for n in per_user.values())
    brute = {}
    for u, i, r in plist:
        for (a, b), c in cells.items():
            if a == i:
                brute[(u, b)] = brute.get((u, b), 0) + r * c
    got = {(u, j): s for u, j, s in rows_of(score_items(prefs, co.cooccurrence(prefs)))}
    assert got == {k: v for k, v in brute.items() if v != 0}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings)
def test_linear_own_item_scores_equal_the_quadratic_form(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("user_id", "item_id", "rating")
    bag = {(i, j): c for i, j, c in rows_of(co.bag_cooccurrence(df))}
    n, t = {}, {}
    for u, i, r, _ in rows:
        n[(u, i)] = n.get((u, i), 0) + 1
        t[(u, i)] = t.get((u, i), 0) + r
    expected = {(u, i): t[(u, i)] * sum(c for (a, _), c in bag.items() if a == i) for (u, i) in n}
    assert {(u, i): s for u, i, s in rows_of(score_rated_items(df))} == expected


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings)
def test_partitioning_does_not_change_results(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    a = rows_of(co.cooccurrence(pf.nonzero_prefs(df, order="seq")))
    b = rows_of(co.cooccurrence(pf.nonzero_prefs(df.repartition(5).orderBy("rating"), order="seq")))
    assert a == b

"""Evaluation, features, cores, associations and text neighbours against plain Python over small invented tables."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from corater.operators.cooccurrence import pairs_with
from corater.plans import events

START = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """An invented feed with repeats, withdrawals, equal times, late arrivals and unusable ratings."""
    r, rows = random.Random(4), []
    for k in range(420):
        at = START + datetime.timedelta(hours=r.randrange(60))
        item = r.choice([1, 1, 2, 2, 3, *range(4, 16)])
        rating = r.choice([0.0, 1.0, 2.5, 3.0, 4.0, 5.0, 5.0, None, math.nan, -1.0])
        rows.append((k, r.randrange(1, 25), item, rating, at, at + datetime.timedelta(hours=r.choice([0, 0, 1, 30])), "web"))
    rows += [(1000, 90, 77, 4.0, START, START, "web")] + rows[:30]
    folder = str(tmp_path_factory.mktemp("feed"))
    spark.createDataFrame(rows, "event_id long, user_id long, item_id long, rating double, event_time timestamp, "
                                "ingest_time timestamp, source string").write.parquet(f"{folder}/rating_events.parquet")
    vectors = [(u, [(i, 3.0) for i in (1, 4, 5 + u % 3)]) for u in range(1, 12)] + [(99, []), (98, [(1, 2.0), (6, 0.0)])]
    spark.createDataFrame([(*v, START) for v in vectors], "user_id long, prefs array<struct<item_id: long, rating: double>>, "
                                                          "saved_at timestamp").write.parquet(f"{folder}/vector_snapshot.parquet")
    kept = {e[0]: e for e in rows if e[3] is not None and not math.isnan(e[3])}
    return folder, list(kept.values()), dict(vectors)


def latest(kept):
    """``(user, item) -> (time, rating)``, withdrawals included."""
    found = {}
    for _, u, i, rating, at, *_ in kept:
        found[u, i] = max(found.get((u, i), (at, rating)), (at, rating))
    return found


def scores(prefs):
    """Each user's scores of all items, and the co-occurrence counts."""
    by_user = defaultdict(dict)
    for (u, i), rating in prefs.items():
        by_user[u][i] = Fraction(rating)
    pairs = Counter(p for items in by_user.values() for p in itertools.product(items, items))
    return {u: {j: s for j in {b for a, b in pairs if a in own}
                if (s := sum(r * pairs[i, j] for i, r in own.items()))} for u, own in by_user.items()}, pairs


@pytest.fixture(scope="module")
def hidden(feed):
    now = {k: v for k, v in latest(feed[1]).items() if v[1] != 0}
    newest = {}
    for (u, i), (at, rating) in now.items():
        newest[u] = max(newest.get(u, (at, -i, rating)), (at, -i, rating))
    many = Counter(u for u, _ in now)
    newest = {u: (-i, rating) for u, (_, i, rating) in newest.items() if many[u] > 1}
    return newest, {(u, i): r for (u, i), (_, r) in now.items() if newest.get(u, (None,))[0] != i}


def test_best_new_items(spark, feed):
    known = [1, 2, 3, 5, 8]
    spark.createDataFrame([(i, [], START) for i in known], "item_id long, neighbors array<struct<other_item_id: long, count: long>>, "
                          "built_at timestamp").write.mode("overwrite").parquet(f"{feed[0]}/cooc_snapshot.parquet")
    by_user, _ = scores({k: r for k, (_, r) in latest(feed[1]).items() if r != 0})
    want = {(u, rank, j, float(s[j])) for u, s in by_user.items()
            for rank, j in enumerate(sorted((j for j in s if j not in known), key=lambda j: (-s[j], j))[:2], 1)}
    assert {tuple(r) for r in events.recommend_for_new_items(spark, feed[0]).collect()} == want
    prefs = events.current_prefs(spark, feed[0]).select("user_id", "item_id")
    others = prefs.where("item_id > 3").withColumnRenamed("item_id", "other_item_id")
    pairs = lambda df: sorted(map(tuple, df.select("user_id", "item_id", "other_item_id").collect()))
    assert pairs(pairs_with(prefs, others, budget=9)) == pairs(prefs.join(others, "user_id"))


def test_what_was_known_when_rating(spark, feed):
    kept = [e for e in feed[1] if e[3] != 0]
    found = {r.event_id: tuple(r)[1:] for r in events.rating_training_features(spark, feed[0]).collect()}
    assert found.keys() == {e[0] for e in kept}
    for e in kept:
        want = [e[1], e[2], e[3]]
        for key in (1, 2):
            known = [o[3] for o in kept if o[key] == e[key] and o[5] < e[4]]
            want += [len(known), sum(known) / len(known) if known else None]
        assert list(found[e[0]]) == want


@pytest.mark.parametrize("least", [5, 9])
def test_core(spark, feed, least):
    left = {k: r for k, (_, r) in latest(feed[1]).items() if r != 0}
    while True:
        users, items = Counter(u for u, _ in left), Counter(i for _, i in left)
        fewer = {(u, i): r for (u, i), r in left.items() if users[u] >= least and items[i] >= least}
        if len(fewer) == len(left):
            break
        left = fewer
    found = events.core_preferences(spark, feed[0], least).collect()
    assert {(r.user_id, r.item_id): r.rating for r in found} == left and len(found) == len(left)


def test_rules(spark, feed):
    baskets = defaultdict(set)
    for (u, i), (_, r) in latest(feed[1]).items():
        if r != 0:
            baskets[u].add(i)
    n = lambda *items: sum(basket >= set(items) for basket in baskets.values())
    want = {}
    for three in itertools.combinations(sorted(set().union(*baskets.values())), 3):
        if n(*three) * 100 >= 12 * len(baskets):
            for c in three:
                a, b = (i for i in three if i != c)
                want[a, b, c] = (n(*three), n(*three) / n(a, b), n(*three) / n(a, b) / (n(c) / len(baskets)))
    found = events.item_association_rules(spark, feed[0], percent=12).collect()
    assert want and {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: pytest.approx(v) for k, v in want.items()}

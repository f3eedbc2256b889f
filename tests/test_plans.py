"""Physical plans: no Python columns or Cartesian products, pruned scans, limited windows."""

from corater.plans import events
from corater.plans.recommend import recommend


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_python_only_for_the_product(spark, tiny):
    plan = _plan(events.recommend_from_events(spark, tiny))
    assert plan.count("InPandas") == 1 and "FlatMapCoGroupsInPandas" in plan
    for word in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert word not in plan
    assert "WindowGroupLimit" in plan


def test_feed_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(events.current_prefs(spark, tiny))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double,event_time:timestamp>" in plan
    assert "ingest_time" not in plan.split("ReadSchema")[1]


def test_recommend_is_lazy_on_a_subset(spark):
    prefs = spark.createDataFrame([(1, 1, 1.0)], "user_id bigint, item_id bigint, rating double")
    assert [tuple(r) for r in recommend(prefs).collect()] == [(1, 1, 1, 1.0)]


def test_rating_filter_reaches_the_scan(spark, tiny):
    plan = _plan(events.usable(spark, tiny))
    assert "PushedFilters: [IsNotNull(rating)" in plan

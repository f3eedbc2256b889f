"""Stage tables, text files in and out, and jobs whose results are worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from corater.plans import events, lines
from corater.session import checkpoint_root, work_folder
from corater.sources.files import materialize, read_stage, version_path, write_lines, write_rows

RATINGS = "1::10::5\n1::20::3\n2::10::4\n2::20::1\n2::30::2\n3::20::2\n3::30::5\n3::40::1\n4::50::4\n"


def feed(folder, spark, rows):
    """A folder with a rating feed of ``(user, item, rating)`` rows."""
    at = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    full = [(k, u, i, float(r), at, at, "web") for k, (u, i, r) in enumerate(rows)]
    spark.createDataFrame(full, "event_id long, user_id long, item_id long, rating double, event_time timestamp, "
                                "ingest_time timestamp, source string").write.parquet(f"{folder}/rating_events.parquet")
    return str(folder)


def test_versions_of_a_stage_table(spark, tmp_path):
    path = str(tmp_path / "stage")
    assert read_stage(spark, path) is None
    first = materialize(spark.range(3), path)
    second = materialize(spark.range(5), path)
    assert (first.count(), second.count(), read_stage(spark, path).count()) == (3, 5, 5)
    with pytest.raises(Exception, match="made to fail"):
        materialize(spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("x")), path)
    assert read_stage(spark, path).count() == 5


def test_old_versions_go_once_a_new_one_is_complete(spark, tmp_path):
    path = tmp_path / "stage"
    spark.range(9).write.parquet(version_path(str(path), 1))  # as if from an earlier process
    for n in range(4):
        last = materialize(spark.range(n), str(path), keep=2)
    kept = sorted(f.name for f in path.iterdir())
    assert len(kept) == 3 and kept[0] == version_path("", 1).strip("/")
    with pytest.raises(Exception, match="made to fail"):
        materialize(spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("x")), str(path), keep=1)
    assert set(kept) <= {f.name for f in path.iterdir()}
    assert last.count() == 3


def test_text_outputs_replace_or_refuse(spark, tmp_path):
    lines = lambda *texts: spark.createDataFrame([(t,) for t in texts], "line string")
    path = str(tmp_path / "out")
    write_lines(lines("a", "b"), path, replace=False)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_lines(lines("c"), path, replace=False)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["a", "b"]
    write_lines(lines("c"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["c"]


def test_own_item_lines_refuse_a_folder_in_use(spark, tmp_path):
    root, out = feed(tmp_path / "r", spark, [(1, 10, 5), (1, 20, 3), (2, 10, 4)]), str(tmp_path / "out")
    # rating totals times row sums: item 10 has 2 + 1 rows beside it, item 20 has 2
    found = sorted(r.line for r in events.tuple_text_lines(spark, root, out).collect())
    assert found == ["(1,(10,15.0) (20,6.0))", "(2,(10,12.0))"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        events.tuple_text_lines(spark, root, out)


def test_work_folders_differ_by_input_and_not_by_call(spark):
    assert work_folder(spark, "job", "/a") == work_folder(spark, "job", "/a/") != work_folder(spark, "job", "/b")
    assert checkpoint_root(spark) == checkpoint_root(spark)


def test_results_of_two_inputs_hold_at_once(spark, tmp_path):
    a = events.materialize_latest_ratings(spark, feed(tmp_path / "a", spark, [(1, 2, 3)]))
    b = events.materialize_latest_ratings(spark, feed(tmp_path / "b", spark, [(1, 2, 4), (2, 2, 4)]))
    assert (a.count(), b.count()) == (1, 2)


def test_reasons_and_model_candidates(spark, tmp_path):
    root = feed(tmp_path / "r", spark, [tuple(map(int, x.split("::"))) for x in RATINGS.split()])
    reasons = rows_of(events.explain_recommendations(spark, root))
    assert [r for r in reasons if r[0] == 1] == [(1, 1, 20, 1, 10, 10.0), (1, 1, 20, 2, 20, 9.0), (1, 2, 10, 1, 10, 10.0),
                                                 (1, 2, 10, 2, 20, 6.0)]
    found = {(r.user_id, r.item_id) for r in events.als_recommend(spark, root, k=10).collect()}
    assert found == {(1, 30), (1, 40), (2, 40), (3, 10)}


def test_model_ranks_items_beyond_the_ten_nearest(spark, tmp_path):
    # item 99 is the loosest companion of item 1, after eleven closer ones
    rows = [(u, i, 3) for u in range(2, 5) for i in range(1, 13)] + [(9, 1, 3), (9, 99, 5), (1, 1, 5)]
    found = events.als_recommend(spark, feed(tmp_path / "r", spark, rows), k=50).where("user_id = 1").collect()
    assert {r.item_id for r in found} == {*range(2, 13), 99}


def test_late_events_by_utc_day_in_any_time_zone(spark, tiny):
    want = rows_of(events.late_events_report(spark, tiny))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows_of(events.late_events_report(spark, tiny)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tables_of_large_rows_are_cut_into_small_files(spark, tmp_path):
    stored = write_rows(spark.range(0, 50, 1, 1), str(tmp_path / "large"), rows_per_file=8)
    per_file = [r[1] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 50 and max(per_file) == 8

"""Matrix rows joined with raters: kept, dropped and ambiguous cases."""

import pytest

from conftest import rows_of
from corater.operators.scoring import item_profiles

ROW = "item_id bigint, neighbors array<struct<other_item_id:bigint,count:bigint>>"


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([(10, [(20, 1), (10, 2)]), (20, [(10, 1), (20, 1)])], ROW)


@pytest.fixture()
def prefs(spark):
    return spark.createDataFrame([(2, 10, 3.0), (1, 10, 5.0), (3, 99, 4.0)], "user_id bigint, item_id bigint, rating double")


def test_profiles_keep_rows_without_raters_and_drop_orphans(rows, prefs):
    got = {i: raters for i, _, raters in rows_of(item_profiles(rows, prefs))}
    assert got == {10: ((1, 5.0), (2, 3.0)), 20: ()}

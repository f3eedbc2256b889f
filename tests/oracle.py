"""Comparing a query's rows with the DuckDB reference SQL kept beside the queries."""

import datetime as dt
import math

import duckdb

from corater.plans import sql as reference_sql

TABLES = ["rating_events", "rating_lines", "reviews", "titles", "cooc_snapshot", "vector_snapshot"]


def duckdb_rows(root, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(reference_sql.load(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def assert_matches_sql(df, root, name):
    cols, expected = duckdb_rows(root, name)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(canon(r[c]) for c in cols) for r in df.collect()), key=repr)
    want = sorted((tuple(canon(x) for x in row) for row in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

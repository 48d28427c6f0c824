"""Every query with a SQL statement of its result matches that statement run by DuckDB."""

import math

import duckdb
import pytest

from speedprofile import queries, sql

TABLES = ("baseline", "observations", "segments", "process_groups", "holiday_lines")


def _order(row):
    """Sort by the exact columns first, then by doubles without their last digits."""
    exact = [repr(v) for v in row if not isinstance(v, float)]
    return exact, [repr(round(v + 1e-9, 6)) for v in row if isinstance(v, float)]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(sql.by_query()))
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    rel = con.sql(sql.by_query()[name])
    assert df.columns == rel.columns
    got, want = sorted(map(tuple, df.collect()), key=_order), sorted(rel.fetchall(), key=_order)
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if not all(map(_same, g, w))] == []

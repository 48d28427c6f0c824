"""Approximate statistics stay inside their stated error against exact values."""

import math
import os

import duckdb
import pytest

from speedprofile import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in ("baseline", "observations"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield c
    c.close()


def admissible(values, q_lo=0.84, q_hi=0.86):
    """Values whose rank lies between floor(0.84 n) and ceil(0.86 n), clamped to 1..n."""
    xs = sorted(values)
    n = len(xs)
    lo = min(max(math.floor(q_lo * n), 1), n)
    hi = min(max(math.ceil(q_hi * n), 1), n)
    return xs[lo - 1:hi]


def test_segment_p85_within_a_percentile_band(spark, folder, con):
    got = {(r.tilegroup, r.segment_id): r for r in queries.approx_segment_p85(spark, folder).collect()}
    rows = con.sql(
        "SELECT tilegroup, segment_id, list(speed_kph * 0.621371) FROM observations"
        " WHERE speed_kph IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert set(got) == {(t, s) for t, s, _ in rows}
    for t, s, speeds in rows:
        r = got[(t, s)]
        assert r.readings == len(speeds)
        assert any(abs(r.p85_mph - v) <= 1e-6 for v in admissible(speeds))


def test_approx_peaks_respect_the_band(spark, folder, con):
    got = {(r.tilegroup, r.segment_id): r.max_ratio for r in queries.approx_detect_peaks(spark, folder).collect()}
    rows = con.sql(
        "SELECT tilegroup, segment_id, list(speed_mph) FILTER (WHERE speed_mph IS NOT NULL) FROM baseline GROUP BY ALL"
    ).fetchall()
    for t, s, speeds in rows:
        if not speeds:
            assert (t, s) not in got
            continue
        top = max(speeds)
        ratios = [top / p for p in admissible(speeds) if p != 0]
        if ratios and min(ratios) > 1.25:
            assert (t, s) in got
        if not ratios or max(ratios) <= 1.25:
            assert (t, s) not in got
        if (t, s) in got:
            assert any(abs(got[(t, s)] - x) <= 1e-6 for x in ratios)


def test_segments_per_hour_within_five_percent(spark, folder, con):
    got = {(r.tilegroup, r.hour_of_week): r for r in queries.approx_segments_per_hour(spark, folder).collect()}
    exact = con.sql(
        "SELECT tilegroup, CAST(((utc_minute // 60) + 96) % 168 AS INTEGER) AS h, count(DISTINCT segment_id), count(*)"
        " FROM observations WHERE utc_minute IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert set(got) == {(t, h) for t, h, _, _ in exact}
    for t, h, segs, n in exact:
        r = got[(t, h)]
        assert r.readings == n
        assert r.segments >= 1 and abs(r.segments - segs) <= 0.05 * segs


def test_learned_trim_ratio_never_falls_for_slower_roads(spark, folder):
    rows = sorted(queries.tune_trim_ratio_by_road_class(spark, folder).collect(), key=lambda r: -r.typical_mph)
    assert rows
    learned = [r.learned_ratio for r in rows if r.learned_ratio is not None]
    assert learned == sorted(learned)
    assert all(r.readings > 0 and 0.0 <= r.share_above_default <= 1.0 for r in rows)

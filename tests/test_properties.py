"""Laws of the job checked against brute force and across partitionings, zones and tile splits."""

import collections

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import round_doubles
from speedprofile import schemas
from speedprofile.operators import smooth
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import detect_and_correct


def brute_force(rows, min_obs=24, max_radius=44):
    """Adaptive harmonic mean by its definition: widen r from 0 until min_obs readings are held."""
    out = {}
    for seg, country, b, s, n in rows:
        eligible = [(bb, ss, nn) for sg, _, bb, ss, nn in rows if sg == seg and ss > 0]
        chosen, radius = None, max_radius
        for r in range(max_radius + 1):
            inside = [(ss, nn) for bb, ss, nn in eligible if abs(bb - b) <= r]
            if sum(nn for _, nn in inside) >= min_obs:
                chosen, radius = inside, r
                break
        if chosen is None:
            chosen = [(ss, nn) for bb, ss, nn in eligible if abs(bb - b) <= max_radius]
        total_s = sum(ss for ss, _ in chosen)
        mph = sum(nn for _, nn in chosen) / total_s if chosen else None
        out[(seg, country, b)] = (mph, radius)
    return out


row = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(["US", "CA"]),
    st.integers(0, 140),
    st.sampled_from([0.05, 0.1, 0.2, 0.5, 0.0, -0.1]),
    st.integers(1, 20),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2])))
def test_adaptive_mean_equals_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(1, seg, c, 1, "weekday", b % 96, b, s, n) for seg, c, b, s, n in rows], schemas.BIN_STATS
    )
    got = {(r.segment_id, r.country_code, r.bin): (r.local_mph, r.radius)
           for r in smooth.adaptive_harmonic_mean(df).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for k, (mph, radius) in want.items():
        assert got[k][1] == radius
        if mph is None:
            assert got[k][0] is None
        else:
            assert got[k][0] == pytest.approx(mph, rel=1e-9)


def _bag(df):
    return collections.Counter(tuple(r) for r in round_doubles(df).collect())


def test_tile_by_tile_equals_all_tiles(spark, small):
    whole = _bag(detect_and_correct(Inputs.from_folder(spark, small)))
    tiles = [r.tilegroup for r in Inputs.from_folder(spark, small).baseline.select("tilegroup").distinct().collect()]
    parts = collections.Counter()
    for t in tiles:
        parts += _bag(detect_and_correct(Inputs.from_folder(spark, small, t, t)))
    assert parts == whole


def test_partitioning_and_session_zone_change_nothing(spark, small):
    base = _bag(detect_and_correct(Inputs.from_folder(spark, small)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        other = _bag(detect_and_correct(Inputs.from_folder(spark, small)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base


def test_flag_zero_keeps_the_baseline(spark, small):
    out = detect_and_correct(Inputs.from_folder(spark, small))
    assert out.where("flag = 0 AND NOT (corrected_mph <=> baseline_mph)").count() == 0
    assert out.where("flag > 0 AND NOT (corrected_mph <=> blended_mph)").count() == 0


def test_salted_joins_give_the_broadcast_result(spark, small):
    from speedprofile.config import Params
    from speedprofile.operators.observe import summarize_all_observations, trim_high_outliers, attach_locale
    from speedprofile.operators.quality import validate_observations

    inputs = Inputs.from_folder(spark, small)
    salted = Params(broadcast_max_rows=0, salt_buckets=5)
    assert _bag(detect_and_correct(inputs, salted)) == _bag(detect_and_correct(inputs))
    args = (inputs.observations, inputs.segments, inputs.process_groups, inputs.holidays)
    assert _bag(summarize_all_observations(*args, params=salted)) == _bag(summarize_all_observations(*args))
    assert _bag(validate_observations(inputs.observations, inputs.segments, salted)) == _bag(
        validate_observations(inputs.observations, inputs.segments)
    )
    from speedprofile.plans.pipeline import step_one

    located = attach_locale(inputs.observations, step_one(inputs).enriched)
    assert _bag(trim_high_outliers(located, salted)) == _bag(trim_high_outliers(located))

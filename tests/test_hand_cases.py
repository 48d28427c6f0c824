"""Hand-sized cases of each operator, built in the test."""

import math

import pytest

from speedprofile import schemas
from speedprofile.operators import correct, detect, locale, observe, smooth, target
from speedprofile.sources.lookups import parse_tsv_lines


def baseline_rows(spark, rows):
    """rows: (tilegroup, segment_id, bin, speed_mph, stddev)."""
    return spark.createDataFrame(
        [(t, s, b, v, 1, sd, 1) for t, s, b, v, sd in rows], schemas.BASELINE
    )


def weekday_profile(spark, speeds, seg=1):
    # one slot (slot 10) on Monday..Friday
    return baseline_rows(spark, [(1, seg, 96 * (d + 1) + 10, v, 1.0) for d, v in enumerate(speeds)])


def test_dispersion_selects_strictly_above_ten(spark):
    got = detect.detect_weekday_dispersion(weekday_profile(spark, [60.0, 60.0, 30.0, 60.0, 60.0])).collect()
    assert len(got) == 1 and got[0].slot == 10
    assert got[0].sd_mph == pytest.approx(13.416408, abs=1e-6)
    assert detect.detect_weekday_dispersion(weekday_profile(spark, [40.0, 40.0, 50.0, 60.0, 60.0])).count() == 0


def test_dispersion_of_one_row_is_null_and_not_selected(spark):
    assert detect.detect_weekday_dispersion(weekday_profile(spark, [60.0])).count() == 0


def test_dispersion_ignores_weekend_and_stray_bins(spark):
    rows = [(1, 1, b, v, 1.0) for b, v in [(10, 0.0), (10 + 96 * 6, 99.0), (672, 0.0), (106, 50.0), (202, 50.0)]]
    assert detect.detect_weekday_dispersion(baseline_rows(spark, rows)).count() == 0


@pytest.mark.parametrize(
    "speeds,ratio",
    [([40.0] * 9 + [60.0], 1.5), ([40.0] * 9 + [50.0], None), ([0.0] * 10, None)],
)
def test_peaks(spark, speeds, ratio):
    df = baseline_rows(spark, [(1, 7, i, v, 1.0) for i, v in enumerate(speeds)])
    got = detect.detect_peaks(df).collect()
    if ratio is None:
        assert got == []
    else:
        assert got[0].max_ratio == pytest.approx(ratio)


def test_percentile_is_exact_and_interpolated(spark):
    df = baseline_rows(spark, [(1, 1, i, v, 1.0) for i, v in enumerate([10.0, 20.0, 30.0, 40.0])])
    got = [r.p85_mph for r in target.with_segment_percentile(df).collect()]
    assert got == [pytest.approx(35.5)] * 4


def test_candidates_are_distinct_and_keep_unknown_segments(spark):
    disp = spark.createDataFrame([(1, 5, 3, 11.0), (1, 5, 4, 12.0)], "tilegroup int, segment_id bigint, slot int, sd_mph double")
    peaks = spark.createDataFrame([(1, 5, 1.4), (2, 9, 1.3)], "tilegroup int, segment_id bigint, max_ratio double")
    got = sorted(tuple(r) for r in detect.select_candidates(disp, peaks).collect())
    assert got == [(1, 5), (2, 9)]
    reasons = {(r.segment_id, r.reason, r.dispersion_slots) for r in detect.candidate_reasons(disp, peaks).collect()}
    assert reasons == {(5, "both", 2), (9, "peak", 0)}


def test_target_keeps_repeats_and_regular_week(spark):
    df = baseline_rows(spark, [(1, 1, 5, 10.0, 1.0), (1, 1, 5, 10.0, 1.0), (1, 1, 672, 99.0, 1.0), (1, 2, 5, 1.0, 1.0)])
    cands = spark.createDataFrame([(1, 1)], "tilegroup int, segment_id bigint")
    rows = target.build_target(df, cands).collect()
    assert [r.bin for r in rows] == [5, 5]
    assert {r.p85_mph for r in rows} == {10.0}


# Holiday calendar lines made up for the test: one valid, one non-numeric type, one short,
# one long and one with an empty type.
HOLIDAY_LINES = ["1\t1\t2024-01-06", "x\t1\t2024-01-06", "1\t1", "1\t1\t2024-01-06\textra", "\t1\t2024-01-06"]


def test_holiday_lines_are_judged_whole(spark):
    lines = spark.createDataFrame([(x,) for x in HOLIDAY_LINES], "line string")
    parsed = parse_tsv_lines(lines, schemas.HOLIDAYS)
    assert sorted(parsed.collect(), key=str) == sorted(
        [(1, 1, "2024-01-06"), (None, 1, "2024-01-06")], key=str
    )
    assert parsed.select("holiday_date").count() == 2
    assert parsed.select("holiday_region_id").count() == 2


def test_holiday_years(spark):
    h = spark.createDataFrame([(1, 1, "2023-01-01"), (1, 1, "2024-01-01")], schemas.HOLIDAYS)
    assert locale.filter_holiday_years(h, None).count() == 2
    assert locale.filter_holiday_years(h, ["2024"]).count() == 1
    assert locale.filter_holiday_years(h, []).count() == 0


LOCAL_CASES = [
    (28410239, "America/Los_Angeles", "2024-01-06 23:59:00", 6, 95, 671),
    (28410240, "America/Los_Angeles", "2024-01-07 00:00:00", 7, 0, 0),
    (28409415, "Asia/Kathmandu", "2024-01-07 00:00:00", 7, 0, 0),
    (28412180, "America/Los_Angeles", "2024-01-08 08:20:00", 1, 33, 129),
    (28501080, "America/Los_Angeles", "2024-03-10 03:00:00", 7, 12, 12),
    (28843710, "America/Los_Angeles", "2024-11-03 01:30:00", 7, 6, 6),
    (28843770, "America/Los_Angeles", "2024-11-03 01:30:00", 7, 6, 6),
]


@pytest.mark.parametrize("zones", [None, ["America/Los_Angeles", "Asia/Kathmandu"]])
@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_local_time_and_week_bins(spark, zones, session_zone):
    rows = [(1, 1, 50.0, m, tz, "US", 1) for m, tz, *_ in LOCAL_CASES]
    df = spark.createDataFrame(
        rows,
        "tilegroup int, segment_id bigint, speed_kph double, utc_minute bigint, time_zone string,"
        " country_code string, holiday_region_id int",
    )
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = observe.assign_week_bins(observe.localize(df, zones)).orderBy("utc_minute").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = sorted(LOCAL_CASES)
    assert [str(r.local_ts) for r in got] == [w[2] for w in want]
    assert [(r.iso_weekday, r.slot, r.bin) for r in got] == [(w[3], w[4], w[5]) for w in want]
    assert all((r.day_type == "weekend") == (r.iso_weekday in (6, 7)) for r in got)


def test_holidays_use_the_local_date_and_never_duplicate(spark):
    df = spark.createDataFrame(
        [(1, 1, 50.0, 28410239, "America/Los_Angeles", "US", 1), (1, 1, 50.0, 28410240, "America/Los_Angeles", "US", 1)],
        "tilegroup int, segment_id bigint, speed_kph double, utc_minute bigint, time_zone string,"
        " country_code string, holiday_region_id int",
    )
    holidays = spark.createDataFrame(
        [(1, 1, "2024-01-06"), (2, 1, "2024-01-06 "), (None, 1, "2024-01-07"), (1, 1, "2024-02-30")], schemas.HOLIDAYS
    )
    kept = observe.exclude_holidays(observe.localize(df), holidays).collect()
    assert [r.utc_minute for r in kept] == [28410240]


def test_reciprocal_sums(spark):
    kph = [29.9 / 0.621371, 59.9 / 0.621371]
    df = spark.createDataFrame(
        [(1, 1, "US", 10, k) for k in kph], "tilegroup int, segment_id bigint, country_code string, bin int, speed_kph double"
    )
    row = observe.harmonic_bin_stats(df).collect()[0]
    assert row.n_obs == 2 and row.inv_speed_sum == pytest.approx(0.05)
    assert row.n_obs / row.inv_speed_sum == pytest.approx(40.0)


def stats_rows(spark, rows, seg=1, country="US"):
    return spark.createDataFrame(
        [(1, seg, country, 1, "weekday", b % 96, b, n / v, n) for b, n, v in rows], schemas.BIN_STATS
    )


def test_adaptive_harmonic_mean_cases(spark):
    rows = [(10, 30, 60.0), (11, 4, 40.0), (12, 10, 50.0), (13, 10, 25.0), (57, 2, 20.0), (200, 3, 30.0)]
    got = {r.bin: (r.local_mph, r.radius) for r in smooth.adaptive_harmonic_mean(stats_rows(spark, rows)).collect()}
    want = {10: (60.0, 0), 11: (55.0, 1), 12: (34.285714, 1), 13: (34.285714, 2), 57: (24.0, 44), 200: (30.0, 44)}
    for b, (mph, radius) in want.items():
        assert got[b][0] == pytest.approx(mph, abs=1e-6)
        assert got[b][1] == radius


def test_adaptive_mean_without_eligible_rows_is_null(spark):
    df = spark.createDataFrame([(1, 1, "US", 1, "weekday", 0, 96, -0.5, 3)], schemas.BIN_STATS)
    row = smooth.adaptive_harmonic_mean(df).collect()[0]
    assert row.local_mph is None and row.radius == 44


RULE_CASES = [
    # bin, baseline, stddev, n_obs, stddev_max, corrected, flag
    (100, 50.0, 5.0, 36, 25.0, 43.5, 4),
    (101, 50.0, 25.0, 35, 25.0, 44.8, 3),
    (102, 50.0, 5.0, 23, 25.0, 45.666667, 3),
    (103, 50.0, 5.0, 40, 5.0, 45.428571, 4),
    (104, 50.0, 5.0, 40, 5.0, 45.428571, 4),
    (105, 50.0, 5.0, 24, 15.0, 47.285714, 4),
    (106, 50.0, 15.0, 23, 15.0, 49.142857, 2),
    (107, 50.0, 5.0, 40, 15.0, 49.142857, 4),
    (108, 50.0, 5.0, 40, 5.0, 49.142857, 4),
    (109, 50.0, 5.0, 40, 5.0, 49.142857, 4),
    (110, 50.0, 5.0, 40, 5.0, 50.0, 0),
    (111, 50.0, 5.0, 40, 5.0, 50.0, 0),
    (112, 50.0, 5.0, 40, 5.0, 50.0, 0),
    (113, 50.0, 5.0, 40, 5.0, 50.0, 0),
    (114, 50.0, 5.0, 40, 5.0, 49.142857, 4),
    (115, 50.0, 5.0, 40, 5.0, 49.0, 4),
    (116, 50.0, 5.0, 40, 5.0, 48.8, 4),
    (117, 70.0, 5.0, 40, 5.0, 48.5, 1),
]


@pytest.mark.parametrize("gap", [1, 7])
def test_rules_blend_and_merge(spark, gap):
    rows = [
        (1, 9, b * gap, "US", 1, "weekday", b % 96, 1.0, n, 44.0, base, sd, 50.0, sdmax, 37.0)
        for b, base, sd, n, sdmax, _, _ in RULE_CASES
    ]
    df = spark.createDataFrame(
        rows,
        "tilegroup int, segment_id bigint, bin int, country_code string, iso_weekday int, day_type string,"
        " slot int, inv_speed_sum double, n_obs bigint, local_mph double, baseline_mph double, stddev double,"
        " p85_mph double, stddev_max double, pooled_mph double",
    )
    out = correct.merge_corrections(
        correct.dilate_flags(correct.blend_replacements(correct.classify_bins(correct.add_bin_ratios(df))))
    )
    got = {r.bin: (r.corrected_mph, r.flag) for r in out.collect()}
    for b, *_, mph, flag in RULE_CASES:
        assert got[b * gap][1] == flag
        assert got[b * gap][0] == pytest.approx(mph, abs=1e-6)


def test_pooled_mean_stays_within_a_tile(spark):
    df = spark.createDataFrame(
        [(1, 1, 5, "weekday", 5, 20.0), (1, 2, 5, "weekday", 5, 60.0), (2, 3, 5, "weekday", 5, 90.0)],
        "tilegroup int, segment_id bigint, bin int, day_type string, slot int, local_mph double",
    )
    got = {r.segment_id: r.pooled_mph for r in correct.pooled_slot_speed(df).collect()}
    assert got == {1: 40.0, 2: 40.0, 3: 90.0}
    per_segment = {r.segment_id: r.pooled_mph for r in correct.pooled_slot_speed(df, by=("tilegroup", "segment_id")).collect()}
    assert per_segment == {1: 20.0, 2: 60.0, 3: 90.0}


def test_trim_keeps_slow_readings_and_drops_nulls(spark):
    # The percentile of these readings is 40 mph; 49.9 mph is within 1.25 times it, 50.1 is not.
    kph = [40.0 / 0.621371] * 18 + [0.0, 49.9 / 0.621371, 50.1 / 0.621371, None]
    df = spark.createDataFrame(
        [(1, 1, k, i) for i, k in enumerate(kph)], "tilegroup int, segment_id bigint, speed_kph double, utc_minute bigint"
    )
    kept = observe.trim_high_outliers(df).collect()
    p85 = kept[0].p85_mph
    assert p85 == pytest.approx(40.0)
    speeds = sorted(round(r.speed_mph, 6) for r in kept)
    assert 0.0 in speeds and 49.9 in speeds and 50.1 not in speeds and len(speeds) == 20
    assert all(not math.isnan(s) for s in speeds)

"""What is computed from readings moves data in proportion to segments and bins, however many tasks there are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from speedprofile import schemas
from speedprofile.operators import clean, events, observe, quality, zones
from speedprofile.operators.joins import PIECE, near_each_other, segment_pieces
from speedprofile.session import stored

START = 28_797_120  # 2024-10-02 00:00 UTC, in minutes since 1970


@pytest.fixture
def tables(spark):
    """Made-up readings: three segments, one reading every 20 minutes for four weeks, each stored twice."""
    minutes = spark.range(0, 28 * 24 * 60, 20).select((F.col("id") + START).cast("bigint").alias("utc_minute"))
    keys = spark.createDataFrame([(1, 11), (1, 12), (2, 21)], "tilegroup int, segment_id bigint")
    speed = (F.lit(60.0) + F.col("utc_minute") % 17).alias("speed_kph")
    readings = keys.crossJoin(minutes).select("tilegroup", "segment_id", speed, "utc_minute")
    segments = spark.createDataFrame([(11, 1), (12, 1), (21, 1)], "segment_id bigint, process_group_id int")
    groups = spark.createDataFrame(
        [(1, "Europe/Berlin", "DE", 5)], "process_group_id int, time_zone string, country_code string, holiday_region_id int"
    )
    return readings.unionAll(readings), segments, groups


@pytest.fixture
def many_tasks(spark):
    """Small shuffles keep all their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _files_per_segment(df):
    rows = df.select("segment_id", F.input_file_name().alias("file")).groupBy("segment_id").agg(F.countDistinct("file").alias("n"))
    return {r.segment_id: r.n for r in rows.collect()}


def test_clean_readings_of_a_segment_are_stored_together(spark, tables, many_tasks):
    cleaned = clean.clean_readings(*tables, None)
    assert _files_per_segment(cleaned) == {11: 1, 12: 1, 21: 1}
    assert cleaned.count() == 3 * 28 * 72


def test_quarter_hours_are_summed_up_where_the_readings_of_a_segment_lie(spark, tables, many_tasks):
    sums = stored(zones.quarter_hours(*tables), "quarter-hours")
    assert _files_per_segment(sums) == {11: 1, 12: 1, 21: 1}
    assert sums.agg(F.sum("n")).first()[0] == 3 * 28 * 72


def test_speed_counts_of_a_bin_are_stored_together(spark, tables, many_tasks):
    readings, segments, groups = tables
    located = observe.attach_segment_locale(readings, clean.segment_locales(segments, groups))
    counts = stored(observe.speed_counts(located, None), "counts").select("segment_id", "bin", F.input_file_name().alias("file"))
    assert counts.groupBy("segment_id", "bin").agg(F.countDistinct("file").alias("n")).where("n > 1").count() == 0


def test_a_large_segment_is_spread_over_tasks_by_place(spark, tables):
    readings = tables[0].where("segment_id = 11 or utc_minute % 100 = 0")
    pieces = segment_pieces(readings, piece_rows=1500)
    rows = near_each_other(readings, F.floor(F.col("utc_minute") / 15), pieces)
    found = {r.segment_id: r.n for r in rows.groupBy("segment_id").agg(F.countDistinct(PIECE).alias("n")).collect()}
    assert found == {11: 3, 12: 1, 21: 1}
    assert rows.drop(PIECE).exceptAll(readings).count() == 0 and rows.count() == readings.count()


def test_clean_readings_carry_the_stored_speed_of_their_bin(spark, tables):
    week = spark.range(0, 600).select(
        F.lit(1).alias("tilegroup"), F.lit(11).cast("bigint").alias("segment_id"), F.col("id").cast("int").alias("bin"),
        (F.col("id") * 2).cast("int").alias("speed_mph"),
    )
    cleaned = clean.clean_readings(*tables, None, baseline=week.unionAll(week))
    wrong = cleaned.where(~F.col("baseline_mph").eqNullSafe(F.when((F.col("segment_id") == 11) & (F.col("bin") < 600), F.col("bin") * 2.0)))
    assert wrong.count() == 0 and cleaned.count() == 3 * 28 * 72


def test_weeks_are_counted_without_a_shuffle_of_their_own(spark, tables):
    profiles = clean.weekly_profiles(clean.clean_readings(*tables, None))
    assert {r.week_count for r in profiles.where("points > 0").select("week_count").distinct().collect()} <= {3, 4, 5}
    assert "count(distinct" not in profiles._jdf.queryExecution().optimizedPlan().toString()


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_days_and_minutes_are_brought_together_by_segment_once(spark, tables):
    cleaned = stored(clean.clean_readings(*tables, None), "cleaned")
    assert _shuffles(events.level_shifts(cleaned)) <= 2
    usual = stored(clean.weekly_profiles(cleaned), "usual")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _shuffles(events.slowdowns(cleaned, usual)) <= 3  # two for the join
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_holiday_audit_keeps_hours_not_readings(spark, tables, monkeypatch):
    kept = []
    monkeypatch.setattr(events, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    holidays = spark.createDataFrame([], schemas.HOLIDAYS)
    found = events.audit_holidays(clean.clean_readings(*tables, None), holidays).collect()
    assert {r.local_date.isoweekday() for r in found} == {1, 2, 3, 4, 5} and dt.date(2024, 10, 10) in {r.local_date for r in found}
    assert sum(df.count() for df in kept) <= 3 * 21 * 24  # at most an hour's row for each segment and working day


def test_coverage_counts_bins_without_copying_rows(spark):
    rows = [(1, 11, b, 0, 1, 0.0, 1) for b in (0, 1, 1, 671, 672, -1)]
    b = spark.createDataFrame([], schemas.BASELINE)
    b = spark.createDataFrame(rows, "tilegroup int, segment_id bigint, bin int, speed_mph int, points int, stddev double, week_count int").select(*b.columns)
    found = quality.profile_bin_coverage(b)
    assert [tuple(r) for r in found.collect()] == [(1, 11, 6, 3, 669, 2, 1, 0, True)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()

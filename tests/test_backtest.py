"""What later readings say about the correction, and what superseded runs leave on storage."""

import os
from dataclasses import replace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from speedprofile.errors import PublishCheckError
from speedprofile.operators.clean import profile_speeds
from speedprofile.operators.locale import segment_locales
from speedprofile.operators.observe import attach_segment_locale, speed_counts, usable_counts
from speedprofile.operators.publish import BIN_KEY
from speedprofile.plans import backtest, jobs
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import detect_and_correct
from speedprofile.sources import tiles


@pytest.fixture(scope="module")
def inputs(spark, small):
    return Inputs.from_folder(spark, small)


def test_later_readings_never_change_the_profiles(inputs):
    later = F.col("utc_minute") >= backtest.CUTOFF
    slower = inputs.observations.withColumn("speed_kph", F.when(later, F.col("speed_kph") / 2).otherwise(F.col("speed_kph")))
    before = {r.flag: r for r in backtest.backtest_corrections(inputs).collect() if r.tilegroup == 1}
    after = {r.flag: r for r in backtest.backtest_corrections(replace(inputs, observations=slower)).collect() if r.tilegroup == 1}
    assert before.keys() == after.keys()
    assert before[0].baseline_mae == before[0].corrected_mae != after[0].baseline_mae
    assert backtest.backtest_corrections(replace(inputs, observations=inputs.observations.where(~later))).count() == 0


def test_limits_are_judged_by_the_profiles_that_they_correct(inputs):
    rows = {(r.max_sd, r.max_ratio): r for r in backtest.tune_correction_limits(inputs, (5.0, 10.0), (1.25,)).collect()}
    usual = rows[10.0, 1.25]
    assert rows[5.0, 1.25].readings == usual.readings and rows[5.0, 1.25].baseline_mae == pytest.approx(usual.baseline_mae)
    # The same for the usual limits from the whole job, reading by reading.
    minute = F.col("utc_minute")
    earlier, later = (inputs.observations.where(c) for c in (minute < backtest.CUTOFF, minute >= backtest.CUTOFF))
    located = attach_segment_locale(later, segment_locales(inputs.segments, inputs.process_groups))
    readings = usable_counts(speed_counts(located, inputs.holidays)).join(profile_speeds(inputs.baseline), BIN_KEY)
    corrections = detect_and_correct(replace(inputs, observations=earlier)).groupBy(BIN_KEY).agg(
        F.avg("corrected_mph").alias("expected"), F.max("flag").alias("flag")
    )
    read = readings.where("baseline_mph is not null").join(corrections, BIN_KEY, "left").selectExpr(
        "sum(n) as readings", "sum(if(flag > 0, n, 0)) as changed_readings", "sum(n * abs(speed_mph - baseline_mph)) / sum(n)",
        "sum(n * abs(speed_mph - coalesce(expected, baseline_mph))) / sum(n)",
    ).first()
    assert tuple(usual)[3:] == pytest.approx(tuple(read)) and usual.changed_readings > 0


def test_more_limits_take_no_further_pass(inputs):
    def shuffles(max_sds, max_ratios):
        plan = backtest.tune_correction_limits(inputs, max_sds, max_ratios)._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange")

    assert shuffles((5.0, 10.0), (1.15, 1.25)) == shuffles((5.0,), (1.15,)) > 0


def test_superseded_runs_can_be_deleted(spark, scratch):
    rows = spark.createDataFrame([(1, 10, b, 50, 1, 1.0, 1) for b in range(5)] + [(2, 20, 0, 40, 1, 1.0, 1)], tiles_schema())
    assert tiles.stale_runs(spark, scratch).count() == 0
    jobs.write_delivery(rows, scratch)
    assert tiles.stale_runs(spark, scratch).count() == 0
    jobs.write_delivery(rows.where("tilegroup = 1"), scratch, files_per_tile=3)
    jobs.write_delivery(rows.where("tilegroup = 1 and bin < 3"), scratch)
    tiles.write_run(rows, scratch)  # never committed
    (found,) = tiles.stale_runs(spark, scratch).collect()
    assert (found.tilegroup, found.stale_runs, found.stale_rows, found.stale_files) == (1, 2, 10, len(found.paths))
    files = [unquote(urlparse(p).path) for p in found.paths]
    assert found.stale_bytes == sum(os.path.getsize(f) for f in files)
    before = sorted(jobs.read_delivery(spark, scratch).collect())
    for f in files:  # files that this test wrote
        os.remove(f)
    assert sorted(jobs.read_delivery(spark, scratch).collect()) == before and len(before) == 4


def tiles_schema():
    return "tilegroup int, segment_id long, bin int, speed_mph int, points int, stddev double, week_count int"


def test_a_week_with_a_missing_bin_is_not_published(spark):
    weeks = spark.range(2 * 672).selectExpr("1 as tilegroup", "id div 672 as segment_id", "cast(id % 672 as int) as bin")
    jobs.check_full_weeks(weeks, 2)
    for wrong, segments in ((weeks, 3), (weeks.where("not (segment_id = 1 and bin = 7)"), 2), (weeks.union(weeks.limit(1)), 2)):
        with pytest.raises(PublishCheckError):
            jobs.check_full_weeks(wrong, segments)

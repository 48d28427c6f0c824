"""Tile-partitioned outputs: round trips, the file bound, refusal to overwrite, restarts, upserts."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from conftest import round_doubles
from speedprofile.errors import OutputExistsError
from speedprofile.plans import jobs
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import detect_and_correct, step_one
from speedprofile.sources import tiles


def bag(df):
    return collections.Counter(tuple(r) for r in round_doubles(df).collect())


def test_stage_round_trip_and_refusal(spark, small, scratch):
    one = step_one(Inputs.from_folder(spark, small))
    report = jobs.write_stage(one.bin_stats, one.target, scratch)
    assert {r.files for r in report.collect()} == {1}
    staged = jobs.read_stage(spark, scratch)
    assert bag(staged.bin_stats) == bag(one.bin_stats)
    assert bag(staged.target) == bag(one.target)
    assert dict(staged.bin_stats.dtypes)["tilegroup"] == "int"
    assert any(name.startswith("tilegroup=0000") for name in os.listdir(os.path.join(scratch, "bin_stats")))
    with pytest.raises(OutputExistsError):
        jobs.write_stage(one.bin_stats, one.target, scratch)
    only_first = jobs.read_stage(spark, scratch, 1, 1).bin_stats
    assert bag(only_first) == bag(one.bin_stats.where("tilegroup = 1"))


def test_corrections_respect_the_file_bound(spark, small, scratch):
    corrections = detect_and_correct(Inputs.from_folder(spark, small))
    report = jobs.write_corrections(corrections, scratch, files_per_tile=2).collect()
    assert report and all(1 <= r.files <= 2 for r in report)
    assert bag(jobs.read_corrections(spark, scratch)) == bag(corrections)


def test_step_two_reads_only_staged_data(spark, small, scratch):
    stage, out = os.path.join(scratch, "stage"), os.path.join(scratch, "out")
    jobs.segment_filtering_job(spark, small, stage)
    got = jobs.correction_job(spark, stage, out)
    assert bag(got) == bag(detect_and_correct(Inputs.from_folder(spark, small)))
    assert jobs.correction_job(spark, stage, os.path.join(scratch, "out2"), 90, 95).count() == 0


def test_rerun_completes_missing_and_partial_tiles_only(spark, small, scratch):
    whole = detect_and_correct(Inputs.from_folder(spark, small))
    tile_ids = sorted(r.tilegroup for r in whole.select("tilegroup").distinct().collect())
    first, rest = tile_ids[0], tile_ids[1:]
    # A complete first tile, and a half-written second tile without a commit.
    jobs.write_corrections(whole.where(F.col("tilegroup") == first), scratch, commit_empty=[first])
    if rest:
        (whole.where(F.col("tilegroup") == rest[0]).limit(3)
         .withColumn("run", F.lit("rstopped"))
         .withColumn("tilegroup", F.format_string("%05d", "tilegroup"))
         .write.mode("append").partitionBy("tilegroup", "run").parquet(scratch))
    before = {(r.tilegroup, r.run) for r in tiles.latest_commits(spark, scratch).collect()}
    got = jobs.rerun_tile_range(spark, small, scratch)
    assert bag(got) == bag(whole)
    after = {(r.tilegroup, r.run) for r in tiles.latest_commits(spark, scratch).collect()}
    assert {x for x in after if x[0] == first} == {x for x in before if x[0] == first}
    commits = tiles.read_commits(spark, scratch).count()
    again = jobs.rerun_tile_range(spark, small, scratch)
    assert bag(again) == bag(whole)
    assert tiles.read_commits(spark, scratch).count() == commits


def test_publish_and_upsert(spark, small, scratch):
    inputs = Inputs.from_folder(spark, small)
    published = jobs.publish_corrected_profiles(spark, small, os.path.join(scratch, "pub"))
    assert published.count() == inputs.baseline.count()
    plain = inputs.baseline.select(
        "tilegroup", "segment_id", "bin", F.round("speed_mph", 0).cast("int").alias("speed_mph"),
        "points", "stddev", "week_count",
    )
    location = os.path.join(scratch, "set")
    jobs.write_delivery(plain, location)
    merged = jobs.upsert_corrections(spark, small, location, [1])
    want = bag(published.where("tilegroup = 1")) + bag(plain.where("tilegroup <> 1"))
    assert bag(merged) == want
    assert bag(jobs.upsert_corrections(spark, small, location, [1])) == want


def test_a_run_is_invisible_until_committed(spark, small, scratch):
    rows = Inputs.from_folder(spark, small).baseline.select(
        "tilegroup", "segment_id", "bin", F.lit(1).alias("speed_mph"), "points", "stddev", "week_count"
    )
    run = tiles.write_run(rows, scratch)
    assert jobs.read_delivery(spark, scratch).count() == 0
    assert tiles.tiles_with_data(spark, scratch) and not tiles.committed_tiles(spark, scratch)
    tiles.commit_run(spark, scratch, run)
    assert jobs.read_delivery(spark, scratch).count() == rows.count()

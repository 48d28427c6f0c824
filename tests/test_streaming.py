"""Streams give the batch results, across several micro-batches and a restart."""

import collections
import os

from pyspark.sql import functions as F

from conftest import round_doubles
from speedprofile import schemas
from speedprofile.operators.quality import passed_observations, validate_observations
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import step_one
from speedprofile.streaming import bin_stats as sb
from speedprofile.streaming import quarantine as sq


def bag(df):
    return collections.Counter(tuple(r) for r in round_doubles(df).collect())


def split_readings(spark, small, folder, parts=3):
    obs = Inputs.from_folder(spark, small).observations
    pieces = obs.withColumn("_part", F.pmod(F.xxhash64("segment_id", "utc_minute"), F.lit(parts)))
    for i in range(parts):
        pieces.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_bin_stats_stream_survives_a_restart(spark, small, scratch):
    parts = split_readings(spark, small, os.path.join(scratch, "pieces"))
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    inputs = Inputs.from_folder(spark, small)
    one = step_one(inputs)
    state = os.path.join(scratch, "state")

    def deliver(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(arrivals, f"{i}-{f}"))

    deliver(0)
    sb.start_bin_stats_stream(sb.reading_stream(spark, arrivals, max_files_per_trigger=1), one.enriched,
                              inputs.holidays, state).awaitTermination()
    deliver(1)
    deliver(2)
    sb.start_bin_stats_stream(sb.reading_stream(spark, arrivals, max_files_per_trigger=1), one.enriched,
                              inputs.holidays, state).awaitTermination()
    assert bag(sb.current_bin_stats(spark, state)) == bag(one.bin_stats)


def test_quarantine_stream_equals_batch_validation(spark, small, scratch):
    parts = split_readings(spark, small, os.path.join(scratch, "pieces"))
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(arrivals, f"{i}-{f}"))
    inputs = Inputs.from_folder(spark, small)
    state = os.path.join(scratch, "state")
    sq.start_quarantine_stream(sq.reading_stream(spark, arrivals, max_files_per_trigger=1), inputs.segments,
                               state).awaitTermination()
    out = sq.results(spark, state)
    assert bag(out.quarantined) == bag(validate_observations(inputs.observations, inputs.segments))
    assert bag(out.passed) == bag(passed_observations(inputs.observations, inputs.segments))
    total = out.passed.count() + out.quarantined.count()
    assert total == inputs.observations.count()
    assert out.quarantined.select(*schemas.OBSERVATIONS.fieldNames(), "reason").columns == out.quarantined.columns

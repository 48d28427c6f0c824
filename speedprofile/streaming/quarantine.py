"""Readings validated as they arrive: bad rows to a quarantine output, good rows on.

A reading is quarantined for a missing minute or speed, a negative speed, being a copy of a
reading seen before (in the same micro-batch or any earlier one), or naming an unknown segment.
Each micro-batch is reduced to distinct readings with their counts, compared with the ledger of
readings already seen, and written to the passed, quarantine and seen outputs of an exactly-once
ledger, so the final outputs equal the batch validation over all readings received.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speedprofile import schemas
from speedprofile.config import DEFAULT, Params
from speedprofile.operators.joins import join_per_segment, materialize
from speedprofile.operators.quality import _quarantine
from speedprofile.sources.lookups import read_segments
from speedprofile.streaming import ledger
from speedprofile.streaming.bin_stats import reading_stream

PASSED, QUARANTINE, SEEN = "passed", "quarantine", "seen"
COLS = schemas.OBSERVATIONS.fieldNames()
QUARANTINE_SCHEMA = T.StructType(list(schemas.OBSERVATIONS.fields) + [T.StructField("reason", T.StringType())])


def start_quarantine_stream(readings: DataFrame, segments: DataFrame, location: str, params: Params = DEFAULT):
    """Start the validating stream writing to the ledger at `location`; returns the StreamingQuery."""
    spark = readings.sparkSession
    known = materialize(segments.select("segment_id").distinct().withColumn("_known", F.lit(True)))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.new_attempt()
        groups = batch.groupBy(*COLS).agg(F.count(F.lit(1)).alias("_n"))
        # Readings already seen, read only for the tile groups of this batch (a short list, one
        # entry per tile of the map): the ledger is partitioned by tile group.
        tiles = [r.tilegroup for r in batch.select("tilegroup").distinct().collect()]
        seen = ledger.read(
            spark, location, SEEN, schemas.OBSERVATIONS, before_batch=batch_id, tiles=tiles
        ).withColumn("_seen", F.lit(True))
        compared = groups.join(seen, COLS, "left")
        # Kept for the three outputs; what a lost executor held is computed again from the batch.
        g = join_per_segment(compared, known, ["segment_id"], params.broadcast_max_rows, params.salt_buckets, "left").persist()
        null_minute = F.col("utc_minute").isNull()
        null_speed = ~null_minute & F.col("speed_kph").isNull()
        negative = ~null_minute & ~null_speed & (F.col("speed_kph") < 0)
        usable = ~null_minute & ~null_speed & ~negative
        fresh = usable & F.col("_seen").isNull()
        copies = F.when(fresh, F.col("_n") - 1).otherwise(F.col("_n"))
        bad = _quarantine(
            g,
            COLS,
            [
                ("null_minute", null_minute, F.col("_n")),
                ("null_speed", null_speed, F.col("_n")),
                ("negative_speed", negative, F.col("_n")),
                ("repeated", usable & (copies > 0), copies),
                ("unknown_segment", fresh & F.col("_known").isNull(), F.lit(1)),
            ],
        )
        ledger.append(bad, f"{location}/{QUARANTINE}", batch_id, attempt)
        ledger.append(g.where(fresh & F.col("_known").isNotNull()).select(*COLS), f"{location}/{PASSED}", batch_id, attempt)
        ledger.append(g.where(fresh).select(*COLS), f"{location}/{SEEN}", batch_id, attempt, by=("tilegroup",))
        ledger.commit(spark, location, batch_id, attempt)
        g.unpersist()

    return (
        readings.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


@dataclass(frozen=True)
class QuarantineResult:
    passed: DataFrame
    quarantined: DataFrame


def results(spark: SparkSession, location: str) -> QuarantineResult:
    return QuarantineResult(
        ledger.read(spark, location, PASSED, schemas.OBSERVATIONS),
        ledger.read(spark, location, QUARANTINE, QUARANTINE_SCHEMA),
    )


def run_quarantine_stream(
    spark: SparkSession, folder: str, location: str, max_files_per_trigger: int | None = None,
    params: Params = DEFAULT,
) -> QuarantineResult:
    """Stream `<folder>/observations.parquet` through validation and return both outputs."""
    segments = read_segments(spark, f"{folder.rstrip('/')}/segments.parquet")
    readings = reading_stream(spark, f"{folder.rstrip('/')}/observations.parquet", max_files_per_trigger)
    start_quarantine_stream(readings, segments, location, params).awaitTermination()
    return results(spark, location)

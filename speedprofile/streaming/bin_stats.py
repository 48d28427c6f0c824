"""Step-one bin statistics maintained while readings arrive as a stream.

The segment's 85th percentile, and so the trim, depends on all of its readings, including those
still to come. The stream therefore keeps the reduced state the batch job works from: counts per
(segment, country, bin, usable, speed). Each micro-batch adds its counts to an exactly-once
ledger; the bin statistics are computed from the ledger on demand and equal the batch result over
all readings received so far. Late and out-of-order readings simply add counts; none is dropped.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from speedprofile import schemas
from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.operators.joins import materialize
from speedprofile.operators.locale import enrich_segments, filter_holiday_years
from speedprofile.operators.observe import attach_locale, bins_from_counts, speed_counts, zone_names
from speedprofile.operators.detect import candidates_from_baseline
from speedprofile.plans.inputs import Inputs
from speedprofile.streaming import ledger

COUNTS = "counts"
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("tilegroup", T.IntegerType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("usable", T.BooleanType()),
        T.StructField("speed_kph", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def reading_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Readings of the table at `path`, oldest file first: one Parquet file, or a folder of them,
    plain or partitioned by tile group."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A stream reads folders; a pattern that matches one file alone stands for that file.
    return reader.parquet(path if _is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]")


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Only a folder is accepted as the base of partition folders."""
    try:
        spark.read.schema(schemas.OBSERVATIONS).option("basePath", path).parquet(path)
    except IllegalArgumentException:
        return False
    return True


def start_bin_stats_stream(
    readings: DataFrame,
    enriched: DataFrame,
    holidays: DataFrame,
    location: str,
    params: Params = DEFAULT,
):
    """Start the stream that adds each micro-batch's reduced counts to the ledger at `location`.

    Progress is checkpointed under `location`, so a restarted stream resumes after the last
    committed batch. Returns the StreamingQuery.
    """
    spark = readings.sparkSession
    holidays = filter_holiday_years(holidays, params.holiday_years)
    zones = zone_names(enriched)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        attempt = ledger.new_attempt()
        counts = speed_counts(attach_locale(batch, enriched, params), holidays, zones).select(
            *COUNT_SCHEMA.fieldNames()
        )
        ledger.append(counts, f"{location}/{COUNTS}", batch_id, attempt)
        ledger.commit(spark, location, batch_id, attempt)

    return (
        readings.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_bin_stats(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    """Bin statistics of every reading committed to the ledger so far."""
    from pyspark.sql import functions as F

    from speedprofile.functions.speed import kph_to_mph

    counts = ledger.read(spark, location, COUNTS, COUNT_SCHEMA)
    merged = (
        counts.groupBy(*KEY, "country_code", "bin", "usable", "speed_kph")
        .agg(F.sum("n").alias("n"))
        .withColumn("speed_mph", kph_to_mph(F.col("speed_kph")))
    )
    return bins_from_counts(merged, params)


def run_bin_stats_stream(
    spark: SparkSession, folder: str, location: str, max_files_per_trigger: int | None = None,
    params: Params = DEFAULT,
) -> DataFrame:
    """Stream `<folder>/observations.parquet` through to the end and return the bin statistics."""
    inputs = Inputs.from_folder(spark, folder)
    candidates = materialize(candidates_from_baseline(inputs.baseline, params))
    enriched = materialize(enrich_segments(candidates, inputs.segments, inputs.process_groups))
    readings = reading_stream(spark, f"{folder.rstrip('/')}/observations.parquet", max_files_per_trigger)
    query = start_bin_stats_stream(readings, enriched, inputs.holidays, location, params)
    query.awaitTermination()
    return current_bin_stats(spark, location, params)

"""Readings as a file or a folder, sorted staged files, replaced and refused outputs, exact percentiles."""

import glob

import pytest
from pyspark.sql import functions as F

from speedprofile import schemas
from speedprofile.errors import OutputExistsError
from speedprofile.operators.observe import segment_percentile
from speedprofile.plans import jobs
from speedprofile.sources import tiles
from speedprofile.streaming.bin_stats import reading_stream


@pytest.mark.parametrize("layout", ["file", "folder", "tiles"])
def test_stream_reads_the_whole_table(spark, small, scratch, layout):
    table = spark.read.parquet(f"{small}/observations.parquet")
    path = f"{small}/observations.parquet"
    if layout != "file":
        path = f"{scratch}/observations.parquet"
        writer = table.repartition(3).write
        (writer.partitionBy("tilegroup") if layout == "tiles" else writer).parquet(path)
    query = reading_stream(spark, path).writeStream.format("memory").queryName(f"readings_{layout}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"readings_{layout}").count() == table.count()


def _stage(spark, numbers):
    stats = spark.createDataFrame(
        [(t, 7, "US", 1 + i % 7, d, i % 5, i, 0.1, 3) for t in numbers for i, d in enumerate(["weekend", "weekday"] * 20)],
        "tilegroup int, segment_id long, country_code string, iso_weekday int, day_type string, slot int, bin int, inv_speed_sum double, n_obs long",
    )
    return stats, stats.select("tilegroup", "segment_id", "bin")


def test_staged_files_are_sorted(spark, scratch):
    jobs.write_stage(*_stage(spark, [1, 2]), scratch + "/stage")
    files = glob.glob(f"{scratch}/stage/bin_stats/tilegroup=*/run=*/*.parquet")
    assert len(files) == 2
    for file in files:
        order = [(r.day_type, r.slot) for r in spark.read.parquet(file).collect()]
        assert order == sorted(order)


def test_overwriting_leaves_no_old_rows_and_other_tiles_stay(spark, scratch):
    location = scratch + "/stage"
    jobs.write_stage(*_stage(spark, [1, 2]), location)
    with pytest.raises(OutputExistsError):
        jobs.write_stage(*_stage(spark, [2]), location)
    jobs.write_stage(*_stage(spark, [3]), location, tiles=[3])
    jobs.write_stage(*_stage(spark, [2]), location, overwrite=True, tiles=[1, 2])
    left = tiles.read_tiles(spark, f"{location}/bin_stats", schemas.BIN_STATS).select("tilegroup").distinct().collect()
    assert {r.tilegroup for r in left} == {2, 3}


def test_percentile_by_bands_is_exact(spark):
    rows = spark.range(4000).select(
        F.lit(1).alias("tilegroup"), (F.col("id") % 40 % 7).alias("segment_id"), (F.rand(3) * 90).alias("speed_mph"), (1 + F.col("id") % 3).alias("n")
    )
    one = spark.createDataFrame([(1, 99, 50.0, 1), (1, 98, None, 2), (1, 97, 10.0, 1), (1, 97, 80.0, 1)], "tilegroup int, segment_id long, speed_mph double, n long")
    counts = rows.union(one).cache()
    whole = counts.groupBy("segment_id").agg(F.percentile("speed_mph", 0.85, F.col("n")).alias("p85_mph"))
    want = {r.segment_id: r.p85_mph for r in whole.collect()}
    got = {r.segment_id: r.p85_mph for r in segment_percentile(counts, 0.85).collect()}
    assert want.pop(98) is None
    assert got == pytest.approx(want)

"""Tile-partitioned datasets with per-tile commits.

Layout of a dataset at `location`:

    location/tilegroup=00001/run=r<id>/part-*.parquet   data of one tile written by one run
    location/_commits/*.parquet                         one record per (tile, run) written in full

A write puts each tile's rows into a fresh run folder and then appends a commit record for every
tile it wrote. Readers take, per tile, the run of the latest commit, so a tile is replaced whole
by committing a new run, and a tile whose write stopped half-way (data without a commit) is never
read. Nothing is ever deleted: superseded runs stay on storage, unreferenced. Tile labels are
zero-padded to five digits, and partition discovery reads them back as integers.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speedprofile.errors import OutputExistsError

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("tilegroup", T.IntegerType()),
        T.StructField("run", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("files", T.LongType()),
        T.StructField("committed_at", T.LongType()),
    ]
)


def _join(location: str, name: str) -> str:
    return location.rstrip("/") + "/" + name


def read_commits(spark: SparkSession, location: str) -> DataFrame:
    """All commit records of a dataset; empty when there are none yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_join(location, COMMITS))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_commits(spark: SparkSession, location: str) -> DataFrame:
    """Per tile, the run of its latest commit, with that run's row and file counts."""
    latest = F.max(F.struct("committed_at", "run", "rows", "files"))
    return (
        read_commits(spark, location)
        .groupBy("tilegroup")
        .agg(latest.alias("c"))
        .select("tilegroup", "c.run", "c.rows", "c.files", "c.committed_at")
    )


def _raw(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        df = spark.read.option("basePath", location).parquet(location)
    except AnalysisException:
        return None
    if "tilegroup" not in df.columns or "run" not in df.columns:
        return None
    return df.withColumn("tilegroup", F.col("tilegroup").cast("int"))


def committed_tiles(spark: SparkSession, location: str) -> set[int]:
    """Tile groups with a committed run. A small set: one entry per tile of the map."""
    return {r.tilegroup for r in latest_commits(spark, location).select("tilegroup").collect()}


def tiles_with_data(spark: SparkSession, location: str) -> set[int]:
    """Tile groups with data files of any run, committed or not."""
    raw = _raw(spark, location)
    if raw is None:
        return set()
    return {r.tilegroup for r in raw.select("tilegroup").distinct().collect()}


def existing_tiles(spark: SparkSession, location: str, lo: int | None = None, hi: int | None = None) -> set[int]:
    """Tile groups of lo..hi with any output; an open end has no limit."""
    found = committed_tiles(spark, location) | tiles_with_data(spark, location)
    return {t for t in found if (lo is None or t >= lo) and (hi is None or t <= hi)}


def read_tiles(
    spark: SparkSession, location: str, schema: T.StructType, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """The committed rows of tiles lo..hi, in the declared column order and types.

    There is one committed run per tile at most, so their names go into the filter as values and the
    files of superseded runs are never opened.
    """
    raw = _raw(spark, location)
    if raw is None:
        return spark.createDataFrame([], schema)
    commits = latest_commits(spark, location).select("tilegroup", "run")
    if lo is not None:
        raw, commits = raw.where(F.col("tilegroup") >= lo), commits.where(F.col("tilegroup") >= lo)
    if hi is not None:
        raw, commits = raw.where(F.col("tilegroup") <= hi), commits.where(F.col("tilegroup") <= hi)
    raw = raw.where(F.col("run").isin([r.run for r in commits.select("run").distinct().collect()]))
    rows = raw.join(F.broadcast(commits), ["tilegroup", "run"], "left_semi")
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_absent(spark: SparkSession, location: str, tiles: Iterable[int] | None, overwrite: bool) -> None:
    """Fail when any of the tiles (all when None) already has output, unless overwrite is asked."""
    if overwrite:
        return
    present = existing_tiles(spark, location)
    clash = sorted(present if tiles is None else present & set(tiles))
    if clash:
        raise OutputExistsError(f"{location}: output exists for tile groups {clash}; pass overwrite=True")


def write_run(
    df: DataFrame,
    location: str,
    files_per_tile: int = 1,
    sort_within: Sequence[str] = (),
    bucket_by: Sequence[str] = ("segment_id",),
) -> str:
    """Write df partitioned by tile group into a new run, not yet visible to readers.

    At most files_per_tile files per tile: rows are hash-partitioned on the tile and a bucket of
    `bucket_by`, so one tile is spread over at most that many writer tasks. Returns the run id.
    """
    run = "r" + uuid.uuid4().hex
    df = df.withColumn("run", F.lit(run)).withColumn("tilegroup", F.format_string("%05d", F.col("tilegroup")))
    files_per_tile = max(1, int(files_per_tile))
    if files_per_tile == 1:
        out = df.repartition("tilegroup")
    else:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_by]), F.lit(files_per_tile))
        out = df.repartition(F.col("tilegroup"), bucket)
    # Sorted by the folder columns first, which the writer asks for, so that it keeps this order.
    out = out.sortWithinPartitions("tilegroup", "run", *sort_within)
    out.write.mode("append").partitionBy("tilegroup", "run").parquet(location)
    return run


def run_report(spark: SparkSession, location: str, run: str) -> DataFrame:
    """(tilegroup, rows, files) of what a run wrote, read back from storage."""
    raw = _raw(spark, location)
    if raw is None:  # nothing was written: the result had no rows
        raw = spark.createDataFrame([], "tilegroup int, run string")
    return (
        raw.where(F.col("run") == run)
        .select("tilegroup", F.input_file_name().alias("_file"))
        .groupBy("tilegroup", "_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("tilegroup")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"))
    )


def read_run(spark: SparkSession, location: str, run: str) -> DataFrame:
    """The rows a run wrote, committed or not, to check them before they are published."""
    return _raw(spark, location).where(F.col("run") == run)


def stale_runs(spark: SparkSession, location: str) -> DataFrame:
    """(tilegroup, stale_runs, stale_rows, stale_files, stale_bytes, paths) of runs that a later commit replaced.

    Lists only data that is still on storage. No reader opens the listed files, so an operator may
    delete them; current runs and unfinished writes are never listed. Changes nothing.
    """
    schema = "tilegroup int, stale_runs bigint, stale_rows bigint, stale_files bigint, stale_bytes bigint, paths array<string>"
    raw = _raw(spark, location)
    if raw is None:
        return spark.createDataFrame([], schema)
    current = latest_commits(spark, location).select("tilegroup", F.col("run").alias("current"))
    replaced = read_commits(spark, location).join(current, "tilegroup").where("run != current")
    files = raw.select("tilegroup", "run", "_metadata.file_path", "_metadata.file_size").join(
        F.broadcast(replaced.select("tilegroup", "run").distinct()), ["tilegroup", "run"], "left_semi"
    )
    per_file = files.groupBy("tilegroup", "run", "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes")
    )
    return per_file.groupBy("tilegroup").agg(
        F.countDistinct("run").alias("stale_runs"),
        F.sum("rows").alias("stale_rows"),
        F.count(F.lit(1)).alias("stale_files"),
        F.sum("bytes").alias("stale_bytes"),
        F.collect_list("file_path").alias("paths"),
    )


def commit_run(spark: SparkSession, location: str, run: str, commit_empty: Iterable[int] = ()) -> DataFrame:
    """Make a run visible: one commit record per tile it wrote, and per tile in commit_empty
    (committed with no rows, so an empty result still replaces what the tile held).
    Returns the commit records (tilegroup, rows, files)."""
    stamp = time.time_ns()
    records = run_report(spark, location, run).select(
        F.col("tilegroup").cast("int"), F.lit(run).alias("run"), "rows", "files", F.lit(stamp).alias("committed_at")
    )
    empty = [int(t) for t in commit_empty]
    if empty:
        have = {r.tilegroup for r in records.select("tilegroup").collect()}
        extra = spark.createDataFrame([(t, run, 0, 0, stamp) for t in empty if t not in have], COMMIT_SCHEMA)
        records = records.unionByName(extra)
    records = records.cache()
    records.coalesce(1).write.mode("append").parquet(_join(location, COMMITS))
    return records.select("tilegroup", "rows", "files")


def write_tiles(
    df: DataFrame,
    location: str,
    files_per_tile: int = 1,
    sort_within: Sequence[str] = (),
    bucket_by: Sequence[str] = ("segment_id",),
    commit_empty: Iterable[int] = (),
) -> DataFrame:
    """Write df partitioned by tile group into a new run and commit every tile written.

    Returns the commit records (tilegroup, rows, files) of this run.
    """
    run = write_run(df, location, files_per_tile, sort_within, bucket_by)
    return commit_run(df.sparkSession, location, run, commit_empty)

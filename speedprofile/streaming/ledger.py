"""Exactly-once outputs of micro-batches.

Each micro-batch writes its rows under `batch=<id>/attempt=<uuid>` and then appends a commit
record. Readers take, per batch, only the latest committed attempt. A batch replayed after a
restart (Spark replays the last uncommitted batch with the same id) therefore replaces its earlier
attempt instead of adding to it, and a write that stopped half-way is never read. Nothing is
deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.LongType()),
    ]
)


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex


def append(df: DataFrame, location: str, batch: int, attempt: str, by: tuple[str, ...] = ()) -> None:
    """Write one output of a micro-batch attempt (not yet visible to readers), optionally also
    partitioned by the columns `by` so readers can prune on them."""
    (
        df.withColumn("batch", F.lit(int(batch)).cast("bigint"))
        .withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .partitionBy("batch", "attempt", *by)
        .parquet(location)
    )


def commit(spark: SparkSession, location: str, batch: int, attempt: str) -> None:
    """Make an attempt's outputs under `location` visible, replacing earlier attempts of the batch."""
    spark.createDataFrame([(int(batch), attempt, time.time_ns())], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{location.rstrip('/')}/{COMMITS}")


def committed(spark: SparkSession, location: str) -> DataFrame:
    """(batch, attempt) of the latest commit of every batch."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{location.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        commits = spark.createDataFrame([], _COMMIT_SCHEMA)
    return commits.groupBy("batch").agg(F.max(F.struct("committed_at", "attempt")).alias("c")).select(
        "batch", "c.attempt"
    )


def read(
    spark: SparkSession, location: str, output: str, schema: T.StructType, before_batch: int | None = None,
    tiles: list[int] | None = None,
) -> DataFrame:
    """Committed rows of one output, optionally only of batches before `before_batch` and of the
    given tile groups (a partition filter when the output is partitioned by tile group)."""
    path = f"{location.rstrip('/')}/{output}"
    live = committed(spark, location)
    if before_batch is not None:
        live = live.where(F.col("batch") < before_batch)
    full = T.StructType(
        list(schema.fields) + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    try:
        rows = spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if tiles is not None:
        rows = rows.where(F.col("tilegroup").isin(tiles))
    return rows.join(F.broadcast(live), ["batch", "attempt"], "left_semi").select(*schema.fieldNames())

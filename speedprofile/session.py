"""Session settings the job is tuned for, and the shared scratch folder it writes into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for running the job at scale. Adaptive execution sizes shuffles at runtime, splits
# skewed join partitions and turns joins whose measured side is small into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Profiles are partitioned by (tilegroup, segment_id) for their windows; letting a join on
    # (tilegroup, segment_id, bin) reuse that partitioning saves two shuffles in the correction.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the session's checkpoint folder.

    On a cluster it must be configured (spark.checkpoint.dir on a shared file system). Only a
    local-mode session without one gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job on a cluster")
    root = tempfile.mkdtemp(prefix="speedprofile-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet under the scratch root and read back, for results that several steps read."""
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)

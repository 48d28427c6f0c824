"""Files that tasks write themselves, in the folder that all executors share.

A task that is retried writes under a new name, and only the names that a written manifest table
lists are read, so a lost executor leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from speedprofile.session import fresh_location, scratch_root

BATCH_BYTES = 8 << 20
BROADCAST_IDS = 2_000_000  # document ids sent to every executor at most
# Workers live on from stage to stage; with these, large buffers go back to the system once they are freed.
_RETURN_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": str(1 << 22)}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package from where this process did, and name the shared folder.

    Unless the session sets another size, workers get rows in batches of BATCH_BYTES, as texts are long.
    """
    scratch_root(spark)
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    for name, value in _RETURN_MEMORY.items():
        environment.setdefault(name, value)
    paths = environment.get("PYTHONPATH", "").split(":")
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = ":".join(p for p in [PACKAGE_ROOT, *paths] if p)


def written(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet in the shared folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    folder = fresh_location(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name under folder that no other task attempt uses."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_write(uri: str):
    files, path = _resolve(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def put_file(uri: str, data: bytes) -> None:
    """Write a file whole under a fixed name. Attempts of one task write equal files, so any may win."""
    files, path = _resolve(uri)
    draft = new_file(uri.rpartition("/")[0], ".part")
    with open_write(draft) as out:
        out.write(data)
    files.move(_resolve(draft)[1], path)


def open_read(uri: str):
    files, path = _resolve(uri)
    return files.open_input_file(path)

"""The two tiled fact tables: weekly baseline profiles and raw speed readings.

Either may be one Parquet file with a `tilegroup` column or a directory partitioned as
`tilegroup=NNNNN`; partition discovery reads the zero-padded label as an integer. A tile range
becomes a filter on `tilegroup`, which Spark turns into partition pruning or a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedprofile import schemas
from speedprofile.schemas import conform


def in_tiles(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows whose tile group lies in the inclusive range; an open end is unbounded."""
    if lo is not None:
        df = df.where(F.col("tilegroup") >= F.lit(int(lo)))
    if hi is not None:
        df = df.where(F.col("tilegroup") <= F.lit(int(hi)))
    return df


def read_baseline(spark: SparkSession, path: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Weekly profiles of tiles lo..hi (all when None), columns checked and in declared types."""
    return in_tiles(conform(spark.read.parquet(path), schemas.BASELINE, "baseline"), lo, hi)


def read_observations(
    spark: SparkSession, path: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Raw readings of tiles lo..hi with a double speed and a 64-bit minute.

    Integer speeds or 32-bit minutes in storage are widened, so arithmetic never becomes decimal
    and minutes after 2038 keep their values.
    """
    return in_tiles(conform(spark.read.parquet(path), schemas.OBSERVATIONS, "observations"), lo, hi)

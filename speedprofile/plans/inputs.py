"""The five inputs of the job, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedprofile.sources.facts import read_baseline, read_observations
from speedprofile.sources.lookups import read_holidays, read_process_groups, read_segments

TABLES = ("baseline", "observations", "segments", "process_groups", "holiday_lines")


@dataclass(frozen=True)
class Inputs:
    """Weekly profiles, raw readings and the three lookups (holidays parsed from their lines)."""

    baseline: DataFrame
    observations: DataFrame
    segments: DataFrame
    process_groups: DataFrame
    holidays: DataFrame

    @staticmethod
    def from_paths(
        spark: SparkSession,
        baseline: str,
        observations: str,
        segments: str,
        process_groups: str,
        holiday_lines: str,
        lo: int | None = None,
        hi: int | None = None,
    ) -> "Inputs":
        return Inputs(
            baseline=read_baseline(spark, baseline, lo, hi),
            observations=read_observations(spark, observations, lo, hi),
            segments=read_segments(spark, segments),
            process_groups=read_process_groups(spark, process_groups),
            holidays=read_holidays(spark, holiday_lines),
        )

    @staticmethod
    def from_folder(spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None) -> "Inputs":
        """Inputs stored as `<folder>/<table>.parquet` for the five table names."""
        p = {t: f"{folder.rstrip('/')}/{t}.parquet" for t in TABLES}
        return Inputs.from_paths(spark, **p, lo=lo, hi=hi)

    def only_tiles(self, tiles: Iterable[int]) -> "Inputs":
        """The same inputs restricted to a set of tile groups (lookups are not tiled)."""
        tiles = sorted({int(t) for t in tiles})
        return replace(
            self,
            baseline=self.baseline.where(F.col("tilegroup").isin(tiles)),
            observations=self.observations.where(F.col("tilegroup").isin(tiles)),
        )

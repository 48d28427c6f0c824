"""The target: the profile rows of candidate segments that the correction may replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.config import BINS_PER_WEEK, DEFAULT, KEY, Params


def regular_week(baseline: DataFrame) -> DataFrame:
    """Rows of the regular 672-bin week (bin < 672); no lower bound is applied."""
    return baseline.where(F.col("bin") < BINS_PER_WEEK)


def with_segment_percentile(
    df: DataFrame, col: str = "speed_mph", q: float = DEFAULT.quantile, out: str = "p85_mph"
) -> DataFrame:
    """Add the exact, linearly interpolated q-th percentile of `col` over each segment's rows.

    Profiles hold at most a few hundred rows per segment, so a window over the segment is bounded.
    """
    return df.withColumn(out, F.percentile(col, q).over(Window.partitionBy(*KEY)))


def restrict_to_candidates(baseline: DataFrame, candidates: DataFrame) -> DataFrame:
    """The whole profile of every candidate, each row as often as stored."""
    return baseline.join(candidates.select(*KEY), list(KEY), "left_semi")


def build_target(baseline: DataFrame, candidates: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Candidates' regular-week rows with the percentile of that week as p85_mph."""
    rows = regular_week(restrict_to_candidates(baseline, candidates))
    return with_segment_percentile(rows, "speed_mph", params.quantile).select(
        *KEY,
        "bin",
        F.col("speed_mph").alias("baseline_mph"),
        "points",
        "stddev",
        "week_count",
        "p85_mph",
    )

"""Approximate statistics for cheap thresholds and monitoring at scale.

Each is a single mergeable aggregate (quantile sketch or HyperLogLog), so partial results are
combined map-side and no key, however hot, is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.functions.speed import kph_to_mph, ratio

# Quantile sketch accuracy: rank error at most n / ACCURACY, well inside a one-percentile band.
ACCURACY = 10_000


def approx_segment_p85(obs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per segment with a speed: exact count of speeds and an approximate 85th percentile in mph."""
    mph = kph_to_mph(F.col("speed_kph"))
    return (
        obs.groupBy(*KEY)
        .agg(
            F.count("speed_kph").alias("readings"),
            F.percentile_approx(mph, params.quantile, ACCURACY).alias("p85_mph"),
        )
        .where(F.col("readings") > 0)
    )


def approx_detect_peaks(baseline: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """detect_peaks with a sketch percentile: max speed over an approximate 85th percentile."""
    return (
        baseline.groupBy(*KEY)
        .agg(
            ratio(F.max("speed_mph"), F.percentile_approx("speed_mph", params.quantile, ACCURACY)).alias(
                "max_ratio"
            )
        )
        .where(F.col("max_ratio") > F.lit(params.peak_ratio))
    )


def approx_segments_per_hour(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct segments and exact readings per tile and UTC hour of the week.

    hour_of_week counts from Sunday 00:00 UTC: (utc_minute div 60 + 96) mod 168.
    """
    how = F.pmod(F.expr("utc_minute div 60") + F.lit(96), F.lit(168)).cast("int")
    return (
        obs.where(F.col("utc_minute").isNotNull())
        .groupBy("tilegroup", how.alias("hour_of_week"))
        .agg(
            F.greatest(F.approx_count_distinct("segment_id", rsd), F.lit(1)).cast("bigint").alias("segments"),
            F.count(F.lit(1)).alias("readings"),
        )
    )

"""Reports that review what the correction changed and what it could not correct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import KEY


def flag_counts_by_tile(corrections: DataFrame) -> DataFrame:
    """Rows and distinct segments per tile group and flag."""
    return corrections.groupBy("tilegroup", "flag").agg(
        F.count(F.lit(1)).alias("bins"), F.countDistinct("segment_id").alias("segments")
    )


def correction_impact_by_segment(corrections: DataFrame) -> DataFrame:
    """Per corrected segment: rows, changed rows, largest and mean absolute change, worst bin."""
    change = F.abs(F.col("corrected_mph") - F.col("baseline_mph"))
    return (
        corrections.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("bins"),
            F.sum(F.when(F.col("flag") > 0, 1).otherwise(0)).cast("bigint").alias("changed_bins"),
            F.max(change).alias("max_abs_change"),
            F.avg(change).alias("mean_abs_change"),
            F.max(F.when(change.isNotNull(), F.struct(change.alias("c"), (-F.col("bin")).alias("nb")))).alias("_w"),
        )
        .select(
            *KEY, "bins", "changed_bins", "max_abs_change", "mean_abs_change",
            (-F.col("_w.nb")).cast("int").alias("worst_bin"),
        )
    )


def uncorrectable_candidates(
    candidates: DataFrame, corrections: DataFrame, segments: DataFrame, process_groups: DataFrame
) -> DataFrame:
    """Candidates with no corrected row, with the first reason that applies:
    no_segment, no_group, or no_readings."""
    missing = candidates.select(*KEY).join(corrections.select(*KEY).distinct(), list(KEY), "left_anti")
    known = segments.select("segment_id").distinct().withColumn("_seg", F.lit(True))
    grouped = (
        segments.select("segment_id", "process_group_id")
        .join(process_groups.select("process_group_id").distinct(), "process_group_id", "left_semi")
        .select("segment_id").distinct().withColumn("_grp", F.lit(True))
    )
    return (
        missing.join(known, "segment_id", "left")
        .join(grouped, "segment_id", "left")
        .select(
            *KEY,
            F.when(F.col("_seg").isNull(), F.lit("no_segment"))
            .when(F.col("_grp").isNull(), F.lit("no_group"))
            .otherwise(F.lit("no_readings"))
            .alias("reason"),
        )
    )


def correction_impact_by_slot(corrections: DataFrame) -> DataFrame:
    """Per tile group, day type and quarter-hour slot: corrected bins, changed bins, and the mean
    and largest absolute change, to see at which times of the week corrections cluster."""
    change = F.abs(F.col("corrected_mph") - F.col("baseline_mph"))
    return corrections.groupBy("tilegroup", "day_type", "slot").agg(
        F.count(F.lit(1)).alias("bins"),
        F.sum(F.when(F.col("flag") > 0, 1).otherwise(0)).cast("bigint").alias("changed_bins"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )

"""From corrected bins to the profile set that replaces the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import BINS_PER_WEEK, DEFAULT, KEY
from speedprofile.operators.joins import join_per_segment, materialize, row_count_at_most

BIN_KEY = [*KEY, "bin"]


def _one_correction_per_bin(corrections: DataFrame) -> DataFrame:
    """One corrected row per (tilegroup, segment_id, bin): the one of the first country, nulls first."""
    pick = F.min(
        F.struct(
            F.col("country_code").isNotNull().alias("k0"),
            F.col("country_code").alias("k1"),
            F.col("flag").alias("flag"),
            F.col("corrected_mph").alias("corrected_mph"),
            F.col("n_obs").alias("n_obs"),
        )
    )
    return corrections.groupBy(*BIN_KEY).agg(pick.alias("c")).select(
        *BIN_KEY, "c.corrected_mph", "c.flag", "c.n_obs"
    )


def complete_profiles(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every target bin once: corrected where observed, else the baseline with flag 0 and n_obs 0."""
    bins = target.groupBy(*BIN_KEY).agg(F.min("baseline_mph").alias("baseline_mph"))
    fixed = _one_correction_per_bin(corrections).withColumn("_hit", F.lit(True))
    joined = bins.join(fixed, BIN_KEY, "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        *BIN_KEY,
        "baseline_mph",
        F.when(hit, F.col("corrected_mph")).otherwise(F.col("baseline_mph")).alias("corrected_mph"),
        F.when(hit, F.col("flag")).otherwise(F.lit(0)).cast("int").alias("flag"),
        F.when(hit, F.col("n_obs")).otherwise(F.lit(0)).cast("bigint").alias("n_obs"),
    )


def overlay_corrections(
    baseline: DataFrame, completed: DataFrame, candidates: DataFrame | None = None,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Every baseline row once, with corrected_mph and flag from `completed` where it has the bin.

    When the candidate keys are given and a count proves them small, only candidate rows are
    joined (the candidate set is broadcast to split the baseline); all other rows pass through
    untouched, so most of the baseline is never shuffled.
    """
    fixed = completed.select(*BIN_KEY, "corrected_mph", "flag").withColumn("_hit", F.lit(True))

    def overlay(rows: DataFrame) -> DataFrame:
        hit = F.col("_hit").isNotNull()
        return rows.join(fixed, BIN_KEY, "left").select(
            *BIN_KEY, "speed_mph", "points", "stddev", "week_count",
            F.when(hit, F.col("corrected_mph")).otherwise(F.col("speed_mph")).alias("corrected_mph"),
            F.when(hit, F.col("flag")).otherwise(F.lit(0)).cast("int").alias("flag"),
        )

    if candidates is not None:
        keys = candidates.select(*KEY)
        if row_count_at_most(keys, max_broadcast_rows):
            small = F.broadcast(keys)
            touched = overlay(baseline.join(small, list(KEY), "left_semi"))
            untouched = baseline.join(small, list(KEY), "left_anti").select(
                *BIN_KEY, "speed_mph", "points", "stddev", "week_count",
                F.col("speed_mph").alias("corrected_mph"), F.lit(0).alias("flag"),
            )
            return touched.unionByName(untouched)
    return overlay(baseline)


def to_delivery_schema(overlaid: DataFrame) -> DataFrame:
    """Delivery layout: corrected speed rounded half away from zero to an integer, no diagnostics."""
    return overlaid.select(
        *KEY, "bin",
        F.round(F.col("corrected_mph"), 0).cast("int").alias("speed_mph"),
        "points", "stddev", "week_count",
    )


def full_weeks(baseline: DataFrame, completed: DataFrame, compared: DataFrame, weekly: DataFrame) -> DataFrame:
    """Every bin of the week for every profiled segment, each with the first speed that applies, and its source.

    'readings': built from readings (weekly), where they show the stored profile to be outdated (compared);
    'corrected': a corrected anomaly (completed); 'profile': the stored speed; 'readings' again, where
    none is stored; else 'none'. Speeds are rounded half away from zero. points, stddev and week_count
    come from the same side as the speed. Repeated stored rows count once; stray bins are left out.
    """
    columns = ("speed_mph", "points", "stddev", "week_count")
    stored = baseline.groupBy(*BIN_KEY).agg(F.min(F.struct(*columns)).alias("p"))
    # One row per segment carries the whole week out, so the bins a profile lacks appear too.
    week = F.explode(F.sequence(F.lit(0), F.lit(BINS_PER_WEEK - 1))).alias("bin")
    grid = baseline.select(*KEY).distinct().select(*KEY, week)
    corrected = completed.where((F.col("flag") > 0) & F.col("corrected_mph").isNotNull()).select(*BIN_KEY, "corrected_mph")
    built = weekly.select(*BIN_KEY, F.struct(*columns).alias("w"))
    rows = grid.join(stored, BIN_KEY, "left").join(built, BIN_KEY, "left").join(corrected, BIN_KEY, "left")
    outdated = materialize(compared.where("outdated").select(*KEY, "outdated"))
    rows = join_per_segment(rows, outdated, KEY, DEFAULT.broadcast_max_rows, DEFAULT.salt_buckets, "left")
    from_readings = F.col("w.speed_mph").isNotNull()
    source = (
        F.when(F.col("outdated") & from_readings, "readings")
        .when(F.col("corrected_mph").isNotNull(), "corrected")
        .when(F.col("p.speed_mph").isNotNull(), "profile")
        .when(from_readings, "readings")
        .otherwise("none")
    )
    rows = rows.withColumn("source", source).withColumn("side", F.when(F.col("source") == "readings", F.col("w")).otherwise(F.col("p")))
    speed = F.when(F.col("source") == "corrected", F.col("corrected_mph")).otherwise(F.col("side.speed_mph"))
    return rows.select(
        *BIN_KEY, F.round(speed, 0).cast("int").alias("speed_mph"), *[f"side.{c}" for c in columns[1:]], "source"
    )

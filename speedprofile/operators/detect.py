"""Candidate selection on the weekly baseline profiles.

Two detectors read the baseline: weekday dispersion (the five weekdays disagree in some slot)
and peaks (the highest speed is far above the segment's 85th percentile). Their distinct union
is the set of candidate segments that the rest of the job re-estimates and corrects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, SLOTS_PER_DAY, Params
from speedprofile.functions.speed import ratio


def weekday_slots(baseline: DataFrame, days: Sequence[int] = DEFAULT.weekdays) -> DataFrame:
    """Baseline rows of the given days (Sunday 0), split into day = bin div 96 and slot = bin mod 96.

    Contiguous days are also stated as a bin range so the filter reaches the Parquet scan.
    """
    days = sorted(set(int(d) for d in days))
    day = F.expr(f"bin div {SLOTS_PER_DAY}").cast("int")
    df = baseline
    if days and days == list(range(days[0], days[-1] + 1)) and days[0] >= 0:
        df = df.where(
            (F.col("bin") >= days[0] * SLOTS_PER_DAY) & (F.col("bin") < (days[-1] + 1) * SLOTS_PER_DAY)
        )
    return df.select(
        *KEY,
        "bin",
        day.alias("day"),
        (F.col("bin") % SLOTS_PER_DAY).cast("int").alias("slot"),
        "speed_mph",
    ).where(F.col("day").isin(days))


def detect_weekday_dispersion(baseline: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(tilegroup, segment_id, slot, sd_mph) where the weekdays' sample stddev exceeds max_sd.

    A group with fewer than two non-null speeds has a null deviation and is never returned.
    """
    return (
        weekday_slots(baseline, params.weekdays)
        .groupBy(*KEY, "slot")
        .agg(F.stddev_samp("speed_mph").alias("sd_mph"))
        .where(F.col("sd_mph") > F.lit(params.max_sd))
    )


def peak_ratios(baseline: DataFrame, quantile: float = DEFAULT.quantile) -> DataFrame:
    """Per segment, max(speed) over its exact percentile of all bins; null when that is 0 or null."""
    return baseline.groupBy(*KEY).agg(
        ratio(F.max("speed_mph"), F.percentile("speed_mph", quantile)).alias("max_ratio")
    )


def detect_peaks(baseline: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(tilegroup, segment_id, max_ratio) of segments whose peak ratio is strictly above the limit."""
    return peak_ratios(baseline, params.quantile).where(F.col("max_ratio") > F.lit(params.peak_ratio))


def select_candidates(dispersion: DataFrame, peaks: DataFrame) -> DataFrame:
    """Distinct (tilegroup, segment_id) found by either detector."""
    return dispersion.select(*KEY).unionByName(peaks.select(*KEY)).distinct()


def candidates_from_baseline(baseline: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Both detectors and their union over one baseline."""
    return select_candidates(
        detect_weekday_dispersion(baseline, params), detect_peaks(baseline, params)
    )


def candidate_reasons(dispersion: DataFrame, peaks: DataFrame) -> DataFrame:
    """One row per candidate: which detectors fired ('dispersion', 'peak', 'both') and how strongly."""
    disp = dispersion.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("dispersion_slots"), F.max("sd_mph").alias("max_sd_mph")
    )
    peak = peaks.select(*KEY, "max_ratio", F.lit(True).alias("_peak"))
    both = disp.withColumn("_disp", F.lit(True)).join(peak, list(KEY), "full_outer")
    reason = (
        F.when(F.col("_disp") & F.col("_peak"), F.lit("both"))
        .when(F.col("_disp"), F.lit("dispersion"))
        .otherwise(F.lit("peak"))
    )
    return both.select(
        *KEY,
        reason.alias("reason"),
        F.coalesce(F.col("dispersion_slots"), F.lit(0)).cast("bigint").alias("dispersion_slots"),
        "max_sd_mph",
        "max_ratio",
    )


def candidate_counts_by_tile(reasons: DataFrame, baseline: DataFrame) -> DataFrame:
    """Candidates per tile group and reason, beside the number of profiled segments of the tile."""
    profiled = baseline.groupBy("tilegroup").agg(
        F.countDistinct("segment_id").alias("profiled_segments")
    )
    counts = reasons.groupBy("tilegroup", "reason").agg(
        F.countDistinct("segment_id").alias("segments")
    )
    return counts.join(profiled, "tilegroup", "left").select(
        "tilegroup", "reason", "segments", "profiled_segments"
    )


SWEEP_MAX_SD = (5.0, 7.5, 10.0, 12.5, 15.0)
SWEEP_MAX_RATIO = (1.15, 1.20, 1.25, 1.30, 1.40)


def threshold_sweep(
    baseline: DataFrame,
    max_sds: Sequence[float] = SWEEP_MAX_SD,
    max_ratios: Sequence[float] = SWEEP_MAX_RATIO,
    params: Params = DEFAULT,
) -> DataFrame:
    """Candidate counts for every pair of dispersion and peak thresholds.

    Each segment is reduced once to its largest weekday-slot deviation and its peak ratio; a
    segment is found at threshold t exactly when that value exceeds t. All grid points are then
    counted in one aggregate of conditional sums, so the grid costs no extra pass or join.
    """
    per_slot = (
        weekday_slots(baseline, params.weekdays)
        .groupBy(*KEY, "slot")
        .agg(F.stddev_samp("speed_mph").alias("sd"))
        .groupBy(*KEY)
        .agg(F.max("sd").alias("max_sd"))
    )
    per_segment = per_slot.join(peak_ratios(baseline, params.quantile), list(KEY), "full_outer")
    disp = {s: F.coalesce(F.col("max_sd") > F.lit(s), F.lit(False)) for s in max_sds}
    peak = {r: F.coalesce(F.col("max_ratio") > F.lit(r), F.lit(False)) for r in max_ratios}

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    aggs, points = [], []
    for i, s in enumerate(max_sds):
        for j, r in enumerate(max_ratios):
            aggs += [
                n(disp[s]).alias(f"d{i}_{j}"),
                n(peak[r]).alias(f"p{i}_{j}"),
                n(disp[s] | peak[r]).alias(f"c{i}_{j}"),
            ]
            points.append(
                F.struct(
                    F.lit(float(s)).alias("max_sd"),
                    F.lit(float(r)).alias("max_ratio"),
                    F.col(f"d{i}_{j}").alias("dispersion_segments"),
                    F.col(f"p{i}_{j}").alias("peak_segments"),
                    F.col(f"c{i}_{j}").alias("candidates"),
                )
            )
    return per_segment.agg(*aggs).select(F.explode(F.array(*points)).alias("p")).select("p.*")

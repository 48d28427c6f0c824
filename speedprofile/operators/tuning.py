"""Learn a trim ratio per road class from the readings themselves.

The trim drops readings above a fixed multiple (1.25) of their segment's 85th-percentile speed.
Where speeds scatter more, one multiple trims harder. Here a class's normal spread is how far the
95th percentile of its readings lies above their segment's 85th; both barely move when a few
readings are far too high, and neither depends on how slow the rush hour gets. The fastest class
keeps the fixed multiple, and every other class gets as many of its own spreads above the 85th
percentile as that leaves the fastest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.functions.speed import kph_to_mph, ratio, reciprocal
from speedprofile.operators.joins import checked_broadcast, join_per_segment, materialize, salted_join
from speedprofile.operators.locale import enrich_segments
from speedprofile.operators.observe import attach_locale, finish_bins, segment_percentile, speed_counts, zone_names

_MAX_CLASSES = 10_000  # road classes are a handful of codes


def tune_trim_ratio_by_road_class(
    obs: DataFrame, segments: DataFrame, baseline: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """One row per road class: segments, readings, typical speed, spread and the learned ratio.

    Classes are ordered by the mean speed of their profiles, those without a profile last. A slower
    class never gets a lower ratio than a faster one, and none gets less than the fixed multiple.
    """
    counts = (
        obs.where(F.col("speed_kph").isNotNull())
        .groupBy(*KEY, "speed_kph")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*KEY, "n", kph_to_mph(F.col("speed_kph")).alias("speed_mph"))
    )
    classes = segments.where(F.col("frc").isNotNull()).select("segment_id", "frc").distinct()
    limits = segment_percentile(counts, params.quantile).where("p85_mph > 0")
    per_segment = materialize(limits.join(classes, "segment_id").select(*KEY, "frc", "p85_mph"))
    rated = join_per_segment(counts, per_segment, KEY, params.broadcast_max_rows, params.salt_buckets)
    r = ratio(F.col("speed_mph"), F.col("p85_mph"))
    above = r > F.lit(params.trim_ratio)
    measured = (
        rated.groupBy("frc", F.round(r, 4).alias("ratio"), above.alias("above"))
        .agg(F.sum("n").alias("n"))
        .groupBy("frc")
        .agg(
            F.sum("n").alias("readings"),
            (F.sum(F.when(F.col("above"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share_above_default"),
            (F.percentile("ratio", 0.95, F.col("n")) - 1).alias("spread"),
        )
    )
    typical = (
        baseline.groupBy(*KEY).agg(F.avg("speed_mph").alias("speed_mph"))
        .join(classes, "segment_id")
        .groupBy("frc")
        .agg(F.avg("speed_mph").alias("typical_mph"))
    )
    # One row per road class from here on, so one window over all of them is small.
    by_speed = Window.orderBy(F.desc_nulls_last("typical_mph"), "frc")
    fastest = F.first("spread").over(by_speed)
    scaled = 1 + F.lit(params.trim_ratio - 1) * F.col("spread") / F.when(fastest > 0, fastest)
    return (
        per_segment.groupBy("frc").agg(F.countDistinct(*KEY).alias("segments"))
        .join(measured, "frc")
        .join(typical, "frc", "left")
        .withColumn("raw_ratio", scaled)
        .withColumn("learned_ratio", F.greatest(F.lit(params.trim_ratio), F.max("raw_ratio").over(by_speed)))
        .select(
            "frc", "segments", "readings", "typical_mph", "spread", "share_above_default", "raw_ratio", "learned_ratio"
        )
    )


def summarize_with_class_ratios(
    obs: DataFrame,
    candidates: DataFrame,
    segments: DataFrame,
    process_groups: DataFrame,
    holidays: DataFrame,
    ratios: DataFrame,
    params: Params = DEFAULT,
) -> DataFrame:
    """Bin statistics of candidates per road class, each class trimmed at its own ratio.

    ratios: (frc, learned_ratio), one row per class. A segment without a class, or whose class has no
    ratio, is trimmed at the fixed multiple. default_n_obs counts the readings that the fixed
    multiple would keep in the same bin.
    """
    locales = materialize(enrich_segments(candidates, segments, process_groups, ["frc"]))
    counts = speed_counts(attach_locale(obs, locales, params, ["frc"]), holidays, zone_names(locales), ["frc"])
    limits = segment_percentile(counts, params.quantile)
    learned = checked_broadcast(ratios.select("frc", "learned_ratio"), _MAX_CLASSES)
    fixed = F.lit(params.trim_ratio)
    r = ratio(F.col("speed_mph"), F.col("p85_mph"))
    kept = (
        salted_join(counts, limits, KEY, params.salt_buckets)
        .join(learned, "frc", "left")
        .withColumn("trim_ratio", F.coalesce("learned_ratio", fixed))
        .where(F.col("usable") & (r <= F.col("trim_ratio")))
    )
    sums = kept.groupBy(*KEY, "country_code", "frc", "bin", "trim_ratio").agg(
        F.sum(F.col("n") * reciprocal(F.col("speed_mph"), params.pace_offset)).alias("inv_speed_sum"),
        F.sum("n").cast("bigint").alias("n_obs"),
        F.sum(F.when(r <= fixed, F.col("n")).otherwise(0)).cast("bigint").alias("default_n_obs"),
    )
    return finish_bins(sums, ["frc"], ["trim_ratio", "inv_speed_sum", "n_obs", "default_n_obs"])

"""From raw readings to bin statistics: locale, local time, holidays, trim, harmonic sums.

The readings table is by far the largest input, and one segment may own a large share of it.
The summary therefore reads and shuffles readings once, to where the others of their bin are (a
segment in a few places), and reduces them there to counts per (segment, country, bin, usability,
speed). The segment's exact 85th percentile is found in those counts band by band of speed, and
broadcast back to them. What later shuffles move depends on segments and bins, not on readings, and
no task gathers all rows of a large segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.functions import weektime
from speedprofile.functions.speed import kph_to_mph, ratio, reciprocal
from speedprofile.operators.joins import (
    PIECE,
    checked_broadcast,
    join_per_segment,
    materialize,
    salted_join,
)
from speedprofile.operators.locale import _MAX_HOLIDAYS, holiday_days
from speedprofile.session import stored

SEGMENT_PARTS = 8  # tasks that share a segment's readings, by bin
LOCALE_COLUMNS = ("time_zone", "country_code", "holiday_region_id")


def to_mph(obs: DataFrame) -> DataFrame:
    """Readings with speed_mph = speed_kph * 0.621371 in place of speed_kph."""
    return obs.select(*KEY, kph_to_mph(F.col("speed_kph")).alias("speed_mph"), "utc_minute")


def attach_locale(
    obs: DataFrame, locales: DataFrame, params: Params = DEFAULT, keep: Sequence[str] = ()
) -> DataFrame:
    """Readings of the segments in `locales` (per-segment rows keyed by tilegroup and segment_id)
    with their time zone, country and holiday region, and the columns in `keep`; repeated lookup
    rows multiply readings."""
    per_segment = locales.select(*KEY, *LOCALE_COLUMNS, *keep)
    return join_per_segment(
        obs.select(*KEY, "speed_kph", "utc_minute"),
        per_segment,
        KEY,
        params.broadcast_max_rows,
        params.salt_buckets,
    ).select(*KEY, "speed_kph", "utc_minute", *LOCALE_COLUMNS, *keep)


def attach_segment_locale(
    obs: DataFrame, locales: DataFrame, params: Params = DEFAULT, keep: Sequence[str] = ()
) -> DataFrame:
    """As attach_locale, but for lookups keyed by segment_id alone (every segment of a table), and with the
    readings' own columns in `keep`."""
    per_segment = locales.select("segment_id", *LOCALE_COLUMNS)
    return join_per_segment(
        obs.select(*KEY, "speed_kph", "utc_minute", *keep),
        per_segment,
        ["segment_id"],
        params.broadcast_max_rows,
        params.salt_buckets,
    ).select(*KEY, "speed_kph", "utc_minute", *LOCALE_COLUMNS, *keep)


MAX_ZONE_BRANCHES = 200  # zone names given their own constant branch when localizing


def zone_names(locales: DataFrame) -> list[str] | None:
    """Distinct time zones of a locale lookup, or None when there are too many to branch on."""
    names = [
        r.time_zone
        for r in locales.select("time_zone").where(F.col("time_zone").isNotNull()).distinct()
        .limit(MAX_ZONE_BRANCHES + 1).collect()
    ]
    return names if len(names) <= MAX_ZONE_BRANCHES else None


def localize(readings: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """Add local_ts (wall-clock time in the row's zone, as TIMESTAMP_NTZ) and local_date.

    zones: the zone names that occur, if known (see zone_names); a speed-up only.
    """
    local_ts = weektime.local_wall_clock(F.col("utc_minute"), F.col("time_zone"), zones)
    return readings.withColumn("local_ts", local_ts).withColumn("local_date", F.to_date("local_ts"))


def assign_week_bins(localized: DataFrame) -> DataFrame:
    """Add iso_weekday, day_type, slot and bin of local_ts; rows without local time drop."""
    wd = weektime.iso_weekday(F.col("local_ts"))
    slot = weektime.slot_of(F.col("local_ts"))
    return (
        localized.where(F.col("local_ts").isNotNull())
        .withColumn("iso_weekday", wd)
        .withColumn("day_type", weektime.day_type(F.col("iso_weekday")))
        .withColumn("slot", slot)
        .withColumn("bin", weektime.week_bin(F.col("iso_weekday"), F.col("slot")))
    )


def _holiday_table(holidays: DataFrame) -> DataFrame:
    return checked_broadcast(holiday_days(holidays), _MAX_HOLIDAYS)


def flag_holidays(localized: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add is_holiday: the local date is a holiday of the row's holiday region."""
    days = _holiday_table(holidays).withColumn("_hit", F.lit(True))
    cond = (localized["holiday_region_id"] == days["holiday_region_id"]) & (
        localized["local_date"] == days["holiday_day"]
    )
    return (
        localized.join(days, cond, "left")
        .select(localized["*"], F.coalesce(F.col("_hit"), F.lit(False)).alias("is_holiday"))
    )


def exclude_holidays(localized: DataFrame, holidays: DataFrame) -> DataFrame:
    """Drop readings taken on a local holiday of their region; never duplicates a reading."""
    days = _holiday_table(holidays)
    cond = (localized["holiday_region_id"] == days["holiday_region_id"]) & (
        localized["local_date"] == days["holiday_day"]
    )
    return localized.join(days, cond, "left_anti")


def holiday_exclusion_report(localized: DataFrame, holidays: DataFrame) -> DataFrame:
    """Readings removed as holidays, and their distinct segments, per region and local date."""
    days = _holiday_table(holidays)
    cond = (localized["holiday_region_id"] == days["holiday_region_id"]) & (
        localized["local_date"] == days["holiday_day"]
    )
    hits = localized.join(days, cond, "left_semi")
    return hits.groupBy("holiday_region_id", "local_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct(*KEY).alias("segments"),
    )


def speed_counts(
    readings: DataFrame, holidays: DataFrame | None, zones: list[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Reduce located readings to counts per (segment, country, bin, usable, speed) and the columns in `keep`.

    usable is false for holiday readings and readings without local time; such rows still count
    towards the segment's percentile. The counts of a bin lie together, and those of a segment in a few places.
    """
    localized = localize(readings, zones)
    if holidays is not None:
        localized = flag_holidays(localized, holidays)
    else:
        localized = localized.withColumn("is_holiday", F.lit(False))
    wd = weektime.iso_weekday(F.col("local_ts"))
    bin_ = weektime.week_bin(wd, weektime.slot_of(F.col("local_ts")))
    placed = localized.select(
        *KEY,
        "country_code",
        *keep,
        bin_.alias("bin"),
        (F.col("local_ts").isNotNull() & ~F.col("is_holiday")).alias("usable"),
        "speed_kph",
    )
    return (
        placed.withColumn(PIECE, F.pmod("bin", F.lit(SEGMENT_PARTS))).repartition(*KEY, PIECE)
        .groupBy(*KEY, PIECE, "country_code", *keep, "bin", "usable", "speed_kph")
        .agg(F.count(F.lit(1)).alias("n"))
        .drop(PIECE)
        .withColumn("speed_mph", kph_to_mph(F.col("speed_kph")))
    )


def segment_percentile(counts: DataFrame, q: float, params: Params = DEFAULT) -> DataFrame:
    """(tilegroup, segment_id, p85_mph): the exact percentile of speed_mph, each speed weighted by n.

    Speeds are first counted per band of 1 mph. Only the bands that hold the two readings around the
    percentile are then looked at speed by speed, so `counts` is read twice but hardly shuffled.
    """
    speeds = counts.where(F.col("speed_mph").isNotNull()).select(*KEY, F.floor("speed_mph").alias("band"), "speed_mph", "n")
    in_order = Window.partitionBy(*KEY).orderBy("band")
    place = (F.sum("n").over(Window.partitionBy(*KEY)) - 1) * F.lit(q)
    bands = materialize(
        speeds.groupBy(*KEY, "band")
        .agg(F.sum("n").alias("n"))
        .select(*KEY, "band", "n", F.sum("n").over(in_order).alias("upto"), place.alias("place"))
        .where((F.col("upto") > F.floor("place")) & (F.col("upto") - F.col("n") <= F.ceil("place")))
        .select(*KEY, "band", (F.col("upto") - F.col("n")).alias("before"), "place")
    )
    rising = Window.partitionBy(*KEY, "band").orderBy("speed_mph")
    near = (
        join_per_segment(speeds, bands, [*KEY, "band"], params.broadcast_max_rows, params.salt_buckets)
        .groupBy(*KEY, "band", "before", "place", "speed_mph")
        .agg(F.sum("n").alias("n"))
        .withColumn("upto", F.col("before") + F.sum("n").over(rising))
    )
    below = F.min(F.when(F.col("upto") > F.floor("place"), F.col("speed_mph")))
    above = F.min(F.when(F.col("upto") > F.ceil("place"), F.col("speed_mph")))
    share = F.first("place") - F.floor(F.first("place"))
    return near.groupBy(*KEY).agg((below * (1 - share) + above * share).alias("p85_mph"))


def usable_counts(counts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The speed_counts rows that enter bin statistics: usable and within trim_ratio times the percentile."""
    limits = materialize(segment_percentile(counts, params.quantile, params))
    return join_per_segment(counts, limits, KEY, params.broadcast_max_rows, params.salt_buckets).where(
        F.col("usable") & (ratio(F.col("speed_mph"), F.col("p85_mph")) <= F.lit(params.trim_ratio))
    )


def bins_from_counts(counts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Trim, then harmonic sums per (segment, country, bin), from speed_counts rows."""
    return finish_bins(
        usable_counts(counts, params).groupBy(*KEY, "country_code", "bin").agg(
            F.sum(F.col("n") * reciprocal(F.col("speed_mph"), params.pace_offset)).alias("inv_speed_sum"),
            F.sum("n").cast("bigint").alias("n_obs"),
        )
    )


def finish_bins(sums: DataFrame, keep: Sequence[str] = (), measures: Sequence[str] = ("inv_speed_sum", "n_obs")) -> DataFrame:
    """Bin statistics in their published layout, weekday, day type and slot derived from the bin."""
    wd = weektime.iso_weekday_of_bin(F.col("bin"))
    return sums.select(
        *KEY,
        "country_code",
        *keep,
        wd.alias("iso_weekday"),
        weektime.day_type(wd).alias("day_type"),
        weektime.slot_of_bin(F.col("bin")).alias("slot"),
        "bin",
        *measures,
    )


def summarize_located(
    readings: DataFrame, holidays: DataFrame, params: Params = DEFAULT, zones: list[str] | None = None
) -> DataFrame:
    """Bin statistics of readings that already carry their locale.

    The percentile and the sums both need the reduced counts, which are stored so that the readings
    are read once.
    """
    return bins_from_counts(stored(speed_counts(readings, holidays, zones), "speed-counts"), params)


def summarize_observations(
    obs: DataFrame, enriched: DataFrame, holidays: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Step-one bin statistics of candidate segments.

    enriched: per-candidate locale rows (enrich_segments). Readings are located, the segment's
    85th percentile is taken over all of them, then holidays, readings without local time and
    readings above trim_ratio times the percentile are removed before summing per bin.
    """
    return summarize_located(attach_locale(obs, enriched, params), holidays, params, zone_names(enriched))


def summarize_all_observations(
    obs: DataFrame, segments: DataFrame, process_groups: DataFrame, holidays: DataFrame,
    params: Params = DEFAULT,
) -> DataFrame:
    """The same bin statistics for every segment of the readings that has a locale."""
    from speedprofile.operators.locale import segment_locales

    located = attach_segment_locale(obs, segment_locales(segments, process_groups), params)
    return summarize_located(located, holidays, params, zone_names(process_groups))


def harmonic_bin_stats(binned: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Count and reciprocal sum per (segment, country, bin) of binned readings with a speed."""
    mph = kph_to_mph(F.col("speed_kph"))
    return finish_bins(
        binned.where(F.col("speed_kph").isNotNull())
        .groupBy(*KEY, "country_code", "bin")
        .agg(
            F.sum(reciprocal(mph, params.pace_offset)).alias("inv_speed_sum"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def reading_counts(readings: DataFrame) -> DataFrame:
    """Readings per segment and speed, as segment_percentile takes them."""
    counts = readings.groupBy(*KEY, "speed_kph").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("speed_mph", kph_to_mph(F.col("speed_kph")))


def trim_high_outliers(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Readings at most trim_ratio times their segment's exact 85th percentile.

    Null speeds and segments with a null or zero percentile drop; slow readings always pass.
    """
    p85 = materialize(segment_percentile(reading_counts(readings), params.quantile))
    rows = join_per_segment(
        readings.select(*KEY, kph_to_mph(F.col("speed_kph")).alias("speed_mph"), "utc_minute"),
        p85,
        KEY,
        params.broadcast_max_rows,
        params.salt_buckets,
    )
    return rows.where(ratio(F.col("speed_mph"), F.col("p85_mph")) <= F.lit(params.trim_ratio)).select(
        *KEY, "speed_mph", "utc_minute", "p85_mph"
    )


def trim_report(readings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per segment: readings, percentile, rows trimmed as too fast, rows unusable, rows kept."""
    counts = stored(reading_counts(readings), "reading-counts")
    counts = salted_join(counts, segment_percentile(counts, params.quantile), KEY, params.salt_buckets, how="left")
    r = ratio(F.col("speed_mph"), F.col("p85_mph"))
    valid_p85 = F.col("p85_mph").isNotNull() & (F.col("p85_mph") != 0)
    unusable = F.col("speed_mph").isNull() | ~valid_p85
    trimmed = ~unusable & (r > F.lit(params.trim_ratio))
    return (
        counts.groupBy(*KEY)
        .agg(
            F.sum("n").cast("bigint").alias("readings"),
            F.max("p85_mph").alias("p85_mph"),
            F.sum(F.when(trimmed, F.col("n")).otherwise(0)).cast("bigint").alias("trimmed"),
            F.sum(F.when(unusable, F.col("n")).otherwise(0)).cast("bigint").alias("unusable"),
        )
        .withColumn("kept", F.col("readings") - F.col("trimmed") - F.col("unusable"))
    )

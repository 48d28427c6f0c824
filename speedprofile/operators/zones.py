"""Which time zone a segment's readings fit, judged by its stored profile.

A profile has its rush hours at fixed local times. Readings put into the week by a wrong clock meet
them at other times, so their speeds differ more from the profile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import BINS_PER_WEEK, DEFAULT, KEY, SLOTS_PER_DAY, Params
from speedprofile.functions import weektime
from speedprofile.functions.speed import kph_to_mph
from speedprofile.operators.clean import profile_speeds
from speedprofile.operators.joins import PIECE, join_per_segment, near_each_other
from speedprofile.operators.locale import segment_locales
from speedprofile.operators.observe import zone_names

OFFSETS = range(-720, 841, 15)  # minutes from UTC, all zones in use
BIN_MINUTES = 15
EPOCH_DAY = 4  # 1970-01-01 was a Thursday
SAME = 1e-9  # misfits this close, relative to their size, are ties
MATCHES = (
    "tilegroup int, segment_id bigint, time_zone string, readings bigint, zone_misfit double, "
    "best_offset_minutes int, best_misfit double"
)


def quarter_hours(obs: DataFrame, segments: DataFrame, process_groups: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Distinct positive readings summed up by quarter-hour of the week, in UTC and in each zone of their segment.

    (tilegroup, segment_id, time_zone, utc_bin, bin, n, mph, spread): count, mean and sum of squared
    deviations. A clock's changes give a quarter-hour a few local bins at most, so a segment has few rows
    however many readings it has. Segments without a zone have one null time_zone and null bins.
    """
    zones = segment_locales(segments, process_groups).where(F.col("time_zone").isNotNull())
    zones = zones.select("segment_id", "time_zone").distinct()
    usable = F.col("utc_minute").isNotNull() & (F.col("speed_kph") > 0)
    utc_bin = F.pmod(F.floor(F.col("utc_minute") / BIN_MINUTES) + EPOCH_DAY * SLOTS_PER_DAY, F.lit(BINS_PER_WEEK))
    # A segment's readings lie together, so neither counting copies once nor summing up moves them again.
    readings = near_each_other(obs.where(usable).select(*KEY, "speed_kph", "utc_minute"), utc_bin).distinct()
    placed = join_per_segment(readings, zones, ["segment_id"], params.broadcast_max_rows, params.salt_buckets, "left")
    local = weektime.local_wall_clock(F.col("utc_minute"), F.col("time_zone"), zone_names(process_groups))
    mph = kph_to_mph(F.col("speed_kph"))
    return (
        placed.withColumn("local_ts", local)
        .groupBy(
            *KEY, PIECE, "time_zone", utc_bin.cast("int").alias("utc_bin"),
            weektime.week_bin(weektime.iso_weekday(F.col("local_ts")), weektime.slot_of(F.col("local_ts"))).alias("bin"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.avg(mph).alias("mph"), (F.var_pop(mph) * F.count(F.lit(1))).alias("spread"))
        .drop(PIECE)
    )


def match_time_zones(
    obs: DataFrame, baseline: DataFrame, segments: DataFrame, process_groups: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """How well each zone that the lookups give a segment fits its readings, and the fixed offset that fits best.

    One row per segment with readings and a profile, and distinct zone (one with a null zone if it has
    none). A misfit is the root of the mean squared difference between readings and the profile's speed in
    their bin; readings whose bin has no speed don't count, and without any others it is null. Of equally
    good offsets the lowest is returned. A profile with fewer than two speeds can't tell offsets apart: null.
    """

    offsets = np.asarray(OFFSETS)
    columns = [field.split()[0] for field in MATCHES.split(", ")]
    nothing = pd.DataFrame(columns=columns)

    def match(readings: pd.DataFrame, profile: pd.DataFrame) -> pd.DataFrame:
        if readings.empty or profile.empty:
            return nothing
        stored = profile[profile["bin"].between(0, BINS_PER_WEEK - 1) & profile["baseline_mph"].notna()]
        speeds = np.full(BINS_PER_WEEK + 1, np.nan)  # the last is for readings without a local bin
        speeds[stored["bin"].to_numpy(int)] = stored["baseline_mph"]

        def misfits(part: pd.DataFrame, bins: np.ndarray) -> np.ndarray:
            """One for each row of bins."""
            n, mph, spread = (part[name].to_numpy(float) for name in ("n", "mph", "spread"))
            gaps = mph - speeds[bins]
            known = ~np.isnan(gaps)
            counted = known @ n
            squares = known @ spread + np.where(known, gaps, 0.0) ** 2 @ n
            return np.sqrt(squares / np.where(counted > 0, counted, np.nan))

        found = []
        for zone, part in readings.groupby("time_zone", dropna=False):
            own = misfits(part, part["bin"].fillna(BINS_PER_WEEK).to_numpy(int)[None])[0]
            shifted = misfits(part, (part["utc_bin"].to_numpy(int) + offsets[:, None] // BIN_MINUTES) % BINS_PER_WEEK)
            offset, least = None, np.nan
            if stored["baseline_mph"].nunique() > 1 and not np.isnan(shifted).all():
                best = np.flatnonzero(shifted <= np.nanmin(shifted) * (1 + SAME))[0]
                offset, least = offsets[best], shifted[best]
            key = part[list(KEY)].iloc[0]
            found.append((*key, None if pd.isna(zone) else zone, part["n"].sum(), own, offset, least))
        return pd.DataFrame(found, columns=columns).astype({"best_offset_minutes": "Int32"})

    readings = quarter_hours(obs, segments, process_groups, params)
    return readings.groupBy(*KEY).cogroup(profile_speeds(baseline).groupBy(*KEY)).applyInPandas(match, MATCHES)

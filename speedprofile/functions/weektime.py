"""Week-bin arithmetic and local wall-clock time.

A week has 672 bins of 15 minutes in local time: bin = day * 96 + slot, with Sunday as day 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedprofile.config import SLOTS_PER_DAY


def utc_minute_to_ntz(minute: Column) -> Column:
    """UTC wall-clock time of a count of whole minutes since 1970-01-01 00:00 UTC.

    Built on TIMESTAMP_NTZ so the result never depends on the session time zone.
    """
    return F.timestamp_add("MINUTE", minute, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def _shifted(minute: Column, zone: str) -> Column:
    # from_utc_timestamp shifts the instant by the zone's offset at that instant; its epoch
    # seconds, read as UTC wall-clock time, are the local wall-clock time. No step reads the
    # session time zone.
    shifted = F.from_utc_timestamp(F.timestamp_seconds(minute * 60), F.lit(zone))
    return F.timestamp_add("SECOND", F.unix_seconds(shifted), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def local_wall_clock(minute: Column, time_zone: Column, zones: Sequence[str] | None = None) -> Column:
    """Wall-clock time, in the row's IANA zone with its daylight saving, of a UTC minute.

    `zones` may list the zone names that occur (they come from a small lookup). Each then gets a
    branch with the zone as a constant, resolved once instead of once per row; other zones take
    the general per-row conversion. Both give the same result.
    """
    general = F.convert_timezone(F.lit("UTC"), time_zone, utc_minute_to_ntz(minute))
    if not zones:
        return general
    expr = None
    for zone in sorted(set(zones)):
        branch = _shifted(minute, zone)
        expr = F.when(time_zone == zone, branch) if expr is None else expr.when(time_zone == zone, branch)
    return expr.otherwise(general)


def iso_weekday(ts: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")


def day_type(iso_wd: Column) -> Column:
    """'weekend' for Saturday and Sunday in every country, else 'weekday'; null stays null."""
    return F.when(iso_wd.isin(6, 7), F.lit("weekend")).when(iso_wd.isNotNull(), F.lit("weekday"))


def slot_of(ts: Column) -> Column:
    """Quarter-hour of the day, 0..95."""
    return (F.hour(ts) * 4 + F.floor(F.minute(ts) / 15)).cast("int")


def week_bin(iso_wd: Column, slot: Column) -> Column:
    """Bin of the week with Sunday 00:00 as bin 0."""
    return ((iso_wd % 7) * SLOTS_PER_DAY + slot).cast("int")


def day_of_bin(bin_: Column) -> Column:
    """Day of a bin, Sunday 0 .. Saturday 6 (and 7 for the stray bins above the week)."""
    return F.floor(bin_ / SLOTS_PER_DAY).cast("int")


def slot_of_bin(bin_: Column) -> Column:
    return F.pmod(bin_, F.lit(SLOTS_PER_DAY)).cast("int")


def iso_weekday_of_bin(bin_: Column) -> Column:
    """ISO weekday of a week bin: day 0 (Sunday) is 7."""
    d = day_of_bin(bin_)
    return F.when(d == 0, F.lit(7)).otherwise(d).cast("int")

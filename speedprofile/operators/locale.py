"""Lookups applied to segments: time zone, country and holiday calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import KEY

_MAX_GROUPS = 100_000  # process groups are a fixed lookup of a few dozen rows
_MAX_HOLIDAYS = 1_000_000  # one row per region and holiday date
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def filter_holiday_years(holidays: DataFrame, years: Sequence[str] | None = None) -> DataFrame:
    """Holidays whose date text starts with one of the listed years; None keeps all, [] none."""
    if years is None:
        return holidays
    years = [str(y) for y in years]
    if not years:
        return holidays.where(F.lit(False))
    return holidays.where(F.substring("holiday_date", 1, 4).isin(years))


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct (holiday_region_id, holiday_day) that exclude readings.

    Only rows with a holiday type and a date that is a valid yyyy-mm-dd after trimming count, so
    several types on one date never duplicate a reading.
    """
    text = F.trim(F.col("holiday_date"), F.lit(" \t\r\n\f\v"))
    day = F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return (
        holidays.where(F.col("holiday_type_id").isNotNull())
        .select("holiday_region_id", day.alias("holiday_day"))
        .where(F.col("holiday_region_id").isNotNull() & F.col("holiday_day").isNotNull())
        .distinct()
    )


def _groups(process_groups: DataFrame) -> DataFrame:
    from speedprofile.operators.joins import checked_broadcast

    return checked_broadcast(
        process_groups.select("process_group_id", "time_zone", "country_code", "holiday_region_id"),
        _MAX_GROUPS,
    )


def segment_locales(segments: DataFrame, process_groups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every segment row joined to its process group: one row per (segment row, group row).

    keep: further columns of the segment rows to carry along.
    """
    return (
        segments.select("segment_id", "process_group_id", *keep)
        .where(F.col("process_group_id").isNotNull())
        .join(_groups(process_groups), "process_group_id")
        .select("segment_id", "process_group_id", "time_zone", "country_code", "holiday_region_id", *keep)
    )


def enrich_segments(
    candidates: DataFrame, segments: DataFrame, process_groups: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Each candidate with the time zone, country and holiday region of its lookup rows.

    Candidates match segments by segment_id alone, and segments match groups by process_group_id;
    repeated lookup rows multiply rows, and unmatched candidates are absent.
    """
    return candidates.select(*KEY).join(segment_locales(segments, process_groups, keep), "segment_id").select(
        *KEY, "process_group_id", "time_zone", "country_code", "holiday_region_id", *keep
    )

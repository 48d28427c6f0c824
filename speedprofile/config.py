"""Parameters of the detection and correction job, with their standard defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Every profile, bin-statistics and correction table is keyed by tile group and segment.
# A segment belongs to exactly one tile group; keeping the tile in every key lets one
# job cover all tiles while each computation stays scoped to its tile.
KEY = ("tilegroup", "segment_id")

SLOTS_PER_DAY = 96  # quarter-hours in a day
BINS_PER_WEEK = 672  # 7 days of 96 quarter-hours; bin 0 is Sunday 00:00 local time
KPH_TO_MPH = 0.621371  # km/h to mph factor applied to every reading


@dataclass(frozen=True)
class Params:
    """Thresholds of the job. The defaults are the production settings."""

    # Candidate selection
    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)  # days compared for dispersion, Sunday is 0
    max_sd: float = 10.0  # weekday dispersion threshold, mph, strict
    quantile: float = 0.85  # percentile used for peaks, the trim and the peak rule
    peak_ratio: float = 1.25  # detector: max speed over p85, strict
    # Observation cleaning
    trim_ratio: float = 1.25  # readings above this multiple of the segment p85 are dropped
    pace_offset: float = 0.1  # mph added before taking the reciprocal of a reading
    holiday_years: tuple[str, ...] | None = None  # None keeps every holiday
    # Adaptive harmonic mean
    min_obs: int = 24  # readings the window must hold
    max_radius: int = 44  # widest half-window, in bins
    # Correction rules, in priority order (flag 3, then 2, then 1)
    rule3_stddev: float = 20.0
    rule3_max_obs: int = 36
    rule2_stddev: float = 10.0
    rule2_max_obs: int = 24
    rule1_ratio: float = 1.25
    # Rolling windows, in rows of the aligned profile
    stddev_radius: int = 1
    blend_radius: int = 3
    dilate_radius: int = 3
    # Physical planning
    broadcast_max_rows: int = 2_000_000  # largest per-segment table broadcast to readings
    salt_buckets: int = 64  # spread of one segment's readings when it cannot be broadcast


DEFAULT = Params()

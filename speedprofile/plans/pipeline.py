"""The job as one plan: detect candidates, build the target, summarise readings, correct.

Physical shape at scale:
- The baseline is read for the detectors (two partial aggregates) and again for the target,
  where only candidate rows survive a broadcast semi-join before the percentile window.
- Candidates and their locales are small per-segment tables, computed once and materialized;
  a row count decides whether they are broadcast.
- Readings, the largest input, meet the locales in a broadcast (or salted) join and are reduced
  map-side to counts per segment, bin and speed before any shuffle; no raw reading is ever
  grouped or windowed by segment alone, so a hot segment cannot stall one task.
- Everything after the summary is bounded per segment (at most a few hundred bins) and runs in
  windows partitioned by (tilegroup, segment_id), sharing one sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.operators.correct import correct_profiles
from speedprofile.operators.detect import candidates_from_baseline
from speedprofile.operators.joins import materialize, row_count_at_most
from speedprofile.operators.locale import enrich_segments, filter_holiday_years
from speedprofile.operators.observe import summarize_observations
from speedprofile.operators.target import build_target
from speedprofile.plans.inputs import Inputs


def small_keys(df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per-segment keys, broadcast when a count proves them small."""
    keys = df.select(*KEY)
    return F.broadcast(keys) if row_count_at_most(keys, params.broadcast_max_rows) else keys


@dataclass(frozen=True)
class StepOne:
    candidates: DataFrame
    target: DataFrame
    bin_stats: DataFrame
    enriched: DataFrame


def step_one(
    inputs: Inputs, params: Params = DEFAULT, keep_target: bool = False, candidates: DataFrame | None = None
) -> StepOne:
    """Candidates, their target profile rows and the bin statistics of their readings.

    keep_target materializes the target once, for callers that read it several times (the
    published profile set reads it for the correction, the pooled speed and the completion),
    instead of scanning the baseline again for each. candidates: what the detectors found, if known.
    """
    if candidates is None:
        candidates = materialize(candidates_from_baseline(inputs.baseline, params))
    target = build_target(inputs.baseline, small_keys(candidates, params), params)
    if keep_target:
        target = materialize(target)
    enriched = materialize(enrich_segments(candidates, inputs.segments, inputs.process_groups))
    holidays = filter_holiday_years(inputs.holidays, params.holiday_years)
    bin_stats = summarize_observations(inputs.observations, enriched, holidays, params)
    return StepOne(candidates, target, bin_stats, enriched)


def detect_and_correct(
    inputs: Inputs, params: Params = DEFAULT, location: str | None = None, files_per_tile: int = 100
) -> DataFrame:
    """Every corrected bin of every candidate segment, with its flag, over all tiles at once.

    Nothing is written unless a location is given; then the corrections are written there by
    tile (failing on tiles that already exist) and read back.
    """
    one = step_one(inputs, params)
    corrections = correct_profiles(one.bin_stats, one.target, params)
    if location is None:
        return corrections
    from speedprofile.plans import jobs

    jobs.write_corrections(corrections, location, files_per_tile)
    return jobs.read_corrections(inputs.baseline.sparkSession, location)

"""Named queries over a folder of input tables.

Each function takes a session and a folder holding baseline.parquet, observations.parquet,
segments.parquet, process_groups.parquet and holiday_lines.parquet, runs one step of the job with
its default parameters over the whole tables, and returns the result as a DataFrame. Queries that
write put their output in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedprofile.config import KEY
from speedprofile.operators import approx as ap
from speedprofile.operators import clean as cl
from speedprofile.operators import correct as co
from speedprofile.operators import detect as de
from speedprofile.operators import events as ev
from speedprofile.operators import locale as lo
from speedprofile.operators import observe as ob
from speedprofile.operators import publish as pu
from speedprofile.operators import quality as qu
from speedprofile.operators import review as rv
from speedprofile.operators import smooth as sm
from speedprofile.operators import sparse as sp
from speedprofile.operators import target as ta
from speedprofile.operators import tuning as tu
from speedprofile.operators import zones as zo
from speedprofile.operators.joins import materialize
from speedprofile.plans import backtest as ba
from speedprofile.plans import jobs
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import detect_and_correct as run_detect_and_correct
from speedprofile.plans.pipeline import step_one
from speedprofile.session import fresh_location
from speedprofile.sources import facts, lookups


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.from_folder(spark, folder)


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _out(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


# ---- baseline: detectors and target -------------------------------------------------------


def weekday_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-to-Friday baseline rows split into day and quarter-hour slot."""
    return de.weekday_slots(facts.read_baseline(spark, _path(folder, "baseline")))


def detect_weekday_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Segment slots whose weekday speeds deviate by more than 10 mph."""
    return de.detect_weekday_dispersion(facts.read_baseline(spark, _path(folder, "baseline")))


def detect_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Segments whose top speed exceeds 1.25 times their 85th percentile."""
    return de.detect_peaks(facts.read_baseline(spark, _path(folder, "baseline")))


def select_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct segments found by either detector."""
    return de.candidates_from_baseline(facts.read_baseline(spark, _path(folder, "baseline")))


def _reasons(spark: SparkSession, folder: str) -> DataFrame:
    b = facts.read_baseline(spark, _path(folder, "baseline"))
    return de.candidate_reasons(de.detect_weekday_dispersion(b), de.detect_peaks(b))


def candidate_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate: which detectors fired and how strongly."""
    return _reasons(spark, folder)


def candidate_counts_by_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per tile and reason, with the tile's profiled segments."""
    b = facts.read_baseline(spark, _path(folder, "baseline"))
    return de.candidate_counts_by_tile(_reasons(spark, folder), b)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate counts over a grid of dispersion and peak thresholds."""
    return de.threshold_sweep(facts.read_baseline(spark, _path(folder, "baseline")))


def regular_week(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rows of the regular 672-bin week."""
    return ta.regular_week(facts.read_baseline(spark, _path(folder, "baseline")))


def with_segment_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Every baseline row with its segment's exact 85th-percentile speed."""
    b = facts.read_baseline(spark, _path(folder, "baseline"))
    return _out(ta.with_segment_percentile(b), [*KEY, "bin", "speed_mph", "p85_mph"])


def restrict_to_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The whole baseline profile of every candidate."""
    b = facts.read_baseline(spark, _path(folder, "baseline"))
    return ta.restrict_to_candidates(b, de.candidates_from_baseline(b))


def build_target(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates' regular-week profile rows with their 85th percentile."""
    b = facts.read_baseline(spark, _path(folder, "baseline"))
    return ta.build_target(b, de.candidates_from_baseline(b))


def profile_bin_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Week coverage, stray bins and repeats of every profiled segment."""
    return qu.profile_bin_coverage(facts.read_baseline(spark, _path(folder, "baseline")))


def validate_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Split the profile rows into passed and quarantined ones, write both, and return the
    quarantine with the first broken rule."""
    b = facts.read_baseline(spark, _path(folder, "baseline"))
    location = fresh_location(spark, "validated-baseline")
    return jobs.write_validated(qu.passed_baseline(b), qu.validate_baseline(b), location)


def approx_detect_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Peak detection with a sketch percentile."""
    return ap.approx_detect_peaks(facts.read_baseline(spark, _path(folder, "baseline")))


# ---- lookups --------------------------------------------------------------------------------


def read_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """The holiday calendar parsed from its lines, malformed lines dropped."""
    return lookups.read_holidays(spark, _path(folder, "holiday_lines"))


def filter_holiday_years(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed holidays of the default years (all)."""
    return lo.filter_holiday_years(lookups.read_holidays(spark, _path(folder, "holiday_lines")), None)


def read_process_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The process-group lookup in its declared layout."""
    return lookups.read_process_groups(spark, _path(folder, "process_groups"))


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segment lookup in its declared layout."""
    return lookups.read_segments(spark, _path(folder, "segments"))


def validate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows that break the job's preconditions."""
    i = _inputs(spark, folder)
    return qu.validate_lookups(i.process_groups, i.segments)


def enrich_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with their time zone, country and holiday region."""
    i = _inputs(spark, folder)
    return lo.enrich_segments(de.candidates_from_baseline(i.baseline), i.segments, i.process_groups)


# ---- readings -------------------------------------------------------------------------------


def read_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """All weekly profiles."""
    return facts.read_baseline(spark, _path(folder, "baseline"))


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """All raw readings with safe numeric types."""
    return facts.read_observations(spark, _path(folder, "observations"))


def to_mph(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's speed in mph."""
    return ob.to_mph(facts.read_observations(spark, _path(folder, "observations")))


def _located(spark: SparkSession, folder: str) -> tuple[DataFrame, Inputs]:
    i = _inputs(spark, folder)
    return ob.attach_locale(i.observations, step_one(i).enriched), i


def attach_locale(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate readings with their locale."""
    return _located(spark, folder)[0]


_LOCALIZED = [*KEY, "speed_kph", "utc_minute", "time_zone", "local_ts", "local_date"]


def localize(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate readings in local wall-clock time."""
    return _out(ob.localize(_located(spark, folder)[0]), _LOCALIZED)


def assign_week_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Localized candidate readings placed in their local week bin."""
    df = ob.assign_week_bins(ob.localize(_located(spark, folder)[0]))
    return _out(df, [*KEY, "speed_kph", "local_ts", "iso_weekday", "day_type", "slot", "bin"])


def exclude_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Localized candidate readings without those taken on a local holiday."""
    located, i = _located(spark, folder)
    return _out(ob.exclude_holidays(ob.localize(located), i.holidays), _LOCALIZED)


def holiday_exclusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings removed as holidays per holiday region and local date."""
    located, i = _located(spark, folder)
    return ob.holiday_exclusion_report(ob.localize(located), i.holidays)


def trim_high_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate readings within 1.25 times their segment's 85th percentile."""
    return ob.trim_high_outliers(_located(spark, folder)[0])


def trim_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate segment: readings trimmed, unusable and kept."""
    return ob.trim_report(_located(spark, folder)[0])


def harmonic_bin_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Reading counts and reciprocal sums per candidate bin, before any cleaning."""
    return ob.harmonic_bin_stats(ob.assign_week_bins(ob.localize(_located(spark, folder)[0])))


def summarize_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Step-one bin statistics of candidate segments."""
    return step_one(_inputs(spark, folder)).bin_stats


def summarize_all_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Bin statistics of every segment with readings and a locale."""
    i = _inputs(spark, folder)
    return ob.summarize_all_observations(i.observations, i.segments, i.process_groups, i.holidays)


def observation_quality_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, gaps, repeats, time range and lookup coverage of every segment's readings."""
    i = _inputs(spark, folder)
    return qu.observation_quality_by_segment(i.observations, i.baseline, i.segments)


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Readings quarantined with the first broken rule."""
    i = _inputs(spark, folder)
    passed, quarantined = (f(i.observations, i.segments) for f in (qu.passed_observations, qu.validate_observations))
    return jobs.write_validated(passed, quarantined, fresh_location(spark, "validated-observations"))


def approx_segment_p85(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch 85th percentile of every segment's readings."""
    return ap.approx_segment_p85(facts.read_observations(spark, _path(folder, "observations")))


def approx_segments_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct segments reporting per tile and UTC hour of the week."""
    return ap.approx_segments_per_hour(facts.read_observations(spark, _path(folder, "observations")))


def tune_trim_ratio_by_road_class(spark: SparkSession, folder: str) -> DataFrame:
    """A trim ratio learned per functional road class."""
    i = _inputs(spark, folder)
    return tu.tune_trim_ratio_by_road_class(i.observations, i.segments, i.baseline)


def trim_with_class_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Bin statistics of candidates with the trim ratio learned for their road class."""
    i = _inputs(spark, folder)
    candidates = de.candidates_from_baseline(i.baseline)
    ratios = materialize(tu.tune_trim_ratio_by_road_class(i.observations, i.segments, i.baseline))
    return tu.summarize_with_class_ratios(i.observations, candidates, i.segments, i.process_groups, i.holidays, ratios)


def _clean(i: Inputs, baseline: DataFrame | None = None) -> DataFrame:
    return cl.clean_readings(i.observations, i.segments, i.process_groups, i.holidays, baseline=baseline)


def build_weekly_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Complete weekly profiles from readings alone, for segments without a usable stored one."""
    return cl.weekly_profiles(_clean(_inputs(spark, folder)))


def estimate_sparse_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Full weekly profiles for all observed segments, learned from their readings and other segments' weeks."""
    return sp.sparse_profiles(_clean(_inputs(spark, folder)))


def match_time_zones(spark: SparkSession, folder: str) -> DataFrame:
    """How well each segment's readings fit the zones its lookups give, and the fixed offset that fits best."""
    i = _inputs(spark, folder)
    return zo.match_time_zones(i.observations, i.baseline, i.segments, i.process_groups)


def compare_profiles_to_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles against the readings of their segments, and which of them are out of date."""
    i = _inputs(spark, folder)
    return cl.compare_profiles(_clean(i, i.baseline), de.candidates_from_baseline(i.baseline))


def find_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    """When each road ran well below its usual speed for that time of the week."""
    clean = _clean(_inputs(spark, folder))
    return ev.slowdowns(clean, cl.weekly_profiles(clean))


def detect_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The date from which on each road's speed differed most from before, and whether it changed for good."""
    return ev.level_shifts(_clean(_inputs(spark, folder)))


def audit_holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Holidays the calendar lacks, and listed ones on which traffic ran as on a working day."""
    i = _inputs(spark, folder)
    return ev.audit_holidays(cl.clean_readings(i.observations, i.segments, i.process_groups, None), i.holidays)


# ---- step two -------------------------------------------------------------------------------


def _smoothed(spark: SparkSession, folder: str):
    one = step_one(_inputs(spark, folder))
    return sm.adaptive_harmonic_mean(one.bin_stats), one


def collect_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Each bin-statistics row with its neighbours within 44 bins."""
    return sm.collect_neighbourhood(step_one(_inputs(spark, folder)).bin_stats)


def adaptive_harmonic_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Observed bins re-estimated by the adaptive harmonic mean."""
    return _smoothed(spark, folder)[0]


def _aligned(spark: SparkSession, folder: str) -> DataFrame:
    smoothed, one = _smoothed(spark, folder)
    return co.align_bins(smoothed, one.target)


def align_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed bins paired with the candidate's profile rows."""
    return _aligned(spark, folder)


def rolling_max_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Largest profile deviation over each aligned row and its neighbours."""
    return _out(co.rolling_max_stddev(_aligned(spark, folder)), [*KEY, "bin", "stddev", "stddev_max"])


_POOLED = [*KEY, "bin", "day_type", "slot", "local_mph", "pooled_mph"]


def pooled_slot_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean re-estimated speed per tile, day type and slot."""
    return _out(co.pooled_slot_speed(_aligned(spark, folder)), _POOLED)


def pooled_slot_speed_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean re-estimated speed per segment, day type and slot."""
    return _out(co.pooled_slot_speed(_aligned(spark, folder), by=KEY), _POOLED)


def add_bin_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pace and peak ratio of each aligned bin."""
    return _out(co.add_bin_ratios(_aligned(spark, folder)), [*KEY, "bin", "mean_pace", "peak_ratio"])


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    df = co.rolling_max_stddev(_aligned(spark, folder))
    return co.classify_bins(co.add_bin_ratios(co.pooled_slot_speed(df)))


def classify_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Rule flag and replacement speed of each aligned bin."""
    return _out(_classified(spark, folder), [*KEY, "bin", "rule_flag", "replacement_mph"])


def blend_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Replacement speeds smoothed over seven rows."""
    df = co.blend_replacements(_classified(spark, folder))
    return _out(df, [*KEY, "bin", "rule_flag", "replacement_mph", "blended_mph"])


def dilate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rule flags widened by three rows as flag 4."""
    return _out(co.dilate_flags(_classified(spark, folder)), [*KEY, "bin", "rule_flag", "flag"])


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Final speed and the fifteen diagnostic columns of each aligned bin."""
    df = co.dilate_flags(co.blend_replacements(_classified(spark, folder)))
    return co.merge_corrections(df)


def correct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Step two over the step-one results."""
    one = step_one(_inputs(spark, folder))
    return co.correct_profiles(one.bin_stats, one.target)


def detect_and_correct(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job in one plan: every corrected bin with its flag."""
    return run_detect_and_correct(_inputs(spark, folder))


# ---- publishing and review ------------------------------------------------------------------


def _completed(spark: SparkSession, folder: str):
    i = _inputs(spark, folder)
    one = step_one(i, keep_target=True)
    corrections = co.correct_profiles(one.bin_stats, one.target)
    return pu.complete_profiles(one.target, corrections), one, i, corrections


def complete_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every target bin: corrected where observed, else the baseline."""
    return _completed(spark, folder)[0]


def overlay_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every baseline row with the corrected speed where there is one."""
    completed, one, i, _ = _completed(spark, folder)
    return pu.overlay_corrections(i.baseline, completed, one.candidates)


def to_delivery_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The overlaid profiles in the delivery layout."""
    completed, one, i, _ = _completed(spark, folder)
    return pu.to_delivery_schema(pu.overlay_corrections(i.baseline, completed, one.candidates))


def flag_counts_by_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected bins per tile and flag."""
    return rv.flag_counts_by_tile(run_detect_and_correct(_inputs(spark, folder)))


def correction_impact_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per corrected segment: bins changed and by how much."""
    return rv.correction_impact_by_segment(run_detect_and_correct(_inputs(spark, folder)))


def correction_impact_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Per tile, day type and slot: how many corrected bins changed and by how much."""
    return rv.correction_impact_by_slot(run_detect_and_correct(_inputs(spark, folder)))


def uncorrectable_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates left uncorrected, with the reason."""
    i = _inputs(spark, folder)
    one = step_one(i)
    corrections = co.correct_profiles(one.bin_stats, one.target)
    return rv.uncorrectable_candidates(one.candidates, corrections, i.segments, i.process_groups)


# ---- jobs that write ------------------------------------------------------------------------


def write_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage both step-one results by tile and report what was written."""
    one = step_one(_inputs(spark, folder))
    return jobs.write_stage(one.bin_stats, one.target, fresh_location(spark, "stage"))


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bin statistics read back from a fresh stage."""
    one = step_one(_inputs(spark, folder))
    location = fresh_location(spark, "stage")
    jobs.write_stage(one.bin_stats, one.target, location)
    return jobs.read_stage(spark, location).bin_stats


def order_bin_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bin statistics laid out by day type, then slot, within each tile."""
    return jobs.order_bin_stats(step_one(_inputs(spark, folder)).bin_stats)


def segment_filtering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step one over all tiles, staged to a fresh location."""
    return jobs.segment_filtering_job(spark, folder, fresh_location(spark, "stage"))


def correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step two over a fresh stage of all tiles."""
    stage = fresh_location(spark, "stage")
    jobs.segment_filtering_job(spark, folder, stage)
    return jobs.correction_job(spark, stage, fresh_location(spark, "corrections"))


def write_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections written by tile, with rows and files per tile."""
    corrections = run_detect_and_correct(_inputs(spark, folder))
    return jobs.write_corrections(corrections, fresh_location(spark, "corrections"))


def rerun_tile_range(spark: SparkSession, folder: str) -> DataFrame:
    """The two-step job completed tile by tile into a fresh output, then rerun unchanged."""
    location = fresh_location(spark, "corrections")
    jobs.rerun_tile_range(spark, folder, location)
    return jobs.rerun_tile_range(spark, folder, location)


def publish_corrected_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected profile set written in the delivery layout."""
    return jobs.publish_corrected_profiles(spark, folder, fresh_location(spark, "published"))


def publish_full_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The profile set with all 672 bins of every profiled segment, each with its source."""
    return jobs.publish_full_weeks(spark, folder, fresh_location(spark, "full-weeks"))


# ---- checks of the correction ---------------------------------------------------------------


def backtest_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Old and corrected speeds against readings after those the correction used."""
    return ba.backtest_corrections(_inputs(spark, folder))


def tune_correction_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Detection limits compared by how well the profiles they correct predict later readings."""
    return ba.tune_correction_limits(_inputs(spark, folder))


# ---- streaming ------------------------------------------------------------------------------


def stream_bin_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bin statistics maintained while readings arrive as a stream."""
    from speedprofile.streaming.bin_stats import run_bin_stats_stream

    return run_bin_stats_stream(spark, folder, fresh_location(spark, "stream"))


def stream_quarantine_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Readings validated as they arrive; returns the quarantined rows."""
    from speedprofile.streaming.quarantine import run_quarantine_stream

    return run_quarantine_stream(spark, folder, fresh_location(spark, "stream")).quarantined


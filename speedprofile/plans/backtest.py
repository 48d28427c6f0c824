"""Judge the correction by readings it never saw: correct from earlier ones, measure on later ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.operators.clean import profile_speeds
from speedprofile.operators.correct import align_bins, correct_profiles, correct_variants
from speedprofile.operators.detect import candidate_reasons, detect_peaks, detect_weekday_dispersion
from speedprofile.operators.joins import materialize
from speedprofile.operators.locale import filter_holiday_years, segment_locales
from speedprofile.operators.observe import (
    attach_locale,
    attach_segment_locale,
    speed_counts,
    usable_counts,
    zone_names,
)
from speedprofile.operators.publish import BIN_KEY, complete_profiles
from speedprofile.operators.smooth import adaptive_harmonic_mean
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import step_one
from speedprofile.session import stored

CUTOFF = 28_843_200  # 2024-11-03 00:00 UTC, in minutes since 1970


def _split(inputs: Inputs, cutoff: int) -> tuple[Inputs, DataFrame]:
    """The inputs with earlier readings only, and the later readings. Readings without time are on neither side."""
    minute = F.col("utc_minute")
    return replace(inputs, observations=inputs.observations.where(minute < cutoff)), inputs.observations.where(minute >= cutoff)


def _error(speed: str) -> Column:
    """What readings of one speed add to the sum of absolute differences from a speed."""
    return F.col("n") * F.abs(F.col("speed_mph") - F.col(speed))


def backtest_corrections(inputs: Inputs, cutoff: int = CUTOFF, params: Params = DEFAULT) -> DataFrame:
    """(tilegroup, flag, readings, baseline_mae, corrected_mae): old and corrected speeds against later readings.

    Profiles are corrected from readings before `cutoff` alone. Later readings of the candidates are
    cleaned among themselves and compared with both speeds of their bin; flag is that of the bin.
    """
    earlier, later = _split(inputs, cutoff)
    one = step_one(earlier, params, keep_target=True)
    completed = complete_profiles(one.target, correct_profiles(one.bin_stats, one.target, params))
    both = completed.where(F.col("baseline_mph").isNotNull() & F.col("corrected_mph").isNotNull())
    located = attach_locale(later, one.enriched, params)
    holidays = filter_holiday_years(inputs.holidays, params.holiday_years)
    counts = stored(speed_counts(located, holidays, zone_names(one.enriched)), "later-speed-counts")
    held_out = usable_counts(counts, params).select(*BIN_KEY, "speed_mph", "n")
    return held_out.join(both, BIN_KEY).groupBy("tilegroup", "flag").agg(
        F.sum("n").alias("readings"),
        (F.sum(_error("baseline_mph")) / F.sum("n")).alias("baseline_mae"),
        (F.sum(_error("corrected_mph")) / F.sum("n")).alias("corrected_mae"),
    )


def tune_correction_limits(
    inputs: Inputs, max_sds: Sequence[float] = (5.0, 10.0, 15.0), max_ratios: Sequence[float] = (1.15, 1.25, 1.40),
    cutoff: int = CUTOFF, params: Params = DEFAULT,
) -> DataFrame:
    """One row per pair of limits: how well the profiles they correct from earlier readings predict later ones.

    max_sd is the dispersion limit, max_ratio that of the peak detector and of the peak rule. Columns:
    max_sd, max_ratio, candidates, readings, changed_readings, baseline_mae, corrected_mae. The readings
    are the later ones of all segments whose bin has a stored speed, the same for every row; the errors
    are null without any.

    The statistics of a segment do not depend on the limits, so they are made once, for the candidates
    of the widest limits. Every row of these is then corrected for all pairs of limits in one pass.
    """
    earlier, later = _split(inputs, cutoff)
    widest = replace(params, max_sd=min(max_sds), peak_ratio=min(max_ratios))
    scores = stored(
        candidate_reasons(detect_weekday_dispersion(inputs.baseline, widest), detect_peaks(inputs.baseline, widest)),
        "candidate-scores",
    )
    one = step_one(earlier, widest, keep_target=True, candidates=scores.select(*KEY))
    smoothed = materialize(adaptive_harmonic_mean(one.bin_stats, params))

    located = attach_segment_locale(later, segment_locales(inputs.segments, inputs.process_groups), params)
    holidays = filter_holiday_years(inputs.holidays, params.holiday_years)
    counts = stored(speed_counts(located, holidays, zone_names(inputs.process_groups)), "later-speed-counts")
    profile = profile_speeds(inputs.baseline).where(F.col("baseline_mph").isNotNull())
    tests = stored(usable_counts(counts, params).select(*BIN_KEY, "speed_mph", "n").join(profile, BIN_KEY), "test-readings")

    limits = {f"_{i}": pair for i, pair in enumerate((float(sd), float(ratio)) for sd in max_sds for ratio in max_ratios)}
    found = {
        v: F.coalesce(F.col("max_sd_mph") > sd, F.lit(False)) | F.coalesce(F.col("max_ratio") > ratio, F.lit(False))
        for v, (sd, ratio) in limits.items()
    }
    aligned = align_bins(smoothed, one.target).join(scores.select(*KEY, "max_sd_mph", "max_ratio"), list(KEY))
    rules = {v: replace(params, rule1_ratio=ratio) for v, (_, ratio) in limits.items()}
    bins = correct_variants(aligned, rules, found, params).groupBy(*BIN_KEY).agg(
        *[F.avg(f"corrected_mph{v}").alias(f"expected_mph{v}") for v in limits],
        *[(F.max(f"flag{v}") > 0).alias(f"changed{v}") for v in limits],
    )
    changes = tests.join(bins, BIN_KEY).agg(
        *[F.coalesce(F.sum(F.when(F.col(f"changed{v}"), F.col("n"))), F.lit(0)).alias(f"changed_readings{v}") for v in limits],
        *[F.coalesce(F.sum(_error(f"expected_mph{v}") - _error("baseline_mph")), F.lit(0.0)).alias(f"change{v}") for v in limits],
    )
    candidates = scores.agg(*[F.count_if(rows).alias(f"candidates{v}") for v, rows in found.items()])
    total = tests.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), F.sum(_error("baseline_mph")).alias("error"))
    rows = F.array(*[
        F.struct(
            F.lit(sd).alias("max_sd"), F.lit(ratio).alias("max_ratio"), F.col(f"candidates{v}").alias("candidates"), "readings",
            F.col(f"changed_readings{v}").alias("changed_readings"),
            F.try_divide("error", "readings").alias("baseline_mae"),
            F.try_divide(F.col("error") + F.col(f"change{v}"), F.col("readings")).alias("corrected_mae"),
        )
        for v, (sd, ratio) in limits.items()
    ])
    return candidates.crossJoin(changes).crossJoin(total).select(F.inline(rows))  # one row each

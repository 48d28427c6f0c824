"""Step two: align re-estimated bins with the target profile, apply the rules, blend and merge.

All rolling windows count rows of the aligned profile in bin order within a segment (rows, not
bins, so they reach across unobserved bins) and share one window specification, so Spark sorts
each segment once. Rows that share a bin are ordered by country, then by their profile speed and
deviation, so repeated or conflicting profile rows give the same result on every run.

Several variants of the correction can be worked out in one pass over the rows: the operators then add
their columns once for each variant, with its name at the end of theirs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedprofile import schemas
from speedprofile.config import DEFAULT, KEY, Params
from speedprofile.functions.speed import ratio
from speedprofile.operators.joins import materialize
from speedprofile.operators.smooth import adaptive_harmonic_mean

ROW_ID = "_row"
ALONE = ("",)  # the name of the only variant


def segment_order():
    """Rows of a segment in bin order; rows sharing a bin by country, profile speed, deviation, tag."""
    return Window.partitionBy(*KEY).orderBy(
        F.col("bin").asc(),
        F.col("country_code").asc_nulls_first(),
        F.col("baseline_mph").asc_nulls_first(),
        F.col("stddev").asc_nulls_first(),
        F.col(ROW_ID).asc(),
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Tag each aligned row once, so identical rows keep the same relative order in every window.

    Copies of a profile row are indistinguishable when the first window runs but differ after it
    (their neighbours differ); ordering every later window by the same tag keeps each copy in the
    position the first window gave it.
    """
    return df if ROW_ID in df.columns else df.withColumn(ROW_ID, F.monotonically_increasing_id())


def rows_around(radius: int):
    return segment_order().rowsBetween(-radius, radius)


def align_bins(smoothed: DataFrame, target: DataFrame) -> DataFrame:
    """Pair each smoothed bin with the candidate's profile rows of the same bin (inner join)."""
    return smoothed.select(
        *KEY, "bin", "country_code", "iso_weekday", "day_type", "slot", "inv_speed_sum", "n_obs",
        "local_mph",
    ).join(target.select(*KEY, "bin", "baseline_mph", "stddev", "p85_mph"), [*KEY, "bin"], "inner")


def rolling_max_stddev(aligned: DataFrame, radius: int = DEFAULT.stddev_radius) -> DataFrame:
    """Add stddev_max: the largest stddev of the row and `radius` rows either side."""
    return with_row_ids(aligned).withColumn("stddev_max", F.max("stddev").over(rows_around(radius)))


POOL_BY_TILE = ("tilegroup",)


def pooled_slot_speed(
    aligned: DataFrame, by: Sequence[str] = POOL_BY_TILE, chosen: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add pooled_mph: the mean local_mph of all aligned rows sharing `by`, day type and slot.

    chosen: for each variant, which rows are pooled.

    Pooled over a tile the aggregate has at most 2 * 96 rows per tile group (day type x slot),
    a bound set by the week, so it is broadcast back without shuffling the aligned rows. Pooled
    per segment it stays inside the segment's partition as a window.
    """
    by = list(by)
    keys = [*by, "day_type", "slot"]
    speeds = {name: F.when(rows, F.col("local_mph")) for name, rows in chosen.items()} if chosen else {"": F.col("local_mph")}
    means = {f"pooled_mph{name}": F.avg(speed) for name, speed in speeds.items()}
    if set(KEY) <= set(by):
        return aligned.withColumns({name: mean.over(Window.partitionBy(*keys)) for name, mean in means.items()})
    pooled = aligned.groupBy(*keys).agg(*[mean.alias(name) for name, mean in means.items()])
    return aligned.join(F.broadcast(pooled), keys, "left")


def add_bin_ratios(df: DataFrame) -> DataFrame:
    """Add mean_pace = inv_speed_sum / n_obs and peak_ratio = baseline_mph / p85_mph (null-safe)."""
    return df.withColumn("mean_pace", ratio(F.col("inv_speed_sum"), F.col("n_obs"))).withColumn(
        "peak_ratio", ratio(F.col("baseline_mph"), F.col("p85_mph"))
    )


def classify_bins(signals: DataFrame, params: Params = DEFAULT, variant: str = "") -> DataFrame:
    """Add rule_flag and replacement_mph; the first matching rule wins, null conditions never match.

    3: stddev_max > 20 and n_obs < 36 -> pooled_mph
    2: stddev_max > 10 and n_obs < 24 -> local_mph
    1: peak_ratio > 1.25              -> local_mph
    0: otherwise                      -> baseline_mph
    """
    rules = [
        (3, (F.col("stddev_max") > params.rule3_stddev) & (F.col("n_obs") < params.rule3_max_obs), f"pooled_mph{variant}"),
        (2, (F.col("stddev_max") > params.rule2_stddev) & (F.col("n_obs") < params.rule2_max_obs), "local_mph"),
        (1, F.col("peak_ratio") > params.rule1_ratio, "local_mph"),
    ]
    flag, repl = None, None
    for code, cond, source in rules:
        flag = (F.when(cond, F.lit(code)) if flag is None else flag.when(cond, F.lit(code)))
        repl = (F.when(cond, F.col(source)) if repl is None else repl.when(cond, F.col(source)))
    return signals.withColumn(f"rule_flag{variant}", flag.otherwise(F.lit(0))).withColumn(
        f"replacement_mph{variant}", repl.otherwise(F.col("baseline_mph"))
    )


def blend_replacements(df: DataFrame, radius: int = DEFAULT.blend_radius, variants: Sequence[str] = ALONE) -> DataFrame:
    """Add blended_mph: the mean non-null replacement over the row and `radius` rows either side."""
    around = rows_around(radius)
    return with_row_ids(df).withColumns({f"blended_mph{v}": F.avg(f"replacement_mph{v}").over(around) for v in variants})


def dilate_flags(df: DataFrame, radius: int = DEFAULT.dilate_radius, variants: Sequence[str] = ALONE) -> DataFrame:
    """Add near_rule (a rule fired within `radius` rows) and flag: 4 for an unflagged row near a
    flagged one, else the rule flag. One pass, so flag 4 never spreads further."""
    around = rows_around(radius)
    near = with_row_ids(df).withColumns({f"near_rule{v}": F.max(f"rule_flag{v}").over(around) > 0 for v in variants})
    return near.withColumns({
        f"flag{v}": F.when((F.col(f"rule_flag{v}") == 0) & F.col(f"near_rule{v}"), F.lit(4)).otherwise(F.col(f"rule_flag{v}"))
        for v in variants
    })


def corrected_speed(variant: str = "") -> Column:
    """The blended speed near a fired rule, else the baseline."""
    return F.when(F.col(f"near_rule{variant}"), F.col(f"blended_mph{variant}")).otherwise(F.col("baseline_mph"))


def merge_corrections(df: DataFrame) -> DataFrame:
    """Final speed (blended near a fired rule, else the baseline) and the 15 output columns."""
    return df.withColumn("corrected_mph", corrected_speed()).select(*schemas.CORRECTIONS.fieldNames())


def _flagged(
    aligned: DataFrame, params: Params, rules: Mapping[str, Params], chosen: Mapping[str, Column] | None = None
) -> DataFrame:
    """Signals, rules, blend and dilation over aligned rows, for each variant in `rules`."""
    df = rolling_max_stddev(aligned, params.stddev_radius)
    df = pooled_slot_speed(df, chosen=chosen)
    df = add_bin_ratios(df)
    for variant, limits in rules.items():
        df = classify_bins(df, limits, variant)
    df = blend_replacements(df, params.blend_radius, list(rules))
    return dilate_flags(df, params.dilate_radius, list(rules))


def correct_aligned(aligned: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Signals, rules, blend, dilation and merge over aligned rows."""
    return merge_corrections(_flagged(aligned, params, {"": params}))


def correct_variants(
    aligned: DataFrame, rules: Mapping[str, Params], chosen: Mapping[str, Column], params: Params = DEFAULT
) -> DataFrame:
    """What correct_aligned finds for several selections of segments, each with its own rules, in one pass.

    rules, chosen: for each variant, its limits and which segments it corrects. Each aligned row gets
    corrected_mph and flag of every variant, null where the variant leaves its segment alone.
    """
    return _flagged(aligned, params, rules, chosen).select(
        *KEY, "bin",
        *[F.when(chosen[v], corrected_speed(v)).alias(f"corrected_mph{v}") for v in rules],
        *[F.when(chosen[v], F.col(f"flag{v}")).alias(f"flag{v}") for v in rules],
    )


def correct_profiles(bin_stats: DataFrame, target: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Step two on staged inputs: smooth, align, classify, blend and merge into corrected bins.

    The smoothed bins feed both the rows being corrected and the pooled speed of every tile, so
    they are materialized once (checkpointed to the shared folder when one is configured) rather
    than computed twice from the readings.
    """
    smoothed = materialize(adaptive_harmonic_mean(bin_stats, params))
    return correct_aligned(align_bins(smoothed, target), params)

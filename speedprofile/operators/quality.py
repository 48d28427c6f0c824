"""Input validation and coverage profiles.

Quarantine reports list offending rows, each with the first reason that applies. Repeats are
found by grouping identical rows (nulls equal) and counting them, so a group of copies of any
size is reduced map-side first; quarantined copies are then regenerated in chunks spread over
many tasks, never one task per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedprofile import schemas
from speedprofile.config import BINS_PER_WEEK, DEFAULT, KEY, Params
from speedprofile.operators.joins import PIECE, join_per_segment, near_each_other

CHUNK_ROWS = 100_000  # copies regenerated by one task at most


def expand_counts(df: DataFrame, count_col: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated `count_col` times (rows with 0 vanish), the copies spread over tasks."""
    k = F.col(count_col)
    chunks = F.sequence(F.lit(0).cast("bigint"), F.ceil(k / F.lit(chunk)).cast("bigint") - 1)
    pieces = (
        df.where(k > 0)
        .withColumn("_chunk", F.explode(chunks))
        .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), k - F.col("_chunk") * chunk))
    )
    spread = pieces.repartition(F.xxhash64(*[F.col(c) for c in pieces.columns]))
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int")))).drop(
        "_chunk", "_size", "_copy", count_col
    )


def _quarantine(groups: DataFrame, columns: list[str], reasons: list[tuple]) -> DataFrame:
    """groups: distinct rows with their count `_n`. reasons: (name, condition, copies) in order."""
    parts = F.array(
        *[
            F.struct(F.lit(name).alias("reason"), copies.cast("bigint").alias("k"), cond.alias("hit"))
            for name, cond, copies in reasons
        ]
    )
    chosen = F.filter(parts, lambda p: p["hit"])
    # Most rows break no rule; plain conditions drop them before anything is built for them.
    broken = reduce(Column.__or__, [cond for _, cond, _ in reasons])
    rows = groups.where(broken).select(*columns, "_n", chosen.alias("_r")).select(*columns, F.explode("_r").alias("_p"))
    return expand_counts(rows.select(*columns, "_p.reason", F.col("_p.k").alias("_k")), "_k").select(
        *columns, "reason"
    )


def validate_baseline(baseline: DataFrame) -> DataFrame:
    """Quarantined profile rows: bin_out_of_range, null_speed, conflicting_bin, then repeated."""
    cols = schemas.BASELINE.fieldNames()
    groups = baseline.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    variants = groups.groupBy(*KEY, "bin").agg(F.count(F.lit(1)).alias("_variants"))
    g = groups.join(variants, [*KEY, "bin"], "left")
    out_of_range = (F.col("bin") < 0) | (F.col("bin") > BINS_PER_WEEK - 1)
    null_speed = ~out_of_range & F.col("speed_mph").isNull()
    conflicting = ~out_of_range & ~null_speed & (F.col("_variants") > 1)
    repeated = ~out_of_range & ~null_speed & ~conflicting & (F.col("_n") > 1)
    return _quarantine(
        g,
        cols,
        [
            ("bin_out_of_range", out_of_range, F.col("_n")),
            ("null_speed", null_speed, F.col("_n")),
            ("conflicting_bin", conflicting, F.col("_n")),
            ("repeated", repeated, F.col("_n") - 1),
        ],
    )


def validate_observations(obs: DataFrame, segments: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quarantined readings: null_minute, null_speed, negative_speed, repeated, unknown_segment.

    Of a group of identical readings one copy goes on (or is quarantined for an unknown segment);
    the others are 'repeated'. Zero and high speeds pass.
    """
    cols = schemas.OBSERVATIONS.fieldNames()
    groups = obs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    known = segments.select("segment_id").distinct().withColumn("_known", F.lit(True))
    g = join_per_segment(
        groups, known, ["segment_id"], params.broadcast_max_rows, params.salt_buckets, how="left"
    )
    null_minute = F.col("utc_minute").isNull()
    null_speed = ~null_minute & F.col("speed_kph").isNull()
    negative = ~null_minute & ~null_speed & (F.col("speed_kph") < 0)
    usable = ~null_minute & ~null_speed & ~negative
    unknown = usable & F.col("_known").isNull()
    return _quarantine(
        g,
        cols,
        [
            ("null_minute", null_minute, F.col("_n")),
            ("null_speed", null_speed, F.col("_n")),
            ("negative_speed", negative, F.col("_n")),
            ("repeated", usable & (F.col("_n") > 1), F.col("_n") - 1),
            ("unknown_segment", unknown, F.lit(1)),
        ],
    )


def passed_baseline(baseline: DataFrame) -> DataFrame:
    """The profile rows validate_baseline does not quarantine: one copy of each well-formed row."""
    cols = schemas.BASELINE.fieldNames()
    rows = baseline.select(*cols).distinct()
    single = rows.groupBy(*KEY, "bin").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") == 1)
    return (
        rows.where((F.col("bin") >= 0) & (F.col("bin") <= BINS_PER_WEEK - 1) & F.col("speed_mph").isNotNull())
        .join(single, [*KEY, "bin"], "left_semi")
        .select(*cols)
    )


def passed_observations(obs: DataFrame, segments: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The readings validate_observations does not quarantine: one copy of each usable reading of a
    known segment."""
    cols = schemas.OBSERVATIONS.fieldNames()
    known = segments.select("segment_id").distinct()
    usable = obs.where(
        F.col("utc_minute").isNotNull() & F.col("speed_kph").isNotNull() & (F.col("speed_kph") >= 0)
    ).select(*cols).distinct()
    return join_per_segment(
        usable, known, ["segment_id"], params.broadcast_max_rows, params.salt_buckets, how="left_semi"
    ).select(*cols)


def profile_bin_coverage(baseline: DataFrame) -> DataFrame:
    """Per profiled segment: rows, week bins covered and missing, stray bins, repeats, null and zero
    speeds."""
    cols = schemas.BASELINE.fieldNames()
    # Tasks get a bounded number of rows, and equal rows and bins are counted where they lie.
    groups = near_each_other(baseline, F.col("bin")).groupBy(PIECE, *cols).agg(F.count(F.lit(1)).alias("_n"))
    bins = groups.groupBy(*KEY, PIECE, "bin").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(F.col("speed_mph").isNull(), F.col("_n")).otherwise(0)).alias("_null_speeds"),
        F.bool_and(F.when(F.col("speed_mph").isNotNull(), F.col("speed_mph") == 0)).alias("_all_zero"),
    )
    in_week = (F.col("bin") >= 0) & (F.col("bin") < BINS_PER_WEEK)
    agg = bins.groupBy(*KEY).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_distinct_rows").alias("_distinct_rows"),
        F.count(F.when(in_week, 1)).alias("week_bins"),
        F.count(F.when(~in_week, 1)).alias("extra_bins"),
        F.sum("_null_speeds").cast("bigint").alias("null_speed_rows"),
        F.bool_and("_all_zero").alias("_all_zero"),
    )
    return agg.select(
        *KEY,
        "rows",
        "week_bins",
        (F.lit(BINS_PER_WEEK) - F.col("week_bins")).cast("bigint").alias("missing_bins"),
        "extra_bins",
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
        "null_speed_rows",
        F.coalesce(F.col("_all_zero"), F.lit(True)).alias("zero_profile"),
    )


def observation_quality_by_segment(obs: DataFrame, baseline: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment of the readings: volume, nulls, non-positive speeds, repeats, time range and
    whether the profile and segment lookups know it."""
    cols = schemas.OBSERVATIONS.fieldNames()
    groups = obs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per = groups.groupBy(*KEY).agg(
        F.sum(n).cast("bigint").alias("readings"),
        F.sum(F.when(F.col("speed_kph").isNull(), n).otherwise(0)).cast("bigint").alias("null_speed"),
        F.sum(F.when(F.col("utc_minute").isNull(), n).otherwise(0)).cast("bigint").alias("null_minute"),
        F.sum(F.when(F.col("speed_kph") <= 0, n).otherwise(0)).cast("bigint").alias("nonpositive_speed"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.min("utc_minute").alias("first_minute"),
        F.max("utc_minute").alias("last_minute"),
    )
    profiled = baseline.select(*KEY).distinct().withColumn("_b", F.lit(True))
    known = segments.select("segment_id").distinct().withColumn("_s", F.lit(True))
    return (
        per.join(profiled, list(KEY), "left")
        .join(known, "segment_id", "left")
        .select(
            *KEY, "readings", "null_speed", "null_minute", "nonpositive_speed", "repeated",
            "first_minute", "last_minute",
            F.col("_b").isNotNull().alias("in_baseline"),
            F.col("_s").isNotNull().alias("in_segments"),
        )
    )


def validate_lookups(process_groups: DataFrame, segments: DataFrame) -> DataFrame:
    """Lookup rows breaking the job's preconditions: repeated keys, segments with an unknown or null
    group, groups without a time zone or holiday region."""
    pg, seg = "process_groups", "segments"

    def repeated(df, key, table):
        return (
            df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    F.lit("repeated_key").alias("problem"), "rows")
        )

    def rows_with(df, key, cond, table, problem):
        return (
            df.where(cond).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    F.lit(problem).alias("problem"), "rows")
        )

    groups = process_groups.select("process_group_id").distinct().withColumn("_g", F.lit(True))
    seg_groups = segments.join(groups, "process_group_id", "left")
    return (
        repeated(process_groups, "process_group_id", pg)
        .unionByName(repeated(segments, "segment_id", seg))
        .unionByName(rows_with(seg_groups, "segment_id", F.col("_g").isNull(), seg, "unknown_group"))
        .unionByName(rows_with(process_groups, "process_group_id", F.col("time_zone").isNull(), pg, "missing_zone"))
        .unionByName(rows_with(process_groups, "process_group_id", F.col("holiday_region_id").isNull(), pg,
                               "missing_holiday_region"))
    )

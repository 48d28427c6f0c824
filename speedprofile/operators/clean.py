"""Clean readings, and weekly profiles built from them alone.

A clean reading is positive, complete and counted once; its segment has a locale; and it passed the
holidays and the trim. Unlike the bin statistics, clean readings keep their own time, so they also
show when something happened. They are stored once located, because the percentile needs them all
before the trim can start, with the readings of a segment together; the rest is cheap to do again for
each use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.config import BINS_PER_WEEK, DEFAULT, KEY, Params
from speedprofile.functions import weektime
from speedprofile.functions.speed import kph_to_mph, ratio, reciprocal
from speedprofile.operators.joins import (
    PIECE,
    beside_each_piece,
    join_per_segment,
    materialize,
    near_each_other,
    segment_pieces,
)
from speedprofile.operators.locale import segment_locales
from speedprofile.operators.observe import (
    attach_segment_locale,
    flag_holidays,
    localize,
    segment_percentile,
    zone_names,
)
from speedprofile.session import stored

MAX_ERAS = 16  # spans of 64 weeks counted by bits


def _bin() -> Column:
    return weektime.week_bin(weektime.iso_weekday(F.col("local_ts")), weektime.slot_of(F.col("local_ts")))


def clean_readings(
    obs: DataFrame, segments: DataFrame, process_groups: DataFrame, holidays: DataFrame | None,
    params: Params = DEFAULT, baseline: DataFrame | None = None,
) -> DataFrame:
    """(tilegroup, segment_id, utc_minute, speed_mph, local_ts, local_date, bin, holiday_region_id).

    Repeated readings count once and stopped probes not at all: one zero would ruin a harmonic mean.
    Repeated lookup rows multiply readings. The percentile for the trim covers all located readings,
    those on holidays included. Without holidays (None) no reading is dropped for its date. With a
    baseline, baseline_mph is added: the stored speed of the reading's bin, null if there is none.
    """
    complete = F.col("utc_minute").isNotNull() & (F.col("speed_kph") > 0)
    readings = obs.where(complete).select(*KEY, "speed_kph", "utc_minute")
    quarter = F.pmod(F.floor(F.col("utc_minute") / 15), F.lit(BINS_PER_WEEK))
    pieces = segment_pieces(readings)
    distinct = near_each_other(readings, quarter, pieces).distinct()
    keep = ()
    if baseline is not None:
        # Joined where the readings lie, a whole week at a time, so they needn't be shuffled again by bin.
        distinct = distinct.join(beside_each_piece(stored_weeks(baseline), pieces), [*KEY, PIECE], "left")
        keep = ("week_mph",)
    located = localize(
        attach_segment_locale(distinct, segment_locales(segments, process_groups), params, keep), zone_names(process_groups)
    )
    if holidays is None:
        located = located.withColumn("is_holiday", F.lit(False))
    else:
        located = flag_holidays(located, holidays)
    # The clock's shift takes a few values only, so it is stored in far less space than the local time.
    utc = weektime.utc_minute_to_ntz(F.col("utc_minute"))
    located = stored(
        located.select(
            *KEY, "utc_minute", "speed_kph", (F.col("local_ts") - utc).alias("shift"), "holiday_region_id", "is_holiday",
            *[F.get("week_mph", _bin()).alias("baseline_mph") for _ in keep],
        ),
        "located-readings",
    ).withColumn("speed_mph", kph_to_mph(F.col("speed_kph")))
    p85 = materialize(segment_percentile(located.withColumn("n", F.lit(1)), params.quantile, params))
    usable = (
        located.where(F.col("shift").isNotNull() & ~F.col("is_holiday"))
        .withColumn("local_ts", utc + F.col("shift")).withColumn("local_date", F.to_date("local_ts"))
    )
    kept = join_per_segment(usable, p85, KEY, params.broadcast_max_rows, params.salt_buckets).where(
        ratio(F.col("speed_mph"), F.col("p85_mph")) <= F.lit(params.trim_ratio)
    )
    return kept.select(
        *KEY, "utc_minute", "speed_mph", "local_ts", "local_date", _bin().alias("bin"), "holiday_region_id",
        *["baseline_mph" for _ in keep],
    )


def _every_bin(sums: DataFrame) -> DataFrame:
    """The sums of a segment's observed bins, with a row of zeros for each bin of the week added."""
    zeros = F.transform(
        F.sequence(F.lit(0), F.lit(BINS_PER_WEEK - 1)),
        lambda b: F.struct(
            b.alias("bin"), F.lit(0).cast("bigint").alias("points"), F.lit(0.0).alias("pace"),
            F.lit(None).cast("double").alias("stddev"), F.lit(0).cast("bigint").alias("week_count"),
        ),
    )
    observed = F.collect_list(F.struct("bin", "points", "pace", "stddev", "week_count"))
    rows = sums.groupBy(*KEY).agg(F.inline(F.concat(observed, zeros)))
    return rows.groupBy(*KEY, "bin").agg(
        F.sum("points").alias("points"), F.sum("pace").alias("pace"),
        F.max("stddev").alias("stddev"), F.max("week_count").alias("week_count"),
    )


def _held(upto: Column, b: Column, radius: Column) -> Column:
    """What the bins within a radius of b hold, from the running totals of the week."""
    last = F.least(b + radius, F.lit(BINS_PER_WEEK - 1))
    before = F.greatest(b - radius, F.lit(0)) - 1
    return F.get(upto, last) - F.when(before < 0, F.lit(0)).otherwise(F.get(upto, before))


def _smallest_radius(upto: Column, b: Column, params: Params) -> Column:
    """The smallest radius holding min_obs readings, by halving steps; max_radius if none does."""
    steps = [1 << i for i in reversed(range(params.max_radius.bit_length()))]
    too_small = F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda r, step: r + F.when(_held(upto, b, r + step - 1) < params.min_obs, step).otherwise(0),
    )
    return F.least(too_small, F.lit(params.max_radius))


def _distinct_weeks(clean: DataFrame) -> Column:
    """An aggregate that counts the local weeks (from Sunday on) among clean readings.

    Weeks are bits of one number for each 64 weeks that occur, so readings can be combined before the
    shuffle. Readings strewn over very many years are counted the general way.
    """
    week = F.floor((F.unix_date("local_date") + 4) / 7)
    era = F.floor(week / 64)
    eras = [r.era for r in clean.select(era.alias("era")).distinct().limit(MAX_ERAS + 1).collect()]
    if len(eras) > MAX_ERAS:
        return F.countDistinct(week)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(week, F.lit(64)).cast("int"))
    found = [F.coalesce(F.bit_count(F.bit_or(F.when(era == e, bit))), F.lit(0)) for e in eras]
    return reduce(Column.__add__, found, F.lit(0)).cast("bigint")


def weekly_profiles(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Complete profiles in the baseline's layout from clean readings: 672 rows for each segment that has any.

    speed_mph is the harmonic mean over the narrowest symmetric window of bins holding min_obs readings
    (max_radius at most, not wrapping), so bins without readings get an estimate too; null where the
    widest window is empty. points, stddev (sample) and week_count (local weeks from Sunday on)
    describe the bin's own readings.
    """
    sums = clean.groupBy(*KEY, "bin").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(reciprocal(F.col("speed_mph"), params.pace_offset)).alias("pace"),
        F.stddev_samp("speed_mph").alias("stddev"),
        _distinct_weeks(clean).alias("week_count"),
    )
    rising = Window.partitionBy(*KEY).orderBy("bin")
    running = _every_bin(sums).select(
        *KEY, "bin", "points", "stddev", "week_count",
        F.sum("points").over(rising).alias("n"), F.sum("pace").over(rising).alias("s"),
    )
    in_order = F.array_sort(F.collect_list(F.struct("bin", "points", "stddev", "week_count", "n", "s")))
    # Taken out by transform, the totals are computed once per segment; "bins.n" would be for each use.
    n, s = F.transform("bins", lambda x: x["n"]).alias("n"), F.transform("bins", lambda x: x["s"]).alias("s")
    weeks = running.groupBy(*KEY).agg(in_order.alias("bins")).select(*KEY, "bins", n, s)

    def estimate(x: Column) -> Column:
        radius = _smallest_radius(F.col("n"), x["bin"], params)
        return F.struct(
            x["bin"].alias("bin"), radius.alias("radius"),
            x["points"].cast("int").alias("points"), x["stddev"].alias("stddev"),
            x["week_count"].cast("int").alias("week_count"),
        )

    found = weeks.withColumn("bins", F.transform("bins", estimate))
    with_speed = F.transform(
        "bins",
        lambda x: F.struct(
            x["bin"].alias("bin"),
            F.when(
                _held(F.col("n"), x["bin"], x["radius"]) > 0,
                _held(F.col("n"), x["bin"], x["radius"]) / _held(F.col("s"), x["bin"], x["radius"]),
            ).alias("speed_mph"),
            x["points"].alias("points"), x["stddev"].alias("stddev"), x["week_count"].alias("week_count"),
        ),
    )
    return found.select(*KEY, F.inline(with_speed))


def profile_speeds(baseline: DataFrame) -> DataFrame:
    """One speed for each bin of a stored profile; repeated rows count once."""
    return baseline.groupBy(*KEY, "bin").agg(F.min("speed_mph").alias("baseline_mph"))


def stored_weeks(baseline: DataFrame) -> DataFrame:
    """(tilegroup, segment_id, week_mph): the speeds of a stored profile by bin of the week, null where it has none."""
    nothing = F.transform(
        F.sequence(F.lit(0), F.lit(BINS_PER_WEEK - 1)),
        lambda b: F.struct(b.alias("bin"), F.lit(None).cast("double").alias("speed_mph")),
    )
    near = baseline.select(*KEY, "bin", F.col("speed_mph").cast("double")).repartition(*KEY)
    speeds = near.where(F.col("bin").between(0, BINS_PER_WEEK - 1)).groupBy(*KEY, "bin").agg(F.min("speed_mph").alias("speed_mph"))
    found = F.collect_list(F.struct("bin", "speed_mph"))
    whole = speeds.groupBy(*KEY).agg(F.inline(F.concat(found, nothing))).groupBy(*KEY, "bin").agg(F.min("speed_mph").alias("speed_mph"))
    in_order = F.array_sort(F.collect_list(F.struct("bin", "speed_mph")))
    return whole.groupBy(*KEY).agg(in_order.alias("w")).select(*KEY, F.col("w.speed_mph").alias("week_mph"))


def compare_profiles(
    clean: DataFrame, candidates: DataFrame, min_readings: int = 24, max_gap: float = 10.0, params: Params = DEFAULT
) -> DataFrame:
    """(tilegroup, segment_id, readings, median_gap, outdated, candidate) of segments with both a profile and readings.

    clean: clean readings with their baseline_mph. A gap is a reading's speed minus the stored one of its
    bin. A profile is outdated when at least min_readings readings have an exact median gap beyond max_gap
    either way. candidate tells whether the detectors, which see profiles alone, had found the segment.
    """
    gap = F.col("speed_mph") - F.col("baseline_mph")
    gaps = clean.where(gap.isNotNull()).select(*KEY, gap.alias("speed_mph"), F.lit(1).alias("n"))
    found = candidates.select(*KEY).withColumn("candidate", F.lit(True))
    median = segment_percentile(gaps, 0.5, params).withColumnRenamed("p85_mph", "median_gap")
    return (
        gaps.groupBy(*KEY).agg(F.sum("n").alias("readings"))
        .join(median, list(KEY))
        .join(found, list(KEY), "left")
        .select(
            *KEY, "readings", "median_gap",
            ((F.col("readings") >= min_readings) & (F.abs("median_gap") > max_gap)).alias("outdated"),
            F.coalesce("candidate", F.lit(False)).alias("candidate"),
        )
    )

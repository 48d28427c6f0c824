"""What clean readings tell about single days and hours: slowdowns, lasting changes and odd holidays.

Readings of one segment are first reduced to one row per minute, day or hour, with map-side combining;
windows over a segment only ever see those rows, whose number the time span bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.config import KEY
from speedprofile.functions import weektime
from speedprofile.operators.locale import holiday_days
from speedprofile.session import stored


def slowdowns(
    clean: DataFrame, weekly: DataFrame, slow_ratio: float = 0.8, max_gap: int = 30, min_minutes: int = 3,
    min_span: int = 15,
) -> DataFrame:
    """(tilegroup, segment_id, first_minute, last_minute, readings, mean_ratio, min_ratio), one row per slowdown.

    A minute's ratio is the mean over its readings of their speed to the usual one of the bin (weekly).
    A slowdown is a longest run of minutes below slow_ratio, with no other minute with readings between
    and at most max_gap minutes from one to the next. Runs with fewer than min_minutes such minutes or
    a span below min_span are left out.
    """
    usual = weekly.where("speed_mph > 0").select(*KEY, "bin", F.col("speed_mph").alias("usual_mph"))
    # A minute lies in one bin (in one for each zone of its segment), so its readings meet where the join
    # puts them. Only minutes are then brought together by segment, for all that follows.
    minutes = (
        clean.select(*KEY, "bin", "utc_minute", "speed_mph").join(usual, [*KEY, "bin"])
        .groupBy(*KEY, "bin", "utc_minute")
        .agg(F.sum(F.col("speed_mph") / F.col("usual_mph")).alias("ratio"), F.count(F.lit(1)).alias("n"))
        .repartition(*KEY)
        .groupBy(*KEY, "utc_minute")
        .agg((F.sum("ratio") / F.sum("n")).alias("ratio"), F.sum("n").alias("n"))
        .withColumn("slow", F.col("ratio") < slow_ratio)
    )
    in_time = Window.partitionBy(*KEY).orderBy("utc_minute")
    goes_on = F.lag("slow").over(in_time) & (F.col("utc_minute") - F.lag("utc_minute").over(in_time) <= max_gap)
    starts = F.when(F.col("slow") & ~F.coalesce(goes_on, F.lit(False)), 1).otherwise(0)
    runs = minutes.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_time)).where("slow")
    found = runs.groupBy(*KEY, "run").agg(
        F.min("utc_minute").alias("first_minute"), F.max("utc_minute").alias("last_minute"),
        F.sum("n").alias("readings"), F.avg("ratio").alias("mean_ratio"), F.min("ratio").alias("min_ratio"),
        F.count(F.lit(1)).alias("minutes"),
    )
    long = (F.col("minutes") >= min_minutes) & (F.col("last_minute") - F.col("first_minute") >= min_span)
    return found.where(long).drop("run", "minutes")


def level_shifts(clean: DataFrame, max_shift: float = 10.0, min_days: int = 7, min_readings: int = 24) -> DataFrame:
    """(tilegroup, segment_id, readings, shift_date, shift_mph, shifted): when a road's speed changed for good.

    A reading's deviation is taken from the segment's mean for its day type and local hour, and a day's
    value is the mean deviation of its readings. Of all dates that leave min_days days and min_readings
    readings on each side, shift_date is the one from which on the two sides' means explain the day
    values best (the earliest on ties); shift_mph is the later mean minus the earlier one. Segments
    without such a date are left out. shifted: the change exceeds max_shift either way.
    """
    hours = [weektime.day_type(weektime.iso_weekday_of_bin(F.col("bin"))).alias("day_type"), F.hour("local_ts").alias("hour")]
    sums = clean.groupBy(*KEY, "local_date", *hours).agg(F.sum("speed_mph").alias("speed"), F.count(F.lit(1)).alias("n"))
    same_hours = Window.partitionBy(*KEY, "day_type", "hour")
    usual = F.sum("speed").over(same_hours) / F.sum("n").over(same_hours)
    days = (
        sums.repartition(*KEY)  # all that follows is per segment
        .withColumn("usual", usual)
        .groupBy(*KEY, "local_date")
        .agg((F.sum(F.col("speed") - F.col("n") * F.col("usual")) / F.sum("n")).alias("value"), F.sum("n").alias("n"))
    )
    before = Window.partitionBy(*KEY).orderBy("local_date").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy(*KEY).orderBy("local_date").rowsBetween(0, Window.unboundedFollowing)
    splits = days.select(
        *KEY, "local_date",
        F.sum("n").over(Window.partitionBy(*KEY)).alias("readings"),
        *[f(c).over(w).alias(name + side) for side, w in (("_before", before), ("_since", since))
          for name, f, c in (("days", F.count, "value"), ("n", F.sum, "n"), ("mean", F.avg, "value"), ("spread", F.var_pop, "value"))],
    ).where(
        (F.least("days_before", "days_since") >= min_days) & (F.least("n_before", "n_since") >= min_readings)
    )
    squares = F.col("days_before") * F.col("spread_before") + F.col("days_since") * F.col("spread_since")
    best = F.min(F.struct(F.round(squares, 6).alias("squares"), "local_date", "readings", (F.col("mean_since") - F.col("mean_before")).alias("shift")))
    return splits.groupBy(*KEY).agg(best.alias("b")).select(
        *KEY, "b.readings", F.col("b.local_date").alias("shift_date"), F.col("b.shift").alias("shift_mph"),
        (F.abs("b.shift") > max_shift).alias("shifted"),
    )


def audit_holidays(clean: DataFrame, holidays: DataFrame, min_readings: int = 24) -> DataFrame:
    """(holiday_region_id, local_date, readings, listed, weekend_likeness, std_error, suspect) of Mondays to Fridays.

    clean: readings cleaned without a holiday calendar. Each segment and local hour has a usual speed on
    unlisted working days and one at weekends. weekend_likeness is how far a date's readings lie on the
    way from the first to the second: near 0 on working days, near 1 on holidays. suspect: with three
    standard errors to spare, an unlisted date is more like a weekend, or a listed one like a working day.
    """
    days = holiday_days(holidays).select("holiday_region_id", F.col("holiday_day").alias("local_date"), F.lit(True).alias("listed"))
    date, place = ["holiday_region_id", "local_date"], ["holiday_region_id", *KEY, "hour"]
    hours = (
        clean.where(F.col("holiday_region_id").isNotNull())
        .groupBy("holiday_region_id", *KEY, "local_date", F.hour("local_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("speed_mph").alias("mph"), F.var_pop("speed_mph").alias("variance"))
        .join(F.broadcast(days), date, "left")
        .withColumn("listed", F.coalesce("listed", F.lit(False)))
        .withColumn("weekend", weektime.iso_weekday(F.col("local_date")) > 5)
    )

    def usual(on_weekends: bool):
        chosen = ~F.col("listed") & (F.col("weekend") == on_weekends)
        same_place = Window.partitionBy(*place)
        return F.sum(F.when(chosen, F.col("n") * F.col("mph"))).over(same_place) / F.sum(F.when(chosen, F.col("n"))).over(same_place)

    # An hour's readings are as far from any speed as their mean is, plus their variance.
    rows = stored(
        hours.withColumn("w", usual(False)).withColumn("e", usual(True))
        .where(~F.col("weekend") & F.col("w").isNotNull() & F.col("e").isNotNull())
        .select(*date, "listed", "n", "variance", (F.col("mph") - F.col("w")).alias("x"), (F.col("e") - F.col("w")).alias("d")),
        "compared-hours",
    )
    n, x, d, likeness = F.col("n"), F.col("x"), F.col("d"), F.col("weekend_likeness")
    fitted = rows.groupBy(*date).agg(F.try_divide(F.sum(n * x * d), F.sum(n * d * d)).alias("weekend_likeness"))
    found = rows.join(F.broadcast(fitted), date).groupBy(*date, "listed", "weekend_likeness").agg(
        F.sum("n").alias("readings"), F.sum(n * (F.col("variance") + (x - likeness * d) ** 2)).alias("left"),
        F.sum(n * d * d).alias("dd"),
    )
    error = F.sqrt(F.try_divide(F.try_divide("left", F.col("readings") - 1), F.col("dd")))
    found = found.select(*date, "readings", "listed", "weekend_likeness", error.alias("std_error"))
    high, low = (F.col("weekend_likeness") + sign * 3 * F.col("std_error") for sign in (1, -1))
    odd = (~F.col("listed") & (low > 0.5)) | (F.col("listed") & (high < 0.5))
    return found.withColumn("suspect", F.coalesce((F.col("readings") >= min_readings) & odd, F.lit(False)))

"""Weekly profiles for barely observed segments, learned from how speeds run through other segments' weeks.

A segment's speed in a bin is its own level times the weekly course of other segments, corrected by
how far its own readings at nearby times differ from that. The more readings are near, the more
they count; without any, the course decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.config import BINS_PER_WEEK, KEY, SLOTS_PER_DAY
from speedprofile.session import stored

FOLDS = 5
GROUPS = 5  # a segment learns from the segments of the other groups, never from its own
HALF_WEIGHT = 4  # readings that give a segment half of its full weight in a bin of the course
PRIOR_COURSE = 1.0  # segments' worth of a flat course mixed in
PRIOR_LEVEL = 0.5  # readings' worth of the other segments' mean speed mixed into a segment's level
PRIOR_READINGS = 5.0  # nearby readings that outweigh the course
NEAR_BINS = 2.0  # within this many bins a reading's weight falls to 1/e
OTHER_DAYS = 0.5  # weight of readings at the same time on other days of the same day type
LEAST_SHARE = 0.1  # of what the course expects; keeps speeds above 0
UNKNOWN_MPH = 30.0  # where no other segment exists
AT_ONCE = 256  # segments estimated together


def nearness() -> np.ndarray:
    """The weight of a reading in one bin of the week for the speed in another."""
    bins = np.arange(BINS_PER_WEEK)
    day, slot = np.divmod(bins, SLOTS_PER_DAY)

    def apart(places: np.ndarray, around: int) -> np.ndarray:
        distance = np.abs(places[:, None] - places)
        return np.minimum(distance, around - distance)

    weekend = np.isin(day, (0, 6))
    other_days = OTHER_DAYS * (weekend[:, None] == weekend) * np.exp(-apart(slot, SLOTS_PER_DAY) / NEAR_BINS)
    return np.exp(-apart(bins, BINS_PER_WEEK) / NEAR_BINS) + other_days


def weekly_courses(weeks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each group of segments, what the others show: speeds of the week relative to their mean, and that mean.

    weeks: (grp, level, week), one row per segment: its mean speed, and (bin, n, mph) of its observed bins. The
    driver gets one row per group and bin of the week, whatever the number of segments.
    """
    weight = F.col("n") / (F.col("n") + HALF_WEIGHT)
    totals = (
        weeks.select("grp", "level", F.inline("week"))
        .groupBy("grp", "bin")
        .agg(
            F.sum(weight).alias("weight"), F.sum(weight * F.col("mph") / F.col("level")).alias("course"),
            F.sum(weight * F.col("level")).alias("level"),
        )
        .toPandas()
    )
    held = np.zeros((3, GROUPS, BINS_PER_WEEK))
    held[:, totals["grp"], totals["bin"]] = totals[["weight", "course", "level"]].to_numpy().T
    weight, course, level = np.stack([np.delete(held, g, axis=1).sum(axis=1) for g in range(GROUPS)], axis=1)
    seen = weight.sum(axis=1)
    means = np.where(seen > 0, level.sum(axis=1) / np.where(seen > 0, seen, 1.0), UNKNOWN_MPH)
    return (course + PRIOR_COURSE) / (weight + PRIOR_COURSE), means


def sparse_profiles(clean: DataFrame) -> DataFrame:
    """(tilegroup, segment_id, bin, points, speed_mph, held_out_mph): 672 rows for each segment with clean readings.

    points counts the segment's readings in the bin. speed_mph is the speed to expect there. held_out_mph is
    the same learned without the segment's readings in the bin's fold, (segment_id + bin div 4) mod 5, so
    comparing it with them tells how good the estimates are. Both are always above 0.
    """
    sums = clean.groupBy(*KEY, "bin").agg(F.count(F.lit(1)).alias("n"), F.avg("speed_mph").alias("mph"))
    # One row per segment from here on, so neither the courses nor the estimates move its bins again.
    weeks = sums.groupBy(*KEY).agg(
        (F.sum(F.col("n") * F.col("mph")) / F.sum("n")).alias("level"), F.collect_list(F.struct("bin", "n", "mph")).alias("week")
    )
    group = F.pmod(F.xxhash64(*KEY), F.lit(GROUPS)).cast("int")
    weeks = stored(weeks.withColumn("grp", group), "reading-means")
    courses, means = weekly_courses(weeks)
    near, bins = nearness(), np.arange(BINS_PER_WEEK)
    # Two bins are in one fold or not whatever the segment; only the fold's number depends on it.
    part = bins // 4 % FOLDS
    apart = part[:, None] != part
    weights = np.hstack([near, near * apart])
    others = np.hstack([np.ones((BINS_PER_WEEK, 1)), part[:, None] != np.arange(FOLDS)])

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        row, bin_ = np.repeat(np.arange(len(rows)), rows["bin"].str.len()), np.concatenate(rows["bin"].to_numpy())
        n, total = np.zeros((2, len(rows), BINS_PER_WEEK))
        n[row, bin_] = np.concatenate(rows["n"].to_numpy())
        total[row, bin_] = n[row, bin_] * np.concatenate(rows["mph"].to_numpy())
        course, mean = courses[rows["grp"]], means[rows["grp"]][:, None]
        # The segment's level from all its readings, then without each fold.
        level = (total @ others + PRIOR_LEVEL * mean) / ((n * course) @ others + PRIOR_LEVEL)
        level = np.hstack([np.repeat(level[:, :1], BINS_PER_WEEK, axis=1), level[:, 1 + part]])
        expected = level * np.hstack([course, course])
        own = (total @ weights - level * ((n * course) @ weights)) / (n @ weights + PRIOR_READINGS)
        speeds = np.maximum(expected + own, LEAST_SHARE * expected)
        return pd.DataFrame({
            **{k: np.repeat(rows[k].to_numpy(), BINS_PER_WEEK) for k in KEY},
            "bin": np.tile(bins, len(rows)), "points": n.astype(int).ravel(),
            "speed_mph": speeds[:, :BINS_PER_WEEK].ravel(), "held_out_mph": speeds[:, BINS_PER_WEEK:].ravel(),
        })

    def estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), AT_ONCE):
                yield estimate(rows.iloc[first:first + AT_ONCE])

    columns = "tilegroup int, segment_id bigint, bin int, points bigint, speed_mph double, held_out_mph double"
    return weeks.select(*KEY, "grp", "week.bin", "week.n", "week.mph").mapInPandas(estimates, columns)

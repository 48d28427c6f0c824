"""Adaptive harmonic mean: re-estimate each observed bin from the narrowest window of bins that
holds enough readings.

For the row at bin b of a segment, eligible rows are those of the same segment (any country) with
a positive reciprocal sum. The radius is the smallest r in 0..max_radius at which eligible rows
with |bin - b| <= r hold at least min_obs readings (max_radius when none does), both sides
entering together and the week not wrapping. local_mph = sum(n_obs) / sum(inv_speed_sum) over
the eligible rows within the radius.

It runs as one range window over the segment's bins (at most 2 * max_radius + 1 bins per row) and
a fold over the neighbours sorted by distance, all in built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.config import DEFAULT, KEY, Params


def _range_window(max_radius: int):
    return Window.partitionBy(*KEY).orderBy("bin").rangeBetween(-max_radius, max_radius)


def _neighbour_list(max_radius: int) -> Column:
    return F.collect_list(F.struct("bin", "inv_speed_sum", "n_obs")).over(_range_window(max_radius))


def collect_neighbourhood(bin_stats: DataFrame, max_radius: int = DEFAULT.max_radius) -> DataFrame:
    """Each row's neighbours: rows of its segment within max_radius bins, sorted, itself included."""
    return bin_stats.select(
        *KEY,
        "country_code",
        "bin",
        F.array_sort(_neighbour_list(max_radius)).alias("neighbours"),
    )


_POSITIONS = 1 << 20  # neighbours per row are at most 89 bins times the segment's countries


def _fold(eligible: Column, min_obs: int) -> Column:
    """Take eligible neighbours nearest first until min_obs readings are held, plus all at the
    last distance taken.

    The neighbours are visited in order of distance by sorting plain numbers,
    distance * 2^20 + position, and looking each neighbour up by its position.
    """
    order = F.array_sort(
        F.transform(eligible, lambda x, i: F.abs(x["bin"] - F.col("bin")).cast("bigint") * _POSITIONS + i)
    )
    start = F.struct(
        F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("s"), F.lit(-1).alias("d")
    )

    def take(acc, key):
        x = F.element_at(eligible, (key % _POSITIONS).cast("int") + 1)
        d = F.floor(key / _POSITIONS).cast("int")
        return F.when(
            (acc["n"] < F.lit(min_obs)) | (d == acc["d"]),
            F.struct((acc["n"] + x["n_obs"]).alias("n"), (acc["s"] + x["inv_speed_sum"]).alias("s"), d.alias("d")),
        ).otherwise(acc)

    return F.aggregate(order, start, take)


def adaptive_harmonic_mean(bin_stats: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """bin_stats rows plus local_mph (null without eligible rows) and radius."""
    return (
        bin_stats.withColumn(
            "_eligible", F.filter(_neighbour_list(params.max_radius), lambda x: x["inv_speed_sum"] > 0)
        )
        .withColumn("_taken", _fold(F.col("_eligible"), params.min_obs))
        .withColumn(
            "local_mph",
            F.when(F.col("_taken.n") > 0, F.col("_taken.n") / F.col("_taken.s")),
        )
        .withColumn(
            "radius",
            F.when(F.col("_taken.n") >= F.lit(params.min_obs), F.col("_taken.d"))
            .otherwise(F.lit(params.max_radius))
            .cast("int"),
        )
        .drop("_taken", "_eligible")
    )

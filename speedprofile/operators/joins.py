"""Join strategies for joining a per-segment table to raw readings.

Readings are the only input whose volume per key is unbounded: one segment may carry a large
share of all readings. A per-segment table (one row per segment and lookup combination) is
broadcast when a size check proves it small, so readings are never shuffled for the join. Above
the limit the join is salted: each reading gets one of `buckets` salts from a hash of its row and
the per-segment side is replicated once per salt, so a hot segment spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedprofile.config import KEY

_SALT = "_salt"
PIECE = "_piece"
PIECE_ROWS = 1_000_000  # readings of one segment that stay in one task


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when df has at most `limit` rows. Reads no more than limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage where the cluster allows.

    With a checkpoint folder configured on the session (`spark.checkpoint.dir`, a shared folder on a
    cluster) the result is checkpointed there, which survives the loss of any executor. Without
    one it is cached, and lost blocks are recomputed from lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Persist first so the checkpoint writes the computed rows instead of recomputing them.
        kept = df.persist()
        out = kept.checkpoint(eager=True)
        kept.unpersist()
        return out
    return df.cache()


def checked_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """`small` with a broadcast hint when a row count proves it holds at most max_rows rows."""
    return F.broadcast(small) if row_count_at_most(small, max_rows) else small


def join_per_segment(
    readings: DataFrame,
    per_segment: DataFrame,
    on: Sequence[str],
    max_rows: int,
    buckets: int,
    how: str = "inner",
) -> DataFrame:
    """Join a per-segment table to readings without letting a hot segment land in one task.

    Broadcast when per_segment holds at most max_rows rows (checked by counting); otherwise a
    salted shuffle join on `on` plus a salt in 0..buckets-1.
    """
    on = list(on)
    if row_count_at_most(per_segment, max_rows):
        return readings.join(F.broadcast(per_segment), on, how)
    return salted_join(readings, per_segment, on, buckets, how)


def salted_join(
    readings: DataFrame, per_segment: DataFrame, on: Sequence[str], buckets: int, how: str = "inner"
) -> DataFrame:
    """The shuffle join of join_per_segment: a hot segment's rows spread over `buckets` keys."""
    on = list(on)
    salted = readings.withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in readings.columns]), F.lit(buckets)).cast("int")
    )
    replicated = per_segment.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(replicated, on + [_SALT], how).drop(_SALT)



def segment_pieces(readings: DataFrame, piece_rows: int = PIECE_ROWS) -> tuple[DataFrame, int]:
    """The segments whose readings are too many for one task, with the number of pieces each is dealt out in,
    and the number of tasks for all readings."""
    sizes = materialize(readings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = sizes.where(F.col("n") > piece_rows).select(*KEY, F.ceil(F.col("n") / piece_rows).alias("_pieces"))
    return large, max(readings.sparkSession.sparkContext.defaultParallelism, -(-total // piece_rows))


def near_each_other(readings: DataFrame, place: Column, pieces: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Readings shuffled once so that a segment's are in one task, with the column PIECE.

    Whatever is then counted or summed per segment shrinks before the next shuffle, however many tasks
    there are. The few segments in `pieces` (segment_pieces of the readings, if known) are dealt out by
    `place`, a whole number. Grouping by KEY, PIECE and other columns needs no further shuffle.
    """
    large, tasks = pieces or segment_pieces(readings)
    piece = F.coalesce(F.pmod(place, F.col("_pieces")), F.lit(0)).cast("int")
    return (
        readings.join(F.broadcast(large), list(KEY), "left").withColumn(PIECE, piece).drop("_pieces")
        .repartition(tasks, *KEY, PIECE)
    )


def beside_each_piece(per_segment: DataFrame, pieces: tuple[DataFrame, int]) -> DataFrame:
    """per_segment with the column PIECE, repeated for each piece of a segment, to join near_each_other's readings."""
    last = F.coalesce(F.col("_pieces"), F.lit(1)).cast("int") - 1
    rows = per_segment.join(F.broadcast(pieces[0]), list(KEY), "left")
    return rows.withColumn(PIECE, F.explode(F.sequence(F.lit(0), last))).drop("_pieces")

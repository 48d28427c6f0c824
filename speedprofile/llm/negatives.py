"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are clustered by direction. Within a cluster, every anchor lies within some angle of the
centre, which bounds its inner product with any candidate: length of both times the cosine of what is
left of the candidate's own angle to the centre. Each block of candidates is sorted by that bound once
per cluster. All members walk the same list from the top, and a member leaves it when the bound shows
that nothing further down can enter its result. So results are exact.

The search runs twice: for each anchor's positives, then for the negatives below them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare, written

CANDIDATES_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 4096
FIT_ROWS = 8192  # anchors that the cluster centres are fitted on, at most; all anchors are then clustered
MEMBERS = 64  # anchors per cluster, about, as far as FIT_ROWS allows
_STEP = 1024  # candidates that members walk at a time
_SLACK = 1e-9  # relative room for rounding in a bound


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector keeps a direction of zeros."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths, lengths, 1)[:, None], lengths


def cluster_centres(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of directions, by rounds of assigning and averaging from evenly spaced rows."""
    directions = _directions(vectors)[0]
    centres = directions[np.linspace(0, len(directions) - 1, clusters).astype(int)]
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        filled = np.abs(sums).sum(axis=1) > 0
        centres[filled] = _directions(sums[filled])[0]
    return centres


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _walk(anchors: np.ndarray, candidates: np.ndarray, centres: np.ndarray, visit: Callable) -> None:
    """Let each cluster's anchors walk the candidates in order of their upper bound.

    visit(members, places, scores) takes the exact scores of some anchors with some candidates, and
    returns for each the score that a later candidate must reach to matter.
    """
    directions, lengths = _directions(anchors)
    items, sizes = _directions(candidates)
    cosines = directions @ centres.T
    cluster = cosines.argmax(axis=1)
    to_centre = _angles(items @ centres.T)
    for c in np.unique(cluster):
        members = np.flatnonzero(cluster == c)
        spread = _angles(cosines[members, c]).max()
        bounds = sizes * (np.cos(np.maximum(to_centre[:, c] - spread, 0)) + _SLACK)
        order = np.argsort(-bounds)
        for start in range(0, len(order), _STEP):
            places = order[start : start + _STEP]
            needed = visit(members, places, anchors[members] @ candidates[places].T)
            if start + _STEP < len(order):
                members = members[bounds[order[start + _STEP]] * lengths[members] >= needed]
            if not len(members):
                break


class _Best:
    """The k highest scores of each slot so far; ties go to the smaller id."""

    def __init__(self, slots: int, k: int):
        self.score = np.full((slots, k), -np.inf)
        self.id = np.full((slots, k), np.iinfo(np.int64).max)

    @property
    def least(self) -> np.ndarray:
        """Each slot's k-th score, which a later one must reach; minus infinity while it holds fewer."""
        return self.score[:, -1]

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        k = self.score.shape[1]
        changed = np.unique(slot)
        slot = np.concatenate([np.repeat(changed, k), slot])
        score = np.concatenate([self.score[changed].ravel(), score])
        ids = np.concatenate([self.id[changed].ravel(), ids])
        order = np.lexsort((ids, -score, slot))
        first = np.searchsorted(slot[order], changed)[:, None] + np.arange(k)
        self.score[changed], self.id[changed] = score[order][first], ids[order][first]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots, ids and scores of all that was kept."""
        slot, place = np.nonzero(self.score > -np.inf)
        return slot, self.id[slot, place], self.score[slot, place]


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, centres: np.ndarray, k: int) -> pd.DataFrame:
    """Of a block of rows, the k with each anchor's label that score highest with it."""
    labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
    own_label, own_id = anchors["label"].to_numpy(), anchors["id"].to_numpy()
    best = _Best(len(anchors), k)

    def visit(members, places, scores):
        fits = (labels[places] == own_label[members, None]) & (ids[places] != own_id[members, None])
        i, j = np.nonzero(fits & (scores >= best.least[members, None]))
        best.add(members[i], scores[i, j], ids[places[j]])
        return best.least[members]

    _walk(np.stack(anchors["vector"]), np.stack(rows["vector"]), centres, visit)
    slot, positive_id, score = best.found()
    return pd.DataFrame({"anchor_id": own_id[slot], "positive_id": positive_id, "positive_score": score})


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, centres: np.ndarray, k: int, percent: int) -> pd.DataFrame:
    """Of a block of rows, the k of other labels that score highest below each positive, down to a percentage of it."""
    labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
    own_label, own_id = anchors["label"].to_numpy(), anchors["id"].to_numpy()
    counts = anchors["positive_score"].map(len).to_numpy()
    starts = np.concatenate([[0], np.cumsum(counts)])
    positive_id = np.concatenate(anchors["positive_id"].to_numpy())
    positive_score = np.concatenate(anchors["positive_score"].to_numpy())
    best = _Best(len(positive_id), k)

    def visit(members, places, scores):
        other = (labels[places] != own_label[members, None]) & (ids[places] != own_id[members, None])
        needed = np.full(len(members), np.inf)
        for nth in range(counts[members].max()):
            with_nth = np.flatnonzero(counts[members] > nth)
            slot = starts[members[with_nth]] + nth
            top, found = positive_score[slot][:, None], scores[with_nth]
            fits = other[with_nth] & (percent * top <= 100 * found) & (found <= top) & (found >= best.least[slot][:, None])
            i, j = np.nonzero(fits)
            best.add(slot[i], found[i, j], ids[places[j]])
            down_to = np.where(top[:, 0] < 0, np.inf, top[:, 0] * (percent / 100 - _SLACK))
            needed[with_nth] = np.minimum(needed[with_nth], np.maximum(best.least[slot], down_to))
        return needed

    _walk(np.stack(anchors["vector"]), np.stack(rows["vector"]), centres, visit)
    slot, negative_id, score = best.found()
    return pd.DataFrame(
        {
            "anchor_id": np.repeat(own_id, counts)[slot],
            "positive_id": positive_id[slot],
            "positive_score": positive_score[slot],
            "negative_id": negative_id,
            "negative_score": score,
        }
    )


def _blockwise(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """search(anchors, rows) for every block of anchors with every block of rows of equal vector size."""
    down, across = (max(1, -(-df.count() // n)) for df, n in ((anchors, ANCHORS_PER_BLOCK), (rows, CANDIDATES_PER_BLOCK)))

    def dealt(df: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return df.select("*", F.size("vector").alias("size"), mine.alias(names[0]), every.alias(names[1]))

    keys, tasks = ["size", "down", "across"], down * across
    left = dealt(anchors, down, across, ["down", "across"]).repartition(tasks, *keys)
    right = dealt(rows, across, down, ["across", "down"]).repartition(tasks, *keys)

    def searched(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search(a, b) if len(a) and len(b) else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(searched, schema)


def _centres_by_size(anchors: DataFrame) -> dict[int, np.ndarray]:
    """Cluster centres for each vector size, fitted on at most FIT_ROWS anchors."""
    sample = anchors.select("vector").orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toPandas()["vector"]
    groups = sample.groupby(sample.map(len))
    return {size: cluster_centres(np.stack(group), -(-len(group) // MEMBERS)) for size, group in groups}


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    Scores are inner products with the anchor, in double precision; higher ones come first, ties by
    smaller id. An anchor's positives are the first `positives` other rows of its label. For each,
    the result lists the first `negatives` rows of other labels that score no higher than the positive
    and no lower than `percent` % of it, or all if there are fewer. A positive of negative score has none.

    Rows with a null id or label, or a vector that is null, empty or has null or non-finite components,
    take no part. Vectors meet others of their size only. Ids should be unique: rows that share an
    anchor's id are neither its positives nor its negatives. An empty table gives an empty result.
    """
    prepare(rows.sparkSession)
    read = rows.filter(_usable(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull())
    columns = [F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")]
    labelled = written(read.select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "labelled-vectors")
    anchors, candidates = labelled.filter("is_anchor").drop("is_anchor"), labelled.drop("is_anchor")
    centres = _centres_by_size(anchors)

    def centres_of(block: pd.DataFrame) -> np.ndarray:
        size = len(block["vector"].iloc[0])
        return centres.get(size, np.zeros((1, size)))  # a size no fitted anchor has: no direction, so no bound but length

    found = _blockwise(
        anchors, candidates, lambda a, b: _positives(a, b, centres_of(a), positives),
        "anchor_id long, positive_id long, positive_score double",
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = found.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= positives)
    held = first.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("nth", "positive_id", "positive_score"))).alias("held"))
    with_positives = written(
        anchors.join(held, anchors["id"] == held["anchor_id"]).select(
            "id", "label", "vector", F.col("held.positive_id").alias("positive_id"), F.col("held.positive_score").alias("positive_score")
        ),
        "anchors-with-positives",
    )
    below = _blockwise(
        with_positives, candidates, lambda a, b: _negatives(a, b, centres_of(a), negatives, percent),
        "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return below.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

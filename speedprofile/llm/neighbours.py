"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

A vector's code keeps one sign per dimension after a random rotation, with two scalars that correct
the estimate. The product of a query with the signs estimates its inner product with the vector, and
the scalars bound the error. Only vectors whose estimate plus bound reaches the best exact scores
found so far are scored exactly, on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare, written

# Standard deviations of the estimate that its error bound allows for.
BOUND = 2.5
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
_AT_ONCE = 128


def usable(vector: Column) -> Column:
    """True for vectors that take part: not null, not zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int) -> np.ndarray:
    """The random rotation for vectors of a size, the same in every task."""
    gaussian = np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
    return np.linalg.qr(gaussian)[0]


def encode(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The index: (vec_id, vector, code, length, error), one row per usable vector.

    code packs the signs. With them, estimate = length * (signs . rotated query), and its standard
    deviation is error * |query|.
    """

    def codes(batches):
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                original = np.stack(rows["vector"].to_numpy())
                norms = np.linalg.norm(original, axis=1)
                turned = (original / norms[:, None]) @ rotation(size)
                agreement = np.abs(turned).sum(axis=1) / np.sqrt(size)
                error = np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / np.sqrt(max(size - 1, 1))
                yield pd.DataFrame(
                    {
                        "vec_id": rows["vec_id"],
                        "vector": rows["vector"],
                        "code": [c.tobytes() for c in np.packbits(turned > 0, axis=1)],
                        "length": norms / agreement / np.sqrt(size),
                        "error": norms * error,
                    }
                )

    read = vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull())
    read = read.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return read.mapInPandas(codes, "vec_id long, vector array<double>, code binary, length double, error double")


def _search_block(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest of a block, scored exactly."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(candidates) and len(queries):
        vectors, asked = np.stack(candidates["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
        size = vectors.shape[1]
        ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        packed = np.frombuffer(b"".join(candidates["code"]), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
        signs *= candidates["length"].to_numpy(np.float32)[:, None]
        turned = (asked @ rotation(size)).astype(np.float32)
        error = BOUND * candidates["error"].to_numpy(np.float32)
        for start in range(0, len(query_ids), _AT_ONCE):
            estimates = turned[start : start + _AT_ONCE] @ signs.T
            for query_id, query, estimate in zip(query_ids[start:], asked[start:], estimates):
                estimate[ids == query_id] = -np.inf
                first = np.argpartition(-estimate, min(4 * k, len(ids) - 1))[: 4 * k]
                scores = (vectors[first] * query).sum(axis=1)
                scores = scores[ids[first] != query_id]
                least = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                near = np.flatnonzero((estimate + error * np.linalg.norm(query) >= least) & (ids != query_id))
                near = np.union1d(near, first[ids[first] != query_id])
                scores = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query row.

    Queries are the rows of `vectors` where is_query holds; each is compared with every other row
    of its size, in blocks of queries against blocks of codes. Ties go to the smaller id. Vectors
    that are null, zero or hold null or non-finite components take no part. Queries with fewer than
    k candidates get all of them.
    """
    prepare(vectors.sparkSession)
    index = written(encode(vectors, key, vector), "vector-codes")
    asked = written(
        vectors.filter(is_query & usable(F.col(vector))).select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")),
        "queries",
    )
    across = max(1, -(-index.count() // CANDIDATES_PER_BLOCK))
    down = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    block = ["size", "candidates", "queries"]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = index.select("*", F.size("vector").alias("size"), own(across).alias("candidates"), every(down).alias("queries"))
    right = asked.select("*", F.size("vector").alias("size"), own(down).alias("queries"), every(across).alias("candidates"))
    found = left.groupBy(block).cogroup(right.groupBy(block)).applyInPandas(
        lambda candidates, queries: _search_block(candidates, queries, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

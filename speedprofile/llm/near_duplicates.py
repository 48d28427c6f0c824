"""Groups of near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is a multiset of five-word shingles. BagMinHash signatures estimate the weighted Jaccard
similarity of two multisets: every shingle has Poisson processes of random points over its possible
counts, in blocks that double (1, 2, 3-4, 5-8, ...), and a document sees the points up to its own
count. Each register keeps the first point that falls to it, so two documents agree in a register
with exactly the probability of their similarity. Only points before a horizon are made; it shrinks
with the document's size, so long texts cost no more points than short ones.

Documents that agree in a band of registers are compared on their whole multisets, and verified links
are joined to groups. A first pass compares each document with a few of its bucket, which joins most
groups; a second compares all that share a bucket but not yet a group. Where a bucket is large, as for
the texts of one template, the second pass compares blocks of documents, each pair of blocks at once.
"""

from __future__ import annotations

import hashlib
import io
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.shingles import mixed, shingle_counts
from speedprofile.llm.storage import BROADCAST_IDS, open_read, prepare, put_file, written
from speedprofile.operators.joins import checked_broadcast
from speedprofile.session import fresh_location

SIMILARITY = 0.8
BANDS = 24
ROWS = 4  # at similarity 0.8, a pair shares no band once in 300,000 times
_REGISTERS = BANDS * ROWS
_SMALL_BUCKET = 64  # up to this size, the pairs of a bucket are rows of their own
_BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 1 << 19
_COLUMNS = 2048


def _points(nodes: np.ndarray, counts: np.ndarray, low: int, width: int, horizon: float, registers: np.ndarray) -> None:
    """Enter the points before the horizon of one block of counts, low+1 to low+width, of each shingle."""
    at_once = int(horizon * width) + 4
    made, now = 0, np.zeros(len(nodes))
    while len(nodes):
        steps = np.arange(made + 1, made + at_once + 1, dtype=np.uint64)
        draw = mixed(nodes[:, None] + steps * np.uint64(0xD1342543DE82EF95))
        gaps = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        gaps[:, 0] += now
        times = np.cumsum(gaps, axis=1)
        place = mixed(draw)
        seen = times < horizon
        if width > 1:  # a point belongs to one count of the block
            seen &= low + 1 + (place >> np.uint64(32)) % np.uint64(width) <= counts[:, None]
        np.minimum.at(registers, (place[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(_REGISTERS), times[seen])
        more = times[:, -1] < horizon
        nodes, counts, now = nodes[more], counts[more], times[more, -1]
        made += at_once


def signature(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The registers of a non-empty multiset: times of first points."""
    horizon = _REGISTERS * (np.log(_REGISTERS) + 5) / counts.sum()
    while True:
        registers = np.full(_REGISTERS, np.inf)
        low, width = 0, 1
        while len(own := np.flatnonzero(counts > low)):
            seed = mixed(shingles[own] ^ np.uint64(low * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            _points(seed, counts[own].astype(np.uint64), low, width, horizon, registers)
            low, width = low + width, max(low + width, 1)
        if np.isfinite(registers).all():
            return registers
        horizon *= 2


def _band_keys(registers: np.ndarray) -> np.ndarray:
    rows = registers.view(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys + rows[:, i])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, content, size, bands) of documents with words: a digest of the multiset, its size and its band keys."""

    def sign(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles, counts = shingle_counts(text)
                if len(shingles):
                    content = hashlib.blake2b(shingles.tobytes() + counts.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, content, int(counts.sum()), _band_keys(signature(shingles, counts))))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "size", "bands"])

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, content binary, size long, bands array<long>")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle multisets."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][in_a], b[1][in_b]).sum())
    return shared / max(int(a[1].sum() + b[1].sum()) - shared, 1)


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(checked_broadcast(ids, BROADCAST_IDS), "doc_id", "left_semi")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def compare(batches):
        counted = lru_cache(64)(shingle_counts)  # rows that share a document follow each other
        for batch in batches:
            alike = [similarity(counted(x), counted(y)) >= SIMILARITY for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[alike, ["a", "b"]]

    return both.mapInPandas(compare, "a long, b long")


def _joined(links: DataFrame) -> DataFrame:
    """(node, group) of the linked nodes: the smallest node of each connected component.

    Links are (a, b) with a > b. Each round links every node's larger neighbours to its smallest
    neighbour, then its smaller ones likewise, until links point straight to the smallest node.
    """
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least, "node").filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = written(small.filter("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
        before = now


class _Block(NamedTuple):
    """Documents as sets: the n-th occurrence of a shingle is an element of its own."""

    groups: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray

    @classmethod
    def build(cls, groups: np.ndarray, texts: list[str]) -> "_Block":
        sizes, elements = [], []
        for text in texts:
            shingles, counts = shingle_counts(text)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements.append(mixed(np.repeat(shingles, counts) + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)))
            sizes.append(len(nth))
        return cls(np.asarray(groups, np.int64), np.array(sizes, np.int64), np.concatenate(elements))

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def load(cls, path: str) -> "_Block":
        with open_read(path) as file, np.load(io.BytesIO(file.read())) as arrays:
            return cls(*(arrays[name] for name in cls._fields))


def _shared(x: _Block, y: _Block) -> np.ndarray:
    """How many elements each document of x shares with each of y."""
    if x is y:
        values, times = np.unique(x.elements, return_counts=True)
        common = values[times > 1]
    else:
        common = np.intersect1d(x.elements, y.elements)
    out = np.zeros((len(x.sizes), len(y.sizes)))
    if not len(common):
        return out
    sides = []
    for block in (x, y):
        column = np.minimum(np.searchsorted(common, block.elements), len(common) - 1)
        held = np.flatnonzero(common[column] == block.elements)
        held = held[np.argsort(column[held], kind="stable")]
        sides.append((len(block.sizes), np.repeat(np.arange(len(block.sizes)), block.sizes)[held], column[held]))
    for start in range(0, len(common), _COLUMNS):
        tables = []
        for documents, row, column in sides:
            some = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
            table = np.zeros((documents, _COLUMNS), np.float32)
            table[row[some], column[some] - start] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out


def _links_between(x: _Block, y: _Block) -> np.ndarray:
    """Pairs of different groups, the larger first, that have similar documents in x and y."""
    sizes = x.sizes[:, None], y.sizes[None, :]
    possible = (x.groups[:, None] != y.groups) & (np.minimum(*sizes) / np.maximum(*sizes) >= SIMILARITY)
    if not possible.any():
        return np.zeros((0, 2), np.int64)
    shared = _shared(x, y)
    i, j = np.nonzero(possible & (shared / (sizes[0] + sizes[1] - shared) >= SIMILARITY))
    pairs = x.groups[i], y.groups[j]
    return np.unique(np.stack([np.maximum(*pairs), np.minimum(*pairs)], axis=1), axis=0)


def _links_of_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the groups of members of large buckets.

    A document lies in one block, with others of its largest bucket. Blocks that meet in any bucket
    are compared whole, once, so the work is spread however large a bucket is.
    """
    spark = docs.sparkSession
    folder = fresh_location(spark, "document-blocks")
    parts = F.ceil(F.greatest(F.col("members") / _BLOCK_DOCUMENTS, F.col("total") / _BLOCK_SHINGLES))
    home = members.groupBy("node", "group").agg(F.max(F.struct("members", "key", parts.alias("parts"))).alias("home"))
    block = F.xxhash64("home.key", F.pmod(F.xxhash64("node"), "home.parts"))
    placed = written(home.select("node", "group", block.alias("block")), "block-members")

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        put_file(f"{folder}/{rows['block'].iloc[0]}.npz", _Block.build(rows["group"].to_numpy(), rows["text"].tolist()).dump())
        return rows[["block"]].head(1)

    texts = docs.select("doc_id", "text").join(checked_broadcast(placed.withColumnRenamed("node", "doc_id"), BROADCAST_IDS), "doc_id")
    written(texts.groupBy("block").applyInPandas(store, "block long"), "blocks")
    met = members.join(placed.select("node", "block"), "node").select("key", "block").distinct()
    pairs = met.withColumnRenamed("block", "x").join(met.withColumnRenamed("block", "y"), "key").filter("x <= y").select("x", "y").distinct()
    pairs = written(pairs, "block-pairs")

    def compare(batches):
        load = lru_cache(4)(_Block.load)
        for batch in batches:
            for x, y in zip(batch["x"], batch["y"]):
                yield pd.DataFrame(_links_between(load(f"{folder}/{x}.npz"), load(f"{folder}/{y}.npz")), columns=["a", "b"])

    tasks = min(pairs.count(), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pairs.repartition(tasks, "x", "y").mapInPandas(compare, "a long, b long")


def _further_links(keys: DataFrame, groups: DataFrame, compared: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) from all pairs that share a bucket but neither a group nor a comparison so far."""
    grouped = keys.join(groups, "node", "left").select("key", "node", "size", F.coalesce("group", "node").alias("group"))
    buckets = grouped.groupBy("key").agg(
        F.count("*").alias("members"), F.sum("size").alias("total"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    members = written(grouped.join(buckets.filter("low < high").drop("low", "high"), "key"), "open-buckets")
    few = members.filter(F.col("members") <= _SMALL_BUCKET).select("key", "node", "size", "group")
    other = few.select("key", F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("group").alias("group_b"))
    pairs = (
        few.join(other, "key")
        .filter((F.col("node") > F.col("b")) & (F.col("group") != F.col("group_b")))
        .filter(F.least("size", "size_b") / F.greatest("size", "size_b") >= SIMILARITY)
        .select(F.col("node").alias("a"), "b")
        .distinct()
        .join(compared, ["a", "b"], "left_anti")
    )
    links = _verified(written(pairs, "further-pairs"), docs)
    many = members.filter(F.col("members") > _SMALL_BUCKET)
    return links if many.isEmpty() else links.union(_links_of_blocks(many, docs))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id) for every document: group_id is the smallest doc_id of its group.

    Documents with equal multisets are one node, however many there are. In a bucket of documents
    that agree in a band, each is first compared with four others: the smallest and the largest
    doc_id, and two that a hash picks anew in every band. Near duplicates share about ten bands, so
    this joins nearly all of a large group. Then all members of a bucket that are still in
    different groups are compared, so no pair that shares a band is left out. A null text or
    one without words is a group of its own, as is a document without near duplicates. Rows without
    doc_id are left out, and rows that repeat one give one row.
    """
    prepare(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull())
    signed = written(signatures(docs), "signatures")
    nodes = signed.groupBy("content").agg(F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    keys = written(nodes.select("node", "size", F.explode("bands").alias("key")), "band-keys")
    drawn = F.xxhash64("key", "node")
    partners = F.array(F.min("node"), F.max("node"), F.min_by("node", drawn), F.max_by("node", drawn))
    buckets = keys.groupBy("key").agg(partners.alias("partners")).filter("partners[1] > partners[0]")
    met = keys.join(buckets, "key").select("node", F.explode("partners").alias("other"))
    pairs = met.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).filter("a > b").distinct()
    pairs = written(pairs, "pairs")
    groups = _joined(written(_verified(pairs, docs), "links"))
    further = _further_links(keys, groups, pairs, docs)
    groups = _joined(written(groups.toDF("a", "b").union(further), "all-links"))
    members = signed.groupBy("content", "doc_id").agg(F.lit(1)).drop("1")
    grouped = (
        members.join(nodes.select("content", "node"), "content").join(groups, "node", "left").select("doc_id", F.coalesce("group", "node").alias("group_id"))
    )
    found = grouped.groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id in their group."""
    others = written(near_duplicate_groups(docs).filter("doc_id > group_id").select("doc_id"), "further-copies")
    return docs.join(checked_broadcast(others, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)

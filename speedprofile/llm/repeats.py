"""Remove every passage of 100 bytes or more that already occurred earlier in a corpus.

The corpus is parsed into phrases as in prefix-free parsing: a rolling hash triggers a phrase at the
place where it is smallest within a 100-byte string, so equal strings have equal triggers wherever
they stand. A phrase covers all strings with the same trigger. Highly repetitive text thus shrinks to
a dictionary of distinct phrases and the parse, the phrases' places in corpus order:

1. a phrase that is in the dictionary from an earlier place repeats whole;
2. only where phrases share a trigger but differ around it are their single strings put in order and
   compared.

Texts stay in compressed blocks in the shared folder; only hashes and places are shuffled, and each
block first settles what repeats within itself, so a phrase has at most one entry for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.shingles import mixed
from speedprofile.llm.storage import BROADCAST_IDS, open_read, prepare, put_file, written
from speedprofile.operators.joins import checked_broadcast
from speedprofile.session import fresh_location

LENGTH = 100
_TRIGGER = 32  # bytes that the rolling hash covers
_PLACES = LENGTH - _TRIGGER + 1
_BLOCK = 4 << 20
_SLICE = 1 << 19
_PART = "block string, bucket int, kind string, data binary"
# Kinds of rows: a block's presence, phrases to match, strings to match, phrases or strings to remove.
_ROWS = {"phrases": ("trigger", "content", "doc", "place"), "strings": ("content", "doc", "place")}


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the _TRIGGER bytes from each place on, by doubling."""
    h, step, size = mixed(data.astype(np.uint64) + np.uint64(1)), np.uint64(0xD6E8FEB86659FD93), 1
    while size < _TRIGGER:
        with np.errstate(over="ignore"):
            h, step = h[:-size] * step + h[size:], step * step
        size *= 2
    return mixed(h)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def triggers(data: np.ndarray) -> np.ndarray:
    """For each 100-byte string of the data, by its start, the place of its trigger."""
    out = []
    low = np.uint64((1 << 20) - 1)
    for start in range(0, len(data) - LENGTH + 1, _SLICE):
        rolled = _rolling(data[start : start + _SLICE + LENGTH - 1])
        first = _least(rolled & ~low | np.arange(len(rolled), dtype=np.uint64), _PLACES)
        out.append((first & low).astype(np.int32) + np.int32(start))
    return np.concatenate(out) if out else np.zeros(0, np.int32)


class _Block:
    """Whole documents in ascending order, and the phrases that their strings fall into."""

    def __init__(self, doc_ids: np.ndarray, ends: np.ndarray, data: bytes, widths: np.ndarray):
        self.doc_ids, self.ends, self.data, self.widths = doc_ids, ends, data, widths
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        strings = np.maximum(ends - self.starts - LENGTH + 1, 0)
        # Strings are numbered through all documents; a phrase is a stretch of such numbers.
        first = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)[:-1]]) if len(widths) else np.zeros(0, np.int64)
        before = np.cumsum(strings) - strings
        self.doc = np.searchsorted(np.cumsum(strings), first, side="right")
        self.phrases = self.starts[self.doc] + first - before[self.doc]

    @classmethod
    def build(cls, docs: list[tuple[int, bytes]]) -> tuple["_Block", np.ndarray]:
        docs.sort(key=lambda d: d[0])
        data = b"".join(text for _, text in docs)
        ends = np.cumsum([len(text) for _, text in docs])
        trigger = triggers(np.frombuffer(data, np.uint8))
        inside = np.ones(len(trigger), bool)
        for end in ends[:-1].tolist():
            inside[max(end - LENGTH + 1, 0) : end] = False
        new = np.ones(len(trigger), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | ~inside[:-1]
        for start in ends[:-1].tolist():
            if start < len(new):
                new[start] = True
        phrases = np.flatnonzero(new[inside])
        widths = np.diff(np.append(phrases, inside.sum())).astype(np.uint8)
        return cls(np.array([i for i, _ in docs], np.int64), ends, data, widths), trigger[inside][phrases]

    def dump(self, **more: np.ndarray) -> bytes:
        arrays = [self.doc_ids, self.ends.astype(np.int64), self.widths, more["repeated"].astype(np.uint32), more["mixed"].astype(np.uint32)]
        head = np.array([len(a) for a in arrays], np.int64)
        return zstandard.ZstdCompressor(3).compress(b"".join([head.tobytes(), *(a.tobytes() for a in arrays), self.data]))

    @classmethod
    def load(cls, path: str) -> tuple["_Block", np.ndarray, np.ndarray]:
        with open_read(path) as file:
            raw = zstandard.ZstdDecompressor().decompress(file.read())
        at, arrays = 40, []
        for size, kind in zip(np.frombuffer(raw, np.int64, 5).tolist(), (np.int64, np.int64, np.uint8, np.uint32, np.uint32)):
            arrays.append(np.frombuffer(raw, kind, size, at))
            at += arrays[-1].nbytes
        return cls(arrays[0], arrays[1], raw[at:], arrays[2]), arrays[3], arrays[4]


def _pack(rows: dict[str, np.ndarray], kind: str) -> bytes:
    """Rows in ascending place, so that steps between places and documents compress well."""
    *hashes, doc, place = (rows[name] for name in _ROWS[kind])
    steps = np.diff(doc, prepend=0).tobytes() + np.diff(place, prepend=0).astype(np.uint32).tobytes()
    packed = zstandard.ZstdCompressor(3).compress(steps)
    return b"".join([len(place).to_bytes(4, "little"), *(h.tobytes() for h in hashes), packed])


def _unpack(data: bytes, kind: str) -> dict[str, np.ndarray]:
    size, hashes = int.from_bytes(data[:4], "little"), len(_ROWS[kind]) - 2
    at = 4 + 8 * size * hashes
    steps = zstandard.ZstdDecompressor().decompress(data[at:])
    out = {name: np.frombuffer(data, np.uint64, size, 4 + 8 * size * i) for i, name in enumerate(_ROWS[kind][:hashes])}
    return out | {"doc": np.cumsum(np.frombuffer(steps, np.int64, size)), "place": np.cumsum(np.frombuffer(steps, np.uint32, size, 8 * size), dtype=np.int64)}


def _dealt(path: str, kind: str, rows: dict[str, np.ndarray], by: np.ndarray, buckets: int) -> Iterator[tuple]:
    """The rows as one packed row for each bucket."""
    bucket = (by % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()
    for number, (start, end) in enumerate(zip([0, *ends], ends)):
        if end > start:
            yield path, number, kind, _pack({name: values[order[start:end]] for name, values in rows.items()}, kind)


def _repeats(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """True, in the given order, where the keys equal those of the row before."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for key in keys:
        same[1:] &= key[order][1:] == key[order][:-1]
    return same


def _parse(docs: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Write the blocks and deal out one entry for each trigger of each block."""

    def finish(number: int, held: list[tuple[int, bytes]]) -> pd.DataFrame:
        path = f"{folder}/{TaskContext.get().partitionId():06d}-{number:06d}.zst"
        block, trigger = _Block.build(held)
        data, widths = block.data, block.widths.tolist()
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(data[t : t + _TRIGGER]) for t in trigger.tolist()), np.uint64, len(trigger))
        content = np.fromiter((xxhash.xxh3_64_intdigest(data[s : s + w + LENGTH - 1]) for s, w in zip(block.phrases.tolist(), widths)), np.uint64, len(widths))
        order = np.lexsort((content, hashes))
        repeated = _repeats(order, hashes, content)
        firsts = order[~repeated]
        varied = _repeats(firsts, hashes)  # the same trigger, but other content
        varied_after = np.append(varied[1:], False)
        mixed_ones = firsts[varied | varied_after]
        put_file(path, block.dump(repeated=np.sort(order[repeated]), mixed=np.sort(mixed_ones)))
        # A trigger with several phrases in this block is entered once, with content 0.
        entered = np.sort(firsts[~varied])
        content[mixed_ones] = 0
        rows = {"trigger": hashes[entered], "content": content[entered], "doc": block.doc_ids[block.doc[entered]], "place": entered}
        present = (path, number % buckets, "block", b"")
        return pd.DataFrame([present, *_dealt(path, "phrases", rows, mixed(rows["trigger"]), buckets)], columns=["block", "bucket", "kind", "data"])

    def parse(batches):
        held, size, number = [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.append((doc_id, (text or "").encode()))
                size += len(held[-1][1])
                if size >= _BLOCK:
                    yield finish(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield finish(number, held)

    return docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInPandas(parse, _PART)


def _gather(rows: pd.DataFrame, kind: str) -> dict[str, np.ndarray]:
    parts = [_unpack(data, kind) for data in rows["data"]]
    out = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    return out | {"block": np.repeat(np.arange(len(parts)), [len(p["place"]) for p in parts])}


def _answers(paths: list[str], found: dict[str, np.ndarray], chosen: dict[str, np.ndarray]) -> Iterator[tuple]:
    """For each block, the places that each kind of answer applies to."""
    for kind, rows in chosen.items():
        rows = rows[np.argsort(found["block"][rows], kind="stable")]
        ends = np.cumsum(np.bincount(found["block"][rows], minlength=len(paths))).tolist()
        for path, start, end in zip(paths, [0, *ends], ends):
            if end > start:
                yield path, 0, kind, np.sort(found["place"][rows[start:end]]).astype(np.uint32).tobytes()


def _match(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle a bucket of phrases or strings: all but the first of equal ones repeat."""
    out = list(rows[rows["kind"].isin(["block", "repeated string"])].itertuples(index=False, name=None))
    phrases = rows[rows["kind"] == "phrases"].sort_values("block")
    if len(phrases):
        found = _gather(phrases, "phrases")
        trigger, content = found["trigger"], found["content"]
        order = np.lexsort((found["place"], found["block"], found["doc"], content, trigger))
        repeated = _repeats(order, trigger, content) & (content[order] != 0)
        group = np.cumsum(~_repeats(order, trigger)) - 1
        kinds = np.bincount(group, ~repeated)
        alone = np.ones(len(kinds), bool)
        alone[group[content[order] == 0]] = False
        unclear = ~repeated & (content[order] != 0) & ((kinds > 1) | ~alone)[group]
        out += _answers(phrases["block"].tolist(), found, {"repeated phrase": order[repeated], "mixed phrase": order[unclear]})
    strings = rows[rows["kind"] == "strings"].sort_values("block")
    if len(strings):
        found = _gather(strings, "strings")
        order = np.lexsort((found["place"], found["block"], found["doc"], found["content"]))
        out += _answers(strings["block"].tolist(), found, {"repeated string": order[_repeats(order, found["content"])]})
    return pd.DataFrame(out, columns=["block", "bucket", "kind", "data"])


def _places(rows: pd.DataFrame, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.loc[rows["kind"] == kind, "data"]), np.uint32).astype(np.int64)


def _strings(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Deal out the single strings of a block's phrases that share a trigger with other phrases."""
    path = rows["block"].iloc[0]
    out: list[tuple] = []
    block, _, own = _Block.load(path)
    phrases = np.union1d(own, _places(rows, "mixed phrase")).astype(np.int64)
    if len(phrases):
        widths = block.widths[phrases].astype(np.int64)
        place = np.repeat(block.phrases[phrases] - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        data = block.data
        digest = np.frombuffer(b"".join(xxhash.xxh3_128_digest(data[p : p + LENGTH]) for p in place.tolist()), np.uint64).reshape(-1, 2)
        content, by = digest[:, 0], digest[:, 1]
        order = np.argsort(content, kind="stable")
        repeated = _repeats(order, content)
        if repeated.any():
            out.append((path, 0, "repeated string", np.sort(place[order[repeated]]).astype(np.uint32).tobytes()))
        first = np.sort(order[~repeated])
        doc = block.doc_ids[np.repeat(block.doc[phrases], widths)[first]]
        out += _dealt(path, "strings", {"content": content[first], "doc": doc, "place": place[first]}, by[first], buckets)
    return pd.DataFrame(out, columns=["block", "bucket", "kind", "data"])


def _clean(rows: pd.DataFrame, with_text: bool) -> pd.DataFrame:
    """The documents of a block without what repeats."""
    block, repeated, _ = _Block.load(rows["block"].iloc[0])
    change = np.zeros(len(block.data) + 1, np.int32)
    phrases = np.concatenate([repeated, _places(rows, "repeated phrase")]).astype(np.int64)
    strings = _places(rows, "repeated string")
    np.add.at(change, block.phrases[phrases], 1)
    np.add.at(change, block.phrases[phrases] + block.widths[phrases] + LENGTH - 1, -1)
    np.add.at(change, strings, 1)
    np.add.at(change, strings + LENGTH, -1)
    removed = np.cumsum(change[:-1]) > 0
    data = np.frombuffer(block.data, np.uint8)
    out = []
    for doc_id, start, end in zip(block.doc_ids.tolist(), block.starts.tolist(), block.ends.tolist()):
        gone = removed[start:end]
        count = int(np.count_nonzero(gone))
        kept = data[start:end][~gone].tobytes() if count else block.data[start:end]
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]) if count else 0
        row = (doc_id, end - start, count, spans, hashlib.sha256(kept).hexdigest())
        out.append((*row, kept.decode(errors="ignore")) if with_text else row)
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"][: 5 + with_text])


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for, text) of every document.

    A byte goes if it lies in a 100-byte string of its document that also starts earlier: in a
    document with a smaller doc_id, or before it in the same one. Strings never cross documents and
    are judged on the texts as given. n_spans counts the runs of removed bytes and kept_sha256 is of
    the rest. In `text`, a character that loses some of its bytes goes whole. A null text is empty;
    rows without doc_id are left out, and rows that repeat one count as documents of their own.

    docs should come straight from storage: a lost task is then repeated on the same rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = fresh_location(spark, "text-blocks")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    phrases = written(_parse(docs, folder, buckets).groupBy("bucket").applyInPandas(_match, _PART), "phrase-matches")
    strings = phrases.groupBy("block").applyInPandas(lambda rows: _strings(rows, buckets), _PART)
    strings = written(strings.groupBy("bucket").applyInPandas(_match, _PART), "string-matches")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text
    return phrases.union(strings).groupBy("block").applyInPandas(lambda rows: _clean(rows, with_text), schema)


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with a number of their own for each row in `_row`: doc_id, or a larger number where that is null or repeated."""
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    shared = written(ids.filter("rows > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_shared")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    after = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    marked = docs.join(checked_broadcast(shared.withColumn("_again", F.lit(True)), BROADCAST_IDS), F.col("doc_id").eqNullSafe(F.col("_shared")), "left")
    row = F.when(F.col("_again"), F.monotonically_increasing_id() + after).otherwise(F.col("doc_id"))
    return written(marked.withColumn("_row", row).drop("_shared", "_again"), "keyed-documents")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that occurred earlier; those that lose all their text go.

    Rows without doc_id, and rows that share one, are documents of their own that come after all others.
    """
    keyed = _keyed(docs)
    texts = keyed.select(F.col("_row").alias("doc_id"), "text")
    rest = remove_repeats(texts, with_text=True).filter("n_removed = 0 or text <> ''").select(F.col("doc_id").alias("_row"), "text")
    return keyed.drop("text").join(rest, "_row").select(docs.columns)

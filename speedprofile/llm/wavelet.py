"""Token ids on disk as wavelet matrices: one succinct file per shard that answers queries in place.

A shard holds the ids of consecutive documents. Its wavelet matrix stores one bit plane per id bit,
from the highest down; after each plane the ids are split stably by that bit. With running counts
of ones, a few lookups per plane give the id at a place, the number of times an id occurs before a
place, and the place of its k-th occurrence, without unpacking the shard.
"""

from __future__ import annotations

import io
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.llm.storage import new_file, open_read, open_write, prepare, written
from speedprofile.llm.tokens import encoder
from speedprofile.session import fresh_location

SHARD_TOKENS = 1 << 20
_WORDS = 8  # 64-bit words between stored counts of ones


class WaveletMatrix:
    """Ids below 2**levels with access, rank and select."""

    def __init__(self, size: int, planes: np.ndarray, zeros: np.ndarray, counts: np.ndarray):
        self.size, self.planes, self.zeros, self.counts = size, planes, zeros, counts

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> "WaveletMatrix":
        size = len(ids)
        words = -(-size // (64 * _WORDS)) * _WORDS + _WORDS
        planes = np.zeros((levels, words), "<u8")
        zeros = np.zeros(levels, np.int64)
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels):
            ones = (now >> (levels - 1 - level)) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            low = now[~ones]
            zeros[level] = len(low)
            now = np.concatenate([low, now[ones]])
        in_blocks = np.bitwise_count(planes).reshape(levels, -1, _WORDS).sum(axis=2, dtype=np.uint32)
        counts = np.zeros_like(in_blocks)
        np.cumsum(in_blocks[:, :-1], axis=1, out=counts[:, 1:])
        return cls(size, planes, zeros, counts)

    def _ones_before(self, level: int, place: int) -> int:
        word, bit = divmod(place, 64)
        block = word // _WORDS
        plane = self.planes[level]
        ones = int(self.counts[level, block]) + int(np.bitwise_count(plane[block * _WORDS : word]).sum())
        return ones + (int(plane[word]) & ((1 << bit) - 1)).bit_count()

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place // 64]) >> (place % 64) & 1
            ones = self._ones_before(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            ones = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = (int(self.zeros[level]) + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often an id occurs before a place."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The place of an id's k-th occurrence, counted from 0; -1 if there are no more than k."""
        low, high = 0, self.size
        if self.rank(token, high) <= k:
            return -1
        while low < high:  # the shortest prefix with k + 1 occurrences ends just after the place
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle + 1, high)
        return low - 1

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the splits from the lowest plane up."""
        levels = len(self.planes)
        now = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            before = np.empty_like(now)
            before[~ones] = now[: self.zeros[level]]
            before[ones] = now[self.zeros[level] :] | (1 << (levels - 1 - level))
            now = before
        return now

    def dump(self, **more: np.ndarray) -> bytes:
        """The file format: a NumPy archive of the planes, their counts and any arrays beside them."""
        out = io.BytesIO()
        np.savez(out, size=np.int64(self.size), planes=self.planes, zeros=self.zeros, counts=self.counts, **more)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> tuple["WaveletMatrix", dict[str, np.ndarray]]:
        with np.load(io.BytesIO(data)) as archive:
            arrays = {name: archive[name] for name in archive.files}
        own = (arrays.pop(name) for name in ("size", "planes", "zeros", "counts"))
        size, planes, zeros, counts = own
        return cls(int(size), planes, zeros, counts), arrays


def write_shards(
    docs: DataFrame, tokenizer: str, end_id: int, levels: int = 16, folder: str | None = None, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode documents in ascending doc_id order into wavelet-matrix files; returns their manifest.

    Each text's ids are followed by end_id; a null text is empty. Manifest: path, first_doc,
    documents, tokens and start, the number of ids in all shards before it. A document is never
    split, and one longer than shard_tokens gets a longer shard. Repeated doc_ids are kept, in any
    order among themselves. An empty table writes no file.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = folder or fresh_location(spark, "token-shards")
    last = np.asarray([end_id], "<u4").tobytes()

    def write(batches):
        doc_ids: list[int] = []
        texts: list[bytes] = []
        held = 0

        def flush():
            ids = np.frombuffer(b"".join(texts), "<u4")
            if len(ids) and int(ids.max()) >> levels:
                raise ValueError(f"ids need more than {levels} bits")
            path = new_file(folder, ".npz")
            ends = np.cumsum([len(t) // 4 for t in texts])
            with open_write(path) as out:
                out.write(WaveletMatrix.build(ids, levels).dump(doc_ids=np.asarray(doc_ids, np.int64), ends=ends))
            return pd.DataFrame({"path": [path], "first_doc": doc_ids[:1], "documents": [len(doc_ids)], "tokens": [len(ids)]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer).encode(batch["text"])):
                doc_ids.append(doc_id)
                texts.append(ids + last)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield flush()
                    doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield flush()

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    shards = written(ordered.mapInPandas(write, "path string, first_doc long, documents long, tokens long"), "shard-manifest")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(manifest: DataFrame) -> DataFrame:
    """Per document of the shards: doc_id, start, n_tokens and ids_crc32, all from the files alone.

    start counts the ids of all documents before it; ids_crc32 is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    prepare(manifest.sparkSession)

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with open_read(path) as file:
                    matrix, beside = WaveletMatrix.load(file.read())
                ids = memoryview(matrix.tokens().astype("<u4")).cast("B")
                ends = beside["ends"]
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": beside["doc_ids"], "start": starts + start, "n_tokens": ends - starts, "ids_crc32": sums})

    partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = manifest.select("path", "start").repartition(partitions, "path")  # few bytes, much work
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

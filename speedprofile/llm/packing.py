"""Pack tokenized documents into as few fixed-length sequences as possible.

How pieces of text combine depends on their lengths alone, and there are no more lengths than a
sequence has tokens. So the plan is made from the length histogram, whatever the size of the corpus:
a configuration says how many pieces of each length share a sequence, and the configuration linear
program asks for the fewest sequences that use every piece. Multiplicative weights solve it: lengths
that lag behind get dearer, and a knapsack dynamic program finds the configurations worth most at
these prices. Each is taken a whole number of times, so the solution comes out rounded. Lengths too
scarce for the configurations that want them are set aside, so only a bounded number of pieces is left
to be placed one by one where they fit best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare, written
from speedprofile.llm.tokens import encoder

CAPACITY = 2048
_RATE = 0.01  # how much dearer a length gets that lags behind
_SINGLY = 20_000  # so many pieces may be left to be placed one by one, besides those set aside
_LONGER = 0.02  # how much more than its room a long piece is worth, as it is harder to place

PLAN = ["length", "first", "times", "copies", "offset", "sequence"]


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to capacity, the length to put in first for the greatest price; 0 for none."""
    worth, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fit = np.searchsorted(lengths, room, side="right")
        worth[room] = worth[room - 1]
        if fit:
            total = worth[room - lengths[:fit]] + prices[:fit]
            best = int(total.argmax())
            if total[best] > worth[room]:
                worth[room], choice[room] = total[best], lengths[best]
    return choice


def _configuration(first: int, choice: np.ndarray, capacity: int) -> dict[int, int]:
    found, room = {first: 1}, capacity - first
    while room:
        length = int(choice[room])
        if length:
            found[length] = found.get(length, 0) + 1
        room -= max(length, 1)
    return found


def configurations(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """(pieces by length, times) so that every piece of the histogram is used exactly once."""
    out: list[tuple[dict[int, int], int]] = []
    if capacity in histogram:
        out.append(({capacity: 1}, histogram[capacity]))
    left = {length: n for length, n in histogram.items() if length < capacity and n}
    whole, aside = dict(left), {}
    while left:
        lengths = np.array(sorted(left))
        share = np.array([left[i] / whole[i] for i in lengths.tolist()])
        prices = lengths * (1 + _LONGER * lengths / capacity) * np.exp(_RATE * (share - share.mean()))
        choice = _knapsack(lengths, prices, capacity)
        taken = 0
        for first in lengths[::-1].tolist():
            if first not in left:
                continue
            pieces = _configuration(first, choice, capacity)
            times = min(left.get(length, 0) // n for length, n in pieces.items())
            if times:
                taken += 1
                out.append((pieces, times))
                for length, n in pieces.items():
                    left[length] -= times * n
                    if not left[length]:
                        del left[length]
        if not taken:
            if sum(left.values()) <= _SINGLY:
                break
            # Without the lengths that a single sequence could use up, every configuration fits.
            for length in [length for length, n in left.items() if n < capacity // length]:
                aside[length] = left.pop(length)
    return out + [(pieces, 1) for pieces in _best_fit(left | aside, capacity)]


def _best_fit(left: dict[int, int], capacity: int) -> list[dict[int, int]]:
    """Place pieces from the longest down, each in the fullest sequence that has room."""
    rooms: list[tuple[int, int]] = []
    sequences: list[dict[int, int]] = []
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            at = bisect_left(rooms, (length, -1))
            room, number = rooms.pop(at) if at < len(rooms) else (capacity, len(sequences))
            if number == len(sequences):
                sequences.append({})
            sequences[number][length] = sequences[number].get(length, 0) + 1
            insort(rooms, (room - length, number))
    return sequences


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: the piece numbered `first` + i lies in sequence
    `sequence` + i // copies, at `offset` + (i % copies) * length, for i below times * copies."""
    rows, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for pieces, times in configurations(histogram, capacity):
        offset = 0
        for length, copies in pieces.items():
            rows.append((length, used[length], times, copies, offset, sequence))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=PLAN).sort_values(["length", "first"], ignore_index=True)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part): documents as ids and end_id, cut only where longer than a sequence.

    All pieces of a document but the first have full length. `part` names the task that made them.
    """
    last = np.asarray([end_id], "<u4").tobytes()

    def cut(batches):
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer).encode(batch["text"])):
                ids += last
                size = len(ids) // 4
                end = size % capacity or capacity
                start = piece = 0
                while start < size:
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]), part))
                    start, end, piece = end, end + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    Null and empty texts are one piece of end_id alone; repeated rows are packed each. An empty
    table gives no row.
    """
    spark = docs.sparkSession
    prepare(spark)
    pieces = written(cut_pieces(docs, tokenizer, end_id, capacity), "pieces")
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row per length that a sequence can hold.
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast({name: column.to_numpy(np.int64) for name, column in plan(histogram, capacity).items()})

    # Pieces of one length are numbered within their part, then on from all parts before it.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part", "length").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(earlier, ["length", "part"])

    def place(batches):
        table = slots.value
        starts = table["length"] << 48 | table["first"]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            slot = np.searchsorted(starts, length << 48 | number, side="right") - 1
            i, copies = number - table["first"][slot], table["copies"][slot]
            sequence, offset = table["sequence"][slot] + i // copies, table["offset"][slot] + i % copies * length
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ready = numbered.select(*kept, (F.col("number") + F.col("earlier")).alias("number"))
    return ready.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

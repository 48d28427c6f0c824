"""Spelling variants: words one edit apart, grouped under their most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by a squared distance of at
most two. So words are laid out in blocks of equal length, matrix products of the blocks' letter
counts give all squared distances between two blocks, and only pairs at most two apart are compared
letter by letter.

Blocks are finer than a length: the letters fall into a few classes, and a block holds the words with
the same number of letters of each class. An edit changes those numbers by one at most, so a block
meets only its neighbours of the same and the next length, and every pair of near words still meets
exactly once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare, written

LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

CLASSES = 5  # letters are classed by their code modulo this
BLOCK_LETTERS = 16_000  # letters of one block, about
BLOCKS_PER_TASK = 48
_MAX_COUNTED = 400_000  # words a task counts before it passes them on
_PAIRS_AT_ONCE = 200_000


def count_words(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the longest runs of Latin letters in all texts, A to Z in lower case, and their number.

    Words shorter than min_length or rarer than min_count are left out. Null and empty texts have
    none. Repeated rows count each time.
    """
    prepare(docs.sparkSession)

    def passed_on(found: Counter) -> pd.DataFrame:
        long = [(w.translate(_LOWER), n) for w, n in found.items() if len(w) >= min_length]
        return pd.DataFrame(long, columns=["word", "n"])

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                found.update(_RUN.findall(value or ""))
                if len(found) > _MAX_COUNTED:
                    yield passed_on(found)
                    found.clear()
        yield passed_on(found)

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _classes(word):
    """How many letters of each class a word has."""
    codes = F.transform(F.split(word, ""), lambda c: F.pmod(F.ascii(c), F.lit(CLASSES)))
    return F.array(*[F.size(codes) - F.size(F.array_remove(codes, k)) for k in range(CLASSES)])


def _moves() -> list[list[int]]:
    """What one edit adds to the classes: nothing, a letter moved from one to another, or one more letter.

    Of two opposite moves one is listed, so that two blocks meet once.
    """
    step = np.eye(CLASSES, dtype=int)
    moved = [step[a] - step[b] for a, b in combinations(range(CLASSES), 2)]
    return [m.tolist() for m in [0 * step[0], *moved, *step]]


def _blocks(words: DataFrame) -> DataFrame:
    """(classes, part, words, ns): words of equal class counts in order, joined by spaces, in parts of bounded size."""
    classed = words.select("word", "n", _classes(F.col("word")).alias("classes"))
    parts = F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS)
    sizes = classed.groupBy("classes").agg(parts.alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    rows = classed.join(sizes, "classes").groupBy("classes", part.alias("part"))
    held = rows.agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("held"))
    return held.select("classes", "part", F.concat_ws(" ", "held.word").alias("words"), F.col("held.n").alias("ns"))


class _Block:
    """The words of a block as a matrix of letter codes."""

    def __init__(self, words: str, ns: np.ndarray):
        self.words, self.ns = np.array(words.split(" "), object), np.asarray(ns)
        self.codes = np.frombuffer("".join(self.words).encode("utf-32-le"), "<u4").reshape(len(self.words), -1)

    def letter_counts(self, letters: np.ndarray) -> np.ndarray:
        rows = np.arange(len(self.codes))[:, None] * len(letters)
        cells = np.bincount((rows + np.searchsorted(letters, self.codes)).ravel(), minlength=len(self.codes) * len(letters))
        return cells.reshape(len(self.codes), -1).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of a become those of b, equally long or one letter longer, by one edit."""
    if a.shape == b.shape:
        return (a != b).sum(axis=1) == 1
    size = a.shape[1]
    same_start, same_end = a == b[:, :-1], (a == b[:, 1:])[:, ::-1]
    start, end = (np.where(same.all(axis=1), size, same.argmin(axis=1)) for same in (same_start, same_end))
    return start + end >= size


def _near(a: _Block, b: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and b of the words one edit apart; with a block and itself, each pair once."""
    letters = np.union1d(a.codes, b.codes)
    left, right = a.letter_counts(letters), b.letter_counts(letters)
    distance = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * (left @ right.T)
    close = distance <= 2
    i, j = np.nonzero(np.triu(close, 1) if a is b else close)
    sure = [_one_edit(a.codes[i[s : s + _PAIRS_AT_ONCE]], b.codes[j[s : s + _PAIRS_AT_ONCE]]) for s in range(0, len(i), _PAIRS_AT_ONCE)]
    keep = np.concatenate(sure) if sure else np.zeros(0, bool)
    return i[keep], j[keep]


def _most_frequent(of: _Block, i: np.ndarray, among: _Block, j: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per word of a block: how many near words another block has, and the most frequent of them."""
    order = np.lexsort((j, -among.ns[j], i))
    words, first, near = np.unique(i[order], return_index=True, return_counts=True)
    best = j[order][first]
    return of.words[words], near, among.ns[best], among.words[best]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n): words with another one edit away, their number, and the most frequent one.

    Ties go to the first in code-point order. `words` has distinct words of Latin letters with their n.
    """
    prepare(words.sparkSession)
    blocks = written(_blocks(words), "word-blocks")
    tasks = max(1, blocks.count() // BLOCKS_PER_TASK)
    move = F.explode(F.array(*[F.array(*map(F.lit, m)) for m in _moves()]))
    left = blocks.withColumn("move", move).select(
        F.zip_with("classes", "move", lambda a, b: a + b).alias("classes"),
        F.forall("move", lambda m: m == 0).alias("same"),
        F.col("part").alias("own"),
        F.col("words").alias("own_words"),
        F.col("ns").alias("own_ns"),
    )
    met = left.repartition(tasks, "classes").join(blocks.repartition(tasks, "classes"), "classes")
    met = met.filter(~F.col("same") | (F.col("own") <= F.col("part")))

    def compare(batches):
        for batch in batches:
            found = []
            for row in batch.itertuples():
                a = _Block(row.own_words, row.own_ns)
                b = a if row.same and row.own == row.part else _Block(row.words, row.ns)
                i, j = _near(a, b)
                if len(i):
                    found += [_most_frequent(a, i, b, j), _most_frequent(b, j, a, i)]
            if found:
                yield pd.DataFrame(dict(zip(("word", "near", "best_n", "best"), map(np.concatenate, zip(*found)))))

    found = met.mapInPandas(compare, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.word").alias("best"), (-F.col("b.n")).alias("best_n")
    )


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word with the form it is taken to be a variant of.

    words: distinct words of Latin letters (word) with their number (n), as from count_words. The form
    is the most frequent word one edit away, if it occurs at least `ratio` times (2 or more) as often;
    else null. root follows the forms to the last one. An empty table gives an empty result.
    """
    words = written(words.select("word", "n"), "words")
    named = F.col("best_n") >= ratio * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(named, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(named, F.col("best_n")).alias("form_n"),
    )
    forms = written(joined, "word-forms")
    return forms.join(_roots(forms, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """(word, root) of words with a form. Each join doubles the steps taken, and each step multiplies n by the ratio."""
    roots = forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio) + 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots"
        )
    return roots

"""Toxicity scores from a support vector machine over a string subsequence kernel.

The kernel compares two words by the three-letter subsequences they share, gaps included, each
discounted by the length of its gaps; where a word begins and ends counts as a letter. An insult with letters inserted or left out thus stays close to
the insult. Words that labelled documents show to be toxic or clean train the machine in the space
that landmark words span (the Nystroem method). The kernel is an inner product of subsequence
weights, so the trained machine folds into one weight per subsequence, and scoring a word takes time
in proportion to its length. A document is judged by its most toxic words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.storage import BROADCAST_IDS, prepare, written
from speedprofile.operators.joins import checked_broadcast

# Labelled documents that a model learns from at most, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
TOXIC_AT = 0.7
LANDMARKS = 256
_EXAMPLES = 3_000  # toxic words, and clean words of each kind
_SURPRISE = 6.0  # standard deviations by which a toxic word prefers toxic documents
_SHARED_BLAME = 0.7  # of the surprise of a text's most surprising word, from which another explains it too
_WORST = 3  # words that a document is judged by
_SPAN = 6
_DECAY = 0.6
_MAX_CACHED = 250_000
_GROUP_CHARS = 2_000_000
_AT_ONCE = 20_000  # words

# Characters put before or between the letters of a word, and spaces between single letters.
_INSERTED = re.compile(r"[^\w\s]+(?=\w)")
_SPACED = re.compile(r" (?=\w\b)(?<=\b\w )")
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, with letters drawn together that were spaced out."""
    lower = _INSERTED.sub("", (text or "").lower())
    return set(_WORD.findall(_SPACED.sub("", lower)))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, subsequence, weight) of each word, scaled so that a word's kernel with itself is 1."""
    words = [f"<{word}>" for word in words]
    # Word, letters and gap length in one number each, so that one sort brings equal subsequences together.
    keys = [np.zeros(0, np.int64)]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] >= 3]
    for part in np.split(order, np.flatnonzero(np.diff(np.ceil(np.log2(sizes[order])))) + 1) if len(order) else []:
        wide = int(sizes[part].max())
        letters = np.array([words[i] for i in part], f"U{wide}").view(np.uint32).reshape(len(part), wide).astype(np.int64) & 0x1FFF
        for last in range(2, min(_SPAN, wide)):
            fits = np.arange(wide - last) + last < sizes[part][:, None]
            for middle in range(1, last):
                code = letters[:, : wide - last] << 26 | letters[:, middle : wide - last + middle] << 13 | letters[:, last:]
                keys.append((part[:, None] << 41 | code << 2 | last - 2)[fits])
    key = np.sort(np.concatenate(keys))
    if not len(key):
        return key, key, np.zeros(0)
    first = np.flatnonzero(np.diff(key >> 2, prepend=-1))
    weight = np.add.reduceat((_DECAY ** np.arange(_SPAN - 2))[key & 3], first)
    row, code = key[first] >> 41, key[first] >> 2 & (1 << 39) - 1
    return row, code, weight / np.sqrt(np.bincount(row, weight**2, len(words)))[row]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per subsequence, and the curve from a document's worst margins to a probability."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    curve: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)
    # Margins of words met before; a worker keeps them from task to task.
    known: dict[str, float] = field(default_factory=dict, compare=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's margin for each word; above 0 is toxic."""
        if len(words) > _AT_ONCE:
            return np.concatenate([self.margins(words[i : i + _AT_ONCE]) for i in range(0, len(words), _AT_ONCE)])
        out = np.full(len(words), self.bias)
        if len(self.codes):
            row, code, weight = subsequences(words)
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            out += np.bincount(row, weight * self.weights[at] * (self.codes[at] == code), len(words))
        return out


def _kernel(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel of words with landmarks, and the landmarks' weights by subsequence."""
    row, code, weight = subsequences(landmarks)
    codes, at = np.unique(code, return_inverse=True)
    table = np.zeros((len(codes), len(landmarks)))
    table[at, row] = weight
    row, code, weight = subsequences(words)
    at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    known = codes[at] == code
    kernel = np.zeros((len(words), len(landmarks)))
    row, weight, at = row[known], weight[known], at[known]
    for start in range(0, len(row), 20_000):  # a part at a time bounds the memory
        part = slice(start, start + 20_000)
        first = np.flatnonzero(np.diff(row[part], prepend=-1))
        if len(first):
            kernel[row[part][first]] += np.add.reduceat(weight[part, None] * table[at[part]], first)
    return kernel, codes, table


def train(toxic: list[str], clean: list[str], penalty: float = 10.0) -> ToxicityModel:
    """A machine that tells toxic words from clean ones; with no toxic word, one that finds none."""
    if not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1.0)
    words = toxic + clean
    landmarks = toxic[: LANDMARKS // 2] + words[len(toxic) :][: LANDMARKS // 2]
    kernel, codes, table = _kernel(words, landmarks)
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks)[0])
    kept = values > 1e-6
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = np.column_stack([kernel @ whiten, np.ones(len(words))])
    y = np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0)
    share = np.where(y > 0, len(words) / (2 * len(toxic)), len(words) / (2 * max(len(words) - len(toxic), 1)))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = y * (x @ w) < 1
        scaled = x[inside] * (penalty * share[inside])[:, None]
        step = np.linalg.solve(np.eye(len(w)) + scaled.T @ x[inside], scaled.T @ y[inside])
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return ToxicityModel(codes, table @ (whiten @ w[:-1]), float(w[-1]))


def _margins(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with `margins`, those of its most toxic words in falling order, instead of text."""
    own = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"{name} {kind}" for name, kind in docs.select(own).dtypes) + ", margins array<double>"
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known = broadcast.value.known
        none = [broadcast.value.bias] * _WORST
        for batch in batches:
            out: list[list[float]] = []
            group: list[set[str]] = []
            chars = 0
            for i, text in enumerate(batch["text"]):
                group.append(words_of(text))
                chars += len(text or "")
                if chars >= _GROUP_CHARS or i == len(batch) - 1:
                    if len(known) > _MAX_CACHED:
                        known.clear()
                    new = list(set().union(*group) - known.keys())
                    known.update(zip(new, broadcast.value.margins(new).tolist()))
                    out += [(nlargest(_WORST, map(known.__getitem__, words)) + none)[:_WORST] for words in group]
                    group, chars = [], 0
            yield batch[own].assign(margins=out)

    return docs.mapInPandas(score, schema)


def _culprits(toxic: DataFrame, surprise: dict[str, float]) -> list[str]:
    """The words that best explain why each toxic document is toxic, most surprising first.

    Other words of a toxic text that was copied prefer toxic documents as well, but only beside a word
    that does so more.
    """
    known = toxic.sparkSession.sparkContext.broadcast(surprise)

    def blame(batches):
        for batch in batches:
            worst: set[str] = set()
            for text in batch["text"]:
                suspects = words_of(text) & known.value.keys()
                least = _SHARED_BLAME * max(map(known.value.get, suspects), default=0.0)
                worst.update(word for word in suspects if known.value[word] >= least)
            yield pd.DataFrame({"word": sorted(worst)}, dtype=object)

    blamed = toxic.select("text").mapInPandas(blame, "word string").distinct().collect()
    return sorted((r.word for r in blamed), key=lambda w: (-surprise[w], w))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents: labels has doc_id and toxic (0 or 1; other values are left out).

    At most TRAINING_DOCUMENTS labels are used. Words are counted over the whole texts of those
    documents. Labels of one kind only, or none, give a model that calls nothing toxic.
    """
    prepare(docs.sparkSession)
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    row = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    total, toxic = row[0], row[1]
    if toxic in (0, total):
        return train([], [])
    rate = toxic / total

    def count(batches):
        for batch in batches:
            documents: Counter = Counter()
            toxic: Counter = Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                documents.update(words)
                if label:
                    toxic.update(words)
            yield pd.DataFrame({"word": list(documents), "n": list(documents.values()), "t": [toxic[w] for w in documents]})

    counts = labelled.mapInPandas(count, "word string, n long, t long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    surprise = (F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    counts = counts.select("word", "n", surprise.alias("surprise")).persist()
    worst = counts.filter(F.col("surprise") >= _SURPRISE).orderBy(F.desc("surprise"), "word").limit(_EXAMPLES)
    ordinary = counts.filter(F.col("surprise") < 1)
    common = ordinary.orderBy(F.desc("n"), "word").limit(_EXAMPLES)
    others = ordinary.orderBy(F.xxhash64("word"), "word").limit(_EXAMPLES)
    bad = _culprits(labelled.filter("toxic = 1"), {r.word: r.surprise for r in worst.collect()})
    good = [[r.word for r in part.select("word").collect()] for part in (common, others)]
    clean = dict.fromkeys(good[0] + good[1])
    model = train(bad, list(clean))

    def judge(batches):
        for batch in batches:
            yield batch.assign(margin=model.margins(batch["word"].tolist()))

    # The clean words that look most toxic teach the second machine where the border runs.
    doubtful = ordinary.select("word").mapInPandas(judge, "word string, margin double").orderBy(F.desc("margin"), "word")
    clean |= dict.fromkeys(r.word for r in doubtful.limit(_EXAMPLES).collect())
    counts.unpersist()
    model = train(bad, list(clean))
    seen = _margins(labelled, model).select("toxic", "margins").toPandas()
    return _calibrated(model, np.array(seen["margins"].tolist()), seen["toxic"].to_numpy(float))


def _calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The model with the logistic curve that fits the labels of whole documents best."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (toxic - p) - 1e-2 * w)
    return replace(model, curve=tuple(w.tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for every row: a probability, and 1 where it is 0.7 or more.

    Null and empty texts score as a text without any toxic word.
    """
    prepare(docs.sparkSession)
    *slopes, offset = model.curve
    height = sum((F.col("margins")[i] * slope for i, slope in enumerate(slopes)), F.lit(offset))
    probability = 1 / (1 + F.exp(-height))
    scored = _margins(docs.select("doc_id", "text"), model).select("doc_id", probability.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model doesn't call toxic, unchanged."""
    toxic = written(score(docs, model).filter("predicted = 1").select("doc_id").distinct(), "toxic-documents")
    return docs.join(checked_broadcast(toxic, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)

"""Exact encoding with a merge-type SentencePiece model by a table of prefixes, and decoding.

Merging always gives the same ids for the same text, and two facts follow. The ids of every prefix
of a text end in one token only. And a row of tokens is what merging gives exactly when each two
neighbours stay apart on merging their joined text. So one pass over a text's vocabulary matches,
found by an automaton, fills a table with the last token of every prefix: the match that stays apart
from the last token before it. The ids are then read off backwards. The work grows with the length
of the text, however long it runs without a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.storage import prepare

SPACE = "▁"  # how a model writes a space
# A run of letters or of other characters with the spaces before it. See PieceEncoder.
_RUNS = re.compile(rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:[^{SPACE}\w]|[\d_²])+|{SPACE}+")
_WHOLE = re.compile(r"(?s).+")
_MAX_KNOWN = 500_000  # runs whose ids a process remembers
_MAX_KNOWN_CHARS = 40  # longer runs are encoded anew each time
_UNKNOWN = -1
_NEVER = float("-inf")  # the score of a pair without piece
_SLICE = 64  # texts encoded at once

_encoders: dict[str, "PieceEncoder"] = {}


def encoder(path: str) -> "PieceEncoder":
    """This process's encoder for a model file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers, and decodes them.

    The model must merge pairs (BPE) and write unknown characters as bytes. Where none of its pieces
    reaches over the border of two runs of letters or other characters, runs are encoded on their
    own, and those that repeat only once.
    """

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self._bytes)):
            raise ValueError(f"{path}: the model has no pieces for single bytes")
        self._text = {i: model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self._score = {self._text[i]: model.get_score(i) for i in self._text}
        self._size = [len(self._text.get(i, "")) for i in ids]
        self._apart: list[dict[int, bool]] = [{} for _ in ids]  # by right token, then left token
        self._known: dict[str, bytes] = {}
        self._runs = _RUNS if all(_RUNS.fullmatch(t) for t in self._text.values()) else _WHOLE
        self._matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, text in self._text.items():
            if self._merged(text) == [text]:  # merging never ends in the others
                self._matches.add_word(text, i)
        self._matches.make_automaton()

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging gives for a short text: the best-scored pair first, the leftmost on ties."""
        parts, score = list(text), self._score.get
        scores = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NEVER:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def last_tokens(self, text: str) -> list[int]:
        """The last token of the prefix that ends with each character; -1 for a character without piece.

        One more -1 at the end stands for the empty prefix, which index -1 reaches.
        """
        last = [_UNKNOWN] * (len(text) + 1)
        size, apart = self._size, self._apart
        for end, token in self._matches.iter(text):
            if last[end] < 0:
                before = last[end - size[token]]
                if before >= 0:
                    stays = apart[token].get(before)
                    if stays is None:
                        a, b = self._text[before], self._text[token]
                        stays = apart[token][before] = self._merged(a + b) == [a, b]
                    if not stays:
                        continue
                last[end] = token
        return last

    def _run_ids(self, run: str) -> bytes:
        last, end, backwards = self.last_tokens(run), len(run) - 1, []
        while end >= 0:
            token = last[end]
            if token < 0:
                backwards += [self._bytes[b] for b in reversed(run[end].encode())]
                end -= 1
            else:
                backwards.append(token)
                end -= self._size[token]
        backwards.reverse()
        return array("I", backwards).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, with begin and end ids; a null text is empty."""
        begin, end = (array("I", [i]).tobytes() for i in (self._model.bos_id(), self._model.eos_id()))
        known = self._known
        for text in texts:
            runs = self._runs.findall(self._model.normalize(text or ""))
            new = set(runs).difference(known)
            if len(known) + len(new) > _MAX_KNOWN:
                known.clear()
                new = set(runs)
            for run in new:
                known[run] = self._run_ids(run)
            yield b"".join([begin, *map(known.__getitem__, runs), end])
            for run in new:
                if len(run) > _MAX_KNOWN_CHARS:
                    del known[run]

    def decode(self, ids: bytes) -> str:
        """The text of ids, as the model's own library gives it."""
        return self._model.decode(np.frombuffer(ids, "<u4").tolist())


def encode_documents(
    docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: bool = False
) -> DataFrame:
    """(key, ids): every whole text as ids with begin and end, little-endian unsigned 32-bit integers.

    With `decoded`, a further column of that name holds the text that the ids decode to. Null and
    empty texts give the begin and end ids alone. Repeated rows and null keys stay as they are; an
    empty table gives an empty result.
    """
    prepare(docs.sparkSession)

    def encoded(batches):
        coder = encoder(model)
        for batch in batches:
            for start in range(0, len(batch), _SLICE):
                rows = batch.iloc[start : start + _SLICE]
                made = pd.DataFrame({"key": rows["key"], "ids": list(coder.encode(rows["text"]))})
                yield made.assign(decoded=made["ids"].map(coder.decode)) if decoded else made

    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, ids binary" + ", decoded string" * decoded
    return read.mapInPandas(encoded, schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """The rows of `encoded` with the text of their ids as a column `decoded`; null ids give a null text."""
    prepare(encoded.sparkSession)

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(encoder(model).decode, na_action="ignore")

    return encoded.withColumn("decoded", decoded(ids))

"""Whole-text encoding with a fixed public tokenizer, fast on text whose words repeat.

Byte-pair encoders split a text into words before they merge anything, and never merge across white
space. So a text's ids are those of its pieces one after another, and each distinct piece needs
encoding once. Rare control characters, on which Python and the tokenizer disagree about
white space, send the whole text through the tokenizer instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = '.,!?;:#$%&*()"'
# Pieces that encode on their own, wherever they stand: a Latin word with the space before it, the
# marks that close it, a single line break before a word, or else all up to the next white space.
_PIECES = re.compile(
    rf" ?[{_LATIN}]+(?![^\s{_MARKS}])|[{_MARKS}]+(?![^\s{_LATIN}])|\n(?=[{_LATIN}])|\s*\S+|\s+"
)
_ODD_SPACE = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf" ?[{_LATIN}]+")
_LETTERS = [chr(c) for c in range(ord("A"), ord("ÿ") + 1) if re.fullmatch(f"[{_LATIN}]", chr(c))]
_MAX_CACHED = 700_000
_GROUP_CHARS = 2_000_000
_JOINED = 256  # words encoded as one string

_encoders: dict[str, "TextEncoder"] = {}


def encoder(path: str) -> "TextEncoder":
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class TextEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        # How the model is given each letter and a leading space. With this, plain words skip the
        # tokenizer's normalising and splitting, which cost more than the merges.
        before = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normal = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._letters = str.maketrans({c: "".join(p for p, _ in before(normal(c))) for c in _LETTERS})
        self._letters[ord(" ")] = before(normal(" a"))[0][0].removesuffix("a")
        self._plain = all(self._letters[ord(c)] == c for c in _LETTERS if c.isascii())
        self._bare = Tokenizer(self._tokenizer.model)
        self._between, self._between_id = self._separator()

    def _separator(self) -> tuple[str, int]:
        """A token of one character that no other token or letter contains, and its id; empty if there is none.

        Nothing merges across it, so many words can be encoded as one string. Models that mark the
        ends of words need the words apart.
        """
        model, vocabulary = self._tokenizer.model, self._tokenizer.get_vocab(with_added_tokens=False)
        if model.end_of_word_suffix or model.continuing_subword_prefix:
            return "", -1
        used = set("".join([t for t in vocabulary if len(t) > 1] + list(self._letters.values())))
        return min(((t, i) for t, i in vocabulary.items() if len(t) == 1 and t not in used), default=("", -1))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in order; a null text is empty."""
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= _GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        split = [None if any(c in t for c in _ODD_SPACE) else _PIECES.findall(t) for t in texts]
        self._learn(set().union(*(pieces for pieces in split if pieces)))
        for text, pieces in zip(texts, split):
            if pieces is None:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
                yield np.asarray(ids, "<u4").tobytes()
            else:
                yield b"".join(map(self._known.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        new = pieces - self._known.keys()
        if len(self._known) + len(new) > _MAX_CACHED:
            self._known.clear()
            new = pieces
        words, rest = [], []
        for piece in new:
            (words if _WORD.fullmatch(piece) else rest).append(piece)
        space = self._letters[ord(" ")]
        written = [w.replace(" ", space) if self._plain and w.isascii() else w.translate(self._letters) for w in words]
        if self._between:
            self._keep_joined(words, written)
        else:
            self._keep(words, self._bare, written)
        self._keep(rest, self._tokenizer, rest)

    def _keep_joined(self, words: list[str], written: list[str]) -> None:
        for i in range(0, len(words), _JOINED):
            found = self._bare.encode(self._between.join(written[i : i + _JOINED]), add_special_tokens=False)
            ids = np.asarray([*found.ids, self._between_id], "<u4")
            self._remember(words[i : i + _JOINED], ids, np.flatnonzero(ids == self._between_id), 1)

    def _keep(self, pieces: list[str], tokenizer, written: list[str]) -> None:
        if pieces:
            found = tokenizer.encode(written, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.asarray(found.word_ids, np.int64), minlength=len(pieces))
            self._remember(pieces, np.asarray(found.ids, "<u4"), np.cumsum(counts), 0)

    def _remember(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Keep the ids of each piece: those up to its end, from `gap` after the end before it."""
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, (4 * ends).tolist()):
            self._known[piece] = data[start:end]
            start = end + 4 * gap

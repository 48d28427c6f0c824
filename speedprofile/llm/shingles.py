"""Word-shingle multisets of texts, for work inside tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORDS = 5
_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of five words in lower case, and how often each occurs.

    One to four words make one shingle; a text without words has none.
    """
    words = _WORD.findall((text or "").lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        runs = mixed(runs + _STEP) + hashes[i : i + len(runs)]
    return np.unique(mixed(runs), return_counts=True)

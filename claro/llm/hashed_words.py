"""Words as hashed features, and what each distinct word adds to a linear score."""

from __future__ import annotations

from array import array
from zlib import crc32

import numpy as np

BUCKETS = 1 << 18
WORDS_KEPT = 500_000


def buckets(word: bytes, sizes: tuple[int, ...]) -> list[int]:
    """Buckets of the word itself and of its byte n-grams, with the word's ends marked."""
    framed = b"<" + word + b">"
    grams = [framed[i : i + n] for n in sizes for i in range(len(framed) - n + 1)]
    return [crc32(g) % BUCKETS for g in [framed, *grams]]


class WordScores(dict):
    """Word -> row; ``scores`` has what the word adds to a score and ``hashes`` its CRC-32, by row.

    Each distinct word is scored once per Python process; ``trim`` forgets all words when they have become many.
    """

    def __init__(self, weights: np.ndarray, sizes: tuple[int, ...]) -> None:
        self.weights, self.sizes = weights, sizes
        self.scores, self.hashes = array("f"), array("I")

    def __missing__(self, word: bytes) -> int:
        found = buckets(word, self.sizes)
        self[word] = row = len(self.scores)
        self.scores.append(float(self.weights[found].sum()) / len(found) ** 0.5)
        self.hashes.append(crc32(word))
        return row

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.scores, np.float32)[rows] if len(rows) else np.zeros(0, np.float32)

    def hashed(self, rows: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.hashes, np.uint32)[rows] if len(rows) else np.zeros(0, np.uint32)

    def trim(self) -> None:
        if len(self) > WORDS_KEPT:
            self.clear()
            self.scores, self.hashes = array("f"), array("I")


def pair_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of adjacent words, from the words' hashes."""
    return (hashes[:-1] * np.uint32(2654435761) ^ hashes[1:] * np.uint32(40503)) % BUCKETS


class WordDesign:
    """The words of a bounded sample and their features, for fitting the weights that ``WordScores`` applies."""

    def __init__(self, groups: list[list[bytes]], sizes: tuple[int, ...]) -> None:
        """groups: the words of each scored unit (a document or a sentence); none may be empty."""
        table: dict[bytes, int] = {}
        self.rows = np.fromiter((table.setdefault(w, len(table)) for g in groups for w in g), np.int32)
        self.lengths = np.array([len(g) for g in groups])
        self.starts = np.cumsum(self.lengths) - self.lengths
        features, counts = array("i"), array("i")  # lists of numbers would take ten times the memory
        for word in table:
            found = buckets(word, sizes)
            features.extend(found)
            counts.append(len(found))
        self.features, self.counts = np.array(features), np.array(counts, np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.hashes = np.array([crc32(w) for w in table], np.uint32)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Of each unit: the sum of its words' scores."""
        words = np.add.reduceat(weights[self.features], self.firsts) / np.sqrt(self.counts)
        return np.add.reduceat(words[self.rows], self.starts)

    def slope(self, units: np.ndarray) -> np.ndarray:
        """The weights' gradient, from the gradient of each unit's sum."""
        words = np.bincount(self.rows, np.repeat(units, self.lengths), len(self.counts)) / np.sqrt(self.counts)
        return np.bincount(self.features, np.repeat(words, self.counts), BUCKETS)

    def spread(self, owner: np.ndarray) -> np.ndarray:
        """Of each bucket: in how many documents its words are, summed over the words; owner: each unit's document."""
        n = len(self.counts)
        met = np.unique(np.repeat(owner, self.lengths) * n + self.rows) % n
        return np.bincount(self.features, np.repeat(np.bincount(met, minlength=n), self.counts), BUCKETS)

"""Log-probabilities of texts under a smoothed word-pair model of the corpus.

The model is a weighted automaton. Each word is a state, and one state stands for no context. An arc leaves a word's state for
every word that follows it in the training texts; any other word is reached over the failure arc, which costs the state's
backoff weight and leads to the state without context. With c counts in the training texts, N words and V distinct ones:

    P(w) = (c(w) + 1) / (N + V + 1)        P(w | v) = (c(v w) + K P(w)) / (c(v) + K)

so an unseen pair costs K / (c(v) + K) and then P(w). A text ends with an end token of its own.

No task holds the whole model, however large the corpus. Documents are dealt into blocks. Each block sends the hashes of
its words and pairs, with its own counts, to the tasks that add them up, and gets the sums of exactly these back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.llm.labelled import remainder
from claro.llm.simhash import LOWER

K = 5.0
BLOCK_WORDS, PART_KEYS = 750_000, 4_000_000  # words of a block of documents, and keys that one task adds up
END = b""  # no word is empty
WORDS_KEPT = 500_000
COUNTS = "source long, size int, part int, keys binary, counts binary"


class WordKeys(dict):
    """Word -> 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh64_intdigest(word)
        return key

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of a text's words, A-Z in lower case, and of the end token."""
        words = (text or "").encode().translate(LOWER).split()
        words.append(END)
        if len(self) > WORDS_KEPT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def word_keys() -> WordKeys:
    """The hashes of the words met so far, kept from task to task of a Python process."""
    return WordKeys()


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Hashes (56 bits) of each word with the one before it."""
    mixed = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[1:] + np.uint64(0x165667B19E3779F9))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(8)


def planes(values: np.ndarray) -> bytes:
    """Numbers written byte place by byte place, so that the empty high places compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unplaned(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


class Tally:
    """Distinct sorted keys of a block and their counts in its training texts."""

    def __init__(self, keys: np.ndarray, trained: np.ndarray) -> None:
        self.keys, self.inverse = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(self.inverse[trained], minlength=len(self.keys)).astype("<u4")

    def rows(self, source: int, size: int, parts: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
        """What goes to each part of the key range, the keys as differences; parts without keys get no row."""
        step = (1 << (64 if size == 1 else 56)) // parts + 1
        edges = np.searchsorted(self.keys, np.array([p * step for p in range(1, parts)], np.uint64))
        for part, (keys, counts) in enumerate(zip(np.split(self.keys, edges), np.split(self.counts, edges), strict=True)):
            if len(keys):
                yield source, size, part, planes(np.diff(keys, prepend=np.uint64(0))), planes(counts)


def block_keys(texts: pd.Series, trained: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
    """Word hashes of each text, and for every word whether its text is one to learn from."""
    found = [word_keys().of(t) for t in texts]
    return found, np.repeat(trained.to_numpy(bool), [len(f) for f in found])


def added(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all keys' places among the distinct ones, the distinct ones' summed counts, number of keys in each row)."""
    keys = [np.cumsum(unplaned(k, "<u8"), dtype=np.uint64) for k in parts["keys"]]
    counts = np.concatenate([unplaned(c, "<u4") for c in parts["counts"]])
    inverse = np.unique(np.concatenate(keys), return_inverse=True)[1]
    return inverse, np.bincount(inverse, counts).astype("<u8"), np.array([len(k) for k in keys])


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Words of the texts with their end tokens, and how many are distinct."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys, counts = np.unique(np.concatenate([word_keys().of(t) for t in batch["text"]]), return_counts=True)
                yield pd.DataFrame({"word": keys.view(np.int64), "n": counts})

    counts = texts.select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words, distinct = counts.agg(F.sum("n"), F.count("n")).first()
    return words or 0, distinct


def traverse(arcs: list[float], roots: list[float], backoffs: list[float]) -> float:
    """Log-probability of one text, read from left to right.

    arcs: the weight of the arc that the word before has for each word, 0 for none; roots: the weight without context;
    backoffs: the weight of the failure arc of each word's own state.
    """
    total = backoff = 0.0
    for arc, root, own in zip(arcs, roots, backoffs, strict=True):
        total += arc or backoff + root
        backoff = own
    return total


def scores(documents: DataFrame, trained: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row; ``trained`` marks texts to learn from.

    A null or empty text is its end token alone. base_score adds log10 P(w) over the tokens. Repeated rows stay.
    """
    least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.col("doc_id").cast("long")  # a null beside them would make pandas round long ids
    rows = documents.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"), "text", trained.alias("trained"))
    words, distinct = corpus_size(rows.where("trained"))
    blocks, ranges = words // BLOCK_WORDS + 1, 2 * words // PART_KEYS + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(max(least, 2 * blocks), "block")

    def asked(block: pd.DataFrame) -> pd.DataFrame:
        keys, mark = block_keys(block["text"], block["trained"])
        pairs = np.concatenate([pair_keys(k) for k in keys])
        followed = np.ones(len(mark), bool)
        followed[np.cumsum([len(k) for k in keys]) - 1] = False
        source = int(block["block"].iloc[0])
        found = [*Tally(np.concatenate(keys), mark).rows(source, 1, ranges), *Tally(pairs, mark[followed]).rows(source, 2, ranges)]
        return pd.DataFrame(found, columns=["source", "size", "part", "keys", "counts"])

    def answered(part: pd.DataFrame) -> pd.DataFrame:
        inverse, totals, lengths = added(part)
        sums = np.split(totals[inverse], np.cumsum(lengths)[:-1])
        return part[["source", "size", "part"]].assign(totals=[planes(s) for s in sums])

    def scored(block: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        keys, mark = block_keys(block["text"], block["trained"])
        totals = totals.sort_values(["size", "part"])
        singles, doubles = (np.concatenate([np.zeros(0, "<u8"), *(unplaned(t, "<u8") for t in totals["totals"][totals["size"] == n])]) for n in (1, 2))
        known = singles[np.unique(np.concatenate(keys), return_inverse=True)[1]].astype(float)
        pairs = [pair_keys(k) for k in keys]
        seen = doubles[np.unique(np.concatenate(pairs), return_inverse=True)[1]].astype(float) if len(doubles) else np.zeros(0)
        log_root, told, at, pair_at = np.log10((known + 1) / (words + distinct + 1)), [], 0, 0
        for own, two in zip(keys, pairs, strict=True):
            c, root, both = known[at : at + len(own)], log_root[at : at + len(own)], seen[pair_at : pair_at + len(two)]
            arcs = np.zeros(len(own))
            arcs[1:] = np.where(both > 0, np.log10((both + K * 10 ** root[1:]) / (c[:-1] + K)), 0)
            backoffs = np.log10(K / (c + K))
            told.append((len(own), int((c > 0).sum()), words, float(root.sum()), traverse(arcs.tolist(), root.tolist(), backoffs.tolist())))
            at, pair_at = at + len(own), pair_at + len(two)
        told = pd.DataFrame(told, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return pd.concat([block[["doc_id", "no_id"]].reset_index(drop=True), told], axis=1)

    counts = dealt.groupBy("block").applyInPandas(asked, COUNTS).repartition(max(least, 4 * ranges), "size", "part")
    sums = counts.groupBy("size", "part").applyInPandas(answered, "source long, size int, part int, totals binary")
    told = dealt.groupBy("block").cogroup(sums.groupBy("source")).applyInPandas(
        scored, "doc_id long, no_id boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return told.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("no_id")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents that the model doesn't learn from."""
    return remainder(doc_id, 7) == 2


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under the model of those that aren't held out."""
    told = scores(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out())
    return told.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

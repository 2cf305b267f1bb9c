"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized where they are read and cut into pieces. How pieces fill sequences depends on their lengths alone,
so the whole table is packed at once from the number of pieces of each length: best-fit, the largest first, many equal bins
in one step. A local search then moves tokens from the emptiest bins into fuller ones: it moves a piece, exchanges one for
one, two for one or one for two, whichever fills the other bin most. Each exchange raises the sum of squared fills, so bins
run empty. The n-th piece of a length takes the n-th place for that length. The result doesn't depend on the order or the
partitions of the table, and only lengths and checksums are ever shuffled, never tokens.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claro.llm.pieces import read_vocabulary
from claro.sources.storage import require_checkpoint_dir

CAPACITY, END = 4096, 1
ROWS = 2048  # pieces handed on together where they are read
WORDS_KEPT = 1_200_000
WORD = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+(?=[.,!?*#$%&|;:])|[^ \t\n\r\x0b\x0c]+")
PIECES = "doc_id long, no_id boolean, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Word -> its token ids as 32-bit integers, for a lower-casing vocabulary whose tokens end at white space.

    Such a vocabulary also splits between letters and punctuation, so a word is looked up without the marks behind it.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return ids

    def encode(self, text: str, end: int = END) -> bytes:
        """Ids of a whole text with the end id behind; each distinct word is tokenized once."""
        if len(self) > WORDS_KEPT:
            self.clear()
        low = text.lower()  # equal to lower-casing after composing characters only if neither form needs composing
        if "Σ" in text or not (is_normalized("NFC", text) and is_normalized("NFC", low)):
            low = text
        return b"".join(map(self.__getitem__, WORD.findall(low))) + array("I", [end]).tobytes()


@lru_cache(maxsize=1)
def word_ids(vocabulary: bytes) -> WordIds:
    """The ids of the words met so far, kept from task to task of a Python process."""
    return WordIds(vocabulary)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece: the largest pieces first, each into the fullest bin that still takes it."""
    where, free = np.zeros(len(lengths), np.int64), []
    bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(free, (n, 0))
        if at < len(free):
            room, where[i] = free.pop(at)
        else:
            room, where[i], bins = capacity, bins, bins + 1
        if room > n:
            insort(free, (room - n, int(where[i])))
    return where


def exchange(lengths: np.ndarray, where: np.ndarray, fills: np.ndarray, emptiest: int, capacity: int) -> list[tuple[int, int]]:
    """The exchange that moves most tokens out of a bin, as (piece, new bin); none if no other bin gains.

    Two pieces of one bin are tried together where they are within four places of one another in size.
    """
    order = np.lexsort((lengths, where))
    pairs = np.concatenate([np.stack([order[:-s], order[s:]], 1) for s in range(1, min(5, len(order)))] or [np.zeros((0, 2), int)])
    pairs = pairs[where[pairs[:, 0]] == where[pairs[:, 1]]]
    single, none = order[:, None], np.zeros((len(fills), 0), int)
    own = {1: single[where[order] == emptiest], 2: pairs[where[pairs[:, 0]] == emptiest]}
    others = {0: none, 1: single[where[order] != emptiest], 2: pairs[where[pairs[:, 0]] != emptiest]}
    room = capacity - fills
    best, found = 0, []
    for out, back in ((1, 0), (1, 1), (2, 1), (1, 2)):
        theirs = others[back]
        targets = np.arange(len(fills)) if back == 0 else where[theirs[:, 0]]
        allowed = room[targets] * ((targets != emptiest) & (fills[targets] > 0))
        sizes = lengths[theirs].sum(1)
        for group in own[out]:
            gain = lengths[group].sum() - sizes
            gain = np.where((gain > 0) & (gain <= allowed), gain, 0)
            if len(gain) and gain.max() > best:
                at = int(gain.argmax())
                best = int(gain[at])
                found = [(int(i), int(targets[at])) for i in group] + [(int(i), emptiest) for i in theirs[at]]
    return found


def search(
    lengths: np.ndarray, where: np.ndarray, times: np.ndarray, capacity: int, tries: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, the bin of each and how many equal bins each bin stands for, after exchanges.

    The search ends when no fewer bins can hold the pieces, no exchange helps, or after ``tries``.
    """
    fills = np.bincount(where, lengths, len(times)).astype(np.int64)
    least = -(-int(fills @ times) // capacity)
    stuck: set[tuple[int, ...]] = set()
    queue = np.argsort(fills, kind="stable").tolist()
    for emptiest in queue:
        while times[fills > 0].sum() > least and 0 < fills[emptiest] < capacity and tries > 0:
            content = tuple(np.sort(lengths[where == emptiest]).tolist())
            if content in stuck:  # a bin of the same sizes has found no exchange
                break
            tries -= 1
            steps = exchange(lengths, where, fills, emptiest, capacity)
            if not steps:
                stuck.add(content)
                break
            both = [emptiest, steps[0][1]]
            many = times[both].min()
            for at in both:
                if times[at] > many:  # the other equal bins stay as they are
                    rest = lengths[where == at]
                    queue.append(len(times))
                    lengths, where = np.append(lengths, rest), np.append(where, np.full(len(rest), len(times)))
                    fills, times = np.append(fills, fills[at]), np.append(times, times[at] - many)
                    times[at] = many
            for piece, target in steps:
                fills[where[piece]] -= lengths[piece]
                fills[target] += lengths[piece]
                where[piece] = target
    return lengths, where, times


def pack(lengths: np.ndarray, capacity: int = CAPACITY, tries: int = 100, start: np.ndarray | None = None) -> np.ndarray:
    """Bin of each piece, by a search that begins with the bins in ``start``, or else with a best-fit packing."""
    where = best_fit(lengths, capacity) if start is None else start.copy()
    return search(lengths, where, np.ones(where.max(initial=-1) + 1, np.int64), capacity, tries)[1]


def best_fit_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...], int]]:
    """``best_fit`` of so many pieces of each length, as (free room, ((length, pieces), ...), number of such bins)."""
    bins: list[tuple[int, tuple[tuple[int, int], ...], int]] = []
    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            at = bisect_left(bins, (n,))
            room, content, equal = bins.pop(at) if at < len(bins) else (capacity, (), -(-left // (capacity // n)))
            each = min(room // n, left)
            taken = min(equal, left // each)
            left -= taken * each
            insort(bins, (room - each * n, (*content, (n, each)), taken))
            if equal > taken:
                insort(bins, (room, content, equal - taken))
    return bins


def places(counts: dict[int, int], capacity: int, tries: int = 100) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first, sequence, each, offset) in order.

    From the piece numbered ``first`` of its length on, ``each`` pieces go into every sequence from ``sequence`` on, one behind
    the other from ``offset`` on.
    """
    bins = best_fit_counts(counts, capacity)
    if sum(b[2] for b in bins) > -(-sum(n * c for n, c in counts.items()) // capacity):
        # Equal bins stand in two places, so that they can also exchange pieces with each other.
        halves = [(content, n) for _, content, equal in bins for n in (equal // 2, equal - equal // 2) if n]
        sizes = [np.repeat(*np.array(content).T) for content, _ in halves]
        where = np.repeat(np.arange(len(halves)), [len(x) for x in sizes])
        lengths, where, times = search(np.concatenate(sizes), where, np.array([n for _, n in halves]), capacity, tries)
        order = np.argsort(where, kind="stable")
        held = np.split(lengths[order], np.searchsorted(where[order], np.arange(1, len(times))))
        bins = [(0, tuple(Counter(x.tolist()).items()), int(n)) for x, n in zip(held, times, strict=True) if len(x)]
    rows, met, sequence = [], Counter(), 0
    for _, content, equal in bins:
        offset = 0
        for n, each in content:
            rows.append((n, met[n], sequence, each, offset))
            met[n] += equal * each
            offset += n * each
        sequence += equal
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(documents: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each row's text: its place in the document and in a sequence.

    Only documents over ``capacity`` tokens are cut, into pieces of that length and a last one that may be shorter. A null or
    empty text is the end id alone. Repeated rows are packed as often as they occur.
    """

    def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, rows, met = word_ids(vocabulary), [], Counter()
        part = TaskContext.get().partitionId()
        columns = ["doc_id", "no_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
        for batch in batches:
            for doc_id, no_id, text in zip(batch["doc_id"], batch["no_id"], batch["text"], strict=True):
                ids = words.encode(text or "")
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc_id, no_id, k, at // 4, n, crc32(piece), part, met[n]))
                    met[n] += 1
                if len(rows) >= ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    require_checkpoint_dir(documents.sparkSession)
    doc_id = F.col("doc_id").cast("long")  # a null beside them would make pandas round long ids
    texts = documents.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("no_id"), "text")
    pieces = texts.mapInPandas(tokenized, PIECES + ", part int, nth long").checkpoint()  # some 50 bytes for each piece
    parts = pieces.groupBy("length", "part").count()
    plan = places({r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    starts = plan[:, 0] << 40 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(starts, length.to_numpy() << 40 | number.to_numpy(), "right") - 1]
        bins, behind = np.divmod(number.to_numpy() - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 2] + bins, "offset": row[:, 4] + behind * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return numbered.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed(spark.read.parquet(f"{tables}/documents.parquet"), read_vocabulary("word_bpe_49k.json", vocabulary))

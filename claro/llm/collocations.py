"""Phrases whose words stand together more often than their parts suggest, per language.

Every word begins a suffix: it and the words behind it in its piece of text, up to the longest phrase. Suffixes travel to
one task for each pair of leading words, those that differ by nothing as one with its count. There a multikey quicksort
deals pointers to them by one word after the other into smaller, equal and larger: the size of an equal part is the count
of the phrase read so far, and a part that is too small for a phrase to count is left unsorted.

Parts are sized by the corpus, so a task holds the same number of suffixes at any size of the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claro.sources.storage import require_checkpoint_dir

END = b"\xff"  # between pieces; no text in UTF-8 holds this byte
READ = bytes.maketrans(ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r\t", ascii_lowercase.encode() + 10 * END + b" ")
CUT = re.compile(b"[ \xff]")
TEXT_BYTES = 1 << 20  # of a text, split at once
BLOCK_WORDS = 1 << 20  # words whose suffixes are counted before they travel
PART_BYTES = 12 << 20  # of text, whose suffixes one task sorts at once
COLUMNS = ["lang", "part", "words", "counts"]
SUFFIXES = "lang string, part int, words binary, counts array<int>"
PHRASES = "lang string, size int, phrase string, count long, head long"
SMALL = 1000  # pointers that are sorted outright
SALTS = 16


def split(text: str, size: int = TEXT_BYTES) -> Iterator[list[bytes]]:
    """Words of a text, A-Z in lower case, with ``END`` behind every piece; long texts in several lists."""
    data, at = text.encode().translate(READ) + END, 0
    while at < len(data):
        cut = CUT.search(data, at + size)
        upto = cut.end() if cut else len(data)
        yield data[at:upto].replace(END, b" \xff ").split()
        at = upto


class Block:
    """Words of many texts as numbers, and the counts of their suffixes."""

    def __init__(self, parts: int) -> None:
        self.parts = parts
        self.numbers: dict[str, dict[bytes, int]] = {}
        self.words, self.lang, self.hashes = [b""], [0], [0]
        self.texts: list[np.ndarray] = []
        self.held = 0

    def add(self, lang: str, words: list[bytes]) -> None:
        known = self.numbers.setdefault(lang, {END: 0})
        number = list(self.numbers).index(lang) if len(known) == 1 else self.lang[next(reversed(known.values()))]
        for word in set(words).difference(known):
            known[word] = len(self.words)
            self.words.append(word)
            self.lang.append(number)
            self.hashes.append(crc32(word))
        self.texts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        self.held += len(words)

    def last_words(self) -> list[bytes]:
        """The last two words: where a text goes on in another block, they come again there."""
        return [self.words[i] or END for text in self.texts[-2:] for i in text[-2:].tolist()][-2:]

    def suffixes(self, goes_on: bool = False) -> Iterator[tuple[str, int, bytes, np.ndarray]]:
        """Rows of ``SUFFIXES``: three words for each suffix, empty where the piece has ended, and the suffixes' counts.

        Single words are listed too: they go by themselves, longer suffixes go by their first two words. Where the text
        ``goes_on`` in another block, no suffix begins at its last two words here.
        """
        every = np.concatenate([*self.texts, np.zeros(0 if goes_on else 2, np.int64)])
        first, second, third = every[:-2], every[1:-1], np.where(every[1:-1] > 0, every[2:], 0)
        longer = (first > 0) & (second > 0)
        keys, counts = np.unique((first << 42 | second << 21 | third)[longer], return_counts=True)
        single, total = np.unique(first[first > 0], return_counts=True)
        keys, counts = np.concatenate([keys, single << 42]), np.concatenate([counts, total])
        columns = keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF
        hashes = np.array(self.hashes, np.uint64)
        mixed = hashes[columns[0]] * np.uint64(0x9E3779B1) + hashes[columns[1]] * np.uint64(0x85EBCA77)
        place = np.array(self.lang)[columns[0]] * self.parts + (mixed >> np.uint64(16)).astype(np.int64) % self.parts
        order = np.argsort(place, kind="stable")
        table = np.array(self.words, object)[np.stack(columns, 1)[order]]
        edges = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
        langs = list(self.numbers)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            lang, part = divmod(int(place[order[a]]), self.parts)
            yield langs[lang], part, b" ".join(table[a:b].ravel().tolist()), counts[order[a:b]].astype(np.int32)


def frequent(columns: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int, int]]:
    """(pointer, words, count, count of one word less) of every phrase that begins ``least`` suffixes or more.

    The columns hold the suffixes' first, second ... words as numbers, 0 behind a suffix's end. The pointer leads to one of
    the phrase's suffixes.
    """
    open_parts = [(np.arange(len(counts)), 0, int(counts.sum()))]
    while open_parts:
        part, depth, above = open_parts.pop()
        words = columns[depth][part]
        if len(part) > SMALL:
            middle = np.sort(words[:: len(words) // 8])[4]
            for side in (part[words < middle], part[words > middle]):
                if counts[side].sum() >= least:
                    open_parts.append((side, depth, above))
            equal = [part[words == middle]]
        else:
            order = np.argsort(words, kind="stable")
            equal = np.split(part[order], np.flatnonzero(np.diff(words[order])) + 1)
        for alike in equal:
            size = int(counts[alike].sum())
            if size >= least and columns[depth][alike[0]]:
                yield int(alike[0]), depth + 1, size, above
                if depth + 1 < len(columns):
                    open_parts.append((alike, depth + 1, size))


def phrase_counts(documents: DataFrame, least: int = 10) -> DataFrame:
    """Phrases of one to three words with ``least`` occurrences or more, of rows (lang, text): lang, size, phrase, count.

    ``head`` is the count of a three-word phrase's first two words. Rows of size 0 add up to a language's words.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = Block(parts)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                before: list[bytes] = []
                for words in split(text):
                    block.add(lang, before + words)
                    before = []
                    if block.held >= BLOCK_WORDS:
                        goes_on = words[-1] != END
                        before = block.last_words() if goes_on else []
                        yield pd.DataFrame(block.suffixes(goes_on), columns=COLUMNS)
                        block = Block(parts)
        if block.held:
            yield pd.DataFrame(block.suffixes(), columns=COLUMNS)

    def sort(key: tuple[str, int], rows: pd.DataFrame) -> pd.DataFrame:
        numbers: dict[bytes, int] = {b"": 0}
        taken = []
        for words in rows["words"]:
            fields = words.split(b" ")
            for word in set(fields).difference(numbers):
                numbers[word] = len(numbers)
            taken.append(np.fromiter(map(numbers.__getitem__, fields), np.int32, len(fields)).reshape(-1, 3))
        table, counts = np.concatenate(taken), np.concatenate(rows["counts"].to_list()).astype(np.int64)
        single = table[:, 1] == 0
        names = [word.decode() for word in numbers]
        found = [(0, "", int(counts[single].sum()), 0)]
        for of_one, depth in ((True, 1), (False, 3)):
            mine = single == of_one
            own = table[mine]
            for pointer, n, count, head in frequent([own[:, i] for i in range(depth)], counts[mine], least):
                if of_one or n > 1:
                    found.append((n, " ".join(names[i] for i in own[pointer, :n]), count, head if n > 2 else 0))
        return pd.DataFrame(found, columns=["size", "phrase", "count", "head"]).assign(lang=key[0])[["lang", "size", "phrase", "count", "head"]]

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(suffixes, SUFFIXES).groupBy("lang", "part").applyInPandas(sort, PHRASES)


def counted(phrases: DataFrame, part: str, counts: DataFrame, name: str) -> DataFrame:
    """``phrases`` with the count of the phrase in column ``part`` as ``name``.

    Very common words are part of very many phrases, so each count is dealt ``SALTS`` times.
    """
    dealt = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salted = phrases.withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, ["lang", part, "_salt"]).drop("_salt")


def score(count: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 count² / (left right)), exact for counts up to 10^16."""
    a, l, r = (c.cast("decimal(19,0)") for c in (count, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(documents: DataFrame, least: int = 10, first: int = 2000, absorbed_from: int = 50) -> DataFrame:
    """The ``first`` best phrases of two or three words of every language, from rows (lang, text).

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts at the cut that scores lowest, ``n`` the language's
    words. A phrase goes when a longer one around it has ``absorbed_from`` percent of its count or more. Null languages
    are ``und``, null texts are empty; repeated rows count again. Other columns are not read.
    """
    require_checkpoint_dir(documents.sparkSession)
    counts = phrase_counts(documents, least).checkpoint()  # frequent phrases only
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    pair, single = counts.where("size = 2"), counts.where("size = 1")
    ends = (F.substring_index("phrase", " ", 1).alias("opening"), F.substring_index("phrase", " ", -1).alias("closing"))
    pairs = counted(counted(pair.select("*", *ends), "opening", single, "l"), "closing", single, "r")
    triples = counts.where("size = 3").select("*", *ends, F.substring_index("phrase", " ", 2).alias("start"), F.substring_index("phrase", " ", -2).alias("rest"))
    triples = counted(counted(counted(triples, "opening", single, "one"), "closing", single, "last"), "rest", pair, "tail")

    def cut(k: int, left: str, right: str) -> Column:
        l, r = F.col(left), F.col(right)
        return F.struct(score(F.col("count"), l, r).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))

    longer = triples.select("lang", F.explode(F.array_distinct(F.array("start", "rest"))).alias("phrase"), F.col("count").alias("around"))
    widest = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = pairs.join(widest, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed_from * F.col("count"), F.lit(True)))
    found = alone.select("lang", "phrase", "count", cut(1, "l", "r").alias("cut")).unionAll(
        triples.select("lang", "phrase", "count", F.least(cut(1, "one", "tail"), cut(2, "head", "last")).alias("cut"))
    )
    scored = found.select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "cut.score")
    best = F.desc("score"), F.desc("a"), F.col("phrase")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    leading = scored.withColumn("_place", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*best))).where(F.col("_place") <= first)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= first)
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 best phrases of two and three words of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))

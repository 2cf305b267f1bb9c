"""Quality rules: counts that reject plainly bad texts, and a trained verdict for the rest.

The verdict comes from a logistic regression over hashed words, pairs of adjacent words and byte n-grams of words. It is
fitted on labelled rows, turned into a probability on a part of them that the fit hasn't seen, and compared with a fixed
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.llm.hashed_words import BUCKETS, WordDesign, WordScores, pair_buckets
from claro.llm.labelled import Adam, calibrate, labelled_sample, sigmoid

SIZES = (3,)
BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_FROM = 0.5
FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


@dataclass(frozen=True)
class QualityModel:
    """Weights as bytes, so that a task's Python process can tell a model that it already has."""

    words: bytes
    pairs: bytes
    slope: float
    offset: float


def fit(sample: pd.DataFrame, rounds: int = 60) -> QualityModel:
    """Fit on rows of (text, label, weight); a fifth of them only calibrates. Without both labels all texts get 1."""
    texts = [(t.encode().split(), y, w) for t, y, w in sample.itertuples(index=False, name=None)]
    texts = [x for x in texts if x[0]]
    y = np.array([x[1] for x in texts], float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(BUCKETS, "f4").tobytes(), np.zeros(BUCKETS, "f4").tobytes(), 1.0, 40.0)
    weight = np.array([x[2] for x in texts])
    design = WordDesign([x[0] for x in texts], SIZES)
    within = np.ones(len(design.rows), bool)
    within[design.starts] = False  # the first word of a text has none before it
    pairs = pair_buckets(design.hashes[design.rows])[within[1:]]
    unit = np.repeat(np.arange(len(texts)), design.lengths - 1)
    fitted = np.arange(len(texts)) % 5 != 0
    fitted &= (fitted & (y == 1)).any() and (fitted & (y == 0)).any()
    pull = np.where(fitted, weight, 0)
    pull = pull / max(pull.sum(), 1e-12)
    words, adjacent, bias = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(1)
    steps = [Adam(BUCKETS, 0.3), Adam(BUCKETS, 0.3), Adam(1, 0.3)]

    def raw() -> np.ndarray:
        return (design.sums(words) + np.bincount(unit, adjacent[pairs], len(texts))) / design.lengths

    for _ in range(rounds):
        error = pull * (sigmoid(raw() + bias) - y)
        each = error / design.lengths
        steps[0].step(words, design.slope(each) + 1e-7 * words)
        steps[1].step(adjacent, np.bincount(pairs, each[unit], BUCKETS) + 1e-7 * adjacent)
        steps[2].step(bias, np.array([error.sum()]))
    rest = ~fitted if len(set(y[~fitted])) == 2 else np.ones(len(y), bool)
    slope, offset = calibrate(raw()[rest], y[rest], weight[rest])
    return QualityModel(words.astype("f4").tobytes(), adjacent.astype("f4").tobytes(), slope, offset)


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text, the first occurrence included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    table: dict[bytes, int] = {}
    codes = np.array([table.setdefault(w, len(table)) for w in words], np.int64)
    span = 1
    while span < size:  # equal codes now stand for equal runs of twice as many words
        codes = np.unique(codes[:-span] * len(words) + codes[span:], return_inverse=True)[1]
        span *= 2
    seen = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(seen)] += seen
    edges[size : size + len(seen)] -= seen
    return int((np.cumsum(edges) > 0).sum())


class Rater:
    """Counts and probability of texts under one model."""

    def __init__(self, model: QualityModel) -> None:
        self.model = model
        self.words = WordScores(np.frombuffer(model.words, "f4"), SIZES)
        self.pairs = np.frombuffer(model.pairs, "f4")

    def rate(self, text: str) -> tuple[int, int, int, int, int, float]:
        words = text.encode().split()
        n = len(words)
        lines = [x for x in text.split("\n") if x.strip(BLANKS)] if "\n" in text else []
        rows = self.words.rows(words)
        pairs = self.pairs[pair_buckets(self.words.hashed(rows))] if n > 1 else np.zeros(0)
        raw = (float(self.words.score(rows).sum()) + float(pairs.sum())) / max(n, 1)
        self.words.trim()
        again = n > 15 and len(set(zip(*(words[i:] for i in range(0, 8, 7)), strict=False))) < n - 7
        return (
            n,
            len(text) - sum(map(text.count, BLANKS)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words) if again or 8 < n <= 15 else 0,
            float(sigmoid(self.model.slope * raw + self.model.offset)),
        )


@lru_cache(maxsize=1)
def rater(model: QualityModel) -> Rater:
    """The rater of a model, kept with the words that it has met from task to task."""
    return Rater(model)


def rated(text: Column | str, model: QualityModel) -> Column:
    """Struct of the counts and ``probability`` of a text; null counts as an empty text."""

    @F.pandas_udf(FIELDS)
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = rater(model)
        names = [f.split()[0] for f in FIELDS.split(", ")]
        for texts in batches:
            yield pd.DataFrame([own.rate(t or "") for t in texts], columns=names)

    return rate(text)


def judge(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the struct ``quality``, in place of a column of that name: the counts, ``base_failed`` and ``kept``. Every row stays, whatever its text."""
    told = documents.withColumn("quality", rated("text", model))
    failed = (F.col("quality.n_words") < MIN_WORDS) | (
        100 * F.col("quality.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("quality.n_words")
    )
    kept = ~failed & (F.col("quality.probability") >= KEEP_FROM)
    return told.withColumn("quality", F.col("quality").withField("base_failed", failed).withField("kept", kept))


def without_poor(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the rules keep, with their columns."""
    told = judge(documents.select("text", F.struct(*documents.columns).alias("row")), model)
    return told.where("quality.kept").select("row.*")


def fitted(spark: SparkSession, tables: str) -> QualityModel:
    """The model of a folder's labelled documents."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return fit(labelled_sample(documents, labels, "quality"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return judge(documents, fitted(spark, tables)).select("doc_id", "quality.*")

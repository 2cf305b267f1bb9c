"""Toxic documents and the sentences that make them so.

Only whole documents are labelled. Each sentence gets a probability from hashed words and byte n-grams of words, and a
document is toxic unless none of its sentences is (noisy-or). Fitting that against the labels teaches the sentence scores,
which then name the offending sentences.

No sentence is quite free of suspicion, so over thousands of sentences a plain noisy-or would call any text toxic. Only
sentences that are toxic rather than not are therefore combined; without any, the worst sentence speaks for the text. So the
length of a text doesn't make it toxic, and every toxic text has a sentence to show.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.llm.hashed_words import BUCKETS, WordDesign, WordScores
from claro.llm.labelled import Adam, labelled_sample, remainder, sigmoid

SIZES = (4,)
TOXIC_FROM = 0.5
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*|[.!?\n]+")
LONGEST = 48


def sentences(text: str) -> list[list[bytes]]:
    """Lower-case words of each sentence; a sentence over ``LONGEST`` words counts as several."""
    found = [s.encode().split() for s in SENTENCE.findall(text.lower())]
    return [s[i : i + LONGEST] for s in found for i in range(0, len(s), LONGEST)]


def fit(sample: pd.DataFrame, rounds: int = 150, toxic_weight: float = 3.0) -> tuple[bytes, float]:
    """Weights (as bytes) and offset of the sentence scores, from rows of (text, label, weight).

    Features of fewer than 3 to 10 documents, by the sample's size, get no weight, and a penalty on absolute weights keeps
    the rest few: toxic wording recurs, while every text has words of its own. Toxic documents count ``toxic_weight``-fold.
    """
    texts = [(s, y, w) for t, y, w in sample.itertuples(index=False, name=None) if (s := sentences(t))]
    y = np.array([x[1] for x in texts], float)
    if len(set(y)) < 2:  # nothing tells toxic texts from others
        return np.zeros(BUCKETS, "f4").tobytes(), -40.0
    weight = np.array([x[2] for x in texts])
    weight = weight / weight.sum() * np.where(y == 1, toxic_weight, 1)
    design = WordDesign([s for x in texts for s in x[0]], SIZES)
    counts = np.array([len(x[0]) for x in texts])
    firsts = np.cumsum(counts) - counts
    common = design.spread(np.repeat(np.arange(len(texts)), counts)) >= np.clip(len(texts) / 500, 3, 10)
    weights, bias = np.zeros(BUCKETS), np.array([-5.0])
    steps = Adam(BUCKETS, 0.15), Adam(1, 0.15)
    for _ in range(rounds):
        z = design.sums(weights) + bias
        clean = np.add.reduceat(np.logaddexp(0, z), firsts)  # minus the log-probability that no sentence is toxic
        pull = weight * np.where(y == 1, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0)
        each = np.repeat(pull, counts) * sigmoid(z)
        steps[0].step(weights, np.where(common, design.slope(each), 0) + 1e-4 * np.sign(weights))
        steps[1].step(bias, np.array([each.sum()]))
    return weights.astype("f4").tobytes(), float(bias[0])


class Reader:
    """Scores of texts under one model."""

    def __init__(self, weights: bytes, offset: float) -> None:
        self.words, self.offset = WordScores(np.frombuffer(weights, "f4"), SIZES), offset

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability and (start, end, probability) of its offending sentences, in code points."""
        found = sentences(text)
        if not found:
            return 0.0, []
        counts = np.array([len(s) for s in found])
        rows = self.words.rows([w for s in found for w in s])
        z = np.add.reduceat(self.words.score(rows).astype(float), np.cumsum(counts) - counts) + self.offset
        self.words.trim()
        offending = z[sigmoid(z) >= TOXIC_FROM]
        if not len(offending):
            return float(sigmoid(z.max())), []
        whole = float(-np.expm1(-np.logaddexp(0, offending).sum()))
        spans, at = [], 0
        for match in SENTENCE.finditer(text):
            n = -(-len(match[0].encode().split()) // LONGEST)
            if n and (p := float(sigmoid(z[at : at + n].max()))) >= TOXIC_FROM:
                spans.append((match.start(), match.end(), p))
            at += n
        return whole, spans


@lru_cache(maxsize=1)
def reader(weights: bytes, offset: float) -> Reader:
    """The reader of a model, kept with the words that it has met from task to task."""
    return Reader(weights, offset)


def toxicity(text: Column | str, model: tuple[bytes, float]) -> Column:
    """Struct of ``score`` and ``offending`` (start, end and probability of sentences); a text without words scores 0."""

    @F.pandas_udf("score double, offending array<struct<start:long,end:long,score:double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = reader(*model)
        for texts in batches:
            told = [own.score(t or "") for t in texts]
            spans = [[dict(zip(("start", "end", "score"), s, strict=True)) for s in x[1]] for x in told]
            yield pd.DataFrame({"score": [x[0] for x in told], "offending": spans})

    return score(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents whose labels are never learnt from."""
    return remainder(doc_id, 5) == 0


def fitted(spark: SparkSession, tables: str) -> tuple[bytes, float]:
    """The model of a folder's labelled documents that aren't held out."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return fit(labelled_sample(documents, labels, "toxic", ~held_out()))


def without_toxic(documents: DataFrame, model: tuple[bytes, float]) -> DataFrame:
    """The documents that aren't toxic, with their columns."""
    told = documents.withColumn("_toxicity", toxicity("text", model))
    return told.where(F.col("_toxicity.score") < TOXIC_FROM).select(*documents.columns)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return documents.select("doc_id", toxicity("text", fitted(spark, tables)).alias("told")).select(
        "doc_id",
        held_out().alias("held_out"),
        "told.score",
        (F.col("told.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "told.offending",
    )

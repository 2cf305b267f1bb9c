"""Quality classifier on bytes: a small convolutional network in numpy.

Filters of ``WIDTH`` bytes slide over the whole text. Their largest responses within each chunk of the text, chunks
overlapping by half, pass one layer; the mean over the chunks gives the text's probability. The bytes of a text are all it
sees: no words, no language, no source.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.llm.labelled import Adam, calibrate, labelled_sample, remainder, sigmoid

WIDTH, FILTERS = 8, 16
HALF = 512  # bytes in half a chunk
HIGH_FROM = 0.7
SEGMENT = 1 << 20  # bytes worked on at once


@dataclass
class ByteNetwork:
    """filters: (WIDTH, 256, FILTERS), what each byte at each place adds; the rest is the layer over the chunks."""

    filters: np.ndarray
    offsets: np.ndarray
    mix: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def responses(self, data: np.ndarray, first: int, last: int) -> np.ndarray:
        """The filters' responses where they start at bytes first to last."""
        total = self.filters[0][data[first:last]]
        for j in range(1, WIDTH):
            total += self.filters[j][data[first + j : last + j]]
        return total

    def chunks(self, text: str, where: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bytes, each chunk's largest responses, and their positions if asked for)."""
        raw = text.encode()
        n = max(1, len(raw))
        data = np.zeros(n + WIDTH, np.uint8)
        data[: len(raw)] = np.frombuffer(raw, np.uint8)
        best, places = [], []
        for first in range(0, n, SEGMENT):
            last = min(n, first + SEGMENT)
            found = self.responses(data, first, last)
            starts = np.arange(0, last - first, HALF)
            best.append(np.maximum.reduceat(found, starts))
            if where:
                places += [first + s + found[s : s + HALF].argmax(0) for s in starts]
        halves = np.concatenate(best)
        if len(halves) == 1:
            return data, halves, np.array(places)
        whole = np.maximum(halves[:-1], halves[1:])
        spots = np.array(places)
        return data, whole, np.where(halves[:-1] >= halves[1:], spots[:-1], spots[1:]) if where else spots

    def raw_score(self, text: str) -> float:
        return float((np.tanh(self.chunks(text)[1] + self.offsets) @ self.mix).mean()) + self.bias

    def score(self, text: str) -> float:
        return float(sigmoid(self.slope * self.raw_score(text) + self.shift))


def fit(sample: pd.DataFrame, epochs: int = 6, batch: int = 32, seed: int = 7) -> ByteNetwork:
    """Fit on rows of (text, label, weight); a fifth of them only calibrates the probability.

    Filters start as windows of the sample's own texts. Each step follows the gradient through the positions of the largest
    responses, so it touches only as many windows as there are chunks and filters.
    """
    rng = np.random.default_rng(seed)
    texts, y, weight = sample["text"].tolist(), sample["label"].to_numpy(float), sample["weight"].to_numpy(float)
    net = ByteNetwork(np.zeros((WIDTH, 256, FILTERS), "f4"), np.full(FILTERS, -1.0), np.zeros(FILTERS))
    if len(set(y)) < 2:
        net.bias = 40.0 if y.sum() else 0.0
        return net
    net.filters += rng.normal(0, 0.05, net.filters.shape).astype("f4")
    by_label = [np.flatnonzero(y == v) for v in (0, 1)]
    for k in range(FILTERS):
        raw = texts[rng.choice(by_label[k % 2])].encode().ljust(WIDTH)
        at = rng.integers(0, len(raw) - WIDTH + 1)
        net.filters[np.arange(WIDTH), list(raw[at : at + WIDTH]), k] += 0.3
    net.mix = rng.normal(0, 0.1, FILTERS) + np.where(np.arange(FILTERS) % 2, 0.3, -0.3)
    fitted = np.arange(len(texts)) % 5 != 0
    order = np.flatnonzero(fitted)
    balance = np.where(y == 1, 0.5 / max(y[order].sum(), 1), 0.5 / max((1 - y[order]).sum(), 1)) * len(order)
    steps = Adam(net.filters.shape, 0.02), Adam(FILTERS, 0.02), Adam(FILTERS, 0.02), Adam(1, 0.02)
    bias = np.zeros(1)
    for _ in range(epochs):
        rng.shuffle(order)
        for first in range(0, len(order), batch):
            slopes = np.zeros(net.filters.shape), np.zeros(FILTERS), np.zeros(FILTERS), np.zeros(1)
            for i in order[first : first + batch]:
                data, best, spots = net.chunks(texts[i], where=True)
                bent = np.tanh(best + net.offsets)
                error = balance[i] * float(sigmoid((bent @ net.mix).mean() + bias[0]) - y[i]) / batch
                back = error / len(best) * net.mix * (1 - bent * bent)
                for j in range(WIDTH):
                    np.add.at(slopes[0][j], (data[spots + j], np.arange(FILTERS)), back)
                slopes[1][:] += back.sum(0)
                slopes[2][:] += error * bent.mean(0)
                slopes[3][0] += error
            for step, values, slope in zip(steps, (net.filters, net.offsets, net.mix, bias), slopes, strict=True):
                step.step(values, slope)
    net.bias = float(bias[0])
    rest = np.flatnonzero(~fitted) if len(set(y[~fitted])) == 2 else np.arange(len(y))
    net.slope, net.shift = calibrate(np.array([net.raw_score(texts[i]) for i in rest]), y[rest], weight[rest])
    return net


def probability(text: Column | str, net: ByteNetwork) -> Column:
    """Probability that a text is of high quality; null counts as an empty text, which the network scores as well."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.score(t or "") for t in texts], dtype=float)

    return score(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents whose labels are never learnt from."""
    return remainder(doc_id, 4) == 2


def fitted(spark: SparkSession, tables: str, max_rows: int = 6000) -> ByteNetwork:
    """The network of a folder's labelled documents that aren't held out, of which at most ``max_rows`` are used."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return fit(labelled_sample(documents, labels, "quality", ~held_out(), max_rows=max_rows))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = documents.select("doc_id", probability("text", fitted(spark, tables)).alias("score"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= HIGH_FROM).cast("int").alias("predicted")
    )

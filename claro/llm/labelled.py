"""Bounded samples of labelled documents, from which the classifiers of this package are fitted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column | str, modulus: int) -> Column:
    """CRC-32 of the document id written as text, modulo ``modulus``: a split that stays when documents are added.

    A null id gives -1, so it is in no class of the split.
    """
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text) % modulus, F.lit(-1))


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    allowed: Column | None = None,
    max_rows: int = 5000,
    max_chars: int = 50_000,
) -> pd.DataFrame:
    """At most ``max_rows`` labelled documents as (text, label, weight), half of each label where there are as many.

    The documents with the smallest hashes of their ids are taken, so a rerun takes the same ones. Weights restore the
    shares that the labels have in the whole table. Texts over ``max_chars`` characters are left out of the sample, which
    bounds what the driver receives. Null ids, labels and texts take no part; of repeated labels the largest counts, and
    of repeated documents the first text in order.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if allowed is not None:
        known = known.where(allowed)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    taken = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
        for value in (0, 1)
    ]
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    sample = (
        texts.join(F.broadcast(taken[0].unionAll(taken[1])), "doc_id")  # max_rows rows at most
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("label").alias("label"))
        .toArrow()
        .to_pandas()
        .sort_values("doc_id", ignore_index=True)
    )
    found = sample["label"].value_counts().to_dict()
    whole = sum(totals.values())
    sample["weight"] = [totals[v] / whole / found[v] for v in sample["label"]]
    return sample[["text", "label", "weight"]]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z, np.float64)))


def calibrate(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling with smoothed targets)."""
    up, down = labels.sum(), (1 - labels).sum()
    if not up or not down:
        return 1.0, 0.0
    target = np.where(labels == 1, (up + 1) / (up + 2), 1 / (down + 2))
    weights = weights / weights.sum()
    x = np.stack([scores, np.ones_like(scores)], 1)
    fit = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = sigmoid(x @ fit)
        slope = x.T @ (weights * (p - target)) + 1e-6 * fit
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit = fit - step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
    return float(fit[0]), float(fit[1])


class Adam:
    """Gradient steps with a step size of its own for each weight."""

    def __init__(self, shape: tuple[int, ...] | int, rate: float) -> None:
        self.rate, self.rounds = rate, 0
        self.mean, self.square = np.zeros(shape), np.zeros(shape)

    def step(self, weights: np.ndarray, slope: np.ndarray) -> None:
        self.rounds += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        scale = self.rate * np.sqrt(1 - 0.99**self.rounds) / (1 - 0.9**self.rounds)
        weights -= scale * self.mean / (np.sqrt(self.square) + 1e-8)

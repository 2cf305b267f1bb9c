"""Hard negatives: for an anchor and each of its nearest vectors of the same label, the vectors of other labels that score
almost as high.

A few reference directions are chosen once, and every vector keeps its angles to them. By the triangle inequality the angle
between two vectors lies between the difference and the sum of their angles to a reference, which bounds their cosine and,
times their norms, their inner product. Each anchor looks for scores in windows: above its nearest positives so far, then
just below each positive. Vectors lie in slices of similar angles, and only slices whose bounds overlap a window are scored,
in whole numbers. Bounds are widened by more than rounding can move them, so no vector is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claro.sources.storage import require_checkpoint_dir

REFERENCES, SAMPLE = 16, 4096  # directions, and vectors that they are chosen from
ANCHORS, SMALLEST, LARGEST, BLOCKS = 16_384, 2048, 65_536, 64  # anchors of a block; bounds and number of other blocks
SLICE, ROWS = 64, 512  # vectors bounded together, and anchors scored at once
NONE, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
BLOCK = "block long, ids array<long>, labels array<long>, vectors binary, kind string"


def whole(embedding: Column | str, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has null or non-finite components."""
    column = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def packed(vectors: list[np.ndarray]) -> tuple[bytes, str]:
    """Vectors as a matrix of the smallest whole numbers that hold them, shorter ones filled up with zeros."""
    width = max(map(len, vectors))
    matrix = np.array([np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(len(vectors), width)
    kind = next(k for k in ("<i2", "<i4", "<i8") if not matrix.size or (np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max))
    return matrix.astype(kind).tobytes(), kind


def blocks(rows: DataFrame, count: int) -> DataFrame:
    """Rows (vec_id, label, vector) in ``count`` blocks, each a row of its own."""

    def gathered(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        vectors, kind = packed(part["vector"].to_list())
        return pd.DataFrame({"block": [key[0]], "ids": [part["vec_id"].to_numpy()], "labels": [part["label"].to_numpy()], "vectors": [vectors], "kind": [kind]})

    numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(count)))
    return numbered.groupBy("block").applyInPandas(gathered, BLOCK)


def matrix(vectors: bytes, kind: str, rows: int, width: int = 0) -> np.ndarray:
    own = np.frombuffer(vectors, kind).reshape(rows, -1).astype(np.int64)
    return np.pad(own, ((0, 0), (0, max(0, width - own.shape[1]))))


def directions(sample: np.ndarray, count: int = REFERENCES, rounds: int = 5) -> np.ndarray:
    """Unit vectors through the middle of groups of the sample, as rows."""
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    unit = (sample / np.maximum(norms, 1e-300))[norms[:, 0] > 0]
    middle = unit[np.linspace(0, len(unit) - 1, min(count, len(unit)), dtype=int)] if len(unit) else unit
    for _ in range(rounds if len(unit) else 0):
        nearest = (unit @ middle.T).argmax(1)
        sums = np.stack([unit[nearest == i].sum(0) for i in range(len(middle))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        middle = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), middle)
    return middle


@dataclass
class Vectors:
    """Vectors with their ids, labels, norms and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray) -> Vectors:
        width = min(vectors.shape[1], references.shape[1])
        real = vectors.astype(float)
        norms = np.linalg.norm(real, axis=1)
        cosines = real[:, :width] @ references[:, :width].T / np.maximum(norms, 1e-300)[:, None]
        return cls(np.asarray(ids, np.int64), np.asarray(labels, np.int64), vectors, norms, np.arccos(np.clip(cosines, -1, 1)))

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.vectors[rows], self.norms[rows], self.angles[rows])

    def sorted(self) -> Vectors:
        """By label, nearest reference and angle to it, so that neighbours have similar angles."""
        if not self.angles.shape[1]:
            return self
        nearest = self.angles.argmin(1)
        return self.take(np.lexsort((self.angles.min(1), nearest, self.labels)))


def bounds(anchors: Vectors, others: Vectors, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any vector of each slice."""
    low, high = np.zeros((len(anchors.ids), len(starts))), np.full((len(anchors.ids), len(starts)), np.pi)
    for own, other in zip(anchors.angles.T[:, :, None], others.angles.T, strict=True):
        least, most = np.minimum.reduceat(other, starts), np.maximum.reduceat(other, starts)
        low = np.maximum(low, np.maximum(least - own, own - most))
        high = np.minimum(high, np.minimum(own + most, 2 * np.pi - own - least))
    nearest, farthest = np.cos(np.maximum(low - ANGLE_SLACK, 0)), np.cos(np.minimum(high + ANGLE_SLACK, np.pi))
    short, long = (anchors.norms[:, None] * f.reduceat(others.norms, starts) for f in (np.minimum, np.maximum))
    slack = SCORE_SLACK * long + 1
    return np.minimum(farthest * short, farthest * long) - slack, np.maximum(nearest * short, nearest * long) + slack


def scored(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; one beyond 64 bits becomes the nearest that fits."""
    if float(np.abs(anchors).max(initial=0)) * float(np.abs(others).max(initial=0)) * anchors.shape[1] < 2**53:
        return (anchors.astype(float) @ others.T.astype(float)).astype(np.int64)
    return np.clip(anchors.astype(object) @ others.T.astype(object), NONE + 1, MOST).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores, of equal ones those with smaller ids; ``NONE`` is no score."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
        rows, columns = np.nonzero((scores >= least) & (scores > NONE))
    else:
        rows, columns = np.nonzero(scores > NONE)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def search(anchors: Vectors, others: Vectors, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """(anchors' numbers, window, ids, scores): in each window of scores from ``low`` to ``high``, an anchor's k best vectors.

    ``others`` are sorted; they have the anchor's label if ``same``, else another one. A row with the anchor's id is never
    found.
    """
    starts = np.arange(0, len(others.ids), SLICE)
    ends = np.append(starts[1:], len(others.ids))
    first, last = others.labels[starts], others.labels[ends - 1]
    for at in range(0, len(anchors.ids), ROWS):
        some = anchors.take(slice(at, at + ROWS))
        lows, highs = low[at : at + ROWS], high[at : at + ROWS]
        label = some.labels[:, None]
        least, most = bounds(some, others, starts)
        wanted = (label >= first) & (label <= last) if same else (label != first) | (label != last)
        filled = lows <= highs
        wanted &= (most >= np.where(filled, lows, MOST).min(1)[:, None]) & (least <= np.where(filled, highs, NONE).max(1)[:, None])
        if same:  # a slice of k others and perhaps the anchor has k scores of its lower bound or more
            sure = (label == first) & (label == last) & (ends - starts > k)
            wanted &= most >= np.where(sure, least, -np.inf).max(1)[:, None]
        scores = np.full((len(some.ids), len(others.ids)), NONE)
        for number in np.flatnonzero(wanted.any(0)).tolist():
            rows, part = np.flatnonzero(wanted[:, number]), slice(starts[number], ends[number])
            scores[rows, part] = scored(some.vectors[rows], others.vectors[part])
        scores[(some.ids[:, None] == others.ids) | ((label == others.labels) != same)] = NONE
        for window in range(low.shape[1]):
            inside = np.where((scores >= lows[:, [window]]) & (scores <= highs[:, [window]]), scores, NONE)
            rows, columns = best(inside, others.ids, k)
            yield at + rows, window, others.ids[columns], scores[rows, columns]


FOUND = "anchors long, place int, window int, vec_id long, score long"


def found(anchors: DataFrame, others: DataFrame, references: np.ndarray, same: bool, k: int) -> DataFrame:
    """The k best vectors in every window of every anchor, with their rank; blocks of anchors meet all blocks of vectors.

    ``windows`` of a block of anchors lists (place, window, low, high); a null list is one unbounded window for each anchor.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                width = max(len(row.vectors) // len(row.ids) // int(row.kind[-1]), len(row.a_vectors) // len(row.a_ids) // int(row.a_kind[-1]))
                asked = Vectors.of(row.a_ids, row.a_labels, matrix(row.a_vectors, row.a_kind, len(row.a_ids), width), references)
                held = Vectors.of(row.ids, row.labels, matrix(row.vectors, row.kind, len(row.ids), width), references).sorted()
                if row.windows is None:
                    low, high = np.full((len(asked.ids), 1), NONE + 1), np.full((len(asked.ids), 1), MOST)
                else:
                    place, window, lowest, highest = (np.array([w[f] for w in row.windows], np.int64) for f in ("place", "window", "low", "high"))
                    low, high = np.full((len(asked.ids), window.max() + 1), MOST), np.full((len(asked.ids), window.max() + 1), NONE)
                    low[place, window], high[place, window] = lowest, highest
                for places, window, ids, scores in search(asked, held, low, high, same, k):
                    yield pd.DataFrame({"anchors": row.anchors, "place": places, "window": window, "vec_id": ids, "score": scores})

    asked = anchors.select(F.col("block").alias("anchors"), "windows", *(F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "kind")))
    numbers = anchors.select(F.col("block").alias("anchors"))  # one for each ANCHORS anchors
    grid = others.join(F.broadcast(numbers)).join(asked.hint("shuffle_hash"), "anchors").repartition("anchors", "block")
    rank = F.row_number().over(Window.partitionBy("anchors", "place", "window").orderBy(F.desc("score"), "vec_id"))
    return grid.mapInPandas(searched, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels that score 50 to 95 percent of the positive.

    ``vectors`` has vec_id, label and vector (an array of whole numbers); rows with a null in any of them take no part and
    other columns are not read. An anchor's positives are its best rows of the same label, other than rows of its own id.
    Equal scores go by vec_id, and scores beyond 64 bits count as the largest that fit. Repeated rows count again, except as anchors. Positives below zero have no negatives.
    """
    spark = vectors.sparkSession
    require_checkpoint_dir(spark)
    rows = vectors.select(*(F.col(c).cast("long").alias(c) for c in ("vec_id", "label")), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    anchor_rows = rows.where(is_anchor).distinct()
    total, asked = rows.count(), anchor_rows.count()
    size = min(max(total // BLOCKS, SMALLEST), LARGEST)
    others = blocks(rows, -(-total // size) or 1).checkpoint()
    anchors = blocks(anchor_rows, -(-asked // ANCHORS) or 1).checkpoint()
    sample = rows.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(SAMPLE).select("vector").toArrow().column(0).to_pylist()
    taken = packed(sample or [np.zeros(0)])
    references = directions(matrix(*taken, max(1, len(sample))).astype(float))

    near = found(anchors.withColumn("windows", F.lit(None)), others, references, True, positives).checkpoint()
    half = F.expr("score div 2 + score % 2")
    most = F.expr("score div 20 * 19 + score % 20 * 19 div 20")
    window = F.struct("place", (F.col("rank") - 1).alias("window"), half.alias("low"), most.alias("high"))
    windows = near.where("score >= 0").groupBy(F.col("anchors").alias("block")).agg(F.collect_list(window).alias("windows"))  # positives * ANCHORS at most
    hard = found(anchors.join(windows, "block"), others, references, False, negatives)
    named = anchors.select(F.col("block").alias("anchors"), F.posexplode("ids").alias("place", "anchor_id"))
    pairs = near.select("anchors", "place", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    mined = hard.join(pairs, ["anchors", "place", "window"]).join(named, ["anchors", "place"])
    return mined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh has its label moved on by one, which no model may rely on."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole("embedding", 256).alias("vector")), F.col("vec_id") % 50 == 0)

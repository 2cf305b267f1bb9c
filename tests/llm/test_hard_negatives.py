"""Hard negatives against all scores of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from claro.llm import hard_negatives

VECTORS = "vec_id long, label long, vector array<long>, rank string"


def plain(rows: list[tuple], positives: int = 5, negatives: int = 3) -> list[tuple]:
    rows = [r[:3] for r in rows if None not in r[:3]]
    found = []
    for anchor, label, vector in {(i, l, tuple(v)) for i, l, v in rows if i % 50 == 0}:
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, l) for i, l, v in rows if i != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and 50 * -high <= 100 * -s[0] <= 95 * -high][:negatives]
            found += [(anchor, positive, k, i, -high, -s) for k, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 10**6, 3 * 10**7])
def test_equal_to_all_scores(spark, size):
    draw = np.random.default_rng(3)
    middles = draw.integers(-50, 50, (40, 6))
    made = (middles[draw.integers(0, 40, 900)] + draw.integers(-6, 6, (900, 6))) * size
    rows = [(i, int(draw.integers(0, 4)), v.tolist(), None) for i, v in enumerate(made)]
    rows += [rows[3], rows[100], rows[100], (100, 2, rows[7][2], "x"), (None, 1, [1] * 6, ""), (5000, None, [1] * 6, ""), (5001, 1, None, "")]
    rows += [(5050, 1, [], ""), (5100, 1, [0] * 6, ""), (5150, 2, [3], "")]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.hard_negatives(vectors, vectors.vec_id % 50 == 0).collect()
    assert sorted(tuple(r) for r in got) == plain(rows)
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.vec_id % 50 == 0).count() == 0


def test_bounds_hold_and_slices_of_other_angles_are_left_out():
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(8, 32)) * 100
    made = np.floor(middles[draw.integers(0, 8, 4000)] + draw.normal(size=(4000, 32)) * 5).astype(np.int64)
    references = hard_negatives.directions(made[:500].astype(float))
    every = hard_negatives.Vectors.of(np.arange(4000), np.zeros(4000), made, references).sorted()
    asked, starts = every.take(slice(0, 4000, 100)), np.arange(0, 4000, hard_negatives.SLICE)
    low, high = hard_negatives.bounds(asked, every, starts)
    scores = asked.vectors @ every.vectors.T
    assert (low <= np.minimum.reduceat(scores, starts, axis=1)).all() and (high >= np.maximum.reduceat(scores, starts, axis=1)).all()
    assert (high < 0.9 * np.square(asked.norms)[:, None]).mean() > 0.5  # so most slices can't hold what is almost as near


def test_embeddings(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    rows = [(i, (l + 1) % 10 if i % 7 == 0 else l, np.floor(np.array(v, float) * 256).astype(int).tolist()) for i, l, v in rows]
    assert sorted(tuple(r) for r in hard_negatives.mined_negatives(spark, small).collect()) == plain(rows)

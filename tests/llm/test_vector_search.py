"""Nearest vectors against all scores of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from claro.llm import vector_search


def plain(rows: list[tuple], k: int) -> list[tuple]:
    rows = [r for r in rows if None not in r]
    found = []
    for query, vector in {(i, tuple(v)) for i, v in rows if i % 20 == 0}:
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i) for i, v in rows if i != query)
        found += [(query, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 10**6, 10**7])
def test_equal_to_all_scores(spark, size, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 100)
    made = np.random.default_rng(5).integers(-90, 90, (400, 8)) * size
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [rows[7], rows[7], rows[40], (60, rows[3][1]), (None, [1] * 8), (500, None), (520, []), (540, [3]), (541, [2] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").where("vec_id is not null and vector is not null")
    got = vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 5)
    assert vector_search.top_k(vectors.limit(0), vectors).count() == 0


def test_few_exact_vectors_are_read(spark):
    made = np.floor(np.random.default_rng(6).normal(size=(20_000, 32)) * 64).astype(int)
    rows = spark.createDataFrame([(i, i, v.tolist()) for i, v in enumerate(made)], "row long, vec_id long, vector array<long>").checkpoint()
    queries = rows.where("vec_id % 1000 = 0")
    assert 20 * 20 <= vector_search.candidates_left(queries, rows, 20).count() <= 20 * 40


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (None, [1.0, 1.0]), (1, [0.5, -0.5])]
    got = vector_search.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in got] == [(1, [32, -32])] * 2


def test_embeddings(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(i, np.floor(np.array(v, float) * 64).astype(int).tolist()) for i, v in rows]
    assert sorted(tuple(r) for r in vector_search.nearest_vectors(spark, small).collect()) == plain(rows, 20)

"""Exact nearest vectors by inner product, with vector-approximation files.

Every component of a vector is quantised to one of 256 cells, so the approximation takes a byte where the vector takes
eight. Only approximations travel to the blocks of queries. There each candidate's score gets a lower and an upper bound,
and a candidate stays while its upper bound reaches the kth best lower bound: first within its block, then over all blocks.
Exact vectors are read for those that are left, which are hardly more than the k results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claro.llm.hard_negatives import matrix, packed, scored, whole
from claro.sources.storage import require_checkpoint_dir

QUERIES, CANDIDATES = 16_384, 8192  # rows of a block
CELLS = 256
ROWS = 256  # queries bounded at once
SLACK = 1e-9  # more than rounding can move a bound, in proportion to the largest score possible


def usable(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) of each component x.

    Null ids, null vectors and vectors with null or non-finite components take no part. Repeated rows stay.
    """
    return vectors.select("vec_id", whole("embedding", scale).alias("vector")).where("vec_id is not null and vector is not null")


def approximated(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of a matrix of whole numbers, and the least value and the width of each column's cells."""
    low, high = (f(vectors, axis=0).astype(object) for f in (np.min, np.max))  # their difference may pass 64 bits
    width = np.array([(b - a) // CELLS + 1 for a, b in zip(low, high, strict=True)], object)
    if vectors.size and max(abs(low).max(), abs(high).max()) < 1 << 61:
        low, width = low.astype(np.int64), width.astype(np.int64)
        return ((vectors - low) // width).astype(np.uint8), low.astype(float), width.astype(float)
    return ((vectors.astype(object) - low) // width).astype(np.uint8), low.astype(float), width.astype(float)


def near(queries: np.ndarray, query_ids: np.ndarray, corners: np.ndarray, width: np.ndarray, ids: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Candidates that may be among a query's k best: numbers of query and candidate, lower and upper bound of the score.

    A candidate's components lie between its corner and ``width`` above it. Candidates with the query's id are left out.
    """
    largest = np.abs(corners).max(0, initial=0) + width
    for at in range(0, len(queries), ROWS):
        own = queries[at : at + ROWS].astype(float)
        slack = SLACK * (np.abs(own) @ largest) + 1
        below, above = np.minimum(own, 0) @ width - slack, np.maximum(own, 0) @ width + slack
        base = own @ corners.T
        base[query_ids[at : at + ROWS, None] == ids] = -np.inf
        kth = np.partition(base, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        rows, columns = np.nonzero((base + above[:, None] >= (kth + below)[:, None]) & (base > -np.inf))
        found = base[rows, columns]
        yield pd.DataFrame({"query": at + rows, "candidate": columns, "low": found + below[rows], "high": found + above[rows]})


def candidates_left(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query, candidate) row numbers of the candidates whose exact vectors are needed; of rows (row, vec_id, vector)."""

    def exact(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        vectors, kind = packed(part["vector"].to_list())
        return pd.DataFrame({"asked": [key[0]], "q_rows": [part["row"].to_numpy()], "q_ids": [part["vec_id"].to_numpy()], "q_vectors": [vectors], "q_kind": [kind]})

    def cells(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        own, low, width = approximated(matrix(*packed(part["vector"].to_list()), len(part)))
        return pd.DataFrame({"block": [key[0]], "rows": [part["row"].to_numpy()], "ids": [part["vec_id"].to_numpy()], "cells": [own.tobytes()], "low": [low], "width": [width]})

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                corners = np.frombuffer(r.cells, np.uint8).reshape(len(r.ids), -1) * np.asarray(r.width, float) + np.asarray(r.low, float)
                asked, width = matrix(r.q_vectors, r.q_kind, len(r.q_ids), corners.shape[1]), np.asarray(r.width, float) - 1
                if asked.shape[1] > corners.shape[1]:
                    missing = asked.shape[1] - corners.shape[1]
                    corners, width = np.pad(corners, ((0, 0), (0, missing))), np.pad(width, (0, missing))
                for found in near(asked, np.asarray(r.q_ids), corners, width, np.asarray(r.ids), k):
                    yield found.assign(query=np.asarray(r.q_rows)[found["query"]], candidate=np.asarray(r.rows)[found["candidate"]])

    asked, held = (-(-df.count() // size) or 1 for df, size in ((queries, QUERIES), (candidates, CANDIDATES)))
    left = queries.groupBy(F.pmod(F.xxhash64("row"), F.lit(asked)).alias("asked")).applyInPandas(
        exact, "asked long, q_rows array<long>, q_ids array<long>, q_vectors binary, q_kind string"
    )
    right = candidates.groupBy(F.pmod(F.xxhash64("row"), F.lit(held)).alias("block")).applyInPandas(
        cells, "block long, rows array<long>, ids array<long>, cells binary, low array<double>, width array<double>"
    )
    every = right.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked - 1)).cast("array<long>")))
    grid = every.join(left.hint("shuffle_hash"), "asked").repartition("asked", "block")
    found = grid.mapInPandas(bounded, "query long, candidate long, low double, high double").checkpoint()
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("low")))
    kth = found.withColumn("place", place).where(F.col("place") == k).select("query", F.col("low").alias("least"))
    return found.join(kth, "query", "left").where(F.coalesce(F.col("high") >= F.col("least"), F.lit(True))).select("query", "candidate")


def product(left: str, right: str) -> Column:
    """Inner product of two columns of whole vectors, the shorter one filled up with zeros."""

    @F.pandas_udf("long")
    def multiplied(one: pd.Series, two: pd.Series) -> pd.Series:
        width = [min(len(a), len(b)) for a, b in zip(one, two, strict=True)]
        return pd.Series([int(scored(a[None, :n], b[None, :n])[0, 0]) for a, b, n in zip(one, two, width, strict=True)], dtype="int64")

    return multiplied(left, right)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k candidates with the highest inner products, of rows (vec_id, vector).

    On a tie the smaller id is better. Rows with the query's id are no candidates for it. Repeated candidates all count,
    repeated queries are asked once. A score beyond 64 bits is the nearest that fits.
    """
    require_checkpoint_dir(queries.sparkSession)
    asked, held = (df.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).checkpoint() for df in (queries.distinct(), candidates))
    pairs = candidates_left(asked, held, k)
    exact = pairs.join(held.withColumnRenamed("row", "candidate"), "candidate").join(
        asked.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query"
    )
    told = exact.select("query", "query_id", "vec_id", product("asked", "vector").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return told.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = usable(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)

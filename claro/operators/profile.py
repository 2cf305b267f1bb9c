"""Column profiles and category counts (facets).

All per-column statistics of a base are computed in one aggregate over the scan (a wide row), then turned into one
row per column with ``inline``; the base is read once whatever its width. Distinct counts are exact up to
:data:`EXACT_DISTINCT_LIMIT` rows and HyperLogLog++ estimates above, as a profile of a very large base should be.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claro.functions.numbers import num
from claro.functions.text import col, fold_search, trim_ws
from claro.operators.filters import filter_condition, require_columns, search_term
from claro.operators.ordering import rank_rows, rank_small
from claro.sources.tables import spread

EXACT_DISTINCT_LIMIT = 2_000_000
# Relative standard deviation of the estimate; 1 % keeps the error of every column well inside 5 %.
APPROX_RSD = 0.01
NUMERIC_SHARE = 0.95


def unpivot(df: DataFrame) -> DataFrame:
    """Long form of a base: one ``(ordinal, valor)`` row per cell, ``ordinal`` the 1-based column position."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), col(c).cast("string").alias("valor")) for i, c in enumerate(df.columns)])
    return df.select(F.inline(cells))


def column_list(df: DataFrame) -> DataFrame:
    """``(ordinal, coluna)`` for every column of ``df``: as many rows as the schema is wide."""
    return df.sparkSession.createDataFrame(list(enumerate(df.columns, start=1)), "ordinal int, coluna string")


def with_every_column(df: DataFrame, stats_df: DataFrame, keys: list[str]) -> DataFrame:
    """``stats_df`` (keyed by ``ordinal``) with ``coluna`` and a row for every column of ``df``, even an empty one.

    The column list is schema-sized, so it is broadcast.
    """
    return F.broadcast(column_list(df)).join(stats_df, "ordinal", "left").select("coluna", "ordinal", *keys)


def cell_counts(df: DataFrame) -> DataFrame:
    """``(ordinal, valor, n)``: how many cells of each column hold each value (null included).

    The base is scanned once and unpivoted; map-side partial aggregation collapses repeated values before the shuffle,
    and every later per-value expression (number reading, trimming, rule checks) runs once per distinct value instead
    of once per cell. Generated code stays small however wide the base is.
    """
    return unpivot(spread(df)).groupBy("ordinal", "valor").agg(F.count(F.lit(1)).alias("n"))


def examples(df: DataFrame) -> DataFrame:
    """``(ordinal, exemplo)``: the least filled value of every column, a blank one if it has no other.

    One aggregate over the whole scan. Grouped by column, a least text would have Spark sort every cell of the base.
    """
    texts = [col(c).cast("string") for c in df.columns]
    least = df.agg(*(F.coalesce(F.min(F.when(F.length(trim_ws(t)) > 0, t)), F.min(t)).alias(f"_{i}") for i, t in enumerate(texts, start=1)))
    return least.select(F.inline(F.array(*(F.struct(F.lit(i).alias("ordinal"), F.col(f"_{i}").alias("exemplo")) for i in range(1, len(texts) + 1)))))


def distinct_counts(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column in table order: ``coluna``, ``ordinal``, ``distintos`` (non-null values, exact text)."""
    if approximate:
        counts = unpivot(spread(df)).groupBy("ordinal").agg(F.approx_count_distinct("valor", APPROX_RSD).alias("distintos"))
    else:
        counts = cell_counts(df).groupBy("ordinal").agg(F.count("valor").alias("distintos"))
    out = with_every_column(df, counts, ["distintos"])
    return out.withColumn("distintos", F.coalesce(F.col("distintos"), F.lit(0)).cast("bigint"))


def profile_columns(df: DataFrame, approximate: bool | None = None) -> DataFrame:
    """Profile every column: distinct values, nulls, filled cells, numeric flag and an example value.

    ``approximate`` None decides from the row count (exact up to :data:`EXACT_DISTINCT_LIMIT` rows); on Parquet the
    count is answered from file metadata. Exact profiles are computed from :func:`cell_counts`; approximate ones in one
    pass over the cells with HyperLogLog++ sketches, which never shuffle the distinct values, and one for the examples.
    """
    rows = df.count()
    if approximate is None:
        approximate = rows > EXACT_DISTINCT_LIMIT
    valor = F.col("valor")
    filled = F.length(trim_ws(valor)) > 0
    if approximate:
        stats = unpivot(spread(df)).groupBy("ordinal").agg(
            F.approx_count_distinct(valor, APPROX_RSD).alias("distintos"),
            F.count(valor).alias("naonulos"),
            F.count_if(filled).alias("preenchidos"),
            F.count_if(filled & num(valor).isNotNull()).alias("numericos"),
        ).join(F.broadcast(examples(df)), "ordinal")
    else:
        n = F.col("n")
        stats = cell_counts(df).groupBy("ordinal").agg(
            F.count(valor).alias("distintos"),
            F.sum(F.when(valor.isNotNull(), n)).alias("naonulos"),
            F.sum(F.when(filled, n)).alias("preenchidos"),
            F.sum(F.when(filled & num(valor).isNotNull(), n)).alias("numericos"),
            F.coalesce(F.min(F.when(filled, valor)), F.min(valor)).alias("exemplo"),
        )
    per = with_every_column(df, stats, ["distintos", "naonulos", "preenchidos", "numericos", "exemplo"])
    zero = F.lit(0).cast("bigint")
    preenchidos = F.coalesce(F.col("preenchidos"), zero)
    return per.select(
        "coluna",
        "ordinal",
        F.lit(rows).cast("bigint").alias("registros"),
        F.coalesce(F.col("distintos"), zero).cast("bigint").alias("distintos"),
        (F.lit(rows) - F.coalesce(F.col("naonulos"), zero)).cast("bigint").alias("nulos"),
        ((preenchidos > 0) & (F.coalesce(F.col("numericos"), zero) >= F.lit(NUMERIC_SHARE) * preenchidos)).alias(
            "numerica"
        ),
        "exemplo",
        F.lit(approximate).alias("aproximado"),
        preenchidos.cast("bigint").alias("preenchidos"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``valor``, ``registros`` per value of ``column``; null is a value of its own."""
    require_columns(df, [column])
    return df.groupBy(col(column).alias("valor")).agg(F.count(F.lit(1)).alias("registros"))


def _top_order() -> list[Column]:
    return [F.col("registros").desc(), F.col("valor").asc_nulls_last()]


def top_categories(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values (1..10000): count desc, value asc by code point, null last; with ``ordem``."""
    if not 1 <= k <= 10_000:
        raise ValueError("k must be within 1 and 10000")
    top = value_counts(df, column).orderBy(*_top_order()).limit(k)
    return rank_small(top, _top_order())


def category_counts(
    df: DataFrame,
    column: str,
    filters: Mapping[str, Any] | None = None,
    search: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """Facet one column under the other columns' filters, optionally searched, top values first.

    Rows: ``valor``, ``registros``, ``ordem``, ``total_distintos`` (categories before the limit), ``truncado``.
    """
    if not 1 <= limit <= 10_000:
        raise ValueError("limit must be within 1 and 10000")
    require_columns(df, [column])
    cond = filter_condition(df, filters, skip=column)
    base = df if cond is None else df.filter(cond)
    folded = search_term(search)
    if folded is not None:
        base = base.filter(F.contains(fold_search(col(column)), F.lit(folded)))
    counts = value_counts(base, column)
    top = rank_small(counts.orderBy(*_top_order()).limit(limit), _top_order())
    total = counts.agg(F.count(F.lit(1))).scalar()
    # Rows returned are min(limit, categories), so the answer is cut exactly when there are more than ``limit``.
    return top.withColumn("total_distintos", total).withColumn("truncado", F.col("total_distintos") > F.lit(limit))


def cascade_facets(df: DataFrame, filters: Mapping[str, Any], facets: Sequence[str]) -> DataFrame:
    """Counts per value for several facet columns in one scan, each under every filter except its own.

    Each row is expanded into at most one (facet, value) pair per facet it qualifies for, then a single grouped count
    (with map-side partial aggregation) gives all panels.
    """
    require_columns(df, facets)
    pairs = []
    for facet in facets:
        cond = filter_condition(df, filters, skip=facet)
        pair = F.struct(F.lit(facet).alias("faceta"), col(facet).alias("valor"))
        pairs.append(pair if cond is None else F.when(cond, pair))
    exploded = df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
    return exploded.groupBy(F.col("p.faceta").alias("faceta"), F.col("p.valor").alias("valor")).agg(
        F.count(F.lit(1)).alias("registros")
    )


def count_by(df: DataFrame, key: str, name: str = "registros") -> DataFrame:
    """Rows per value of ``key`` (null is a value) with ``ordem`` by key ascending, null first."""
    require_columns(df, [key])
    counts = df.groupBy(col(key)).agg(F.count(F.lit(1)).alias(name))
    return rank_rows(counts, [col(key).asc_nulls_first()])

"""Projections and filters over saved text bases.

Two filter flavours exist because users meet two behaviours:

* the *local* filter (:func:`filter_in`) matches exact text, treats ``None`` in a value list as IS NULL and an empty
  list as no filter; it becomes ``IN (...) OR IS NULL`` and is pushed down to the Parquet scan;
* the *lenient* live filter (:func:`filter_normalized`) trims and lower-cases both sides and reads a null cell as
  the text ``none``; an empty list matches nothing.

Column names are checked exactly and case-sensitively before any plan is built, because Spark's own resolution is
case-insensitive and would silently accept ``UF`` for ``uf``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claro.functions.text import WHITESPACE, ascii_fold, ascii_fold_text, col, fold_search, fold_text, trim_ws


class UnknownColumnError(KeyError):
    """A requested column is not in the base (names are exact and case-sensitive)."""

    def __init__(self, name: str):
        super().__init__(name)
        self.name = name

    def __str__(self) -> str:
        return f"column not found: {self.name!r}"


def unique_in_order(names: Iterable[str]) -> list[str]:
    seen: set[str] = set()
    out = []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`UnknownColumnError` for the first name that is not exactly a column of ``df``."""
    present = set(df.columns)
    for n in names:
        if n not in present:
            raise UnknownColumnError(n)


def select_strict(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    """Project onto ``columns``: repeats once, order kept, unknown or wrongly cased names rejected; none = all."""
    names = unique_in_order(columns or [])
    if not names:
        return df
    require_columns(df, names)
    return df.select(*[col(n) for n in names])


def select_lenient(df: DataFrame, columns: Iterable[str]) -> tuple[DataFrame, list[str]]:
    """Project onto ``columns``; a name the data lacks becomes a null text column.

    Returns the projection and the names that were missing; callers raise a notice for them only when rows matched.
    """
    present = set(df.columns)
    names = unique_in_order(columns)
    missing = [n for n in names if n not in present]
    cols = [col(n) if n in present else F.lit(None).cast("string").alias(n) for n in names]
    return df.select(*cols), missing


def missing_column_notices(rows: DataFrame, missing: list[str]) -> DataFrame:
    """One notice per column the data lacks, raised only when at least one row was returned."""
    spark = rows.sparkSession
    names = spark.createDataFrame([(m,) for m in missing], "coluna string")
    any_row = rows.limit(1).agg(F.count(F.lit(1))).scalar()
    return names.filter(any_row > 0).select(
        F.format_string("coluna '%s' não encontrada nos dados", "coluna").alias("aviso")
    )


def filter_value_text(value: Any) -> str | None:
    """Filter literal as stored text: booleans ``true``/``false``, numbers their text, None stays None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float, str)):
        return str(value)
    raise TypeError(f"filter values must be scalars, got {type(value).__name__}")


def _as_list(values: Any) -> list[Any]:
    if isinstance(values, (list, tuple, set, frozenset)):
        return list(values)
    return [values]


def in_condition(c: Column, values: Any) -> Column | None:
    """``c IN (values) OR c IS NULL`` (when None is listed); None when the list is empty (no filter)."""
    items = [filter_value_text(v) for v in _as_list(values)]
    if not items:
        return None
    texts = unique_in_order(v for v in items if v is not None)
    conds = []
    if texts:
        conds.append(c.isin(texts))
    if any(v is None for v in items):
        conds.append(c.isNull())
    return reduce(lambda a, b: a | b, conds)


def filter_condition(df: DataFrame, filters: Mapping[str, Any] | None, skip: str | None = None) -> Column | None:
    """AND over columns of the local exact-text rule; ``skip`` leaves one column's filter out (facets)."""
    filters = filters or {}
    require_columns(df, filters.keys())
    conds = [in_condition(col(name), values) for name, values in filters.items() if name != skip]
    conds = [c for c in conds if c is not None]
    return reduce(lambda a, b: a & b, conds) if conds else None


def filter_in(df: DataFrame, filters: Mapping[str, Any] | None, skip: str | None = None) -> DataFrame:
    """Keep rows whose columns hold one of the listed values (None lists IS NULL); see module doc."""
    cond = filter_condition(df, filters, skip)
    return df if cond is None else df.filter(cond)


def _lenient_text(c: Column) -> Column:
    return F.lower(trim_ws(F.coalesce(c, F.lit("None"))))


def _lenient_value(v: Any) -> str:
    return str(v).strip(WHITESPACE).lower()


def lenient_condition(df: DataFrame, filters: Mapping[str, Any]) -> Column | None:
    """Condition of the lenient live filter; a column the data lacks reads as null (the text ``none``)."""
    present = set(df.columns)
    conds = []
    for name, values in filters.items():
        wanted = unique_in_order(_lenient_value(v) for v in _as_list(values))
        cell = _lenient_text(col(name) if name in present else F.lit(None).cast("string"))
        conds.append(cell.isin(wanted) if wanted else F.lit(False))
    return reduce(lambda a, b: a & b, conds) if conds else None


def filter_normalized(df: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
    """Lenient live filter: trimmed, lower-cased on both sides, null read as ``none``, empty list matches nothing."""
    cond = lenient_condition(df, filters)
    return df if cond is None else df.filter(cond)


def search_term(term: str | None) -> str | None:
    """The folded search term, or None when the term is blank (no search)."""
    if term is None:
        return None
    t = term.strip(WHITESPACE)
    return fold_text(t) if t else None


def search_contains(df: DataFrame, column: str, term: str | None) -> DataFrame:
    """Rows whose ``column`` contains ``term`` ignoring case and accents; ``%`` and ``_`` are literal."""
    require_columns(df, [column])
    folded = search_term(term)
    if folded is None:
        return df
    return df.filter(F.contains(fold_search(col(column)), F.lit(folded)))


def search_any_column(
    df: DataFrame, fields: list[str], term: str | None, group_column: str | None = None, group: str | None = None
) -> DataFrame:
    """Catalogue search: folded ``term`` inside the space-joined ``fields``, and folded equality on the group."""
    require_columns(df, fields + ([group_column] if group_column else []))
    out = df
    if group_column and group:
        out = out.filter(ascii_fold(F.coalesce(col(group_column), F.lit(""))) == F.lit(ascii_fold_text(group)))
    if term:
        joined = F.concat_ws(" ", *[F.coalesce(col(f), F.lit("")) for f in fields])
        out = out.filter(F.contains(ascii_fold(joined), F.lit(ascii_fold_text(term))))
    return out


def filters_json(filters: Mapping[str, Any]) -> str:
    """The filters as JSON text, each value a list, in request order."""
    return json.dumps(
        {k: [filter_value_text(v) for v in _as_list(vals)] for k, vals in filters.items()}, ensure_ascii=False
    )

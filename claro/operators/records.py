"""Record-level operators for landed reads: identity and first copies, flattening to dotted names, column lists and
column-name repair.

Flattening walks a JSON object depth-first in body order, to any depth: nested objects become ``parent.child`` names, an
empty object yields nothing, a list is one leaf holding its compact JSON text, JSON null a leaf with a null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claro.functions.json_values import leaves_udf
from claro.functions.text import trim_ws

BLANK_NAME = "sem_nome"


def first_copies(records: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """The earliest copy of each distinct record per read, and how many copies the read holds.

    ``records`` has ``run_id``, ``page_no``, ``pos``, ``record`` and ``fp`` (fingerprint). One aggregate keyed by
    (run, fingerprint): ``min`` of ``(page_no, pos, record)`` picks the first copy with its text, ``count`` the copies.
    Map-side partial aggregation collapses a record repeated on every page before the shuffle, so a hot record does not
    make a hot task.
    """
    return records.groupBy(*keys, "fp").agg(
        F.min(F.struct("page_no", "pos", "record")).alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(*keys, "fp", "_first.page_no", "_first.pos", "_first.record", "copies")


def record_leaves(record: Column) -> Column:
    """Leaves of a JSON record as ``array<struct<name, value, kind, idx>>`` in first-appearance order.

    ``value`` is text: strings as they are, ``true``/``false``, numbers as JSON text, lists as compact JSON, null for
    JSON null. When two leaves get the same name, the later one's value wins at the earlier one's place.
    """
    return leaves_udf()(record)


def explode_leaves(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per leaf: ``keep`` columns, ``name``, ``value``, ``kind`` and ``idx`` (position in the record)."""
    return records.select(*keep, F.inline(record_leaves(F.col("record"))))


def column_order(leaves: DataFrame, group: str = "run_id", order: tuple[str, ...] = ("page_no", "pos")) -> DataFrame:
    """Per ``group``: distinct names ordered by first appearance (``order`` columns, then place in the record).

    The first appearance is one grouped ``min`` per (group, name); the ordinal is a window over the distinct names of a
    group, which is as small as the schema.
    """
    firsts = leaves.groupBy(group, "name").agg(F.min(F.struct(*order, "idx")).alias("_first"))
    w = Window.partitionBy(group).orderBy("_first")
    return firsts.select(group, F.row_number().over(w).cast("int").alias("ordinal"), "name")


def _resolve(name: Column, taken: Column) -> Column:
    base = F.when(F.length(trim_ws(name)) == 0, F.lit(BLANK_NAME)).otherwise(name)
    lowered = F.transform(taken, lambda t: F.lower(t))
    free = F.filter(
        F.sequence(F.lit(2), F.size(taken) + 2),
        lambda k: ~F.array_contains(lowered, F.lower(F.concat(base, F.lit("_"), k.cast("string")))),
    )
    suffixed = F.concat(base, F.lit("_"), F.element_at(free, 1).cast("string"))
    return F.when(F.array_contains(lowered, F.lower(base)), suffixed).otherwise(base)


def repair_names(columns: DataFrame, group: str = "run_id") -> DataFrame:
    """Final, usable names: blank → ``sem_nome``; a name whose lower case is taken gets ``_2``, ``_3`` ...

    ``columns`` has ``group``, ``ordinal``, ``name``. The names of one group (a schema's worth) are folded in ordinal
    order with ``aggregate``; the result has ``group``, ``ordinal``, ``original``, ``final``, ``renamed``.
    """
    listed = columns.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("ordinal", "name"))).alias("_cols"))
    finals = F.aggregate(
        F.col("_cols"),
        F.array().cast("array<string>"),
        lambda acc, c: F.concat(acc, F.array(_resolve(c["name"], acc))),
    )
    paired = listed.select(
        group,
        F.arrays_zip(F.col("_cols"), finals.alias("finals")).alias("_z"),
    )
    out = paired.select(group, F.inline("_z")).select(
        group,
        F.col("_cols.ordinal").alias("ordinal"),
        F.col("_cols.name").alias("original"),
        F.col("finals").alias("final"),
    )
    return out.withColumn("renamed", F.col("final") != F.col("original"))

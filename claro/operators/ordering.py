"""Positions in a total order, computed without moving all rows into one task.

``row_number().over(Window.orderBy(...))`` with no partition key sends every row to a single task. Here the rows are
range-partitioned and sorted by Spark, each partition counts its rows, the (tiny, one row per partition) counts become
offsets, and the offsets are broadcast back: the position is ``offset + index within partition``. The sorted rows are
checkpointed first: sorting them anew could cut the partitions elsewhere, and the offsets would no longer fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claro.sources.storage import require_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the lower 33 bits


def rank_rows(df: DataFrame, order: list[Column], name: str = "ordem") -> DataFrame:
    """Add ``name`` = 1-based position of each row when sorted by ``order``.

    ``order`` must be a total order (ties broken down to unique keys) for the positions to be deterministic.
    """
    require_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is bounded by the partition count, not by the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("int")
    )
    return ranked.drop("_rid", "_part", "_idx", "_off")


def rank_small(df: DataFrame, order: list[Column], name: str = "ordem") -> DataFrame:
    """Positions for a result already bounded by a limit (a top-k answer): a plain window is fine there."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))

"""Connected components of a graph given as links, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the links (a, b); a component is named by its smallest node.

    Every round links each node's larger neighbours to its smallest neighbour, then each node's smaller neighbours to the
    smallest of them. This keeps the components and ends with each node linked to the smallest one of its component, after
    a number of rounds that grows with the logarithm of the longest chain. Each round is checkpointed in the shared folder.
    """
    current = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current = current.checkpoint()
    state = None
    while True:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        current = small.select("x.u", "x.v").where("u <> v").distinct().checkpoint()
        then = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if then == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = then

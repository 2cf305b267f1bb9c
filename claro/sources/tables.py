"""Reading saved bases and landed tables.

A saved base stores every column as text. :func:`as_text` gives any DataFrame that shape: nested structs become
dotted columns, lists become compact JSON text, booleans ``true``/``false`` and other values their text, nulls stay
null. Column order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claro.functions.text import quote

DISTINCT_PARTS = 16  # parts for each split of a scan, in which distinct rows are gathered


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than the cluster has task slots.

    A small table stored as one Parquet row group is read by one task; CPU-heavy per-cell work (number parsing,
    profiles, JSON) then runs serially. Large inputs have many splits already, and for them this is a no-op, so it
    never adds a shuffle of a big table.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into the session's shuffle-partition count, for CPU-heavy work that follows.

    Adaptive execution merges small shuffle outputs into a few partitions sized for I/O; before per-row work such as
    flattening JSON that leaves most cores idle. Use it on keys that are unique (or nearly), so it cannot make a hot
    partition; never in front of an aggregate, where it would defeat map-side partial aggregation.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table of which few are equal.

    Rows are dealt out by their whole content first. Otherwise every scan task would gather its own distinct rows, which take
    many times the space of their compressed file, and send nearly all of them on. The number of parts grows with the scan.
    """
    shuffled = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffled, DISTINCT_PARTS * df.rdd.getNumPartitions()), *df.columns).distinct()


def _text_of(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.to_json(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return c.cast("string")


def flatten_columns(df: DataFrame, sep: str = ".") -> list[Column]:
    """Leaf columns of ``df`` as text, structs walked depth-first and named ``parent.child``."""
    out: list[Column] = []

    def walk(prefix: list[str], dtype: T.DataType, ref: Column) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(prefix + [field.name], field.dataType, ref.getField(field.name))
        else:
            out.append(_text_of(ref, dtype).alias(sep.join(prefix)))

    for field in df.schema.fields:
        walk([field.name], field.dataType, F.col(quote(field.name)))
    return out


def as_text(df: DataFrame) -> DataFrame:
    """The all-text form of a table as a saved base holds it (see module doc)."""
    return df.select(*flatten_columns(df))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Open one saved base (a Parquet file or folder) with every column as text, in stored order."""
    return as_text(spark.read.parquet(path))


def union_columns(*dfs: DataFrame) -> DataFrame:
    """Ordered first-seen union of differing schemas; columns a part lacks are null."""
    result = dfs[0]
    for part in dfs[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result

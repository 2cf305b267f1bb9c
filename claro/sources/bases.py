"""Saved bases on storage: ingest newline-delimited JSON as an all-text base, repair column names, publish a base with
its manifest, and list the bases of a folder.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claro.functions.text import WHITESPACE, col, parse_moment
from claro.operators.ordering import rank_rows
from claro.sources.storage import pending_folder, publish_folder

BLANK_NAME = "sem_nome"
EMPTY_NOTICE = "A leitura não trouxe registros; a base não foi gravada."


def ingest_ndjson(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read newline-delimited JSON records with an explicit all-text schema in ``columns`` order.

    Missing keys give nulls and keys outside ``columns`` are ignored; numbers and booleans keep their JSON text, nested
    values their JSON text. No schema inference pass is made over the data.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path).select(*[col(c) for c in columns])


def repaired_names(names: Sequence[str]) -> tuple[list[str], list[str]]:
    """Usable, distinct column names and one notice per renamed column.

    A blank name (empty or white space) becomes ``sem_nome``; a name whose lower case equals an earlier final name gets
    ``_2``, or the first of ``_3``, ``_4`` ... that is free. Works on a schema's names, not on data.
    """
    finals: list[str] = []
    notices: list[str] = []
    for name in names:
        base = BLANK_NAME if name.strip(WHITESPACE) == "" else name
        taken = {f.lower() for f in finals}
        final = base
        k = 2
        while final.lower() in taken:
            final = f"{base}_{k}"
            k += 1
        if final != name:
            notices.append(f"coluna '{name}' renomeada para '{final}'")
        finals.append(final)
    return finals, notices


def repair_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with repaired column names (see :func:`repaired_names`) and the rename notices."""
    finals, notices = repaired_names(df.columns)
    return df.toDF(*finals), notices


def publish(df: DataFrame, path: str, manifest: dict) -> dict:
    """Write ``df`` as a zstd Parquet base at ``path`` and its manifest beside it; publish nothing for zero rows.

    Both are written to a pending folder beside ``path`` and appear there in one rename, so a stopped call leaves nothing in
    the way of the next one. A base that has been published is never replaced. Returns the manifest as written, with ``registros`` and the publishing time, or with a notice when nothing was
    published.
    """
    if df.isEmpty():
        return {**manifest, "registros": 0, "avisos": list(manifest.get("avisos", [])) + [EMPTY_NOTICE]}
    spark = df.sparkSession
    pending = pending_folder(path)
    df.write.option("compression", "zstd").parquet(f"{pending}/dados")
    written = spark.read.parquet(f"{pending}/dados").count()
    document = {
        **manifest,
        "registros": written,
        "colunas": df.columns,
        "baixado_em": datetime.now(timezone.utc).isoformat(),
    }
    spark.createDataFrame([(json.dumps(document, ensure_ascii=False),)], "value string").coalesce(1).write.text(f"{pending}/manifesto")
    publish_folder(spark, pending, path)
    return document


def folder_registry(spark: SparkSession, root: str, manifests: DataFrame | None = None) -> DataFrame:
    """Bases under ``root`` (one sub-folder each): records, bytes on disk, download time, newest first.

    Sizes and modification times come from the Parquet files' metadata columns, aggregated per base folder; the download
    time is taken from ``manifests`` (``nome``, ``baixado_em``) when given, else the newest file time. Ties are ordered
    by name descending.
    """
    files = spark.read.parquet(f"{root.rstrip('/')}/*/dados").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("mtime"),
    )
    name = F.regexp_extract("file", r"/([^/]+)/dados/[^/]+$", 1)
    per_file = files.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.first("size").alias("size"), F.first("mtime").alias("mtime")
    )
    per_base = per_file.groupBy(name.alias("nome")).agg(
        F.sum("rows").cast("bigint").alias("registros"),
        F.sum("size").cast("bigint").alias("tamanho_bytes"),
        F.max("mtime").alias("arquivo_em"),
    )
    if manifests is not None:
        per_base = per_base.join(manifests.select("nome", "baixado_em"), "nome", "left")
        moment = F.when(F.col("baixado_em").isNotNull(), parse_moment("baixado_em")).otherwise(F.col("arquivo_em"))
    else:
        moment = F.col("arquivo_em")
    listed = per_base.select("nome", "registros", "tamanho_bytes", moment.alias("momento"))
    return rank_rows(listed, [F.col("momento").desc(), F.col("nome").desc()])

"""Jobs over the dataset catalogue, base manifests and saved requests: search, group counts, names and text parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claro.functions import text as tx
from claro.operators import filters as flt
from claro.operators.ordering import rank_rows
from claro.operators.profile import count_by
from claro.sources.storage import save_parts
from claro.sources.tables import read_table

CATALOG = "dataset_catalog"
MANIFESTS = "base_manifests"
REQUESTS = "saved_requests"
NAME_WIDTH = 80


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG)


def search_catalog(
    spark: SparkSession, tables_dir: str, group: str = "assistencia a saude", term: str = "PROCEDIMENTOS"
) -> DataFrame:
    """Datasets of a group whose id, path, group, title or description mention ``term`` (case/accents ignored)."""
    fields = ["dataset_id", "caminho", "grupo", "resumo", "descricao"]
    found = flt.search_any_column(catalog(spark, tables_dir), fields, term, "grupo", group)
    ranked = rank_rows(found, [F.col("grupo").asc_nulls_first(), F.col("caminho").asc_nulls_first(), F.col("dataset_id")])
    return ranked.select("dataset_id", "grupo", "caminho", "ordem")


def catalog_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets per catalogue group as stored, sorted by group."""
    return count_by(catalog(spark, tables_dir), "grupo", "datasets")


def slug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name slug of each dataset title and path slug of its API path."""
    cat = catalog(spark, tables_dir)
    return cat.select(
        "dataset_id",
        F.when(F.col("resumo").isNotNull(), tx.slug("resumo")).alias("slug_resumo"),
        tx.path_slug("caminho").alias("slug_caminho"),
    )


def unique_names(manifests: DataFrame) -> DataFrame:
    """``nome``, ``nome_unico``: slugs of titles made distinct by ``-2``, ``-3`` ... within 80 characters.

    Equal slugs are numbered in ``nome`` order. Manifests are one row per saved base, so the window partitions stay
    as small as the number of bases sharing a title.
    """
    s = tx.cut_slug(tx.slug("titulo"), NAME_WIDTH)
    s = F.when(s.isNull() | (s == ""), F.lit("base")).otherwise(s)
    k = F.row_number().over(Window.partitionBy("_s").orderBy("nome"))
    numbered = manifests.select("nome", s.alias("_s")).withColumn("_k", k)
    suffix = F.concat(F.lit("-"), F.col("_k").cast("string"))
    cut = F.rtrim(F.expr(f"substring(_s, 1, {NAME_WIDTH} - length('-' || _k))"), F.lit("-_"))
    return numbered.select("nome", F.when(F.col("_k") == 1, F.col("_s")).otherwise(F.concat(cut, suffix)).alias("nome_unico"))


def unique_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_names(read_table(spark, tables_dir, MANIFESTS))


def page_limit_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page-size ceiling each dataset states in prose."""
    return catalog(spark, tables_dir).select("dataset_id", tx.max_from_text("descricao_limite").alias("limite"))


def parse_request_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter maps of the saved requests; an item without '=' marks the request invalid."""
    filters, bad = tx.parse_pairs("filtros_texto")
    return read_table(spark, tables_dir, REQUESTS).select("request_id", filters.alias("filtros"), bad.alias("erro"))


def split_request_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column, group and sum lists of the saved requests as clean arrays."""
    req = read_table(spark, tables_dir, REQUESTS)
    return req.select(
        "request_id",
        tx.split_list("colunas_texto").alias("colunas"),
        tx.split_list("agrupar_texto").alias("agrupar"),
        tx.split_list("somar_texto").alias("somar"),
    )


def parse_download_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download time of each manifest as an instant (UTC when no zone; epoch when unreadable)."""
    return read_table(spark, tables_dir, MANIFESTS).select("nome", tx.parse_moment("baixado_em").alias("momento"))


def base_registry(manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(registry, notices)``: saved bases newest first (ties by name desc) and manifests with unreadable filters."""
    listed = manifests.select(
        "nome",
        "dataset",
        "titulo",
        F.col("registros").cast("bigint").alias("registros"),
        F.col("arquivo_bytes").cast("bigint").alias("tamanho_bytes"),
        tx.parse_moment("baixado_em").alias("momento"),
    )
    registry = rank_rows(listed, [F.col("momento").desc(), F.col("nome").desc()])
    notices = manifests.filter(F.col("filtros").isNotNull() & F.try_parse_json("filtros").isNull()).select(
        "nome", F.lit("filtros ilegíveis no manifesto").alias("aviso")
    )
    return registry, notices


def base_registry_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry of saved bases; notices of manifests with unreadable filters are written beside."""
    registry, notices = base_registry(read_table(spark, tables_dir, MANIFESTS))
    save_parts(spark, "base_registry", out_dir, notices=notices)
    return registry


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------------------------------------

CATALOG_GROUP_COUNTS_SQL = """
SELECT grupo, count(*) AS datasets, row_number() OVER (ORDER BY grupo ASC NULLS FIRST) AS ordem
FROM dataset_catalog GROUP BY grupo"""

PAGE_LIMIT_FROM_TEXT_SQL = """
SELECT dataset_id,
       TRY_CAST(nullif(regexp_extract(descricao_limite, '(?i)(?:menor ou igual(?: a)?|m[áa]ximo:?|at[ée])\\s*([0-9]+)', 1), '')
                AS INTEGER) AS limite
FROM dataset_catalog"""

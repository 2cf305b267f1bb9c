"""Export sinks: spreadsheet-friendly CSV, JSON lines with a header document, export manifests and caps.

CSV records are built as text columns by Spark expressions (quote a field exactly when it holds the separator, a
quote, CR or LF; double inner quotes; null and empty give an empty field; nothing is trimmed), so the same records
can be returned as rows and written as one file. Spark's own CSV writer trims and escapes differently, so it is not
used for this format.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claro.functions.text import col, sanitize_cell
from claro.operators.aggregate import COUNT, LEVEL
from claro.operators.filters import filter_value_text

BOM = "\ufeff"  # UTF-8 byte-order mark written before the header
SHEET_ROWS = 1_048_575  # data rows a spreadsheet sheet holds below its header


def csv_field(c: Column, sep: str = ";") -> Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = text.rlike("[" + sep.replace("\\", "\\\\") + '"\r\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(
        text
    )


def csv_record(columns: Sequence[Column], sep: str = ";") -> Column:
    """One CSV record (without the final line break) from ``columns``."""
    return F.concat_ws(sep, *[csv_field(c, sep) for c in columns])


def csv_header(names: Sequence[str], sep: str = ";") -> str:
    def q(n: str) -> str:
        return '"' + n.replace('"', '""') + '"' if any(ch in n for ch in (sep, '"', "\r", "\n")) else n

    return BOM + sep.join(q(n) for n in names)


def write_single_text(lines: DataFrame, path: str, header: str | None = None, order: str | None = None) -> None:
    """Write ``lines`` (one string column, plus the sort column ``order`` when given) as one text file, ``header``
    first; every line ends with '\\n'.

    The file is assembled by one task, which is what a single spreadsheet file means. Lines carry an explicit sort key
    (header first, then ``order``) sorted inside that one partition, so the file order never depends on how partitions
    are concatenated. Spark's commit protocol makes the write atomic.
    """
    spark = lines.sparkSession
    key = F.col(order).cast("double") if order else F.lit(1.0)
    body = lines.select(F.col(lines.columns[0]).alias("value"), key.alias("_k"))
    if header is not None:
        head = spark.createDataFrame([(header, float("-inf"))], "value string, _k double")
        body = head.unionByName(body)
    (
        body.repartition(1)
        .sortWithinPartitions("_k")
        .select("value")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def detail_csv_records(df: DataFrame, sep: str = ";") -> DataFrame:
    """``registro`` = the CSV text of each row of ``df``, all columns in order."""
    return df.select(csv_record([col(c) for c in df.columns], sep).alias("registro"))


def export_detail_csv(df: DataFrame, path: str | None = None, sep: str = ";") -> DataFrame:
    """CSV records of the detail rows; with ``path``, also writes the single file with BOM and header."""
    records = detail_csv_records(df, sep)
    if path is not None:
        write_single_text(records, path, csv_header(df.columns, sep))
    return records


def write_csv_files(records: DataFrame, columns: Sequence[str], key: str, path: str, cap: int = SHEET_ROWS, sep: str = ";") -> None:
    """Write the CSV ``registro`` of every row under ``path`` in folders ``key=value``, each file with mark and header.

    A file holds ``cap`` records at most. A key with many records is dealt over many files before they are counted, so no
    task sees all of them.
    """
    sizes = records.groupBy(key).agg(F.ceil(F.count(F.lit(1)) * 2 / cap).alias("_deals"))
    dealt = records.withColumn("_id", F.monotonically_increasing_id()).join(sizes, key)
    dealt = dealt.withColumn("_deal", F.pmod(F.xxhash64("_id"), F.col("_deals")))
    number = F.row_number().over(Window.partitionBy(key, "_deal").orderBy("_id"))
    placed = dealt.select(key, F.concat_ws("-", "_deal", F.floor((number - 1) / cap)).alias("arquivo"), F.lit(1).alias("_k"), F.col("registro").alias("value"))
    heads = placed.select(key, "arquivo").distinct().select(key, "arquivo", F.lit(0), F.lit(csv_header(columns, sep)))
    lines = placed.unionAll(heads).repartition(key, "arquivo").sortWithinPartitions(key, "arquivo", "_k").drop("_k")
    lines.write.partitionBy(key, "arquivo").option("lineSep", "\n").text(path)


def read_csv_files(spark: SparkSession, columns: Sequence[str], key: str, path: str, sep: str = ";") -> DataFrame:
    """The key and CSV ``registro`` of every record that :func:`write_csv_files` wrote, inner line breaks included."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, key)])
    rows = spark.read.schema(schema).csv(path, sep=sep, quote='"', escape='"', header=True, multiLine=True, lineSep="\n", enforceSchema=True)
    return rows.select(key, csv_record([col(c) for c in columns], sep).alias("registro"))


def plain_number(x: Column) -> Column:
    """Decimal text with a point and no exponent; integral values without decimals."""
    as_text = x.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,12)").cast("string"), "0+$", ""), r"\.$", "")
    integral = F.when(F.abs(x) < F.lit(1e37), x.cast("decimal(38,0)").cast("string")).otherwise(
        F.format_string("%.0f", x)
    )
    return F.when(F.floor(x) == x, integral).when(as_text.contains("E"), expanded).otherwise(as_text)


def summary_csv_rows(summary: DataFrame, group_by: Sequence[str], order_col: str = "ordem") -> DataFrame:
    """Summary rows in file order: groups by ``ordem``, then TOTAL last in the first key column.

    ``summary`` has ``nivel``, the keys, the measures and ``ordem`` (0 on the total). Null keys become empty text.
    """
    first = group_by[0]
    keys = [
        (F.when(F.col(LEVEL) == 1, F.lit("TOTAL") if g == first else F.lit("")).otherwise(F.coalesce(col(g), F.lit(""))))
        .alias(g)
        for g in group_by
    ]
    measures = [c for c in summary.columns if c not in set(group_by) | {LEVEL, order_col}]
    groups_n = summary.agg(F.count_if(F.col(LEVEL) == 0)).scalar()
    rows = summary.select(
        F.when(F.col(LEVEL) == 1, groups_n + 1).otherwise(F.col(order_col)).cast("int").alias("ordem"),
        *keys,
        *[col(m) for m in measures],
    )
    return rows


def export_summary_csv(rows: DataFrame, group_by: Sequence[str], path: str | None = None, sep: str = ";") -> DataFrame:
    """Write :func:`summary_csv_rows` output as one CSV file with BOM and header, rows in ``ordem`` order."""
    if path is not None:
        names = [c for c in rows.columns if c != "ordem"]
        dtypes = dict(rows.dtypes)
        cells = [plain_number(col(c)) if dtypes[c] == "double" else col(c) for c in names]
        lines = rows.select(csv_record(cells, sep).alias("value"), "ordem")
        write_single_text(lines, path, csv_header(names, sep), order="ordem")
    return rows


def json_documents(
    df: DataFrame, base: str, filters: Mapping[str, Any], columns: Sequence[str], notices: Sequence[str] = ()
) -> DataFrame:
    """``tipo``/``conteudo`` rows: a ``cabecalho`` document describing the request, then one ``linha`` per row."""
    filters_text = json.dumps({k: [filter_value_text(v) for v in (vals if isinstance(vals, (list, tuple)) else [vals])]
                               for k, vals in filters.items()}, ensure_ascii=False)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    header = total.select(
        F.lit("cabecalho").alias("tipo"),
        F.to_json(
            F.struct(
                F.lit(base).alias("base"),
                F.parse_json(F.lit(filters_text)).alias("filtros"),
                F.array(*[F.lit(c) for c in columns]).alias("colunas"),
                F.col("total"),
                F.array(*[F.lit(n) for n in notices]).cast("array<string>").alias("avisos"),
            )
        ).alias("conteudo"),
    )
    lines = df.select(
        F.lit("linha").alias("tipo"),
        F.to_json(F.struct(*[col(c) for c in columns]), {"ignoreNullFields": "false"}).alias("conteudo"),
    )
    return header.unionByName(lines)


def export_result_json(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the documents as JSON lines, header first, in one file."""
    if path is not None:
        lines = docs.select("conteudo", F.when(F.col("tipo") == "cabecalho", 0).otherwise(1).alias("_first"))
        write_single_text(lines, path, order="_first")
    return docs


def cap_rows(df: DataFrame, cap: int = SHEET_ROWS) -> tuple[DataFrame, DataFrame]:
    """``(capped rows, notice)``: at most ``cap`` rows of ``df``; the notice row carries the real total when cut."""
    total = df.agg(F.count(F.lit(1)).alias("total"))
    notice = total.filter(F.col("total") > cap).select(
        F.format_string(f"Exportação limitada a {cap} linhas; o total real é %d.", F.col("total")).alias("aviso")
    )
    return df.limit(cap), notice


def sanitize_cells(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, notice)``: ``column`` cleaned for spreadsheets with a ``cortado`` flag, and a count of cut cells."""
    clean, cut = sanitize_cell(col(column))
    rows = df.select(*[clean.alias(c) if c == column else col(c) for c in df.columns], cut.alias("cortado"))
    notice = rows.agg(F.count_if(F.col("cortado")).alias("cortadas")).filter(F.col("cortadas") > 0).select(
        F.format_string("%d célula(s) cortada(s) no limite de caracteres.", F.col("cortadas")).alias("aviso")
    )
    return rows, notice


def export_manifest(
    base_df: DataFrame,
    filtered: DataFrame,
    base: str,
    filters: Mapping[str, Any],
    columns: Sequence[str],
    group_by: Sequence[str],
    sums: Sequence[str],
    cap: int = SHEET_ROWS,
) -> DataFrame:
    """One row describing an export: the request, rows in base, filtered, exported, groups and notices."""
    filters_text = json.dumps(
        {k: [filter_value_text(v) for v in (vals if isinstance(vals, (list, tuple)) else [vals])] for k, vals in filters.items()},
        ensure_ascii=False,
    )
    in_base = base_df.agg(F.count(F.lit(1))).scalar()
    in_filter = filtered.agg(F.count(F.lit(1))).scalar()
    if group_by:
        groups = filtered.groupBy(*[col(g) for g in group_by]).agg(F.count(F.lit(1)).alias("_n"))
        n_groups = groups.agg(F.count(F.lit(1))).scalar()
    else:
        n_groups = F.when(in_filter > 0, 1).otherwise(0).cast("bigint")

    def lits(xs: Sequence[str]) -> Column:
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")

    row = base_df.sparkSession.range(1).select(
        in_base.alias("registros_base"), in_filter.alias("registros_filtrados"), n_groups.alias("grupos")
    )
    cut = F.col("registros_filtrados") > cap
    return row.select(
        F.lit(base).alias("base"),
        F.lit(filters_text).alias("filtros"),
        lits(columns).alias("colunas"),
        lits(group_by).alias("agrupar"),
        lits(sums).alias("somar"),
        "registros_base",
        "registros_filtrados",
        F.least(F.col("registros_filtrados"), F.lit(cap).cast("bigint")).alias("registros_exportados"),
        "grupos",
        F.when(
            cut,
            F.array(F.format_string(f"Exportação limitada a {cap} linhas; o total real é %d.", F.col("registros_filtrados"))),
        )
        .otherwise(F.array().cast("array<string>"))
        .alias("avisos"),
    )


__all__ = [
    "BOM",
    "COUNT",
    "SHEET_ROWS",
    "cap_rows",
    "csv_record",
    "detail_csv_records",
    "export_detail_csv",
    "export_manifest",
    "export_result_json",
    "export_summary_csv",
    "json_documents",
    "read_csv_files",
    "sanitize_cells",
    "summary_csv_rows",
    "write_csv_files",
    "write_single_text",
]

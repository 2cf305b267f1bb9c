"""Export jobs: detail CSV, summary CSV with TOTAL last, JSON documents, export manifest, cell cleaning and sheet caps.

Each job returns the exported rows and writes its files to ``out_dir``, or to a new folder of this run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.functions.text import col
from claro.operators import aggregate as agg
from claro.operators import filters as flt
from claro.plans.bases import OUTPATIENT, dengue, outpatient
from claro.sources import export as ex
from claro.sources.storage import job_folder, save_parts


def export_detail_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """MG production rows, all columns, as CSV records (and one CSV file with BOM and header)."""
    rows = flt.filter_in(outpatient(spark, tables_dir), {"uf": ["MG"]})
    return ex.export_detail_csv(rows, f"{job_folder(spark, 'export_detail_csv', out_dir)}/detalhe.csv")


def export_summary_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Amount and quantity per state as CSV rows: groups in summary order, TOTAL last."""
    summary = agg.ranked_summary(outpatient(spark, tables_dir), ["uf"], ["valor", "qtd"])
    rows = ex.summary_csv_rows(summary, ["uf"])
    return ex.export_summary_csv(rows, ["uf"], f"{job_folder(spark, 'export_summary_csv', out_dir)}/resumo.csv")


def export_result_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """AC production rows as JSON documents after a header describing the request."""
    filters = {"uf": ["AC"]}
    columns = ["uf", "municipio", "valor"]
    rows = flt.filter_in(outpatient(spark, tables_dir), filters)
    docs = ex.json_documents(rows, OUTPATIENT, filters, columns)
    return ex.export_result_json(docs, f"{job_folder(spark, 'export_result_json', out_dir)}/resultado.jsonl")


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of an export of SP-or-unknown-state rows grouped by state."""
    base = outpatient(spark, tables_dir)
    filters = {"uf": ["SP", None]}
    filtered = flt.filter_in(base, filters)
    return ex.export_manifest(base, filtered, OUTPATIENT, filters, ["uf", "municipio", "valor"], ["uf"], ["valor"])


def sanitize_notes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dengue free-text notes made safe for a spreadsheet, with a flag for cut cells."""
    rows = dengue(spark, tables_dir).filter("ds_obs IS NOT NULL").select("nu_notific", "ds_obs")
    clean, notice = ex.sanitize_cells(rows, "ds_obs")
    save_parts(spark, "sanitize_cells", out_dir, notices=notice)
    return clean


def cap_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notification and municipality of at most a sheet's worth of dengue rows."""
    rows, notice = ex.cap_rows(dengue(spark, tables_dir).select("nu_notific", "id_municip"))
    folder = save_parts(spark, "cap_export", out_dir, planilha=rows, notices=notice)
    return spark.read.parquet(f"{folder}/planilha")  # the rows written; a limit may choose others when run again


def municipal_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cap: int = ex.SHEET_ROWS) -> DataFrame:
    """Every municipality's dengue notifications, those it made and those of its residents, as CSV files for a spreadsheet.

    A notification goes once to each of the two municipalities. Returns the records of all files, read back from them.
    """
    cases = dengue(spark, tables_dir)
    resident = F.when(F.col("id_mn_resi") != "", F.col("id_mn_resi"))
    places = F.array_distinct(F.array_compact(F.array("id_municip", resident)))
    record = ex.csv_record([col(c) for c in cases.columns])
    folder = f"{job_folder(spark, 'municipal_extracts', out_dir)}/extratos"
    ex.write_csv_files(cases.select(record.alias("registro"), F.explode(places).alias("destino")), cases.columns, "destino", folder, cap)
    return ex.read_csv_files(spark, cases.columns, "destino", folder)

"""Jobs over saved text bases: sums with totals, rankings, filters, facets, profiles and number reading.

Each public function takes ``(spark, tables_dir)`` — a folder of Parquet tables — reads what it needs and returns a
DataFrame. The requests they answer (which columns, which filters) are the analyst questions a health-data team asks
of its outpatient production and dengue notification bases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.functions.numbers import clean_number_text, format_br, is_reject, num
from claro.functions.text import col, fold
from claro.operators import aggregate as agg
from claro.operators import filters as flt
from claro.operators import profile as prof
from claro.operators.ordering import rank_rows
from claro.sources.storage import save_parts
from claro.sources.tables import as_text, read_table

OUTPATIENT = "outpatient_production"
DENGUE = "dengue_cases"
CONFIRMED_DENGUE = ["10", "11", "12"]  # final classifications of confirmed dengue forms


def outpatient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OUTPATIENT)


def dengue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DENGUE)


# --- number reading -------------------------------------------------------------------------------------------------


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ``valor`` text of the outpatient base and the number it reads as (null when not a number)."""
    values = outpatient(spark, tables_dir).groupBy("valor").agg(F.count(F.lit(1)).alias("_n"))
    return values.select("valor", num("valor").alias("numero"))


def _state_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.group_sum(outpatient(spark, tables_dir), ["uf"], ["valor"]).select("uf", "soma_valor")


def clean_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount per state presented as an integer when integral, else rounded to six decimals."""
    return _state_amounts(spark, tables_dir).withColumn("texto", clean_number_text(F.col("soma_valor")))


def format_br_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount per state in Brazilian notation (``2.704,75``)."""
    return _state_amounts(spark, tables_dir).withColumn("texto", format_br(F.col("soma_valor")))


def fold_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent- and case-folded form of every distinct neighbourhood and municipality name."""
    names = (
        dengue(spark, tables_dir)
        .select(F.col("endereco_bairro").alias("valor"))
        .unionByName(outpatient(spark, tables_dir).select(F.col("municipio").alias("valor")))
        .filter(F.col("valor").isNotNull())
        .distinct()
    )
    return names.select("valor", fold("valor").alias("dobrado"))


# --- grouped sums ---------------------------------------------------------------------------------------------------


def group_sum_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outpatient rows, amount and quantity per municipality code."""
    return agg.group_sum(outpatient(spark, tables_dir), ["municipio_codigo"], ["valor", "qtd"])


def group_sum_by_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, quantity and amount per procedure, with the grand total row."""
    return agg.group_sum_with_total(outpatient(spark, tables_dir), ["procedimento"], ["qtd", "valor"])


def global_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and quantity over the whole outpatient base."""
    return agg.global_sum(outpatient(spark, tables_dir), ["valor", "qtd"])


def outpatient_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled amount and quantity cells that do not read as numbers."""
    return agg.reject_counts(outpatient(spark, tables_dir), ["valor", "qtd"])


def ranked_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dengue notifications per notifying state, ranked by count then state."""
    groups = agg.group_sum(dengue(spark, tables_dir), ["sg_uf_not"])
    return rank_rows(groups, agg.group_order(["sg_uf_not"]))


def capped_municipalities(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Top ``cap`` municipalities by amount with the complete total and the number of groups before the cap."""
    groups = agg.group_sum(outpatient(spark, tables_dir), ["municipio"], ["valor"])
    return agg.cap_groups(groups, ["municipio"], ["valor"], cap)


def dengue_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed dengue notifications per year and municipality, ranked, with a grand total row."""
    confirmed = flt.filter_in(dengue(spark, tables_dir), {"classi_fin": CONFIRMED_DENGUE})
    return agg.ranked_summary(confirmed, ["nu_ano", "id_municip"])


def procedure_spend_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outpatient amount and quantity per state and year, unreadable amounts counted, with a grand total row."""
    rejects = F.count_if(is_reject(col("valor"))).alias("rejeitados_valor")
    groups = agg.group_sum(outpatient(spark, tables_dir), ["uf", "ano"], ["valor", "qtd"], extra=[rejects])
    return agg.with_total(groups, ["uf", "ano"])


# --- filters and projections ----------------------------------------------------------------------------------------


def filter_states_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications of SP, RJ or no state with final class 10, by exact text."""
    rows = flt.filter_in(dengue(spark, tables_dir), {"sg_uf_not": ["SP", "RJ", None], "classi_fin": ["10"]})
    return rows.select("nu_notific", "sg_uf_not", "classi_fin", "id_municip")


def filter_lenient_state_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications matched the lenient live way: state ' SP', sex 'f' or missing."""
    rows = flt.filter_normalized(dengue(spark, tables_dir), {"sg_uf_not": [" SP"], "cs_sexo": ["f", "None"]})
    return rows.select("nu_notific", "sg_uf_not", "cs_sexo")


def select_strict_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outpatient rows projected on uf, valor, endereco_cep (a repeated name kept once)."""
    return flt.select_strict(outpatient(spark, tables_dir), ["uf", "valor", "uf", "endereco_cep"])


def select_lenient_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outpatient rows projected on municipio, valor and a column the base lacks (nulls), with a notice of it beside."""
    rows, missing = flt.select_lenient(outpatient(spark, tables_dir), ["municipio", "valor", "inexistente"])
    save_parts(spark, "select_lenient", out_dir, notices=flt.missing_column_notices(rows, missing))
    return rows


def search_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications whose neighbourhood contains 'Jardim Esperança', ignoring case and accents."""
    rows = flt.search_contains(dengue(spark, tables_dir), "endereco_bairro", "  Jardim ESPERANCA ")
    return rows.select("nu_notific", "endereco_bairro")


def count_confirmed_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of confirmed dengue notifications of 2024."""
    rows = flt.filter_in(dengue(spark, tables_dir), {"classi_fin": CONFIRMED_DENGUE, "nu_ano": ["2024"]})
    return rows.agg(F.count(F.lit(1)).alias("registros"))


def detail_limit(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """At most ``n`` RJ detail rows (any of them) with the true filtered total on every row."""
    if not 0 <= n <= 50_000:
        raise ValueError("n must be within 0 and 50000")
    rows = flt.filter_in(outpatient(spark, tables_dir), {"uf": ["RJ"]}).select("uf", "municipio", "valor")
    return rows.limit(n).withColumn("total", rows.agg(F.count(F.lit(1))).scalar())


# --- the whole local query --------------------------------------------------------------------------------------------


@dataclass
class LocalAnswer:
    """Answer of a local query: filtered count, detail rows, ranked summary (groups + total), groups before the cap."""

    count: DataFrame
    detail: DataFrame
    summary: DataFrame
    groups: DataFrame


GROUP_CAP = 20_000


def local_query(
    base: DataFrame,
    filters: dict,
    group_by: list[str],
    sums: list[str],
    columns: list[str] | None = None,
    detail_rows: int = 100,
    group_cap: int = GROUP_CAP,
) -> LocalAnswer:
    """Filter a text base, count it, take detail rows and build the ranked summary with a grand total.

    The filtered DataFrame is shared by the three answers; each prunes its own columns from the scan.
    """
    filtered = flt.filter_in(base, filters)
    detail = flt.select_strict(filtered, columns).limit(detail_rows)
    count = filtered.agg(F.count(F.lit(1)).alias("registros"))
    summary = agg.ranked_summary(filtered, group_by, sums)
    capped = summary.filter((F.col(agg.LEVEL) == 1) | (F.col("ordem") <= group_cap))
    groups = summary.agg(F.count_if(F.col(agg.LEVEL) == 0).alias("grupos"))
    return LocalAnswer(count, detail, capped, groups)


def local_query_outpatient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """SP-or-unknown-state production of 2023-2024 by state and sex: ranked summary with the grand total.

    The count of filtered rows, the number of groups and the detail rows are written beside.
    """
    answer = local_query(
        outpatient(spark, tables_dir),
        {"uf": ["SP", None], "ano": ["2023", "2024"]},
        ["uf", "sexo"],
        ["valor", "qtd"],
    )
    save_parts(spark, "local_query", out_dir, count=answer.count, groups=answer.groups, detail=answer.detail)
    return answer.summary


# --- distinct counts, profiles, facets ------------------------------------------------------------------------------


def distinct_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the outpatient base."""
    return prof.distinct_counts(outpatient(spark, tables_dir), approximate=False)


def distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per column of the dengue base."""
    return prof.distinct_counts(dengue(spark, tables_dir), approximate=True)


def dengue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every dengue column: distinct, nulls, numeric flag, example."""
    return prof.profile_columns(dengue(spark, tables_dir)).drop("preenchidos")


def municipality_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality facet of SP rows searched for 'são', the facet's own filter ignored."""
    return prof.category_counts(
        outpatient(spark, tables_dir), "municipio", {"municipio": ["X"], "uf": ["SP"]}, search=" sao ", limit=200
    )


def top_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten municipalities with most dengue notifications."""
    return prof.top_categories(dengue(spark, tables_dir), "id_municip", 10)


def facet_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, sex and age-band panels, each under the other panels' filters."""
    return prof.cascade_facets(
        outpatient(spark, tables_dir),
        {"uf": ["SP", "RJ"], "sexo": ["F"], "faixa_etaria": []},
        ["uf", "sexo", "faixa_etaria"],
    )


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------------------------------------
# Independent statements of what the jobs above return, used by the tests to check them.


RANKED_STATES_SQL = """
SELECT sg_uf_not, count(*) AS registros,
       row_number() OVER (ORDER BY count(*) DESC, sg_uf_not ASC NULLS LAST) AS ordem
FROM dengue_cases GROUP BY sg_uf_not"""

DENGUE_BY_MUNICIPALITY_SQL = """
WITH g AS (SELECT nu_ano, id_municip, count(*) AS registros FROM dengue_cases
           WHERE classi_fin IN ('10', '11', '12') GROUP BY nu_ano, id_municip)
SELECT 0 AS nivel, nu_ano, id_municip, registros,
       row_number() OVER (ORDER BY registros DESC, nu_ano ASC NULLS LAST, id_municip ASC NULLS LAST) AS ordem FROM g
UNION ALL
SELECT 1, NULL, NULL, coalesce(sum(registros), 0), 0 FROM g"""

FILTER_STATES_CONFIRMED_SQL = """
SELECT nu_notific, sg_uf_not, classi_fin, id_municip FROM dengue_cases
WHERE (sg_uf_not IN ('SP', 'RJ') OR sg_uf_not IS NULL) AND classi_fin IN ('10')"""

SELECT_STRICT_COLUMNS_SQL = "SELECT uf, valor, endereco_cep FROM outpatient_production"

SEARCH_NEIGHBOURHOOD_SQL = """
SELECT nu_notific, endereco_bairro FROM dengue_cases
WHERE contains(strip_accents(lower(endereco_bairro)), 'jardim esperanca')"""

COUNT_CONFIRMED_2024_SQL = """
SELECT count(*) AS registros FROM dengue_cases WHERE classi_fin IN ('10', '11', '12') AND nu_ano IN ('2024')"""

DISTINCT_COUNTS_EXACT_SQL = """
SELECT coluna, ordinal, distintos FROM (
  SELECT 'uf' AS coluna, 1 AS ordinal, count(DISTINCT uf) AS distintos FROM outpatient_production
  UNION ALL SELECT 'municipio', 2, count(DISTINCT municipio) FROM outpatient_production
  UNION ALL SELECT 'municipio_codigo', 3, count(DISTINCT municipio_codigo) FROM outpatient_production
  UNION ALL SELECT 'ano', 4, count(DISTINCT ano) FROM outpatient_production
  UNION ALL SELECT 'competencia', 5, count(DISTINCT competencia) FROM outpatient_production
  UNION ALL SELECT 'procedimento', 6, count(DISTINCT procedimento) FROM outpatient_production
  UNION ALL SELECT 'sexo', 7, count(DISTINCT sexo) FROM outpatient_production
  UNION ALL SELECT 'faixa_etaria', 8, count(DISTINCT faixa_etaria) FROM outpatient_production
  UNION ALL SELECT 'qtd', 9, count(DISTINCT qtd) FROM outpatient_production
  UNION ALL SELECT 'valor', 10, count(DISTINCT valor) FROM outpatient_production
  UNION ALL SELECT 'endereco_cep', 11, count(DISTINCT endereco_cep) FROM outpatient_production)"""

TOP_MUNICIPALITIES_SQL = """
SELECT id_municip AS valor, count(*) AS registros,
       row_number() OVER (ORDER BY count(*) DESC, id_municip ASC NULLS LAST) AS ordem
FROM dengue_cases GROUP BY id_municip ORDER BY ordem LIMIT 10"""

FACET_PANEL_SQL = """
SELECT 'uf' AS faceta, uf AS valor, count(*) AS registros FROM outpatient_production WHERE sexo IN ('F') GROUP BY uf
UNION ALL
SELECT 'sexo', sexo, count(*) FROM outpatient_production WHERE uf IN ('SP', 'RJ') GROUP BY sexo
UNION ALL
SELECT 'faixa_etaria', faixa_etaria, count(*) FROM outpatient_production
WHERE uf IN ('SP', 'RJ') AND sexo IN ('F') GROUP BY faixa_etaria"""

MUNICIPALITY_FACET_SQL = """
WITH c AS (SELECT municipio AS valor, count(*) AS registros FROM outpatient_production
           WHERE uf IN ('SP') AND contains(strip_accents(lower(municipio)), 'sao') GROUP BY municipio)
SELECT valor, registros, row_number() OVER (ORDER BY registros DESC, valor ASC NULLS LAST) AS ordem,
       (SELECT count(*) FROM c) AS total_distintos, (SELECT count(*) FROM c) > 200 AS truncado
FROM c ORDER BY ordem LIMIT 200"""


# --- facility versions and typing delays --------------------------------------------------------------------------------

FACILITIES = "health_facilities"
LATE_TYPING_DAYS = 30


def current_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every health facility: the record with the latest ``atualizado_em`` per
    ``codigo_cnes`` (exact copies collapse; equal times are broken by the whole record), as an all-text base.

    One grouped ``max`` of the record struct per code, with map-side partial aggregation, so a code with many versions
    does not make a hot task.
    """
    facilities = read_table(spark, tables_dir, FACILITIES)
    others = [c for c in facilities.columns if c not in ("codigo_cnes", "atualizado_em")]
    latest = facilities.groupBy("codigo_cnes").agg(F.max(F.struct("atualizado_em", *others)).alias("_v"))
    current = latest.select("codigo_cnes", *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v.atualizado_em").alias("atualizado_em"))
    return as_text(current.select(*facilities.columns))


def text_date(c: Column) -> Column:
    """A date written as ``YYYY-MM-DD`` (optionally followed by a time) or ``DD/MM/YYYY``; null otherwise."""
    t = F.trim(c)
    iso = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    br = F.try_to_date(t, "dd/MM/yyyy")
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([T ].*)?$"), iso).when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), br)


def late_typing_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications typed more than 30 days after notification, per notifying state and year, with a total row."""
    cases = dengue(spark, tables_dir)
    delay = F.datediff(text_date(F.col("dt_digita")), text_date(F.col("dt_notific")))
    extra = [F.count_if(delay.isNotNull()).alias("com_datas"), F.count_if(delay > LATE_TYPING_DAYS).alias("atrasadas")]
    groups = agg.group_sum(cases, ["sg_uf_not", "nu_ano"], [], extra=extra)
    return agg.with_total(groups, ["sg_uf_not", "nu_ano"])

SELECT_LENIENT_COLUMNS_SQL = "SELECT municipio, valor, CAST(NULL AS VARCHAR) AS inexistente FROM outpatient_production"

FOLD_ACCENTS_SQL = """
SELECT DISTINCT valor, strip_accents(lower(valor)) AS dobrado FROM (
  SELECT endereco_bairro AS valor FROM dengue_cases UNION ALL SELECT municipio FROM outpatient_production)
WHERE valor IS NOT NULL"""


def _date_sql(column: str) -> str:
    t = f"trim({column})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)"
    )


LATE_TYPING_BY_STATE_SQL = f"""
WITH d AS (SELECT sg_uf_not, nu_ano, date_diff('day', {_date_sql('dt_notific')}, {_date_sql('dt_digita')}) AS atraso
           FROM dengue_cases)
SELECT 0 AS nivel, sg_uf_not, nu_ano, count(*) AS registros, count(atraso) AS com_datas,
       count(*) FILTER (WHERE atraso > {LATE_TYPING_DAYS}) AS atrasadas
FROM d GROUP BY sg_uf_not, nu_ano
UNION ALL
SELECT 1, NULL, NULL, count(*), count(atraso), count(*) FILTER (WHERE atraso > {LATE_TYPING_DAYS}) FROM d"""

"""Dengue surveillance over the saved bases: typed notifications, outbreaks, repeated notifications, late typing, and what
facilities and outpatient care add to them.

Every job counts per key before it joins, so a municipality, facility or state that holds a large share of the rows is one
row by the time it meets another table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claro.functions.numbers import num
from claro.functions.text import fold, trim_ws
from claro.plans.bases import CONFIRMED_DENGUE, FACILITIES, dengue, outpatient
from claro.sources.storage import materialize, save_parts
from claro.sources.tables import distinct_rows, read_table

DEATHS = ["2", "3"]  # outcomes of notified deaths from dengue
#: Typed column -> its source, for dates.
DATES = {
    "notificacao": "dt_notific",
    "sintomas": "dt_sin_pri",
    "digitacao": "dt_digita",
    "encerramento": "dt_encerra",
    "nascimento": "dt_nasc",
}
ILLNESS_GAP = 15  # days without symptoms between two illnesses of a person
EARLIER_YEARS = 5
NOWCAST_DAY = dt.date(2024, 6, 29)  # last day of the latest week to estimate
NOWCAST_WEEKS, SETTLED_DAYS, SETTLED_WEEKS = 6, 182, (26, 77)


def filled(name: str) -> Column:
    """A text cell without surrounding white space; blank cells are null."""
    text = trim_ws(name)
    return F.when(text != "", text)


def date_cell(name: str) -> Column:
    """A date written YYYY-MM-DD (midnight may follow) or DD/MM/YYYY that the calendar has; null otherwise.

    Each step reads the text once: Spark writes an expression out again at every place that names it.
    """
    iso = F.regexp_replace(trim_ws(name), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.regexp_extract(iso, r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00)?\z", 1).try_cast("date")


def sex_cell(name: str) -> Column:
    """M, F or I, written in either case."""
    text = trim_ws(name)
    return F.when(text.rlike(r"\A[MFImfi]\z"), F.upper(text))


def typed_cells() -> dict[str, tuple[str, Column]]:
    """Typed column -> (source, value) of every cell that may be unreadable."""
    state = trim_ws("sg_uf_not")
    return {name: (source, date_cell(source)) for name, source in DATES.items()} | {
        "uf": ("sg_uf_not", F.when(state.rlike(r"\A[A-Za-z]{2}\z"), F.upper(state))),
        "sexo": ("cs_sexo", sex_cell("cs_sexo")),
        "idade": ("nu_idade_n", F.regexp_extract(trim_ws("nu_idade_n"), r"\A4([0-9]{3})\z", 1).try_cast("int")),
    }


def typed_notifications(cases: DataFrame) -> DataFrame:
    """One typed row for each distinct row of the all-text base, with its unreadable cells as (coluna, texto)."""
    cells = typed_cells()
    texts = ["nu_notific", "id_municip", "classi_fin", "evolucao"]
    sources = [source for source, _ in cells.values()]
    read = distinct_rows(cases).select(*texts, *sources, *(value.alias(name) for name, (_, value) in cells.items()))
    unread = F.array(*(F.when((trim_ws(source) != "") & F.col(name).isNull(), F.struct(F.lit(source).alias("coluna"), F.col(source).alias("texto"))) for name, (source, _) in cells.items()))
    return read.select(
        filled("nu_notific").alias("nu_notific"),
        filled("id_municip").alias("id_municip"),
        *cells,
        filled("classi_fin").alias("classi_fin"),
        filled("evolucao").alias("evolucao"),
        F.filter(unread, lambda cell: cell.isNotNull()).alias("celulas"),
    )


def typed_dengue_base(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dengue base with real dates, ages and clean codes; ``ilegiveis`` counts the cells of a row set aside as unreadable.

    The typed base and the quarantine of unreadable cells (notification, column, raw text) are written to ``out_dir``, or to a
    new folder of this run.
    """
    typed = materialize(typed_notifications(dengue(spark, tables_dir)))
    base = typed.withColumn("ilegiveis", F.size("celulas")).drop("celulas")
    save_parts(spark, "typed_dengue_base", out_dir, base=base, quarentena=typed.select("nu_notific", F.inline("celulas")))
    return base


def repeated_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Illnesses notified more than once: same birth date, sex and residence, symptoms no more than 15 days apart in a chain.

    Notifications are first gathered for each day of symptoms, so the chain is followed over days, not over rows.
    """
    person = ["nascimento", "sexo", "id_mn_resi"]
    rows = dengue(spark, tables_dir).select(
        date_cell("dt_nasc").alias("nascimento"), sex_cell("cs_sexo").alias("sexo"), filled("id_mn_resi").alias("id_mn_resi"),
        date_cell("dt_sin_pri").alias("sintomas"), filled("nu_notific").alias("nu_notific"),
    )
    days = rows.dropna().groupBy(*person, "sintomas").agg(F.collect_set("nu_notific").alias("numeros"))
    in_order = Window.partitionBy(*person).orderBy("sintomas")
    begins = F.coalesce(F.datediff("sintomas", F.lag("sintomas").over(in_order)) > ILLNESS_GAP, F.lit(False)).cast("int")
    chained = days.withColumn("_begins", begins).withColumn("_illness", F.sum("_begins").over(in_order))
    illnesses = chained.groupBy(*person, "_illness").agg(
        F.min("sintomas").alias("primeiro"),
        F.max("sintomas").alias("ultimo"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("numeros")))).alias("notificacoes"),
    )
    return illnesses.where(F.size("notificacoes") > 1).drop("_illness")


def dengue_outbreak_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed cases per municipality and week of the latest year, against the same weeks of the five years before.

    Every municipality with a confirmed case in these years has every week up to the latest. ``limite`` is the mean of the
    earlier years plus twice their standard deviation; ``alerta`` marks weeks above it.
    """
    confirmed = dengue(spark, tables_dir).where(F.col("classi_fin").isin(CONFIRMED_DENGUE) & F.col("sem_not").rlike(r"\A[0-9]{4}(0[1-9]|[1-4][0-9]|5[0-3])\z"))
    year, week = F.substring("sem_not", 1, 4).cast("int"), F.substring("sem_not", 5, 2).cast("int")
    counts = materialize(confirmed.groupBy("id_municip", year.alias("ano"), week.alias("semana")).agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg(F.max(F.struct("ano", "semana")).alias("m")).first()["m"]
    watched, last = latest if latest else (0, 1)
    recent = counts.where(F.col("ano").between(watched - EARLIER_YEARS, watched))
    now = F.when(F.col("ano") == watched, F.col("n"))
    before = F.when(F.col("ano") < watched, F.col("n"))
    found = recent.groupBy("id_municip", "semana").agg(F.sum(now).alias("casos"), F.sum(before).alias("s"), F.sum(before * before).alias("q"))
    grid = recent.select("id_municip").distinct().withColumn("semana", F.explode(F.sequence(F.lit(1), F.lit(last))))
    cases, total, squares = (F.coalesce(c, F.lit(0)) for c in ("casos", "s", "q"))
    mean = total / EARLIER_YEARS
    limit = mean + 2 * F.sqrt((EARLIER_YEARS * squares - total * total) / (EARLIER_YEARS * (EARLIER_YEARS - 1)))
    return grid.join(found, ["id_municip", "semana"], "left").select(
        "id_municip", F.lit(watched).alias("ano"), "semana", cases.alias("casos"), mean.alias("media"), limit.alias("limite"), (cases > limit + 1e-9).alias("alerta")
    )


def current_versions(facilities: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Each facility (``codigo_cnes``) as its latest version has it; a field in which several latest versions differ is null.

    Null counts as a value of its own. Versions are told apart by two grouped aggregates, without a join.
    """
    rows = facilities.select("codigo_cnes", "atualizado_em", *(value.alias(name) for name, value in fields.items()))
    agreed = [F.when((F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name)), F.min(name)).alias(name) for name in fields]
    versions = rows.groupBy("codigo_cnes", "atualizado_em").agg(*agreed)
    latest = versions.groupBy("codigo_cnes").agg(F.max_by(F.struct(*fields), "atualizado_em").alias("v"))
    return latest.select("codigo_cnes", "v.*")


def facility_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications, confirmed cases and deaths per facility: registered ones, silent or not, and codes the register lacks."""
    fields = {"nome": F.col("nome_fantasia"), "tipo": F.col("tipo_unidade"), "ativo": F.col("ativo")}
    register = current_versions(read_table(spark, tables_dir, FACILITIES), fields).withColumn("codigo_cnes", F.col("codigo_cnes").cast("string"))
    counts = {"notificacoes": F.count(F.lit(1)), "confirmadas": F.count_if(F.col("classi_fin").isin(CONFIRMED_DENGUE)), "obitos": F.count_if(F.col("evolucao").isin(DEATHS))}
    reported = dengue(spark, tables_dir).groupBy("id_unidade").agg(*(value.alias(name) for name, value in counts.items()))
    return register.join(reported, F.col("codigo_cnes") == F.col("id_unidade"), "full").select(
        F.coalesce("codigo_cnes", "id_unidade").alias("codigo"),
        F.col("codigo_cnes").isNotNull().alias("cadastrada"),
        *fields,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
    )


def dengue_care_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed cases beside the outpatient dengue care paid for, per municipality and year; either side may be missing."""
    cases = dengue(spark, tables_dir).where(F.col("classi_fin").isin(CONFIRMED_DENGUE)).groupBy("id_municip", "nu_ano").agg(F.count(F.lit(1)).alias("casos"))
    care = outpatient(spark, tables_dir).where(fold("procedimento").contains("dengue")).groupBy("municipio_codigo", "ano").agg(
        F.sum(num("qtd")).alias("quantidade"), F.sum(num("valor")).alias("valor")
    )
    same = F.col("id_municip").eqNullSafe(F.col("municipio_codigo")) & F.col("nu_ano").eqNullSafe(F.col("ano"))
    count, amount = F.coalesce("casos", F.lit(0)), F.coalesce("valor", F.lit(0.0))
    return cases.join(care, same, "full").select(
        F.coalesce("id_municip", "municipio_codigo").alias("id_municip"),
        F.coalesce("nu_ano", "ano").alias("ano"),
        count.alias("casos"),
        F.coalesce("quantidade", F.lit(0.0)).alias("quantidade"),
        amount.alias("valor"),
        F.when(count > 0, amount / count).alias("valor_por_caso"),
    )


def dengue_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected notifications of the six latest weeks per state, from how fast settled weeks were typed in.

    ``conhecidos`` were typed by the last day of the latest week; ``fracao`` is the share that a settled week has at the same
    age; ``finais`` is what had arrived half a year later.
    """
    rows = typed_notifications(dengue(spark, tables_dir)).where("sintomas is not null and digitacao is not null")
    week = F.floor(F.datediff(F.lit(NOWCAST_DAY), "sintomas") / 7)
    placed = rows.select("uf", week.alias("semana"), (F.datediff("digitacao", F.lit(NOWCAST_DAY)) + 7 * week).alias("idade"))
    settled = F.col("semana").between(*SETTLED_WEEKS) & (F.col("idade") <= SETTLED_DAYS)
    counts = [F.count_if(settled).alias("assentados")]
    for i in range(NOWCAST_WEEKS):
        known, own = F.col("idade") <= 7 * i, F.col("semana") == i
        counts += [F.count_if(own & known).alias(f"c{i}"), F.count_if(settled & known).alias(f"a{i}"), F.count_if(own & (F.col("idade") <= SETTLED_DAYS)).alias(f"f{i}")]
    weeks = F.array(*(
        F.struct(F.lit(NOWCAST_DAY - dt.timedelta(7 * i)).alias("fim"), F.col(f"c{i}").alias("conhecidos"), F.try_divide(f"a{i}", "assentados").alias("fracao"), F.col(f"f{i}").alias("finais"))
        for i in range(NOWCAST_WEEKS)
    ))
    return placed.groupBy("uf").agg(*counts).select("uf", F.inline(weeks)).select(
        "uf", "fim", "conhecidos", "fracao", F.try_divide("conhecidos", "fracao").alias("estimados"), "finais"
    )


def missing_production_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of months, within the whole base's period, for which a municipality has no outpatient production."""
    month = F.substring("competencia", 1, 4).cast("int") * 12 + F.substring("competencia", 5, 2).cast("int") - 1
    dated = outpatient(spark, tables_dir).where(F.col("competencia").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"))
    months = materialize(dated.groupBy("municipio_codigo").agg(F.array_sort(F.collect_set(month)).alias("m")))  # as many as the calendar has
    first, last = months.agg(F.min(F.array_min("m")), F.max(F.array_max("m"))).first()
    bounded = F.concat(F.array(F.lit(first) - 1), "m", F.array(F.lit(last) + 1))
    steps = F.zip_with(F.slice(bounded, 1, F.size("m") + 1), F.slice(bounded, 2, F.size("m") + 1), lambda a, b: F.struct((a + 1).alias("de"), (b - 1).alias("ate")))
    gaps = months.select("municipio_codigo", F.inline(F.filter(steps, lambda gap: gap["de"] <= gap["ate"])))

    def written(name: str) -> Column:
        return F.format_string("%04d%02d", F.floor(F.col(name) / 12), F.col(name) % 12 + 1)

    return gaps.select("municipio_codigo", written("de").alias("de"), written("ate").alias("ate"), (F.col("ate") - F.col("de") + 1).cast("int").alias("meses"))


def totals(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups (``nivel`` 0) and the row of their sums (``nivel`` 1), which is there without groups too."""
    sums = [c for c in groups.columns if c not in keys]
    whole = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    return groups.select(F.lit(0).alias("nivel"), *keys, *sums).unionByName(
        whole.select(F.lit(1).alias("nivel"), *(F.lit(None).cast(groups.schema[k].dataType).alias(k) for k in keys), *sums)
    )


def beds_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities and their beds per state as they stand now, with a grand total."""
    state = F.upper(trim_ws(F.col("endereco.uf")))
    fields = {"uf": F.when(state != "", state), "leitos": F.col("leitos"), "ativo": F.col("ativo")}
    beds = F.aggregate(F.filter("leitos", lambda n: n.isNotNull()), F.lit(0).cast("bigint"), lambda a, n: a + n)
    current = current_versions(read_table(spark, tables_dir, FACILITIES), fields).select("uf", "ativo", F.coalesce(beds, F.lit(0)).alias("leitos"))
    groups = current.groupBy("uf").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count_if(F.col("leitos") > 0).alias("com_leitos"),
        F.sum("leitos").alias("leitos"),
        F.coalesce(F.sum(F.when(F.col("ativo"), F.col("leitos"))), F.lit(0)).alias("leitos_ativos"),
    )
    return totals(groups, ["uf"])

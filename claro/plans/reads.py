"""Jobs over landed reads of the paginated API: records, de-duplication, stop rules, paging diagnosis, flattening,
column lists, the download job and the live query.

:class:`Reads` builds the shared DataFrames once per job, lazily: successful pages with their records, one row per
record with its fingerprint, the first copy of every record per read, per-page statistics and the page that ends each
read's walk. Every job below is a few aggregates and joins over those.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claro.functions.numbers import num
from claro.functions.text import WHITESPACE, trim_ws
from claro.operators import paging as pg
from claro.operators import records as rc
from claro.sources import pages as sp
from claro.sources.storage import job_folder, materialize, save_parts
from claro.sources.tables import by_keys, read_table

API_PAGES = "api_pages"
CATALOG = "dataset_catalog"
DENGUE_READS = "vigilancia/dengue-notificacoes"
PRODUCTION_READS = "assistencia/producao-ambulatorial"
LIVE_RECORD_CAP = 1000  # records a live query fetches per read by default
LIVE_RECORD_CEILING = 100_000  # what a cap of 0 means
DETAIL_CEILING = 1_000_000  # an answer with more detail rows than this keeps only its summary


class Reads:
    """Shared, lazily built views of the landed reads (see module doc)."""

    def __init__(self, api_pages: DataFrame, catalog: DataFrame, last_page: int | None = None):
        self.api_pages = api_pages
        self.catalog = catalog
        self.last_page = last_page

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, base: str | None = None, last_page: int | None = None) -> Reads:
        """Reads of one dataset, or of all; with ``last_page``, only the pages up to it are read and parsed."""
        pages = read_table(spark, tables_dir, API_PAGES)
        if base is not None:
            pages = pages.filter(F.col("base") == base)
        return cls(pages, read_table(spark, tables_dir, CATALOG), last_page)

    @cached_property
    def pages(self) -> DataFrame:
        """Successful pages with ``valid``, ``records`` (texts), ``fps`` (their fingerprints) and ``n``.

        Parsing bodies is the expensive step and every job reads its result in several branches, so it is materialized
        once (see :func:`claro.sources.storage.materialize`).
        """
        landed = self.api_pages
        if self.last_page is not None:
            landed = landed.filter(F.col("page_no") <= self.last_page)
        return materialize(sp.successful_pages(landed, self.catalog))

    @cached_property
    def records(self) -> DataFrame:
        """One row per record of a valid page, with ``fp``."""
        return sp.explode_records(self.pages, ["run_id", "base", "page_no", "fetched_at"])

    @cached_property
    def firsts(self) -> DataFrame:
        return rc.first_copies(self.records)

    @cached_property
    def stats(self) -> DataFrame:
        """One row per successful page, computed once: finding the first copies behind it shuffles every record."""
        return materialize(pg.page_stats(self.pages, self.firsts))

    @cached_property
    def runs(self) -> DataFrame:
        """Every read with a successful page, whatever pages are parsed."""
        return pg.runs_of(self.api_pages.filter(F.col("http_status") == sp.OK))

    @cached_property
    def stops(self) -> DataFrame:
        return pg.stop_pages(self.stats)

    @cached_property
    def kept(self) -> DataFrame:
        """Records a page-by-page reader keeps, with ``base``."""
        return pg.kept_records(self.firsts, self.stops).join(self.runs, "run_id")

    @cached_property
    def pairs(self) -> DataFrame:
        return pg.first_two_pages(self.records, self.runs)

    @cached_property
    def kept_leaves(self) -> DataFrame:
        """Leaves of the kept records; spread by the unique record key first, since flattening is CPU-heavy."""
        return rc.explode_leaves(by_keys(self.kept, "run_id", "page_no", "pos"), ["run_id", "base", "page_no", "pos"])

    @cached_property
    def columns(self) -> DataFrame:
        return rc.column_order(self.kept_leaves)

    @cached_property
    def names(self) -> DataFrame:
        return rc.repair_names(self.columns)


# --- records --------------------------------------------------------------------------------------------------------


def extract_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of every successful page (copies kept); an invalid body gives one row with pos 0 and no record.

    Notices with the number of invalid bodies per dataset are written beside (see ``save_parts``).
    """
    reads = Reads.load(spark, tables_dir)
    save_parts(spark, "extract_records", out_dir, notices=invalid_body_notices(reads))
    valid = reads.records.select("run_id", "page_no", "pos", "record")
    invalid = reads.pages.filter(~F.col("valid")).select(
        "run_id", "page_no", F.lit(0).alias("pos"), F.lit(None).cast("string").alias("record")
    )
    return valid.unionByName(invalid)


def invalid_body_notices(reads: Reads) -> DataFrame:
    """Per base: how many successful pages had a body that is not valid JSON."""
    return reads.pages.filter(~F.col("valid")).groupBy("base").agg(F.count(F.lit(1)).alias("corpos_invalidos"))


def read_paged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the records a page-by-page reader keeps: first copies on pages before the stop."""
    return Reads.load(spark, tables_dir).kept.select("run_id", "base", "page_no", "pos", "record")


def fingerprint_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's fingerprint and the position of its first copy in the read."""
    reads = Reads.load(spark, tables_dir)
    firsts = reads.firsts.select(
        "run_id", "fp", F.col("page_no").alias("first_page_no"), F.col("pos").alias("first_pos")
    )
    return reads.records.join(firsts, ["run_id", "fp"]).select(
        "run_id", "page_no", "pos", F.col("fp").alias("fingerprint"), "first_page_no", "first_pos"
    )


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copy of each distinct record per read (all pages, no stop rule) and its number of copies."""
    return Reads.load(spark, tables_dir).firsts.select("run_id", "page_no", "pos", "record", "copies")


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records flattened to dotted names, one row per leaf with its text value."""
    return Reads.load(spark, tables_dir).kept_leaves.select("run_id", "page_no", "pos", "name", "value")


def union_page_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read, the flattened column names in first-seen order."""
    return Reads.load(spark, tables_dir).columns


def repair_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read, usable distinct column names (blank and case clashes renamed)."""
    return Reads.load(spark, tables_dir).names


# --- paging diagnosis -----------------------------------------------------------------------------------------------


def first_seen_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and repeated records per successful page."""
    stats = Reads.load(spark, tables_dir).stats
    return stats.select("run_id", "page_no", F.col("n").alias("records"), "new", "repeated")


def repeat_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.repeat_stops(Reads.load(spark, tables_dir).stats)


def short_page_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    reads = Reads.load(spark, tables_dir)
    return pg.short_page_gaps(reads.stats, reads.stops)


def offset_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.offset_modes(Reads.load(spark, tables_dir, last_page=2).pairs)


def empty_page_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.empty_page_stops(Reads.load(spark, tables_dir).stats)


def pagination_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    reads = Reads.load(spark, tables_dir, last_page=2)
    return pg.pagination_statuses(reads.pairs, reads.pages, sp.paging_flags(reads.catalog))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per pagination status and the distinct bases among them."""
    statuses = pagination_status(spark, tables_dir)
    return statuses.groupBy("status").agg(
        F.count(F.lit(1)).alias("runs"), F.array_sort(F.collect_set("base")).alias("bases")
    )


def distinct_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    reads = Reads.load(spark, tables_dir)
    return pg.distinct_growth(reads.stats, reads.records)


def incomplete_bases_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: reads, reads with incomplete paging, reads stopped by repetition, record-offset reads, kept records."""
    reads = Reads.load(spark, tables_dir)
    per_run = (
        reads.runs.join(pg.short_page_gaps(reads.stats, reads.stops).select("run_id", "incomplete"), "run_id")
        .join(reads.stops.select("run_id", "stop"), "run_id")
        .join(pg.offset_modes(reads.pairs).select("run_id", "record_offsets"), "run_id")
    )
    kept = reads.kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("_kept"))
    per_run = per_run.join(kept, "run_id", "left")
    return per_run.groupBy("base").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("incomplete").alias("incomplete_runs"),
        F.count_if(F.col("stop") == "repeat").alias("repeat_stopped_runs"),
        F.count_if("record_offsets").alias("record_offset_runs"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("bigint").alias("kept_records"),
    )


# --- download job ---------------------------------------------------------------------------------------------------


def download_manifests(reads: Reads) -> DataFrame:
    """One manifest row per read: kept records, pages examined, repeats, stop reason, incomplete flag, final columns."""
    stats = reads.stats.join(reads.stops, "run_id")
    walked = F.col("page_no") < F.col("stop_page")
    per_run = stats.groupBy("run_id").agg(
        F.first("base").alias("base"),
        F.first("stop").alias("stop"),
        F.first("stop_page").alias("stop_page"),
        F.count_if(F.col("page_no") <= F.col("stop_page")).cast("int").alias("pages"),
        F.coalesce(F.sum(F.when(walked, F.col("n"))), F.lit(0)).alias("_walked_n"),
        F.coalesce(F.sum(F.when((F.col("page_no") == F.col("stop_page")) & (F.col("stop") == "repeat"), F.col("n"))), F.lit(0)).alias("_stop_n"),
    )
    kept = reads.kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
    columns = reads.names.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("ordinal", "final"))).alias("_c"))
    offsets = pg.offset_modes(reads.pairs)
    gaps = pg.short_page_gaps(reads.stats, reads.stops).select("run_id", "incomplete")
    joined = (
        per_run.join(kept, "run_id", "left")
        .join(columns, "run_id", "left")
        .join(offsets, "run_id", "left")
        .join(gaps, "run_id", "left")
    )
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    page2_read = (F.col("stop_page") > 2) | ((F.col("stop_page") == 2) & (F.col("stop") == "repeat"))
    overlap = F.when(F.col("record_offsets") & page2_read, F.col("overlap")).otherwise(F.lit(0))
    repeats = F.greatest(F.col("_walked_n") - records + F.col("_stop_n") - overlap, F.lit(0)).cast("bigint")
    return joined.select(
        "run_id",
        "base",
        records.alias("records"),
        "pages",
        repeats.alias("repeats"),
        "stop",
        F.coalesce(F.col("incomplete"), F.lit(False)).alias("incomplete"),
        F.coalesce(F.transform("_c", lambda c: c["final"]), F.array().cast("array<string>")).alias("columns"),
    )


# --- catalogue documentation and sampling -----------------------------------------------------------------------------


def write_variables_document(variables: DataFrame, path: str) -> None:
    """Write the variables catalogue as one JSON-lines document, datasets sorted by ``dataset_id``.

    The catalogue has one row per API dataset, so a single sorted file is written by one task.
    """
    (
        variables.repartition(1)
        .sortWithinPartitions("dataset_id")
        .write.option("ignoreNullFields", "false")
        .json(path)
    )


def sample_variables(spark: SparkSession, tables_dir: str, sample: int = 5) -> DataFrame:
    """Per read: variables of the first ``sample`` records of page 1 in first-seen order, with a first example."""
    reads = Reads.load(spark, tables_dir, last_page=1)
    first = reads.records.filter((F.col("page_no") == 1) & (F.col("pos") <= sample))
    leaves = rc.explode_leaves(first, ["run_id", "page_no", "pos"])
    order = rc.column_order(leaves, order=("pos",))
    filled = (F.col("value").isNotNull()) & (F.col("value") != "")
    examples = leaves.filter(filled).groupBy("run_id", "name").agg(
        F.min_by("value", F.struct("pos", "idx")).alias("exemplo")
    )
    sampled = first.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("amostrados"))
    return order.join(examples, ["run_id", "name"], "left").join(sampled, "run_id").select(
        "run_id", "ordinal", "name", "exemplo", "amostrados"
    )


def variables_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per catalogue dataset: variables of the first record of its first read, and that read's paging status.

    The document of all datasets is written as ``variaveis`` in ``out_dir``, or in a new folder of this run.
    """
    reads = Reads.load(spark, tables_dir, last_page=2)
    first_run = reads.api_pages.groupBy(F.col("base").alias("dataset_id")).agg(F.min("run_id").alias("run_id"))
    page1 = reads.pages.filter(F.col("page_no") == 1).select("run_id", F.col("valid").alias("_valid"))
    rec1 = reads.records.filter((F.col("page_no") == 1) & (F.col("pos") == 1)).select("run_id", "record")
    names = rec1.select("run_id", F.transform(rc.record_leaves(F.col("record")), lambda l: l["name"]).alias("_vars"))
    status = pg.pagination_statuses(reads.pairs, reads.pages, sp.paging_flags(reads.catalog)).select("run_id", "status")
    joined = (
        reads.catalog.select("dataset_id")
        .join(first_run, "dataset_id", "left")
        .join(page1, "run_id", "left")
        .join(names, "run_id", "left")
        .join(status, "run_id", "left")
    )
    erro = (
        F.when(F.col("run_id").isNull(), F.lit("sem leitura"))
        .when(~F.coalesce(F.col("_valid"), F.lit(False)), F.lit("corpo invalido"))
    )
    fine = erro.isNull()
    variables = joined.select(
        "dataset_id",
        F.when(fine, F.coalesce(F.col("_vars"), F.array().cast("array<string>"))).alias("variaveis"),
        F.when(fine, F.col("status")).alias("paginacao"),
        erro.alias("erro"),
    )
    write_variables_document(variables, f"{job_folder(spark, 'variables_catalog', out_dir)}/variaveis")
    return variables


# --- live query -----------------------------------------------------------------------------------------------------


def capped_records(reads: Reads, base: str, cap: int = LIVE_RECORD_CAP) -> DataFrame:
    """The first ``cap`` kept records of each read of ``base`` in (page, position) order (0 = the live ceiling).

    The position of a record in its read is the running count of kept records on earlier pages (a two-level prefix sum
    over pages) plus its rank inside its own page, so no window spans a whole read.
    """
    limit = cap or LIVE_RECORD_CEILING
    kept = reads.kept.filter(F.col("base") == base)
    per_page = kept.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("k"))
    before = pg.running_sum(per_page, "run_id", "page_no", ["k"]).select(
        "run_id", "page_no", (F.col("cum_k") - F.col("k")).alias("_before")
    )
    in_page = F.row_number().over(Window.partitionBy("run_id", "page_no").orderBy("pos"))
    ranked = kept.join(before, ["run_id", "page_no"]).withColumn("rank", F.col("_before") + in_page)
    return ranked.filter(F.col("rank") <= limit).drop("_before")


def cap_notices(reads: Reads, base: str, cap: int = LIVE_RECORD_CAP) -> DataFrame:
    """Reads of ``base`` that kept more records than the cap."""
    limit = cap or LIVE_RECORD_CEILING
    counts = reads.kept.filter(F.col("base") == base).groupBy("run_id").agg(F.count(F.lit(1)).alias("kept"))
    return counts.filter(F.col("kept") > limit).select(
        "run_id", F.format_string(f"A leitura tem %d registros; a resposta usa os primeiros {limit}.", F.col("kept")).alias("aviso")
    )


def _top_value(record: Column, key: str) -> Column:
    """Text of top-level ``key`` of a JSON record (null when absent or null)."""
    return F.try_element_at(F.from_json(record, "map<string,string>"), F.lit(key))


def _lenient_is(value: Column, wanted: str) -> Column:
    return F.lower(trim_ws(F.coalesce(value, F.lit("None")))) == wanted.strip(WHITESPACE).lower()


def limit_before_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dengue reads: first 1000 kept records per read, then the lenient filter classi_fin = '10'.

    Notices of the reads with more records than that are written beside.
    """
    reads = Reads.load(spark, tables_dir, DENGUE_READS)
    save_parts(spark, "limit_before_filter", out_dir, notices=cap_notices(reads, DENGUE_READS))
    capped = capped_records(reads, DENGUE_READS)
    return capped.filter(_lenient_is(_top_value(F.col("record"), "classi_fin"), "10")).select("run_id", "page_no", "pos")


def _leaf_map(record: Column) -> Column:
    return F.map_from_entries(F.transform(rc.record_leaves(record), lambda l: F.struct(l["name"], l["value"])))


@dataclass
class LiveAnswer:
    summary: DataFrame
    detail: DataFrame
    notices: DataFrame


def live_query(reads: Reads, base: str, filters: dict, group: str, detail_columns: list[str], cap: int = LIVE_RECORD_CAP) -> LiveAnswer:
    """Replay reads of ``base``: cap, flatten, lenient filter, and count per group in first-appearance order.

    Null, empty and absent group values are one group ``''``. The total row (``nivel`` 1) is the sum over groups.
    """
    capped = capped_records(reads, base, cap).withColumn("_leaf", _leaf_map(F.col("record")))
    cond = F.lit(True)
    for name, values in filters.items():
        wanted = [str(v).strip(WHITESPACE).lower() for v in (values if isinstance(values, list) else [values])]
        cond = cond & F.lower(trim_ws(F.coalesce(F.try_element_at("_leaf", F.lit(name)), F.lit("None")))).isin(wanted)
    rows = capped.filter(cond)
    key = F.coalesce(F.try_element_at("_leaf", F.lit(group)), F.lit(""))
    groups = rows.groupBy("run_id", key.alias(group)).agg(
        F.count(F.lit(1)).alias("registros"), F.min(F.struct("page_no", "pos")).alias("_first")
    )
    w = Window.partitionBy("run_id").orderBy(F.col("registros").desc(), F.col("_first"))
    body = groups.select("run_id", F.lit(0).alias("nivel"), group, "registros", F.row_number().over(w).cast("int").alias("ordem"))
    per_run = groups.groupBy("run_id").agg(F.sum("registros").cast("bigint").alias("registros"))
    runs = reads.runs.filter(F.col("base") == base).select("run_id")
    total = runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.lit(1).alias("nivel"),
        F.lit(None).cast("string").alias(group),
        F.coalesce(F.col("registros"), F.lit(0)).cast("bigint").alias("registros"),
        F.lit(0).alias("ordem"),
    )
    detail = rows.select(
        "run_id", "page_no", "pos", *[F.try_element_at("_leaf", F.lit(c)).alias(c) for c in detail_columns]
    )
    answered = groups.agg(F.coalesce(F.sum("registros"), F.lit(0))).scalar()
    detail = detail.filter(answered <= DETAIL_CEILING)
    return LiveAnswer(body.unionByName(total), detail, live_notices(reads, base, cap, detail_columns))


def live_notices(reads: Reads, base: str, cap: int, detail_columns: list[str]) -> DataFrame:
    """Notices of a live query per read: record cap reached, paging faults, repeated records, absent detail columns."""
    runs = reads.runs.filter(F.col("base") == base).select("run_id")
    gaps = pg.short_page_gaps(reads.stats, reads.stops).join(runs, "run_id").filter("incomplete").select(
        "run_id",
        F.format_string("página com %d de %d registros seguida de mais dados: totais incompletos", "returned", "requested").alias("aviso"),
    )
    stops = reads.stops.join(runs, "run_id").filter(F.col("stop").isin("repeat", "invalid")).select(
        "run_id", F.format_string("leitura interrompida na página %d (%s)", "stop_page", "stop").alias("aviso")
    )
    repeats = reads.stats.join(reads.stops, "run_id").join(runs, "run_id").filter(
        F.col("page_no") < F.col("stop_page")
    ).groupBy("run_id").agg(F.sum("repeated").alias("_r")).filter(F.col("_r") > 0).select(
        "run_id", F.format_string("%d registro(s) repetido(s) descartado(s)", "_r").alias("aviso")
    )
    names = reads.columns.join(runs, "run_id").select("run_id", "name")
    absent = (
        runs.select("run_id", F.explode(F.array(*[F.lit(c) for c in detail_columns])).alias("name"))
        .join(names, ["run_id", "name"], "left_anti")
        .select("run_id", F.format_string("coluna '%s' ausente nos registros", "name").alias("aviso"))
    )
    return cap_notices(reads, base, cap).unionByName(gaps).unionByName(stops).unionByName(repeats).unionByName(absent)


def live_dengue_query(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dengue reads: confirmed-class records per notifying municipality, first-appearance order, per read.

    The answer's detail rows and notices are written beside.
    """
    answer = live_query(
        Reads.load(spark, tables_dir, DENGUE_READS), DENGUE_READS, {"classi_fin": ["10"]}, "id_municip", ["dt_notific", "id_municip", "cs_sexo"]
    )
    save_parts(spark, "live_query", out_dir, detail=answer.detail, notices=answer.notices)
    return answer.summary


def _live_number(kind: Column, value: Column) -> Column:
    """A leaf as a number: JSON numbers as they are, strings read with :func:`num`, anything else skipped."""
    return F.when(kind == "number", value.try_cast("double")).when(kind == "string", num(value))


def _live_reject(kind: Column, value: Column) -> Column:
    filled = value.isNotNull() & (value != "")
    return filled & (kind != "null") & _live_number(kind, value).isNull()


def group_sum_live(reads: Reads, base: str, group: str, sums: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(summary, notices)``: live grouped sums per read of ``base`` (all kept records), groups in first-appearance
    order by the first sum, total row last; notices count the non-numeric values of each summed column."""
    kept = reads.kept.filter(F.col("base") == base)
    typed = kept.select(
        "run_id",
        "page_no",
        "pos",
        F.map_from_entries(
            F.transform(rc.record_leaves(F.col("record")), lambda l: F.struct(l["name"], F.struct(l["value"].alias("v"), l["kind"].alias("k"))))
        ).alias("_leaf"),
    )
    key = F.coalesce(F.try_element_at("_leaf", F.lit(group))["v"], F.lit(""))

    def leaf(name: str) -> tuple[Column, Column]:
        cell = F.try_element_at("_leaf", F.lit(name))
        return cell["k"], cell["v"]

    aggs = [F.count(F.lit(1)).alias("registros"), F.min(F.struct("page_no", "pos")).alias("_first")]
    for s in sums:
        k, v = leaf(s)
        aggs.append(F.coalesce(F.sum(_live_number(k, v)), F.lit(0.0)).alias(f"soma_{s}"))
        aggs.append(F.count_if(_live_reject(k, v)).alias(f"_rej_{s}"))
    groups = typed.groupBy("run_id", key.alias(group)).agg(*aggs)
    first_sum = f"soma_{sums[0]}" if sums else "registros"
    w = Window.partitionBy("run_id").orderBy(F.col(first_sum).desc(), F.col("_first"))
    measures = ["registros"] + [f"soma_{s}" for s in sums]
    body = groups.select("run_id", F.lit(0).alias("nivel"), group, *measures, F.row_number().over(w).cast("int").alias("ordem"))
    per_run = groups.groupBy("run_id").agg(
        F.sum("registros").cast("bigint").alias("registros"), *[F.sum(f"soma_{s}").alias(f"soma_{s}") for s in sums]
    )
    runs = reads.runs.filter(F.col("base") == base).select("run_id")
    total = runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.lit(1).alias("nivel"),
        F.lit(None).cast("string").alias(group),
        F.coalesce(F.col("registros"), F.lit(0)).cast("bigint").alias("registros"),
        *[F.coalesce(F.col(f"soma_{s}"), F.lit(0.0)).alias(f"soma_{s}") for s in sums],
        F.lit(0).alias("ordem"),
    )
    rejects = groups.groupBy("run_id").agg(*[F.sum(f"_rej_{s}").alias(s) for s in sums])
    rejected = rejects.select(
        "run_id",
        F.inline(F.array(*[F.struct(F.lit(s).alias("coluna"), F.col(s).cast("bigint").alias("nao_numericos")) for s in sums])),
    ).filter(F.col("nao_numericos") > 0)
    rejected = rejected.select(
        "run_id", F.format_string("%d célula(s) de '%s' ficaram fora da soma: não são números", "nao_numericos", "coluna").alias("aviso")
    )
    runs = kept.select("run_id").distinct()
    names = reads.columns.select("run_id", "name")
    absent = (
        runs.select("run_id", F.explode(F.array(*[F.lit(c) for c in [group, *sums]])).alias("name"))
        .join(names, ["run_id", "name"], "left_anti")
        .select("run_id", F.format_string("nenhum registro da leitura tem a coluna '%s'", "name").alias("aviso"))
    )
    return body.unionByName(total), rejected.unionByName(absent)


def group_sum_live_production(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outpatient production reads: quantity and amount per complexity level, per read.

    Notices of cells that are no numbers and of absent columns are written beside.
    """
    summary, notices = group_sum_live(
        Reads.load(spark, tables_dir, PRODUCTION_READS), PRODUCTION_READS, "ds_complex", ["qt_procedimento", "nu_valor_procedimento"]
    )
    save_parts(spark, "group_sum_live", out_dir, notices=notices)
    return summary

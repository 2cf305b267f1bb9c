"""Page-quality diagnosis of paginated reads.

A reader walks pages 1, 2, ... of a read and stops before the first page that is missing (no successful response),
has an invalid body, gives no records, or gives no record it has not seen earlier in the read. These rules, and the
faults a real API shows (short pages followed by more data, overlapping pages, a read that starts over, every page
identical, offsets read as record positions), are computed here from per-page statistics:

* ``stats``: one row per successful page with ``n`` (records, 0 when invalid) and ``new`` (records whose first copy
  in the read is on this page);
* ``stops``: one row per read with the page that ends the walk and why.

All of it is grouped aggregates and equi-joins on (read, page); nothing collects a read into one task. Running totals
over pages use a two-level (block, page) prefix sum, so a read with millions of pages is still spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024  # pages per block of the two-level running sum


def page_stats(pages: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per successful page: run, base, page_no, requested, valid, n, new, repeated and the catalogue flags."""
    new = firsts.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("new"))
    cols = ["run_id", "base", "page_no", "requested", "fetched_at", "valid", "n", "_has_limit", "_has_offset", "_catalogued"]
    stats = pages.select(*cols).join(new, ["run_id", "page_no"], "left")
    stats = stats.withColumn("new", F.coalesce(F.col("new"), F.lit(0)).cast("int"))
    return stats.withColumn("repeated", (F.col("n") - F.col("new")).cast("int"))


def runs_of(stats: DataFrame) -> DataFrame:
    """One row per read: ``run_id``, ``base``."""
    return stats.groupBy("run_id").agg(F.first("base").alias("base"))


def stop_pages(stats: DataFrame) -> DataFrame:
    """Per read: ``stop_page`` (first page not walked) and ``stop`` (empty, repeat, invalid or end).

    ``end`` means the next page is missing. The first missing page number is found by an anti-join of ``page_no + 1``
    (and page 1) against the pages present.
    """
    kind = F.when(~F.col("valid"), F.lit("invalid")).when(F.col("n") == 0, F.lit("empty")).otherwise(F.lit("repeat"))
    bad = (
        stats.filter(~F.col("valid") | (F.col("n") == 0) | (F.col("new") == 0))
        .groupBy("run_id")
        .agg(F.min(F.struct(F.col("page_no"), kind.alias("kind"))).alias("_bad"))
    )
    present = stats.select("run_id", "page_no")
    candidates = present.select("run_id", (F.col("page_no") + 1).alias("page_no")).unionByName(
        present.select("run_id", F.lit(1).alias("page_no"))
    )
    gaps = candidates.join(present, ["run_id", "page_no"], "left_anti").groupBy("run_id").agg(
        F.min("page_no").alias("_gap")
    )
    joined = gaps.join(bad, "run_id", "left")
    use_bad = F.col("_bad").isNotNull() & (F.col("_bad.page_no") < F.col("_gap"))
    return joined.select(
        "run_id",
        F.when(use_bad, F.col("_bad.page_no")).otherwise(F.col("_gap")).cast("int").alias("stop_page"),
        F.when(use_bad, F.col("_bad.kind")).otherwise(F.lit("end")).alias("stop"),
    )


def kept_records(firsts: DataFrame, stops: DataFrame) -> DataFrame:
    """First copies on walked pages: exactly the records a page-by-page reader keeps."""
    return firsts.join(stops.select("run_id", "stop_page"), "run_id").filter(F.col("page_no") < F.col("stop_page"))


def short_page_gaps(stats: DataFrame, stops: DataFrame) -> DataFrame:
    """Per read: ``incomplete`` when a short page is followed by a walked page with new records.

    ``returned`` and ``requested`` describe the first such short page (null when the read is complete).
    """
    short = stats.filter(F.col("n") < F.col("requested")).select("run_id", "page_no", "n", "requested")
    following = stats.select("run_id", (F.col("page_no") - 1).alias("page_no"), F.col("page_no").alias("_next"), F.col("new").alias("_next_new"))
    gaps = (
        short.join(following, ["run_id", "page_no"])
        .join(stops.select("run_id", "stop_page"), "run_id")
        .filter((F.col("_next") < F.col("stop_page")) & (F.col("_next_new") > 0))
        .groupBy("run_id")
        .agg(F.min(F.struct("page_no", "n", "requested")).alias("_g"))
    )
    return (
        stops.select("run_id")
        .join(gaps, "run_id", "left")
        .select(
            "run_id",
            F.col("_g").isNotNull().alias("incomplete"),
            F.col("_g.n").cast("int").alias("returned"),
            F.col("_g.requested").cast("int").alias("requested"),
        )
    )


def first_two_pages(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per read: ``a`` and ``b``, the fingerprints of pages 1 and 2 in position order (empty when missing).

    Only the records of pages 1 and 2 are shuffled; each list is bounded by the page size.
    """
    p12 = (
        records.filter(F.col("page_no").isin(1, 2))
        .groupBy("run_id", "page_no")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "fp"))).alias("_l"))
        .select("run_id", "page_no", F.transform("_l", lambda x: x["fp"]).alias("fps"))
    )
    a = p12.filter(F.col("page_no") == 1).select("run_id", F.col("fps").alias("a"))
    b = p12.filter(F.col("page_no") == 2).select("run_id", F.col("fps").alias("b"))
    empty = F.array().cast("array<string>")
    return runs.join(a, "run_id", "left").join(b, "run_id", "left").select(
        "run_id", "base", F.coalesce("a", empty).alias("a"), F.coalesce("b", empty).alias("b")
    )


def _shifted(a: Column, b: Column) -> Column:
    """b's first len(a)-1 records equal a's records 2..len(a)."""
    m = F.size(a) - 1
    return (F.size(b) >= m) & (F.slice(b, 1, m) == F.slice(a, 2, m))


def offset_modes(pairs: DataFrame) -> DataFrame:
    """Per read: ``record_offsets`` (page 2 is page 1 shifted by one record, page 1 longer than 2) and ``overlap``."""
    a, b = F.col("a"), F.col("b")
    shifted = (F.size(a) > 2) & _shifted(a, b)
    return pairs.select(
        "run_id",
        shifted.alias("record_offsets"),
        F.when(shifted, F.size(a) - 1).otherwise(F.lit(0)).cast("int").alias("overlap"),
    )


def pagination_statuses(pairs: DataFrame, pages: DataFrame, flags: DataFrame) -> DataFrame:
    """Per read: ``status`` from its first two pages (repetida > registro > incompleta > ok; sem paginação when the
    dataset has no paging parameters), ``page1`` and ``page2`` sizes.

    ``flags`` has one row per dataset of the API catalogue and is broadcast.
    """
    page1 = pages.filter(F.col("page_no") == 1).select("run_id", F.col("requested").alias("_n"))
    a, b = F.col("a"), F.col("b")
    unpaged = F.coalesce(F.col("_catalogued"), F.lit(False)) & ~(F.col("_has_limit") & F.col("_has_offset"))
    status = (
        F.when(unpaged, F.lit("sem paginação"))
        .when((F.size(a) > 0) & (F.size(b) > 0) & (a == b), F.lit("repetida"))
        .when((F.size(a) > 1) & _shifted(a, b), F.lit("registro"))
        .when((F.size(a) > 0) & (F.size(a) < F.col("_n")) & (F.size(b) > 0), F.lit("incompleta"))
        .otherwise(F.lit("ok"))
    )
    return (
        pairs.join(page1, "run_id", "left")
        .join(F.broadcast(flags), "base", "left")
        .select("run_id", "base", status.alias("status"), F.size(a).cast("int").alias("page1"), F.size(b).cast("int").alias("page2"))
    )


def repeat_stops(stats: DataFrame) -> DataFrame:
    """Per read: first page with records but none new, pages after it and records on it and after."""
    stop = stats.groupBy("run_id").agg(
        F.min(F.when((F.col("n") > 0) & (F.col("new") == 0), F.col("page_no"))).alias("stop_page")
    )
    joined = stats.join(stop, "run_id")
    return joined.groupBy("run_id").agg(
        F.first("stop_page").cast("int").alias("stop_page"),
        F.count_if(F.col("page_no") > F.col("stop_page")).cast("int").alias("pages_after"),
        F.coalesce(F.sum(F.when(F.col("page_no") >= F.col("stop_page"), F.col("n"))), F.lit(0)).cast("bigint").alias("records_ignored"),
    )


def empty_page_stops(stats: DataFrame) -> DataFrame:
    """Per read: first valid page with no records; successful pages before it, and how many of them were short."""
    empty = stats.groupBy("run_id").agg(
        F.min(F.when(F.col("valid") & (F.col("n") == 0), F.col("page_no"))).alias("empty_page")
    )
    joined = stats.join(empty, "run_id")
    before = F.col("empty_page").isNull() | (F.col("page_no") < F.col("empty_page"))
    return joined.groupBy("run_id").agg(
        F.first("empty_page").cast("int").alias("empty_page"),
        F.count_if(before).cast("int").alias("pages_before"),
        F.count_if(before & (F.col("n") < F.col("requested"))).cast("int").alias("short_pages_before"),
    )


def running_sum(df: DataFrame, part: str, order: str, values: Sequence[str], block: int = BLOCK) -> DataFrame:
    """Add ``cum_<value>`` = sum of ``value`` over rows of the same ``part`` with ``order`` up to this row.

    Two levels: totals per block of ``block`` consecutive ``order`` values get a prefix sum over blocks, and rows get a
    prefix sum inside their block; a window never spans more than one block of rows or one row per block.
    """
    blk = F.floor(F.col(order) / block)
    with_blk = df.withColumn("_blk", blk)
    totals = with_blk.groupBy(part, "_blk").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part, "_blk", *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_bo_{v}") for v in values]
    )
    inside = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = with_blk.join(offsets, [part, "_blk"])
    for v in values:
        out = out.withColumn(f"cum_{v}", (F.col(f"_bo_{v}") + F.sum(v).over(inside)).cast("bigint"))
    return out.drop("_blk", *[f"_bo_{v}" for v in values])


def record_key(record: Column, base: Column) -> Column:
    """Entity key of a record as canonical JSON text: ``nu_notific`` for notification bases, ``codigo_cnes`` for the
    facilities base, ``id`` otherwise; absent and null keys are the JSON text ``null``."""
    members = F.from_json(record, "map<string,variant>")
    name = (
        F.when(base.like("vigilancia/%-notificacoes"), F.lit("nu_notific"))
        .when(base == "rede/estabelecimentos-saude", F.lit("codigo_cnes"))
        .otherwise(F.lit("id"))
    )
    return F.coalesce(F.to_json(F.try_element_at(members, name)), F.lit("null"))


def distinct_growth(stats: DataFrame, records: DataFrame) -> DataFrame:
    """Per read and page: records, new records, new keys and the running distinct totals of both."""
    keyed = records.withColumn("_key", record_key(F.col("record"), F.col("base")))
    first_keys = keyed.groupBy("run_id", "_key").agg(F.min(F.struct("page_no", "pos")).alias("_f"))
    new_keys = first_keys.groupBy("run_id", F.col("_f.page_no").alias("page_no")).agg(F.count(F.lit(1)).alias("new_keys"))
    per_page = stats.select("run_id", "page_no", "n", "new").join(new_keys, ["run_id", "page_no"], "left")
    per_page = per_page.withColumn("new_keys", F.coalesce(F.col("new_keys"), F.lit(0)))
    grown = running_sum(per_page, "run_id", "page_no", ["new", "new_keys"])
    return grown.select(
        "run_id",
        "page_no",
        F.col("n").cast("int").alias("records"),
        F.col("new").cast("int").alias("new_records"),
        F.col("new_keys").cast("int").alias("new_keys"),
        F.col("cum_new").alias("distinct_records"),
        F.col("cum_new_keys").alias("distinct_keys"),
    )

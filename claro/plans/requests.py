"""Batch run of saved user requests: parse each request's filter text and column lists, then answer every request
(rows, groups, sums) against its base.

Running requests one by one would be one Spark job per request. Instead requests are grouped by *signature* — the
sorted filter columns and the sorted group columns — and each base is scanned once: rows that agree in every filtered or
grouped column are counted and summed together, each such combination gives one ``(signature, filter key, group key)`` cell
per signature of its base, cells are added up, and the requests join the result on ``(signature, filter key)``. Only sums
are shuffled, partly added before they leave a task, so neither many signatures nor a request without filters, which every
row answers, gathers the rows of a base. The work grows with the base and the number of distinct signatures, not with the
number of requests.

A request is ``erro`` when its filter text is invalid, it names a column its base lacks (names are exact and
case-sensitive), or a group column clashes with an output name (``registros``, ``soma_<column>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.functions.numbers import num
from claro.functions.text import col, parse_pairs, split_list
from claro.sources.tables import as_text, read_table, spread

REQUESTS = "saved_requests"
BASES = ["dengue_cases", "outpatient_production", "health_facilities"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``filtros`` (map), ``erro_filtros``, ``colunas``, ``agrupar`` and ``somar`` (repeats once)."""
    filters, bad = parse_pairs("filtros_texto")
    return requests.select(
        "request_id",
        "base",
        filters.alias("filtros"),
        bad.alias("erro_filtros"),
        split_list("colunas_texto").alias("colunas"),
        F.array_distinct(split_list("agrupar_texto")).alias("agrupar"),
        F.array_distinct(split_list("somar_texto")).alias("somar"),
    )


def _validity(parsed: DataFrame, base: str, columns: list[str]) -> DataFrame:
    known = F.array(*[F.lit(c) for c in columns])
    named = F.concat(
        F.coalesce(F.map_keys("filtros"), F.array().cast("array<string>")), F.col("colunas"), F.col("agrupar"), F.col("somar")
    )
    outputs = F.concat(F.array(F.lit("registros")), F.transform("somar", lambda s: F.concat(F.lit("soma_"), s)))
    clash = F.exists("agrupar", lambda g: F.array_contains(outputs, g))
    ok = ~F.col("erro_filtros") & (F.size(F.array_except(named, known)) == 0) & ~clash
    return parsed.filter(F.col("base") == base).withColumn("ok", ok)


def _shapes(checked: DataFrame) -> dict[str, tuple[list, list[str]]]:
    """Per base: the distinct request signatures (sorted filter columns, sorted group columns) and summed columns.

    They are a handful of column-name lists — the shape of the requests, not data — collected in one small job.
    """
    rows = (
        checked.filter("ok")
        .select("base", F.array_sort(F.map_keys("filtros")).alias("_f"), F.array_sort("agrupar").alias("_g"), "somar")
        .groupBy("base", "_f", "_g")
        .agg(F.array_distinct(F.flatten(F.collect_list("somar"))).alias("s"))
        .collect()
    )
    shapes: dict[str, tuple[list, list[str]]] = {}
    for r in rows:
        sigs, summed = shapes.setdefault(r["base"], ([], []))
        sigs.append((r["_f"], r["_g"]))
        summed.extend(x for x in r["s"] if x not in summed)
    return {b: (sorted(sigs), sorted(summed)) for b, (sigs, summed) in shapes.items()}


def _answers_for_base(base_df: DataFrame, mine: DataFrame, signatures: list, summed: list[str]) -> DataFrame:
    """Answers of the valid requests ``mine`` against one base (see module doc)."""
    spark = base_df.sparkSession
    signed = mine.select(
        "request_id",
        "filtros",
        "somar",
        F.array_sort(F.map_keys("filtros")).alias("_f"),
        F.array_sort(F.col("agrupar")).alias("_g"),
    )
    if not signatures:
        return spark.createDataFrame([], "request_id bigint, registros bigint, grupos bigint, somas map<string,double>")
    sig_table = spark.createDataFrame(
        [(i, f, g) for i, (f, g) in enumerate(signatures)], "sig int, _f array<string>, _g array<string>"
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("sig"),
                F.array(*[col(c) for c in f]).cast("array<string>").alias("fkey"),
                F.array(*[col(c) for c in g]).cast("array<string>").alias("gkey"),
            )
            for i, (f, g) in enumerate(signatures)
        ]
    )
    asked = signed.join(F.broadcast(sig_table), ["_f", "_g"]).select(
        "request_id",
        "sig",
        "somar",
        F.transform("_f", lambda k: F.element_at("filtros", k)).alias("fkey"),
    )
    sums = [f"_s{j}" for j in range(len(summed))]
    keys = sorted({c for f, g in signatures for c in list(f) + list(g)})
    rows = spread(base_df.select(*[col(c) for c in sorted({*keys, *summed})]))
    combined = rows.groupBy(*[col(c) for c in keys]).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(num(col(c))).alias(s) for c, s in zip(summed, sums)]
    )
    combined = combined.filter("_rows > 0")  # without keys, an empty base gives a row too
    cube = combined.select(F.explode(cells).alias("c"), "_rows", *sums).groupBy("c.sig", "c.fkey", "c.gkey").agg(
        F.sum("_rows").alias("_rows"), *[F.sum(s).alias(s) for s in sums]
    )
    per_key = cube.groupBy("sig", "fkey").agg(
        F.sum("_rows").alias("registros"),
        F.count(F.lit(1)).alias("grupos"),
        *[F.sum(s).alias(s) for s in sums],
    )
    joined = asked.join(per_key, ["sig", "fkey"], "left")
    sums_by_name = F.map_from_arrays(
        F.array(*[F.lit(s) for s in summed]).cast("array<string>"),
        F.array(*[F.coalesce(F.col(s), F.lit(0.0)) for s in sums]).cast("array<double>"),
    )
    somas = F.map_from_entries(
        F.transform("somar", lambda s: F.struct(s, F.coalesce(F.try_element_at(sums_by_name, s), F.lit(0.0))))
    )
    return joined.select(
        "request_id",
        F.coalesce(F.col("registros"), F.lit(0)).cast("bigint").alias("registros"),
        F.coalesce(F.col("grupos"), F.lit(0)).cast("bigint").alias("grupos"),
        somas.cast("map<string,double>").alias("somas"),
    )


def run_saved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, filtered rows, groups and sums of every saved request (null answers on ``erro``)."""
    parsed = parse_requests(read_table(spark, tables_dir, REQUESTS))
    bases = {name: as_text(read_table(spark, tables_dir, name)) for name in BASES}
    checked = {name: _validity(parsed, name, df.columns) for name, df in bases.items()}
    everything = None
    for frame in checked.values():
        everything = frame if everything is None else everything.unionByName(frame)
    shapes = _shapes(everything)
    parts = []
    for name, base_df in bases.items():
        signatures, summed = shapes.get(name, ([], []))
        answers = _answers_for_base(base_df, checked[name].filter("ok"), signatures, summed)
        parts.append(
            checked[name].join(answers, "request_id", "left").select(
                "request_id",
                F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("erro")).alias("estado"),
                "registros",
                "grupos",
                "somas",
            )
        )
    unknown = parsed.filter(~F.col("base").isin(BASES)).select(
        "request_id",
        F.lit("erro").alias("estado"),
        F.lit(None).cast("bigint").alias("registros"),
        F.lit(None).cast("bigint").alias("grupos"),
        F.lit(None).cast("map<string,double>").alias("somas"),
    )
    out = unknown
    for p in parts:
        out = out.unionByName(p)
    return out

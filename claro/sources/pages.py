"""Landed API pages: one row per HTTP response of a paginated read, and the records each body carries.

A *read* (``run_id``) fetched pages 1, 2, ... of one dataset (``base``); every attempt was landed with its status and
body. Only the successful (HTTP 200) response of a page counts, and rows landed twice count once.

Bodies follow one of several envelopes; the first rule that applies gives the records:

1. a JSON list gives its items;
2. an object whose list key (from the dataset catalogue) holds a list gives that list;
3. an object with exactly one key, holding a list, gives that list;
4. any other object is one record;
5. JSON ``null`` gives nothing; a scalar ``x`` gives ``{"valor": x}``;
6. a list item that is not an object becomes ``{"valor": item}``.

A body that is not valid JSON is *invalid*: it gives no records and is reported. Records keep their key order, which
decides column order later; their fingerprint is equal exactly when they are equal as JSON values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claro.functions.json_values import page_records_udf
from claro.sources.tables import spread

OK = 200


def paging_flags(catalog: DataFrame) -> DataFrame:
    """Per dataset (``base``): its list key and which paging parameters it has."""
    return catalog.select(
        F.col("dataset_id").alias("base"),
        "chave_lista",
        F.col("param_limite").isNotNull().alias("_has_limit"),
        F.col("param_deslocamento").isNotNull().alias("_has_offset"),
        F.lit(True).alias("_catalogued"),
    )


def successful_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The HTTP 200 response of each (run, page), parsed, copies collapsed, with the dataset's paging flags.

    Bodies are parsed where they are read (:func:`with_records`, in the scan tasks, spread over the cluster when the
    table has few splits), so parsing is parallel at any size; then one aggregate keyed by (run, page) keeps the latest
    successful attempt, with map-side partial aggregation so a page landed many times does not make a hot task. The
    catalogue has one row per API dataset (a fixed, schema-sized table) and is broadcast.
    """
    keys = paging_flags(catalog)
    ok = spread(pages.filter(F.col("http_status") == OK)).join(F.broadcast(keys), "base", "left")
    parsed = with_records(ok).drop("body")
    value_cols = [c for c in parsed.columns if c not in ("run_id", "page_no")]
    latest = parsed.groupBy("run_id", "page_no").agg(F.max_by(F.struct(*value_cols), F.col("attempt")).alias("p"))
    return latest.select("run_id", "page_no", "p.*")


def with_records(pages: DataFrame) -> DataFrame:
    """Add ``valid``, ``records`` (record texts, null when invalid), ``fps`` (their fingerprints) and ``n``."""
    return (
        pages.withColumn("_recs", page_records_udf()("body", "chave_lista"))
        .withColumn("valid", F.col("_recs").isNotNull())
        .withColumn("records", F.col("_recs.record"))
        .withColumn("fps", F.col("_recs.fp"))
        .withColumn("n", F.coalesce(F.size("_recs"), F.lit(0)).cast("int"))
        .drop("_recs")
    )


def explode_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of the valid pages: the page columns in ``keep``, ``pos`` (1-based), ``record`` and ``fp``.

    Invalid pages have no list of records to explode. A filter on ``valid`` would have their bodies parsed a second time.
    """
    keep = keep or ["run_id", "base", "page_no"]
    zipped = F.arrays_zip(F.col("records").alias("record"), F.col("fps").alias("fp"))
    rows = pages.select(*keep, F.posexplode(zipped).alias("pos", "_r"))
    return rows.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "_r.record", "_r.fp")

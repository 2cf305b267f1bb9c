"""Secrets in texts, with a ledger of what has been scanned.

Texts are addressed by their SHA-256, so a text that many documents or many versions of a document share is scanned once.
The ledger has one row for each text and version of the rules; a later run scans only pairs that it lacks. Findings are
joined back to every document that holds the text. All of it is DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the pattern's group ``value``."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGN, 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]+"),
    Rule("login_url", "[a-z]{3,10}://[^/\\s:@]{1,64}:[^/\\s:@]{6,64}@"),
)
BASE = ("assign", "access", "hex")
MASK = "[secret]"
SPANS = "array<struct<start:bigint,place:int,end:bigint,kind:string>>"
LEDGER = f"blob binary, version string, spans {SPANS}"


def version(rules: tuple[Rule, ...]) -> str:
    """Name of a set of rules, which changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def address(text: Column | str) -> Column:
    """SHA-256 of a text; null counts as an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _found(rule: Rule, place: int) -> Column:
    """The rule's matches in ``text``: lengths of the text before each one, of the match and of its value."""
    before = F.transform(F.split("text", rule.pattern, -1), F.length)
    matches, values = (F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(g)), F.length) for g in (0, rule.value))
    zipped = F.arrays_zip(before.alias("before"), matches.alias("size"), values.alias("value"))
    hit = F.when(F.col("text").rlike(rule.pattern), F.slice(zipped, 1, F.size(matches)))
    return F.struct(F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"), hit.alias("hits"))


def scan(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans) of distinct texts given as (blob, text); texts without findings have no row.

    Spans are in code points, sorted by start and then by the rules' order; within a kind they don't overlap.
    """
    kinds = F.array(*(_found(rule, i) for i, rule in enumerate(rules)))
    each = texts.where(F.col("text").rlike("|".join(r.pattern for r in rules))).select("blob", F.explode(kinds).alias("k"))
    hits = each.select("blob", "k.place", "k.kind", "k.least", F.posexplode("k.hits").alias("at", "hit"))
    so_far = Window.partitionBy("blob", "place").orderBy("at")
    ends = hits.withColumn("end", F.sum(F.col("hit.before") + F.col("hit.size")).over(so_far)).where("hit.value >= least")
    span = F.struct((F.col("end") - F.col("hit.size")).alias("start"), "place", "end", "kind")
    return ends.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def update_ledger(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (blob, version, spans) for the texts that the ledger lacks under these rules."""
    seen = documents.select(address("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        seen = seen.join(ledger.where(F.col("version") == version(rules)).select("blob"), "blob", "left_anti")
    texts = seen.groupBy("blob").agg(F.first("text").alias("text"))
    found = scan(texts, rules)
    if ledger is None:  # a caller that keeps no ledger needs only the findings
        return found.select("blob", F.lit(version(rules)).alias("version"), "spans")
    new = seen.select("blob").distinct().join(found, "blob", "left")
    return new.select("blob", F.lit(version(rules)).alias("version"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def with_findings(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of the documents with the column ``spans``: what the ledger holds on its text, or an empty list."""
    held = ledger.where((F.col("version") == version(rules)) & (F.size("spans") > 0)).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = documents.withColumn("_blob", address("text")).join(held, "_blob", "left")
    return joined.withColumn("spans", F.coalesce("_spans", F.array().cast(SPANS))).drop("_blob", "_spans")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a mask; spans that overlap become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<skip:bigint,upto:bigint,after:bigint>>").alias("cuts"))

    def add(done: Column, span: Column) -> Column:
        cut = F.struct(done["at"].alias("skip"), F.greatest(span["start"], done["at"]).alias("upto"), span["end"].alias("after"))
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(span["end"].alias("at"), F.concat(done["cuts"], F.array(cut)).alias("cuts")))

    merged = F.aggregate(spans, start, add)

    def part(cut: Column) -> Column:
        between = F.substring(text, (cut["skip"] + 1).cast("int"), (cut["upto"] - cut["skip"]).cast("int"))
        return F.concat(between, F.when((cut["upto"] > cut["skip"]) | (cut["skip"] == 0), MASK).otherwise(""))

    rest = F.substring(text, (merged["at"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(merged["cuts"], part), ""), rest))


def without_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, with their columns, and every secret in a text masked."""
    own = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    told = with_findings(documents.select("text", own.alias("_row")), update_ledger(documents, rules=rules), rules)
    text = masked(F.col("text"), F.col("spans"))
    return told.select(*(text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns))


def stored_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """The ledger kept in a folder, or None where there is none yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(LEDGER).parquet(folder)


def extend_ledger(documents: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts that the ledger in ``folder`` lacks under these rules, add them to it and return all of it."""
    spark = documents.sparkSession
    held = stored_ledger(spark, folder)
    update_ledger(documents, spark.createDataFrame([], LEDGER) if held is None else held, rules).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def secret_spans(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text.

    With a ``ledger`` folder, only texts that earlier runs haven't scanned under the same rules are scanned, and added to it.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    known = update_ledger(documents) if ledger is None else extend_ledger(documents, ledger)
    held = with_findings(documents, known).drop("text")

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return held.select("doc_id", *map(count, BASE), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))

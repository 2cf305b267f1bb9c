"""Quality jobs: value-rule violations per rule, quarantine of violating rows, and a quality sheet per base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.operators import quality as q
from claro.sources.storage import job_folder
from claro.sources.tables import as_text, read_table

RULES = "value_rules"
RULED_TABLES = ["dengue_cases", "outpatient_production", "health_facilities"]
REPORTED_TABLES = ["dengue_cases", "outpatient_production"]


def text_base(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as its saved all-text base (typed or nested tables are flattened to text)."""
    return as_text(read_table(spark, tables_dir, name))


def validate_values(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Violations per table, column and check of the declared value rules.

    The violating rows of each table, with column and rule, are written to ``quarantine_dir``, or to a new folder of this
    run; the counts are taken from them.
    """
    rules = q.read_rules(read_table(spark, tables_dir, RULES))
    quarantine = job_folder(spark, "quarantine", quarantine_dir)
    parts = []
    for name in RULED_TABLES:
        if not any(r.base == name for r in rules):
            continue
        base = text_base(spark, tables_dir, name)
        found = q.violations(base, name, rules)
        found.write.parquet(f"{quarantine}/{name}")
        parts.append(q.violation_counts(spark.read.schema(found.schema).parquet(f"{quarantine}/{name}"), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def base_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality sheet of every column of the dengue and outpatient bases."""
    rules = q.read_rules(read_table(spark, tables_dir, RULES))
    sheets = [q.quality_sheet(text_base(spark, tables_dir, n), n, rules) for n in REPORTED_TABLES]
    out = sheets[0]
    for s in sheets[1:]:
        out = out.unionByName(s)
    return out.withColumn("registros", F.col("registros").cast("bigint"))

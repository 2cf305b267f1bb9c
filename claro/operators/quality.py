"""Value rules and quality sheets.

A rule (one row of a rules table) names a table, a column and what its values must meet: a type (integer, number,
boolean, text), allowed values, an inclusive minimum and maximum, and whether a value is required. Null and empty text
are *absent* and fail only ``obrigatorio``. Otherwise the value is trimmed; one of the wrong type fails only that check, any
other fails every check of allowed values, minimum and maximum that it does not meet.

Rules are configuration, one row per column, so they are read to the driver to build one check expression per rule;
the data itself is checked by Spark in one scan per table, and violations are counted with one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claro.functions.numbers import is_reject, num
from claro.functions.text import col, trim_ws
from claro.operators.profile import NUMERIC_SHARE, cell_counts, column_list
from claro.sources.tables import spread

INTEGER = r"\A[+-]?\d(_?\d)*\z"
NUMBER = r"(?i)\A[+-]?(((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?|nan|inf|infinity)\z"
# Words read as booleans, as text in the order true-words then false-words.
TRUE_WORDS = ["true", "1", "sim", "s"]
FALSE_WORDS = ["false", "0", "nao", "não", "n"]


@dataclass(frozen=True)
class Rule:
    base: str
    coluna: str
    tipo: str
    valores: tuple[str, ...] | None
    minimo: float | None
    maximo: float | None
    obrigatorio: bool


def read_rules(rules: DataFrame) -> list[Rule]:
    """The rules table as :class:`Rule` objects (one per column; repeated rows collapse)."""
    rows = rules.dropDuplicates(["base", "coluna"]).collect()
    return [
        Rule(
            r["base"],
            r["coluna"],
            r["tipo"],
            tuple(r["valores"]) if r["valores"] is not None else None,
            r["minimo"],
            r["maximo"],
            bool(r["obrigatorio"]),
        )
        for r in rows
    ]


def _typed(v: Column, tipo: str) -> tuple[Column, Column | None, Column | None]:
    """(type ok, converted text for allowed values, numeric value for ranges) of a trimmed value."""
    if tipo == "integer":
        ok = v.rlike(INTEGER)
        digits = F.regexp_replace(v, "_", "")
        as_dec = digits.try_cast("decimal(38,0)")
        return ok, as_dec.cast("string"), as_dec.cast("double")
    if tipo == "number":
        ok = v.rlike(NUMBER)
        x = F.regexp_replace(v, "_", "").try_cast("double")
        lowered = F.lower(v)
        x = (
            F.when(lowered.rlike(r"\A[+]?(inf|infinity)\z"), F.lit(float("inf")))
            .when(lowered.rlike(r"\A-(inf|infinity)\z"), F.lit(float("-inf")))
            .when(lowered.rlike(r"\A[+-]?nan\z"), F.lit(float("nan")))
            .otherwise(x)
        )
        return ok, x.cast("string"), x
    if tipo == "boolean":
        lowered = F.lower(v)
        ok = lowered.isin(TRUE_WORDS + FALSE_WORDS)
        return ok, F.when(lowered.isin(TRUE_WORDS), F.lit("true")).otherwise(F.lit("false")), None
    return F.lit(True), v, None


def failing_checks(value: Column, rule: Rule) -> Column:
    """Names of the checks of ``rule`` that ``value`` fails, empty when it passes."""
    v = trim_ws(value)
    ok, converted, number = _typed(v, rule.tipo)
    checks = []
    if rule.valores is not None:
        checks.append(F.when(~F.coalesce(converted.isin(list(rule.valores)), F.lit(False)), F.lit("valores")))
    if number is not None:
        comparable = ~F.isnan(number)
        if rule.minimo is not None:
            checks.append(F.when(comparable & (number < F.lit(rule.minimo)), F.lit("minimo")))
        if rule.maximo is not None:
            checks.append(F.when(comparable & (number > F.lit(rule.maximo)), F.lit("maximo")))
    none = F.array().cast("array<string>")
    return (
        F.when(value.isNull() | (value == ""), F.array(F.lit("obrigatorio")) if rule.obrigatorio else none)
        .when(~ok, F.array(F.lit("tipo")))
        .otherwise(F.array_compact(F.array(*checks)) if checks else none)
    )


def violations(df: DataFrame, base: str, rules: Sequence[Rule]) -> DataFrame:
    """Violating cells of ``df``: every input column plus ``coluna`` and ``regra`` (one row per cell and failing check)."""
    mine = [r for r in rules if r.base == base and r.coluna in set(df.columns)]
    if not mine:
        return df.limit(0).select("*", F.lit(None).cast("string").alias("coluna"), F.lit(None).cast("string").alias("regra"))
    failed = F.array(*[F.struct(F.lit(r.coluna).alias("coluna"), failing_checks(col(r.coluna), r).alias("regras")) for r in mine])
    cells = spread(df).select("*", F.explode(F.filter(failed, lambda c: F.size(c["regras"]) > 0)).alias("_c"))
    found = cells.select("*", F.explode("_c.regras").alias("_r"))
    return found.select(*[col(c) for c in df.columns], F.col("_c.coluna").alias("coluna"), F.col("_r").alias("regra"))


def violation_counts(found: DataFrame, base: str) -> DataFrame:
    """``base``, ``coluna``, ``regra``, ``violacoes`` of the cells that :func:`violations` found."""
    return found.groupBy("coluna", "regra").agg(F.count(F.lit(1)).alias("violacoes")).select(
        F.lit(base).alias("base"), "coluna", "regra", "violacoes"
    )


def quality_sheet(df: DataFrame, base: str, rules: Sequence[Rule]) -> DataFrame:
    """Per column of ``df``: rows, nulls, blanks, numeric flag, rejects (numeric columns) and rule violations.

    One scan counted per distinct (column, value) (see :func:`claro.operators.profile.cell_counts`), then aggregated
    per column; the rule of each column is chosen by its position, and every check runs once per distinct value.
    """
    mine = {r.coluna: r for r in rules if r.base == base}
    valor = F.col("valor")
    filled = F.length(trim_ws(valor)) > 0
    rule_check = None
    for i, name in enumerate(df.columns, start=1):
        if name in mine:
            hit = F.size(failing_checks(valor, mine[name]))
            rule_check = (F.when(F.col("ordinal") == i, hit) if rule_check is None else rule_check.when(F.col("ordinal") == i, hit))
    violated = F.lit(0) if rule_check is None else rule_check.otherwise(F.lit(0))
    n = F.col("n")
    stats = (
        cell_counts(df)
        .groupBy("ordinal")
        .agg(
            F.sum(n).alias("celulas"),
            F.sum(F.when(valor.isNotNull(), n)).alias("naonulos"),
            F.sum(F.when(valor.isNotNull() & ~filled, n)).alias("brancos"),
            F.sum(F.when(filled, n)).alias("preenchidos"),
            F.sum(F.when(filled & num(valor).isNotNull(), n)).alias("numericos"),
            F.sum(F.when(is_reject(valor), n)).alias("rejeitos"),
            F.sum(violated * n).alias("violacoes"),
        )
    )
    zero = F.lit(0).cast("bigint")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), zero)

    numeric = (z("preenchidos") > 0) & (z("numericos") >= F.lit(NUMERIC_SHARE) * z("preenchidos"))
    return (
        F.broadcast(column_list(df))
        .join(stats, "ordinal", "left")
        # Every column has one cell per row, so the largest cell count is the row count (0 for an empty base). The
        # window spans one row per column of the schema, never the data.
        .withColumn("_rows", F.coalesce(F.max("celulas").over(Window.partitionBy()), F.lit(0)))
        .select(
            F.lit(base).alias("base"),
            "coluna",
            F.col("_rows").cast("bigint").alias("registros"),
            (F.col("_rows") - z("naonulos")).cast("bigint").alias("nulos"),
            z("brancos").alias("brancos"),
            numeric.alias("numerica"),
            F.when(numeric, z("rejeitos")).otherwise(zero).alias("rejeitados"),
            z("violacoes").alias("violacoes"),
        )
    )

"""Profiles, distinct counts, value rules and quality sheets against pandas recomputations."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from claro.operators import profile as prof
from claro.operators import quality as q
from claro.plans import bases, quality
from tests.brute_numbers import WS, py_num, py_reject


def frame(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pandas()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profile_matches_pandas(spark, request, which):
    tables = request.getfixturevalue(which)
    df = frame(tables, "dengue_cases")
    got = {r.coluna: r for r in bases.dengue_profile(spark, tables).collect()}
    assert list(got) == list(df.columns) or sorted(got) == sorted(df.columns)
    for i, c in enumerate(df.columns, start=1):
        r = got[c]
        values = df[c]
        filled = [v for v in values if v is not None and v.strip(WS) != ""]
        numeric = [v for v in filled if py_num(v) is not None]
        assert r.ordinal == i
        assert r.registros == len(df)
        assert r.distintos == values.dropna().nunique()
        assert r.nulos == values.isna().sum()
        assert r.numerica == (len(filled) > 0 and len(numeric) >= 0.95 * len(filled))
        assert r.aproximado is False
        if values.notna().any():
            assert r.exemplo in set(values.dropna())
            if filled:
                assert r.exemplo.strip(WS) != ""
        else:
            assert r.exemplo is None


def test_approximate_profile_sorts_no_cells(spark, capsys):
    rows = spark.createDataFrame([("10", " "), ("2", None), (" ", ""), (None, " ")], "a string, b string")
    profile = prof.profile_columns(rows, approximate=True)
    found = [(r.coluna, r.distintos, r.nulos, r.preenchidos, r.numerica, r.exemplo) for r in profile.orderBy("ordinal").collect()]
    assert found == [("a", 3, 1, 2, True, "10"), ("b", 2, 1, 0, False, "")]
    profile.explain()
    assert "SortAggregate(key=[ordinal" not in capsys.readouterr().out


def test_approximate_distinct_within_five_percent(spark, small):
    df = frame(small, "dengue_cases")
    got = {r.coluna: r.distintos for r in bases.distinct_counts_approx(spark, small).collect()}
    for c in df.columns:
        exact = df[c].dropna().nunique()
        if exact == 0:
            assert got[c] == 0
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_profile_of_an_empty_base_has_every_column(spark, small):
    empty = spark.read.parquet(f"{small}/outpatient_production.parquet").limit(0)
    rows = prof.profile_columns(empty).collect()
    assert [r.coluna for r in rows] == empty.columns or sorted(r.coluna for r in rows) == sorted(empty.columns)
    assert all(r.distintos == 0 and r.nulos == 0 and r.numerica is False and r.exemplo is None for r in rows)


def _py_violations(value, rule):
    if value is None or value == "":
        return ["obrigatorio"] if rule["obrigatorio"] else []
    v = value.strip(WS)
    tipo = rule["tipo"]
    number = None
    if tipo == "integer":
        try:
            converted = int(v)
        except ValueError:
            return ["tipo"]
        number, text = converted, str(converted)
    elif tipo == "number":
        try:
            converted = float(v)
        except ValueError:
            return ["tipo"]
        number, text = converted, str(converted)
    elif tipo == "boolean":
        low = v.lower()
        if low in {"true", "1", "sim", "s"}:
            text = "true"
        elif low in {"false", "0", "nao", "não", "n"}:
            text = "false"
        else:
            return ["tipo"]
    else:
        text = v
    failed = []
    if rule["valores"] is not None and text not in list(rule["valores"]):
        failed.append("valores")
    if number is not None and not (isinstance(number, float) and math.isnan(number)):
        if rule["minimo"] is not None and not math.isnan(rule["minimo"]) and number < rule["minimo"]:
            failed.append("minimo")
        if rule["maximo"] is not None and not math.isnan(rule["maximo"]) and number > rule["maximo"]:
            failed.append("maximo")
    return failed


def _text_values(tables, base, column):
    if base != "health_facilities":
        return list(frame(tables, base)[column])
    values = frame(tables, base)[column]
    return [None if v is None or (isinstance(v, float) and math.isnan(v)) else ("true" if v is True else "false" if v is False else str(v)) for v in values]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_validate_values_matches_python_rules(spark, request, which, scratch_dir):
    tables = request.getfixturevalue(which)
    rules = pq.read_table(f"{tables}/value_rules.parquet").to_pylist()
    unique = {(r["base"], r["coluna"]): r for r in rules}
    want = {}
    for (base, column), rule in unique.items():
        for value in _text_values(tables, base, column):
            for v in _py_violations(value, rule):
                want[(base, column, v)] = want.get((base, column, v), 0) + 1
    out = f"{scratch_dir}/quarantine-{which}"
    got = {(r.base, r.coluna, r.regra): r.violacoes for r in quality.validate_values(spark, tables, out).collect()}
    assert got == want
    quarantined = spark.read.parquet(f"{out}/dengue_cases")
    assert quarantined.count() == sum(n for (b, _, _), n in want.items() if b == "dengue_cases")


def test_quality_sheet(spark, odd):
    rules = pq.read_table(f"{odd}/value_rules.parquet").to_pylist()
    unique = {(r["base"], r["coluna"]): r for r in rules}
    got = {(r.base, r.coluna): r for r in quality.base_quality_report(spark, odd).collect()}
    for base in ["dengue_cases", "outpatient_production"]:
        df = frame(odd, base)
        for c in df.columns:
            r = got[(base, c)]
            values = list(df[c])
            filled = [v for v in values if v is not None and v.strip(WS) != ""]
            numeric = len(filled) > 0 and sum(py_num(v) is not None for v in filled) >= 0.95 * len(filled)
            assert r.registros == len(df)
            assert r.nulos == sum(v is None for v in values)
            assert r.brancos == sum(v is not None and v.strip(WS) == "" for v in values)
            assert r.numerica == numeric
            assert r.rejeitados == (sum(py_reject(v) for v in values) if numeric else 0)
            rule = unique.get((base, c))
            assert r.violacoes == (sum(len(_py_violations(v, rule)) for v in values) if rule else 0)


def test_rule_checks_on_made_up_values(spark):
    rule = q.Rule("b", "c", "integer", ("5", "10"), 1.0, 100.0, True)
    cases = {None: "obrigatorio", "": "obrigatorio", " ": "tipo", "abc": "tipo", "007": "valores", "0": "valores minimo",
             "101": "valores maximo", "+10": "", "1_0": "", "5": "", "10.0": "tipo"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.v for r in df.select("c", q.failing_checks(df["c"], rule).alias("v")).collect()}
    assert got == {k: v.split() for k, v in cases.items()}
    rule = q.Rule("b", "c", "number", None, 0.0, 10.0, False)
    cases = {None: "", "nan": "", "inf": "maximo", "-1": "minimo", "1e1": "", "1,5": "tipo", " 2.5 ": ""}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.v for r in df.select("c", q.failing_checks(df["c"], rule).alias("v")).collect()}
    assert got == {k: v.split() for k, v in cases.items()}
    rule = q.Rule("b", "c", "boolean", None, None, None, False)
    cases = {"Sim": "", "não": "", "N": "", "talvez": "tipo", "TRUE": ""}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.v for r in df.select("c", q.failing_checks(df["c"], rule).alias("v")).collect()}
    assert got == {k: v.split() for k, v in cases.items()}


def test_pandas_is_available():
    assert pd.__version__

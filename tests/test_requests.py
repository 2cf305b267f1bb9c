"""Saved requests answered in one pass per base, checked against answering each request alone with pandas."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from claro.plans.requests import _answers_for_base, parse_requests, run_saved_requests
from tests.brute_numbers import py_num

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def parse_pairs(text):
    if text is None:
        return {}
    items = [i.strip(WS) for i in re.split(r"\r\n|\r|\n|;", text)]
    out = {}
    for item in items:
        if not item:
            continue
        if "=" not in item:
            return None
        k, v = item.split("=", 1)
        out[k.strip(WS)] = v.strip(WS)
    return out


def split_list(text):
    return [i.strip(WS) for i in (text or "").split(",") if i.strip(WS)]


def text_base(tables, name):
    table = pq.read_table(f"{tables}/{name}.parquet")
    if name != "health_facilities":
        return table.to_pandas()
    df = table.to_pandas()
    flat = {}
    for c in df.columns:
        if c == "endereco":
            for sub in ["uf", "municipio", "codigo_municipio", "cep", "logradouro"]:
                flat[f"endereco.{sub}"] = df[c].map(lambda e, s=sub: None if e is None else e[s])
        else:
            flat[c] = df[c]
    import pandas as pd

    return pd.DataFrame(flat)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_requests_match_one_by_one(spark, which, request):
    tables = request.getfixturevalue(which)
    got = {r.request_id: r for r in run_saved_requests(spark, tables).collect()}
    reqs = pq.read_table(f"{tables}/saved_requests.parquet").to_pylist()
    bases = {b: text_base(tables, b) for b in ["dengue_cases", "outpatient_production", "health_facilities"]}
    assert set(got) == {r["request_id"] for r in reqs}
    for r in reqs:
        g = got[r["request_id"]]
        filters = parse_pairs(r["filtros_texto"])
        cols, group, sums = split_list(r["colunas_texto"]), list(dict.fromkeys(split_list(r["agrupar_texto"]))), list(
            dict.fromkeys(split_list(r["somar_texto"]))
        )
        base = bases.get(r["base"])
        if base is None or filters is None:
            assert g.estado == "erro"
            continue
        named = list(filters) + cols + group + sums
        clash = any(x == "registros" or x in {f"soma_{s}" for s in sums} for x in group)
        if any(n not in base.columns for n in named) or clash:
            assert g.estado == "erro", r
            assert g.registros is None and g.somas is None
            continue
        rows = base
        for k, v in filters.items():
            rows = rows[rows[k] == v]
        assert g.estado == "ok"
        assert g.registros == len(rows), r
        if group:
            groups = len(rows[group].astype(object).where(rows[group].notna(), "\x00null").drop_duplicates())
        else:
            groups = 1 if len(rows) else 0
        assert g.grupos == groups, r
        for s in sums:
            total = sum(x for x in (py_num(v) for v in rows[s]) if x is not None)
            assert math.isclose(g.somas[s], total, rel_tol=1e-9, abs_tol=1e-6), (r, s)
        assert set(g.somas) == set(sums)


def test_rows_are_summed_before_they_are_split_into_signatures(spark):
    base = spark.createDataFrame([("2024", "SP", "1,5")] * 50 + [("2023", None, "n/d")], "ano string, uf string, valor string")
    texts = "request_id bigint, base string, filtros_texto string, colunas_texto string, agrupar_texto string, somar_texto string"
    mine = parse_requests(spark.createDataFrame([(1, "b", "", "", "uf", "valor"), (2, "b", "ano=2024", "", "", ""), (3, "b", "ano=1999", "", "", "valor")], texts))
    signatures = [([], ["uf"]), (["ano"], [])]
    answers = _answers_for_base(base, mine, signatures, ["valor"])
    assert {r.request_id: (r.registros, r.grupos, r.somas) for r in answers.collect()} == {1: (51, 2, {"valor": 75.0}), 2: (50, 1, {}), 3: (0, 0, {"valor": 0.0})}
    plan = answers._jdf.queryExecution().optimizedPlan().toString().splitlines()
    split = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    scan = next(i for i, line in enumerate(plan) if i > split and "LogicalRDD" in line)
    assert any("Aggregate" in line for line in plan[split:scan])


def test_requests_without_filters_or_groups_on_an_empty_base(spark):
    base = spark.createDataFrame([], "ano string")
    mine = parse_requests(spark.createDataFrame([(1, "b", "", "", "", "")], "request_id bigint, base string, filtros_texto string, colunas_texto string, agrupar_texto string, somar_texto string"))
    assert [(r.registros, r.grupos) for r in _answers_for_base(base, mine, [([], [])], []).collect()] == [(0, 0)]

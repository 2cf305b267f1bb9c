"""Sums, rejects and rankings compared with plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claro.operators.ordering import rank_rows
from claro.plans import bases
from tests.brute_numbers import py_num, py_reject


@pytest.mark.parametrize("which", ["small", "odd"])
def test_outpatient_sums(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables}/outpatient_production.parquet").collect()

    def sums(key, keep=lambda r: True):
        found = defaultdict(lambda: [0, 0.0, 0.0])
        for r in filter(keep, rows):
            own = found[key(r)]
            own[0] += 1
            own[1] += py_num(r.valor) or 0
            own[2] += py_num(r.qtd) or 0
        return {k: pytest.approx(v) for k, v in found.items()}

    got = {r.municipio_codigo: [r.registros, r.soma_valor, r.soma_qtd] for r in bases.group_sum_by_municipality(spark, tables).collect()}
    assert got == sums(lambda r: r.municipio_codigo)
    got = {(r.nivel, r.procedimento): [r.registros, r.soma_valor, r.soma_qtd] for r in bases.group_sum_by_procedure(spark, tables).collect()}
    assert got == sums(lambda r: (0, r.procedimento)) | sums(lambda r: (1, None))
    answer = bases.local_query_outpatient(spark, tables).collect()
    asked = lambda r: r.uf in ("SP", None) and r.ano in ("2023", "2024")
    got = {(r.nivel, r.uf, r.sexo): [r.registros, r.soma_valor, r.soma_qtd] for r in answer}
    assert got == sums(lambda r: (0, r.uf, r.sexo), asked) | sums(lambda r: (1, None, None), asked)
    rejects = {r.coluna: r.rejeitados for r in bases.outpatient_rejects(spark, tables).collect()}
    assert rejects == {c: sum(py_reject(r[c]) for r in rows) for c in ("valor", "qtd")}


def test_a_million_positions(spark):
    groups = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 1000).alias("a"), F.rand(1).alias("b"))
    ranked = rank_rows(groups, [F.desc("a"), F.asc("k")])
    found = ranked.select("ordem", "a", "k", "b").toArrow().to_pandas().sort_values("ordem")
    assert (found["ordem"].to_numpy() == range(1, 1_000_001)).all()
    assert found.sort_values(["a", "k"], ascending=[False, True])["ordem"].is_monotonic_increasing

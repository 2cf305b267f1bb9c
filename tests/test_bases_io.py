"""Ingest, name repair, publishing and the folder registry on small tables the tests build."""

from __future__ import annotations

import json
import os
import tempfile

from claro.sources import bases as sb


def test_ingest_ndjson_keeps_text_and_order(spark):
    folder = tempfile.mkdtemp(prefix="ndjson-")
    # Made-up records: typed values, a missing key, an extra key and a nested object.
    records = [
        {"b": 1, "a": "x", "extra": True},
        {"a": None, "b": 2.5, "c": {"k": [1, 2]}},
        {"c": "só texto"},
    ]
    with open(f"{folder}/part.json", "w", encoding="utf-8") as handle:
        for r in records:
            handle.write(json.dumps(r, ensure_ascii=False) + "\n")
    df = sb.ingest_ndjson(spark, folder, ["a", "b", "c"])
    assert df.columns == ["a", "b", "c"]
    assert all(t == "string" for _, t in df.dtypes)
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows == sorted([("x", "1", None), (None, "2.5", '{"k": [1, 2]}'), (None, None, "só texto")], key=repr)


def test_repaired_names():
    finals, notices = sb.repaired_names(["Lote", "lote", "LOTE", "lote_2", "", "dose.mg", " "])
    assert finals == ["Lote", "lote_2", "LOTE_3", "lote_2_2", "sem_nome", "dose.mg", "sem_nome_2"]
    assert len(notices) == 5


def test_repair_columns_on_a_frame(spark):
    df = spark.createDataFrame([("a", "b", "c")], "`Nome` string, `x` string, `y` string").toDF("Nome", "nome", " ")
    fixed, notices = sb.repair_columns(df)
    assert fixed.columns == ["Nome", "nome_2", "sem_nome"] and len(notices) == 2


def test_publish_and_registry(spark, small):
    root = tempfile.mkdtemp(prefix="bases-")
    rows = spark.read.parquet(f"{small}/outpatient_production.parquet").filter("uf = 'AC'")
    manifest = sb.publish(rows, f"{root}/producao-ac", {"nome": "producao-ac", "dataset": "assistencia/producao-ambulatorial"})
    assert manifest["registros"] == rows.count()
    assert os.path.isdir(f"{root}/producao-ac/dados") and os.path.isdir(f"{root}/producao-ac/manifesto")
    empty = sb.publish(rows.limit(0), f"{root}/vazia", {"nome": "vazia"})
    assert empty["registros"] == 0 and sb.EMPTY_NOTICE in empty["avisos"]
    assert not os.path.exists(f"{root}/vazia")
    sb.publish(rows.limit(3), f"{root}/tres", {"nome": "tres"})
    registry = {r.nome: r for r in sb.folder_registry(spark, root).collect()}
    assert set(registry) == {"producao-ac", "tres"}
    assert registry["producao-ac"].registros == manifest["registros"] and registry["tres"].registros == 3
    assert all(r.tamanho_bytes > 0 for r in registry.values())
    assert sorted(r.ordem for r in registry.values()) == [1, 2]

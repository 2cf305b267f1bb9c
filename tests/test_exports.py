"""Exports: files read back with the same CSV rules, JSON documents, manifests, caps and projections."""

from __future__ import annotations

import csv
import glob
import io
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claro.operators import filters as flt
from claro.plans import bases, exports
from claro.sources import export as ex


def only_file(folder, pattern="part-*"):
    files = glob.glob(f"{folder}/{pattern}")
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as handle:
        return handle.read()


def outpatient_rows(tables):
    return pq.read_table(f"{tables}/outpatient_production.parquet").to_pylist()


def test_detail_csv_round_trip(spark, odd, scratch_dir):
    out = f"{scratch_dir}/detail"
    records = exports.export_detail_csv(spark, odd, out).collect()
    text = only_file(f"{out}/detalhe.csv")
    assert text.startswith("﻿uf;municipio;municipio_codigo;")
    assert text.endswith("\n")
    parsed = list(csv.reader(io.StringIO(text[1:]), delimiter=";"))
    header, rows = parsed[0], parsed[1:]
    want = [tuple("" if r[c] is None else r[c] for c in header) for r in outpatient_rows(odd) if r["uf"] == "MG"]
    assert Counter(tuple(r) for r in rows) == Counter(want)
    assert len(records) == len(want)
    again = [tuple(next(csv.reader(io.StringIO(r.registro), delimiter=";"))) for r in records]
    assert Counter(again) == Counter(want)


def test_csv_fields_quote_exactly_when_needed(spark):
    # Made-up cell values covering the quoting rule.
    values = ["plain", "a;b", 'say "hi"', "line\nbreak", "cr\rhere", " padded ", "", None, "=1+1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.f for r in df.select(ex.csv_field(F.col("v")).alias("f")).collect()]
    assert got == ["plain", '"a;b"', '"say ""hi"""', '"line\nbreak"', '"cr\rhere"', " padded ", "", "", "=1+1"]


def test_summary_csv(spark, odd, scratch_dir):
    out = f"{scratch_dir}/summary"
    rows = exports.export_summary_csv(spark, odd, out).orderBy("ordem").collect()
    assert rows[-1].uf == "TOTAL" and rows[-1].ordem == len(rows)
    assert [r.ordem for r in rows] == list(range(1, len(rows) + 1))
    groups = rows[:-1]
    keys = [(-r.soma_valor, -r.registros, r.uf == "", r.uf) for r in groups]
    assert keys == sorted(keys)
    assert rows[-1].registros == sum(r.registros for r in groups)
    text = only_file(f"{out}/resumo.csv")
    lines = text[1:].split("\n")
    assert text.startswith("﻿uf;registros;soma_valor;soma_qtd\n")
    assert lines[-1] == "" and lines[-2].startswith("TOTAL;")
    assert len(lines) == len(rows) + 2
    assert not any(re.search(r"[0-9][eE][+-]?[0-9]", line) for line in lines)


def test_result_json(spark, small, scratch_dir):
    out = f"{scratch_dir}/json"
    docs = exports.export_result_json(spark, small, out).collect()
    header = [json.loads(d.conteudo) for d in docs if d.tipo == "cabecalho"]
    lines = [json.loads(d.conteudo) for d in docs if d.tipo == "linha"]
    want = [{"uf": r["uf"], "municipio": r["municipio"], "valor": r["valor"]} for r in outpatient_rows(small) if r["uf"] == "AC"]
    assert header == [{"base": "outpatient_production", "filtros": {"uf": ["AC"]}, "colunas": ["uf", "municipio", "valor"], "total": len(want), "avisos": []}]
    assert Counter(json.dumps(x, sort_keys=True) for x in lines) == Counter(json.dumps(x, sort_keys=True) for x in want)
    written = only_file(f"{out}/resultado.jsonl").splitlines()
    assert json.loads(written[0]) == header[0]
    assert len(written) == len(want) + 1


def test_manifest(spark, odd):
    row = exports.export_manifest(spark, odd).collect()[0]
    data = outpatient_rows(odd)
    matched = [r for r in data if r["uf"] in ("SP", None)]
    assert json.loads(row.filtros) == {"uf": ["SP", None]}
    assert (row.registros_base, row.registros_filtrados, row.registros_exportados) == (len(data), len(matched), len(matched))
    assert row.grupos == len({r["uf"] for r in matched})
    assert row.avisos == [] and row.colunas == ["uf", "municipio", "valor"]


def test_cap_notice_when_cut(spark, small):
    rows = spark.read.parquet(f"{small}/dengue_cases.parquet").select("nu_notific", "id_municip")
    capped, notice = ex.cap_rows(rows, 100)
    assert capped.count() == 100
    assert "19285" in notice.collect()[0].aviso or notice.count() == 1
    full, none = ex.cap_rows(rows)
    assert full.count() == rows.count() and none.count() == 0


def test_sanitize_cells(spark, odd):
    rows = exports.sanitize_notes(spark, odd).collect()
    source = [r for r in pq.read_table(f"{odd}/dengue_cases.parquet").to_pylist() if r["ds_obs"] is not None]
    assert len(rows) == len(source)
    bad = set(chr(c) for c in list(range(0, 9)) + [11, 12] + list(range(14, 32)))
    want = Counter()
    for r in source:
        clean = "".join(ch for ch in r["ds_obs"] if ch not in bad)
        want[(r["nu_notific"], clean[:32767], len(clean) > 32767)] += 1
    assert Counter((r.nu_notific, r.ds_obs, r.cortado) for r in rows) == want


def test_detail_limit_and_projections(spark, odd):
    rows = bases.detail_limit(spark, odd).collect()
    rj = [r for r in outpatient_rows(odd) if r["uf"] == "RJ"]
    assert len(rows) == min(50, len(rj)) and all(r.total == len(rj) for r in rows)
    pool = Counter((r["uf"], r["municipio"], r["valor"]) for r in rj)
    got = Counter((r.uf, r.municipio, r.valor) for r in rows)
    assert all(pool[k] >= n for k, n in got.items())
    lenient, missing = flt.select_lenient(spark.read.parquet(f"{odd}/outpatient_production.parquet"), ["municipio", "valor", "inexistente"])
    assert missing == ["inexistente"] and lenient.filter("inexistente IS NOT NULL").count() == 0
    base = spark.read.parquet(f"{odd}/outpatient_production.parquet")
    with pytest.raises(flt.UnknownColumnError):
        flt.select_strict(base, ["UF"])
    assert flt.select_strict(base, ["uf", "valor", "uf", "endereco_cep"]).columns == ["uf", "valor", "endereco_cep"]


def test_municipal_extracts(spark, odd, scratch_dir):
    rows = pq.read_table(f"{odd}/dengue_cases.parquet").to_pylist()
    want = Counter()
    for r in rows:
        line = io.StringIO()
        csv.writer(line, delimiter=";", lineterminator="").writerow(["" if v is None else v for v in r.values()])
        want.update((place, line.getvalue()) for place in {r["id_municip"], r["id_mn_resi"]} - {None, ""})
    got = exports.municipal_extracts(spark, odd, f"{scratch_dir}/extracts", cap=300).collect()
    assert Counter((r.destino, r.registro) for r in got) == want
    files = defaultdict(list)
    for path in glob.glob(f"{scratch_dir}/extracts/extratos/destino=*/arquivo=*/part-*"):
        with open(path, encoding="utf-8", newline="") as handle:
            text = handle.read()
        assert text.startswith("\ufeffnu_notific;") and text.endswith("\n")
        files[path.split("destino=")[1].split("/")[0]].append(len(list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))) - 1)
    assert max(max(sizes) for sizes in files.values()) <= 300 and max(map(len, files.values())) > 1
    assert {place: sum(sizes) for place, sizes in files.items()} == Counter(place for place, _ in want.elements())

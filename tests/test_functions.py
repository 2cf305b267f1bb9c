"""Scalar functions and the small-table jobs, checked against Python versions of each rule on built rows and tables."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re
import unicodedata

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from claro.functions import numbers as nb
from claro.functions import text as tx
from claro.plans import bases, catalog
from tests.brute_numbers import WS, py_num, py_reject

SIGNS = ["", "-", "+", "--"]
WHOLES = ["8", "0042", "6.543", "21.000.777", "98.76.5", "3_141", "3__1", "", "\u0665"]
ENDS = ["", ",75", ",", ".25", "E3", "e-2", "e", ",1E2", "%", " kg", "f"]
AROUND = ["{}", " {}\u2003", "\n{}\r"]
#: Every combination of the parts that a number may or may not have, and words that other readers take for numbers.
EDGE_NUMBERS = [a.format(s + w + e) for a, s, w, e in itertools.product(AROUND, SIGNS, WHOLES, ENDS)]
EDGE_NUMBERS += [None, "NaN", "+inf", "infinity", "9e999", "0b11", "0o7", "sete", "US$ 3"]


def test_number_rule_on_edge_strings(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_NUMBERS], "v string")
    rows = df.select("v", nb.num("v").alias("n"), nb.is_reject("v").alias("r")).collect()
    for r in rows:
        assert r.n == py_num(r.v), r.v
        assert r.r == py_reject(r.v), r.v


def test_number_rule_on_every_amount_of_the_odd_base(spark, odd):
    rows = bases.parse_numbers(spark, odd).collect()
    assert rows
    for r in rows:
        assert r.numero == py_num(r.valor), r.valor


def _py_fold(value):
    out = []
    for ch in value.lower():
        if 0xC0 <= ord(ch) <= 0x24F:
            d = unicodedata.normalize("NFD", ch)
            if d != ch and all(0x300 <= ord(m) <= 0x36F for m in d[1:]):
                ch = d[0]
        if not 0x300 <= ord(ch) <= 0x36F:
            out.append(ch)
    return "".join(out)


def test_fold_accents_matches_rule_and_laws(spark, odd):
    rows = bases.fold_accents(spark, odd).collect()
    assert rows
    for r in rows:
        assert r.dobrado == _py_fold(r.valor)
    made_up = ["Ação", "ÇÃO", "São Paulo", "Ø ł đ ß", "é", "Ǆ", "ĲSSEL", "x" * 3]
    df = spark.createDataFrame([(v,) for v in made_up], "v string")
    out = df.select("v", tx.fold("v").alias("f"), tx.fold(tx.fold("v")).alias("ff"), tx.fold(F.upper("v")).alias("fu")).collect()
    for r in out:
        assert r.f == _py_fold(r.v)
        assert r.ff == r.f


def _py_clean(x):
    if x == int(x):
        return str(int(x))
    return f"{round(x, 6):.6f}".rstrip("0").rstrip(".")


def _py_br(x):
    s = f"{x:,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")
    return s[:-3] if s.endswith(",00") else s


def test_clean_number_and_format_br(spark, small):
    for r in bases.clean_number(spark, small).collect():
        assert r.texto == _py_clean(r.soma_valor)
    for r in bases.format_br_amounts(spark, small).collect():
        assert r.texto == _py_br(r.soma_valor)
    values = [2500.0, 2704.75, -1234.5, 0.5, 1e15 + 0.25, 12.3456789, -3.0, 0.0, 1234567.891]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", nb.format_br(F.col("x")).alias("b"), nb.clean_number_text(F.col("x")).alias("c")).collect():
        assert r.b == _py_br(r.x)
        assert r.c == _py_clean(r.x)


def test_slugs_worked_out_by_hand(spark):
    titles = {"Notificações de Dengue (2024)": "notificacoes-de-dengue-2024", " --Ação_Já-- ": "acao_ja", "ﬁm º1": "fim-o1", "漢字": "", None: None}
    paths = {"/vigilancia/{uf}/dengue-notificacoes": "vigilancia-uf-dengue-notificacoes", "/{}/": "raiz", "/Saúde/a_b/": "saude-a_b", "": "raiz"}
    for texts, function in ((titles, tx.slug), (paths, tx.path_slug)):
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in rows.select(function("t")).collect()] == list(texts.values())


def test_slug_names(spark, odd):
    cat = {r["dataset_id"]: r for r in pq.read_table(f"{odd}/dataset_catalog.parquet").to_pylist()}
    rows = catalog.slug_names(spark, odd).collect()
    assert sorted(r.dataset_id for r in rows) == sorted(cat)
    for r in rows:
        assert (r.slug_resumo is None) == (cat[r.dataset_id]["resumo"] is None)
        assert re.fullmatch("[a-z0-9_-]*", r.slug_resumo or "") and re.fullmatch("[a-z0-9_][a-z0-9_-]*", r.slug_caminho)


def test_unique_suffix(spark, odd):
    manifests = pq.read_table(f"{odd}/base_manifests.parquet").to_pylist()
    titles = spark.createDataFrame([(m["titulo"],) for m in manifests], "t string").distinct()
    slugs = {r.t: r.s for r in titles.select("t", tx.slug("t").alias("s")).collect()}
    by_slug = {}
    for m in sorted(manifests, key=lambda m: m["nome"]):
        s = (slugs[m["titulo"]] or "")[:80].rstrip("-_") or "base"
        by_slug.setdefault(s, []).append(m["nome"])
    want = {}
    for s, names in by_slug.items():
        for k, nome in enumerate(names, start=1):
            want[nome] = s if k == 1 else s[: 80 - len(f"-{k}")].rstrip("-_") + f"-{k}"
    got = {r.nome: r.nome_unico for r in catalog.unique_suffix(spark, odd).collect()}
    assert got == want
    assert all(len(v) <= 80 for v in got.values())


def test_page_limit_from_text(spark, odd):
    pattern = re.compile(r"(menor ou igual( a)?|m[áa]ximo:?|at[ée])\s*([0-9]+)", re.IGNORECASE)
    cat = {r["dataset_id"]: r["descricao_limite"] for r in pq.read_table(f"{odd}/dataset_catalog.parquet").to_pylist()}
    for r in catalog.page_limit_from_text(spark, odd).collect():
        text = cat[r.dataset_id]
        m = pattern.search(text) if text else None
        assert r.limite == (int(m.group(3)) if m else None), text


def _py_moment(text):
    epoch = dt.datetime(1970, 1, 1)
    if text is None:
        return epoch
    t = text.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?", t):
        return epoch
    try:
        value = dt.datetime.fromisoformat(t.replace("z", "Z"))
    except ValueError:
        return epoch
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def test_parse_moment(spark, odd):
    manifests = {r["nome"]: r["baixado_em"] for r in pq.read_table(f"{odd}/base_manifests.parquet").to_pylist()}
    for r in catalog.parse_download_moments(spark, odd).collect():
        assert r.momento == _py_moment(manifests[r.nome]), manifests[r.nome]


def test_pairs_and_lists(spark, odd):
    from tests.test_requests import parse_pairs, split_list

    reqs = {r["request_id"]: r for r in pq.read_table(f"{odd}/saved_requests.parquet").to_pylist()}
    for r in catalog.parse_request_filters(spark, odd).collect():
        want = parse_pairs(reqs[r.request_id]["filtros_texto"])
        assert r.erro == (want is None)
        assert (None if r.filtros is None else dict(r.filtros)) == want
    for r in catalog.split_request_lists(spark, odd).collect():
        q = reqs[r.request_id]
        assert (r.colunas, r.agrupar, r.somar) == (
            split_list(q["colunas_texto"]), split_list(q["agrupar_texto"]), split_list(q["somar_texto"])
        )


def test_search_and_group_counts(spark, odd):
    cat = pq.read_table(f"{odd}/dataset_catalog.parquet").to_pylist()
    want = [
        c for c in cat
        if tx.ascii_fold_text(c["grupo"] or "") == tx.ascii_fold_text("assistencia a saude")
        and tx.ascii_fold_text("PROCEDIMENTOS") in tx.ascii_fold_text(" ".join(c[k] or "" for k in ["dataset_id", "caminho", "grupo", "resumo", "descricao"]))
    ]
    want.sort(key=lambda c: (c["grupo"], c["caminho"], c["dataset_id"]))
    got = catalog.search_catalog(spark, odd).orderBy("ordem").collect()
    assert [(r.dataset_id, r.ordem) for r in got] == [(c["dataset_id"], i) for i, c in enumerate(want, start=1)]
    counts = {}
    for c in cat:
        counts[c["grupo"]] = counts.get(c["grupo"], 0) + 1
    order = sorted(counts, key=lambda g: (g is not None, g or ""))
    got = catalog.catalog_group_counts(spark, odd).orderBy("ordem").collect()
    assert [(r.grupo, r.datasets, r.ordem) for r in got] == [(g, counts[g], i) for i, g in enumerate(order, start=1)]


def test_registry(spark, odd):
    manifests = pq.read_table(f"{odd}/base_manifests.parquet").to_pylist()
    rows = sorted(manifests, key=lambda m: (_py_moment(m["baixado_em"]), m["nome"]), reverse=True)
    got = catalog.base_registry_job(spark, odd).orderBy("ordem").collect()
    assert [r.nome for r in got] == [m["nome"] for m in rows]
    assert [r.ordem for r in got] == list(range(1, len(rows) + 1))


def test_split_and_pairs_helpers_on_made_up_text(spark):
    texts = ["a=1; b=2", "a = 1\nb=2;a=3", "x", None, ";;", "k=v=w", " u = ", "\r\nq=1\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    m, e = tx.parse_pairs("t")
    from tests.test_requests import parse_pairs

    for r in df.select("t", m.alias("m"), e.alias("e")).collect():
        want = parse_pairs(r.t)
        assert (None if r.m is None else dict(r.m)) == want
        assert r.e == (want is None)
    assert json.dumps(WS) is not None

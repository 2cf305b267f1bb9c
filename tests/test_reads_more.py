"""Live query, live sums, sampling, catalogue documentation and growth, checked against the plain-Python reader."""

from __future__ import annotations

import json
import math

import pytest

from claro.plans import reads as rd
from tests.brute_numbers import py_num
from tests.brute_reads import BruteReads, canonical, leaves

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    tables = request.getfixturevalue(request.param)
    return spark, tables, BruteReads(tables)


def _lenient(value):
    return ("None" if value is None else value).strip(WS).lower()


def _capped(brute, base, cap=1000):
    out = {}
    for run in brute.runs:
        if brute.base[run] != base:
            continue
        kept, _, _ = brute.walk(run)
        out[run] = kept[:cap]
    return out


def test_fingerprints_point_to_first_copies(case):
    spark, tables, brute = case
    got = {(r.run_id, r.page_no, r.pos): (r.fingerprint, r.first_page_no, r.first_pos) for r in rd.fingerprint_records(spark, tables).collect()}
    by_canon = {}
    for run, pages in brute.runs.items():
        first = {}
        for page_no in sorted(pages):
            for pos, rec in enumerate(brute.page_records(run, page_no), start=1):
                c = canonical(rec)
                first.setdefault(c, (page_no, pos))
                fp, fpage, fpos = got[(run, page_no, pos)]
                assert (fpage, fpos) == first[c]
                by_canon.setdefault(c, set()).add(fp)
    assert all(len(v) == 1 for v in by_canon.values())
    assert len({next(iter(v)) for v in by_canon.values()}) == len(by_canon)


def test_limit_before_filter(case):
    spark, tables, brute = case
    got = {(r.run_id, r.page_no, r.pos) for r in rd.limit_before_filter(spark, tables).collect()}
    want = set()
    for run, kept in _capped(brute, rd.DENGUE_READS).items():
        for page_no, pos, rec in kept:
            if _lenient(rec.get("classi_fin")) == "10":
                want.add((run, page_no, pos))
    assert got == want


def test_live_query(case):
    spark, tables, brute = case
    got = {(r.run_id, r.nivel, r.id_municip): (r.registros, r.ordem) for r in rd.live_dengue_query(spark, tables).collect()}
    want = {}
    for run, kept in _capped(brute, rd.DENGUE_READS).items():
        groups, first = {}, {}
        for i, (page_no, pos, rec) in enumerate(kept):
            values = dict(leaves(rec))
            if _lenient(values.get("classi_fin")) != "10":
                continue
            key = values.get("id_municip") or ""
            groups[key] = groups.get(key, 0) + 1
            first.setdefault(key, i)
        order = sorted(groups, key=lambda k: (-groups[k], first[k]))
        for rank, key in enumerate(order, start=1):
            want[(run, 0, key)] = (groups[key], rank)
        want[(run, 1, None)] = (sum(groups.values()), 0)
    assert got == want


def _live_number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        return py_num(value)
    return None


def test_group_sum_live(case):
    spark, tables, brute = case
    got = {(r.run_id, r.nivel, r.ds_complex): r for r in rd.group_sum_live_production(spark, tables).collect()}
    for run in brute.runs:
        if brute.base[run] != rd.PRODUCTION_READS:
            continue
        kept, _, _ = brute.walk(run)
        groups, first = {}, {}
        for i, (_, _, rec) in enumerate(kept):
            key = rec.get("ds_complex") or ""
            g = groups.setdefault(key, [0, 0.0, 0.0])
            g[0] += 1
            for j, name in enumerate(["qt_procedimento", "nu_valor_procedimento"], start=1):
                x = _live_number(rec.get(name))
                if x is not None:
                    g[j] += x
            first.setdefault(key, i)
        order = sorted(groups, key=lambda k: (-groups[k][1], first[k]))
        for rank, key in enumerate(order, start=1):
            r = got[(run, 0, key)]
            assert r.registros == groups[key][0] and r.ordem == rank
            assert math.isclose(r.soma_qt_procedimento, groups[key][1], abs_tol=1e-6)
            assert math.isclose(r.soma_nu_valor_procedimento, groups[key][2], rel_tol=1e-9, abs_tol=1e-6)
        assert got[(run, 1, None)].registros == len(kept)


def test_sample_variables(case):
    spark, tables, brute = case
    got = {}
    for r in rd.sample_variables(spark, tables).collect():
        got.setdefault(r.run_id, []).append((r.ordinal, r.name, r.exemplo, r.amostrados))
    for run in brute.runs:
        sample = brute.page_records(run, 1)[:5]
        names, examples = [], {}
        for rec in sample:
            for name, value in leaves(rec):
                if name not in names:
                    names.append(name)
                if name not in examples and value is not None and value != "":
                    examples[name] = value
        want = [(i, n, examples.get(n), len(sample)) for i, n in enumerate(names, start=1)]
        assert sorted(got.get(run, [])) == want


def test_variables_catalog(case):
    spark, tables, brute = case
    got = {r.dataset_id: (r.variaveis, r.paginacao, r.erro) for r in rd.variables_catalog(spark, tables).collect()}
    assert set(got) == set(brute.catalog)
    first_run = {}
    for run, base in brute.base.items():
        first_run[base] = min(run, first_run.get(base, run))
    import pyarrow.parquet as pq

    for row in pq.read_table(f"{tables}/api_pages.parquet").to_pylist():
        first_run[row["base"]] = min(row["run_id"], first_run.get(row["base"], row["run_id"]))
    for dataset in brute.catalog:
        run = first_run.get(dataset)
        if run is None:
            assert got[dataset] == (None, None, "sem leitura")
            continue
        page = brute.runs.get(run, {}).get(1)
        if page is None or not page["valid"]:
            assert got[dataset] == (None, None, "corpo invalido")
            continue
        recs = page["records"]
        names = [n for n, _ in leaves(recs[0])] if recs else []
        assert got[dataset] == (names, brute.status(run), None)


def test_distinct_growth_and_summaries(case):
    spark, tables, brute = case
    rows = sorted(rd.distinct_growth(spark, tables).collect(), key=lambda r: (r.run_id, r.page_no))
    seen, keys = {}, {}
    for r in rows:
        run = r.run_id
        recs = brute.page_records(run, r.page_no)
        base = brute.base[run]
        name = "nu_notific" if base.startswith("vigilancia/") and base.endswith("-notificacoes") else (
            "codigo_cnes" if base == "rede/estabelecimentos-saude" else "id")
        s, k = seen.setdefault(run, set()), keys.setdefault(run, set())
        new_r = new_k = 0
        for rec in recs:
            c = canonical(rec)
            if c not in s:
                s.add(c)
                new_r += 1
            key = json.dumps(rec.get(name), sort_keys=True)
            kc = canonical(rec.get(name))
            if kc not in k:
                k.add(kc)
                new_k += 1
            assert key is not None
        assert (r.records, r.new_records, r.new_keys, r.distinct_records, r.distinct_keys) == (len(recs), new_r, new_k, len(s), len(k))
    summary = {r.status: (r.runs, r.bases) for r in rd.status_summary(spark, tables).collect()}
    want = {}
    for run in brute.runs:
        st = brute.status(run)
        n, b = want.get(st, (0, set()))
        want[st] = (n + 1, b | {brute.base[run]})
    assert summary == {k: (n, sorted(b)) for k, (n, b) in want.items()}
    report = {r.base: r for r in rd.incomplete_bases_report(spark, tables).collect()}
    for base in set(brute.base.values()):
        runs = [r for r in brute.runs if brute.base[r] == base]
        r = report[base]
        assert r.runs == len(runs)
        assert r.incomplete_runs == sum(brute.short_gap(x)[0] for x in runs)
        assert r.repeat_stopped_runs == sum(brute.walk(x)[2] == "repeat" for x in runs)
        assert r.record_offset_runs == sum(brute.offset(x)[0] for x in runs)
        assert r.kept_records == sum(len(brute.walk(x)[0]) for x in runs)

"""Paged-read jobs checked against the plain-Python reader on real and odd tables."""

from __future__ import annotations

import json
import os

import pytest

from claro.plans import reads as rd
from tests.brute_reads import BruteReads, canonical, leaves


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    tables = request.getfixturevalue(request.param)
    return spark, tables, BruteReads(tables)


def test_extract_records_match_envelope_rules(case):
    spark, tables, brute = case
    got = {}
    for r in rd.extract_records(spark, tables).collect():
        got[(r.run_id, r.page_no, r.pos)] = None if r.record is None else canonical(json.loads(r.record))
    want = {}
    for run, pages in brute.runs.items():
        for page_no, page in pages.items():
            if not page["valid"]:
                want[(run, page_no, 0)] = None
                continue
            for pos, rec in enumerate(page["records"], start=1):
                want[(run, page_no, pos)] = canonical(rec)
    assert got == want


def test_read_paged_records_is_the_page_walk(case):
    spark, tables, brute = case
    got = {(r.run_id, r.page_no, r.pos): canonical(json.loads(r.record)) for r in rd.read_paged_records(spark, tables).collect()}
    want = {}
    for run in brute.runs:
        kept, _, _ = brute.walk(run)
        for page_no, pos, rec in kept:
            want[(run, page_no, pos)] = canonical(rec)
    assert got == want


def test_first_seen_pages(case):
    spark, tables, brute = case
    got = {(r.run_id, r.page_no): (r.records, r.new, r.repeated) for r in rd.first_seen_pages(spark, tables).collect()}
    want = {k: (n, new, n - new) for k, (n, new) in brute.first_seen().items()}
    assert got == want


def test_dedupe_copies_add_up(case):
    spark, tables, brute = case
    rows = rd.dedupe_records(spark, tables).collect()
    per_run = {}
    for r in rows:
        per_run[r.run_id] = per_run.get(r.run_id, 0) + r.copies
    extracted = {}
    for (run, _page), (n, _new) in brute.first_seen().items():
        extracted[run] = extracted.get(run, 0) + n
    assert per_run == {k: v for k, v in extracted.items() if v}
    keys = {(r.run_id, canonical(json.loads(r.record))) for r in rows}
    assert len(keys) == len(rows)


def test_stop_and_diagnosis(case):
    spark, tables, brute = case
    offsets = {r.run_id: (r.record_offsets, r.overlap) for r in rd.offset_mode(spark, tables).collect()}
    statuses = {r.run_id: r.status for r in rd.pagination_status(spark, tables).collect()}
    gaps = {r.run_id: (r.incomplete, r.returned, r.requested) for r in rd.short_page_gap(spark, tables).collect()}
    for run in brute.runs:
        assert offsets[run] == brute.offset(run), run
        assert statuses[run] == brute.status(run), run
        assert gaps[run] == brute.short_gap(run), run


def test_repeat_and_empty_stops(case):
    spark, tables, brute = case
    seen = brute.first_seen()
    repeat = {r.run_id: (r.stop_page, r.pages_after, r.records_ignored) for r in rd.repeat_stop(spark, tables).collect()}
    empty = {r.run_id: (r.empty_page, r.pages_before, r.short_pages_before) for r in rd.empty_page_stop(spark, tables).collect()}
    for run, pages in brute.runs.items():
        stops = [p for p in sorted(pages) if seen[(run, p)][0] > 0 and seen[(run, p)][1] == 0]
        stop = stops[0] if stops else None
        after = sum(1 for p in pages if stop is not None and p > stop)
        ignored = sum(seen[(run, p)][0] for p in pages if stop is not None and p >= stop)
        assert repeat[run] == (stop, after, ignored)
        empties = [p for p in sorted(pages) if pages[p]["valid"] and not pages[p]["records"]]
        e = empties[0] if empties else None
        before = [p for p in pages if e is None or p < e]
        short = [p for p in before if seen[(run, p)][0] < pages[p]["requested"]]
        assert empty[run] == (e, len(before), len(short))


def test_columns_and_repaired_names(case):
    spark, tables, brute = case
    cols, names = {}, {}
    for r in rd.union_page_columns(spark, tables).collect():
        cols.setdefault(r.run_id, {})[r.ordinal] = r.name
    for r in rd.repair_column_names(spark, tables).collect():
        names.setdefault(r.run_id, {})[r.ordinal] = (r.original, r.final, r.renamed)
    for run in brute.runs:
        want = brute.columns(run)
        got = [cols.get(run, {})[i] for i in sorted(cols.get(run, {}))]
        assert got == want, run
        finals = brute.repair(want)
        got_names = [names.get(run, {})[i] for i in sorted(names.get(run, {}))]
        assert got_names == [(o, f, o != f) for o, f in zip(want, finals)]


def test_flatten_records_values(case):
    spark, tables, brute = case
    got = {(r.run_id, r.page_no, r.pos, r.name): r.value for r in rd.flatten_records(spark, tables).collect()}
    want = {}
    for run in brute.runs:
        kept, _, _ = brute.walk(run)
        for page_no, pos, rec in kept:
            for name, value in leaves(rec):
                want[(run, page_no, pos, name)] = value
    assert got.keys() == want.keys()
    assert got == want

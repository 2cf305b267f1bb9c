"""Facility versions and typing delays, checked against plain-Python recomputations."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from claro.plans import bases


@pytest.mark.parametrize("which", ["small", "odd"])
def test_current_facilities_keep_the_latest_version(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = pq.read_table(f"{tables}/health_facilities.parquet").to_pylist()
    latest = {}
    for r in rows:
        best = latest.get(r["codigo_cnes"])
        if best is None or r["atualizado_em"] > best[0]["atualizado_em"]:
            latest[r["codigo_cnes"]] = [r]
        elif r["atualizado_em"] == best[0]["atualizado_em"]:
            best.append(r)
    got = {int(r["codigo_cnes"]): r for r in bases.current_facilities(spark, tables).collect()}
    assert set(got) == set(latest)

    def text(r):
        ativo = None if r["ativo"] is None else ("true" if r["ativo"] else "false")
        uf = None if r["endereco"] is None else r["endereco"]["uf"]
        return (r["nome_fantasia"], ativo, uf)

    for code, versions in latest.items():
        g = got[code]
        assert (g["nome_fantasia"], g["ativo"], g["endereco.uf"]) in {text(v) for v in versions}


def _date(text):
    if text is None:
        return None
    t = text.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ].*)?", t):
            return dt.date.fromisoformat(t[:10])
        if re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
            return dt.datetime.strptime(t, "%d/%m/%Y").date()
    except ValueError:
        return None
    return None


def test_late_typing_by_state(spark, odd):
    rows = pq.read_table(f"{odd}/dengue_cases.parquet").to_pylist()
    want = {}
    for r in rows:
        key = (0, r["sg_uf_not"], r["nu_ano"])
        a, b = _date(r["dt_notific"]), _date(r["dt_digita"])
        delay = None if a is None or b is None else (b - a).days
        n, with_dates, late = want.get(key, (0, 0, 0))
        want[key] = (n + 1, with_dates + (delay is not None), late + (delay is not None and delay > 30))
    total = tuple(sum(v[i] for v in want.values()) for i in range(3))
    want[(1, None, None)] = total
    got = {(r.nivel, r.sg_uf_not, r.nu_ano): (r.registros, r.com_datas, r.atrasadas) for r in bases.late_typing_by_state(spark, odd).collect()}
    assert got == want

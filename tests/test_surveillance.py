"""Surveillance jobs against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claro.plans import surveillance as sv
from claro.sources.tables import distinct_rows

CONFIRMED = {"10", "11", "12"}


@pytest.fixture(scope="module")
def cases(odd) -> list[dict]:
    return pq.read_table(f"{odd}/dengue_cases.parquet").to_pylist()


def cell(text: str | None) -> str | None:
    return (text or "").strip() or None


def day(text: str | None) -> dt.date | None:
    t = cell(text) or ""
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?", t):
            return dt.date.fromisoformat(t[:10])
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t):
            return dt.date(int(t[6:]), int(t[3:5]), int(t[:2]))
    except ValueError:
        pass
    return None


def sex(text: str | None) -> str | None:
    t = cell(text) or ""
    return t.upper() if re.fullmatch("[MFImfi]", t) else None


def typed(row: dict) -> tuple:
    state, age = cell(row["sg_uf_not"]) or "", cell(row["nu_idade_n"]) or ""
    values = {c: day(row[c]) for c in ("dt_notific", "dt_sin_pri", "dt_digita", "dt_encerra", "dt_nasc")}
    values["sg_uf_not"] = state.upper() if re.fullmatch("[A-Za-z]{2}", state) else None
    values["cs_sexo"] = sex(row["cs_sexo"])
    values["nu_idade_n"] = int(age[1:]) if re.fullmatch("4[0-9]{3}", age) else None
    unread = sum(cell(row[c]) is not None and v is None for c, v in values.items())
    return (cell(row["nu_notific"]), cell(row["id_municip"]), *values.values(), cell(row["classi_fin"]), cell(row["evolucao"]), unread)


def test_typed_base_and_quarantine(spark, odd, cases, scratch_dir):
    want = Counter(typed(dict(zip(cases[0], r, strict=True))) for r in {tuple(r.values()) for r in cases})
    rows = sv.typed_dengue_base(spark, odd, f"{scratch_dir}/typed").collect()
    assert Counter(tuple(r) for r in rows) == want
    assert spark.read.parquet(f"{scratch_dir}/typed/quarentena").count() == sum(r.ilegiveis for r in rows) > 0
    assert spark.read.parquet(f"{scratch_dir}/typed/base").count() == len(rows)


def test_odd_dates(spark):
    texts = ["2024-02-30", "2024-02-29", " 29/02/2024 ", "2024-02-29T00:00:00", "2024-02-29T10:00:00", "0000-01-01", "0001-01-01", "31/04/2020", "1/2/2020", "٢٠٢٤-01-01", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(sv.date_cell("t")).collect()] == [day(t) for t in texts]


def test_date_cells_read_their_text_once():
    assert str(sv.date_cell("t")).count("trim(") == 1


def test_distinct_rows_are_gathered_after_they_are_dealt_out(spark, capsys):
    rows = spark.range(40).selectExpr("cast(id % 7 as string) a", "if(id % 7 = 0, null, 'x') b").repartition(20)
    distinct_rows(rows).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(a")
    found = [tuple(r) for r in distinct_rows(rows).collect()]
    assert len(found) == 7 and set(found) == {tuple(r) for r in rows.collect()}


def test_repeated_notifications(spark, odd, cases):
    people = defaultdict(lambda: defaultdict(set))
    for r in cases:
        person = day(r["dt_nasc"]), sex(r["cs_sexo"]), cell(r["id_mn_resi"])
        if None not in person and day(r["dt_sin_pri"]) and cell(r["nu_notific"]):
            people[person][day(r["dt_sin_pri"])].add(cell(r["nu_notific"]))
    want = set()
    for person, days in people.items():
        chain = []
        for at in [*sorted(days), dt.date.max]:
            if chain and (at - chain[-1]).days > 15:
                numbers = sorted(set().union(*(days[d] for d in chain)))
                want |= {(*person, chain[0], chain[-1], tuple(numbers))} if len(numbers) > 1 else set()
                chain = []
            chain.append(at)
    rows = sv.repeated_notifications(spark, odd).collect()
    assert {(*r[:5], tuple(r[5])) for r in rows} == want and len(rows) == len(want) > 0


def test_chains_do_not_depend_on_order_or_spelling(spark, scratch_dir):
    """Made-up notifications of one person: three in a chain of short gaps, one a month later, one without a number."""
    rows = [("3", "2024-03-25"), ("1", "2024-03-01"), ("2", "12/03/2024"), ("2", "2024-03-12T00:00:00"), ("4", "2024-04-25"), (" ", "2024-03-02")]
    people = spark.createDataFrame([(n, d, "1990-01-01", s, " 900001 ") for s in "Ff" for n, d in rows], "nu_notific string, dt_sin_pri string, dt_nasc string, cs_sexo string, id_mn_resi string")
    people.write.parquet(f"{scratch_dir}/chains/dengue_cases.parquet")
    found = sv.repeated_notifications(spark, f"{scratch_dir}/chains").collect()
    assert [tuple(r)[3:] for r in found] == [(dt.date(2024, 3, 1), dt.date(2024, 3, 25), ["1", "2", "3"])]


def test_outbreak_weeks(spark, odd, cases):
    counts = Counter(
        (r["id_municip"], int(r["sem_not"][:4]), int(r["sem_not"][4:]))
        for r in cases
        if r["classi_fin"] in CONFIRMED and re.fullmatch(r"[0-9]{6}", r["sem_not"] or "") and 1 <= int(r["sem_not"][4:]) <= 53
    )
    year, last = max((y, w) for _, y, w in counts)
    rows = {(r.id_municip, r.semana): r for r in sv.dengue_outbreak_weeks(spark, odd).collect()}
    places = {m for m, y, _ in counts if year - 5 <= y <= year}
    assert rows.keys() == {(m, w) for m in places for w in range(1, last + 1)}
    for (place, week), r in rows.items():
        earlier = [counts[place, year - k, week] for k in range(1, 6)]
        limit = statistics.mean(earlier) + 2 * statistics.stdev(earlier)
        assert (r.ano, r.casos) == (year, counts[place, year, week])
        assert math.isclose(r.media, statistics.mean(earlier)) and math.isclose(r.limite, limit)
        assert r.alerta == (r.casos > limit + 1e-9)


def latest(odd: str, fields) -> dict:
    """Fields of each facility's latest version; None where several latest versions differ."""
    versions = defaultdict(list)
    for r in pq.read_table(f"{odd}/health_facilities.parquet").to_pylist():
        versions[r["codigo_cnes"]].append(r)
    found = {}
    for code, rows in versions.items():
        newest = [fields(r) for r in rows if r["atualizado_em"] == max(x["atualizado_em"] for x in rows)]
        found[code] = tuple(v[0] if all(x == v[0] for x in v) else None for v in zip(*newest, strict=True))
    return found


def test_facility_reporting(spark, odd, cases):
    register = {str(k): v for k, v in latest(odd, lambda r: (r["nome_fantasia"], r["tipo_unidade"], r["ativo"])).items()}
    counts = defaultdict(lambda: [0, 0, 0])
    for r in cases:
        own = counts[r["id_unidade"]]
        own[0] += 1
        own[1] += r["classi_fin"] in CONFIRMED
        own[2] += r["evolucao"] in ("2", "3")
    want = {c: (c in register, *register.get(c, (None,) * 3), *counts.get(c, (0, 0, 0))) for c in register.keys() | counts.keys()}
    rows = sv.facility_reporting(spark, odd).collect()
    assert len(rows) == len(want) and {r.codigo: tuple(r)[1:] for r in rows} == want
    assert sum(r.notificacoes for r in rows) == len(cases)


def test_latest_versions_that_differ(spark):
    rows = [(1, 5, "a", True), (1, 5, "b", True), (1, 4, "c", False), (2, 5, None, False), (2, 5, "x", False), (3, 1, None, None), (3, 1, None, None)]
    facilities = spark.createDataFrame(rows, "codigo_cnes long, atualizado_em int, nome string, ativo boolean")
    found = sv.current_versions(facilities, {"nome": F.col("nome"), "ativo": F.col("ativo")})
    assert {tuple(r) for r in found.collect()} == {(1, None, True), (2, None, False), (3, None, None)}


def test_care_and_cases_keep_their_totals(spark, odd, cases):
    rows = sv.dengue_care_by_municipality(spark, odd).collect()
    confirmed = Counter((r["id_municip"], r["nu_ano"]) for r in cases if r["classi_fin"] in CONFIRMED)
    assert len({(r.id_municip, r.ano) for r in rows}) == len(rows)
    assert {(r.id_municip, r.ano): r.casos for r in rows if r.casos} == confirmed

    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))

    care = [r for r in pq.read_table(f"{odd}/outpatient_production.parquet").to_pylist() if "dengue" in plain(r["procedimento"])]
    assert {(r.id_municip, r.ano) for r in rows} == confirmed.keys() | {(r["municipio_codigo"], r["ano"]) for r in care}
    numbers = spark.createDataFrame([(r["qtd"], r["valor"]) for r in care], "qtd string, valor string")
    quantity, amount = numbers.select(F.sum(sv.num("qtd")), F.sum(sv.num("valor"))).first()
    assert math.isclose(sum(r.quantidade for r in rows), quantity) and math.isclose(sum(r.valor for r in rows), amount)
    assert all((r.valor_por_caso is None) == (r.casos == 0) for r in rows)


def test_nowcast(spark, odd, cases):
    end, weeks = dt.date(2024, 6, 29), defaultdict(list)
    for r in {tuple(r.values()) for r in cases}:
        t = typed(dict(zip(cases[0], r, strict=True)))
        if t[3] and t[4]:
            week = (end - t[3]).days // 7
            weeks[t[7]].append((week, (t[4] - (end - dt.timedelta(7 * week))).days))
    rows = sv.dengue_nowcast(spark, odd).collect()
    assert len(rows) == 6 * len(weeks)
    for r in rows:
        i, own = (end - r.fim).days // 7, weeks[r.uf]
        settled = [a for w, a in own if 26 <= w <= 77 and a <= 182]
        share = sum(a <= 7 * i for a in settled) / len(settled) if settled else None
        known = sum(w == i and a <= 7 * i for w, a in own)
        assert (r.conhecidos, r.finais, r.fracao) == (known, sum(w == i and a <= 182 for w, a in own), share)
        assert r.estimados == (known / share if share else None)


def test_missing_months(spark, odd):
    months = defaultdict(set)
    for r in pq.read_table(f"{odd}/outpatient_production.parquet").to_pylist():
        if re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", r["competencia"]):
            months[r["municipio_codigo"]].add(r["competencia"])
    first, last = min(min(m) for m in months.values()), max(max(m) for m in months.values())
    period = [f"{y:04}{m:02}" for y in range(int(first[:4]), int(last[:4]) + 1) for m in range(1, 13) if first <= f"{y:04}{m:02}" <= last]
    want = set()
    for place, own in months.items():
        for stretch in re.finditer("0+", "".join("1" if m in own else "0" for m in period)):
            want.add((place, period[stretch.start()], period[stretch.end() - 1], len(stretch[0])))
    rows = sv.missing_production_months(spark, odd).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_beds(spark, odd):
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for state, beds, active in latest(odd, lambda r: (cell(((r["endereco"] or {}).get("uf") or "").upper()), r["leitos"], r["ativo"])).values():
        n = sum(b for b in beds or [] if b is not None)
        for key in ((0, state), (1, None)):
            groups[key] = [a + b for a, b in zip(groups[key], (1, n > 0, n, n if active else 0), strict=True)]
    assert {(r.nivel, r.uf): list(r)[2:] for r in sv.beds_by_state(spark, odd).collect()} == groups

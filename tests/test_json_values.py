"""Records of page bodies and their leaves, on bodies made up for the test."""

from __future__ import annotations

import pyarrow as pa
import pytest

from claro.functions.json_values import _in_parts
from claro.operators import records as rc
from claro.sources import pages as sp

BODIES = {
    '[{"a": 1e2}, {"a": 100}, {"a": 100.0}, {"a": "100"}]': 4,
    '{"itens": [1, null], "total": 2}': 2,
    '{"outra": [{"a": 1}]}': 1,
    '{"a": 1, "a": 2}': 1,
    "null": 0,
    "7": 1,
    "[]": 0,
    '[{"a": NaN}]': None,
    '{"a": ': None,
    "": None,
    '["\\ud800"]': 1,
}


@pytest.fixture(scope="module")
def parsed(spark):
    bodies = spark.createDataFrame([(b, "itens") for b in [*BODIES, None]], "body string, chave_lista string")
    return {r.body: r for r in sp.with_records(bodies).collect()}


def test_bodies_give_their_records(parsed):
    assert {b: r.n if r.valid else None for b, r in parsed.items()} == {**BODIES, None: None}


def test_records_equal_by_value_share_a_fingerprint(parsed):
    exponent, whole, decimal, text = parsed[next(iter(BODIES))].fps
    assert exponent == whole == decimal != text


def test_leaves_keep_numbers_and_depth(spark):
    deep = '{"k":' * 12 + '{"x": 1.50}' + "}" * 12
    record = (
        '{"a": 12345678.9, "b": 0.0001, "c": 1e3, "d": 123456789012345678901234567890123456789012, "e": 3e16, "f": 0.000025,'
        ' "g": [1, 2.50, "é"], "h": {}, "i": null, "": true, "j.k": 1, "j": {"k": " x "}, "z": ' + deep + "}"
    )
    rows = rc.explode_leaves(spark.createDataFrame([(record,), (None,)], "record string"), []).orderBy("idx").collect()
    assert [(r.name, r.value) for r in rows] == [
        ("a", "12345678.9"),
        ("b", "0.0001"),
        ("c", "1000.0"),
        ("d", "123456789012345678901234567890123456789012"),
        ("e", "3e+16"),
        ("f", "2.5e-05"),
        ("g", '[1,2.5,"é"]'),
        ("i", None),
        ("", "true"),
        ("j.k", " x "),
        ("z" + ".k" * 12 + ".x", "1.5"),
    ]


def test_answers_leave_in_parts():
    texts = pa.array(["ab", "c", None, "defgh", "i", "jk"])
    parts = list(_in_parts(lambda text: text, pa.string(), chars=3)([(texts,), (texts[:1],)]))
    assert [p.to_pylist() for p in parts] == [["ab", "c"], [None, "defgh"], ["i", "jk"], ["ab"]]


def test_a_body_is_parsed_once(spark, capsys):
    bodies = spark.createDataFrame([(1, b, "itens") for b in [*BODIES, None]], "run_id int, body string, chave_lista string")
    records = sp.explode_records(sp.with_records(bodies), ["run_id"])
    assert records.count() == sum(n or 0 for n in BODIES.values())
    records.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

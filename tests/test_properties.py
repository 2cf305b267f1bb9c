"""Property checks on generated strings: the number rule equals its Python statement, the fold is idempotent."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claro.functions import numbers as nb
from claro.functions import text as tx
from tests.brute_numbers import py_num

NUMBERISH = st.text(alphabet="0123456789.,_-+eE \t\xa0x%", max_size=14)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_number_rule_on_generated_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", nb.num("v").alias("n")).collect():
        assert r.n == py_num(r.v), repr(r.v)


LATIN = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LATIN, min_size=50, max_size=200))
def test_fold_is_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        tx.fold("v").alias("f"), tx.fold(tx.fold("v")).alias("ff"), tx.fold(F.upper("v")).alias("fu"), F.col("v")
    ).collect()
    for r in rows:
        assert r.ff == r.f
        if r.v.isascii():
            assert r.fu == r.f

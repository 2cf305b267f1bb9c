"""Text-base jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from claro.plans import bases, catalog

CASES = [
    (bases.ranked_states, bases.RANKED_STATES_SQL),
    (bases.dengue_by_municipality, bases.DENGUE_BY_MUNICIPALITY_SQL),
    (bases.filter_states_confirmed, bases.FILTER_STATES_CONFIRMED_SQL),
    (bases.select_strict_columns, bases.SELECT_STRICT_COLUMNS_SQL),
    (bases.search_neighbourhood, bases.SEARCH_NEIGHBOURHOOD_SQL),
    (bases.count_confirmed_2024, bases.COUNT_CONFIRMED_2024_SQL),
    (bases.distinct_counts_exact, bases.DISTINCT_COUNTS_EXACT_SQL),
    (bases.top_municipalities, bases.TOP_MUNICIPALITIES_SQL),
    (bases.facet_panel, bases.FACET_PANEL_SQL),
    (bases.municipality_facet, bases.MUNICIPALITY_FACET_SQL),
    (bases.select_lenient_columns, bases.SELECT_LENIENT_COLUMNS_SQL),
    (bases.fold_accents, bases.FOLD_ACCENTS_SQL),
    (catalog.catalog_group_counts, catalog.CATALOG_GROUP_COUNTS_SQL),
    (catalog.page_limit_from_text, catalog.PAGE_LIMIT_FROM_TEXT_SQL),
    (bases.late_typing_by_state, bases.LATE_TYPING_BY_STATE_SQL),
]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 4)
    return value


def multiset(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    got = job(spark, tables)
    con = duck(tables)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    want = result.fetchall()
    assert got.columns == names
    assert multiset(tuple(r) for r in got.collect()) == multiset(want)

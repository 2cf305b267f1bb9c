"""Bases written by the download jobs, read back and compared with a plain page-by-page reader."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from brute_reads import BruteReads
from claro.sources import bases as sb

TABLES = ("api_pages", "lab_pages")


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    tables = request.getfixturevalue(request.param)
    return spark, tables, {t: BruteReads(tables, t) for t in TABLES}


def test_publishing_again_after_a_stop(spark, scratch_dir, monkeypatch):
    rows, path = spark.range(5).selectExpr("cast(id as string) id"), f"{scratch_dir}/published"

    def stop(*_):
        raise RuntimeError("stopped between data and manifest")

    with monkeypatch.context() as patched:
        patched.setattr(sb, "publish_folder", stop)
        with pytest.raises(RuntimeError):
            sb.publish(rows, path, {"nome": "x"})
    assert sb.publish(rows, path, {"nome": "x"})["registros"] == 5
    with pytest.raises(FileExistsError):
        sb.publish(rows, path, {"nome": "x"})

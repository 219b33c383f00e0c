"""Spark jobs against DuckDB statements of what they return, on the two smallest samples."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from salesmart.plans import jobs, duckdb_statements
from salesmart.sources.tables import WAREHOUSE_SOURCES

JOB_FOR = {"read_store_records": jobs.read_store_lines, "read_person_records": jobs.read_person_lines}
SCALES = ("sf0.001", "sf0.01", "odd")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    out = {}
    for r in rows:
        key = tuple(_norm(x) for x in r)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        folder = os.path.join(data_dir, scale)
        for t in WAREHOUSE_SOURCES + ("interaction_events", "product_review", "cart_item"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[scale] = con
    return cons


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(duckdb_statements.all_queries()))
def test_matches_duckdb_statements(spark, data_dir, duck, name, scale):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    df = job(spark, os.path.join(data_dir, scale))
    got = _bag(tuple(r) for r in df.collect())
    want = _bag(duck[scale].execute(duckdb_statements.all_queries()[name]).fetchall())
    assert got == want

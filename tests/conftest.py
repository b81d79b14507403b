"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from sparetrace.session import build_session

TABLES = ["ledger", "repairs", "sales_orders", "components", "declarations", "failures",
          "trace_requests", "engineers", "systems", "orgs", "places", "item_master"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparetrace-test-ckpt-"))
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(recs, columns)

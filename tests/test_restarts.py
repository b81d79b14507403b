"""Streams and incremental jobs that stop between deliveries and go on later, and keys read from a file."""

from __future__ import annotations

import datetime as dt

import pytest

from sparetrace.operators import journeys, trace
from sparetrace.operators.journey_reports import part_status
from sparetrace.plans import tracing
from sparetrace.sources.readers import read_seed_list
from sparetrace.sources.schemas import TRACE_REQUESTS
from tests.test_journeys import golden_ledger
from tests.test_trace import golden_repairs


@pytest.fixture(scope="module")
def deliveries(spark):
    """The hand-worked journey in two parts; the second repeats a row and brings the link between them."""
    rows = golden_ledger(spark)
    return rows.where("txn_key in (1, 2, 5, 6)"), rows.where("txn_key in (2, 3, 4)")


@pytest.fixture(scope="module")
def sales_orders(spark):
    return spark.createDataFrame([], "so string, customer_po string")


def test_seed_lag_ends_its_trace_after_the_first_hop(spark, tmp_path, monkeypatch):
    tables = {"ledger": golden_ledger(spark), "repairs": golden_repairs(spark),
              "sales_orders": spark.createDataFrame([], "so string, customer_po string"),
              "trace_requests": spark.createDataFrame([(1, "rma", "RMA1", "B", None, dt.datetime(2024, 1, 1))],
                                                      TRACE_REQUESTS)}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    monkeypatch.setattr(trace, "checkpoint_dir", lambda _spark: str(tmp_path / "work"))
    lag, = tracing.seed_lag_job(spark, f"{tmp_path}/in").collect()
    assert (lag.seed_day, lag.hop_day, lag.seed_lag_days) == (dt.date(2023, 2, 4), dt.date(2023, 1, 15), 20)
    assert {p.name for p in tmp_path.glob("work/trace-*/round_*")} == {"round_0000", "round_0001"}


def test_keys_of_a_file_stay_text(spark, tmp_path):
    (tmp_path / "keys.csv").write_text('0012.0,1\n 0012.0\t,2\n"a, ""b""\nc",3\n"",4\n,5\nKey,6\nkey,7\n')
    got = {r.key_value: r.n_lines for r in read_seed_list(spark, str(tmp_path / "keys.csv")).collect()}
    assert got == {"0012.0": 2, 'a, "b"\nc': 1, "": 2, "Key": 1, "key": 1}

"""Batch tracing on the hand-worked journey: both directions, resume, sections and summary."""

from __future__ import annotations

import datetime as dt

from sparetrace.operators import trace, trace_reports as tr
from sparetrace.sources.schemas import REPAIRS, REPAIRS_COLUMNS
from tests.test_journeys import golden_ledger


def golden_repairs(spark):
    def rep(key, po, repaired, received, code):
        row = {c: None for c in REPAIRS_COLUMNS}
        row.update(repair_key=key, item="100-R", po=po, serial="X1", repair_action="REPLACED",
                   failure_code=code, vendor_name="Vendor 1", vendor_site="VS1",
                   arrival_date=repaired, repaired_date=repaired, receipt_date=received,
                   shipment_update_date=received, extract_ts=dt.datetime(2024, 1, 1))
        return tuple(row[c] for c in REPAIRS_COLUMNS)
    return spark.createDataFrame([
        rep(10, "PO0", dt.datetime(2022, 5, 10), dt.datetime(2022, 5, 15), "FOA-POWER"),
        rep(11, "PO1", dt.datetime(2022, 12, 28), dt.datetime(2023, 1, 2), "NOISE")], REPAIRS)


def requests(spark):
    return spark.createDataFrame([(1, "rma", "RMA1", "B", None), (2, "repair", "PO1", "F", None),
                                  (3, "lpn", "NOPE", "F", None)],
                                 "trace_id long, key_type string, key_value string, direction string, item string")


def test_trace_both_directions_and_resume(spark, tmp_path):
    ledger, current = golden_ledger(spark), golden_repairs(spark)
    full = trace.run_trace(spark, requests(spark), ledger, current, str(tmp_path / "full"))
    rows = {}
    for r in full["history"].collect():
        rows.setdefault(r.trace_id, set()).add(r.txn_key)
    assert rows == {1: {1, 2, 3, 4, 5, 6}, 2: {1, 2, 3, 4, 5, 6}}
    status = {r.trace_id: r.status for r in full["plan"].collect()}
    assert status == {1: "found", 2: "found", 3: "unfound"}
    steps = {(r.trace_id, r.txn_key): r.step for r in full["history"].collect()}
    assert [steps[(1, k)] for k in range(1, 7)] == [2, 1, 0, -1, -1, -1]

    work = str(tmp_path / "resumed")
    trace.run_trace(spark, requests(spark), ledger, current, work, max_rounds=1)
    resumed = trace.run_trace(spark, requests(spark), ledger, current, work)
    assert sorted(map(tuple, resumed["history"].collect())) == sorted(map(tuple, full["history"].collect()))


def test_sections_and_summary(spark, tmp_path):
    ledger, current = golden_ledger(spark), golden_repairs(spark)
    comps = spark.createDataFrame([("PO0-1", "KU1", "RELAY", dt.datetime(2022, 5, 9), 1)],
                                  "txn_reference string, component string, component_description string, "
                                  "txn_day timestamp_ntz, qty long")
    so = spark.createDataFrame([("SO0", "PO1")], "so string, customer_po string")
    result = trace.run_trace(spark, requests(spark), ledger, current, str(tmp_path / "t"))
    sec = tr.sections(result, ledger, current, comps, so)
    summary = {r.trace_id: r for r in sec["summary"].collect()}
    assert summary[1].part_status == "FOA" and summary[1].n_returns == 1 and summary[1].repair_qty == 2
    assert summary[1].last_repair_po == "PO1" and summary[1].serial == "X1"
    assert summary[2].last_repair_po == "PO0" and summary[2].last_component_count == 1
    assert summary[2].last_location == "W02" and summary[2].next_key_value == "LPN3"
    assert summary[3].status == "unfound"
    back = tr.rows_to_summary(tr.summary_to_rows(sec["summary"]), sec["summary"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sec["summary"].collect()))
    assert sec["warnings"].count() == 0
    assert {r.trace_id for r in sec["narrative"].collect()} == {1, 2}


def test_unusable_serials_link_nothing_and_long_chains_are_traced_in_full(spark, tmp_path):
    def repair(key, po):
        row = dict.fromkeys(REPAIRS_COLUMNS) | {"repair_key": key, "item": "100-R", "po": po, "serial": "N/A",
                                                "repair_action": "REPLACED"}
        return tuple(row[c] for c in REPAIRS_COLUMNS)

    current = spark.createDataFrame([repair(k, f"P{k}") for k in range(3)], REPAIRS)
    pos, logs = trace.part_logs(current)
    log_of = {r.po: r.log_id for r in pos.collect()}
    assert {(r.log_id, r.po) for r in logs.collect()} == {(log_of[po], po) for po in ("P0", "P1", "P2")}

    # Each row shares one key with the next: sixty hops from end to end.
    first = golden_ledger(spark).limit(1).collect()[0].asDict()
    blank = first | dict.fromkeys(["rma", "lpn", "job", "so", "sopo", "po", "po_type"])
    rows = [blank | {"txn_key": k, "qty": (-1) ** k, "lpn": f"L{(k + 1) // 2}", "job": f"J{k // 2}"} for k in range(1, 61)]
    schema = golden_ledger(spark).schema
    ledger = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)
    request = spark.createDataFrame([(1, "lpn", "L1", "A", None), (2, "lpn", "Unknown", "A", None)], requests(spark).schema)
    out = trace.run_trace(spark, request, ledger, current, str(tmp_path / "chain"))
    assert out["history"].where("trace_id = 1").count() == 60 and out["rounds"] > 50
    assert {r.trace_id: r.status for r in out["plan"].collect()} == {1: "found", 2: "unfound"}

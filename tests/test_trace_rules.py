"""Rules of a trace on hand-worked rows: where it starts, what it follows, and where it stops."""

from __future__ import annotations

import datetime as dt

import pytest

from sparetrace.operators import trace
from sparetrace.operators.trace import EMPTY, judge_round
from sparetrace.sources.schemas import LEDGER, LEDGER_COLUMNS, REPAIRS, REPAIRS_COLUMNS


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def row(txn_key, **columns):
    return EMPTY._replace(kind="row", step=-1, txn_key=txn_key, day=day(txn_key), qty=0, boundary=False)._replace(**columns)


def judged(pending, hits, history=(), **state):
    """Outcome of each key, keys to look up next, new rows and state after a round."""
    start = EMPTY._replace(kind="state", direction="F", start_day=day(0), lower=day(0), has_log=True)._replace(**state)
    records = [start, *history, *(EMPTY._replace(kind="pending", key_type=k, key_value=v) for k, v in pending)]
    for key_type, value in pending:
        records += [r._replace(kind="hit", key_type=key_type, key_value=value) for r in hits if getattr(r, key_type) == value]
    out = list(judge_round(records, 4))
    return ({(r.key_type, r.key_value): r.outcome for r in out if r.kind == "key"},
            {(r.key_type, r.key_value) for r in out if r.kind == "next"},
            {r.txn_key for r in out if r.kind == "row"}, next(r for r in out if r.kind == "state"))


def test_interleaved_values_lose_their_new_rows():
    history = [row(10, lpn="A"), row(20, lpn="A")]
    hits = [row(15, lpn="B", job="J"), row(30, lpn="C", job="J", rma="R"), row(20, lpn="A", job="J")]
    outcome, ahead, new, _ = judged([("job", "J")], hits, history)
    assert outcome == {("job", "J"): "followed", ("lpn", "B"): "interleaved"}
    assert new == {30} and ahead == {("lpn", "A"), ("lpn", "C"), ("rma", "R")}


def test_values_are_judged_from_the_newest_on():
    # D spans 5 to 40 and comes first; E and F lie inside it.
    hits = [row(5, lpn="D", po="P"), row(40, lpn="D", po="P"), row(10, lpn="E", po="P"), row(39, lpn="F", po="P")]
    outcome, _, new, _ = judged([("po", "P")], hits)
    assert new == {5, 40} and {v for (_, v), o in outcome.items() if o == "interleaved"} == {"E", "F"}


def test_sales_orders_are_judged_only_where_a_job_led_to_them():
    rows = [row(1, so="S1", job="J", lpn="L"), row(2, so="S2", job="J", lpn="L"), row(3, so="S1", job="J", lpn="L")]
    assert judged([("lpn", "L")], rows)[2] == {1, 2, 3}
    assert judged([("job", "J")], rows)[2] == {1, 3}


@pytest.mark.parametrize("quantities, grouped", [
    ({"S1": [1, 1]}, True), ({"S1": [1], "S2": [1], "S3": [-1]}, True), ({"S1": [1], "S2": [-1], "S3": [1]}, False),
    ({"S1": [1, -1, 1]}, False), ({"S1": [1], "S3": [1], "S2": [-1]}, False), ({None: [1, 1]}, True), ({"S1": [None]}, False)])
def test_grouped_shipments_block_their_order_keys(quantities, grouped):
    numbered = iter(range(1, 9))
    hits = [row(next(numbered), lpn="L", so=so, job="J", rma="R", qty=q) for so, own in quantities.items() for q in own]
    outcome, ahead, new, _ = judged([("lpn", "L")], hits)
    assert outcome["lpn", "L"] == ("grouped" if grouped else "followed") and len(new) == len(hits)
    assert (("job", "J") in ahead) is not grouped and ("rma", "R") in ahead


@pytest.mark.parametrize("state, bounds", [
    ({"direction": "F"}, (0, 7)), ({"direction": "F", "lower": day(8)}, (8, None)),
    ({"direction": "B", "lower": None, "upper": day(9)}, (7, 9)), ({"direction": "B", "lower": None, "upper": day(6)}, (None, 6)),
    ({"direction": "A", "lower": None, "start_day": day(9)}, (7, None)), ({"direction": "A", "lower": None}, (None, 7))])
def test_the_newest_repair_receipt_narrows_the_window(state, bounds):
    seeds = [row(30, lpn="L", boundary=True)]
    hits = [row(3, lpn="L", boundary=True), row(7, lpn="L", boundary=True), row(12, lpn="L")]
    after = judged([("lpn", "L")], hits, seeds, **state)[3]
    assert (after.lower, after.upper) == tuple(None if b is None else day(b) for b in bounds)


def test_only_the_first_repair_log_counts():
    hits = [row(1, lpn="L", log_id="old"), row(2, lpn="L", log_id="new"), row(3, lpn="L")]
    first = judged([("lpn", "L")], hits, has_log=False)[3]
    assert first.log_id == "new" and first.has_log
    assert judged([("lpn", "L")], hits, has_log=True)[3].log_id is None


@pytest.fixture(scope="module")
def starts(spark, tmp_path_factory):
    """A part with three repairs; only the second one's PO stands in the ledger."""
    at = lambda n: dt.datetime(2023, 1, 1) + dt.timedelta(days=n)

    def repair(key, po, arrived, **columns):
        values = dict.fromkeys(REPAIRS_COLUMNS) | {
            "repair_key": key, "item": "100-R", "po": po, "serial": "X1", "repair_action": "REPLACED",
            "arrival_date": at(arrived), "receipt_date": at(arrived + 5)} | columns
        return tuple(values[c] for c in REPAIRS_COLUMNS)

    def moved(key, n, **columns):
        values = dict.fromkeys(LEDGER_COLUMNS) | {"txn_key": key, "txn_day": at(n), "txn_type": "T", "qty": 0, "org": "W1",
                                                  "item": "100-R"} | columns
        return tuple(values[c] for c in LEDGER_COLUMNS)

    current = spark.createDataFrame([
        repair(1, "P1", 100, so="LOST"), repair(2, "P2", 200, so="S7;S8,S9", job="J2"), repair(3, "P3", 210, job="J3"),
        repair(4, "P4", 150, repair_action=None), repair(5, "P5", 500, serial="N/A", so="NONE")], REPAIRS)
    ledger = spark.createDataFrame([
        moved(1, 120, so="S8", lpn="L1"), moved(2, 130, so="S8"), moved(3, 205, po="P2", po_type="Repair", rma="R1"),
        moved(4, 160, lpn="L2"), moved(5, 161, lpn="L2", item="200"), moved(6, 600, so="S8")], LEDGER)
    requests = spark.createDataFrame([
        (1, "repair", "P2", "F", None), (2, "repair", "P1", "F", None), (3, "repair", "P3", "B", None),
        (4, "rma", "R1", "A", None), (5, "lpn", "L2", "F", None), (6, "lpn", "L2", "B", "200"), (7, "repair", "P5", "F", None),
        (8, "lpn", "{Blank}", "F", None), (9, "repair", "P4", "F", None)],
        "trace_id long, key_type string, key_value string, direction string, item string")
    path = str(tmp_path_factory.mktemp("starts"))
    trace.write_trace_tables(ledger, current, None, f"{path}/tables")
    plan, seeds = trace.trace_starts(requests, trace.TraceTables(spark, f"{path}/tables"), f"{path}/starts")
    rows = {}
    for r in seeds.collect():
        rows.setdefault(r.trace_id, set()).add(r.txn_key)
    return {r.trace_id: r for r in plan.collect()}, rows


def test_repair_orders_without_rows_start_from_the_log(starts):
    plan, rows = starts
    assert rows[1] == {3} and plan[1].matched_value == "P2" and (plan[1].lower, plan[1].upper) == (day(200), None)
    # P1 has no rows; S8 is a piece of the log's second SO, and its last row lies beyond the next repair.
    assert rows[2] == {1, 2} and (plan[2].matched_type, plan[2].matched_value) == ("so", "S8")
    assert (plan[2].lower, plan[2].upper) == (day(100), day(200))
    # Without an action P4 has no place in the log, so nothing bounds its trace.
    assert rows[9] == {1, 2, 6} and (plan[9].lower, plan[9].upper) == (None, None)
    assert plan[7].status == plan[8].status == "unfound"


def test_ledger_seeds_have_their_day_or_the_receipts_around_it(starts):
    plan, rows = starts
    assert (plan[4].seed_day, plan[4].lower, plan[4].upper) == (day(205), day(105), day(205))
    assert plan[5].status == "ambiguous" and 5 not in rows
    assert rows[6] == {5} and plan[6].items == ["200"] and (plan[6].lower, plan[6].upper) == (None, day(161))

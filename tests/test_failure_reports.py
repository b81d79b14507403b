"""Reports on failures on arrival, on hand-worked rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from sparetrace.operators import failure_prep, ml, trace_reports


def test_value_codes_do_not_rest_on_shared_exchanges(spark):
    rows = spark.range(3000).selectExpr("concat('v', lpad(id, 5, '0')) as c").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        codes = {r.value: r.code for r in failure_prep.fit_dictionaries(rows, ["c"]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert codes == {f"v{i:05d}": i for i in range(3000)}


def test_route_side_starts_at_the_second_newest_seed_row(spark):
    hist = spark.createDataFrame([(t, k, -1 if k in (3, 4, 5) else 0) for t in (1, 2) for k in range(1, 8)]
                                 + [(3, 1, -1), (3, 2, 0)], "trace_id long, txn_key long, step int")
    plan = spark.createDataFrame([(1, "F"), (2, "B"), (3, "A")], "trace_id long, direction string")
    got = {}
    for r in trace_reports.rows_from_start(hist, plan).collect():
        got.setdefault(r.trace_id, set()).add(r.txn_key)
    assert got == {1: {4, 5, 6, 7}, 2: {1, 2, 3, 4}, 3: {1}}


def test_both_models_share_the_held_out_rows_and_learn_from_counts(spark):
    rows = [(i % 3, 1.0, {f"V{i % 3}": 2}, {}) for i in range(600)]
    table = spark.createDataFrame(rows, "label int, x double, vendor_counts map<string,bigint>, site_counts map<string,bigint>")
    report, models = ml.repaired_part_models(table, ["x"], ["vendor_counts", "site_counts"])
    n = {(r.model, r.label, r.predicted): r.n for r in report.collect()}
    assert all(label == predicted for _, label, predicted in n)
    assert n["two", 0, 0] == n["three", 0, 0] + n["three", 2, 2] and n["two", 1, 1] == n["three", 1, 1]
    assert 100 < sum(v for (m, _, _), v in n.items() if m == "two") < 200 and set(models) == {"three", "two"}

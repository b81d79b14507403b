"""Journey, ledger, repair and failure jobs on small hand-worked tables (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparetrace.operators import (dimensions, failure_prep as fp, ingest, journey_reports as jr,
                                  ledger as lg, ml, repairs as rp, trace_reports as tr)
from sparetrace.sources.schemas import DECLARATIONS, FAILURES, ITEM_MASTER, LEDGER, PLACES, REPAIRS, SYSTEMS


def at(day: int) -> dt.datetime:
    return dt.datetime(2023, 1, 1, 9) + dt.timedelta(days=day)


def date(day: int) -> dt.date:
    return at(day).date()


def table(spark, columns: str, *rows: dict):
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def moves(spark, *rows: dict):
    """Ledger rows with their journey (1 if not given); the day is the row's key if not given."""
    return table(spark, f"journey_id long, {LEDGER}", *[{"journey_id": 1, "txn_day": at(r["txn_key"]), "txn_type": "T", "qty": 1, "org": "W1",
                                   "item": "100"} | r for r in rows])


def got(df, *columns) -> set:
    return {tuple(r[c] for c in columns or df.columns) for r in df.collect()}


# ----------------------------------------------------------------- journeys

def test_attributes_are_listed_in_order_and_counted(spark):
    jl = moves(spark, {"txn_key": 3, "vendor_name": "V2", "carrier": "C"}, {"txn_key": 1, "vendor_name": "V1", "engineer_id": "E"},
               {"txn_key": 2, "vendor_name": "{Blank}"}, {"txn_key": 4, "vendor_name": "V1"}, {"txn_key": 5, "journey_id": 2})
    lists = {r.journey_id: r for r in jr.journey_attribute_lists(jl).collect()}
    assert lists[1].vendors == ["V1", "V2", "V1"] and lists[1].engineers == ["E"] and lists[1].carriers == ["C"]
    assert lists[1].systems == lists[2].vendors == []
    counts = {r.journey_id: r for r in jr.attribute_count_pivot(jl).collect()}
    assert counts[1].vendor_counts == {"V1": 2, "V2": 1} and counts[1].carrier_counts == {"C": 1} and counts[2].vendor_counts == {}


def test_interleaved_keys_are_found_per_journey_and_type(spark):
    jl = moves(spark, *[{"txn_key": k, "lpn": v, "so": "S"} for k, v in enumerate(["A", "B", None, "A", "?", "A", "B", "C"])],
               {"txn_key": 20, "journey_id": 2, "lpn": "A"})
    assert got(jr.key_contiguity_violations(jl)) == {(1, "lpn", "A", 2), (1, "lpn", "B", 2)}


def test_rmas_are_bridged_to_the_newest_later_repair(spark):
    jl = moves(spark, {"txn_key": 1, "txn_sub_type": "RDE Repair", "po": "P0"}, {"txn_key": 2, "rma": "R1"},
               {"txn_key": 3, "txn_sub_type": "GPO Repair", "job": "J1"}, {"txn_key": 4, "txn_sub_type": "RDE Repair", "po": "P1"},
               {"txn_key": 5, "rma": "R2"}, {"txn_key": 6, "txn_sub_type": "GPO Repair", "job": "J2"},
               {"txn_key": 7, "journey_id": 2, "rma": "R3"})
    assert got(jr.rma_po_bridge(jl)) == {("R1", 1, "P1", "po"), ("R2", 1, "J2", "job"), ("R3", 2, None, None)}


def test_returns_give_experience_and_suspicious_sequences(spark):
    back = {"txn_type": "RMA Receipt"}
    jl = moves(spark, back | {"txn_key": 1, "txn_sub_type": "Defective", "engineer_id": "E1"},
               back | {"txn_key": 2, "txn_sub_type": "Good", "engineer_id": "E1"}, {"txn_key": 3, "engineer_id": "E2"},
               back | {"txn_key": 4, "txn_sub_type": "Defective", "engineer_id": "E3"},
               back | {"txn_key": 5, "txn_sub_type": "repaired", "engineer_id": "E2"}, {"txn_key": 6, "journey_id": 2})
    returns = lg.field_returns(jl)
    engineers = spark.createDataFrame([("E1", 100.0), ("E2", 400.0), ("E3", None)], "engineer_id string, experience double")
    assert got(jr.engineer_experience(jl, returns, engineers)) == {(1, 200.0, 3), (2, None, 0)}
    assert got(jr.return_sequence_audit(jl, returns)) == {(1, 1, 2, "GOOD")}


def test_stops_have_places_and_dwell(spark):
    jl = moves(spark, {"txn_key": 0, "org": "W1"}, {"txn_key": 10, "org": "S1"}, {"txn_key": 13, "org": "W1"},
               {"txn_key": 14, "org": "W9", "qty": 0})
    coords = spark.createDataFrame([("W1", 1.0, 2.0), ("S1", None, None)], "org string, latitude double, longitude double")
    assert got(jr.route_positions(jl, coords)) == {(1, 1, "W1", 1.0, 2.0), (1, 2, "S1", None, None), (1, 3, "W1", 1.0, 2.0)}
    dwell = jr.dwell_pivot(jl).first()
    assert dwell.dwell == {"W1": 3, "S1": 10, "W9": 1} and dwell.n_orgs == 3


def test_ages_and_item_summaries(spark):
    jl = moves(spark, {"txn_key": 1, "rma": "R1", "item": "7-R"}, {"txn_key": 2, "item": "7"}, {"txn_key": 5, "journey_id": 2, "rma": "R1"},
               {"txn_key": 6, "journey_id": 3, "item": "7"})
    failures = table(spark, FAILURES, {"rma": "R1"}, {"rma": "R9"}).withColumn("elf_date", F.lit(date(11)))
    assert got(jr.part_age_at_failure(failures, jl, jr.part_birth(jl))) == {
        ("R1", 1, date(1), date(11), 10), ("R1", 2, date(5), date(11), 6), ("R9", None, None, date(11), None)}
    status = spark.createDataFrame([(1, "FOA"), (2, "FOI"), (3, "Debrief")], "journey_id long, part_status string")
    dwell = spark.createDataFrame([(1, 4), (1, 6)], "journey_id long, dwell_days int")
    split = spark.createDataFrame([(1, 50.0), (3, 150.0)], "journey_id long, distance_total double")
    assert got(jr.item_journey_summary(jl, status, dwell, split)) == {("7", 2, 1, 0.5, 5.0, 100.0), ("100", 1, 0, 0.0, 0.0, None)}


# --------------------------------------------------------- ledger and repairs

def test_item_scope_covers_repaired_variants_of_known_families(spark):
    ledger = moves(spark, *[{"txn_key": k, "item": i} for k, i in enumerate(["100", "100-R", "200", "300"])])
    failures = table(spark, FAILURES, {"part_no": "100.0", "family_name": "F"}, {"part_no": "200"})
    current = table(spark, REPAIRS, {"repair_key": 1, "item": "100-R"}, {"repair_key": 2, "item": "300"})
    rows, reps = ingest.extract_item_scope(ledger, failures, current)
    assert got(rows, "txn_key") == {(0,), (1,)} and got(reps, "repair_key") == {(1,)}


def test_many_keys_are_looked_up_at_once(spark):
    ledger = moves(spark, {"txn_key": 1, "rma": "K", "lpn": "K"}, {"txn_key": 2, "rma": "K", "item": "200"}, {"txn_key": 9, "rma": "K"})
    requests = spark.createDataFrame(
        [(1, "rma", " K ", None, "pending"), (2, "rma", "K", "200", "pending"), (3, "lpn", "K", None, "pending"),
         (4, "rma", "K", None, "invalid")], "trace_id long, key_type string, key_value string, item string, status string")
    found = got(lg.keyed_ledger_lookup(requests, ledger), "trace_id", "txn_key")
    assert found == {(1, 1), (1, 2), (1, 9), (2, 2), (3, 1)}
    found = got(lg.keyed_ledger_lookup(requests, ledger, date(2), date(9)), "trace_id", "txn_key")
    assert found == {(1, 2), (1, 9), (2, 2)}


def test_movements_are_told_and_items_profiled(spark):
    ledger = moves(spark, {"txn_key": 1, "txn_type": "RMA Receipt", "txn_sub_type": "Field", "lpn": "L1"},
                   {"txn_key": 2, "txn_type": "PO Receipt", "po_type": "HARVEST", "lpn": "{Blank}"}, {"txn_key": 3, "lpn": "L1"})
    told = {r.txn_key: r for r in lg.movement_narrative(ledger).collect()}
    assert set(told) == {1, 2} and told[1].case == "RMA" and told[2].case == "Harvest" and told[2].lpn is None
    assert told[1].sentence == "2023-01-02: Received in W1 as a field return (RMA), package L1."
    assert got(lg.approx_item_profile(ledger)) == {("100", 3, 1, 0)}


@pytest.fixture(scope="module")
def serials(spark):
    """Three repairs of serial X, and failures of X, of an unknown serial and without one."""
    current = table(spark, REPAIRS, *[
        {"repair_key": k, "serial": "X", "failure_code": code, "shipment_update_date": at(day), "receipt_date": at(day),
         "vendor_name": vendor} for k, code, day, vendor in [(1, "FOA-A", 5, "V"), (2, None, 6, "V"), (3, "B", 20, "W")]])
    failures = table(spark, FAILURES, {"rma": "R1", "part_serial": "X", "label": "FOA"}, {"rma": "R1", "part_serial": "X", "label": "ELF"},
                     {"rma": "R2", "part_serial": "Q"}, {"rma": "R3", "part_serial": "N/A"}).withColumn("elf_date", F.lit(date(20)))
    return failures, current


def test_earlier_repairs_tell_codes_and_bracket_a_failure(spark, serials):
    failures, current = serials
    codes = rp.prior_failure_codes(failures, current).collect()
    assert sorted((r.rma, r.codes, r.nb_foa) for r in codes) == [("R1", ["FOA-A"], 1), ("R1", ["FOA-A"], 1), ("R2", [], 0)]
    assert got(rp.receipt_bracket(failures, current), "rma", "lower", "upper") == {("R1", date(6), date(20)), ("R2", None, None)}
    assert got(rp.label_vendor_totals(failures, current)) == {("FOA", "V", 2), ("FOA", "W", 1), ("ELF", "V", 2), ("ELF", "W", 1)}


def test_repair_discovery_adds_the_log_behind_the_newest_known_po(spark):
    current = table(spark, REPAIRS, *[{"repair_key": k, "serial": s, "po": po, "repair_action": "FIXED"} for k, s, po in
                                      [(1, "X", "P1"), (2, "X", "P2"), (3, "N/A", "P3"), (4, "N/A", "P4")]])
    hist = spark.createDataFrame([(1, 10, "P1", "Repair"), (1, 20, "P9", "REPAIR"), (2, 5, "P3", "REPAIR"), (3, 6, "P1", "DEFECTIVE")],
                                 "trace_id long, txn_key long, po string, po_type string")
    assert got(tr.repair_discovery(hist, current), "trace_id", "txn_key", "repair_key") == {(1, 10, 1), (1, 10, 2), (2, 5, 3)}


def test_seed_lag_is_zero_without_a_first_hop(spark):
    hist = spark.createDataFrame([(1, -1, at(9)), (1, -1, at(12)), (1, 0, at(4)), (1, 1, at(0)), (2, -1, at(3))],
                                 "trace_id long, step int, txn_day timestamp_ntz")
    assert got(tr.seed_lag(hist)) == {(1, date(9), date(4), 5), (2, date(3), None, 0)}


def test_family_lists_and_recent_declarations(spark):
    master = table(spark, ITEM_MASTER, {"item": "100", "item_description": "Board", "item_type": "P", "value_usd": 9.0})
    family = dimensions.family_frame(spark, " 100, 200 100")
    assert got(dimensions.item_family_expansion(family, master)) == {("100", True), ("100-R", False), ("200", False), ("200-R", False)}
    base = {"item": "100", "reason_code": "DOA/FOA", "qty": 1, "country_code": "FR", "declaration_date": at(50)}
    declared = table(spark, DECLARATIONS, *[base | {"request_number": n} | change for n, change in {
        "kept": {}, "oldest": {"declaration_date": at(10)}, "late": {"declaration_date": at(9)}, "zero": {"qty": 0},
        "other reason": {"reason_code": "INSTALL"}, "other item": {"item": "300"}, "abroad": {"country_code": None, "system_id": "S"},
    }.items()])
    places = table(spark, PLACES, *[{"country_code": "FR", "country": "France", "pole": "EUROPE", "region": "W"}] * 2,
                   {"country_code": "FR", "city": "Lyon", "country": "France", "pole": "X"})
    systems = table(spark, SYSTEMS, {"system_id": "S", "service_1": "gold"})
    rows = dimensions.recent_failure_declarations(declared, places, master, systems, dimensions.expand_family_items(family), at(100), 90)
    assert got(rows, "request_number", "pole", "item_description", "service_1") == {
        ("kept", "EUROPE", "Board", None), ("oldest", "EUROPE", "Board", None), ("abroad", None, "Board", "gold")}
    assert rows.collect()[-1].request_number == "oldest"


# ------------------------------------------------------------ failure tables

def failed(spark, *rows: dict):
    """Failures with their dates parsed; ``age`` is the system's age in days."""
    df = table(spark, FAILURES, *rows).drop("elf_date", "asset_install_date")
    ages = spark.createDataFrame([(r["rma"], r.get("age")) for r in rows], "rma string, _age int")
    install = F.lit(date(0))
    return df.join(ages, "rma").withColumns({"asset_install_date": install, "elf_date": F.date_add(install, F.col("_age"))}).drop("_age")


def test_cohorts_keep_unlabelled_failures(spark):
    rows = failed(spark, *[{"rma": str(k), "label": label} for k, label in enumerate(["FOA", "ELF", None, "Prime"])])
    assert got(fp.failure_cohorts(rows), "rma", "cohort") == {("0", "FOA"), ("1", "rest"), ("2", "rest"), ("3", "rest")}
    assert got(fp.failure_cohorts(rows, exclude_prime=True), "rma") == {("0",), ("1",), ("2",)}


def test_new_rows_are_encoded_with_older_dictionaries(spark):
    rows = failed(spark, *[{"rma": str(k), "close_month": month, "part_no": part, "family_name": family} for k, (month, part, family) in
                           enumerate([("2022-11", "b", None), ("2022-12", "a", "F"), ("2023-01", "b", "F"), ("2023-02", "c", None)])])
    assert got(fp.dictionary_lookup(rows), "rma", "part_no", "family_name") == {("2", 1, 0), ("3", -1, 1)}


def test_missing_ages_take_the_mean_and_ranges_scale(spark):
    rows = failed(spark, {"rma": "a", "age": 10, "elf_days": 4}, {"rma": "b", "age": 30}, {"rma": "c", "elf_days": 2})
    assert got(fp.mean_imputation(rows)) == {("a", 10.0, 4, False), ("b", 30.0, 0, False), ("c", 20.0, 2, True)}
    assert got(fp.mean_normalisation(rows)) == {("a", 0.5, -0.5), ("b", None, 0.5), ("c", -0.5, None)}


def test_approximate_bands_hold_an_eighth_each(spark):
    rows = failed(spark, *[{"rma": str(k), "label": "FOA", "age": k} for k in range(800)])
    bands = fp.approx_quantile_bands(rows).collect()
    assert {r.band for r in bands} == set(range(8)) and all(abs(r.n - 100) <= 2 for r in bands)


def test_experience_bands_are_closed_on_the_right(spark):
    years = {"a": 0.0, "b": 730.0, "c": 730.5, "d": 7300.0, "e": 7301.0, "f": None}
    engineers = spark.createDataFrame(list(years.items()), "engineer_id string, experience double")
    returns = spark.createDataFrame([("FOA", e) for e in years] + [(None, "b")], "reason string, engineer_id string")
    assert got(fp.experience_bands(returns, engineers)) == {
        ("FOA", "0-730", 1), ("FOA", "730-3650", 1), ("FOA", "3650-7300", 1), ("FOA", "7300+", 1),
        (None, "0-730", 1), (None, "730-3650", 0), (None, "3650-7300", 0), (None, "7300+", 0)}


def test_supplier_table_has_its_own_codes(spark):
    rows = failed(spark, {"rma": "a", "supplier_site": "z", "region": "N", "age": 5}, {"rma": "b", "region": "A", "age": 1},
                  {"rma": "c", "supplier_site": "y", "region": "S"}, {"rma": "d", "supplier_site": "x", "age": -2})
    out = fp.build_supplier_table(rows, fp.new_part_dictionaries(rows, supplier=True).checkpoint())
    assert got(out, "rma", "region", "supplier_site", "system_age", "imputed") == {("a", 0, 2, 5.0, False), ("c", 1, 1, 5.0, True)}


def test_features_without_a_value_are_dropped(spark):
    rows = spark.createDataFrame([(0, None, 1), (0, 0, None)], "a int, b int, c int")
    assert got(ml.zero_feature_pruning(rows, ["a", "b", "c"])) == {("a", False, 0), ("b", False, 0), ("c", True, 1)}


def test_elbow_lies_at_the_true_number_of_groups(spark):
    from pyspark.ml.linalg import Vectors
    centres = [(0.0, 0.0), (0.0, 9.0), (9.0, 0.0), (9.0, 9.0)]
    points = spark.createDataFrame([(Vectors.dense(x + k % 5 / 50, y + k % 7 / 50),) for x, y in centres for k in range(40)], ["x"])
    costs = {r.k: r for r in ml.kmeans_elbow(points, range(2, 8)).collect()}
    assert [k for k, r in costs.items() if r.is_elbow] == [4] and costs[2].cost > costs[4].cost

"""Journey components against a brute-force union-find, and a hand-worked journey."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from sparetrace.functions.geo import with_geodesic_km
from sparetrace.functions.keys import INVALID_KEY_TOKENS, KEY_COLUMNS
from sparetrace.operators import dimensions, journey_reports as jr, journeys, ledger as lg
from sparetrace.plans import jobs
from sparetrace.sources.schemas import LEDGER, LEDGER_COLUMNS
from tests.conftest import data_dir


def _valid(v):
    return v is not None and not any(t in v for t in INVALID_KEY_TOKENS)


def brute_force_components(root: str) -> dict[int, int]:
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT * FROM '{root}/ledger.parquet' WHERE txn_key IS NOT NULL AND txn_day IS NOT NULL "
                   "AND txn_type IS NOT NULL AND qty IS NOT NULL AND org IS NOT NULL AND item IS NOT NULL")
    names = rows.columns
    recs = [dict(zip(names, r)) for r in rows.fetchall()]
    pairs = con.sql(f"SELECT so, customer_po FROM '{root}/sales_orders.parquet'").fetchall()
    parent = {r["txn_key"]: r["txn_key"] for r in recs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in recs:
        prime = r["item"].split("-")[0]
        for c in KEY_COLUMNS:
            if _valid(r[c]):
                k = (c, prime, r[c])
                if k in first:
                    union(first[k], r["txn_key"])
                else:
                    first[k] = r["txn_key"]
    by_so, by_po = {}, {}
    for r in recs:
        prime = r["item"].split("-")[0]
        if r["so"] is not None:
            by_so.setdefault((prime, r["so"]), []).append(r["txn_key"])
        if r["po"] is not None:
            by_po.setdefault((prime, r["po"]), []).append(r["txn_key"])
    for so, po in pairs:
        for (prime, s), keys in list(by_so.items()):
            if s != so:
                continue
            for other in by_po.get((prime, po), []):
                for k in keys:
                    union(k, other)
    return {k: find(k) for k in parent}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_components_match_union_find(spark, dataset):
    root = data_dir(dataset)
    got = {r.txn_key: (r.journey_id, r.journey_rows)
           for r in jobs.ledger_key_components_job(spark, root).collect()}
    want = brute_force_components(root)
    assert set(got) == set(want)
    sizes = {}
    for root_key in want.values():
        sizes[root_key] = sizes.get(root_key, 0) + 1
    for k, root_key in want.items():
        assert got[k] == (root_key, sizes[root_key]), k


def test_components_resume_from_last_round(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "src long, dst long")
    work = str(tmp_path / "cc")
    first = {r.node: r.root for r in journeys.connected_components(spark, edges, work).collect()}
    again = {r.node: r.root for r in journeys.connected_components(spark, edges, work).collect()}
    assert first == again
    assert all(first[i] == 1 for i in range(1, 41)) and first[101] == 100


def test_contraction_leaves_ever_fewer_links(spark, tmp_path):
    """A chain of ascending ids, which joining the smallest neighbour would shorten by one node in a round."""
    chain = [(i, i + 1) for i in range(1, 2000)]
    work = str(tmp_path / "rounds")
    edges = spark.createDataFrame([*chain, (5000, 5001)], "a long, b long")
    got = {r.node: r.root for r in journeys.contracted_components(edges, work).collect()}
    assert got == {i: 1 for i in range(1, 2001)} | {5000: 5000, 5001: 5000}
    left = [spark.read.parquet(str(p)).count() for p in sorted(tmp_path.glob("rounds/round_*/edges"))]
    assert left[-1] == 0 and sum(left) < 2 * len(chain)
    assert {r.node: r.root for r in journeys.contracted_components(edges, work).collect()} == got


def test_orders_link_their_two_ends_only(spark):
    """PO rows of an SO that no ledger row holds stay apart, and placeholders link just the pair that names them."""
    keys = [(1, "SO1", None), (2, None, "PO1"), (3, None, "PO2"), (4, None, "PO3"), (5, None, "PO4"),
            (6, "STOCK", None), (7, None, "PO5"), (8, "STOCK", None), (9, "{Blank}", None), (10, "{Blank}", None)]
    rows = spark.createDataFrame([(k, "I1", None, None, None, so, None, po) for k, so, po in keys],
                                 "txn_key long, item string, rma string, lpn string, job string, so string, sopo string, po string")
    orders = spark.createDataFrame([("SO1", "PO1"), ("SO1", "PO2"), ("SO2", "PO3"), ("SO2", "PO4"), ("STOCK", "PO5")],
                                   "so string, customer_po string")
    got = {r.txn_key: r.journey_id for r in journeys.ledger_key_components(spark, rows, orders).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10}


# ------------------------------------------------------------ golden journey

BLANK = "{Blank}"


def _row(key, day, ttype, sub, qty, org, pole, lpn, so, sopo, po, po_type, rma, job, **extra):
    base = {c: None for c in LEDGER_COLUMNS}
    base.update(dict(txn_key=key, txn_day=dt.datetime(2023, *day, 10, 0), txn_type=ttype, txn_sub_type=sub,
                     qty=qty, org=org, pole=pole, lpn=lpn, so=so, sopo=sopo, po=po, po_type=po_type,
                     rma=rma, job=job, item="100-R", locator="L1", customer_country="FR",
                     customer_pole="EU"))
    base.update(extra)
    return tuple(base[c] for c in LEDGER_COLUMNS)


def golden_ledger(spark):
    rows = [
        _row(1, (1, 2), "PO Receipt", "RDE Repair Receipt", 1, "W01", "EU", "LPN1", BLANK, BLANK, "PO1",
             "REPAIR", BLANK, BLANK),
        _row(2, (1, 12), "Sales order issue", "Allocation", -1, "W01", "EU", "LPN1", "SO1", "LINK1", BLANK,
             None, BLANK, BLANK, txn_description="Allocation OU"),
        _row(3, (1, 15), "PO Receipt", "Transfer", 1, "W02", "US", "LPN2", BLANK, "LINK1", "PO2",
             "Affiliate", BLANK, BLANK),
        _row(4, (2, 4), "Sales order issue", "Field", -1, "W02", "US", "LPN2", "SO2", BLANK, BLANK, None,
             "RMA1", "JOB1", so_type="GPO_FE_SHIPMENT"),
        _row(5, (2, 6), "Consignment", "Field", 1, "S01", "US", BLANK, "SO2", BLANK, BLANK, None,
             "RMA1", "JOB1"),
        _row(6, (2, 10), "RMA Receipt", "Defective Return", 1, "W02", "US", "LPN3", BLANK, BLANK, BLANK,
             None, "RMA1", "JOB1", reason="DOA/FOA", system_install_date=dt.datetime(2020, 2, 10)),
    ]
    return spark.createDataFrame(rows, LEDGER)


def golden_coords(spark):
    orgs = spark.createDataFrame([("W01", "XA", None, 48.85, 2.35), ("W02", "XB", None, 41.5, -81.7),
                                  ("S01", "XB", None, 40.0, -83.0)],
                                 "org string, country string, city string, latitude double, longitude double")
    places = spark.createDataFrame([], "country_code string, city string, country string, pole string, "
                                       "region string, latitude double, longitude double")
    return dimensions.org_coordinates(orgs, places)


def test_golden_journey(spark):
    ledger = golden_ledger(spark)
    so = spark.createDataFrame([("SO0", "PO1")], "so string, customer_po string")
    comp = journeys.ledger_key_components(spark, ledger, so)
    assert {r.journey_id for r in comp.collect()} == {1}
    jl = journeys.journey_ledger(ledger, comp)
    route = jr.journey_route(jl).first()
    assert route.route == ["W01", "W02", "S01", "W02"]
    assert route.route_text == "W01>W02>S01>W02"
    assert (route.n_warehouses, route.n_poles) == (2, 2)
    legs = [r.km for r in jr.leg_distances(jl, golden_coords(spark)).orderBy("leg_no").collect()]
    assert legs == [6314.0, 199.0, 199.0]
    split = jr.consumption_split(jl, golden_coords(spark)).first()
    assert (split.nb_inout, split.distance_before, split.distance_after) == (3, 6712.0, 0.0)
    dwell = {r.org: r.dwell_days for r in jr.warehouse_dwell(jl).collect()}
    assert dwell == {"W01": 10, "W02": 27, "S01": 2}
    ext = jr.dwell_extremes(jl).first()
    assert (ext.max_org, ext.max_days, ext.min_org, ext.min_days, ext.median_org) == ("W02", 27, "S01", 2, "W01")
    returns = lg.field_returns(ledger)
    status = jr.part_status(jl, returns).first()
    assert (status.part_status, status.country, status.pole) == ("FOA", "FR", "EU")
    assert jr.part_birth(jl).first().birth_date == dt.date(2023, 1, 2)
    assert jr.system_age(jl).first().system_age == 1096
    cases = {r.txn_key: r.case for r in lg.movement_cases(ledger).collect()}
    assert cases == {1: "Repair_supplier", 2: "Allocation", 3: "Allocation", 4: "Dropship", 5: None, 6: "RMA"}
    bridge = jr.rma_po_bridge(jl).collect()
    assert [(b.rma, b.bridge, b.source) for b in bridge] == [("RMA1", None, None)]
    stays = jr.warehouse_stays(jl).orderBy("stay_no").collect()
    assert [s.org for s in stays] == ["W01", "W02", "S01", "W02"]
    counters = jr.journey_counters(jl, returns, spark.createDataFrame(
        [(1, "PO1"), (2, "PO1")], "repair_key long, po string")).first()
    assert (counters.n_returns, counters.n_defective_returns, counters.n_repairs) == (1, 1, 2)
    assert jr.key_contiguity_violations(jl).count() == 0
    assert jr.journey_attribute_lists(jl).first().engineers == []


def test_nearly_antipodal_points_have_their_shortest_distance(spark):
    """Published geodesics on the WGS-84 ellipsoid; a quarter meridian is 10001.966 km."""
    rows = [(0.0, 0.0, 0.5, 179.7, 19944.127), (0.0, 0.0, 0.5, 179.5, 19936.289), (0.0, 0.0, 0.0, 180.0, 20003.931),
            (0.0, 170.0, 0.0, -170.0, 2226.390), (10.0, 20.0, 10.0, 20.0, 0.0), (None, 0.0, 0.0, 0.0, None)]
    points = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    for r in with_geodesic_km(points, "a", "b", "c", "d").collect():
        assert r.km == (None if r.want is None else pytest.approx(r.want, abs=2e-3))

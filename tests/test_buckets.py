"""Bucketed tables: joins on their key leave their rows in place, also in a session that did not write them."""

from __future__ import annotations

import pytest

from sparetrace.operators import ingest, trace
from sparetrace.sources import buckets
from tests.test_journeys import golden_ledger
from tests.test_trace import golden_repairs


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned where both sides are large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_looking_up_keys_of_a_trace_shuffles_only_the_keys(spark, tmp_path, capsys, no_broadcast):
    trace.write_trace_tables(golden_ledger(spark), golden_repairs(spark), None, f"{tmp_path}/tables")
    index = trace.TraceTables(spark, f"{tmp_path}/tables").index
    asked = spark.createDataFrame([(1, "so", "N/A", "I1")], "trace_id long, key_type string, key_value string, item string")
    assert shuffles(asked.join(index, trace.LOOKED_UP), capsys) == 1


def sorts(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Sort [")


def test_traces_never_sort_the_key_index_or_the_ledger(spark, tmp_path, capsys, no_broadcast):
    trace.write_trace_tables(golden_ledger(spark), golden_repairs(spark), None, f"{tmp_path}/tables")
    index = trace.TraceTables(spark, f"{tmp_path}/tables").index
    wanted = spark.createDataFrame([(1, "rma", "RMA1", item) for item in ("I1", "nowhere")],
                                   "trace_id long, key_type string, key_value string, item string")
    assert sorts(trace.look_up(wanted, index), capsys) == 0
    rows = index.where("key_type = 'rma' AND key_value = 'RMA1' AND item = 'I1'").count()
    assert trace.look_up(wanted, index).count() == rows
    history = spark.createDataFrame([(1, 2, 0), (7, 2, 1)], "trace_id long, txn_key long, step int")
    met = trace.history_rows(history, golden_ledger(spark))
    assert sorts(met, capsys) == 0
    assert {(r.trace_id, r.txn_key, r.step) for r in met.collect()} == {(1, 2, 0), (7, 2, 1)}


def test_clean_ledger_is_shuffled_once_and_never_aggregated(spark, capsys):
    rows = golden_ledger(spark)
    rows = rows.unionByName(rows).unionByName(rows.limit(1).selectExpr("* EXCEPT (item)", "CAST(NULL AS STRING) AS item"))
    clean = ingest.clean_dealt_ledger(rows.repartition(3, "txn_key"))
    assert shuffles(clean, capsys) == 1
    clean.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, ingest.clean_ledger(rows).collect()))


def test_later_sessions_find_the_buckets(spark, tmp_path):
    earlier = {t.name for t in spark.catalog.listTables()}
    buckets.write_buckets(spark.range(50), f"{tmp_path}/it's", ["id"], 4)
    for name in {t.name for t in spark.catalog.listTables()} - earlier:
        spark.sql(f"DROP TABLE {name}")
    assert buckets.is_written(spark, f"{tmp_path}/it's")
    assert buckets.read_buckets(spark, f"{tmp_path}/it's", ["id"]).count() == 50

"""Writers: round trips, idempotent reruns and replay-safe merges, in fresh temporary folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparetrace.plans import jobs
from sparetrace.sources.schemas import LEDGER_COLUMNS
from sparetrace.sources.readers import read_csv_table
from tests.conftest import data_dir


def test_clean_ledger_write_is_idempotent(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "out")
    first = jobs.run_ingest_ledger(spark, root, out)
    jobs.run_ingest_ledger(spark, root, out)
    back = spark.read.parquet(first["ledger"]).select(*LEDGER_COLUMNS)
    expected = jobs.ingest_ledger_job(spark, root)
    assert back.count() == expected.count() == expected.select("txn_key").distinct().count()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))
    quarantine = spark.read.parquet(first["quarantine"])
    assert quarantine.where(F.col("quarantine_reason").isNull()).count() == 0


def test_repair_merge_replay_gives_same_state(spark, tmp_path):
    root = data_dir("odd")
    table = str(tmp_path / "current")
    a = jobs.run_merge_repair_updates(spark, root, table)
    b = jobs.run_merge_repair_updates(spark, root, table)
    sa = sorted(map(tuple, spark.read.parquet(a).collect()))
    sb = sorted(map(tuple, spark.read.parquet(b).collect()))
    assert a != b and sa == sb
    assert len(sa) == spark.read.parquet(a).select("repair_key").distinct().count()


def test_quarantine_of_repairs_keeps_every_batch_once(spark, tmp_path):
    """A second batch with no order number at all, made up for the test, joins the first one's rejected rows."""
    repairs = spark.read.parquet(f"{data_dir('sf0.001')}/repairs.parquet").limit(20)
    history = str(tmp_path / "history")
    counts = []
    for name, key in (("a", "repair_key"), ("b", None), ("b", None)):
        batch = repairs if key else repairs.withColumn("repair_key", F.lit(None).cast(repairs.schema["repair_key"].dataType))
        batch.write.mode("overwrite").parquet(str(tmp_path / name / "repairs.parquet"))
        jobs.run_ingest_repairs(spark, str(tmp_path / name), history)
        counts.append(spark.read.parquet(f"{history}_quarantine").count())
    assert counts[0] < counts[1] == counts[2]


def test_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "orgs.csv")
    orgs = spark.read.parquet(f"{data_dir('sf0.001')}/orgs.parquet")
    orgs.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, "orgs")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, orgs.collect()))

"""Batch tracing: follow every requested part through the ledger to a fixed point.

All requests are traced together, in rounds.  A round looks up the pending keys of
every trace in the ledger's key index, within the items of the trace's seed rows and
its search window.  The rows found are then judged trace by trace:

* A value whose rows would lie interleaved with those of another value of its type
  belongs to another part; its new rows are dropped.
* A key that moves more than one unit is a grouped shipment.  Its rows are kept, but
  their order keys are not followed, which stops hub orders from flooding a trace.
* The first repair order met brings the repair log of its part, whose job, SO and PO
  are followed too.  A trace that began with a repair PO already knows its log.
* The newest repair receipt met ends the part's earlier or later life: the search
  window shrinks to it, while rows already taken stay.

The key index holds what a round needs to know of a row, so a round is one join of its
small frontier and one shuffle of the rows of unfinished traces.  Every round is
written with a completion marker: an interrupted batch goes on after its last
completed round.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_right, insort
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from sparetrace.functions.keys import (BLANK, INVALID_KEY_TOKENS, KEY_COLUMNS, has, is_usable_serial, is_valid_key,
                                       prime_of, unpivot_keys)
from sparetrace.operators.ingest import SEED_COLUMN, trim_ws
from sparetrace.operators.repairs import po_first_so, po_serials
from sparetrace.session import checkpoint_dir
from sparetrace.sources import buckets, storage
from sparetrace.sources.schemas import LEDGER_COLUMNS

# Ledger column that holds each kind of seed: users name the first three, failures may lead to a job.
TRACE_SEEDS = SEED_COLUMN | {"job": "job"}
ORDER_KEYS = ["job", "so", "sopo", "po"]
REPAIR_GAP_FORWARD = 30
REPAIR_GAP_BACKWARD = 20
#: What a look-up in the key index names.  Values such as ``N/A`` are shared by many items, so the item belongs to it.
LOOKED_UP = ["key_type", "key_value", "item"]
#: Key types whose values must not be interleaved, in the order in which they are judged.
CONTIGUOUS_KEYS = ["rma", "sopo", "lpn", "so"]

ROW_COLUMNS = ["txn_key", "day", "qty", *KEY_COLUMNS, "boundary", "log_id"]
#: What a round writes and reads: states, ledger rows, judged keys and keys to look up next.
RECORD = StructType([StructField(name, kind) for kind, names in {
    LongType(): "trace_id txn_key qty n_hits", IntegerType(): "step", DateType(): "day start_day lower upper",
    StringType(): f"kind {' '.join(KEY_COLUMNS)} log_id key_type key_value outcome direction",
    BooleanType(): "boundary has_log", ArrayType(StringType()): "items"}.items() for name in names.split()])
Record = namedtuple("Record", RECORD.names)
EMPTY = Record(*[None] * len(RECORD.names))


# ------------------------------------------------------------ shared tables

def part_logs(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair logs: (po, log_id) of every repair PO, and the rows of each log.

    A log holds the repairs of the PO's serial, or of the PO alone where the
    serial is unusable.  Repairs without an action are left out.
    """
    usable = F.coalesce(is_usable_serial("serial"), F.lit(False))
    by_serial, by_po = F.concat(F.lit("serial "), "serial"), F.concat(F.lit("po "), "po")
    pos = po_serials(current).select("po", usable.alias("_usable"), F.when(usable, by_serial).otherwise(by_po).alias("log_id"))
    acted = current.where(F.col("repair_action") != BLANK)
    own = acted.join(pos.where(~F.col("_usable")).select("po"), "po", "left_semi")
    columns = ["repair_key", "item", "po", "job", "so",
               F.to_date(F.greatest("arrival_date", "repaired_date")).alias("d"), F.to_date("receipt_date").alias("received")]
    rows = (acted.where(usable).select(by_serial.alias("log_id"), *columns)
            .unionByName(own.select(by_po.alias("log_id"), *columns)))
    return pos.select("po", "log_id"), rows


def trace_key_index(ledger: DataFrame, po_logs: DataFrame) -> DataFrame:
    """A row for every valid key of every ledger row, with all that tracing asks of the row.

    ``log_id`` names the repair log behind a repair order's row; ``boundary``
    marks receipts from repair, which end a part's earlier life.
    """
    sub_type = F.upper("txn_sub_type")
    rows = ledger.select("txn_key", "item", F.to_date("txn_day").alias("day"), "qty", *KEY_COLUMNS,
                         (has(sub_type, "RDE REPAIR") | has(sub_type, "GPO REPAIR")).alias("boundary"),
                         F.upper("po_type").eqNullSafe("REPAIR").alias("_repair"))
    # Most rows have no repair PO and need no look-up.
    rows = (rows.where("_repair").join(po_logs, "po", "left")
            .unionByName(rows.where("not _repair"), allowMissingColumns=True))
    return unpivot_keys(rows, KEY_COLUMNS, ["item", *ROW_COLUMNS])


def write_trace_tables(ledger: DataFrame, current: DataFrame, sales_orders: DataFrame | None, path: str) -> None:
    """Write the tables that all traces of a dataset share."""
    po_logs, logs = part_logs(current)
    tables = {"po_logs": po_logs, "logs": logs}
    if sales_orders is not None:
        tables["first_so"] = po_first_so(sales_orders).select(F.col("customer_po").alias("po"), "so")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    # Every round looks keys up: with buckets, only its frontier is shuffled.
    buckets.write_buckets(trace_key_index(ledger, po_logs), f"{path}/index", LOOKED_UP,
                          buckets.buckets_for(ledger.sparkSession, ledger.count()))
    storage.touch(ledger.sparkSession, f"{path}/_DONE")


class TraceTables:
    """The shared tables of a dataset: key index, repair logs and first SO of each PO."""

    def __init__(self, spark: SparkSession, path: str):
        self.index = buckets.read_buckets(spark, f"{path}/index", LOOKED_UP)
        self.logs, self.po_logs = (spark.read.parquet(f"{path}/{n}") for n in ("logs", "po_logs"))
        self.first_so = (spark.read.parquet(f"{path}/first_so") if storage.exists(spark, f"{path}/first_so")
                         else spark.createDataFrame([], "po string, so string"))


def shared_tables(spark: SparkSession, ledger: DataFrame, current: DataFrame, sales_orders: DataFrame | None,
                  path: str) -> TraceTables:
    """The shared tables at ``path``, written first if they aren't there yet."""
    if not storage.exists(spark, f"{path}/_DONE"):
        write_trace_tables(ledger, current, sales_orders, path)
    return TraceTables(spark, path)


def look_up(wanted: DataFrame, index: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of the key index that hold a wanted key.

    The wanted keys are hashed: a merge join would sort the whole index in every round.
    """
    return wanted.hint("shuffle_hash").join(index, keys or LOOKED_UP)


# ------------------------------------------------------------------- starts

def _within(day: str = "day") -> Column:
    """The day lies in the inclusive search window; a missing bound is open."""
    return (F.coalesce(F.col(day) >= F.col("lower"), F.lit(True)) & F.coalesce(F.col(day) <= F.col("upper"), F.lit(True)))


def _repair_starts(asked: DataFrame, tables: TraceTables) -> tuple[DataFrame, DataFrame]:
    """Scope (trace_id, lower, upper, scope) and ranked candidates of requests that name a repair PO.

    The window reaches to the neighbouring repairs of the log.  Candidates are the
    PO itself, then its first SO, the log's SOs and their pieces, and the log's
    jobs and theirs: repair orders may list several values in one field.
    """
    log = (asked.select("trace_id", "direction", F.col("key_value").alias("asked_po"))
           .join(tables.po_logs.withColumnRenamed("po", "asked_po"), "asked_po").join(tables.logs, "log_id"))
    order = Window.partitionBy("trace_id").orderBy("repair_key")
    log = log.withColumns({"next_d": F.lead("d").over(order), "prev_d": F.lag("d").over(order)})
    own = F.when(F.col("po") == F.col("asked_po"), F.col("repair_key"))
    scope = log.groupBy("trace_id", "direction").agg(
        F.collect_set("item").alias("scope"), F.min_by(F.struct("d", "next_d", "prev_d"), own).alias("r"))
    d, forward = F.col("r.d"), F.col("direction") == "F"
    later = F.when(F.datediff("r.next_d", d) > REPAIR_GAP_FORWARD, F.col("r.next_d"))
    earlier = F.when(F.datediff(d, "r.prev_d") >= REPAIR_GAP_BACKWARD, F.col("r.prev_d"))
    scope = scope.select("trace_id", "scope", F.when(forward, d).otherwise(earlier).alias("lower"),
                         F.when(forward, later).otherwise(d).alias("upper"))

    def values(rank: int, column: str) -> Column:
        """The field's value, then its pieces, as (rank, repair, position, type, value)."""
        def entry(stage, position, value):
            return F.struct(F.lit(stage).alias("rank"), F.col("repair_key").alias("repair"), position.alias("position"),
                            F.lit(column).alias("key_type"), value.alias("key_value"))
        pieces = F.transform(F.split(column, "[;,]"), lambda v, k: entry(rank + 1, k, v))
        return F.concat(F.array(entry(rank, F.lit(0), F.col(column))),
                        F.coalesce(pieces, F.array().cast("array<struct<rank:int,repair:bigint,position:int,"
                                                          "key_type:string,key_value:string>>")))

    listed = log.select("trace_id", F.inline(F.concat(values(2, "so"), values(4, "job"))))
    none = {"repair": F.lit(0).cast("long"), "position": F.lit(0)}
    itself = asked.select("trace_id", F.lit(0).alias("rank"), F.lit("po").alias("key_type"), "key_value").withColumns(none)
    first = (asked.select("trace_id", F.col("key_value").alias("po")).join(tables.first_so, "po")
             .select("trace_id", F.lit(1).alias("rank"), F.lit("so").alias("key_type"), F.col("so").alias("key_value"))
             .withColumns(none))
    return scope, listed.unionByName(itself).unionByName(first)


def trace_starts(requests: DataFrame, tables: TraceTables, path: str) -> tuple[DataFrame, DataFrame]:
    """Where each trace starts: its plan row and its seed rows, both written under ``path``.

    plan: the request with its status (found, unfound, ambiguous), what matched,
    items, ``seed_day`` (of the newest seed row) and the first search window.
    Seed rows of several item primes are narrowed to the request's item.
    """
    spark = requests.sparkSession
    if not storage.exists(spark, f"{path}/_DONE"):
        req = requests.select("trace_id", "key_type", trim_ws("key_value").alias("key_value"), "direction", "item")
        # A placeholder names no part, and joining on one would meet much of the ledger.
        asked = req.where(is_valid_key("key_value"))
        repair = F.col("key_type") == "repair"
        scope, candidates = _repair_starts(asked.where(repair), tables)
        kinds = F.create_map(*[F.lit(v) for pair in TRACE_SEEDS.items() for v in pair])
        plain = asked.where(~repair).select("trace_id", kinds[F.col("key_type")].alias("key_type"), "key_value")
        candidates = (candidates.where(is_valid_key("key_value")).join(scope, "trace_id")
                      .withColumn("item", F.explode("scope")).drop("scope"))
        # Other requests may start at any item that holds their key.
        held = tables.index.where(F.col("key_type").isin(*TRACE_SEEDS.values())).select(*LOOKED_UP)
        plain = look_up(plain, held, ["key_type", "key_value"]).distinct()
        candidates = candidates.unionByName(
            plain.withColumns({"rank": F.lit(0), "repair": F.lit(0).cast("long"), "position": F.lit(0)}),
            allowMissingColumns=True)
        hits = (look_up(candidates, tables.index).where(_within())
                .withColumn("at", F.struct("rank", "repair", "position")))
        hits.drop("rank", "repair", "position").write.mode("overwrite").parquet(f"{path}/candidates")
        hits = spark.read.parquet(f"{path}/candidates")
        first = hits.groupBy("trace_id").agg(F.min("at").alias("first"))
        # Written, as all that follows reads these rows: planned as one, its many sorts would share a task's memory.
        hits.join(first, "trace_id").where(F.col("at") == F.col("first")).write.mode("overwrite").parquet(f"{path}/matched")
        rows = spark.read.parquet(f"{path}/matched")
        primes = rows.groupBy("trace_id").agg(F.count_distinct(prime_of("item")).alias("n_primes"))
        rows = (rows.join(primes, "trace_id").join(req.select("trace_id", F.col("item").alias("asked_item")), "trace_id")
                .where((F.col("n_primes") == 1) | (F.col("item") == F.col("asked_item"))))
        rows.write.mode("overwrite").parquet(f"{path}/narrowed")
        rows = spark.read.parquet(f"{path}/narrowed")
        found = rows.groupBy("trace_id").agg(
            F.first("key_type").alias("matched_type"), F.first("key_value").alias("matched_value"),
            F.count(F.lit(1)).alias("n_seed_rows"), F.array_sort(F.collect_set("item")).alias("items"),
            F.max_by("day", "txn_key").alias("seed_day"), F.first("lower").alias("lower"), F.first("upper").alias("upper"),
            F.max_by("log_id", F.when(F.col("log_id").isNotNull(), F.col("txn_key"))).alias("log_id"))
        # Around a ledger seed, the search runs between the repair receipts next to it.
        around = (found.where(F.col("log_id").isNotNull()).select("trace_id", "seed_day", "log_id")
                  .join(tables.logs, "log_id").groupBy("trace_id").agg(
                      F.max(F.when(F.col("received") < F.col("seed_day"), F.col("received"))).alias("before"),
                      F.min(F.when(F.col("received") >= F.col("seed_day"), F.col("received"))).alias("after")))
        plan = req.join(found, "trace_id", "left").join(around, "trace_id", "left").join(primes, "trace_id", "left")
        way = F.col("direction")
        status = (F.when(F.col("n_seed_rows").isNotNull(), "found")
                  .when((F.col("n_primes") > 1) & F.col("item").isNull(), "ambiguous").otherwise("unfound"))
        plan = plan.select(
            "trace_id", "key_type", "key_value", "direction", status.alias("status"), "matched_type", "matched_value",
            "n_seed_rows", "seed_day",
            F.when(repair, F.col("lower")).when(way == "F", F.col("seed_day")).when(way == "A", F.col("before")).alias("lower"),
            F.when(repair, F.col("upper")).when(way == "B", F.col("seed_day")).when(way == "A", F.col("after")).alias("upper"),
            "items", "log_id")
        rows.select("trace_id", *ROW_COLUMNS).write.mode("overwrite").parquet(f"{path}/seeds")
        plan.write.mode("overwrite").parquet(f"{path}/plan")
        storage.touch(spark, f"{path}/_DONE")
    return spark.read.parquet(f"{path}/plan"), spark.read.parquet(f"{path}/seeds")


# ------------------------------------------------------------------- rounds

_PLACEHOLDER = re.compile("|".join(map(re.escape, INVALID_KEY_TOKENS)))


def _is_key(value: str | None) -> bool:
    """``is_valid_key`` for a single value."""
    return value is not None and _PLACEHOLDER.search(value) is None


class Spans:
    """Ranges of txn_key taken by the values of one key type."""

    def __init__(self, rows: Iterable[Record], key_type: str):
        self.own: dict[str, tuple[int, int]] = {}
        for row in rows:
            if _is_key(value := getattr(row, key_type)):
                low, high = self.own.get(value, (row.txn_key, row.txn_key))
                self.own[value] = min(low, row.txn_key), max(high, row.txn_key)
        self._merge()

    def _merge(self) -> None:
        """The union of all ranges, as sorted ranges that don't touch."""
        self.union: list[tuple[int, int]] = []
        for low, high in sorted(self.own.values()):
            if self.union and low <= self.union[-1][1]:
                self.union[-1] = self.union[-1][0], max(high, self.union[-1][1])
            else:
                self.union.append((low, high))

    def take(self, value: str, low: int, high: int) -> bool:
        """Give the range to ``value`` with what it has already, unless another value's range overlaps."""
        if value in self.own:
            low, high = min(low, self.own[value][0]), max(high, self.own[value][1])
            if any(a <= high and b >= low for other, (a, b) in self.own.items() if other != value):
                return False
            self.own[value] = low, high
            self._merge()
            return True
        at = bisect_right(self.union, high, key=itemgetter(0))
        if at and self.union[at - 1][1] >= low:
            return False
        self.own[value] = low, high
        insort(self.union, (low, high))
        return True


def is_grouped(rows: Iterable[Record]) -> bool:
    """More than one unit moves in total, under one SO, or under two neighbouring SOs."""
    total, nets = 0, defaultdict(int)
    for row in rows:
        total += row.qty or 0
        if row.so is not None:
            nets[row.so] += row.qty or 0
    net = [nets[so] for so in sorted(nets)]
    return any(abs(n) > 1 for n in (total, *net, *(a + b for a, b in zip(net, net[1:]))))


def judge_round(records: Iterable[Record], step: int) -> Iterator[Record]:
    """One round of one trace: new rows, judged keys, keys to look up next, and the new state."""
    kinds = defaultdict(list)
    for record in records:
        kinds[record.kind].append(record)
    state, = kinds["state"]
    history = {r.txn_key: r for r in kinds["row"]}
    probed = {(r.key_type, r.key_value) for r in kinds["key"]}
    pending = {(r.key_type, r.key_value) for r in kinds["pending"]} - probed
    found, hits = defaultdict(set), {}
    for hit in kinds["hit"]:
        if (hit.key_type, hit.key_value) in pending:
            found[hit.key_type, hit.key_value].add(hit.txn_key)
            hits[hit.txn_key] = hit
    kept = dict(hits)

    interleaved = {}
    for key_type in CONTIGUOUS_KEYS:
        through_job = {t for (kind, _), own in found.items() if kind == "job" for t in own}
        values = defaultdict(list)
        for txn_key, row in kept.items():
            if _is_key(value := getattr(row, key_type)) and (key_type != "so" or txn_key in through_job):
                values[value].append(txn_key)
        spans = Spans(history.values(), key_type)
        for value, own in sorted(values.items(), key=lambda item: -max(item[1])):
            if not spans.take(value, min(own), max(own)):
                interleaved[key_type, value] = len(own)
                for txn_key in own:
                    if txn_key not in history:
                        del kept[txn_key]

    blocked = set()
    for key in sorted(pending | interleaved.keys()):
        own = [kept[t] for t in found[key] if t in kept]
        outcome = "interleaved" if key in interleaved else "grouped" if is_grouped(own) else "followed"
        if outcome == "grouped":
            blocked |= {(c, getattr(row, c)) for row in own for c in ORDER_KEYS}
        yield EMPTY._replace(kind="key", step=step, key_type=key[0], key_value=key[1], outcome=outcome,
                             n_hits=len(found[key]) or interleaved.get(key, 0))
    probed |= pending | interleaved.keys()
    blocked = {key for key in blocked - probed if _is_key(key[1])}
    for key_type, value in sorted(blocked):
        yield EMPTY._replace(kind="key", step=step, key_type=key_type, key_value=value)
    following = {(c, getattr(row, c)) for row in kept.values() for c in KEY_COLUMNS} - probed - blocked
    for key_type, value in following:
        if _is_key(value):
            yield EMPTY._replace(kind="next", step=step, key_type=key_type, key_value=value)
    new = [row._replace(kind="row", step=step, key_type=None, key_value=None)
           for txn_key, row in kept.items() if txn_key not in history]
    yield from new

    newest_first = sorted(kept.values(), key=attrgetter("txn_key"), reverse=True)
    log_id = None if state.has_log else next((r.log_id for r in newest_first if r.log_id), None)
    received = [r for r in [*history.values(), *new] if r.boundary and r.step != -1]
    lower, upper = state.lower, state.upper
    if received:
        day = max(received, key=attrgetter("txn_key")).day
        if state.direction == "F" and lower is not None and lower < day or state.direction == "A" and state.start_day < day:
            upper = day
        elif state.direction == "B" and upper is not None and upper > day or state.direction == "A" and state.start_day > day:
            lower = day
    yield state._replace(step=step, log_id=log_id, has_log=state.has_log or log_id is not None, lower=lower, upper=upper)


def _judged(records: DataFrame, step: int) -> DataFrame:
    """``judge_round`` for every trace of the records."""
    schema = to_arrow_schema(RECORD)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (Record(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done: list[Record] = []
        for trace_id, own in groupby(rows, key=attrgetter("trace_id")):
            done += [r._replace(trace_id=trace_id) for r in judge_round(own, step)]
            if len(done) >= 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    return records.repartition("trace_id").sortWithinPartitions("trace_id").mapInArrow(judge, RECORD)


def _records(df: DataFrame, kind: str, **columns: Column) -> DataFrame:
    """Rows in the form that rounds exchange; columns that ``df`` lacks are null."""
    df = df.withColumns({"kind": F.lit(kind), **columns})
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RECORD])


class _Rounds:
    """Round folders of one trace run: each holds its records, the next frontier and a completion marker."""

    def __init__(self, spark: SparkSession, work_dir: str, logs: DataFrame):
        self.spark, self.work_dir, self.logs = spark, work_dir, logs

    def folder(self, k: int) -> str:
        return f"{self.work_dir}/round_{k:04d}"

    def completed(self) -> int | None:
        done = [int(d.split("_")[1]) for d in storage.list_children(self.spark, self.work_dir)
                if d.startswith("round_") and storage.exists(self.spark, f"{self.work_dir}/{d}/_DONE")]
        return max(done, default=None)

    def records(self, upto: int, *kinds: str, since: int = 0) -> DataFrame:
        paths = [f"{self.folder(k)}/records" for k in range(since, upto + 1)]
        return self.spark.read.schema(RECORD).parquet(*paths).where(F.col("kind").isin(*kinds))

    def frontier(self, k: int) -> DataFrame:
        return self.spark.read.schema("trace_id long, key_type string, key_value string").parquet(f"{self.folder(k)}/frontier")

    def write(self, k: int, records: DataFrame) -> None:
        """Store a round; keys of repair logs discovered in it join the next frontier."""
        records.write.mode("overwrite").parquet(f"{self.folder(k)}/records")
        key = ["trace_id", "key_type", "key_value"]
        logs = self.records(k, "state", since=k).where(F.col("log_id").isNotNull()).select("trace_id", "log_id")
        logged = unpivot_keys(logs.join(self.logs, "log_id"), ["job", "so", "po"], ["trace_id"])
        ahead = self.records(k, "next", since=k).select(*key).unionByName(logged.select(*key)).distinct()
        ahead.write.mode("overwrite").parquet(f"{self.folder(k)}/frontier")
        storage.touch(self.spark, f"{self.folder(k)}/_DONE")


def _first_records(plan: DataFrame, seeds: DataFrame) -> DataFrame:
    """State, seed rows, the key that led to them, and their keys to look up."""
    found = plan.where(F.col("status") == "found")
    repair = F.col("key_type") == "repair"
    rows = seeds.join(found.select("trace_id", "matched_type", "matched_value"), "trace_id")
    keys = unpivot_keys(rows, KEY_COLUMNS, ["trace_id", "matched_type", "matched_value"])
    keys = keys.where((F.col("key_type") != F.col("matched_type")) | (F.col("key_value") != F.col("matched_value"))).select(
        "trace_id", "key_type", "key_value").distinct()
    step = F.lit(-1)
    return (_records(found.withColumn("known", repair | F.col("log_id").isNotNull()), "state", step=step,
                     start_day=F.col("seed_day"), has_log=F.col("known"), log_id=F.when(~repair, F.col("log_id")),
                     key_type=F.lit(None), key_value=F.lit(None))
            .unionByName(_records(rows, "row", step=step))
            .unionByName(_records(found, "key", step=step, key_type=F.col("matched_type"), key_value=F.col("matched_value"),
                                  log_id=F.lit(None), items=F.lit(None), lower=F.lit(None), upper=F.lit(None)))
            .unionByName(_records(keys, "next", step=step)))


def run_trace(spark: SparkSession, requests: DataFrame, ledger: DataFrame, current: DataFrame,
              work_dir: str | None = None, max_rounds: int | None = None, sales_orders: DataFrame | None = None,
              tables_path: str | None = None) -> dict[str, DataFrame]:
    """Trace every request to a fixed point.

    Returns plan (with final status), history, warnings (grouped shipments),
    probes (every key looked up, with its outcome) and repairs (the repair log of
    each trace).

    Calling again with the same ``work_dir`` resumes after the last completed
    round.  ``max_rounds`` stops a run early on purpose, to go on another time.
    ``tables_path`` names a folder where the tables shared by all traces of a
    dataset are written once and found again.
    """
    work_dir = (work_dir or f"{checkpoint_dir(spark)}/trace-{uuid.uuid4().hex}").rstrip("/")
    tables = shared_tables(spark, ledger, current, sales_orders, tables_path or f"{work_dir}/tables")
    plan, seeds = trace_starts(requests, tables, f"{work_dir}/starts")
    rounds = _Rounds(spark, work_dir, tables.logs)
    done = rounds.completed()
    if done is None:
        rounds.write(0, _first_records(plan, seeds))
        done = 0
    while (max_rounds is None or done < max_rounds) and not rounds.frontier(done).isEmpty():
        frontier = rounds.frontier(done)
        state = rounds.records(done, "state", since=done)
        pending = frontier.join(state.select("trace_id", F.explode("items").alias("item"), "lower", "upper"), "trace_id")
        hits = look_up(pending, tables.index).where(_within()).drop("lower", "upper")
        known = rounds.records(done, "row", "key").unionByName(state.withColumn("log_id", F.lit(None).cast("string")))
        known = known.join(frontier.select("trace_id").distinct(), "trace_id", "left_semi").select(*RECORD.names)
        step = done
        records = known.unionByName(_records(frontier, "pending")).unionByName(_records(hits, "hit"))
        done += 1
        rounds.write(done, _judged(records, step))

    unfinished = rounds.frontier(done).select("trace_id").distinct().withColumn("_open", F.lit(True))
    status = F.when(F.col("_open") & (F.col("status") == "found"), F.lit("truncated")).otherwise(F.col("status"))
    own = plan.where((F.col("status") == "found") & (F.col("key_type") == "repair")).select(
        "trace_id", F.col("key_value").alias("po")).join(tables.po_logs, "po").select("trace_id", "log_id")
    met = rounds.records(done, "state").where(F.col("log_id").isNotNull()).select("trace_id", "log_id")
    repairs = own.unionByName(met).join(tables.logs, "log_id").select("trace_id", "repair_key")
    probes = rounds.records(done, "key").where(F.col("outcome").isNotNull()).select(
        "trace_id", "step", "key_type", "key_value", "outcome", "n_hits")
    return {"repairs": repairs, "plan": plan.join(unfinished, "trace_id", "left").withColumn("status", status).drop("_open", "log_id"),
            "history": rounds.records(done, "row").select("trace_id", "txn_key", "step"), "probes": probes,
            "warnings": probes.where(F.col("outcome") == "grouped").select("trace_id", "key_type", "key_value").distinct(),
            "rounds": done, "truncated": not rounds.frontier(done).isEmpty()}


def history_rows(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """History section: trace_id, step and the full ledger row.

    The short history is hashed: a merge join would sort the wide rows of the whole ledger.
    """
    return history.hint("shuffle_hash").join(ledger.select(*LEDGER_COLUMNS), "txn_key").select(
        "trace_id", "step", *LEDGER_COLUMNS)


def as_journeys(hist: DataFrame) -> DataFrame:
    """Trace history shaped like journey rows, so the journey reports apply per trace."""
    return hist.withColumn("journey_id", F.col("trace_id"))

"""Part journeys: connected components of the ledger linked by shared keys.

A physical part changes package labels, orders and returns as it moves, so
its history is only found by following shared keys.  Two ledger rows are
linked when their items share a prime and they hold the same valid value in
one key column, or when one row's SO and the other's PO form a sales-order
pair.  A journey is a connected component, identified by its smallest
txn_key.

Scale design:

* Rows are not linked pairwise.  Each key value is a node whose members are
  linked to the node's smallest txn_key (a star), so a key shared by a third of
  the ledger yields one edge per row, not a quadratic number.
* Key values are shuffled once, to find the stars; the rows of a value meet in
  one task, which sorts them on disk where they are many.  Every row then joins
  the smallest centre it knows, and only links between centres are left.
* These are contracted round by round (Lacki et al., 2018): every node joins
  the neighbour, or itself, whose hash is smallest, which leaves a fraction of
  the links for the next round, so all rounds together move little more than
  the first.  Rounds are written to a work folder, which cuts the lineage and
  lets an interrupted run restart from the last completed round.
* Other graphs use the alternating large-star / small-star algorithm (Kiveris
  et al., 2014): O(log n) rounds of joins and hash aggregates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparetrace.functions.keys import KEY_COLUMNS, is_valid_key, prime_of, unpivot_keys
from sparetrace.session import checkpoint_dir
from sparetrace.sources import storage

SEP = "\u0001"


def _key_rows(ledger: DataFrame) -> DataFrame:
    return ledger.select("txn_key", prime_of("item").alias("prime"), *KEY_COLUMNS)


def _plain_memberships(rows: DataFrame) -> DataFrame:
    """(txn_key, node) for every valid key of a row."""
    return unpivot_keys(rows, KEY_COLUMNS, ["txn_key", "prime"]).select(
        "txn_key", F.concat_ws(SEP, "key_type", "prime", "key_value").alias("node"))


def _order_pairs(sales_orders: DataFrame) -> DataFrame:
    return sales_orders.select("so", "customer_po").where(
        F.col("so").isNotNull() & F.col("customer_po").isNotNull()).distinct()


def _pair_memberships(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(txn_key, node, side) for every sales-order pair a row takes part in."""
    pair_node = F.concat_ws(SEP, F.lit("pair"), "prime", "so", "customer_po")
    so_end = (rows.where(F.col("so").isNotNull()).select("txn_key", "prime", "so")
              .join(pairs, "so").select("txn_key", pair_node.alias("node"), F.lit(1).alias("side")))
    po_end = (rows.where(F.col("po").isNotNull())
              .select("txn_key", "prime", F.col("po").alias("customer_po"))
              .join(pairs, "customer_po")
              .select("txn_key", pair_node.alias("node"), F.lit(2).alias("side")))
    return so_end.unionByName(po_end)


def key_memberships(ledger: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """(txn_key, node, side) for every valid key and every sales-order pair a row takes part in.

    side 0 is a plain key node; for pair nodes side 1 is the SO end and side 2
    the PO end.  A pair node links rows only when both ends are present.
    """
    rows = _key_rows(ledger)
    return (_plain_memberships(rows).withColumn("side", F.lit(0))
            .unionByName(_pair_memberships(rows, _order_pairs(sales_orders))))


def row_links(ledger: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """(txn_key, center): each row with the smallest row of every node that it shares with others.

    A row whose PO belongs to a sales order is a guest at the node of that SO,
    which is the pair's link as long as a row of the ledger holds the SO itself.
    Placeholders have no node of their own, so pairs that name one keep theirs.
    """
    rows, pairs = _key_rows(ledger), _order_pairs(sales_orders)
    real = is_valid_key("so") & is_valid_key("customer_po")
    guests = (rows.where(is_valid_key("po")).select("txn_key", "prime", F.col("po").alias("customer_po"))
              .join(pairs.where(real), "customer_po")
              .select("txn_key", F.concat_ws(SEP, F.lit("so"), "prime", "so").alias("node"), F.lit(2).alias("side")))
    members = _plain_memberships(rows).withColumn("side", F.lit(1)).unionByName(guests)
    placeholders = pairs.where(~real)
    if not placeholders.isEmpty():
        ends = _pair_memberships(rows, placeholders)
        both = ends.groupBy("node").agg(F.count_distinct("side").alias("n")).where("n = 2")
        members = members.unionByName(ends.join(both, "node", "left_semi").withColumn("side", F.lit(1)))
    node = Window.partitionBy("node")
    return (members.select("txn_key", F.min("txn_key").over(node).alias("center"), F.min("side").over(node).alias("_side"),
                           F.count(F.lit(1)).over(node).alias("_n"))
            .where((F.col("_n") > 1) & (F.col("_side") == 1)).select("txn_key", "center"))


def _large_star(e: DataFrame) -> DataFrame:
    both = (e.select(F.col("u").alias("x"), F.col("v").alias("y"))
            .unionByName(e.select(F.col("v").alias("x"), F.col("u").alias("y"))))
    mins = both.groupBy("x").agg(F.min("y").alias("my")).select("x", F.least("x", "my").alias("m"))
    return (both.where(F.col("y") > F.col("x")).join(mins, "x")
            .select(F.col("y").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("u").agg(F.min("v").alias("m"))
    leaves = (e.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .where(F.col("u") != F.col("v")))
    centre = mins.select(F.col("u"), F.col("m").alias("v"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    multi = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("u")
    chained = e.select(F.col("v").alias("u")).join(e.select("u"), "u", "left_semi")
    return multi.unionByName(chained).isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Map every node that has an edge to the smallest node of its component: (node, root).

    ``work_dir`` holds one folder per completed round; calling again with the
    same folder resumes after the last completed round.
    """
    work_dir = (work_dir or f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}").rstrip("/")
    done = [d for d in storage.list_children(spark, work_dir)
            if d.startswith("round_") and storage.is_complete(spark, f"{work_dir}/{d}")]
    if done:
        start = int(done[-1].split("_")[1])
        e = spark.read.parquet(f"{work_dir}/{done[-1]}")
    else:
        start = 0
        e = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .where(F.col("u") != F.col("v")).distinct())
        e.write.mode("overwrite").parquet(f"{work_dir}/round_0000")
        e = spark.read.parquet(f"{work_dir}/round_0000")
    rnd = start
    while not _is_star_forest(e):
        rnd += 1
        nxt = _small_star(_large_star(e))
        path = f"{work_dir}/round_{rnd:04d}"
        nxt.write.mode("overwrite").parquet(path)
        e = spark.read.parquet(path)
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, now or by an earlier run."""
    if not storage.is_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def contracted_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``connected_components`` of a large graph (a, b), for which every round joins nodes and drops their links.

    The hash decides which neighbour a node joins: by their ids, a chain of
    ascending ids would lose a single node in a round.
    """
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        folder = f"{work_dir}/round_{len(joined):04d}"
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        best = both.groupBy("node").agg(F.min_by("other", F.xxhash64("other")).alias("other"))
        to = F.when(F.xxhash64("other") < F.xxhash64("node"), F.col("other")).otherwise(F.col("node"))
        labels = _written(best.select("node", to.alias("to")), f"{folder}/labels")
        joined.append(labels)
        ends = edges.join(labels.toDF("a", "to_a"), "a").join(labels.toDF("b", "to_b"), "b").where("to_a != to_b")
        edges = _written(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                         f"{folder}/edges")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = joined.pop()
    while joined:
        later = roots.toDF("to", "last")
        roots = joined.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    smallest = roots.groupBy("to").agg(F.min("node").alias("root"))
    return roots.join(smallest, "to").select("node", "root")


def ledger_key_components(spark: SparkSession, ledger: DataFrame, sales_orders: DataFrame,
                          work_dir: str | None = None) -> DataFrame:
    """Journey of every clean-ledger row: (txn_key, journey_id, journey_rows)."""
    work_dir = (work_dir or f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}").rstrip("/")
    own = Window.partitionBy("txn_key").orderBy("center")
    links = row_links(ledger, sales_orders).withColumns(
        {"label": F.first("center").over(own), "_before": F.lag("center").over(own)})
    links = _written(links.where(F.col("_before").isNull() | (F.col("_before") != F.col("center"))).drop("_before"),
                     f"{work_dir}/links")
    comp = contracted_components(links.where("center != label").select(F.col("label").alias("a"), F.col("center").alias("b")),
                                 work_dir)
    comp = _written(comp, f"{work_dir}/components")
    labels = links.where("center = label").select("txn_key", "label")
    rows = ledger.select("txn_key").join(labels, "txn_key", "left").withColumn("label", F.coalesce("label", "txn_key"))
    assign = (rows.join(comp, F.col("label") == F.col("node"), "left")
              .select("txn_key", F.coalesce("root", "label").alias("journey_id")))
    sizes = assign.groupBy("journey_id").agg(F.count(F.lit(1)).alias("journey_rows"))
    return assign.join(sizes, "journey_id").select("txn_key", "journey_id", "journey_rows")


def journey_ledger(ledger: DataFrame, journeys: DataFrame) -> DataFrame:
    """Clean ledger rows with their journey_id.

    The short assignment is hashed: a merge join would sort the wide rows of the ledger.
    """
    return ledger.join(journeys.select("txn_key", "journey_id").hint("shuffle_hash"), "txn_key")

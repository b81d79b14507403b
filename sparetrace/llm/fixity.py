"""Merkle fixity audit of web archive replicas.

Every record is hashed where it is stored.  Hashes are combined by ranges of
offsets: a leaf covers a fixed range of bytes of its archive file, a node a fixed
number of neighbouring ranges.  Two replicas are compared from their roots
down, and only below nodes that differ, so that a sound archive costs one
comparison however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import written

LEAF_BYTES = 1 << 20
FAN_OUT = 16


def warc_record(uri: Column, date: Column, payload: Column) -> Column:
    """A WARC/1.1 resource record as binary."""
    body = F.coalesce(F.encode(payload, "UTF-8"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
                    F.lit("\r\nWARC-Date: "), date, F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Rows (archive, offset, size, hash) from rows (archive, offset, record); a null record counts as empty."""
    record = F.coalesce(F.col("record"), F.lit(b""))
    return records.select("archive", "offset", F.octet_length(record).cast("long").alias("size"),
                          F.sha2(record, 256).alias("hash"))


def _combined(rows: DataFrame, place: str, keys: list[str]) -> DataFrame:
    """One hash over the children of each node in the order of their places."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), "size", "hash")))
    return rows.groupBy(*keys).agg(ordered.alias("c")).select(
        *keys, F.aggregate("c", F.lit(0).cast("long"), lambda a, x: a + x["size"]).alias("size"),
        F.sha2(F.to_json("c").cast("binary"), 256).alias("hash"))


def merkle_levels(hashes: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """Levels (archive, node, size, hash) from the leaves up to one root for each archive.

    A leaf holds the records that begin in its range of bytes, and other nodes
    have at most ``fan_out`` children.
    """
    leaves = hashes.withColumn("node", F.floor(F.col("offset") / leaf_bytes).cast("long"))
    levels = [written(_combined(leaves, "offset", ["archive", "node"]), "merkle-level")]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        parents = levels[-1].withColumnRenamed("node", "child").withColumn(
            "node", F.floor(F.col("child") / fan_out).cast("long"))
        levels.append(written(_combined(parents, "child", ["archive", "node"]), "merkle-level"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    on = same[0]
    for s in same[1:]:
        on = on & s
    both = left.alias("a").join(right.alias("b"), on, "full_outer")
    return both.where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys],
        F.col("a.size").alias("size"), F.col("b.size").alias("replica_size"),
        F.when(F.col("a.hash").isNull(), "extra").when(F.col("b.hash").isNull(), "missing")
        .otherwise("changed").alias("state"))


def _below(rows: DataFrame, bad: DataFrame, node: Column) -> DataFrame:
    bad = bad.select(F.col("archive").alias("_archive"), F.col("node").alias("_node"))
    return rows.join(bad, F.col("archive").eqNullSafe(F.col("_archive")) & (node == F.col("_node")), "left_semi")


def audit_replicas(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES,
                   fan_out: int = FAN_OUT) -> DataFrame:
    """Rows (archive, offset, size, replica_size, state) of the records that differ.

    Both inputs have rows (archive, offset, record).  ``state`` is changed,
    missing or extra.  Records that share an archive and an offset, as repeated
    rows do, count as one with all their hashes; a null offset counts as 0 and
    null archives form one.  An empty replica lacks every record.
    """
    clean = lambda r: written(record_hashes(r.withColumn("offset", F.coalesce("offset", F.lit(0)).cast("long")))
                              .groupBy("archive", "offset").agg(F.sum("size").alias("size"), F.array_join(
                                  F.array_sort(F.collect_list("hash")), "").alias("hash")), "record-hashes")
    own, other = clean(original), clean(replica)
    levels, other_levels = merkle_levels(own, leaf_bytes, fan_out), merkle_levels(other, leaf_bytes, fan_out)
    # Roots of the lower tree stand for its missing levels.
    top = min(len(levels), len(other_levels)) - 1
    bad = written(_differing(levels[top], other_levels[top], ["archive", "node"]), "merkle-differences")
    for level in range(top - 1, -1, -1):
        parent = F.floor(F.col("node") / fan_out)
        bad = written(_differing(_below(levels[level], bad, parent), _below(other_levels[level], bad, parent),
                                 ["archive", "node"]), "merkle-differences")
    leaf = F.floor(F.col("offset") / leaf_bytes)
    return _differing(_below(own, bad, leaf), _below(other, bad, leaf), ["archive", "offset"])

"""Contiguous shards of near-equal bytes from global prefix sums.

Rows are dealt into ordered ranges and sorted there; each range's byte and row
totals are added up over the (few) ranges, which gives every row its exact
position in the whole table without sorting the table in one place.  The byte
axis is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.llm.common import written

#: monotonically_increasing_id holds the partition above this many bits.
ROW_BITS = 33


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards are contiguous in ``order`` and their sums of ``size`` differ by
    about one row.  A row goes where its middle byte falls.  Null sizes count
    as 0, nulls in the order columns come first, ties and repeated rows keep
    one fixed order, and an empty table gives an empty result.  Columns of the
    input may have any names but ``shard`` and ``slot``, which are replaced.
    """
    rows = rows.select([F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    keys = [F.col(f"`{c}`") for c in order]
    placed = written(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("size"),
                F.monotonically_increasing_id().alias("pos")), "ordered")
    part = F.shiftright("pos", ROW_BITS)
    placed = placed.withColumn("part", part)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bases = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"))
    running = Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each range: its size is bounded by the number of partitions.
    at = (placed.withColumn("through", F.sum("size").over(running)).join(F.broadcast(bases), "part")
          .withColumn("middle2", 2 * (F.col("bytes_before") + F.col("through")) - F.col("size"))
          .withColumn("shard", F.least(F.lit(shards - 1), F.expr(
              f"if(all_bytes = 0, 0, (middle2 * {shards}) div (2 * all_bytes))")).cast("int"))
          .withColumn("global_row", F.col("rows_before") + F.col("pos").bitwiseAND(2 ** ROW_BITS - 1)))
    firsts = at.groupBy("shard").agg(F.min("global_row").alias("first_row"))
    return (at.join(F.broadcast(firsts), "shard")
            .select("row.*", "shard", (F.col("global_row") - F.col("first_row")).alias("slot")))

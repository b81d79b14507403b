"""Bucketed tables: large tables that are looked up by the same key again and again.

Rows are dealt into buckets by the key when the table is written, so a join on
exactly that key moves only the other side.  The session's catalog has to know
the buckets: later sessions enter the same folder there again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparetrace.sources import storage

#: Rows of a bucket, so that a task can sort it in memory.
BUCKET_ROWS = 200_000


def _entered(spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]) -> str:
    """Name of the catalog's table over ``folder``, whose name ends in its number of buckets."""
    name = f"sparetrace_{hashlib.sha1(folder.encode()).hexdigest()[:20]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
              f"INTO {folder.rsplit('-', 1)[1]} BUCKETS LOCATION '{location}'")
    return name


def _complete(spark: SparkSession, path: str) -> list[str]:
    return [f"{path}/{d}" for d in storage.list_children(spark, path)
            if d.startswith("buckets-") and storage.is_complete(spark, f"{path}/{d}")]


def is_written(spark: SparkSession, path: str) -> bool:
    return bool(_complete(spark, path))


def buckets_for(spark: SparkSession, n_rows: int) -> int:
    """Enough buckets for ``n_rows``; with fewer than shuffle partitions, a join would deal out the table anew."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // BUCKET_ROWS))


def count_of(spark: SparkSession, path: str) -> int:
    """In how many buckets the table at ``path`` lies."""
    return int(_complete(spark, path)[0].rsplit("-", 1)[1])


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], n: int) -> None:
    """Write ``df`` under ``path`` in ``n`` buckets by ``keys``."""
    name = _entered(df.sparkSession, f"{path}/buckets-{n}", df.schema, keys)
    df.repartition(n, *keys).write.insertInto(name, overwrite=True)


def read_buckets(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    folder = _complete(spark, path)[0]
    return spark.table(_entered(spark, folder, spark.read.parquet(folder).schema, keys))

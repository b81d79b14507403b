"""Readers for the source tables.

Tables live as Parquet files (``<root>/<name>.parquet``) or folders.  They are
read with the declared schema so that column pruning and filter pushdown reach
the scan and types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparetrace.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a CSV export of a source table with its declared schema."""
    return (spark.read.schema(SCHEMAS[name]).option("header", header)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))


def read_seed_list(spark: SparkSession, path: str) -> DataFrame:
    """(key_value, n_lines): the distinct keys in the first column of a headerless, comma-separated file.

    Keys stay text, whatever they look like, and lose white space at both ends;
    quoted ones may hold commas, quotes and line breaks.
    """
    lines = (spark.read.schema("key_value string").option("header", False).option("multiLine", True)
             .option("quote", '"').option("escape", '"').option("enforceSchema", True).csv(path))
    key = F.regexp_replace(F.coalesce("key_value", F.lit("")), r"^\s+|\s+$", "")
    return lines.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n_lines"))

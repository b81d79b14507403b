"""Failure-table preparation: cohorts, dictionaries, imputation, scaling, bands.

Statistics (means, ranges, quantile edges) are one aggregate over the table,
used as scalar subqueries: they are computed once on the cluster and never
pass through Python.  Dictionaries are small tables joined back (adaptive
execution broadcasts them after measuring their size).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.session import checkpointed

CATEGORICAL_COLUMNS = ["label", "part_item_type", "region", "family_name", "product_group",
                       "part_description", "product_identifier", "sub_region", "part_no",
                       "program_flag", "close_month"]

NUMERIC_COLUMNS = ["elf_days", "system_age"]


def with_system_age(failures: DataFrame) -> DataFrame:
    """system_age: failure date minus install date in days (double), null if either is null."""
    return failures.withColumn("system_age",
                               F.datediff("elf_date", "asset_install_date").cast("double"))


def failure_cohorts(failures: DataFrame, exclude_prime: bool = False) -> DataFrame:
    """FOA cohort (traced backward) versus the rest (traced forward), null labels included."""
    rows = failures.where(~F.col("label").eqNullSafe("Prime")) if exclude_prime else failures
    cohort = F.when(F.col("label") == "FOA", F.lit("FOA")).otherwise(F.lit("rest"))
    return rows.select("rma", "label", cohort.alias("cohort"))


# ------------------------------------------------------------ dictionaries

def fit_dictionaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, code): sorted distinct non-null values get 0..n-1, null gets n.

    Codes are assigned without sending a whole column to one task: the distinct
    values are range-partitioned on (column_name, value) and sorted within each
    partition, so a value's code is the number of values of its column in the
    earlier partitions plus its position in its own.  The per-partition counts
    form a table of at most columns x partitions rows, which is broadcast.
    """
    spark = df.sparkSession
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, value)").distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: the codes rest on partition and row numbers, which a second evaluation could change.
    ranged = checkpointed(long.where(F.col("value").isNotNull())
                          .repartitionByRange(parts, "column_name", "value")
                          .sortWithinPartitions("column_name", "value")
                          .select("column_name", "value", F.spark_partition_id().alias("_p"),
                                  F.monotonically_increasing_id().alias("_id")))
    per_part = ranged.groupBy("column_name", "_p").agg(F.count(F.lit(1)).alias("_n"),
                                                       F.min("_id").alias("_first"))
    before = Window.partitionBy("column_name").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("column_name", "_p", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    coded = (ranged.join(F.broadcast(offsets), ["column_name", "_p"])
             .select("column_name", "value",
                     (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int").alias("code")))
    sizes = per_part.groupBy("column_name").agg(F.sum("_n").cast("int").alias("n"))
    nulls = (long.where(F.col("value").isNull()).join(F.broadcast(sizes), "column_name", "left")
             .select("column_name", "value", F.coalesce("n", F.lit(0)).cast("int").alias("code")))
    return coded.unionByName(nulls)


def encode(df: DataFrame, dictionaries: DataFrame, columns: list[str], unseen: int = -1) -> DataFrame:
    """Replace each listed column by its code; unseen values get ``unseen``; null gets the null code."""
    out = df
    for c in columns:
        d = dictionaries.where(F.col("column_name") == c)
        null_code = d.where(F.col("value").isNull()).select(F.max("code")).scalar()
        vals = d.where(F.col("value").isNotNull()).select(F.col("value").alias(f"_v_{c}"),
                                                          F.col("code").alias(f"_c_{c}"))
        out = out.join(vals, out[c].cast("string") == F.col(f"_v_{c}"), "left")
        code = F.when(F.col(c).isNull(), F.coalesce(null_code, F.lit(unseen))).otherwise(
            F.coalesce(F.col(f"_c_{c}"), F.lit(unseen)))
        out = out.withColumn(c, code.cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


def label_encoding(failures: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    return fit_dictionaries(failures, columns)


def dictionary_lookup(failures: DataFrame, cutoff: str = "2023-01",
                      columns: tuple[str, ...] = ("part_no", "family_name", "product_group")) -> DataFrame:
    """Encode failures closed from ``cutoff`` on with dictionaries fitted on earlier ones."""
    old = failures.where(F.col("close_month") < cutoff)
    new = failures.where(F.col("close_month") >= cutoff)
    dicts = checkpointed(fit_dictionaries(old, list(columns)))
    return encode(new.select("rma", *columns), dicts, list(columns))


# ------------------------------------------------------ imputation, scaling

def mean_imputation(failures: DataFrame) -> DataFrame:
    df = with_system_age(failures)
    mean = df.select(F.avg("system_age")).scalar()
    return df.select("rma", F.coalesce("system_age", mean).alias("system_age"),
                     F.coalesce("elf_days", F.lit(0)).cast("int").alias("elf_days"),
                     F.col("system_age").isNull().alias("imputed"))


def _stats(df: DataFrame, c: str) -> dict[str, Column]:
    x = F.col(c).cast("double")
    return {
        "mean": df.select(F.avg(x)).scalar(),
        "std": df.select(F.stddev_samp(x)).scalar(),
        "n": df.select(F.count(x)).scalar(),
        "min": df.select(F.min(x)).scalar(),
        "max": df.select(F.max(x)).scalar(),
    }


def zscore_normalisation(failures: DataFrame) -> DataFrame:
    df = with_system_age(failures)
    cols = []
    for c in NUMERIC_COLUMNS:
        s = _stats(df, c)
        ok = (s["n"] >= 2) & (s["std"] > 0)
        cols.append(F.when(ok, F.try_divide(F.col(c) - s["mean"], s["std"])).alias(f"z_{c}"))
    return df.select("rma", *cols)


def mean_normalisation(failures: DataFrame) -> DataFrame:
    df = with_system_age(failures)
    cols = []
    for c in NUMERIC_COLUMNS:
        s = _stats(df, c)
        rng = s["max"] - s["min"]
        cols.append(F.when(rng > 0, F.try_divide(F.col(c) - s["mean"], rng)).alias(f"n_{c}"))
    return df.select("rma", *cols)


def minmax_columns(df: DataFrame, columns: list[str], prefix: str = "s_") -> list[Column]:
    """[0, 1] scaling; a constant column scales to 0 and nulls stay null."""
    out = []
    for c in columns:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        rng = hi - lo
        s = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(rng > 0, (F.col(c) - lo) / rng)
        out.append(s.otherwise(F.lit(0.0)).alias(f"{prefix}{c}"))
    return out


def minmax_scaling(failures: DataFrame) -> DataFrame:
    df = with_system_age(failures)
    scaled = df.select("rma", *NUMERIC_COLUMNS, *minmax_columns(df, NUMERIC_COLUMNS))
    backs = []
    for c in NUMERIC_COLUMNS:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        backs.append((F.col(f"s_{c}") * (hi - lo) + lo).alias(f"back_{c}"))
    return scaled.select("rma", "s_elf_days", "s_system_age", *backs)


# ---------------------------------------------------------------- banding

EXPERIENCE_BANDS = [("0-730", 0, 730), ("730-3650", 730, 3650), ("3650-7300", 3650, 7300)]
TOP_BAND = ("7300+", 7300)


def experience_band(x: Column) -> Column:
    """Right-closed experience bands in days; 0, negative and null are in no band."""
    expr = None
    for name, lo, hi in EXPERIENCE_BANDS:
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(x > TOP_BAND[1], F.lit(TOP_BAND[0]))


def experience_bands(returns: DataFrame, engineers: DataFrame) -> DataFrame:
    """Field returns per (reason, experience band), zero-filled over the four bands."""
    banded = (returns.select("reason", "engineer_id")
              .join(engineers.select("engineer_id", "experience"), "engineer_id")
              .withColumn("band", experience_band(F.col("experience")))
              .where(F.col("band").isNotNull()))
    counts = banded.groupBy("reason", "band").agg(F.count(F.lit(1)).alias("n"))
    names = [b[0] for b in EXPERIENCE_BANDS] + [TOP_BAND[0]]
    grid = (banded.select("reason").distinct()
            .select("reason", F.explode(F.array(*[F.lit(n) for n in names])).alias("band")))
    return (grid.join(counts, [grid.reason.eqNullSafe(counts.reason), grid.band == counts.band], "left")
            .select(grid.reason, grid.band, F.coalesce(counts.n, F.lit(0)).alias("n")))


def _band_of(x: Column, edges: Column) -> Column:
    inner = F.slice(edges, 2, F.size(edges) - 2)
    return F.size(F.filter(inner, lambda e: e < x)).cast("int")


def _band_rows(df: DataFrame, edges: Column) -> DataFrame:
    with_edges = df.withColumn("_edges", edges)
    banded = with_edges.withColumn("band", _band_of(F.col("system_age"), F.col("_edges")))
    counts = banded.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"),
                                                 F.first("_edges").alias("_edges"))
    return counts.select("band", F.element_at("_edges", F.col("band") + 1).alias("lower"),
                         F.element_at("_edges", F.col("band") + 2).alias("upper"), "label", "n")


def _equal_width(lo: Column, hi: Column, k: int) -> Column:
    return F.array(*[lo + (hi - lo) * F.lit(i / k) for i in range(k + 1)])


def quantile_bands(failures: DataFrame) -> DataFrame:
    """Label counts in 8 exact quantile bands of system age (5 on ties, then 5 equal widths)."""
    df = with_system_age(failures).where(F.col("system_age").isNotNull())
    x = F.col("system_age")
    # one scalar subquery computes every edge candidate in a single aggregation;
    # percentile keeps a value -> count map, so its buffer grows with the distinct
    # ages in days, not with the rows
    stats = df.select(F.struct(F.percentile(x, [i / 8 for i in range(9)]).alias("q8"),
                               F.percentile(x, [i / 5 for i in range(6)]).alias("q5"),
                               F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    q8, q5, lo, hi = stats["q8"], stats["q5"], stats["lo"], stats["hi"]
    edges = (F.when(F.size(F.array_distinct(q8)) == 9, q8)
             .when(F.size(F.array_distinct(q5)) == 6, q5)
             .otherwise(_equal_width(lo, hi, 5)))
    return _band_rows(df, edges)


def approx_quantile_bands(failures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantile bands with approximate edges (rank error about 1/accuracy), for large inputs."""
    df = with_system_age(failures).where(F.col("system_age").isNotNull())
    x = F.col("system_age")
    edges = df.select(F.percentile_approx(x, [i / 8 for i in range(9)], accuracy)
                      .cast("array<double>")).scalar()
    return _band_rows(df, edges)


# ------------------------------------------------------- new-part tables

def _new_part_table(rows: DataFrame, columns: list[str], dicts: DataFrame | None) -> DataFrame:
    df = with_system_age(rows)
    dicts = checkpointed(fit_dictionaries(df, columns)) if dicts is None else dicts
    kept = df.where(~F.coalesce(F.col("system_age") < 0, F.lit(False)))
    mean = kept.select(F.avg("system_age")).scalar()
    enc = encode(kept.select("rma", "system_age", *columns), dicts, columns)
    return enc.select("rma", *columns, F.coalesce("system_age", mean).alias("system_age"),
                      F.col("system_age").isNull().alias("imputed"))


def build_new_part_table(failures: DataFrame, dicts: DataFrame | None = None) -> DataFrame:
    """The new-part table, with the value dictionaries ``dicts`` or such as fit the rows."""
    return _new_part_table(failures, CATEGORICAL_COLUMNS, dicts)


def build_supplier_table(failures: DataFrame, dicts: DataFrame | None = None) -> DataFrame:
    """The new-part table of failures with a known supplier site, which is encoded too."""
    rows = failures.where(F.col("supplier_site").isNotNull())
    out = _new_part_table(rows, CATEGORICAL_COLUMNS + ["supplier_site"], dicts)
    return out.select("rma", *CATEGORICAL_COLUMNS, "system_age", "imputed", "supplier_site")


def new_part_dictionaries(failures: DataFrame, supplier: bool = False) -> DataFrame:
    rows = failures.where(F.col("supplier_site").isNotNull()) if supplier else failures
    cols = CATEGORICAL_COLUMNS + (["supplier_site"] if supplier else [])
    return fit_dictionaries(with_system_age(rows), cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

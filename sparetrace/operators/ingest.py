"""Ingest and clean the raw extracts.

Each source arrives with repeated rows and placeholder values.  These jobs
validate rows against the columns the rest of the library relies on, send
failing rows to a quarantine with a reason, and remove repeated rows.  They
never trim, case-fold or otherwise rewrite values: downstream rules are
case-sensitive and treat ``{Blank}`` as a literal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.functions.dates import parse_mixed_date
from sparetrace.functions.keys import is_valid_key, prime_of, strip_dot_zero, unpivot_keys
from sparetrace.functions.sqltext import CLEAN_LEDGER, CURRENT_REPAIRS, valid_key_sql
from sparetrace.sources.schemas import (DECLARATIONS, FAILURES, LEDGER_COLUMNS,
                                        REPAIRS_COLUMNS, column_names)

# Reference SQL (DuckDB) of the ingest jobs, over the raw source tables.
INGEST_LEDGER_SQL = f"WITH {CLEAN_LEDGER} SELECT * FROM clean"

INGEST_REPAIRS_SQL = """SELECT DISTINCT ON (repair_key, extract_ts) * FROM repairs
WHERE repair_key IS NOT NULL AND po IS NOT NULL AND extract_ts IS NOT NULL"""

MERGE_REPAIR_UPDATES_SQL = f"WITH {CURRENT_REPAIRS} SELECT * FROM cur"

INGEST_DECLARATIONS_SQL = """SELECT DISTINCT * FROM declarations
WHERE declaration_date IS NOT NULL AND item IS NOT NULL AND request_number IS NOT NULL"""

_PARSE_DATE = """CASE
  WHEN regexp_matches(trim({c}), '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE
  WHEN regexp_matches(trim({c}), '^\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}$') THEN try_strptime(
       regexp_replace(trim({c}), '/(\\d{{2}})$', '/' || CASE WHEN CAST(regexp_extract(trim({c}), '(\\d{{2}})$', 1) AS INT) >= 69
       THEN '19' ELSE '20' END || regexp_extract(trim({c}), '(\\d{{2}})$', 1)), '%m/%d/%Y')::DATE
  WHEN regexp_matches(trim({c}), '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE
END"""

INGEST_FAILURES_SQL = f"""SELECT regexp_replace(rma, '\\.0$', '') AS rma, elf_days,
  CASE WHEN elf_days = 0 THEN 'FOA' WHEN elf_days > 0 AND elf_days < 180 THEN 'ELF'
       WHEN elf_days >= 180 THEN 'IPFR180' ELSE label END AS label,
  {_PARSE_DATE.format(c="elf_date")} AS elf_date,
  {_PARSE_DATE.format(c="asset_install_date")} AS asset_install_date,
  regexp_replace(part_no, '\\.0$', '') AS part_no, part_serial, part_description, part_item_type,
  part_classification, supplier_name, supplier_site, family_name, product_group, product_identifier,
  region, sub_region, program_flag, close_month, close_quarter, system_id, system_location
FROM failures"""

LOAD_TRACE_REQUESTS_SQL = f"""WITH t AS (
  SELECT trace_id, key_type, regexp_replace(key_value, '^\\s+|\\s+$', '', 'g') AS key_value, direction, item
  FROM trace_requests)
SELECT min(trace_id) AS trace_id, key_type, key_value, direction, item,
  CASE WHEN key_value = '' OR NOT {valid_key_sql('key_value')} THEN 'invalid' ELSE 'pending' END AS status
FROM t GROUP BY key_type, key_value, direction, item"""

SEED_ITEM_RESOLUTION_SQL = f"""WITH {CLEAN_LEDGER},
req AS (SELECT trace_id, key_type, regexp_replace(key_value, '^\\s+|\\s+$', '', 'g') AS key_value, item
        FROM trace_requests),
idx AS (SELECT 'rma' AS key_type, rma AS key_value, item FROM clean WHERE rma IS NOT NULL
        UNION ALL SELECT 'lpn', lpn, item FROM clean WHERE lpn IS NOT NULL
        UNION ALL SELECT 'repair', po, item FROM clean WHERE po IS NOT NULL),
hit AS (SELECT r.trace_id, count(*)::BIGINT AS n, list_sort(list_distinct(list(i.item))) AS items,
          list_sort(list_distinct(list(split_part(i.item, '-', 1)))) AS primes
        FROM req r JOIN idx i ON r.key_type = i.key_type AND r.key_value = i.key_value GROUP BY r.trace_id)
SELECT r.trace_id, coalesce(h.n, 0)::BIGINT AS n_seed_rows, coalesce(h.items, []::VARCHAR[]) AS items,
  coalesce(h.primes, []::VARCHAR[]) AS primes,
  CASE WHEN h.n IS NULL THEN 'unfound' WHEN len(h.primes) > 1 AND r.item IS NULL THEN 'ambiguous'
       ELSE 'found' END AS status
FROM req r LEFT JOIN hit h USING (trace_id)"""

LEDGER_REQUIRED = ["txn_key", "txn_day", "txn_type", "qty", "org", "item"]
REPAIRS_REQUIRED = ["repair_key", "po", "extract_ts"]
DECLARATIONS_REQUIRED = ["declaration_date", "item", "request_number"]

# Days-to-failure boundaries of the early-life labels: 0 is a failure on
# arrival, under 180 days an early-life failure, 180 and more in-period.
ELF_LIMIT_DAYS = 180


def _null_reason(required: list[str]) -> Column:
    """Comma-separated list of required columns that are null, or null when none is."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required]
    reason = F.concat_ws(", ", *parts)
    return F.when(reason != "", reason)


def split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose required columns are all non-null, and the others with a reason."""
    tagged = df.withColumn("_reason", _null_reason(required))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "quarantine_reason")
    return valid, quarantine


# ---------------------------------------------------------------- ledger

def ingest_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ledger (one row per txn_key, 40 columns unchanged) and its quarantine.

    Rows sharing a txn_key are copies of one transaction, so any one of them
    is kept; the deduplication is a hash aggregate with a map-side combine.
    """
    valid, quarantine = split_valid(raw.select(*LEDGER_COLUMNS), LEDGER_REQUIRED)
    return valid.dropDuplicates(["txn_key"]), quarantine


def clean_ledger(raw: DataFrame) -> DataFrame:
    return ingest_ledger(raw)[0]


def clean_dealt_ledger(dealt: DataFrame) -> DataFrame:
    """``clean_ledger`` of rows that are already dealt out by txn_key.

    With all copies in one task, the sorted rows are only counted; an aggregate would copy all 40 columns of each.
    """
    valid, _ = split_valid(dealt.select(*LEDGER_COLUMNS), LEDGER_REQUIRED)
    copy = F.row_number().over(Window.partitionBy("txn_key").orderBy("txn_key"))
    return valid.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def with_month(df: DataFrame, ts_col: str = "txn_day", name: str = "txn_month") -> DataFrame:
    """Partition column: the month of a timestamp, as yyyy-MM text."""
    return df.withColumn(name, F.date_format(ts_col, "yyyy-MM"))


# --------------------------------------------------------------- repairs

def ingest_repairs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair history (every version once) and its quarantine."""
    valid, quarantine = split_valid(raw.select(*REPAIRS_COLUMNS), REPAIRS_REQUIRED)
    return valid.dropDuplicates(["repair_key", "extract_ts"]), quarantine


def current_repairs(history: DataFrame) -> DataFrame:
    """Newest version (greatest extract_ts) of every repair order.

    ``max_by`` over a struct is an ordinary aggregate: it is combined map-side,
    so a repair order with many versions never gathers in one task.  The
    result depends neither on row order nor on repeated versions.
    """
    cols = [c for c in REPAIRS_COLUMNS if c != "repair_key"]
    newest = (history.where(F.col("repair_key").isNotNull() & F.col("extract_ts").isNotNull())
              .groupBy("repair_key")
              .agg(F.max_by(F.struct(*cols), F.col("extract_ts")).alias("v")))
    return newest.select("repair_key", *[F.col(f"v.{c}").alias(c) for c in cols])


def merge_repair_updates(current: DataFrame | None, *batches: DataFrame) -> DataFrame:
    """Upsert repair batches into a current-state table.

    Taking the newest version over the union is associative, commutative and
    idempotent, so batch order and replays do not change the state.
    """
    parts = ([current] if current is not None else []) + [b.select(*REPAIRS_COLUMNS) for b in batches]
    return current_repairs(reduce(DataFrame.unionByName, parts))


# -------------------------------------------------------------- failures

FAILURE_COLUMNS = column_names(FAILURES)


def early_life_label(days: Column, label: Column) -> Column:
    return (F.when(days == 0, F.lit("FOA"))
            .when((days > 0) & (days < ELF_LIMIT_DAYS), F.lit("ELF"))
            .when(days >= ELF_LIMIT_DAYS, F.lit("IPFR180"))
            .otherwise(label))


def clean_failures(raw: DataFrame) -> DataFrame:
    """Repair spreadsheet damage, parse dates and set the early-life label."""
    out = raw.select(*FAILURE_COLUMNS).withColumns({
        "rma": strip_dot_zero("rma"),
        "part_no": strip_dot_zero("part_no"),
        "elf_date": parse_mixed_date("elf_date"),
        "asset_install_date": parse_mixed_date("asset_install_date"),
        "label": early_life_label(F.col("elf_days"), F.col("label")),
    })
    return out.select(*FAILURE_COLUMNS)


# ---------------------------------------------------------- declarations

def ingest_declarations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, quarantine = split_valid(raw.select(*column_names(DECLARATIONS)), DECLARATIONS_REQUIRED)
    return valid.distinct(), quarantine


# ------------------------------------------------------------ item scope

def scope_items(failures: DataFrame) -> DataFrame:
    """Items of failures with a known family, with their repaired variants."""
    base = (failures.where(F.col("family_name").isNotNull())
            .select(strip_dot_zero("part_no").alias("item")))
    return base.unionByName(base.select(F.concat("item", F.lit("-R")).alias("item"))).distinct()


def extract_item_scope(ledger: DataFrame, failures: DataFrame,
                       repairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger and repair rows of the items that have a failure with a known family.

    The item list is a semi join: only keys move, and adaptive execution
    broadcasts the list when its measured size is small.
    """
    items = scope_items(failures)
    return (ledger.join(items, "item", "left_semi").select(*LEDGER_COLUMNS),
            repairs.join(items, "item", "left_semi"))


# -------------------------------------------------------- trace requests

def trim_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def load_trace_requests(requests: DataFrame) -> DataFrame:
    """One request per distinct seed, with a status.

    Requests are grouped on (key_type, trimmed key_value, direction, item) with
    nulls equal; the earliest trace_id represents the group.
    """
    trimmed = requests.withColumn("key_value", trim_ws("key_value"))
    grouped = (trimmed.groupBy("key_type", "key_value", "direction", "item")
               .agg(F.min("trace_id").alias("trace_id")))
    status = F.when((F.col("key_value") == "") | ~is_valid_key("key_value"),
                    F.lit("invalid")).otherwise(F.lit("pending"))
    return grouped.select("trace_id", "key_type", "key_value", "direction", "item",
                          status.alias("status"))


# Ledger column searched for each seed key type.
SEED_COLUMN = {"rma": "rma", "lpn": "lpn", "repair": "po"}


def seed_key_index(ledger: DataFrame) -> DataFrame:
    """Long table (key_type, key_value, txn_key, item) of the seed-searchable keys."""
    return unpivot_keys(ledger, list(SEED_COLUMN.values()), ["txn_key", "item"], valid_only=False,
                        type_names={v: k for k, v in SEED_COLUMN.items()})


def seed_item_resolution(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Items and primes of every request's seed rows, flagging unknown and ambiguous seeds."""
    req = requests.select("trace_id", "key_type", trim_ws("key_value").alias("key_value"), "item")
    hits = (req.select("trace_id", "key_type", "key_value")
            .join(seed_key_index(ledger).select("key_type", "key_value", F.col("item").alias("seed_item")),
                  ["key_type", "key_value"])
            .groupBy("trace_id")
            .agg(F.count(F.lit(1)).alias("n_seed_rows"),
                 F.array_sort(F.collect_set("seed_item")).alias("items"),
                 F.array_sort(F.collect_set(prime_of("seed_item"))).alias("primes")))
    out = req.select("trace_id", "item").join(hits, "trace_id", "left")
    empty = F.array().cast("array<string>")
    n = F.coalesce(F.col("n_seed_rows"), F.lit(0)).cast("bigint")
    status = (F.when(n == 0, F.lit("unfound"))
              .when((F.size(F.coalesce("primes", empty)) > 1) & F.col("item").isNull(), F.lit("ambiguous"))
              .otherwise(F.lit("found")))
    return out.select("trace_id", n.alias("n_seed_rows"),
                      F.coalesce("items", empty).alias("items"),
                      F.coalesce("primes", empty).alias("primes"),
                      status.alias("status"))

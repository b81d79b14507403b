"""Row-level and key-level jobs over the clean ledger.

Profiles of keys and part numbers, the field-return extract, the movement
classification and its narrative, and batched key lookups.  Everything here
is a filter, a projection or a hash aggregate with a map-side combine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparetrace.functions.keys import (BLANK, KEY_COLUMNS, blank_to_null, has, is_valid_key,
                                       prime_of, unpivot_keys)
from sparetrace.operators.ingest import SEED_COLUMN, trim_ws
from sparetrace.functions.sqltext import CLEAN_LEDGER, valid_key_sql
from sparetrace.sources.schemas import LEDGER_COLUMNS

_KEY_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS key_type, {c} AS key_value, item FROM clean WHERE {valid_key_sql(c)}"
    for c in KEY_COLUMNS)

# Reference SQL (DuckDB) of the deterministic ledger jobs, over the raw source tables.
VALID_KEYS_SQL = f"""WITH {CLEAN_LEDGER}, k AS ({_KEY_UNION})
SELECT key_type, key_value, count(*)::BIGINT AS n_rows, count(DISTINCT item)::BIGINT AS n_items,
       count(DISTINCT split_part(item, '-', 1))::BIGINT AS n_primes
FROM k GROUP BY key_type, key_value"""

SAME_PRIME_FILTER_SQL = f"""WITH {CLEAN_LEDGER}
SELECT txn_key, item, split_part(item, '-', 1) AS prime FROM clean
WHERE split_part(item, '-', 1) IN (SELECT split_part(item, '-', 1) FROM item_master)"""

GROUPED_SHIPMENT_CHECK_SQL = f"""WITH {CLEAN_LEDGER}
SELECT so, count(*)::BIGINT AS n_rows, sum(qty)::BIGINT AS net_qty, count(DISTINCT item)::BIGINT AS n_items,
       coalesce(abs(sum(qty)) > 1, false) AS grouped
FROM clean WHERE {valid_key_sql('so')} GROUP BY so"""

FIELD_RETURNS_SQL = f"""WITH {CLEAN_LEDGER}
SELECT txn_key, txn_day AS return_date,
  CASE WHEN contains(upper(txn_sub_type), 'DEFECTIVE') THEN 'DEFECTIVE'
       WHEN contains(upper(txn_sub_type), 'GOOD') THEN 'GOOD'
       WHEN contains(upper(txn_sub_type), 'REP') THEN 'REPAIRED' ELSE 'UNKNOWN' END AS status,
  reason, failure_description, item, engineer_id, org, rma, lpn, job, system_id, customer_id,
  customer_name, customer_country, customer_pole, waybill, carrier
FROM clean WHERE txn_type = 'RMA Receipt' AND (po_type IS NULL OR upper(po_type) <> 'REPAIR')"""

MOVEMENT_CASES_SQL = f"""WITH {CLEAN_LEDGER}, c AS (
SELECT txn_key, txn_type, CASE
  WHEN txn_type = 'PO Receipt' AND po_type = 'DEFECTIVE' THEN 'Defective'
  WHEN txn_type = 'PO Receipt' AND po_type = 'REPAIR' THEN 'Repair_supplier'
  WHEN txn_type = 'PO Receipt' AND po_type = 'Affiliate' THEN 'Allocation'
  WHEN txn_type = 'PO Receipt' AND po_type = 'HARVEST' THEN 'Harvest'
  WHEN txn_type IN ('RMA Receipt', 'GPO RMA Receipt') AND so_type = 'GPO_US_CUST_RETURN' THEN 'DCOS'
  WHEN txn_type = 'RMA Receipt' AND coalesce(contains(txn_sub_type, 'Repair'), false)
       AND coalesce(contains(subinventory, 'STR'), false) THEN 'RDE'
  WHEN txn_type = 'RMA Receipt' AND coalesce(contains(txn_sub_type, 'Repair'), false) THEN 'Repair'
  WHEN txn_type = 'RMA Receipt' THEN 'RMA'
  WHEN txn_type IN ('PO Receipt', 'RMA Receipt', 'GPO RMA Receipt') THEN 'Supplier'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(txn_sub_type, 'Repair shipments'), false)
       THEN 'Repair_supplier'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(so_type, 'GPO') AND contains(so_type, 'FE')
       AND contains(so_type, 'SHIPMENT'), false) THEN 'Dropship'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(so_type, 'GPO') AND contains(so_type, 'DEF')
       AND contains(so_type, 'AFFL'), false) THEN 'Defective'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(so_type, 'GPO') AND contains(so_type, 'DCOS')
       AND contains(so_type, 'SHIP'), false) THEN 'DCOS'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(txn_category, 'Rebalancing'), false)
       AND sopo_type = 'GOOD' AND pivot_code = 'Defective' THEN 'Defective'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(txn_category, 'Rebalancing'), false)
       AND sopo_type = 'GOOD' AND pivot_code = 'GIT' THEN 'Rebalancing'
  WHEN txn_type = 'Sales order issue' AND coalesce(contains(txn_description, 'Allocation OU'), false)
       THEN 'Allocation'
END AS "case" FROM clean)
SELECT txn_key, "case", CASE WHEN "case" IS NULL THEN NULL
  WHEN txn_type IN ('PO Receipt', 'RMA Receipt', 'GPO RMA Receipt') THEN 'Received in'
  ELSE 'Shipped from' END AS flow FROM c"""

_CONTENT = ", ".join(c for c in LEDGER_COLUMNS if c != "txn_key")

LEDGER_CONTENT_DEDUP_SQL = f"""WITH {CLEAN_LEDGER}
SELECT max(txn_key) AS txn_key, count(*)::BIGINT AS n_copies FROM clean GROUP BY {_CONTENT}"""

PART_NUMBER_PROFILE_SQL = f"""WITH {CLEAN_LEDGER}
SELECT item, split_part(item, '-', 1) AS prime, count(*)::BIGINT AS n_rows,
  (SELECT count(DISTINCT item) FROM clean)::BIGINT AS n_items_total
FROM clean WHERE item IS NOT NULL GROUP BY item"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS n_null, "
    + (f"count_if(CAST({c} AS VARCHAR) = '{{Blank}}')::BIGINT" if c not in
       ("txn_key", "txn_day", "qty", "job_open_date", "system_install_date") else "0::BIGINT")
    + " AS n_blank, count(*)::BIGINT AS n_rows FROM ledger" for c in LEDGER_COLUMNS)


def key_index(ledger: DataFrame, columns: list[str] = KEY_COLUMNS,
              extra: list[str] | None = None) -> DataFrame:
    """Long table (key_type, key_value, txn_key, item, ...) of the valid keys of each row."""
    return unpivot_keys(ledger, columns, ["txn_key", "item"] + (extra or []))


def valid_keys(ledger: DataFrame) -> DataFrame:
    """Rows, items and primes behind every valid key value."""
    idx = key_index(ledger).withColumn("prime", prime_of("item"))
    return (idx.groupBy("key_type", "key_value")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("item").alias("n_items"),
                 F.countDistinct("prime").alias("n_primes")))


def same_prime_filter(ledger: DataFrame, item_master: DataFrame) -> DataFrame:
    """Ledger rows whose item prime is a catalogue prime."""
    primes = item_master.select(prime_of("item").alias("prime")).distinct()
    rows = ledger.select("txn_key", "item", prime_of("item").alias("prime"))
    return rows.join(primes, "prime", "left_semi").select("txn_key", "item", "prime")


def grouped_shipment_check(ledger: DataFrame) -> DataFrame:
    """Sales orders whose net quantity exceeds one unit: grouped shipments."""
    agg = (ledger.where(is_valid_key("so")).groupBy("so")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("qty").alias("net_qty"),
                F.countDistinct("item").alias("n_items")))
    return agg.withColumn("grouped", F.coalesce(F.abs("net_qty") > 1, F.lit(False)))


# ----------------------------------------------------------- field returns

RETURN_COLUMNS = ["reason", "failure_description", "item", "engineer_id", "org", "rma", "lpn",
                  "job", "system_id", "customer_id", "customer_name", "customer_country",
                  "customer_pole", "waybill", "carrier"]


def return_status(sub_type: Column) -> Column:
    up = F.upper(sub_type)
    return (F.when(has(up, "DEFECTIVE"), F.lit("DEFECTIVE"))
            .when(has(up, "GOOD"), F.lit("GOOD"))
            .when(has(up, "REP"), F.lit("REPAIRED"))
            .otherwise(F.lit("UNKNOWN")))


def field_returns(ledger: DataFrame) -> DataFrame:
    """Customer returns (RMA receipts that are not repair receipts), classified."""
    is_return = (F.col("txn_type") == "RMA Receipt") & F.coalesce(
        F.upper("po_type") != "REPAIR", F.lit(True))
    return ledger.where(is_return).select(
        "txn_key", F.col("txn_day").alias("return_date"),
        return_status(F.col("txn_sub_type")).alias("status"), *RETURN_COLUMNS)


# ---------------------------------------------------------- movement cases

RECEIPT_TYPES = ["PO Receipt", "RMA Receipt", "GPO RMA Receipt"]


def movement_case(df: DataFrame) -> tuple[Column, Column]:
    """Business case and flow of a ledger movement; the first matching rule wins."""
    t, po_type, so_type = F.col("txn_type"), F.col("po_type"), F.col("so_type")
    sub = F.col("txn_sub_type")
    po_receipt = t == "PO Receipt"
    rma_receipt = t == "RMA Receipt"
    receipt = t.isin(*RECEIPT_TYPES)
    issue = t == "Sales order issue"

    def so_has(*words):
        return reduce(lambda a, b: a & b, [has(so_type, w) for w in words])

    rebal = has("txn_category", "Rebalancing") & F.coalesce(F.col("sopo_type") == "GOOD", F.lit(False))
    case = (F.when(po_receipt & (po_type == "DEFECTIVE"), "Defective")
            .when(po_receipt & (po_type == "REPAIR"), "Repair_supplier")
            .when(po_receipt & (po_type == "Affiliate"), "Allocation")
            .when(po_receipt & (po_type == "HARVEST"), "Harvest")
            .when(t.isin("RMA Receipt", "GPO RMA Receipt") & (so_type == "GPO_US_CUST_RETURN"), "DCOS")
            .when(rma_receipt & has(sub, "Repair") & has("subinventory", "STR"), "RDE")
            .when(rma_receipt & has(sub, "Repair"), "Repair")
            .when(rma_receipt, "RMA")
            .when(receipt, "Supplier")
            .when(issue & has(sub, "Repair shipments"), "Repair_supplier")
            .when(issue & so_has("GPO", "FE", "SHIPMENT"), "Dropship")
            .when(issue & so_has("GPO", "DEF", "AFFL"), "Defective")
            .when(issue & so_has("GPO", "DCOS", "SHIP"), "DCOS")
            .when(issue & rebal & (F.col("pivot_code") == "Defective"), "Defective")
            .when(issue & rebal & (F.col("pivot_code") == "GIT"), "Rebalancing")
            .when(issue & has("txn_description", "Allocation OU"), "Allocation"))
    flow = (F.when(case.isNull(), F.lit(None).cast("string"))
            .when(receipt, F.lit("Received in"))
            .otherwise(F.lit("Shipped from")))
    return case, flow


def movement_cases(ledger: DataFrame) -> DataFrame:
    case, flow = movement_case(ledger)
    return ledger.select("txn_key", case.alias("case"), flow.alias("flow"))


# Sentence templates per case: what happened to the part, in plain words.
CASE_WORDING = {
    "Defective": "as a defective part",
    "Repair_supplier": "on a repair order",
    "Allocation": "as a stock allocation",
    "Harvest": "as a harvested part",
    "DCOS": "as a customer return to the depot",
    "RDE": "as a return to the repair depot",
    "Repair": "as a return for repair",
    "RMA": "as a field return",
    "Supplier": "from a supplier",
    "Dropship": "as a field engineer dropship",
    "Rebalancing": "as a stock rebalancing transfer",
}


def movement_narrative(ledger: DataFrame) -> DataFrame:
    """One dated sentence per classified movement naming the flow, the org and the case."""
    case, flow = movement_case(ledger)
    wording = F.coalesce(*[F.when(case == k, F.lit(v)) for k, v in CASE_WORDING.items()],
                         F.lit("as a movement"))
    df = ledger.select("txn_key", "txn_day", "lpn", "org", case.alias("case"),
                       flow.alias("flow"), wording.alias("_w")).where(F.col("case").isNotNull())
    sentence = F.format_string(
        "%s: %s %s %s (%s), package %s.", F.date_format("txn_day", "yyyy-MM-dd"),
        F.col("flow"), F.coalesce("org", F.lit("unknown org")), F.col("_w"), F.col("case"),
        F.coalesce(blank_to_null("lpn"), F.lit("unknown")))
    return df.select("txn_key", F.to_date("txn_day").alias("txn_day"),
                     blank_to_null("lpn").alias("lpn"), "case", "flow", sentence.alias("sentence"))


# ------------------------------------------------------------ dedup, profiles

def ledger_content_dedup(ledger: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but txn_key to the newest one."""
    content = [c for c in LEDGER_COLUMNS if c != "txn_key"]
    return (ledger.groupBy(*content)
            .agg(F.max("txn_key").alias("txn_key"), F.count(F.lit(1)).alias("n_copies"))
            .select("txn_key", "n_copies"))


def part_number_profile(ledger: DataFrame) -> DataFrame:
    """Rows per item with its prime, and the number of distinct items as a scalar."""
    items = ledger.where(F.col("item").isNotNull())
    total = items.select(F.countDistinct("item")).scalar()
    return (items.groupBy("item").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("item", prime_of("item").alias("prime"), "n_rows",
                    total.cast("bigint").alias("n_items_total")))


def null_profile(raw: DataFrame) -> DataFrame:
    """Nulls and literal {Blank} values per column, in one pass over the table."""
    string_cols = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in raw.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        blank = F.count_if(F.col(c) == BLANK) if c in string_cols else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b__{c}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `b__{c}`" for c in raw.columns)
    return wide.selectExpr(f"stack({len(raw.columns)}, {stack}) as (column_name, n_null, n_blank)",
                           "_rows as n_rows")


def approx_item_profile(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct package labels and returns per item."""
    return (ledger.where(F.col("item").isNotNull()).groupBy("item")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(F.when(is_valid_key("lpn"), F.col("lpn")), rsd).alias("approx_lpn"),
                 F.approx_count_distinct(F.when(is_valid_key("rma"), F.col("rma")), rsd).alias("approx_rma")))


def keyed_ledger_lookup(requests: DataFrame, ledger: DataFrame, lower=None, upper=None) -> DataFrame:
    """Ledger rows of many requested keys at once, within optional whole-day bounds.

    One equi-join on (key_type, key_value) replaces a query per key; the day
    bounds and the item narrowing are residual filters.
    """
    req = (requests.where(F.col("status") == "pending")
           .select("trace_id", "key_type", trim_ws("key_value").alias("key_value"),
                   F.col("item").alias("req_item")))
    rows = ledger
    day = F.to_date("txn_day")
    if lower is not None:
        rows = rows.where(day >= F.to_date(F.lit(str(lower))))
    if upper is not None:
        rows = rows.where(day <= F.to_date(F.lit(str(upper))))
    idx = unpivot_keys(rows, list(SEED_COLUMN.values()), ["txn_key", "txn_day", "item", "org", "qty"],
                       valid_only=False, type_names={v: k for k, v in SEED_COLUMN.items()})
    hit = req.join(idx, ["key_type", "key_value"])
    hit = hit.where(F.col("req_item").isNull() | (F.col("req_item") == F.col("item")))
    return hit.select("trace_id", "txn_key", "txn_day", "item", "org", "qty")

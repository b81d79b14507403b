"""Jobs over repair orders, their components and the sales-order bridge.

Repair histories are short per serial, but nothing here assumes it: per-serial
work is either a hash aggregate, a window over one serial, or a join on
pre-aggregated sides, and the as-of lookup is a sort-based sweep rather than a
pairwise self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.functions.keys import BLANK, has, is_usable_serial
from sparetrace.functions.sqltext import CLEAN_LEDGER, CURRENT_REPAIRS, usable_serial_sql

# Reference SQL (DuckDB) of the repair jobs, over the raw source tables.
SERIAL_REPAIR_HISTORY_SQL = f"""WITH {CURRENT_REPAIRS},
ps AS (SELECT po, arg_min_null(serial, repair_key) AS serial FROM cur WHERE po IS NOT NULL GROUP BY po),
acted AS (SELECT * FROM cur WHERE repair_action IS NOT NULL AND repair_action <> '{{Blank}}')
SELECT ps.po AS query_po, a.repair_key, a.serial, a.po, a.arrival_date, a.repaired_date, a.receipt_date,
       a.failure_code, a.repair_action
FROM ps JOIN acted a ON (CASE WHEN {usable_serial_sql('ps.serial')} THEN a.serial = ps.serial ELSE a.po = ps.po END)"""

REPAIRS_BY_SERIAL_SQL = f"""WITH {CURRENT_REPAIRS}
SELECT repair_key, row_number() OVER (PARTITION BY serial ORDER BY repaired_date ASC NULLS LAST, repair_key)::INT AS seq,
  item, item_description, serial, vendor_name, repaired_date, po, job, so, po_header, failure_code,
  engineer_comments, supplier_comments, analyst_comments, repair_action
FROM cur WHERE {usable_serial_sql('serial')}"""

COMPONENT_USAGE_SQL = f"""WITH {CURRENT_REPAIRS}, pos AS (SELECT DISTINCT po FROM cur WHERE po IS NOT NULL)
SELECT c.txn_reference, c.component, c.component_description, c.txn_day, c.qty, p.po AS repair_po,
  coalesce(contains(upper(c.component), 'U'), false) OR coalesce(contains(upper(c.txn_reference), 'RECUP'), false) AS used
FROM components c JOIN pos p ON starts_with(c.txn_reference, p.po || '-')"""

PO_FIRST_SO_SQL = """SELECT customer_po, min(so) AS so, count(DISTINCT so)::BIGINT AS n_so
FROM sales_orders WHERE customer_po IS NOT NULL GROUP BY customer_po"""

NEXT_REPAIR_RECEIPT_SQL = f"""WITH {CLEAN_LEDGER}, {CURRENT_REPAIRS},
sos AS (SELECT DISTINCT so FROM clean WHERE contains(so_type, 'REPAIR_SHIPMENT') AND so IS NOT NULL),
sp AS (SELECT so, min(customer_po) AS customer_po FROM sales_orders GROUP BY so),
rc AS (SELECT po, min(receipt_date) AS next_receipt FROM cur WHERE po IS NOT NULL GROUP BY po)
SELECT s.so, sp.customer_po, rc.next_receipt,
  CASE WHEN sp.customer_po IS NULL THEN 'Unfound' WHEN rc.po IS NULL THEN 'on the way for delivery'
       WHEN rc.next_receipt IS NULL THEN 'NONE' ELSE 'received' END AS status
FROM sos s LEFT JOIN sp USING (so) LEFT JOIN rc ON rc.po = sp.customer_po"""

ASOF_LAST_REPAIR_SQL = f"""WITH {CURRENT_REPAIRS},
q AS (SELECT * FROM cur WHERE {usable_serial_sql('serial')} AND arrival_date IS NOT NULL),
cand AS (SELECT q.repair_key AS qk, c.* FROM q JOIN cur c ON c.serial = q.serial AND c.repair_key <> q.repair_key
         AND c.receipt_date IS NOT NULL AND c.receipt_date::DATE < q.arrival_date::DATE
         QUALIFY row_number() OVER (PARTITION BY q.repair_key
                 ORDER BY c.repaired_date DESC NULLS LAST, c.repair_key DESC) = 1),
cc AS (SELECT p.po, count(*)::BIGINT AS n FROM components k JOIN (SELECT DISTINCT po FROM cur) p
       ON starts_with(k.txn_reference, p.po || '-') GROUP BY p.po)
SELECT q.repair_key, q.serial, c.repair_key AS prev_repair_key, c.po AS prev_po,
  c.failure_code AS prev_failure_code, c.repair_action AS prev_repair_action,
  c.vendor_name AS prev_vendor_name, c.repaired_date AS prev_repaired_date,
  CASE WHEN c.repair_key IS NULL THEN NULL ELSE coalesce(cc.n, 0) END::BIGINT AS prev_component_count
FROM q LEFT JOIN cand c ON c.qk = q.repair_key LEFT JOIN cc ON cc.po = c.po"""

REPAIR_SEARCH_WINDOW_SQL = f"""WITH {CURRENT_REPAIRS},
r AS (SELECT repair_key, serial, greatest(arrival_date, repaired_date)::DATE AS d FROM cur
      WHERE {usable_serial_sql('serial')}),
n AS (SELECT *, lead(d) OVER w AS next_d, lag(d) OVER w AS prev_d FROM r
      WINDOW w AS (PARTITION BY serial ORDER BY repair_key))
SELECT repair_key, serial, d, d AS f_lower,
  CASE WHEN d IS NOT NULL AND date_diff('day', d, next_d) > 30 THEN next_d END AS f_upper,
  CASE WHEN d IS NOT NULL AND date_diff('day', prev_d, d) >= 20 THEN prev_d END AS b_lower,
  d AS b_upper FROM n"""



def po_serials(current: DataFrame) -> DataFrame:
    """Serial of each repair PO: the serial of its row with the smallest repair_key."""
    return (current.where(F.col("po").isNotNull()).groupBy("po")
            .agg(F.min_by("serial", "repair_key").alias("serial")))


SERIAL_HISTORY_COLUMNS = ["repair_key", "serial", "po", "arrival_date", "repaired_date",
                          "receipt_date", "failure_code", "repair_action"]


def serial_repair_history(current: DataFrame) -> DataFrame:
    """All repair records of the serial behind every repair PO (or the PO's own rows)."""
    acted = current.where(F.col("repair_action").isNotNull() & (F.col("repair_action") != BLANK))
    acted = acted.select(*SERIAL_HISTORY_COLUMNS)
    ps = po_serials(current)
    by_serial = (ps.where(is_usable_serial("serial")).select(F.col("po").alias("query_po"), "serial")
                 .join(acted, "serial"))
    by_po = (ps.where(~is_usable_serial("serial") | F.col("serial").isNull())
             .select(F.col("po").alias("query_po"))
             .join(acted, F.col("query_po") == F.col("po")))
    cols = ["query_po"] + SERIAL_HISTORY_COLUMNS
    return by_serial.select(*cols).unionByName(by_po.select(*cols))


SERIAL_REPORT_COLUMNS = ["item", "item_description", "serial", "vendor_name", "repaired_date", "po",
                         "job", "so", "po_header", "failure_code", "engineer_comments",
                         "supplier_comments", "analyst_comments", "repair_action"]


def repairs_by_serial(current: DataFrame) -> DataFrame:
    """Each serial's repairs numbered in repaired-date order, with the report columns."""
    w = Window.partitionBy("serial").orderBy(F.col("repaired_date").asc_nulls_last(), "repair_key")
    return (current.where(is_usable_serial("serial"))
            .select("repair_key", F.row_number().over(w).alias("seq"), *SERIAL_REPORT_COLUMNS))


# ------------------------------------------------------------- components

def reference_prefixes(ref: Column) -> Column:
    """Every prefix of a reference that ends just before one of its '-' characters."""
    parts = F.split(ref, "-")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                       lambda i: F.array_join(F.slice(parts, 1, i), "-"))


def component_prefix_rows(components: DataFrame) -> DataFrame:
    """Components with one row per candidate repair PO of their reference."""
    with_n = components.where(F.instr("txn_reference", "-") > 0)
    return with_n.select("*", F.explode(reference_prefixes(F.col("txn_reference"))).alias("repair_po"))


def component_usage(components: DataFrame, current: DataFrame) -> DataFrame:
    """Components attached to their repair PO; ``used`` marks the ones that count.

    ``starts with <po>-`` becomes an equi-join of each reference's prefixes with
    the distinct repair POs, so no pairwise comparison is needed.
    """
    pos = current.where(F.col("po").isNotNull()).select(F.col("po").alias("repair_po")).distinct()
    rows = component_prefix_rows(components).join(pos, "repair_po")
    used = has(F.upper("component"), "U") | has(F.upper("txn_reference"), "RECUP")
    return rows.select("txn_reference", "component", "component_description", "txn_day", "qty",
                       "repair_po", used.alias("used"))


def component_counts(components: DataFrame) -> DataFrame:
    """Number of component rows per candidate repair PO."""
    return (component_prefix_rows(components).groupBy("repair_po")
            .agg(F.count(F.lit(1)).alias("n_components")))


# ------------------------------------------------------------ sales orders

def po_first_so(sales_orders: DataFrame) -> DataFrame:
    """First sales order (binary order) and number of sales orders of each customer PO."""
    so = sales_orders.where(F.col("customer_po").isNotNull())
    return (so.groupBy("customer_po")
            .agg(F.min("so").alias("so"), F.countDistinct("so").alias("n_so")))


def next_repair_receipt(ledger: DataFrame, sales_orders: DataFrame, current: DataFrame) -> DataFrame:
    """For each repair-shipment SO: the repair PO it feeds and that PO's first receipt."""
    sos = (ledger.where(has("so_type", "REPAIR_SHIPMENT") & F.col("so").isNotNull())
           .select("so").distinct())
    so_po = sales_orders.groupBy("so").agg(F.min("customer_po").alias("customer_po"))
    receipts = (current.where(F.col("po").isNotNull()).groupBy("po")
                .agg(F.min("receipt_date").alias("next_receipt"), F.lit(True).alias("_has_repair")))
    out = (sos.join(so_po, "so", "left")
           .join(receipts, F.col("customer_po") == F.col("po"), "left"))
    status = (F.when(F.col("customer_po").isNull(), F.lit("Unfound"))
              .when(F.col("_has_repair").isNull(), F.lit("on the way for delivery"))
              .when(F.col("next_receipt").isNull(), F.lit("NONE"))
              .otherwise(F.lit("received")))
    return out.select("so", "customer_po", "next_receipt", status.alias("status"))


# --------------------------------------------------------- as-of last repair

PREV_FIELDS = ["po", "failure_code", "repair_action", "vendor_name", "repaired_date"]


def _previous_repair_sweep(current: DataFrame) -> DataFrame:
    """Best earlier receipt per repair by one ordered sweep over each serial.

    Events are the repairs' receipts and their arrivals, ordered by day with
    arrivals first on a tie, so a running maximum over the receipts seen so
    far holds exactly the receipts of earlier days.
    """
    rows = current.where(is_usable_serial("serial"))
    cand = F.struct(F.col("repaired_date").alias("rd"), F.col("repair_key").alias("rk"),
                    *[F.col(c).alias(f"p_{c}") for c in PREV_FIELDS])
    receipts = rows.where(F.col("receipt_date").isNotNull()).select(
        "serial", F.to_date("receipt_date").alias("day"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("qkey"), cand.alias("cand"))
    queries = rows.where(F.col("arrival_date").isNotNull()).select(
        "serial", F.to_date("arrival_date").alias("day"), F.lit(0).alias("kind"),
        F.col("repair_key").alias("qkey"), F.lit(None).cast(cand_type(rows)).alias("cand"))
    w = (Window.partitionBy("serial").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = receipts.unionByName(queries).withColumn("best", F.max("cand").over(w))
    return swept.where(F.col("kind") == 0).select(F.col("qkey").alias("repair_key"), "serial", "day", "best")


def cand_type(rows: DataFrame) -> str:
    fields = ", ".join(f"p_{c}: {dict(rows.dtypes)[c]}" for c in PREV_FIELDS)
    return f"struct<rd: timestamp_ntz, rk: bigint, {fields}>"


def asof_last_repair(current: DataFrame, components: DataFrame) -> DataFrame:
    """Same serial's last repair received on a day before this repair arrived.

    The sweep finds the best earlier receipt; when that is the repair itself
    (a receipt recorded before its own arrival) the few such rows are resolved
    exactly by a join restricted to them.
    """
    swept = _previous_repair_sweep(current)
    ok = swept.where(F.col("best").isNull() | (F.col("best.rk") != F.col("repair_key")))
    redo = swept.where(F.col("best.rk") == F.col("repair_key")).select("repair_key", "serial", "day")
    rows = current.where(is_usable_serial("serial") & F.col("receipt_date").isNotNull())
    cand = F.struct(F.col("repaired_date").alias("rd"), F.col("repair_key").alias("rk"),
                    *[F.col(c).alias(f"p_{c}") for c in PREV_FIELDS])
    others = rows.select(F.col("serial"), F.col("repair_key").alias("ck"),
                         F.to_date("receipt_date").alias("rday"), cand.alias("cand"))
    fixed = (redo.join(others, "serial")
             .where((F.col("ck") != F.col("repair_key")) & (F.col("rday") < F.col("day")))
             .groupBy("repair_key", "serial", "day").agg(F.max("cand").alias("best")))
    fixed = redo.join(fixed, ["repair_key", "serial", "day"], "left")
    best = ok.unionByName(fixed.select("repair_key", "serial", "day", "best"))
    counts = component_counts(components)
    out = best.select("repair_key", "serial", F.col("best.rk").alias("prev_repair_key"),
                      *[F.col(f"best.p_{c}").alias(f"prev_{c}") for c in PREV_FIELDS])
    out = out.join(counts, F.col("prev_po") == F.col("repair_po"), "left")
    comp = F.when(F.col("prev_repair_key").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce("n_components", F.lit(0)).cast("bigint"))
    return out.select("repair_key", "serial", "prev_repair_key", "prev_po", "prev_failure_code",
                      "prev_repair_action", "prev_vendor_name", "prev_repaired_date",
                      comp.alias("prev_component_count"))


# ----------------------------------------------------- failure-side lookups

def _failure_keys(failures: DataFrame) -> DataFrame:
    return (failures.where(is_usable_serial("part_serial") & F.col("elf_date").isNotNull())
            .select("part_serial", "elf_date").distinct())


def prior_failure_codes(failures: DataFrame, current: DataFrame) -> DataFrame:
    """Failure codes of the same serial's earlier repairs, for every failure row.

    The lists are built once per distinct (serial, failure date) and joined
    back, so repeated failure rows share the work and stay repeated.
    """
    keys = _failure_keys(failures)
    reps = current.where(F.col("failure_code").isNotNull()).select(
        F.col("serial").alias("part_serial"), "shipment_update_date", "repair_key", "failure_code")
    hits = (keys.join(reps, "part_serial")
            .where(F.to_date("shipment_update_date") < F.col("elf_date"))
            .groupBy("part_serial", "elf_date")
            .agg(F.sort_array(F.collect_list(F.struct("shipment_update_date", "repair_key",
                                                      "failure_code"))).alias("_s")))
    codes = hits.select("part_serial", "elf_date",
                        F.transform("_s", lambda s: s["failure_code"]).alias("codes"))
    rows = failures.where(is_usable_serial("part_serial") & F.col("elf_date").isNotNull())
    out = rows.select("rma", "part_serial", "elf_date").join(codes, ["part_serial", "elf_date"], "left")
    codes_col = F.coalesce("codes", F.array().cast("array<string>"))
    nb = F.size(F.filter(codes_col, lambda c: F.contains(c, F.lit("FOA"))))
    return out.select("rma", "part_serial", codes_col.alias("codes"), nb.cast("int").alias("nb_foa"))


def receipt_bracket(failures: DataFrame, current: DataFrame) -> DataFrame:
    """Last repair receipt before each failure date and first one on or after it."""
    keys = _failure_keys(failures)
    reps = current.where(F.col("receipt_date").isNotNull()).select(
        F.col("serial").alias("part_serial"), F.to_date("receipt_date").alias("rday")).distinct()
    br = (keys.join(reps, "part_serial")
          .groupBy("part_serial", "elf_date")
          .agg(F.max(F.when(F.col("rday") < F.col("elf_date"), F.col("rday"))).alias("lower"),
               F.min(F.when(F.col("rday") >= F.col("elf_date"), F.col("rday"))).alias("upper")))
    rows = failures.where(is_usable_serial("part_serial") & F.col("elf_date").isNotNull())
    return (rows.select("rma", "part_serial", "elf_date")
            .join(br, ["part_serial", "elf_date"], "left")
            .select("rma", "part_serial", "elf_date", "lower", "upper"))


def repair_search_window(current: DataFrame) -> DataFrame:
    """Forward and backward search windows of each repair from its serial's neighbours."""
    rows = current.where(is_usable_serial("serial"))
    d = F.to_date(F.greatest("arrival_date", "repaired_date"))
    w = Window.partitionBy("serial").orderBy("repair_key")
    df = rows.select("repair_key", "serial", d.alias("d"))
    df = df.withColumns({"next_d": F.lead("d").over(w), "prev_d": F.lag("d").over(w)})
    f_upper = F.when(F.datediff("next_d", "d") > 30, F.col("next_d"))
    b_lower = F.when(F.datediff("d", "prev_d") >= 20, F.col("prev_d"))
    return df.select("repair_key", "serial", "d", F.col("d").alias("f_lower"),
                     F.when(F.col("d").isNotNull(), f_upper).alias("f_upper"),
                     F.when(F.col("d").isNotNull(), b_lower).alias("b_lower"),
                     F.col("d").alias("b_upper"))


def label_vendor_totals(failures: DataFrame, current: DataFrame) -> DataFrame:
    """Matched (failure, repair) pairs per failure label and repair vendor.

    Both sides are counted per serial first, so a serial with many failures
    and many repairs contributes one product instead of every pair.
    """
    f = (failures.where(F.col("part_serial").isNotNull())
         .groupBy(F.col("part_serial").alias("serial"), "label").agg(F.count(F.lit(1)).alias("nf")))
    r = (current.where(F.col("serial").isNotNull())
         .groupBy("serial", "vendor_name").agg(F.count(F.lit(1)).alias("nr")))
    return (f.join(r, "serial").groupBy("label", "vendor_name")
            .agg(F.sum(F.col("nf") * F.col("nr")).cast("bigint").alias("n_repairs")))

"""The seven sections of a batch trace and its one-row summary per trace.

History rows are shaped like journey rows (``trace_id`` as the journey key),
so routes, stays, returns and counters reuse the journey reports unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.functions.keys import BLANK, has, is_present, is_usable_serial
from sparetrace.operators import journey_reports as jr
from sparetrace.operators.ledger import field_returns, movement_narrative
from sparetrace.operators.repairs import (SERIAL_REPORT_COLUMNS, component_counts, component_usage,
                                          next_repair_receipt)
from sparetrace.operators.trace import as_journeys, history_rows, part_logs


def trace_rows(result: dict, ledger: DataFrame) -> DataFrame:
    return history_rows(result["history"], ledger)


def trace_repairs(log: DataFrame, current: DataFrame) -> DataFrame:
    """Report rows of each trace's repair log (trace_id, repair_key), in repaired-date order."""
    w = Window.partitionBy("trace_id").orderBy(F.col("repaired_date").asc_nulls_last(), "repair_key")
    return log.join(current, "repair_key").select("trace_id", "repair_key", F.row_number().over(w).alias("seq"),
                                                  *SERIAL_REPORT_COLUMNS, "vendor_site", "receipt_date")


def sections(result: dict, ledger: DataFrame, current: DataFrame, components: DataFrame,
             sales_orders: DataFrame) -> dict[str, DataFrame]:
    """history, returns, narrative, repairs, components, warnings and summary of every trace."""
    hist = trace_rows(result, ledger)
    keys = hist.select("trace_id", "txn_key")
    traced_ledger = ledger.join(keys.select("txn_key").distinct(), "txn_key", "left_semi")
    returns = field_returns(traced_ledger).join(keys, "txn_key")
    narrative = movement_narrative(traced_ledger).join(keys, "txn_key")
    repairs = trace_repairs(result["repairs"], current)
    comps = (component_usage(components, current)
             .join(repairs.select("trace_id", F.col("po").alias("repair_po")).distinct(), "repair_po"))
    summary = trace_summary(result, hist, ledger, current, components, sales_orders, repairs)
    return {"history": hist, "returns": returns, "narrative": narrative, "repairs": repairs,
            "components": comps, "warnings": result["warnings"], "summary": summary}


def last_position(hist: DataFrame, plan: DataFrame, ledger: DataFrame, sales_orders: DataFrame,
                  current: DataFrame) -> DataFrame:
    """Last known position of forward and around traces.

    The newest (day, txn_key) row whose locator is not blank decides: a repair
    shipment points to the repair PO and its next receipt, a repair PO row to
    its org and PO, any other row to its org and first usable key.
    """
    dirs = plan.where(F.col("direction").isin("F", "A")).select("trace_id")
    rows = hist.join(dirs, "trace_id", "left_semi").where(~F.col("locator").eqNullSafe(F.lit(BLANK)))
    cols = ["org", "so", "po", "lpn", "rma", "sopo", "so_type", "po_type", "locator", "subinventory",
            "pole", "txn_day"]
    last = (rows.groupBy("trace_id")
            .agg(F.max_by(F.struct(*cols), F.struct(F.to_date("txn_day"), F.col("txn_key"))).alias("r"))
            .select("trace_id", "r.*"))
    nxt = next_repair_receipt(ledger, sales_orders, current).select("so", "customer_po", "next_receipt")
    last = last.join(nxt, "so", "left")

    def usable(c):
        return F.when(F.col(c).isNotNull() & ~has(c, "{"), F.col(c))

    shipping = has("so_type", "REPAIR_SHIPMENT")
    repair_po = has("po_type", "REPAIR")
    first_key_type = F.coalesce(*[F.when(usable(c).isNotNull(), F.lit(c)) for c in ("lpn", "rma", "sopo", "so")])
    first_key = F.coalesce(*[usable(c) for c in ("lpn", "rma", "sopo", "so")])
    return last.select(
        "trace_id",
        F.when(shipping, F.lit("repair centre")).otherwise(F.col("org")).alias("last_location"),
        F.when(shipping, F.lit("po")).when(repair_po, F.lit("po")).otherwise(first_key_type).alias("next_key_type"),
        F.when(shipping, F.col("customer_po")).when(repair_po, F.col("po")).otherwise(first_key).alias("next_key_value"),
        F.when(shipping, F.col("next_receipt")).otherwise(F.col("txn_day")).alias("since"),
        "locator", "subinventory", "pole")


LAST_REPAIR_FIELDS = ["po", "failure_code", "repair_action", "vendor_name", "vendor_site", "repaired_date",
                      "engineer_comments", "supplier_comments", "analyst_comments"]


def last_repair(repairs: DataFrame, plan: DataFrame, components: DataFrame) -> DataFrame:
    """Last repair of the trace's serial received strictly before the trace's start day."""
    r = repairs.join(plan.select("trace_id", "seed_day"), "trace_id")
    r = r.where(F.to_date("receipt_date") < F.col("seed_day"))
    best = (r.groupBy("trace_id")
            .agg(F.max_by(F.struct(*LAST_REPAIR_FIELDS), F.struct("repaired_date", "repair_key")).alias("b"))
            .select("trace_id", *[F.col(f"b.{c}").alias(f"last_{c}") for c in LAST_REPAIR_FIELDS]))
    counts = component_counts(components).select(F.col("repair_po").alias("last_po"),
                                                  F.col("n_components").alias("last_component_count"))
    best = best.join(counts, "last_po", "left")
    return best.withColumnsRenamed({"last_po": "last_repair_po", "last_repaired_date": "last_repair_date"})


SUMMARY_COLUMNS = [
    "trace_id", "status", "input_key", "key_value", "direction", "grouped_shipment", "serial", "part_status",
    "customer_country", "customer_pole", "route", "n_warehouses", "n_returns", "n_surplus", "n_poles",
    "repair_qty", "last_repair_po", "last_failure_code", "last_repair_action", "last_component_count",
    "last_vendor_name", "last_vendor_site", "last_repair_date", "last_engineer_comments",
    "last_supplier_comments", "last_analyst_comments", "last_location", "next_key_type", "next_key_value",
    "since", "locator", "subinventory", "pole"]


def rows_from_start(hist: DataFrame, plan: DataFrame) -> DataFrame:
    """History rows on the asked side of a trace's start row: from it on (forward), else up to it.

    The start row is the second newest seed row, or the only one.
    """
    newest = Window.partitionBy("trace_id").orderBy(F.desc("txn_key"))
    seeds = hist.where(F.col("step") == -1).select("trace_id", "txn_key")
    start = (seeds.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= 2)
             .groupBy("trace_id").agg(F.min("txn_key").alias("_start")))
    rows = hist.join(start, "trace_id").join(plan.select("trace_id", "direction"), "trace_id")
    ahead = F.when(F.col("direction") == "F", F.col("txn_key") >= F.col("_start")).otherwise(
        F.col("txn_key") <= F.col("_start"))
    return rows.where(ahead).select(*hist.columns)


def stored_trace_lists(repairs: DataFrame, returns: DataFrame, traces: DataFrame) -> DataFrame:
    """Repair vendors and sites, and the engineers, systems and carriers of the returns, of each trace.

    Repairs are read in order of the repaired date, returns from the newest on.
    Missing values are skipped and repeats kept; a trace without values has empty lists.
    """
    def listed(columns: dict[str, str], order: list, newest_first: bool):
        lists = [F.sort_array(F.collect_list(F.when(is_present(c), F.struct(*order, F.col(c).alias("v")))),
                              asc=not newest_first).alias(name) for name, c in columns.items()]
        return lists, list(columns)

    by_date = [F.col("repaired_date").isNull().alias("undated"), F.col("repaired_date"), F.col("repair_key")]
    rep_lists, rep_names = listed({"vendors": "vendor_name", "sites": "vendor_site"}, by_date, False)
    ret_lists, ret_names = listed({"engineers": "engineer_id", "systems": "system_id", "carriers": "carrier"},
                                  [F.col("txn_key")], True)
    out = (traces.select("trace_id").join(repairs.groupBy("trace_id").agg(*rep_lists), "trace_id", "left")
           .join(returns.groupBy("trace_id").agg(*ret_lists), "trace_id", "left"))
    empty = F.array().cast("array<string>")
    return out.select("trace_id", *[F.coalesce(F.transform(n, lambda s: s["v"]), empty).alias(n)
                                    for n in rep_names + ret_names])


def trace_summary(result: dict, hist: DataFrame, ledger: DataFrame, current: DataFrame,
                  components: DataFrame, sales_orders: DataFrame, repairs: DataFrame) -> DataFrame:
    """One typed wide row per trace request."""
    plan = result["plan"]
    jl = as_journeys(hist)
    returns = field_returns(ledger.join(hist.select("txn_key").distinct(), "txn_key", "left_semi"))
    route = jr.journey_route(as_journeys(rows_from_start(hist, plan))).select(F.col("journey_id").alias("trace_id"),
                                        F.col("route_text").alias("route"), "n_warehouses", "n_poles")
    status = jr.part_status(jl, returns).select(F.col("journey_id").alias("trace_id"), "part_status",
                                                F.col("country").alias("customer_country"),
                                                F.col("pole").alias("customer_pole"))
    counts = jr.journey_returns(jl, returns).groupBy(F.col("journey_id").alias("trace_id")).agg(
        F.count(F.lit(1)).alias("n_returns"), F.count_if(F.col("status") == "GOOD").alias("n_surplus"))
    rep = repairs.groupBy("trace_id").agg(F.count(F.lit(1)).alias("repair_qty"),
                                          F.min_by("serial", F.when(is_usable_serial("serial"), F.col("repair_key")))
                                          .alias("serial"))
    grouped = result["warnings"].select("trace_id").distinct().withColumn("grouped_shipment", F.lit(True))
    out = (plan.join(route, "trace_id", "left").join(status, "trace_id", "left")
           .join(counts, "trace_id", "left").join(rep, "trace_id", "left").join(grouped, "trace_id", "left")
           .join(last_repair(repairs, plan, components), "trace_id", "left")
           .join(last_position(hist, plan, ledger, sales_orders, current), "trace_id", "left"))
    out = out.withColumns({
        "input_key": F.col("key_type"),
        "grouped_shipment": F.coalesce("grouped_shipment", F.lit(False)),
        "n_returns": F.coalesce("n_returns", F.lit(0)).cast("bigint"),
        "n_surplus": F.coalesce("n_surplus", F.lit(0)).cast("bigint"),
        "repair_qty": F.coalesce("repair_qty", F.lit(0)).cast("bigint"),
        "n_warehouses": F.coalesce("n_warehouses", F.lit(0)),
        "n_poles": F.coalesce("n_poles", F.lit(0)),
    })
    return out.select(*SUMMARY_COLUMNS)


def summary_to_rows(summary: DataFrame) -> DataFrame:
    """Wide summary to (trace_id, field, value) rows, values as text."""
    fields = [c for c in summary.columns if c != "trace_id"]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in fields)
    return summary.selectExpr("trace_id", f"stack({len(fields)}, {stack}) as (field, value)")


def rows_to_summary(rows: DataFrame, template: DataFrame) -> DataFrame:
    """Name/value rows back to the typed wide summary (types taken from ``template``)."""
    fields = [f for f in template.schema.fields if f.name != "trace_id"]
    wide = rows.groupBy("trace_id").pivot("field", [f.name for f in fields]).agg(F.first("value"))
    return wide.select("trace_id", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def seed_lag(hist: DataFrame) -> DataFrame:
    """Days from the oldest first-hop row to the oldest seed row (0 when either is missing)."""
    agg = hist.groupBy("trace_id").agg(
        F.min(F.when(F.col("step") == -1, F.to_date("txn_day"))).alias("seed_day"),
        F.min(F.when(F.col("step") == 0, F.to_date("txn_day"))).alias("hop_day"))
    lag = F.coalesce(F.datediff("seed_day", "hop_day"), F.lit(0))
    return agg.select("trace_id", "seed_day", "hop_day", lag.cast("int").alias("seed_lag_days"))


def repair_discovery(hist: DataFrame, current: DataFrame) -> DataFrame:
    """Newest repair-PO row of each trace whose PO has repair records, with the repair log behind it.

    The log is that of the PO's serial; a PO without a usable serial has its own repairs.
    """
    pos, logs = part_logs(current)
    rows = hist.where(F.upper("po_type") == "REPAIR").join(pos, "po")
    newest = rows.groupBy("trace_id").agg(F.max_by(F.struct("po", "log_id"), "txn_key").alias("r"),
                                          F.max("txn_key").alias("txn_key")).select("trace_id", "txn_key", "r.*")
    log = newest.join(logs.select("log_id", "repair_key"), "log_id").join(
        current.select("repair_key", "serial", F.col("po").alias("log_po"), "repaired_date", "failure_code",
                       "repair_action"), "repair_key")
    return log.select("trace_id", "txn_key", "po", "serial", "repair_key", "log_po", "repaired_date",
                      "failure_code", "repair_action")

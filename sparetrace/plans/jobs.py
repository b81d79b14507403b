"""Ledger, repair and journey jobs over a folder of source tables.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet file
per source table, and returns a lazy DataFrame.  Jobs that also persist a
table have a ``run_*`` companion in the matching operator module or here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparetrace.operators import dimensions, failure_reports, ingest, journey_reports as jr, ledger, repairs
from sparetrace.plans.context import Dataset
from sparetrace.session import checkpointed
from sparetrace.sources import storage
from sparetrace.sources.sinks import write_table


# ------------------------------------------------------------------ ingest

def ingest_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean ledger: valid rows, one per txn_key, 40 columns unchanged."""
    return ingest.ingest_ledger(Dataset(spark, root).raw("ledger"))[0]


def run_ingest_ledger(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the clean ledger partitioned by month, and the quarantine; reruns overwrite."""
    clean, quarantine = ingest.ingest_ledger(Dataset(spark, root).raw("ledger"))
    return {
        "ledger": write_table(ingest.with_month(clean), f"{out_dir}/ledger",
                              partition_by=["txn_month"], cluster_by=["txn_key"]),
        "quarantine": write_table(quarantine, f"{out_dir}/ledger_quarantine"),
    }


def ingest_repairs_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_repairs(Dataset(spark, root).raw("repairs"))[0]


def run_ingest_repairs(spark: SparkSession, root: str, history_dir: str) -> str:
    """Append new repair versions to the history table; versions already there are skipped.

    Rejected rows of every batch stay in the quarantine beside it.
    """
    history, quarantine = ingest.ingest_repairs(Dataset(spark, root).raw("repairs"))
    if storage.exists(spark, history_dir):
        seen = spark.read.parquet(history_dir).select("repair_key", "extract_ts")
        # Materialise the new versions before appending to the folder they were compared with.
        history = history.join(seen, ["repair_key", "extract_ts"], "left_anti")
        history = checkpointed(history)
    write_table(history, history_dir, mode="append")
    rejected_dir = f"{history_dir}_quarantine"
    if storage.exists(spark, rejected_dir):
        quarantine = checkpointed(quarantine.exceptAll(spark.read.parquet(rejected_dir)))
    write_table(quarantine, rejected_dir, mode="append")
    return history_dir


def merge_repair_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.current_repairs(Dataset(spark, root).raw("repairs"))


def ingest_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return Dataset(spark, root).failures()


def ingest_declarations_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_declarations(Dataset(spark, root).raw("declarations"))[0]


def extract_item_scope_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return ingest.extract_item_scope(ds.ledger(), ds.raw("failures"), ds.repairs_history())[0]


def load_trace_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_trace_requests(Dataset(spark, root).raw("trace_requests"))


def seed_item_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return ingest.seed_item_resolution(ds.raw("trace_requests"), ds.ledger())


# ------------------------------------------------------------------ ledger

def valid_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.valid_keys(Dataset(spark, root).ledger())


def same_prime_filter_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return ledger.same_prime_filter(ds.ledger(), ds.raw("item_master"))


def grouped_shipment_check_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.grouped_shipment_check(Dataset(spark, root).ledger())


def field_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return Dataset(spark, root).returns()


def movement_cases_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.movement_cases(Dataset(spark, root).ledger())


def movement_narrative_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.movement_narrative(Dataset(spark, root).ledger())


def ledger_content_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ledger_content_dedup(Dataset(spark, root).ledger())


def part_number_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.part_number_profile(Dataset(spark, root).ledger())


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.null_profile(Dataset(spark, root).raw("ledger"))


def approx_item_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger.approx_item_profile(Dataset(spark, root).ledger())


def keyed_ledger_lookup_job(spark: SparkSession, root: str, lower=None, upper=None) -> DataFrame:
    ds = Dataset(spark, root)
    return ledger.keyed_ledger_lookup(ingest.load_trace_requests(ds.raw("trace_requests")), ds.ledger(),
                                      lower, upper)


# ----------------------------------------------------------------- repairs

def serial_repair_history_job(spark: SparkSession, root: str) -> DataFrame:
    return repairs.serial_repair_history(Dataset(spark, root).current_repairs())


def repairs_by_serial_job(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repairs_by_serial(Dataset(spark, root).current_repairs())


def component_usage_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return repairs.component_usage(ds.raw("components"), ds.current_repairs())


def po_first_so_job(spark: SparkSession, root: str) -> DataFrame:
    return repairs.po_first_so(Dataset(spark, root).raw("sales_orders"))


def next_repair_receipt_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return repairs.next_repair_receipt(ds.ledger(), ds.raw("sales_orders"), ds.current_repairs())


def asof_last_repair_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return repairs.asof_last_repair(ds.current_repairs(), ds.raw("components"))


def prior_failure_codes_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return repairs.prior_failure_codes(ds.failures(), ds.current_repairs())


def receipt_bracket_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return repairs.receipt_bracket(ds.failures(), ds.current_repairs())


def repair_search_window_job(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repair_search_window(Dataset(spark, root).current_repairs())


def label_vendor_totals_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return repairs.label_vendor_totals(ds.failures(), ds.current_repairs())


# -------------------------------------------------------------- dimensions

def org_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return dimensions.org_coordinates(ds.raw("orgs"), ds.raw("places"))


def failure_families(failures: DataFrame) -> DataFrame:
    """One typed family list per product family: its failed part numbers, comma separated."""
    return (failures.where(F.col("family_name").isNotNull()).groupBy("family_name")
            .agg(F.concat_ws(", ", F.array_sort(F.collect_set("part_no"))).alias("family_text")))


def item_family_expansion_job(spark: SparkSession, root: str, family_text: str | None = None) -> DataFrame:
    """Expand a typed item list; without one, every failure family's part list is expanded."""
    ds = Dataset(spark, root)
    fam = (dimensions.family_frame(spark, family_text) if family_text is not None
           else failure_families(ds.failures()))
    return dimensions.item_family_expansion(fam, ds.raw("item_master"))


def recent_failure_declarations_job(spark: SparkSession, root: str, family_text: str | None = None,
                                    as_of=None, nd: int = 90) -> DataFrame:
    """Recent FOA/FOI declarations; defaults: all failure families, the newest declaration as now."""
    ds = Dataset(spark, root)
    decl = ds.raw("declarations")
    fam = (dimensions.family_frame(spark, family_text) if family_text is not None
           else failure_families(ds.failures()))
    items = dimensions.expand_family_items(fam)
    as_of_col = decl.select(F.max("declaration_date")).scalar() if as_of is None else as_of
    return dimensions.recent_failure_declarations(decl, ds.raw("places"), ds.raw("item_master"),
                                                  ds.raw("systems"), items, as_of_col, nd)


# ---------------------------------------------------------------- journeys

def ledger_key_components_job(spark: SparkSession, root: str) -> DataFrame:
    return Dataset(spark, root).journeys()


def _coords(ds: Dataset) -> DataFrame:
    return dimensions.org_coordinates(ds.raw("orgs"), ds.raw("places"))


def journey_route_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.journey_route(Dataset(spark, root).journey_ledger())


def route_positions_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.route_positions(ds.journey_ledger(), _coords(ds))


def leg_distances_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.leg_distances(ds.journey_ledger(), _coords(ds))


def consumption_split_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.consumption_split(ds.journey_ledger(), _coords(ds))


def warehouse_stays_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.warehouse_stays(Dataset(spark, root).journey_ledger())


def warehouse_dwell_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.warehouse_dwell(Dataset(spark, root).journey_ledger())


def dwell_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.dwell_pivot(Dataset(spark, root).journey_ledger())


def dwell_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.dwell_extremes(Dataset(spark, root).journey_ledger())


def journey_counters_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.journey_counters(ds.journey_ledger(), ds.returns(), ds.current_repairs())


def journey_attribute_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.journey_attribute_lists(Dataset(spark, root).journey_ledger())


def attribute_count_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.attribute_count_pivot(Dataset(spark, root).journey_ledger())


def part_status_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.part_status(ds.journey_ledger(), ds.returns())


def system_age_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.system_age(Dataset(spark, root).journey_ledger())


def part_birth_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.part_birth(Dataset(spark, root).journey_ledger())


def engineer_experience_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.engineer_experience(ds.journey_ledger(), ds.returns(), ds.raw("engineers"))


def rma_po_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.rma_po_bridge(Dataset(spark, root).journey_ledger())


def key_contiguity_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return jr.key_contiguity_violations(Dataset(spark, root).journey_ledger())


def return_sequence_audit_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return jr.return_sequence_audit(ds.journey_ledger(), ds.returns())


def part_age_at_failure_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    jl = ds.journey_ledger()
    return jr.part_age_at_failure(ds.failures(), jl, jr.part_birth(jl))


def item_journey_summary_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    jl = ds.journey_ledger()
    return jr.item_journey_summary(jl, jr.part_status(jl, ds.returns()), jr.warehouse_dwell(jl),
                                   jr.consumption_split(jl, _coords(ds)))


def foa_route_dwell_job(spark: SparkSession, root: str) -> DataFrame:
    """For each part that failed on arrival: its route and the location where it waited longest.

    FOA failures are matched to the journeys holding their RMA; only those
    journeys are sequenced, so the windows run over the FOA subset.
    """
    from sparetrace.functions.keys import is_valid_key
    ds = Dataset(spark, root)
    foa = ds.failures().where(F.col("label") == "FOA").select("rma").distinct()
    jl = ds.journey_ledger()
    holders = (jl.where(is_valid_key("rma")).select("rma", "journey_id").distinct()
               .join(foa, "rma", "left_semi"))
    foa_jl = jl.join(holders.select("journey_id").distinct(), "journey_id", "left_semi")
    route = jr.journey_route(foa_jl).select("journey_id", "route_text", "n_stops", "n_warehouses")
    longest = jr.dwell_extremes(foa_jl).select("journey_id", "max_org", "max_days")
    return (holders.join(route, "journey_id").join(longest, "journey_id", "left")
            .select("rma", "journey_id", "route_text", "n_stops", "n_warehouses", "max_org", "max_days"))


# ------------------------------------------------------------------ writers

def run_ingest_declarations(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the declarations table and its quarantine."""
    clean, quarantine = ingest.ingest_declarations(Dataset(spark, root).raw("declarations"))
    return {"declarations": write_table(clean, f"{out_dir}/declarations", cluster_by=["request_number"]),
            "quarantine": write_table(quarantine, f"{out_dir}/declarations_quarantine")}


def run_ingest_failures(spark: SparkSession, root: str, out_dir: str) -> str:
    return write_table(Dataset(spark, root).failures(), f"{out_dir}/failures")


def run_merge_repair_updates(spark: SparkSession, batch_root: str, table_dir: str) -> str:
    """Upsert a repairs extract into the current-state table; each state is a new snapshot folder.

    Snapshots are numbered; the newest complete one is the current table, so a
    failed merge leaves the previous state readable and a replayed batch
    produces the same state.
    """
    snapshots = sorted(d for d in storage.list_children(spark, table_dir)
                       if d.startswith("snapshot_") and storage.is_complete(spark, f"{table_dir}/{d}"))
    current = spark.read.parquet(f"{table_dir}/{snapshots[-1]}") if snapshots else None
    nxt = int(snapshots[-1].split("_")[1]) + 1 if snapshots else 0
    merged = ingest.merge_repair_updates(current, Dataset(spark, batch_root).raw("repairs"))
    return write_table(merged, f"{table_dir}/snapshot_{nxt:06d}", cluster_by=["repair_key"])


def run_extract_item_scope(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the in-scope ledger rows and, alongside, the in-scope repair rows."""
    ds = Dataset(spark, root)
    rows, reps = ingest.extract_item_scope(ds.ledger(), ds.raw("failures"), ds.repairs_history())
    return {"ledger": write_table(ingest.with_month(rows), f"{out_dir}/scope_ledger", partition_by=["txn_month"]),
            "repairs": write_table(reps, f"{out_dir}/scope_repairs")}


def run_ledger_key_components(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the journey assignment table for reuse by other pipelines."""
    return write_table(Dataset(spark, root).journeys(), f"{out_dir}/journeys", cluster_by=["journey_id"])


# --------------------------------------------------------- failures on arrival

def failure_source_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per RMA: what the declarations, the ledger and the failure export say about a failure on arrival."""
    ds = Dataset(spark, root)
    return failure_reports.failure_source_reconciliation(ds.raw("declarations"), ds.returns(), ds.failures())


def foa_exposure_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Failure-on-arrival rate per repair vendor, vendor site, carrier and stock location met before the return."""
    ds = Dataset(spark, root)
    return failure_reports.foa_exposure_rates(ds.journey_ledger(), ds.returns())


def component_failure_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which components fitted in repairs go with parts that fail on arrival afterwards."""
    ds = Dataset(spark, root)
    current = ds.current_repairs()
    return failure_reports.component_failure_rates(repairs.component_usage(ds.raw("components"), current), current,
                                                   ds.journey_ledger(), ds.returns())

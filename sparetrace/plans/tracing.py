"""Trace jobs and the trace-based feature pipeline over a folder of source tables.

Requests come from ``trace_requests`` (user requests), from failures labelled
FOA (RMAs traced backward) or from the repair POs that followed the other
failures (traced forward).  Traces run once per dataset and request set; the
seven sections are derived from the stored history.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparetrace.functions.keys import has, is_usable_serial, is_valid_key
from sparetrace.operators import dimensions, failure_prep as fp, ingest, journey_reports as jr, ml
from sparetrace.operators import repairs as rp
from sparetrace.operators import trace, trace_reports as tr
from sparetrace.operators.ledger import field_returns
from sparetrace.plans.context import Dataset
from sparetrace.session import checkpoint_dir, checkpointed, shared_dir
from sparetrace.sources import storage, trace_store
from sparetrace.sources.readers import read_seed_list
from sparetrace.sources.sinks import write_sections, write_table

def user_requests(ds: Dataset) -> DataFrame:
    """Pending, de-duplicated user requests."""
    loaded = ingest.load_trace_requests(ds.raw("trace_requests"))
    return loaded.where(F.col("status") == "pending").select("trace_id", "key_type", "key_value",
                                                             "direction", "item")


def numbered_requests(keys: DataFrame) -> DataFrame:
    """Requests for distinct keys with their direction; ids are fixed by materialising the numbered table."""
    distinct = keys.where(F.col("key_value").isNotNull()).distinct()
    return checkpointed(distinct.withColumns({"trace_id": F.monotonically_increasing_id(),
                                              "item": F.lit(None).cast("string")}))


def bridged_repairs(ds: Dataset) -> DataFrame:
    """(rma, key_type, key_value): the repair PO, else the repair job, that followed each non-FOA failure's RMA."""
    rest = ds.failures().where(~F.col("label").eqNullSafe("FOA")).select("rma").distinct()
    bridge = jr.rma_po_bridge(ds.journey_ledger()).where(F.col("bridge").isNotNull())
    kind = F.when(F.col("source") == "po", "repair").otherwise("job")
    return bridge.join(rest, "rma", "left_semi").select("rma", kind.alias("key_type"),
                                                        F.col("bridge").alias("key_value")).distinct()


def cohort_requests(ds: Dataset) -> DataFrame:
    """Both training cohorts: RMAs of failures on arrival backward, repairs after the other failures forward."""
    foa = ds.failures().where(F.col("label") == "FOA").select(
        F.lit("rma").alias("key_type"), F.col("rma").alias("key_value"), F.lit("B").alias("direction"),
        F.lit("FOA").alias("cohort"))
    rest = bridged_repairs(ds).select("key_type", "key_value", F.lit("F").alias("direction"), F.lit("rest").alias("cohort"))
    return numbered_requests(foa.unionByName(rest))


def run_requests(ds: Dataset, requests: DataFrame, work_dir: str | None = None, max_rounds: int | None = None) -> dict:
    """Trace requests with the tables that all traces of the dataset share."""
    return trace.run_trace(ds.spark, requests, ds.ledger(), ds.current_repairs(), work_dir, max_rounds,
                           ds.raw("sales_orders"), ds.trace_tables())


_RUNS: dict = {}


def traced(spark: SparkSession, root: str, which: str, requests_fn, work_dir: str | None = None,
           max_rounds: int | None = None) -> dict:
    """Run (once per session, dataset and request set) the trace and derive its sections."""
    ds = Dataset(spark, root)
    key = (spark.sparkContext.applicationId, ds.version, which)
    if key not in _RUNS or work_dir is not None:
        requests = requests_fn(ds)
        result = run_requests(ds, requests, work_dir, max_rounds)
        # The history rows feed every section and feature: materialise them once.
        result["history"] = result["history"].checkpoint()
        result["sections"] = tr.sections(result, ds.ledger(), ds.current_repairs(), ds.raw("components"),
                                         ds.raw("sales_orders"))
        result["sections"]["history"] = result["sections"]["history"].checkpoint()
        result["requests"] = requests
        if work_dir is not None:
            return result
        _RUNS[key] = result
    return _RUNS[key]


def cohort_sections(spark: SparkSession, root: str, cohort: str) -> dict[str, DataFrame]:
    """The trace sections of one training cohort; both are traced in one run."""
    result = traced(spark, root, "cohorts", cohort_requests)
    own = result["requests"].where(F.col("cohort") == cohort).select("trace_id")
    return {name: df.join(own, "trace_id", "left_semi") for name, df in result["sections"].items()}


def run_trace_batch(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Trace the user requests and write the seven sections, clustered by trace_id."""
    return write_sections(traced(spark, root, "user", user_requests)["sections"], out_dir)


def store_of(spark: SparkSession, root: str) -> str:
    """Where the traces of a folder's requests are stored, whatever state its tables are in."""
    return f"{shared_dir(spark)}/sparetrace-traces-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:16]}"


def trace_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Trace the user requests and store the seven sections; returns the stored summary."""
    result = traced(spark, root, "user", user_requests)
    store = store_of(spark, root)
    if "batch" not in result:
        result["batch"] = trace_store.save(store, result["sections"], result["requests"])
    return trace_store.read_batch(spark, store, result["batch"], "summary")


def stored_trace_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Attribute lists of the stored traces; only requests that no earlier batch holds are traced."""
    store = store_of(spark, root)
    requests = user_requests(Dataset(spark, root))
    stored = trace_store.stored_traces(spark, store)
    same = [requests[c].eqNullSafe(stored[c]) for c in ["trace_id", *trace_store.ASKED]]
    missing = requests.join(stored, same, "left_anti")
    if not missing.isEmpty():
        missing = checkpointed(missing)
        new = traced(spark, root, f"unstored-{uuid.uuid4().hex}", lambda _ds: missing)
        trace_store.save(store, new["sections"], missing)
    traces = (trace_store.stored_traces(spark, store).where("has_history")
              .join(requests, "trace_id", "left_semi"))
    return tr.stored_trace_lists(trace_store.read_section(spark, store, "repairs"),
                                 trace_store.read_section(spark, store, "returns"), traces)


def trace_batch_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Trace interrupted after its first round, then resumed from the stored rounds."""
    work = f"{checkpoint_dir(spark)}/sparetrace-trace-resume-{uuid.uuid4().hex}"
    ds = Dataset(spark, root)
    requests = user_requests(ds).checkpoint()
    run_requests(ds, requests, work, max_rounds=1)
    result = traced(spark, root, "user-resume", lambda _ds: requests, work_dir=work)
    return result["sections"]["summary"]


def trace_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return trace_batch_job(spark, root)


def summary_unpivot_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.summary_to_rows(trace_batch_job(spark, root))


def last_position_job(spark: SparkSession, root: str) -> DataFrame:
    s = trace_batch_job(spark, root)
    return s.where(F.col("direction").isin("F", "A")).select(
        "trace_id", "key_value", "direction", "last_location", "next_key_type", "next_key_value", "since",
        "locator", "subinventory", "pole")


def seed_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """The first hop is complete after one round, and later rounds never change it."""
    ds = Dataset(spark, root)
    result = run_requests(ds, user_requests(ds), max_rounds=1)
    return tr.seed_lag(trace.history_rows(result["history"], ds.ledger()))


def repair_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    hist = traced(spark, root, "user", user_requests)["sections"]["history"]
    return tr.repair_discovery(hist, ds.current_repairs())


def trace_foa_returns_backward_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_sections(spark, root, "FOA")["summary"]


def trace_repair_pos_forward_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_sections(spark, root, "rest")["summary"]


def run_cohort_traces(spark: SparkSession, root: str, out_dir: str) -> dict[str, dict[str, str]]:
    """Write the seven sections of both cohorts' traces for feature building."""
    return {name: write_sections(cohort_sections(spark, root, cohort), f"{out_dir}/{name}")
            for name, cohort in (("foa", "FOA"), ("repair", "rest"))}


def failure_followup_report_job(spark: SparkSession, root: str, nd: int = 90) -> DataFrame:
    """Recent FOA/FOI declarations, each with the summary of an around trace of its RMA."""
    from sparetrace.plans.jobs import recent_failure_declarations_job
    decl = recent_failure_declarations_job(spark, root, nd=nd)

    def requests(ds):
        return numbered_requests(decl.select(F.lit("rma").alias("key_type"), F.col("rma").alias("key_value"),
                                             F.lit("A").alias("direction")))
    summary = traced(spark, root, f"followup-{nd}", requests)["sections"]["summary"]
    s = summary.select(F.col("key_value").alias("rma"), *[F.col(c).alias(f"trace_{c}") for c in
                       ("trace_id", "status", "part_status", "route", "n_returns", "repair_qty",
                        "last_repair_po", "last_location")])
    return decl.join(s, "rma", "left")


# ----------------------------------------------------------------- features

def trace_features(spark: SparkSession, root: str, result: dict) -> DataFrame:
    """One feature row per trace: counters, route, distances, dwell extremes, ages, experience, counts."""
    if "features" in result:
        return result["features"]
    ds = Dataset(spark, root)
    sec = result["sections"]
    jl = trace.as_journeys(sec["history"])
    returns = field_returns(ds.ledger().join(jl.select("txn_key").distinct(), "txn_key", "left_semi"))
    coords = dimensions.org_coordinates(ds.raw("orgs"), ds.raw("places"))
    counters = jr.journey_counters(jl, returns, ds.current_repairs()).drop("n_repairs")
    reps = sec["repairs"].groupBy(F.col("trace_id").alias("journey_id")).agg(
        F.count(F.lit(1)).alias("n_repairs"))
    parts = [counters, reps,
             jr.journey_route(jl).select("journey_id", "route_text", "n_warehouses", "n_poles"),
             jr.consumption_split(jl, coords), jr.dwell_extremes(jl), jr.system_age(jl), jr.part_birth(jl),
             jr.engineer_experience(jl, returns, ds.raw("engineers")).select("journey_id", "mean_experience"),
             jr.attribute_count_pivot(jl), jr.part_status(jl, returns).select("journey_id", "part_status")]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "journey_id", "left")
    out = out.withColumn("n_repairs", F.coalesce("n_repairs", F.lit(0)).cast("bigint"))
    req = result["requests"].withColumnRenamed("trace_id", "journey_id").drop("direction", "item")
    result["features"] = out.join(req, "journey_id").withColumnRenamed("journey_id", "trace_id").checkpoint()
    return result["features"]


def _prior_foa(ds: Dataset) -> DataFrame:
    codes = rp.prior_failure_codes(ds.failures(), ds.current_repairs())
    return codes.groupBy("rma").agg(F.max("nb_foa").alias("nb_foa"))


#: What a failure tells of a part besides its traced history.
PART_ATTRIBUTES = ["part_item_type", "part_description", "family_name", "product_group", "product_identifier", "region",
                   "sub_region", "program_flag", "close_month"]
FAILURE_ATTRIBUTES = ["rma", "label", "elf_days", "elf_date", "asset_install_date", "part_no", "supplier_site",
                      *PART_ATTRIBUTES]


def _with_failures(ds: Dataset, feats: DataFrame, link: DataFrame) -> DataFrame:
    """Attach failure rows (every match kept) through ``link`` (key_type, key_value, rma).

    Traces without a route, or whose route starts in a field location, tell nothing of a part's way.
    """
    feats = feats.where((F.col("route_text") != "") & ~F.col("route_text").startswith("S"))
    f = ds.failures().select(*FAILURE_ATTRIBUTES)
    out = feats.join(link, ["key_type", "key_value"]).join(f, "rma")
    out = out.join(_prior_foa(ds), "rma", "left").withColumn("nb_foa", F.coalesce("nb_foa", F.lit(0)))
    age = F.coalesce(F.col("system_age").cast("double"),
                     F.datediff("elf_date", "asset_install_date").cast("double"))
    return out.withColumn("system_age", age)


def cohort_features(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    feats = trace_features(spark, root, traced(spark, root, "cohorts", cohort_requests))
    return feats.where(F.col("cohort") == cohort)


def build_foa_features_job(spark: SparkSession, root: str) -> DataFrame:
    feats = cohort_features(spark, root, "FOA")
    link = feats.select("key_type", "key_value", F.col("key_value").alias("rma")).distinct()
    return _with_failures(Dataset(spark, root), feats, link)


def build_nonfoa_features_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return _with_failures(ds, cohort_features(spark, root, "rest"), bridged_repairs(ds))


def failure_feature_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every (trace, failure) match of both cohorts, with the failure attributes."""
    return fp.union_all([build_foa_features_job(spark, root),
                         build_nonfoa_features_job(spark, root)]).checkpoint()


TRAINING_NUMERIC = ["n_returns", "n_good_returns", "n_defective_returns", "n_engineers_visited", "n_repairs",
                    "n_warehouses", "n_poles", "nb_inout", "distance_before", "max_days", "min_days",
                    "median_days", "nb_foa", "system_age", "mean_experience"]
TRAINING_CATEGORICAL = ["label", "max_org", "min_org", "median_org", *PART_ATTRIBUTES]
TRAINING_MEAN_IMPUTED = ["system_age", "mean_experience"]


#: Maps from each vendor, site and carrier met on the way to the number of times.
TRAINING_COUNTS = list(jr.COUNTED_ATTRIBUTES)


def consumed_parts(features: DataFrame) -> DataFrame:
    """Labelled rows of parts that reached a customer and have a dwell to learn from."""
    return features.where(F.col("label").isNotNull() & F.col("max_days").isNotNull()
                          & (F.col("part_status") != "Not Consumed"))


def training_table(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode, impute and keep feature columns only; returns (table, dictionaries)."""
    features = consumed_parts(features)
    dicts = fp.fit_dictionaries(features, TRAINING_CATEGORICAL).checkpoint()
    enc = fp.encode(features.select(*TRAINING_CATEGORICAL, *TRAINING_NUMERIC, *TRAINING_COUNTS), dicts, TRAINING_CATEGORICAL)
    fills = {}
    for c in TRAINING_NUMERIC:
        x = F.col(c).cast("double")
        fills[c] = (F.coalesce(x, enc.select(F.avg(x)).scalar()) if c in TRAINING_MEAN_IMPUTED
                    else F.coalesce(x, F.lit(0.0)))
    return enc.withColumns(fills), dicts


def build_training_table_job(spark: SparkSession, root: str) -> DataFrame:
    return training_table(failure_feature_join_job(spark, root))[0]


def run_build_training_table(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    table, dicts = training_table(failure_feature_join_job(spark, root))
    return {"table": write_table(table, f"{out_dir}/training_table"),
            "dictionaries": write_table(dicts, f"{out_dir}/training_dictionaries")}


MODEL_CATEGORICAL = [c for c in TRAINING_CATEGORICAL if c != "label"]
MODEL_FEATURES = MODEL_CATEGORICAL + TRAINING_NUMERIC


def _model_folder(ds: Dataset) -> str:
    return ds.work_dir("repaired_part_models")


def repaired_part_model_report_job(spark: SparkSession, root: str, training_filter: bool = False) -> DataFrame:
    """How well two forests predict the failure class of repaired parts.

    Both models are saved with the value dictionaries and the means that fill
    missing ages and experience, which is all that scoring needs.
    ``training_filter`` keeps parts with one to nine repairs and no negative
    system age; its models are saved apart.
    """
    ds = Dataset(spark, root)
    table, dicts = training_table(failure_feature_join_job(spark, root))
    table = table.where(F.col("label").isin(0, 1, 2))
    folder = _model_folder(ds)
    if training_filter:
        table = table.where((F.col("n_repairs") > 0) & (F.col("n_repairs") < 10) & (F.col("system_age") >= 0))
        folder += "_filtered"
    report, models = ml.repaired_part_models(table, MODEL_FEATURES, TRAINING_COUNTS)
    for name, model in models.items():
        model.write().overwrite().save(f"{folder}/{name}")
    write_table(dicts, f"{folder}/dictionaries")
    write_table(table.agg(*[F.avg(c).alias(c) for c in TRAINING_MEAN_IMPUTED]), f"{folder}/means")
    return report


def repair_attributes(ds: Dataset, pos: DataFrame) -> DataFrame:
    """Attributes and earlier failures on arrival of the parts behind repair POs (trace_id, po).

    The attributes come from the latest failure of the PO's serial; ``nb_foa``
    counts the repairs of that serial whose failure code names a failure on arrival.
    """
    serials = pos.join(rp.po_serials(ds.current_repairs()), "po").where(is_usable_serial("serial"))
    order = F.struct(F.coalesce("elf_date", F.lit("0001-01-01").cast("date")), F.col("rma"))
    latest = ds.failures().groupBy(F.col("part_serial").alias("serial")).agg(
        F.max_by(F.struct(*PART_ATTRIBUTES), order).alias("a")).select("serial", "a.*")
    earlier = ds.current_repairs().groupBy("serial").agg(F.count_if(has("failure_code", "FOA")).cast("int").alias("nb_foa"))
    return serials.select("trace_id", "serial").join(latest, "serial", "left").join(earlier, "serial", "left").drop("serial")


def class_percentages(spark: SparkSession, root: str, features: DataFrame, pos: DataFrame) -> DataFrame:
    """(trace_id, pct_elf, pct_foa, pct_ipfr180, predicted) of traced repaired parts, by the saved model.

    Nothing is trained here unless no model has been saved yet for the tables as they are.
    """
    ds = Dataset(spark, root)
    folder = _model_folder(ds)
    if not storage.is_complete(spark, f"{folder}/means"):
        repaired_part_model_report_job(spark, root)
    means = spark.read.parquet(f"{folder}/means")
    rows = features.drop("nb_foa").join(repair_attributes(ds, pos), "trace_id", "left")
    rows = fp.encode(rows, spark.read.parquet(f"{folder}/dictionaries"), MODEL_CATEGORICAL)
    rows = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), means.select(c).scalar() if c in TRAINING_MEAN_IMPUTED
                                           else F.lit(0.0), F.lit(0.0)) for c in TRAINING_NUMERIC})
    rows = rows.withColumn("tokens", ml.counted_tokens(TRAINING_COUNTS))
    scored = ml.predict_classes(PipelineModel.load(f"{folder}/three"), rows)
    return scored.select("trace_id", *[(F.col(p) * 100.0).alias(p.replace("p_", "pct_")) for p in ml.CLASS_NAMES],
                         "predicted")


def score_repaired_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Class percentages of parts traced forward from the users' repair-PO requests."""
    result = traced(spark, root, "user", user_requests)
    repair = F.col("key_type") == "repair"
    pos = result["requests"].where(repair).select("trace_id", F.col("key_value").alias("po"))
    scores = class_percentages(spark, root, trace_features(spark, root, result).where(repair), pos)
    summary = result["sections"]["summary"].where(F.col("input_key") == "repair").select(
        "trace_id", "key_value", "direction", "serial", "part_status", "route", "last_repair_po",
        "last_vendor_name", "last_location")
    return summary.join(scores, "trace_id", "left")


def stocked_repairs(ds: Dataset) -> DataFrame:
    """(journey_id, repair_po, org, since) of repaired parts that lie in a warehouse and have not come back since."""
    rows = ds.journey_ledger()
    receipt = F.when((F.upper("po_type") == "REPAIR") & is_valid_key("po"), F.col("txn_key"))
    parts = rows.groupBy("journey_id").agg(
        F.max_by("po", receipt).alias("repair_po"), F.max(receipt).alias("received"),
        F.max_by(F.struct("org", F.to_date("txn_day").alias("since"), "qty"), "txn_key").alias("last"))
    returned = (ds.returns().select("txn_key").join(ds.journeys(), "txn_key").groupBy("journey_id")
                .agg(F.max("txn_key").alias("returned")))
    stocked = (parts.where(F.col("received").isNotNull() & (F.col("last.qty") > 0) & ~F.col("last.org").startswith("S"))
               .join(returned, "journey_id", "left")
               .where(F.col("returned").isNull() | (F.col("returned") < F.col("received"))))
    return stocked.select("journey_id", "repair_po", "last.org", "last.since")


def stock_risk_report_job(spark: SparkSession, root: str) -> DataFrame:
    """How likely every repaired part now in stock is to fail on arrival, early or later."""
    ds = Dataset(spark, root)
    parts = checkpointed(stocked_repairs(ds))

    def requests(_ds):
        return numbered_requests(parts.select(F.lit("repair").alias("key_type"), F.col("repair_po").alias("key_value"),
                                              F.lit("F").alias("direction")))
    result = traced(spark, root, "stock", requests)
    pos = result["requests"].select("trace_id", F.col("key_value").alias("po"))
    # A repair PO that no trace could start from is still scored, by its part's attributes.
    features = pos.select("trace_id").join(trace_features(spark, root, result), "trace_id", "left")
    scores = class_percentages(spark, root, features, pos).join(pos, "trace_id")
    return parts.join(scores, F.col("repair_po") == F.col("po")).select(
        "journey_id", "repair_po", "org", "since", *[p.replace("p_", "pct_") for p in ml.CLASS_NAMES])


# ------------------------------------------------------- starts, probes, key files

def trace_starts_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each requested trace starts, and its first search window."""
    ds = Dataset(spark, root)
    path = trace.shared_tables(spark, ds.ledger(), ds.current_repairs(), ds.raw("sales_orders"), ds.trace_tables())
    plan, _ = trace.trace_starts(ingest.load_trace_requests(ds.raw("trace_requests")), path,
                                 f"{checkpoint_dir(spark)}/trace-starts-{uuid.uuid4().hex}")
    found = F.col("status") == "found"
    details = ["matched_type", "matched_value", "n_seed_rows", "items", "seed_day", "lower", "upper"]
    return plan.select("trace_id", "status", *[F.when(found, F.col(c)).alias("start_day" if c == "seed_day" else c)
                                               for c in details])


def trace_probe_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Which keys each trace followed in which round, and where it stopped."""
    return traced(spark, root, "user", user_requests)["probes"]


def trace_key_file(spark: SparkSession, root: str, path: str, key_type: str, direction: str, out_dir: str) -> DataFrame:
    """Trace the keys in a headerless file, write the outcome of each to ``out_dir`` and return it.

    Keys that lead nowhere stay, with the status 'Unfound'.
    """
    keys = checkpointed(read_seed_list(spark, path))

    def requests(_ds):
        return numbered_requests(keys.select(F.lit(key_type).alias("key_type"), "key_value",
                                             F.lit(direction).alias("direction")))
    summary = traced(spark, root, f"keys-{uuid.uuid4().hex}", requests)["sections"]["summary"]
    summary = summary.where(F.col("status").isin("found", "truncated")).select(
        "key_value", "part_status", F.col("route").alias("route_text"), "n_warehouses", "n_returns", "repair_qty",
        "last_repair_po")
    out = keys.join(summary, "key_value", "left").withColumn("part_status", F.coalesce("part_status", F.lit("Unfound")))
    return spark.read.parquet(write_table(out, out_dir))

"""Per-journey reports: route, stays, dwell, distances, counters, status, ages.

Every job takes the clean ledger joined to its journeys (``journey_ledger``)
and returns one row per journey, per stop or per stay.  Sequencing within a
journey uses windows partitioned by journey_id and ordered by txn_key; all
windows of one job share that specification, so the rows are shuffled and
sorted once.  Scalar per-journey facts are hash aggregates with map-side
combine (``max_by`` / ``min_by`` / conditional counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.functions.geo import with_geodesic_km
from sparetrace.functions.keys import has, is_present, is_valid_key, prime_of



def by_journey() -> Window:
    """Rows of one journey in txn_key order."""
    return Window.partitionBy("journey_id").orderBy("txn_key")


def journey_ids(jl: DataFrame) -> DataFrame:
    return jl.select("journey_id").distinct()


# ------------------------------------------------------------------ route

SEGMENT_ROWS = 2_000_000


def _segments(df: DataFrame, rows_per_segment: int) -> DataFrame:
    """Add ``_seg``: a journey of more than ``rows_per_segment`` rows is cut into equal-width
    txn_key ranges (0, 1, ...), so no window task has to hold a whole large journey; others have -1.

    There is at most one large journey per ``rows_per_segment`` rows, so their spans are broadcast.
    """
    span = df.groupBy("journey_id").agg(F.count(F.lit(1)).alias("_n"), F.min("txn_key").alias("_lo"),
                                        F.max("txn_key").alias("_hi")).where(F.col("_n") > rows_per_segment)
    parts = F.ceil(F.col("_n") / F.lit(rows_per_segment))
    width = F.greatest(F.ceil((F.col("_hi") - F.col("_lo") + 1) / parts), F.lit(1)).cast("long")
    span = span.select("journey_id", "_lo", width.alias("_w"))
    seg = F.floor((F.col("txn_key") - F.col("_lo")) / F.col("_w")).cast("long")
    return (df.join(F.broadcast(span), "journey_id", "left").withColumn("_seg", F.coalesce(seg, F.lit(-1).cast("long")))
            .drop("_lo", "_w"))


def _in_segment() -> Window:
    return Window.partitionBy("journey_id", "_seg").orderBy("txn_key")


def _from_earlier_segments(s: DataFrame, agg, over, name: str) -> DataFrame:
    """Join ``over`` (a window expression over the segments' ``_v``, each an ``agg``) to the rows of cut journeys."""
    per = s.where("_seg >= 0").groupBy("journey_id", "_seg").agg(agg.alias("_v"))
    return s.join(F.broadcast(per.select("journey_id", "_seg", over.alias(name))), ["journey_id", "_seg"], "left")


def _with_previous(s: DataFrame, col: str) -> DataFrame:
    """Add ``_prev``, the value of ``col`` on the previous row of the journey, to rows in segments."""
    last = F.max(F.struct("txn_key", F.col(col).alias("v")))["v"]
    s = _from_earlier_segments(s, last, F.lag("_v").over(Window.partitionBy("journey_id").orderBy("_seg")), "_before")
    first = F.row_number().over(_in_segment()) == 1
    return s.withColumn("_prev", F.when(first, F.col("_before")).otherwise(F.lag(col).over(_in_segment()))).drop("_before")


def _with_position(s: DataFrame) -> DataFrame:
    """Add ``_pos``, the 1-based position in the journey, to rows in segments."""
    earlier = Window.partitionBy("journey_id").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    s = _from_earlier_segments(s, F.count(F.lit(1)), F.sum("_v").over(earlier), "_offset")
    pos = F.row_number().over(_in_segment()) + F.coalesce("_offset", F.lit(0))
    return s.withColumn("_pos", pos.cast("int")).drop("_offset")


def in_journey_order(df: DataFrame, col: str | None = None,
                     rows_per_segment: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``_pos`` (1-based position in txn_key order within the journey) and, given ``col``,
    ``_prev`` (its value on the previous row of the journey).

    Windows run per journey segment; the first row of a segment takes the
    previous segment's last value, and positions add the row counts of the
    earlier segments (a table of one row per segment of a cut journey).
    """
    s = _segments(df, rows_per_segment)
    return _with_position(s if col is None else _with_previous(s, col)).drop("_seg")


def _stops(jl: DataFrame, rows_per_segment: int = SEGMENT_ROWS) -> DataFrame:
    """Route stops with the org before each (``from_org``); one shuffle serves all their windows."""
    r = jl.where(F.col("qty") > 0).select("journey_id", "txn_key", "org")
    r = _with_previous(_segments(r, rows_per_segment), "org")
    stops = _with_position(r.where(F.col("_prev").isNull() | ~F.col("org").eqNullSafe(F.col("_prev"))))
    return stops.select("journey_id", F.col("_pos").alias("stop_no"), "org", "txn_key", F.col("_prev").alias("from_org"))


def route_stops(jl: DataFrame, rows_per_segment: int = SEGMENT_ROWS) -> DataFrame:
    """Route stops (journey_id, stop_no, org, txn_key): orgs of qty > 0 rows, repeats collapsed."""
    return _stops(jl, rows_per_segment).drop("from_org")


def pole_counts(jl: DataFrame, rows_per_segment: int = SEGMENT_ROWS) -> DataFrame:
    """1 + pole changes along the qty > 0 rows that have a pole, per journey."""
    p = jl.where((F.col("qty") > 0) & F.col("pole").isNotNull()).select("journey_id", "txn_key", "pole")
    p = _with_previous(_segments(p, rows_per_segment), "pole")
    return (p.groupBy("journey_id")
            .agg((1 + F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("pole"))))
                 .cast("int").alias("n_poles")))


def journey_route(jl: DataFrame) -> DataFrame:
    stops = route_stops(jl)
    routes = (stops.groupBy("journey_id")
              .agg(F.sort_array(F.collect_list(F.struct("stop_no", "org"))).alias("_s"))
              .select("journey_id", F.transform("_s", lambda s: s["org"]).alias("route")))
    empty = F.array().cast("array<string>")
    out = journey_ids(jl).join(routes, "journey_id", "left").join(pole_counts(jl), "journey_id", "left")
    route = F.coalesce("route", empty)
    warehouses = F.size(F.array_distinct(F.filter(route, lambda o: ~o.startswith("S"))))
    return out.select("journey_id", route.alias("route"), F.array_join(route, ">").alias("route_text"),
                      F.size(route).cast("int").alias("n_stops"), warehouses.cast("int").alias("n_warehouses"),
                      F.coalesce("n_poles", F.lit(0)).cast("int").alias("n_poles"))


def route_positions(jl: DataFrame, coords: DataFrame) -> DataFrame:
    """Every route stop with its coordinates (org_coordinates is a small dimension)."""
    c = coords.select("org", "latitude", "longitude")
    return (route_stops(jl).join(F.broadcast(c), "org", "left")
            .select("journey_id", "stop_no", "org", "latitude", "longitude"))


def leg_distances(jl: DataFrame, coords: DataFrame) -> DataFrame:
    """Geodesic km of every leg between consecutive stops, rounded half-to-even.

    Distances are computed once per distinct pair of orgs (bounded by the
    square of the location dimension) and joined back to the legs.
    """
    legs = _stops(jl).where((F.col("stop_no") > 1) & F.col("org").isNotNull()).select(
        "journey_id", (F.col("stop_no") - 1).alias("leg_no"), "from_org", F.col("org").alias("to_org"))
    c = coords.select("org", "latitude", "longitude")
    pairs = legs.select("from_org", "to_org").distinct()
    pairs = (pairs.join(F.broadcast(c.toDF("from_org", "lat1", "lon1")), "from_org", "left")
             .join(F.broadcast(c.toDF("to_org", "lat2", "lon2")), "to_org", "left"))
    pairs = with_geodesic_km(pairs, "lat1", "lon1", "lat2", "lon2", "_km")
    pairs = pairs.select("from_org", "to_org", F.bround("_km", 0).alias("km"))
    return legs.join(pairs, ["from_org", "to_org"], "left").select(
        "journey_id", "leg_no", "from_org", "to_org", "km")


def consumption_split(jl: DataFrame, coords: DataFrame) -> DataFrame:
    """Distance travelled before and after the last field stop (org containing 'S')."""
    stops = route_stops(jl)
    per = (stops.groupBy("journey_id")
           .agg(F.max("stop_no").alias("n_stops"),
                F.max(F.when(has("org", "S"), F.col("stop_no"))).alias("last_s")))
    per = per.select("journey_id", F.coalesce("last_s", "n_stops").cast("int").alias("c"))
    legs = leg_distances(jl, coords)
    out = per.join(legs, "journey_id", "left")
    km0 = F.coalesce("km", F.lit(0.0))
    agg = out.groupBy("journey_id", "c").agg(
        F.sum(F.when(F.col("leg_no") <= F.col("c"), km0).otherwise(F.lit(0.0))).alias("distance_before"),
        F.sum(F.when(F.col("leg_no") > F.col("c"), km0).otherwise(F.lit(0.0))).alias("distance_after"),
        F.sum(F.when(F.col("leg_no").isNotNull(), km0).otherwise(F.lit(0.0))).alias("distance_total"),
        F.count_if(F.col("leg_no").isNotNull() & F.col("km").isNull()).alias("n_missing_legs"))
    return agg.select("journey_id", F.col("c").alias("nb_inout"), "distance_before", "distance_after",
                      "distance_total", F.col("n_missing_legs").cast("int").alias("n_missing_legs"))


# ---------------------------------------------------------- stays and dwell

def warehouse_stays(jl: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows (by day, then txn_key) at the same org."""
    w = Window.partitionBy("journey_id").orderBy("_day", "txn_key")
    r = jl.select("journey_id", "txn_key", "org", F.to_date("txn_day").alias("_day"))
    r = r.withColumn("_new", F.when(F.lag("org").over(w).eqNullSafe(F.col("org")), 0).otherwise(1))
    r = r.withColumn("stay_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (r.groupBy("journey_id", "stay_no")
            .agg(F.first("org").alias("org"), F.min("_day").alias("first_day"),
                 F.max("_day").alias("last_day"))
            .select("journey_id", F.col("stay_no").cast("int").alias("stay_no"), "org",
                    "first_day", "last_day"))


def stay_dwell(stays: DataFrame) -> DataFrame:
    """Dwell of each stay: last day minus the previous stay's last day (oldest: its own span)."""
    w = Window.partitionBy("journey_id").orderBy("stay_no")
    prev = F.lag("last_day").over(w)
    return stays.withColumn("dwell", F.datediff("last_day", F.coalesce(prev, F.col("first_day"))))


def warehouse_dwell(jl: DataFrame) -> DataFrame:
    return (stay_dwell(warehouse_stays(jl)).groupBy("journey_id", "org")
            .agg(F.sum("dwell").cast("int").alias("dwell_days")))


def dwell_pivot(jl: DataFrame) -> DataFrame:
    dw = warehouse_dwell(jl).where(F.col("org").isNotNull())
    return (dw.groupBy("journey_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("org", "dwell_days"))).alias("dwell"))
            .select("journey_id", "dwell", F.size("dwell").cast("int").alias("n_orgs")))


def dwell_extremes(jl: DataFrame) -> DataFrame:
    """Longest, shortest and median stay location per journey (ties to the smallest org)."""
    dw = warehouse_dwell(jl).where(F.col("org").isNotNull())
    agg = dw.groupBy("journey_id").agg(
        F.min(F.struct((-F.col("dwell_days")).alias("nd"), F.col("org"))).alias("mx"),
        F.min(F.struct("dwell_days", "org")).alias("mn"),
        F.sort_array(F.collect_list(F.struct("dwell_days", "org"))).alias("all"))
    med = F.element_at("all", (F.floor(F.size("all") / 2) + 1).cast("int"))
    return agg.select("journey_id", F.col("mx.org").alias("max_org"),
                      (-F.col("mx.nd")).cast("int").alias("max_days"),
                      F.col("mn.org").alias("min_org"), F.col("mn.dwell_days").alias("min_days"),
                      med["org"].alias("median_org"), med["dwell_days"].alias("median_days"))


# ------------------------------------------------------- counters and lists

def journey_returns(jl: DataFrame, returns: DataFrame) -> DataFrame:
    """Field returns of each journey (returns keyed by txn_key)."""
    return returns.join(jl.select("txn_key", "journey_id"), "txn_key")


def journey_counters(jl: DataFrame, returns: DataFrame, current: DataFrame) -> DataFrame:
    jr = journey_returns(jl, returns)
    rc = jr.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.count_if(F.col("status") == "GOOD").alias("n_good_returns"),
        F.count_if(F.col("status") == "DEFECTIVE").alias("n_defective_returns"),
        F.count_if(is_present("engineer_id")).alias("n_engineers_visited"))
    pos = jl.where(is_valid_key("po")).select("journey_id", "po").distinct()
    per_po = current.where(F.col("po").isNotNull()).groupBy("po").agg(F.count(F.lit(1)).alias("n"))
    rep = pos.join(per_po, "po").groupBy("journey_id").agg(F.sum("n").alias("n_repairs"))
    out = journey_ids(jl).join(rc, "journey_id", "left").join(rep, "journey_id", "left")
    counts = ["n_returns", "n_good_returns", "n_defective_returns", "n_engineers_visited", "n_repairs"]
    return out.select("journey_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in counts])


ATTRIBUTE_LISTS = {"vendors": "vendor_name", "sites": "vendor_site", "engineers": "engineer_id",
                   "systems": "system_id", "carriers": "carrier"}


def journey_attribute_lists(jl: DataFrame) -> DataFrame:
    aggs = [F.sort_array(F.collect_list(F.when(is_present(c), F.struct("txn_key", F.col(c).alias("v")))))
            .alias(name) for name, c in ATTRIBUTE_LISTS.items()]
    agg = jl.groupBy("journey_id").agg(*aggs)
    return agg.select("journey_id", *[F.transform(name, lambda s: s["v"]).alias(name)
                                      for name in ATTRIBUTE_LISTS])


COUNTED_ATTRIBUTES = {"vendor_counts": "vendor_name", "site_counts": "vendor_site",
                      "carrier_counts": "carrier"}


def attribute_count_pivot(jl: DataFrame) -> DataFrame:
    """Occurrence counts of each vendor, site and carrier value, pre-aggregated per value."""
    stack = ", ".join(f"'{name}', `{c}`" for name, c in COUNTED_ATTRIBUTES.items())
    long = jl.selectExpr("journey_id", f"stack({len(COUNTED_ATTRIBUTES)}, {stack}) as (attr, value)")
    counts = (long.where(is_present("value")).groupBy("journey_id", "attr", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    maps = (counts.groupBy("journey_id")
            .agg(*[F.map_from_entries(F.collect_list(F.when(F.col("attr") == name, F.struct("value", "n"))))
                   .alias(name) for name in COUNTED_ATTRIBUTES]))
    empty = F.create_map().cast("map<string,bigint>")
    out = journey_ids(jl).join(maps, "journey_id", "left")
    return out.select("journey_id", *[F.coalesce(name, empty).alias(name) for name in COUNTED_ATTRIBUTES])


# ------------------------------------------------------------- outcome facts

FOA_REASONS = ["DOA/FOA", "FOA", "DOA"]
FOI_REASONS = ["DOI/FOI", "FOI", "DOI"]


def part_status(jl: DataFrame, returns: DataFrame) -> DataFrame:
    """Outcome of each journey, with the customer country and pole."""
    jr = journey_returns(jl, returns)
    ret = jr.groupBy("journey_id").agg(
        F.bool_or(F.col("status") == "DEFECTIVE").alias("has_def"),
        F.bool_or(F.col("reason").isin(*FOA_REASONS)).alias("any_foa"),
        F.bool_or(F.col("reason").isin(*FOI_REASONS)).alias("any_foi"),
        F.bool_or(F.col("status") == "GOOD").alias("has_good"),
        F.max_by(F.struct("customer_country", "customer_pole"), "txn_key").alias("ret"))
    newest = jl.groupBy("journey_id").agg(
        F.max_by(F.struct("customer_country", "pole"), "txn_key").alias("row"))
    out = newest.join(ret, "journey_id", "left")
    def t(c):
        return F.coalesce(F.col(c), F.lit(False))

    status = (F.when(t("has_def") & t("any_foa"), "FOA").when(t("has_def") & t("any_foi"), "FOI")
              .when(t("has_def"), "Debrief").when(t("has_good"), "Returned good")
              .otherwise("Not Consumed"))
    has_ret = F.col("has_def").isNotNull()
    return out.select("journey_id", status.alias("part_status"),
                      F.when(has_ret, F.col("ret.customer_country")).otherwise(F.col("row.customer_country"))
                      .alias("country"),
                      F.when(has_ret, F.col("ret.customer_pole")).otherwise(F.col("row.pole")).alias("pole"))


def system_age(jl: DataFrame) -> DataFrame:
    """Age in days of the customer system when the part was received."""
    is_por = F.col("txn_type") == "PO Receipt"
    is_deb = F.col("reason") == "Debrief"
    agg = jl.groupBy("journey_id").agg(
        F.max(F.when(is_por, F.col("txn_key"))).alias("por_key"),
        F.max_by("txn_day", F.when(is_por, F.col("txn_key"))).alias("por_day"),
        F.max(F.when(is_deb, F.col("txn_key"))).alias("deb_key"),
        F.max_by("system_install_date", F.when(is_deb, F.col("txn_key"))).alias("deb_install"),
        F.max_by("txn_day", "txn_key").alias("last_day"),
        F.max_by("system_install_date",
                 F.when(F.col("system_install_date").isNotNull(), F.col("txn_key"))).alias("last_install"))
    both = F.col("por_key").isNotNull() & F.col("deb_key").isNotNull()
    age = F.when(both, F.datediff(F.to_date("por_day"), F.to_date("deb_install"))).otherwise(
        F.datediff(F.to_date("last_day"), F.to_date("last_install")))
    return agg.select("journey_id", F.when(age > 0, age).cast("int").alias("system_age"))


def part_birth(jl: DataFrame) -> DataFrame:
    is_por = F.col("txn_type") == "PO Receipt"
    agg = jl.groupBy("journey_id").agg(
        F.min_by("txn_day", F.when(is_por, F.col("txn_key"))).alias("por"),
        F.min(F.when(is_por, F.col("txn_key"))).alias("por_key"),
        F.min_by("txn_day", "txn_key").alias("first"))
    birth = F.when(F.col("por_key").isNotNull(), F.col("por")).otherwise(F.col("first"))
    return agg.select("journey_id", F.to_date(birth).alias("birth_date"))


def engineer_experience(jl: DataFrame, returns: DataFrame, engineers: DataFrame) -> DataFrame:
    jr = journey_returns(jl, returns).select("journey_id", "engineer_id")
    eng = engineers.select("engineer_id", "experience")
    used = jr.join(eng, "engineer_id").where(F.col("experience").isNotNull())
    agg = used.groupBy("journey_id").agg(F.avg("experience").alias("mean_experience"),
                                         F.count(F.lit(1)).alias("n_used"))
    out = journey_ids(jl).join(agg, "journey_id", "left")
    return out.select("journey_id", "mean_experience",
                      F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"))


def rma_po_bridge(jl: DataFrame) -> DataFrame:
    """Repair PO (or job) that followed each RMA within its journey.

    The newest qualifying row at or after an RMA's first row is the journey's
    newest qualifying row whenever that one is late enough, so one aggregate
    per journey replaces a join of every RMA with every repair row.
    """
    rmas = (jl.where(is_valid_key("rma")).groupBy("rma", "journey_id")
            .agg(F.min("txn_key").alias("first_key")))
    rde = has("txn_sub_type", "RDE Repair")
    gpo = has("txn_sub_type", "GPO Repair")
    per = jl.groupBy("journey_id").agg(
        F.max(F.when(rde, F.col("txn_key"))).alias("rde_key"),
        F.max_by("po", F.when(rde, F.col("txn_key"))).alias("rde_po"),
        F.max(F.when(gpo, F.col("txn_key"))).alias("gpo_key"),
        F.max_by("job", F.when(gpo, F.col("txn_key"))).alias("gpo_job"))
    out = rmas.join(per, "journey_id", "left")
    rde_ok = F.coalesce(F.col("rde_key") >= F.col("first_key"), F.lit(False))
    gpo_ok = F.coalesce(F.col("gpo_key") >= F.col("first_key"), F.lit(False))
    return out.select("rma", "journey_id",
                      F.when(rde_ok, F.col("rde_po")).when(gpo_ok, F.col("gpo_job")).alias("bridge"),
                      F.when(rde_ok, F.lit("po")).when(gpo_ok, F.lit("job")).alias("source"))


CONTIGUITY_COLUMNS = ["rma", "sopo", "lpn", "so"]


def key_contiguity_violations(jl: DataFrame) -> DataFrame:
    """Key values whose rows are interleaved with other values of the same key type."""
    stack = ", ".join(f"'{c}', `{c}`" for c in CONTIGUITY_COLUMNS)
    long = jl.selectExpr("journey_id", "txn_key",
                         f"stack({len(CONTIGUITY_COLUMNS)}, {stack}) as (key_type, key_value)")
    long = long.where(is_valid_key("key_value"))
    w = Window.partitionBy("journey_id", "key_type").orderBy("txn_key")
    long = long.withColumn("_start", ~F.coalesce(F.lag("key_value").over(w) == F.col("key_value"),
                                                 F.lit(False)))
    runs = (long.groupBy("journey_id", "key_type", "key_value")
            .agg(F.count_if("_start").cast("int").alias("runs")))
    return runs.where(F.col("runs") >= 2)


def return_sequence_audit(jl: DataFrame, returns: DataFrame) -> DataFrame:
    jr = journey_returns(jl, returns).select("journey_id", "txn_key", "status")
    jr = jr.withColumns({"next_txn_key": F.lead("txn_key").over(by_journey()),
                         "next_status": F.lead("status").over(by_journey())})
    return (jr.where((F.col("status") == "DEFECTIVE") & F.col("next_status").isin("GOOD", "DEFECTIVE"))
            .select("journey_id", "txn_key", "next_txn_key", "next_status"))


def part_age_at_failure(failures: DataFrame, jl: DataFrame, births: DataFrame) -> DataFrame:
    """Failure date minus birth date for every (failure row, journey holding its RMA)."""
    holders = jl.where(is_valid_key("rma")).select("rma", "journey_id").distinct()
    out = (failures.select("rma", "elf_date").join(holders, "rma", "left")
           .join(births, "journey_id", "left"))
    return out.select("rma", "journey_id", "birth_date", "elf_date",
                      F.datediff("elf_date", "birth_date").cast("int").alias("part_age_days"))


def journey_primes(jl: DataFrame) -> DataFrame:
    return jl.groupBy("journey_id").agg(prime_of(F.min_by("item", "txn_key")).alias("prime"))


def item_journey_summary(jl: DataFrame, status: DataFrame, dwell: DataFrame,
                         split: DataFrame) -> DataFrame:
    total_dwell = dwell.groupBy("journey_id").agg(F.sum("dwell_days").alias("total_dwell"))
    per = (journey_primes(jl).join(status.select("journey_id", "part_status"), "journey_id", "left")
           .join(total_dwell, "journey_id", "left")
           .join(split.select("journey_id", "distance_total"), "journey_id", "left"))
    agg = per.groupBy("prime").agg(
        F.count(F.lit(1)).alias("n_journeys"),
        F.count_if(F.col("part_status") == "FOA").alias("n_foa"),
        F.avg(F.coalesce("total_dwell", F.lit(0)).cast("double")).alias("mean_dwell_days"),
        F.avg("distance_total").alias("mean_distance_km"))
    return agg.select("prime", "n_journeys", "n_foa",
                      (F.col("n_foa") / F.col("n_journeys")).alias("foa_rate"),
                      "mean_dwell_days", "mean_distance_km")

"""Feature tables, sampling and Spark ML models.

Training runs in MLlib on the executors; the driver only sees model-sized
data (centres, importances, explained variance).  Sampling and splitting use
seeded hashes of the row key, so results do not depend on partitioning.
"""

from __future__ import annotations

import itertools
import math
import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparetrace.functions.fdist import anova_batches
from sparetrace.operators.failure_prep import CATEGORICAL_COLUMNS
from sparetrace.session import checkpoint_dir, checkpointed

JOURNEY_FEATURES = ["n_returns", "n_good_returns", "n_defective_returns", "n_engineers_visited",
                    "n_repairs", "n_warehouses", "n_poles", "nb_inout", "distance_before",
                    "distance_after", "system_age", "mean_experience"]
MEAN_IMPUTED = ["system_age", "mean_experience"]


def journey_feature_table(counters: DataFrame, route: DataFrame, split: DataFrame, age: DataFrame,
                          experience: DataFrame, status: DataFrame) -> DataFrame:
    """One numeric row per journey; the part status is the label, never a feature."""
    df = (counters.join(route.select("journey_id", "n_warehouses", "n_poles"), "journey_id", "left")
          .join(split.select("journey_id", "nb_inout", "distance_before", "distance_after"), "journey_id", "left")
          .join(age, "journey_id", "left")
          .join(experience.select("journey_id", "mean_experience"), "journey_id", "left")
          .join(status.select("journey_id", "part_status"), "journey_id", "left"))
    df = df.select("journey_id", "part_status", *[F.col(c).cast("double").alias(c) for c in JOURNEY_FEATURES])
    fills = {c: (F.coalesce(F.col(c), df.select(F.avg(c)).scalar()) if c in MEAN_IMPUTED
                 else F.coalesce(F.col(c), F.lit(0.0))) for c in JOURNEY_FEATURES}
    return df.withColumns(fills)


# --------------------------------------------------------------- sampling

def seeded_hash(key_cols: list[str], seed: int):
    return F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))


def exact_sample(df: DataFrame, class_col: str, quota: DataFrame, seed: int,
                 key_cols: list[str]) -> DataFrame:
    """Exactly ``min(quota, class size)`` rows per class, without replacement.

    Rows are ordered by a seeded hash.  Counts per (class, hash bucket) find
    the bucket where each quota is reached; rows of earlier buckets are kept
    whole and only the boundary bucket is ranked, so no class is sorted in one
    task.  ``quota`` has columns (class_col, quota).
    """
    h = df.withColumn("_h", seeded_hash(key_cols, seed)).withColumn("_b", F.shiftright("_h", 48))
    counts = h.groupBy(class_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(class_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
           .join(quota, class_col))
    keep_whole = cum.where(F.col("_before") + F.col("_n") <= F.col("quota")).select(class_col, "_b")
    boundary = (cum.where((F.col("_before") < F.col("quota")) & (F.col("_before") + F.col("_n") > F.col("quota")))
                .select(class_col, "_b", (F.col("quota") - F.col("_before")).alias("_take")))
    whole = h.join(keep_whole, [class_col, "_b"], "left_semi")
    edge = h.join(boundary, [class_col, "_b"])
    rank = F.row_number().over(Window.partitionBy(class_col, "_b").orderBy("_h", *key_cols))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_take")).drop("_r", "_take")
    return whole.unionByName(edge).drop("_h", "_b")


def stratified_sample(features: DataFrame, n_foa: int, n_rest: int, seed: int = 42) -> DataFrame:
    df = features.select("journey_id", "part_status",
                         F.when(F.col("part_status") == "FOA", "FOA").otherwise("rest").alias("_cls"))
    quota = features.sparkSession.createDataFrame([("FOA", n_foa), ("rest", n_rest)], "_cls string, quota long")
    return exact_sample(df, "_cls", quota, seed, ["journey_id"]).select("journey_id", "part_status")


def balanced_sample(features: DataFrame, seed: int = 42, binary: bool = False) -> DataFrame:
    """Every class cut to the size of the smallest one (binary: FOA versus the rest)."""
    cls = (F.when(F.col("part_status") == "FOA", "FOA").otherwise("rest") if binary
           else F.coalesce(F.col("part_status"), F.lit("")))
    df = features.select("journey_id", "part_status", cls.alias("_cls"))
    sizes = df.groupBy("_cls").agg(F.count(F.lit(1)).alias("_size"))
    quota = sizes.select("_cls", F.lit(sizes.select(F.min("_size")).scalar()).alias("quota"))
    return exact_sample(df, "_cls", quota, seed, ["journey_id"]).select("journey_id", "part_status")


def split_side(key_cols: list[str], seed: int, test_fraction: float = 0.25):
    bucket = F.pmod(seeded_hash(key_cols, seed), F.lit(1_000_000))
    return F.when(bucket < int(test_fraction * 1_000_000), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(features: DataFrame, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    return features.select("journey_id", split_side(["journey_id"], seed, test_fraction).alias("side"))


# ---------------------------------------------------------- feature selection

def feature_selection_anova(features: DataFrame, label: str = "part_status",
                            columns: list[str] = JOURNEY_FEATURES, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA F test of each feature against the label.

    Means and variances per group are one aggregate, which no large common
    offset disturbs; constant features have no statistic.  The per-feature F
    statistic and its p-value (incomplete beta) are computed on the executors
    over the one-row-per-feature table.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = features.selectExpr(label, f"stack({len(columns)}, {stack}) as (feature, x)")
    g = long.groupBy("feature", label).agg(F.count("x").alias("ng"), F.avg("x").alias("mean"),
                                           F.var_pop("x").alias("var"), F.min("x").alias("low"),
                                           F.max("x").alias("high")).where("ng > 0")
    tot = g.groupBy("feature").agg(F.sum("ng").alias("n"), F.count(F.lit(1)).alias("k"),
                                   (F.sum(F.col("ng") * F.col("mean")) / F.sum("ng")).alias("grand"),
                                   (F.min("low") == F.max("high")).alias("constant"))
    per = g.join(tot, "feature").groupBy("feature", "n", "k", "constant").agg(
        F.sum(F.col("ng") * (F.col("mean") - F.col("grand")) ** 2).alias("between"),
        F.sum(F.col("ng") * F.col("var")).alias("within"))
    varies = lambda c: F.when(F.col("constant"), F.lit(0.0)).otherwise(c)
    per = per.select("feature", "n", "k", varies(F.col("between") + F.col("within")).alias("ss_total"),
                     varies(F.col("between")).alias("ss_between"), varies(F.col("within")).alias("ss_within"))
    out = per.mapInPandas(anova_batches, "feature string, f_stat double, p_value double, selected boolean")
    return out.select("feature", F.when(F.isnan("f_stat"), None).otherwise(F.col("f_stat")).alias("f_stat"),
                      F.when(F.isnan("p_value"), None).otherwise(F.col("p_value")).alias("p_value"),
                      F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("selected"))


def zero_feature_pruning(features: DataFrame, columns: list[str] = JOURNEY_FEATURES) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNotNull() & (F.col(c) != 0)).alias(c) for c in columns]
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (features.agg(*aggs)
            .selectExpr(f"stack({len(columns)}, {stack}) as (feature, n_nonzero)")
            .select("feature", (F.col("n_nonzero") > 0).alias("kept"), "n_nonzero"))


# --------------------------------------------------------------- clustering

def scaled_points(features: DataFrame, columns: list[str]) -> DataFrame:
    """journey_id, scaled feature columns and their assembled vector."""
    from sparetrace.operators.failure_prep import minmax_columns
    df = features.select("journey_id", "part_status", *minmax_columns(features, columns, prefix="s_"))
    scaled = [f"s_{c}" for c in columns]
    return VectorAssembler(inputCols=scaled, outputCol="x").transform(df)


def kmeans_fit(points: DataFrame, k: int, seed: int = 7):
    """Lloyd iterations until no centre moves by more than rounding.

    A run that ends at its limit of iterations is repeated with twice as many;
    the seed makes it take the same way again, only further.
    """
    max_iter = 300
    while True:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-12, featuresCol="x",
                       predictionCol="cluster").fit(points)
        if model.summary.numIter < max_iter:
            return model
        max_iter *= 2


def kmeans_elbow(points: DataFrame, ks=range(2, 10), seed: int = 7) -> DataFrame:
    """Training cost for each k and the elbow (largest distance below the end-to-end chord)."""
    costs = [(k, float(kmeans_fit(points, k, seed).summary.trainingCost)) for k in ks]
    xs = np.array([c[0] for c in costs], dtype=float)
    ys = np.array([c[1] for c in costs], dtype=float)
    span = ys.max() - ys.min()
    yn = (ys - ys.min()) / span if span > 0 else np.zeros_like(ys)
    xn = (xs - xs.min()) / (xs.max() - xs.min())
    chord = yn[0] + (yn[-1] - yn[0]) * xn
    elbow = int(xs[int(np.argmax(chord - yn))]) if span > 0 else int(xs[0])
    rows = [(int(k), c, int(k) == elbow) for k, c in costs]
    return points.sparkSession.createDataFrame(rows, "k int, cost double, is_elbow boolean")


def kmeans_clusters(points: DataFrame, k: int = 3, seed: int = 7):
    """Clusters at a fixed point of the Lloyd iterations; reseeded while a cluster comes out empty."""
    distinct = points.select("x").distinct().limit(k).count()
    for attempt in itertools.count():
        model = kmeans_fit(points, k, seed + attempt)
        used = model.transform(points).select("cluster").distinct().count()
        if used == distinct:
            break
    assigned = model.transform(points).select("journey_id", F.col("cluster").cast("int").alias("cluster"))
    return assigned, model


def kmeans_centres(model, features: DataFrame, columns: list[str]) -> DataFrame:
    """Cluster centres mapped back to original units."""
    spark = features.sparkSession
    lows = features.agg(*[F.min(c).alias(c) for c in columns]).first()
    highs = features.agg(*[F.max(c).alias(c) for c in columns]).first()
    rows = []
    for i, centre in enumerate(model.clusterCenters()):
        vals = [float(centre[j]) * (highs[c] - lows[c]) + lows[c] for j, c in enumerate(columns)]
        rows.append((i, *vals))
    schema = "cluster int, " + ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def pca_components(points: DataFrame, n_features: int, k: int = 3):
    """Explained variance ratios of the first principal components (data centred by PCA)."""
    kk = min(k, n_features)
    model = PCA(k=kk, inputCol="x", outputCol="pc").fit(points)
    ratios = [float(v) for v in model.explainedVariance]
    cum = np.cumsum(ratios).tolist()
    rows = [(i + 1, ratios[i], float(cum[i])) for i in range(kk)]
    return points.sparkSession.createDataFrame(
        rows, "component int, explained_ratio double, cumulative_ratio double"), model


# ------------------------------------------------------------------ DBSCAN

def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dbscan(spark: SparkSession, points: DataFrame, columns: list[str], eps: float = 0.5,
           min_pts: int = 5, block_dims: int = 3) -> DataFrame:
    """Exact DBSCAN (Euclidean, neighbours include the point itself).

    Equal points are collapsed into weighted distinct points, which fall into
    grid cells whose diagonal is just under ``eps``: two points of one cell are
    always neighbours, so a cell holding at least ``min_pts`` points is all
    core and its core points form one cluster without any pairwise work.
    Pairs of cells are classified from their box distances: cells whose boxes
    are never closer than ``eps`` are skipped, cells whose boxes are always
    within ``eps`` are neighbours wholesale, and only the remaining pairs are
    checked point by point -- for points of sparse cells against their
    neighbour cells, and for pairs of dense cells first with their outermost
    points, then, if nothing has linked the two cells by then, with the points
    that lie within ``eps`` of the other cell's points.  Cells with core points are
    linked with the library's connected-components job; a cluster is named by
    its smallest journey_id; border points take the smallest cluster among
    their core neighbours; the rest are noise (-1).
    """
    from sparetrace.operators.journeys import connected_components
    s = [f"s_{c}" for c in columns]
    dims = len(s)
    width = eps / math.sqrt(dims) * (1.0 - 1e-9)
    eps2 = eps * eps
    work = f"{checkpoint_dir(spark)}/dbscan-{uuid.uuid4().hex}"
    pts = points.select("journey_id", *s)

    distinct = (pts.groupBy(*s).agg(F.count(F.lit(1)).alias("w"), F.min("journey_id").alias("pid"))
                .withColumns({f"k{i}": F.floor(F.col(c) / width).cast("long") for i, c in enumerate(s)}))
    distinct = distinct.withColumn("cell", F.array(*[F.col(f"k{i}") for i in range(dims)]))
    cells = _written(distinct.groupBy("cell", *[f"k{i}" for i in range(dims)])
                     .agg(F.sum("w").alias("W"))
                     .withColumn("dense", F.col("W") >= min_pts), f"{work}/cells")
    dist = _written(distinct.join(cells.select("cell", "dense"), "cell")
                    .select("pid", "w", "cell", "dense", *s), f"{work}/points")

    # Candidate cell pairs, blocked on the highest-variance coordinates.
    var = cells.agg(*[F.variance(f"k{i}").alias(f"k{i}") for i in range(dims)]).first()
    block = sorted(range(dims), key=lambda i: -(var[f"k{i}"] or 0.0))[:block_dims]
    span = int(math.floor(eps / width)) + 1
    offsets = [[]]
    for _ in block:
        offsets = [o + [dlt] for o in offsets for dlt in (-1, 0, 1)]
    a = cells.select(F.col("cell").alias("ca"), F.col("dense").alias("da"),
                     *[F.col(f"k{i}").alias(f"a{i}") for i in range(dims)],
                     *[F.floor(F.col(f"k{i}") / span).alias(f"g{i}") for i in block])
    b = cells.select(F.col("cell").alias("cb"), F.col("dense").alias("db"), F.col("W").alias("wb"),
                     *[F.col(f"k{i}").alias(f"b{i}") for i in range(dims)],
                     F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])).alias("_o"),
                     *[F.floor(F.col(f"k{i}") / span).alias(f"g{i}") for i in block])
    b = b.withColumns({f"g{i}": F.col(f"g{i}") + F.col("_o")[j] for j, i in enumerate(block)}).drop("_o")
    steps = [F.abs(F.col(f"a{i}") - F.col(f"b{i}")) for i in range(dims)]
    near2 = sum(((F.greatest(st - 1, F.lit(0)) * width) ** 2 for st in steps), F.lit(0.0))
    far2 = sum((((st + 1) * width) ** 2 for st in steps), F.lit(0.0))
    cell_pairs = _written(a.join(b, [f"g{i}" for i in block]).where(near2 <= eps2 * (1 + 1e-9))
                          .select("ca", "cb", "da", "db", "wb", (far2 <= eps2 * (1 - 1e-9)).alias("full"),
                                  *[f"a{i}" for i in range(dims)], *[f"b{i}" for i in range(dims)]),
                          f"{work}/cell_pairs")

    def sq_dist(x: str, y: str):
        return sum(((F.col(f"{x}{c}") - F.col(f"{y}{c}")) ** 2 for c in s), F.lit(0.0))

    # Points of sparse cells against the points of their partially covered neighbour cells.
    sparse_pts = dist.where(~F.col("dense")).select(F.col("pid").alias("p"), F.col("cell").alias("ca"),
                                                    *[F.col(c).alias(f"p_{c}") for c in s])
    partial = cell_pairs.where(~F.col("full") & ~F.col("da")).select("ca", "cb")
    others = dist.select(F.col("pid").alias("q"), F.col("cell").alias("cb"), F.col("w").alias("wq"),
                         *[F.col(c).alias(f"q_{c}") for c in s])
    near_pairs = _written(sparse_pts.join(partial, "ca").join(others, "cb")
                          .where(sq_dist("p_", "q_") <= eps2).select("p", "ca", "q", "cb", "wq"),
                          f"{work}/near_pairs")
    whole = (cell_pairs.where(F.col("full") & ~F.col("da")).groupBy("ca").agg(F.sum("wb").alias("whole")))
    counted = (sparse_pts.select("p", "ca").join(whole, "ca", "left")
               .join(near_pairs.groupBy("p").agg(F.sum("wq").alias("part")), "p", "left")
               .select("p", (F.coalesce("whole", F.lit(0)) + F.coalesce("part", F.lit(0))).alias("nbrs")))
    core = _written(dist.join(counted, F.col("pid") == F.col("p"), "left")
                    .where(F.col("dense") | (F.col("nbrs") >= min_pts)).select("pid", "cell"),
                    f"{work}/core")

    # One node per cell with core points, named by its smallest core point.
    nodes = core.groupBy("cell").agg(F.min("pid").alias("node"))
    na = nodes.select(F.col("cell").alias("ca"), F.col("node").alias("src"))
    nb = nodes.select(F.col("cell").alias("cb"), F.col("node").alias("dst"))
    whole_edges = cell_pairs.where(F.col("full")).select("ca", "cb").join(na, "ca").join(nb, "cb")
    core_p = core.select(F.col("pid").alias("p"))
    core_q = core.select(F.col("pid").alias("q"))
    sparse_edges = (near_pairs.join(core_p, "p", "left_semi").join(core_q, "q", "left_semi")
                    .select("ca", "cb").distinct().join(na, "ca").join(nb, "cb"))
    known = whole_edges.select("src", "dst").unionByName(sparse_edges.select("src", "dst"))

    # Partly covered pairs of dense cells: their outermost points link most of them at once.
    dense_pts = dist.where(F.col("dense")).select("pid", "cell", *s)
    bounds = _written(dense_pts.groupBy("cell").agg(
        F.array(*[F.min(c) for c in s]).alias("lo"), F.array(*[F.max(c) for c in s]).alias("hi"),
        F.array_distinct(F.array(*[f("pid", c) for f in (F.min_by, F.max_by) for c in s])).alias("outer")), f"{work}/bounds")
    outer = _written(dense_pts.join(bounds.select(F.explode("outer").alias("pid")), "pid", "left_semi"), f"{work}/outer")
    dd = (cell_pairs.where(~F.col("full") & F.col("da") & F.col("db")).select("ca", "cb").join(na, "ca").join(nb, "cb")
          .where(F.col("src") < F.col("dst")))

    def side(points: DataFrame, cell: str, prefix: str) -> DataFrame:
        return points.select(F.col("cell").alias(cell), *[F.col(c).alias(f"{prefix}{c}") for c in s])

    outer_edges = (dd.join(side(outer, "ca", "p_"), "ca").join(side(outer, "cb", "q_"), "cb")
                   .where(sq_dist("p_", "q_") <= eps2).select("src", "dst").distinct())
    comp = connected_components(spark, known.unionByName(outer_edges).where(F.col("src") != F.col("dst")),
                                f"{work}/components")
    clusters = _written(nodes.join(comp, "node", "left")
                        .select("cell", F.coalesce("root", "node").alias("cluster")), f"{work}/linked")

    # Only cells that are still apart are compared point by point, where one comes near the other's points.
    def end(x: str) -> DataFrame:
        return clusters.join(bounds, "cell").select(F.col("cell").alias(f"c{x}"), F.col("cluster").alias(f"root_{x}"),
                                                    F.col("lo").alias(f"lo_{x}"), F.col("hi").alias(f"hi_{x}"))

    def gap2(lo, hi, box: str):
        return sum((F.greatest(F.col(f"lo_{box}")[i] - hi(i), lo(i) - F.col(f"hi_{box}")[i], F.lit(0.0)) ** 2
                    for i in range(dims)), F.lit(0.0))
    apart = _written(dd.select("ca", "cb").join(end("a"), "ca").join(end("b"), "cb")
                     .where((F.col("root_a") != F.col("root_b"))
                            & (gap2(lambda i: F.col("lo_a")[i], lambda i: F.col("hi_a")[i], "b") <= eps2 * (1 + 1e-9))),
                     f"{work}/apart")
    if not apart.isEmpty():
        near = {}
        for x, other, prefix in (("a", "b", "p_"), ("b", "a", "q_")):
            def at(i, prefix=prefix):
                return F.col(f"{prefix}{s[i]}")
            near[x] = (apart.join(side(dense_pts, f"c{x}", prefix), f"c{x}").where(gap2(at, at, other) <= eps2 * (1 + 1e-9))
                       .select("ca", "cb", *(["root_a", "root_b"] if x == "a" else []), *[f"{prefix}{c}" for c in s]))
        last = (near["a"].join(near["b"], ["ca", "cb"]).where(sq_dist("p_", "q_") <= eps2)
                .select(F.col("root_a").alias("src"), F.col("root_b").alias("dst")).distinct())
        merged = connected_components(spark, last, f"{work}/merged").withColumnRenamed("root", "whole")
        clusters = _written(clusters.join(merged, F.col("cluster") == F.col("node"), "left")
                            .select("cell", F.coalesce("whole", "cluster").alias("cluster")), f"{work}/clusters")

    # Border points: sparse non-core points next to a cell with core points.
    c_of = clusters.select(F.col("cell").alias("cb"), "cluster")
    non_core = sparse_pts.select("p", "ca").join(core_p, "p", "left_anti")
    by_cell = (non_core.join(cell_pairs.where(F.col("full")).select("ca", "cb"), "ca")
               .join(c_of, "cb").select("p", "cluster"))
    by_point = (near_pairs.join(non_core.select("p"), "p", "left_semi").join(core_q, "q", "left_semi")
                .join(c_of, "cb").select("p", "cluster"))
    border = by_cell.unionByName(by_point).groupBy("p").agg(F.min("cluster").alias("bc"))

    lab = (dist.select("pid", "cell", *s)
           .join(core.select("pid", F.lit(True).alias("is_core")), "pid", "left")
           .join(clusters, "cell", "left")
           .join(border, F.col("pid") == F.col("p"), "left")
           .select(*s, F.when(F.col("is_core"), F.col("cluster")).otherwise(F.coalesce("bc", F.lit(-1)))
                   .cast("bigint").alias("cluster"),
                   F.coalesce("is_core", F.lit(False)).alias("is_core")))
    return pts.join(lab, s).select("journey_id", "cluster", "is_core")


# ------------------------------------------------------ failure classifier

CLASS_NAMES = ["p_elf", "p_foa", "p_ipfr180"]
CLASSIFIER_FEATURES = [c for c in CATEGORICAL_COLUMNS if c != "label"] + ["system_age"]


def training_rows(table: DataFrame, seed: int = 42, side: str = "train") -> DataFrame:
    """The labelled rows of the new-part table that the classifier learns from, or those held out."""
    rows = table.where(F.col("label").isin(0, 1, 2))
    return rows.withColumn("_side", split_side(table.columns, seed)).where(F.col("_side") == side)


def train_failure_classifier(table: DataFrame, seed: int = 42, num_trees: int = 100,
                             max_depth: int = 12):
    """Random forest on the new-part table; returns (held-out predictions, model, accuracy)."""
    train, test = (training_rows(table, seed, side) for side in ("train", "test"))
    assembler = VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features", handleInvalid="keep")
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                maxDepth=max_depth, maxBins=64, seed=seed)
    model = Pipeline(stages=[assembler, rf]).fit(train)
    pred = predict_classes(model, test)
    acc = pred.select(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    return pred.select("rma", "label", "predicted", *CLASS_NAMES), model, acc


def predict_classes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows).withColumn("_p", vector_to_array("probability"))
    probs = {name: F.col("_p")[i] for i, name in enumerate(CLASS_NAMES)}
    best = F.array_position(F.col("_p"), F.array_max("_p")) - 1
    return scored.withColumns(probs).withColumn("predicted", best.cast("int"))


def feature_importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray()
    rows = [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(CLASSIFIER_FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double")


# ----------------------------------------------------- repaired-part models

def counted_tokens(columns: list[str]) -> Column:
    """Each name of the given count maps, prefixed by its map, as often as it was counted.

    The leading token, one in every row, keeps the vocabulary from being empty.
    """
    names = [F.flatten(F.transform(F.map_entries(c), lambda e, c=c: F.array_repeat(
        F.concat(F.lit(f"{c}:"), e["key"]), e["value"].cast("int")))) for c in columns]
    return F.concat(F.array(F.lit("row")), *[F.coalesce(n, F.array().cast("array<string>")) for n in names])


def repaired_part_models(table: DataFrame, numeric: list[str], counts: list[str],
                         seed: int = 42) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Held-out confusion counts of two forests on the same split, and the fitted models.

    ``three`` predicts the label (0, 1 or 2); ``two`` predicts it once label 2 has become 0.
    """
    rows = checkpointed(table.select("label", *numeric, counted_tokens(counts).alias("tokens"),
                                     F.rand(seed).alias("_draw")))
    labels = {"three": F.col("label"), "two": F.when(F.col("label") == 2, 0).otherwise(F.col("label"))}
    reports, models = [], {}
    for name, label in labels.items():
        labelled = rows.withColumn("label", label.cast("int"))
        stages = [CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=2**31 - 1),
                  VectorAssembler(inputCols=[*numeric, "counts"], outputCol="features", handleInvalid="keep"),
                  RandomForestClassifier(labelCol="label", numTrees=100, maxDepth=10, maxBins=64, seed=seed)]
        models[name] = Pipeline(stages=stages).fit(labelled.where("_draw >= 0.25"))
        scored = models[name].transform(labelled.where("_draw < 0.25"))
        reports.append(scored.groupBy("label", F.col("prediction").cast("int").alias("predicted"))
                       .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("model"), "label", "predicted", "n"))
    return reports[0].unionByName(reports[1]), models

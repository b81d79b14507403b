"""Failure preparation and machine-learning jobs over a folder of source tables.

Journey features come from the journey reports; the failure classifier is
trained on the new-part table built from the failure export.  Fitted models
are kept per session and dataset, so scoring and importances reuse the model
trained by the classifier job; ``run_*`` functions persist models and tables.
"""

from __future__ import annotations

import json

from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparetrace.operators import dimensions, failure_prep as fp, journey_reports as jr, ml
from sparetrace.plans.context import Dataset
from sparetrace.sources import storage
from sparetrace.sources.sinks import write_table

_MODELS: dict[tuple[str, str], tuple] = {}


# --------------------------------------------------------- failure tables

def failure_cohorts_job(spark: SparkSession, root: str, exclude_prime: bool = False) -> DataFrame:
    return fp.failure_cohorts(Dataset(spark, root).failures(), exclude_prime)


def label_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.label_encoding(Dataset(spark, root).failures())


def dictionary_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.dictionary_lookup(Dataset(spark, root).failures())


def mean_imputation_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.mean_imputation(Dataset(spark, root).failures())


def zscore_normalisation_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.zscore_normalisation(Dataset(spark, root).failures())


def mean_normalisation_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.mean_normalisation(Dataset(spark, root).failures())


def minmax_scaling_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.minmax_scaling(Dataset(spark, root).failures())


def quantile_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.quantile_bands(Dataset(spark, root).failures())


def approx_quantile_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return fp.approx_quantile_bands(Dataset(spark, root).failures())


def experience_bands_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return fp.experience_bands(ds.returns(), ds.raw("engineers"))


def saved_dictionaries(ds: Dataset, supplier: bool = False) -> DataFrame:
    """Value dictionaries of the new-part or supplier table, saved for whoever encodes later rows."""
    path = ds.work_dir("supplier_dictionaries" if supplier else "new_part_dictionaries")
    if not storage.is_complete(ds.spark, path):
        write_table(fp.new_part_dictionaries(ds.failures(), supplier), path)
    return ds.spark.read.parquet(path)


def build_new_part_table_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return fp.build_new_part_table(ds.failures(), saved_dictionaries(ds))


def build_supplier_table_job(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return fp.build_supplier_table(ds.failures(), saved_dictionaries(ds, supplier=True))


def run_label_encoding(spark: SparkSession, root: str, out_dir: str) -> str:
    """Save the value dictionaries of the categorical failure columns."""
    return write_table(fp.label_encoding(Dataset(spark, root).failures()), f"{out_dir}/dictionaries")


# ------------------------------------------------------------ journey ML

def journey_features(spark: SparkSession, root: str) -> DataFrame:
    """The journey feature table, materialised once per dataset (it feeds every model)."""
    ds = Dataset(spark, root)

    def build():
        jl = ds.journey_ledger()
        coords = dimensions.org_coordinates(ds.raw("orgs"), ds.raw("places"))
        returns = ds.returns()
        table = ml.journey_feature_table(
            jr.journey_counters(jl, returns, ds.current_repairs()), jr.journey_route(jl),
            jr.consumption_split(jl, coords), jr.system_age(jl),
            jr.engineer_experience(jl, returns, ds.raw("engineers")), jr.part_status(jl, returns))
        path = ds.work_dir("features")
        table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return ds._cached("journey_features", build)


def journey_feature_table_job(spark: SparkSession, root: str) -> DataFrame:
    return journey_features(spark, root)


def stratified_sample_job(spark: SparkSession, root: str, n_foa: int = 50, n_rest: int = 200,
                          seed: int = 42) -> DataFrame:
    return ml.stratified_sample(journey_features(spark, root), n_foa, n_rest, seed)


def balanced_sample_job(spark: SparkSession, root: str, seed: int = 42, binary: bool = False) -> DataFrame:
    return ml.balanced_sample(journey_features(spark, root), seed, binary)


def train_test_split_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return ml.train_test_split(journey_features(spark, root), seed)


def feature_selection_anova_job(spark: SparkSession, root: str) -> DataFrame:
    return ml.feature_selection_anova(journey_features(spark, root))


def zero_feature_pruning_job(spark: SparkSession, root: str) -> DataFrame:
    return ml.zero_feature_pruning(journey_features(spark, root))


def selected_features(spark: SparkSession, root: str) -> list[str]:
    """Names of the significant features (a handful of strings: model-sized)."""
    sel = feature_selection_anova_job(spark, root).where("selected").select("feature").collect()
    chosen = [r.feature for r in sel]
    return [c for c in ml.JOURNEY_FEATURES if c in chosen] or list(ml.JOURNEY_FEATURES)


def _points(spark: SparkSession, root: str):
    feats = journey_features(spark, root)
    cols = selected_features(spark, root)
    return ml.scaled_points(feats, cols), cols, feats


def kmeans_elbow_job(spark: SparkSession, root: str) -> DataFrame:
    points, _, _ = _points(spark, root)
    return ml.kmeans_elbow(points)


def kmeans_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    points, _, _ = _points(spark, root)
    return ml.kmeans_clusters(points)[0]


def run_kmeans_clusters(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Cluster journeys and save the centres in original units and the assignment."""
    points, cols, feats = _points(spark, root)
    assigned, model = ml.kmeans_clusters(points)
    return {"clusters": write_table(assigned, f"{out_dir}/kmeans_clusters"),
            "centres": write_table(ml.kmeans_centres(model, feats, cols), f"{out_dir}/kmeans_centres")}


def dbscan_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    points, cols, _ = _points(spark, root)
    return ml.dbscan(spark, points, cols)


def cluster_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    feats = journey_features(spark, root)
    lab = dbscan_clusters_job(spark, root)
    return (lab.join(feats.select("journey_id", "part_status"), "journey_id")
            .groupBy("cluster", "part_status").agg(F.count(F.lit(1)).alias("n")))


def cluster_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every feature (original units) per density cluster, noise included."""
    feats = journey_features(spark, root)
    lab = dbscan_clusters_job(spark, root)
    return (lab.join(feats, "journey_id").groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in ml.JOURNEY_FEATURES]))


def run_cluster_profiles(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    return {"profiles": write_table(cluster_profiles_job(spark, root), f"{out_dir}/cluster_profiles"),
            "means": write_table(cluster_feature_means(spark, root), f"{out_dir}/cluster_means")}


def pca_components_job(spark: SparkSession, root: str) -> DataFrame:
    points, cols, _ = _points(spark, root)
    return ml.pca_components(points, len(cols))[0]


def run_pca_components(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Save the fitted projection and the k-means centres projected on it."""
    points, cols, _ = _points(spark, root)
    table, model = ml.pca_components(points, len(cols))
    model.write().overwrite().save(f"{out_dir}/pca_model")
    _, km = ml.kmeans_clusters(points)
    centres = spark.createDataFrame([(i, Vectors.dense(c)) for i, c in enumerate(km.clusterCenters())],
                                    "cluster int, x vector")
    write_table(model.transform(centres).select("cluster", "pc"), f"{out_dir}/pca_centres")
    return {"components": write_table(table, f"{out_dir}/pca_components")}


# ------------------------------------------------------ failure classifier

def _classifier(spark: SparkSession, root: str):
    ds = Dataset(spark, root)
    key = (spark.sparkContext.applicationId, ds.version)
    if key not in _MODELS:
        dicts = saved_dictionaries(ds)
        table = spark.read.parquet(write_table(fp.build_new_part_table(ds.failures(), dicts), ds.work_dir("new_part_table")))
        pred, model, acc = ml.train_failure_classifier(table)
        _MODELS[key] = (pred, model, acc, table, dicts)
    return _MODELS[key]


def train_failure_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return _classifier(spark, root)[0]


def feature_importances_job(spark: SparkSession, root: str) -> DataFrame:
    return ml.feature_importances(_classifier(spark, root)[1], spark)


def score_new_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Class percentages of unlabelled (or Prime) failures from the trained classifier."""
    _, model, _, table, dicts = _classifier(spark, root)
    ds = Dataset(spark, root)
    failures = fp.with_system_age(ds.failures())
    mean = ml.training_rows(table).select(F.avg("system_age")).scalar()
    todo = failures.where(F.col("label").isNull() | (F.col("label") == "Prime"))
    cats = [c for c in fp.CATEGORICAL_COLUMNS if c != "label"]
    enc = fp.encode(todo.select("rma", "system_age", *cats), dicts, cats)
    enc = enc.withColumn("system_age", F.coalesce("system_age", mean))
    pred = ml.predict_classes(model, enc)
    return pred.select("rma", *[(F.col(p) * 100.0).alias(p.replace("p_", "pct_")) for p in ml.CLASS_NAMES],
                       "predicted")


def run_train_failure_classifier(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Save the model, its dictionaries and the held-out accuracy."""
    pred, model, acc, _, dicts = _classifier(spark, root)
    model.write().overwrite().save(f"{out_dir}/classifier")
    write_table(dicts, f"{out_dir}/classifier_dictionaries")
    spark.createDataFrame([(json.dumps({"holdout_accuracy": acc}),)], "metrics string") \
        .write.mode("overwrite").text(f"{out_dir}/classifier_metrics")
    return {"predictions": write_table(pred, f"{out_dir}/classifier_predictions")}


def run_journey_feature_table(spark: SparkSession, root: str, out_dir: str) -> str:
    return write_table(journey_features(spark, root), f"{out_dir}/journey_features")

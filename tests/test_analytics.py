"""Statistics and model jobs: brute-force DBSCAN, exact sampling, F tail, k-means law, bands."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparetrace.operators import failure_prep as fp, ml
from sparetrace.plans import analytics
from tests.conftest import data_dir


def brute_dbscan(points: dict[int, tuple], eps: float, min_pts: int) -> dict[int, tuple[int, bool]]:
    ids = sorted(points)
    nb = {i: [j for j in ids if math.dist(points[i], points[j]) <= eps] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_pts}
    comp = {}
    for i in sorted(core):
        if i in comp:
            continue
        stack, members = [i], []
        comp[i] = None
        while stack:
            x = stack.pop()
            members.append(x)
            for y in nb[x]:
                if y in core and y not in comp:
                    comp[y] = None
                    stack.append(y)
        name = min(members)
        for m in members:
            comp[m] = name
    out = {}
    for i in ids:
        if i in core:
            out[i] = (comp[i], True)
        else:
            cl = [comp[j] for j in nb[i] if j in core]
            out[i] = (min(cl) if cl else -1, False)
    return out


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up points for the test: two tight blobs, repeated points, and scattered noise.
    pts = [(0.1 + rng.normal(0, 0.03), 0.1 + rng.normal(0, 0.03)) for _ in range(12)]
    pts += [(0.9 + rng.normal(0, 0.03), 0.8 + rng.normal(0, 0.03)) for _ in range(12)]
    pts += [(0.5, 0.5)] * 3 + [(0.05, 0.95), (0.95, 0.05), (0.5, 0.98)]
    points = {i + 1: p for i, p in enumerate(pts)}
    df = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in points.items()],
                               "journey_id long, s_a double, s_b double")
    got = {r.journey_id: (r.cluster, r.is_core) for r in ml.dbscan(spark, df, ["a", "b"], eps=0.3).collect()}
    assert got == brute_dbscan(points, 0.3, 5)


@pytest.mark.parametrize("eps,min_pts", [(0.12, 4), (0.2, 6)])
def test_dbscan_cells_match_brute_force(spark, eps, min_pts):
    rng = np.random.default_rng(11)
    # Made-up points for the test in four dimensions: dense blobs that span several grid
    # cells, a thin chain between two blobs, repeated points, a point on a cell boundary
    # and uniform noise, so dense, sparse, wholly and partly covered cell pairs all occur.
    centres = [(0.2, 0.2, 0.5, 0.5), (0.7, 0.3, 0.4, 0.6), (0.5, 0.8, 0.2, 0.3)]
    pts = [tuple(np.clip(np.array(c) + rng.normal(0, 0.05, 4), 0, 1)) for c in centres for _ in range(40)]
    pts += [tuple(np.array(centres[0]) + t * (np.array(centres[1]) - np.array(centres[0])))
            for t in np.linspace(0.1, 0.9, 9)]
    pts += [(0.9, 0.9, 0.9, 0.9)] * 7 + [(0.0, 1.0, 0.0, 1.0)] * 2
    pts += [(eps / 2, eps / 2, eps / 2, eps / 2)]
    pts += [tuple(rng.uniform(0, 1, 4)) for _ in range(40)]
    points = {i + 1: tuple(float(v) for v in p) for i, p in enumerate(pts)}
    df = spark.createDataFrame([(k, *p) for k, p in points.items()],
                               "journey_id long, s_a double, s_b double, s_c double, s_d double")
    out = ml.dbscan(spark, df, ["a", "b", "c", "d"], eps=eps, min_pts=min_pts, block_dims=2)
    got = {r.journey_id: (r.cluster, r.is_core) for r in out.collect()}
    assert got == brute_dbscan(points, eps, min_pts)


def test_dbscan_links_cells_that_only_inner_points_join(spark):
    w = 1 / math.sqrt(2)
    # Made-up points for the test: in each cell, the outermost ones are too far from the other cell.
    cells = [[(0.95, 0.0), (0.0, 0.95), (0.9, 0.9)], [(2.05, 1.9), (2.9, 1.05), (2.1, 1.1)], [(9.1, 9.1), (9.2, 9.2), (9.3, 9.1)]]
    points = {i + 1: (x * w, y * w) for i, (x, y) in enumerate(p for cell in cells for p in cell * 2)}
    df = spark.createDataFrame([(k, *p) for k, p in points.items()], "journey_id long, s_a double, s_b double")
    got = {r.journey_id: (r.cluster, r.is_core) for r in ml.dbscan(spark, df, ["a", "b"], eps=1.0).collect()}
    assert got == brute_dbscan(points, 1.0, 5)
    assert {c for c, _ in got.values()} == {1, 13}


def test_dbscan_leaves_no_linked_cells_for_the_point_by_point_check(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ml, "checkpoint_dir", lambda _spark: str(tmp_path))
    points = spark.range(1, 4001).selectExpr("id AS journey_id", "id / 4000 AS s_a", "id % 7 / 70 AS s_b")
    clusters = ml.dbscan(spark, points, ["a", "b"], eps=0.3).select("cluster").distinct().collect()
    assert [r.cluster for r in clusters] == [1]
    apart, = tmp_path.glob("dbscan-*/apart")
    assert spark.read.parquet(str(apart)).isEmpty()


def test_exact_sample_sizes_and_repeatability(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("journey_id"),
                                     F.when(F.col("id") % 7 == 0, "FOA").otherwise("Debrief").alias("part_status"))
    a = ml.stratified_sample(df, 40, 300, seed=5)
    b = ml.stratified_sample(df, 40, 300, seed=5)
    c = ml.stratified_sample(df, 40, 300, seed=6)
    counts = {r.part_status: r["count"] for r in a.groupBy("part_status").count().collect()}
    assert counts == {"FOA": 40, "Debrief": 300}
    assert sorted(r.journey_id for r in a.collect()) == sorted(r.journey_id for r in b.collect())
    assert sorted(r.journey_id for r in a.collect()) != sorted(r.journey_id for r in c.collect())
    big = ml.stratified_sample(df, 10_000, 5, seed=5)
    assert big.where("part_status = 'FOA'").count() == 142
    bal = ml.balanced_sample(df, seed=1)
    assert {r.part_status: r["count"] for r in bal.groupBy("part_status").count().collect()} == \
        {"FOA": 142, "Debrief": 142}


def test_split_share_and_determinism(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("journey_id"))
    s1 = ml.train_test_split(df, seed=9)
    share = s1.where("side = 'test'").count() / 20000
    assert abs(share - 0.25) < 0.01
    s2 = ml.train_test_split(df.repartition(7), seed=9)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))


def test_kmeans_assignment_law(spark):
    root = data_dir("sf0.001")
    points, cols, _ = analytics._points(spark, root)
    assigned, model = ml.kmeans_clusters(points)
    pdf = points.select("journey_id", F.col("x")).toPandas()
    lab = {r.journey_id: r.cluster for r in assigned.collect()}
    x = np.array([v.toArray() for v in pdf["x"]])
    y = np.array([lab[j] for j in pdf["journey_id"]])
    means = {k: x[y == k].mean(axis=0) for k in set(y)}
    for i in range(len(x)):
        own = ((x[i] - means[y[i]]) ** 2).sum()
        assert all(own <= ((x[i] - m) ** 2).sum() + 1e-9 for m in means.values())


def test_classifier_probabilities(spark):
    root = data_dir("sf0.001")
    pred = analytics.train_failure_classifier_job(spark, root).toPandas()
    probs = pred[["p_elf", "p_foa", "p_ipfr180"]].to_numpy()
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-6)
    assert (pred["predicted"].to_numpy() == probs.argmax(axis=1)).all()
    imp = analytics.feature_importances_job(spark, root).toPandas()
    assert abs(imp["importance"].sum() - 1.0) < 1e-6 and (imp["importance"] >= 0).all()
    scored = analytics.score_new_parts_job(spark, root).toPandas()
    assert np.allclose(scored[["pct_elf", "pct_foa", "pct_ipfr180"]].sum(axis=1), 100.0, atol=1e-4)


def test_quantile_bands_match_numpy(spark):
    root = data_dir("sf0.001")
    failures = analytics.Dataset(spark, root).failures()
    ages = [r.a for r in fp.with_system_age(failures).where("system_age IS NOT NULL")
            .select(F.col("system_age").alias("a")).collect()]
    edges = np.percentile(ages, [i * 12.5 for i in range(9)])
    bands = fp.quantile_bands(failures).collect()
    assert sum(r.n for r in bands) == len(ages)
    if len(set(edges)) == 9:
        for r in bands:
            assert abs(r.lower - edges[r.band]) < 1e-6 and abs(r.upper - edges[r.band + 1]) < 1e-6


def test_minmax_round_trip_and_zscore(spark):
    root = data_dir("odd")
    # rma repeats in this data, so each row gets its own id before joining back.
    failures = (analytics.Dataset(spark, root).failures()
                .withColumn("rma", F.monotonically_increasing_id().cast("string")).checkpoint())
    mm = fp.minmax_scaling(failures).join(fp.with_system_age(failures).select("rma", "elf_days", "system_age"),
                                          "rma").collect()
    for r in mm:
        if r.elf_days is not None:
            assert abs(r.back_elf_days - r.elf_days) < 1e-6 and 0.0 <= r.s_elf_days <= 1.0
    z = [r.z_elf_days for r in fp.zscore_normalisation(failures).collect() if r.z_elf_days is not None]
    assert abs(np.mean(z)) < 1e-6 and abs(np.std(z, ddof=1) - 1.0) < 1e-6


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_new_part_table_codes(spark, dataset):
    failures = analytics.Dataset(spark, data_dir(dataset)).failures()
    table = fp.build_new_part_table(failures)
    labels = {r.label for r in failures.select("label").distinct().collect()}
    known = sorted(x for x in labels if x is not None)
    codes = {r.label for r in table.select("label").distinct().collect()}
    assert codes <= set(range(len(known) + 1))
    assert table.where("system_age < 0").count() == 0
    assert table.where("system_age IS NULL").count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dictionary_codes_are_sorted_ranks(spark, parts):
    # made-up rows: repeated values, nulls, a column with many values and one with a single value
    rows = [(f"v{i % 23:02d}", None if i % 5 == 0 else str(i % 4), "same") for i in range(200)]
    rows += [(None, "0", "same"), ("v00", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {(r.column_name, r.value): r.code
               for r in fp.fit_dictionaries(df, ["a", "b", "c"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    want = {}
    for k, c in enumerate("abc"):
        values = [r[k] for r in rows]
        known = sorted({v for v in values if v is not None})
        want.update({(c, v): i for i, v in enumerate(known)})
        if None in values:
            want[(c, None)] = len(known)
    assert got == want


def test_anova_gives_constants_no_statistic_and_others_the_worked_one(spark):
    rows = spark.range(60_000).selectExpr("if(id % 2 = 0, 'a', 'b') part_status", "567.1234D c", "1234.567D d")
    out = ml.feature_selection_anova(rows, columns=["c", "d"]).collect()
    assert [(r.f_stat, r.p_value, r.selected) for r in out] == [(None, None, False)] * 2
    # Groups (1, 2, 3) and (2, 3, 4) around a large offset: between 1.5, within 4, so F = 1.5 / (4 / 4).
    values = [("a", 1e6 + k) for k in (1, 2, 3)] + [("b", 1e6 + k) for k in (2, 3, 4)]
    one = ml.feature_selection_anova(spark.createDataFrame(values, "part_status string, x double"), columns=["x"]).first()
    assert abs(one.f_stat - 1.5) < 1e-6 and abs(one.p_value - 0.2879) < 1e-3

"""Boundary cases worked out by hand from the algorithm's formulas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.functions.distance import euclidean, mahalanobis, root_manhattan
from chunkwise.operators.absorb import model_frame, radius_of, score_batch, summaries_of
from chunkwise.operators.batch_scoring import assign
from chunkwise.operators.kmedians import farthest_first_seeds, kmedians
from chunkwise.operators.profile import screen
from chunkwise.operators.quantiles import exact_median
from chunkwise.operators.summary import merge_summaries
from chunkwise.params import ClusterParams, iteration_budget, seed_count
from chunkwise.plans.chunked import final_labels

PTS = "key BIGINT, point_id STRING, features ARRAY<DOUBLE>"


def one_d(spark, values, key=1, prefix="p"):
    rows = [(key, f"{prefix}{i:03d}", [float(v)]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PTS)


def test_euclidean_and_root_manhattan(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "x ARRAY<DOUBLE>, c ARRAY<DOUBLE>")
    r = df.select(euclidean(F.col("x"), F.col("c")).alias("e"),
                  root_manhattan(F.col("x"), F.col("c")).alias("m")).first()
    assert r["e"] == pytest.approx(5.0)
    assert r["m"] == pytest.approx(math.sqrt(7))


def test_summary_moments_and_mahalanobis(spark):
    pts = spark.createDataFrame([(1, "a", [0.0, 0.0]), (1, "b", [2.0, 4.0])], PTS)
    state = summaries_of(pts.withColumn("cluster_id", F.lit(0)), 2)
    n, s, q = state[1][0]
    assert (n, s, q) == (2, [2.0, 4.0], [4.0, 16.0])
    model = model_frame(spark, state, {1: 100.0})
    c = model.select(F.explode("clusters").alias("c")).first()["c"]
    assert list(c["mean"]) == [1.0, 2.0] and list(c["sigma"]) == [1.0, 2.0]
    d = spark.createDataFrame([([4.0, 10.0], [1.0, 2.0], [1.0, 2.0])],
                              "x ARRAY<DOUBLE>, m ARRAY<DOUBLE>, s ARRAY<DOUBLE>")
    assert d.select(mahalanobis(F.col("x"), F.col("m"), F.col("s"))).first()[0] == \
        pytest.approx(5.0)


def test_summaries_merge_by_cluster(spark):
    """Cluster 0 is on both sides, 1 and 2 on one each; models differ in their dimensions."""
    schema = "key BIGINT, cluster_id INT, n BIGINT, sum ARRAY<DOUBLE>, sumsq ARRAY<DOUBLE>"
    base = spark.createDataFrame([(1, 0, 2, [1.0, 2.0], [3.0, 4.0]), (1, 1, 1, [5.0, 5.0], [25.0, 25.0])], schema)
    delta = spark.createDataFrame([(1, 0, 3, [10.0, 20.0], [30.0, 40.0]), (7, 2, 1, [9.0], [81.0])], schema)
    assert sorted(map(tuple, merge_summaries(base, delta, ["key", "cluster_id"], 2).collect())) == [
        (1, 0, 5, [11.0, 22.0], [33.0, 44.0]), (1, 1, 1, [5.0, 5.0], [25.0, 25.0]), (7, 2, 1, [9.0], [81.0])]


def test_farthest_first_traversal(spark):
    sample = one_d(spark, [0, 1, 10, 11, 50]).withColumn(
        "hash", F.when(F.col("point_id") == "p000", 0).otherwise(100).cast("bigint"))
    seeds = farthest_first_seeds(sample, {1: 3})
    assert [c[0] for _, c in seeds[1]] == [0.0, 50.0, 11.0]


def test_seeds_repeat_when_points_run_out(spark):
    sample = one_d(spark, [7, 7]).withColumn("hash", F.lit(1).cast("bigint"))
    seeds = farthest_first_seeds(sample, {1: 2})
    assert [c[0] for _, c in seeds[1]] == [7.0, 7.0]


def test_kmedians_uses_medians(spark):
    sample = one_d(spark, [0, 1, 5, 100, 101, 110]).withColumn("hash", F.lit(1).cast("bigint"))
    km = kmedians(sample, {1: {0: [0.0], 1: [110.0]}}, {1: 50})
    assert sorted(c[0] for c in km.centers[1].values()) == [1.0, 101.0]


def test_iteration_budget_and_seed_count():
    assert seed_count(10, 1, 5) == 3
    assert [iteration_budget(1, n, 1) for n in (1_199_999, 1_200_000, 1_800_000, 2_000_000)] \
        == [50, 40, 35, 30]


def test_absorb_and_sweep_thresholds(spark):
    state = summaries_of(one_d(spark, [-1, 1]).withColumn("cluster_id", F.lit(0)), 1)
    p = {1: ClusterParams(key=1, dims=1, k=1)}
    pts = spark.createDataFrame([(1, "a", [3.9]), (1, "b", [4.0]), (1, "c", [6.0])], PTS)
    first = {r["point_id"]: r["accepted"] for r in
             score_batch(pts, model_frame(spark, state, radius_of(p))).collect()}
    assert first == {"a": True, "b": False, "c": False}
    swept = {r["point_id"]: r["accepted"] for r in score_batch(
        pts, model_frame(spark, state, radius_of(p, "final_alpha"))).collect()}
    assert swept["b"] and not swept["c"]


def test_frozen_batch_keeps_summaries(spark):
    state = summaries_of(one_d(spark, [-1, 1]).withColumn("cluster_id", F.lit(0)), 1)
    p = {1: ClusterParams(key=1, dims=1, k=1)}
    pts = spark.createDataFrame([(1, "a", [3.5]), (1, "b", [5.0])], PTS)
    out = {r["point_id"]: (r["accepted"], r["distance"]) for r in
           score_batch(pts, model_frame(spark, state, radius_of(p))).collect()}
    assert out["a"][0] and not out["b"][0]
    assert out["b"][1] == pytest.approx(5.0)


@pytest.mark.parametrize("zeros,far,evicted,dist", [(16, 17, True, 4.0), (15, 16, False, 3.873)])
def test_trim_boundary(spark, zeros, far, evicted, dist):
    pts = one_d(spark, [0] * zeros + [far]).withColumn("cluster_id", F.lit(0))
    state = summaries_of(pts, 1)
    model = model_frame(spark, state, {1: 4.0})
    row = score_batch(pts.where(F.col("features")[0] == far).drop("cluster_id"), model).first()
    assert row["distance"] == pytest.approx(dist, abs=1e-3)
    assert row["accepted"] is (not evicted)


@pytest.mark.parametrize("zeros,flagged,z", [(120, True, 11.0), (80, False, 9.0)])
def test_screen_boundary(spark, zeros, flagged, z):
    pts = one_d(spark, [0] * zeros + [1000])
    out = screen(pts, ["key"], F.lit(10.0)).where(F.col("features")[0] == 1000).first()
    assert out["max_z"] == pytest.approx(z, rel=1e-6)
    assert out["is_outlier"] is flagged


def test_sigma_never_nan(spark):
    state = summaries_of(one_d(spark, [0.1, 0.1, 0.1]).withColumn("cluster_id", F.lit(0)), 1)
    m = model_frame(spark, state, {1: 1.0}).select(F.explode("clusters").alias("c")).first()
    assert m["c"]["sigma"][0] == 0.0


def test_singleton_cluster_scales_by_a_million(spark):
    state = summaries_of(one_d(spark, [5]).withColumn("cluster_id", F.lit(0)), 1)
    pts = spark.createDataFrame([(1, "a", [5.000003]), (1, "b", [5.00001])], PTS)
    out = {r["point_id"]: r for r in score_batch(pts, model_frame(spark, state, {1: 4.0}))
           .collect()}
    assert out["a"]["distance"] == pytest.approx(3.0, rel=1e-3) and out["a"]["accepted"]
    assert out["b"]["distance"] == pytest.approx(10.0, rel=1e-3) and not out["b"]["accepted"]


def test_nearest_center_tie_goes_to_first(spark):
    pts = one_d(spark, [1])
    assert assign(pts, {1: {1: [2.0], 0: [0.0]}}).first()["cluster_id"] == 0


def test_final_label_rule(spark):
    rounds = spark.createDataFrame(
        [(1, "a", 0), (1, "a", 2), (1, "b", 1), (1, "b", None)],
        "key BIGINT, point_id STRING, label INT")
    sweep = spark.createDataFrame([(1, "b", -1)], "key BIGINT, point_id STRING, label INT")
    out = {r["point_id"]: r["cluster_id"] for r in final_labels(rounds, sweep).collect()}
    assert out == {"a": 2, "b": -1}


def test_exact_median(spark):
    rng = np.random.default_rng(7)
    groups = {0: rng.integers(0, 5, 7).astype(float),  # repeats, odd count
              1: rng.normal(size=10),  # even count
              2: np.array([3.0]),
              3: rng.integers(0, 40_000, 100_001).astype(float)}  # many values, with repeats
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g INT, value DOUBLE")
    out = {r["g"]: r["median"] for r in exact_median(df, ["g"]).collect()}
    for g, vs in groups.items():
        assert out[g] == pytest.approx(float(np.median(vs)))

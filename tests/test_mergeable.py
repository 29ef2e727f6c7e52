"""Operators that work on parts and merge them: core-set seeds and covariances, on made-up points."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.jobs.clustering import seed_from_whole_chunk
from chunkwise.jobs.saved_model import cluster_covariances, score_with_saved_model
from chunkwise.operators.coreset import core_set_seeds
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables


def smallest_radius(values, m):
    """The smallest radius with which ``m`` centers anywhere on the line reach all values."""
    def enough(width):
        used, end = 0, -float("inf")
        for v in sorted(values):
            if v > end:
                used, end = used + 1, v + width
        return used <= m
    return min(b - a for a in values for b in values if b >= a and enough(b - a)) / 2


def test_core_set_seeds_reach_far_enough(spark):
    r = random.Random(9)
    values = {k: [float(r.choice([0, 100, 1000, 5000]) + r.randrange(60)) for _ in range(150)] for k in (1, 2)}
    values[3] = [4.0, 4.0, 9.0] * 5  # two positions for three seeds
    rows = [(k, f"p{i}", r.randrange(10**6), [v]) for k, vs in values.items() for i, v in enumerate(vs)]
    points = spark.createDataFrame(rows, "key BIGINT, point_id STRING, hash BIGINT, features ARRAY<DOUBLE>")
    wanted = {1: 4, 2: 7, 3: 3}
    seeds = core_set_seeds(points, wanted, RunStore(spark, "test-core"), shard=20)
    of = {(k, p): x for k, p, _, x in rows}
    for k, chosen in seeds.items():
        assert len(chosen) == wanted[k] and all(of[k, p] == c for p, c in chosen)
        radius = max(min(abs(v - c[0]) for _, c in chosen) for v in values[k])
        assert radius <= 4 * smallest_radius(values[k], wanted[k])
    assert len({c[0] for _, c in seeds[2]}) == 7 and {c[0] for _, c in seeds[3]} == {4.0, 9.0}


def test_covariances_of_the_saved_clusters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r["dataset_id"], r["cluster_id"], r["dim_a"], r["dim_b"]): r for r in cluster_covariances(spark, root).collect()}
    points = {(r["dataset_id"], r["round_id"], r["point_id"], r["seq"]): r["features"] for r in tables.vectors(spark, root).collect()}
    latest = {}
    for (d, rnd, p, seq), x in points.items():
        if x is not None and None not in x and np.isfinite(x).all():
            latest[d, rnd, p] = max(latest.get((d, rnd, p), (-1, None)), (seq, x), key=lambda s: s[0])
    clusters = {}
    for r in score_with_saved_model(spark, root).where("accepted").collect():
        clusters.setdefault((r["dataset_id"], r["cluster_id"]), []).append(r)
    assert {k[:2] for k in got} == set(clusters)
    dims = {r["dataset_id"]: r["dims"] for r in tables.datasets(spark, root).collect()}
    for (d, c), members in clusters.items():
        x = np.array([latest[d, r["round_id"], r["point_id"]][1] for r in members if len(latest[d, r["round_id"], r["point_id"]][1]) == dims[d]])
        if len(x) != len(members):  # a wrong reading came last
            continue
        y = x - x.mean(0)
        want = y.T @ y / len(x)
        for a in range(dims[d]):
            for b in range(a, dims[d]):
                assert got[d, c, a + 1, b + 1]["covariance"] == pytest.approx(want[a, b], rel=1e-6, abs=1e-6)


def test_whole_chunk_seeds_are_inliers(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    seeds = seed_from_whole_chunk(spark, root)
    assert seeds.groupBy("dataset_id", "center").agg(F.count("*").alias("n")).where("n > 1").count() == 0
    assert seeds.select("dataset_id").distinct().count() == tables.datasets(spark, root).where("fmt = 'vector'").count()

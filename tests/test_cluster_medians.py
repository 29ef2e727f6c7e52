"""Medians of clusters whose points lie in several blocks, and runs that share their points."""

import numpy as np

from chunkwise.operators import cluster_medians as cm
from chunkwise.operators.kmedians import kmedians


def _points(spark, n=3000):
    rng = np.random.default_rng(5)
    x = np.round(np.column_stack([rng.normal(0, 3, n), rng.exponential(2, n)]), 1)  # many equal values
    x[: n // 2] += 20
    frame = spark.createDataFrame([(1, str(i), row) for i, row in enumerate(x.tolist())], "key BIGINT, point_id STRING, features ARRAY<DOUBLE>")
    return x, frame


def test_medians_over_blocks_are_exact(spark):
    x, frame = _points(spark)
    centers = {1: {0: [0.0, 0.0], 1: [20.0, 20.0], 2: [900.0, 900.0]}}
    near = np.abs(x[:, None] - np.array([c for c in centers[1].values()])).sum(2).argmin(1)
    expected = {c: np.median(x[near == c], axis=0).tolist() for c in (0, 1)}
    # Blocks in the order of the values differ most in their medians.
    for frame in (frame.repartition(7), frame.repartitionByRange(7, "features"), cm.in_blocks(frame, {1: len(x)}, 500)):
        assert cm.cluster_medians(frame, centers) == {1: expected}


def test_blocks_keep_every_point(spark):
    x, frame = _points(spark)
    assert sorted(cm.in_blocks(frame, {1: len(x)}, 500).collect()) == sorted(frame.collect())


def test_runs_share_the_points_of_one_key(spark):
    _, frame = _points(spark)
    starts = {101: {0: [0.0, 0.0], 1: [20.0, 20.0]}, 102: {0: [1.0, 1.0], 1: [2.0, 2.0], 2: [25.0, 20.0]}}
    together = kmedians(frame, starts, {101: 20, 102: 20}, source={101: 1, 102: 1})
    for run, start in starts.items():
        assert kmedians(frame, {1: start}, {1: 20}).centers[1] == together.centers[run]

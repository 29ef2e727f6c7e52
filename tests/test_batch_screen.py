"""The screen by numpy against the one by array expressions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.operators.batch_screen import screen_in_batches
from chunkwise.operators.profile import screen


def _points(spark):
    rng = np.random.default_rng(3)
    near = np.round(rng.normal(0, 2, (2001, 3)), 1) + [0, 1_250_000, 5]
    near[:4] *= 30
    rows = [(1, str(i), x) for i, x in enumerate(near.tolist())]
    rows += [(2, str(i), [float(i % 7), 1.0]) for i in range(10)] + [(3, "single", [4.0])]
    return spark.createDataFrame(rows, "key BIGINT, point_id STRING, features ARRAY<DOUBLE>").repartition(6)


def test_both_screens_agree(spark):
    points = _points(spark)
    expected = {(r["key"], r["point_id"]): r for r in screen(points, ["key"], F.lit(4.0)).collect()}
    found = screen_in_batches(points, {1: 3, 2: 2, 3: 1}, {1: 4.0, 2: 4.0, 3: 4.0}).collect()
    assert len(found) == len(expected) == 2012
    assert any(r["is_outlier"] for r in found)
    for r in found:
        other = expected[r["key"], r["point_id"]]
        assert r["max_z"] == pytest.approx(other["max_z"], rel=1e-9)
        assert r["is_outlier"] == other["is_outlier"]


def test_points_do_not_become_a_row_per_coordinate(spark):
    plan = screen_in_batches(_points(spark), {1: 3, 2: 2, 3: 1}, {1: 4.0, 2: 4.0, 3: 4.0})._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "Generate" not in plan

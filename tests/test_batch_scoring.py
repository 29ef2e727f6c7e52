"""Scoring by numpy gives what the expressions on arrays give, to the last bit."""

import random
from chunkwise.operators.absorb import model_frame, score_batch
from chunkwise.operators.batch_scoring import score_in_batches


def test_equals_array_expressions(spark):
    """Models of several dimensions, ties, a cluster without spread, one far from zero, and a key without clusters."""
    r = random.Random(8)
    state = {1: {3: (4, [4.0, 0.0], [8.0, 4.0]), 1: (4, [-4.0, 0.0], [8.0, 4.0]), 7: (1, [9.0, 9.0], [81.0, 81.0])},
             2: {c: (30, [30 * (1.25e6 + r.random()) for _ in range(5)], [30 * (1.25e6 ** 2 + 4e6) for _ in range(5)]) for c in range(6)},
             3: {}}
    rows = [(1, "tie", [0.0, 5.0]), (1, "on it", [9.0, 9.0]), (1, "far", [1e300, -1e300]), (3, "none", [1.0]), (4, "unknown", [1.0])]
    rows += [(1, f"a{i}", [r.uniform(-9, 9), r.uniform(-9, 9)]) for i in range(200)]
    rows += [(2, f"b{i}", [1.25e6 + r.gauss(0, 3) for _ in range(5)]) for i in range(200)]
    r.shuffle(rows)
    points = spark.createDataFrame(rows, "key BIGINT, point_id STRING, features ARRAY<DOUBLE>").repartition(3)
    radius = dict.fromkeys(state, 4.0)
    got = {x["point_id"]: tuple(x) for x in score_in_batches(points, state, radius).collect()}
    assert got == {x["point_id"]: tuple(x) for x in score_batch(points, model_frame(spark, state, radius)).collect()}
    assert len(got) == 403 and got["tie"][3] == 1
    assert score_in_batches(points.limit(0), state, radius).count() == 0

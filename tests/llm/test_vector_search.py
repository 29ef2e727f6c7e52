"""Top-k search and hard negatives against brute force on small made-up vectors."""

import random

import numpy as np
import pytest

from chunkwise.llm.hard_negatives import CoverTree, mine_hard_negatives
from chunkwise.llm.kd_search import KdTree, top_scores
from chunkwise.llm.vector_search import HIGHEST, LOWEST

SCHEMA = "vec_id long, vector array<double>, label int, score string, hits int"


def dot(a, b):
    return sum(int(np.floor(4 * x)) * int(np.floor(4 * y)) for x, y in zip(a, b, strict=False))


def made_up(seed, n=400, width=5):
    """Clusters, copies, ties and rows that take no part; two columns have names the search uses itself."""
    r = random.Random(seed)
    centres = [[r.uniform(-9, 9) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        vector = [c + r.choice([0, 0.25, -0.5]) for c in r.choice(centres)]
        rows.append((i, vector, r.randrange(3), "x", 7))
    rows += [(n, None, 1, "x", 7), (n + 1, [1.0, None, 2.0], 1, "x", 7), (n + 2, [float("nan")] * width, 1, "x", 7),
             (n + 3, [float("inf")] * width, 1, "x", 7), (None, [9.0] * width, 1, "x", 7), (n + 4, [1.0, 2.0], 1, "x", 7),
             (n + 5, rows[0][1], None, "x", 7)]
    return rows + [rows[3], rows[10]]  # delivered twice


def valid(rows):
    return {i: (v, label) for i, v, label, *_ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}


@pytest.mark.parametrize("options", [{}, {"shard": 50, "block": 7, "streams": 3}])
def test_top_scores_equal_brute_force(spark, options):
    rows = made_up(1)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in top_scores(frame.filter("vec_id % 10 = 0"), frame, 8, 4.0, **options).collect()}
    vectors = valid(rows)
    want = set()
    for q in vectors:
        if q % 10 == 0:
            best = sorted((-dot(vectors[q][0], v), i) for i, (v, _) in vectors.items() if i != q)[:8]
            want |= {(q, rank, i, -cost) for rank, (cost, i) in enumerate(best, 1)}
    assert got == want


@pytest.mark.parametrize("options", [{}, {"shard": 60, "block": 9, "streams": 2}])
def test_hard_negatives_equal_brute_force(spark, options):
    rows = made_up(2)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in mine_hard_negatives(frame.filter("vec_id % 20 = 0"), frame, 3, 4, 60, 4.0, **options).collect()}
    vectors = {i: v for i, v in valid(rows).items() if v[1] is not None}
    want = set()
    for a, (vector, label) in vectors.items():
        if a % 20 == 0:
            scored = sorted((-dot(vector, v), i, other) for i, (v, other) in vectors.items() if i != a)
            for cost, p, _ in [s for s in scored if s[2] == label][:3]:
                fit = [s for s in scored if s[2] != label and 60 * -cost <= 100 * -s[0] <= 100 * -cost][:4]
                want |= {(a, p, rank, i, -cost, -c) for rank, (c, i, _) in enumerate(fit, 1)}
    assert want and got == want


def test_empty_tables_and_few_candidates(spark):
    some = spark.createDataFrame([(1, [1.0], 0, "", 0), (2, [2.0], 0, "", 0)], SCHEMA)
    none = some.limit(0)
    assert top_scores(some, none, 3).count() == top_scores(none, some, 3).count() == mine_hard_negatives(none, none).count() == 0
    assert sorted(map(tuple, top_scores(some, some, 3).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]


@pytest.mark.parametrize("size", [1e3, 1e7, 2e9])
def test_scores_are_exact_at_any_size(spark, size):
    r = random.Random(3)
    rows = [(i, [float(r.randrange(int(size)) - int(size) // 2) for _ in range(2)], 0, "", 0) for i in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA)
    for q, _, i, score in top_scores(frame.limit(5), frame, 60).collect():
        assert score == sum(int(a) * int(b) for a, b in zip(rows[q][1], rows[i][1], strict=True))


@pytest.mark.parametrize("tree", [KdTree, CoverTree])
def test_leaves_bound_their_scores(tree):
    r = np.random.default_rng(4)
    centres = r.integers(-50, 50, (12, 3))
    values = (centres[r.integers(0, 12, 3000)] + r.integers(-2, 3, (3000, 3))).astype(float)
    queries = r.integers(-50, 50, (40, 3)).astype(float)
    index = tree(values, leaf=32)
    assert sorted(index.order) == list(range(3000)) and len(index.starts) > 10
    scores = queries @ values[index.order].T
    every = index.bounds(queries, np.full(40, LOWEST), np.full(40, HIGHEST))
    assert (every >= np.maximum.reduceat(scores, index.starts[:-1], axis=1)).all()
    floor = np.sort(scores, axis=1)[:, -20]
    left = index.bounds(queries, floor, np.full(40, HIGHEST))
    assert ((left > -np.inf) | (np.maximum.reduceat(scores, index.starts[:-1], axis=1) < floor[:, None])).all()
    assert (left == -np.inf).mean() > 0.5  # most leaves need no visit

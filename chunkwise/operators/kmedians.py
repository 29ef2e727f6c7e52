"""Farthest-first seeding and k-medians over many models at once.

Both algorithms are iterative.  Every iteration is one distributed pass over
the (persisted) sample of all models together; only the centers, at most
k x d numbers per model, come back to the driver, where the next iteration's
centers are built as a local relation.  Each model stops on its own: at its
iteration budget, or as soon as its centers repeat, after which every
further assignment would be identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.batch_scoring import assign, matrix_of_rows
from chunkwise.operators.cluster_medians import cluster_medians
from chunkwise.operators.small import Centers, collect_small


def _farthest(sample: DataFrame, seeds: dict[int, np.ndarray]) -> DataFrame:
    """Of each batch and model, the point farthest from its nearest seed: ``key, d, point_id, features``.

    ``d`` is the negative distance, so that the least row of all batches is the next seed.
    """
    matrix_of = matrix_of_rows()

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at, distances = batch["key"].to_numpy(zero_copy_only=False), [], []
            for key in np.unique(keys).tolist():
                rows = np.flatnonzero(keys == key)
                columns = np.ascontiguousarray(matrix_of(batch["features"], rows, seeds[key].shape[1]).T)
                nearest = np.full(len(rows), np.inf)
                for seed in seeds[key]:
                    square = np.zeros(len(rows))
                    for x, s in zip(columns, seed, strict=True):
                        square += (x - s) * (x - s)
                    np.minimum(nearest, np.sqrt(square), out=nearest)
                ties = rows[nearest == nearest.max()].tolist()
                at.append(min(ties, key=lambda i: batch["point_id"][i].as_py() or ""))
                distances.append(0.0 - nearest.max())
            found = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([found["key"], pa.array(distances, pa.float64()), found["point_id"], found["features"]],
                                             names=["key", "d", "point_id", "features"])

    return sample.where(F.col("key").isin(list(seeds))).select("key", "point_id", "features").mapInArrow(
        farthest, "key BIGINT, d DOUBLE, point_id STRING, features ARRAY<DOUBLE>")


def farthest_first_seeds(sample: DataFrame, counts: dict[int, int]) -> dict[int, list[tuple]]:
    """Pick ``counts[key]`` seeds per model by farthest-first traversal.

    ``sample`` has ``key, point_id, hash, features``.  Seed 0 is the point with
    the smallest hash (ties: lowest point_id); each next seed is the point
    farthest (Euclidean) from its nearest chosen seed, ties to the lowest
    point_id.  A point can be chosen again once all distances are 0.
    Returns key -> [(point_id, center), ...] in seed order.
    """
    first = sample.groupBy("key").agg(F.min(F.struct("hash", "point_id", "features")).alias("_s"))
    seeds: dict[int, list[tuple]] = {}
    for r in collect_small(first):
        if counts.get(int(r["key"]), 0) > 0:
            seeds[int(r["key"])] = [(r["_s"]["point_id"], list(r["_s"]["features"]))]
    while True:
        active = [k for k, s in seeds.items() if len(s) < counts[k]]
        if not active:
            break
        best = _farthest(sample, {k: np.array([c for _, c in seeds[k]]) for k in active}).groupBy("key").agg(
            F.min(F.struct("d", "point_id", "features")).alias("_b"))
        for r in collect_small(best):
            seeds[int(r["key"])].append((r["_b"]["point_id"], list(r["_b"]["features"])))
    return seeds


@dataclass
class KMediansResult:
    """Outcome of k-medians for every model.

    ``centers``: the centers used by each model's last assignment, so the
    membership is ``assign(sample, centers)``.  ``trace``: key ->
    [(iteration, cost, moved)] for iterations 1..T.
    """

    centers: Centers
    trace: dict[int, list[tuple]]
    iterations: dict[int, int]


def kmedians(sample: DataFrame, initial: Centers, budgets: dict[int, int],
             with_trace: bool = False, source: dict[int, int] | None = None) -> KMediansResult:
    """k-medians: L1 assignment, then coordinate-wise exact median update.

    ``sample`` has ``key, point_id, features`` and should be persisted, best
    :func:`~chunkwise.operators.cluster_medians.in_blocks`.  Several models can share
    the points of one key: ``source[model]`` is that key (not with a trace).
    ``budgets[key]`` is the model's iteration count T.  Empty clusters keep
    their center.
    """
    current = {k: dict(v) for k, v in initial.items()}
    previous: Centers = {}
    trace: dict[int, list[tuple]] = {k: [] for k in initial}
    done: dict[int, int] = {}
    t = 0
    while True:
        t += 1
        active = [k for k in current if k not in done and t <= budgets[k]]
        for k in current:
            if k not in done and t > budgets[k]:
                done[k] = t - 1
        if not active:
            break
        act = set(active)
        if with_trace:
            assigned = assign(sample, {k: current[k] for k in act})
            if t > 1:
                p = assign(sample, {k: previous[k] for k in act}).select(
                    "key", "point_id", F.col("cluster_id").alias("_pc"))
                stats = assigned.join(p, ["key", "point_id"]).groupBy("key").agg(
                    F.sum("l1").alias("cost"),
                    F.count(F.when(F.col("_pc") != F.col("cluster_id"), 1)).alias("moved"))
            else:
                stats = assigned.groupBy("key").agg(F.sum("l1").alias("cost"),
                                                    F.lit(None).cast("bigint").alias("moved"))
            for r in collect_small(stats):
                trace[int(r["key"])].append((t, float(r["cost"]),
                                             None if r["moved"] is None else int(r["moved"])))
        # The last assignment needs no new centers.
        updating = [k for k in active if t < budgets[k]]
        done.update({k: t for k in active if t == budgets[k]})
        if not updating:
            continue
        found = cluster_medians(sample, {k: current[k] for k in updating}, source)
        updated: Centers = {k: {**current[k], **found.get(k, {})} for k in updating}
        for k in updating:
            previous[k] = current[k]
            if updated[k] == current[k]:  # a fixed point: every later assignment would be the same
                done[k] = t
            else:
                current[k] = updated[k]
    if with_trace:
        for k, rows in trace.items():
            last = rows[-1] if rows else None
            for it in range(len(rows) + 1, budgets[k] + 1):
                rows.append((it, last[1], 0))
    return KMediansResult(centers=current, trace=trace, iterations=done)

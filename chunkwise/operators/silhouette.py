"""How well separated clusters are: the silhouette, from cluster moments instead of pairs of points.

The mean squared distance of a point to the members of a cluster is its squared
distance to their mean plus their mean squared distance to that mean.  Both terms
are sums of squares of differences, so a constant added to a coordinate changes
nothing, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.distance import squared_euclidean
from chunkwise.operators.batch_scoring import matrix_of_rows
from chunkwise.operators.small import collect_small
from chunkwise.operators.summary import bounded_broadcast, summarize


def silhouette(points: DataFrame, width: int) -> DataFrame:
    """``key, silhouette``: the mean over all points; no row for a model of fewer than two clusters.

    ``points`` has ``key, cluster_id, features``.  A point scores (b - a) /
    max(a, b), with a its mean squared distance to the other members of its
    cluster and b the smallest to those of another; alone in its cluster, or with
    a = b = 0, it scores 0.
    """
    # All is taken from a place amid the points, so that no digits are lost far from zero.
    origin = summarize(points, ["key"], width).select("key", F.transform("sum", lambda s: s / F.col("n")).alias("origin"))
    near = points.join(bounded_broadcast(origin), "key").select(
        "key", "cluster_id", F.zip_with("features", "origin", lambda x, o: x - o).alias("features"))
    means = summarize(near, ["key", "cluster_id"], width).select(
        "key", "cluster_id", "n", F.transform("sum", lambda s: s / F.col("n")).alias("mean"))
    spread = near.join(bounded_broadcast(means), ["key", "cluster_id"]).groupBy("key", "cluster_id").agg(
        F.avg(squared_euclidean(F.col("features"), F.col("mean"))).alias("spread"))
    models: dict[int, list] = {}
    for r in collect_small(means.join(spread, ["key", "cluster_id"])):
        models.setdefault(r["key"], []).append((r["cluster_id"], r["n"], r["mean"], r["spread"]))
    scores = _scores(near, {key: tuple(np.array(column) for column in zip(*clusters, strict=True))
                            for key, clusters in models.items() if len(clusters) > 1})
    return scores.groupBy("key").agg(F.avg("score").alias("silhouette"))


def _scores(points: DataFrame, models: dict[int, tuple]) -> DataFrame:
    """``key, score`` of every point whose model has ids, sizes, means and spreads of several clusters."""
    matrix_of = matrix_of_rows()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "cluster_id"))
            score = np.zeros(len(keys))
            for key in np.unique(keys).tolist():
                ids, sizes, means, spreads = models[key]
                rows = np.flatnonzero(keys == key)
                columns = np.ascontiguousarray(matrix_of(batch["features"], rows, means.shape[1]).T)
                own, n, other = np.zeros(len(rows)), np.zeros(len(rows)), np.full(len(rows), np.inf)
                for c, size, mean, spread in zip(ids, sizes, means, spreads, strict=True):
                    distance = np.zeros(len(rows))
                    for x, m in zip(columns, mean, strict=True):
                        distance += (x - m) * (x - m)
                    distance += spread
                    member = labels[rows] == c
                    own[member], n[member] = distance[member], size
                    other[~member] = np.minimum(other, distance)[~member]
                a = own * n / np.maximum(n - 1, 1)  # the point itself is at distance 0
                flat = (n == 1) | (np.maximum(own, other) == 0)
                score[rows] = np.where(flat, 0.0, (other - a) / np.where(flat, 1.0, np.maximum(a, other)))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(score)], names=["key", "score"])

    return points.where(F.col("key").isin(list(models))).select("key", "cluster_id", "features").mapInArrow(
        scored, "key BIGINT, score DOUBLE")

"""Compression clusters: groups among the points that no cluster accepted.

A stream's clusters are learned from its first chunk, so a group that appears
later ends up in the retained set.  Clustering that set finds it.  The groups are
kept as mergeable summaries like all clusters, next to the ids of their members,
and take further points in as any cluster does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.hashing import seeded_hash
from chunkwise.operators.absorb import summaries_of
from chunkwise.operators.batch_scoring import assign
from chunkwise.operators.kmedians import farthest_first_seeds, kmedians
from chunkwise.operators.small import Summaries, collect_small, local_frame
from chunkwise.params import ClusterParams, iteration_budget, seed_count
from chunkwise.plans.store import RunStore

LEAST_MEMBERS = 2  # a smaller group stays retained


@dataclass
class CompressionSet:
    """``members``: the points' columns and cluster_id, null for points still retained."""

    members: DataFrame
    summaries: Summaries


def compress(points: DataFrame, params: dict[int, ClusterParams], store: RunStore,
             name: str = "compression") -> CompressionSet:
    """Group the points ``key, point_id, features`` of every model by k-medians.

    All points of a model are clustered, outliers included; a group of
    ``LEAST_MEMBERS`` or more is a compression cluster, numbered by its center.
    """
    spark = points.sparkSession
    seeds = local_frame(spark, [(k, p.seed) for k, p in params.items()], "key BIGINT, seed BIGINT")
    pts = store.write(points.join(seeds, "key").select(
        *points.columns, seeded_hash(F.col("seed"), F.col("point_id")).alias("hash")), f"{name}_points")
    n = {int(r["key"]): int(r["n"]) for r in collect_small(pts.groupBy("key").agg(F.count(F.lit(1)).alias("n")))}
    chosen = farthest_first_seeds(pts, {k: seed_count(params[k].k, 1.0, size) for k, size in n.items()})
    budgets = {k: params[k].max_iter or iteration_budget(params[k].dims, size, params[k].k) for k, size in n.items()}
    found = kmedians(pts, {k: {i: c for i, (_, c) in enumerate(s)} for k, s in chosen.items()}, budgets)
    assigned = store.write(assign(pts, found.centers), f"{name}_assigned")

    width = max((params[k].dims for k in n), default=1)
    summaries = {k: {c: s for c, s in groups.items() if s[0] >= LEAST_MEMBERS}
                 for k, groups in summaries_of(assigned, width).items()}
    kept = local_frame(spark, [(k, c, c) for k, groups in summaries.items() for c in groups],
                       "key BIGINT, cluster_id INT, compression_id INT")
    members = store.write(assigned.join(kept, ["key", "cluster_id"], "left").select(
        *points.columns, F.col("compression_id").alias("cluster_id")), f"{name}_members")
    return CompressionSet(members, {k: groups for k, groups in summaries.items() if groups})

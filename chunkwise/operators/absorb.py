"""Absorbing batches of points into frozen cluster summaries.

A batch is scored against the summaries as they stood before it: every
point gets its nearest summary by diagonal Mahalanobis distance and is
accepted when that distance is strictly below its model's radius
(``alpha * sqrt(d)``).  The summaries do not move within the batch, so the
batch is one distributed pass; the accepted points are then reduced to
count, sums and sums of squares per cluster (partial aggregation) and added
to the state.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.distance import nearest
from chunkwise.operators.small import SUMMARY_SCHEMA, Summaries, collect_small, small_table, summaries_from_rows
from chunkwise.operators.summary import summarize

MODEL_SCHEMA = ("key BIGINT, radius DOUBLE, "
                "clusters ARRAY<STRUCT<cluster_id: INT, n: BIGINT, sum: ARRAY<DOUBLE>, "
                "sumsq: ARRAY<DOUBLE>>>")


def model_frame(spark: SparkSession, state: Summaries, radius: dict[int, float],
                keys=None) -> DataFrame:
    """One row per model: ``key, radius, clusters`` with mean and sigma per cluster.

    The state holds at most k clusters per model, so this is a local relation
    of known size and is broadcast to the points.
    """
    rows = []
    for key, clusters in state.items():
        if (keys is not None and key not in keys) or not clusters:
            continue
        rows.append((key, float(radius[key]),
                     [(cid, n, s, q) for cid, (n, s, q) in sorted(clusters.items())]))
    m = spark.createDataFrame(rows, MODEL_SCHEMA)
    m = m.withColumn("clusters", F.transform("clusters", lambda c: F.struct(
        c["cluster_id"].alias("cluster_id"), c["n"].alias("n"),
        moments_mean(c), moments_sigma(c))))
    return F.broadcast(m)


def moments_mean(c: F.Column) -> F.Column:
    return F.transform(c["sum"], lambda v: v / c["n"]).alias("mean")


def moments_sigma(c: F.Column) -> F.Column:
    n = c["n"]
    return F.zip_with(c["sum"], c["sumsq"], lambda a, b: F.sqrt(
        F.greatest(F.lit(0.0), b / n - (a / n) * (a / n)))).alias("sigma")


def score_batch(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``cluster_id``, ``distance`` and ``accepted`` to every point of a batch.

    ``points`` has ``key`` and ``features``; ``model`` comes from
    :func:`model_frame`.  Points whose model has no cluster get no row.
    Ties go to the lowest cluster id.
    """
    j = points.join(model, "key")
    best = nearest(F.col("features"), F.col("clusters"), "mahalanobis")
    return j.withColumn("_b", best).select(
        *points.columns, F.col("_b.cluster_id").alias("cluster_id"),
        F.col("_b.distance").alias("distance"),
        (F.col("_b.distance") < F.col("radius")).alias("accepted"))


def accepted_delta(scored: DataFrame, width: int, label: str = "cluster_id",
                   where: F.Column | None = None) -> Summaries:
    """Summaries of the accepted points of a scored batch, collected per model and cluster."""
    acc = scored.where(F.col("accepted") if where is None else where)
    s = summarize(acc.select("key", F.col(label).alias("cluster_id"), "features"),
                  ["key", "cluster_id"], width)
    return summaries_from_rows(collect_small(s))


def summaries_of(points: DataFrame, width: int, label: str = "cluster_id") -> Summaries:
    """Collect the summaries of ``points`` grouped by (key, label)."""
    s = summarize(points.select("key", F.col(label).alias("cluster_id"), "features"),
                  ["key", "cluster_id"], width)
    return summaries_from_rows(collect_small(s))


def radius_of(params: dict, factor: str = "alpha") -> dict[int, float]:
    """``factor * sqrt(dims)`` per model key."""
    return {k: getattr(p, factor) * math.sqrt(p.dims) for k, p in params.items()}


def summaries_table(spark: SparkSession, state: Summaries, extra: dict | None = None) -> DataFrame:
    """The state as a table ``key, cluster_id, n, sum, sumsq`` (plus constant columns)."""
    rows = [(k, cid, n, s, q) for k, cl in sorted(state.items()) for cid, (n, s, q) in
            sorted(cl.items())]
    df = small_table(spark, rows, SUMMARY_SCHEMA)
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


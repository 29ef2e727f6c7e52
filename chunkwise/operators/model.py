"""Saved cluster models: latest snapshot, moments, separation and version drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.functions.distance import cluster_mean, euclidean
from chunkwise.operators.summary import moments

KEY = ["dataset_id", "version", "cluster_id"]


def distinct_model_rows(models: DataFrame) -> DataFrame:
    """Collapse repeated rows: rows equal in (dataset, version, cluster) are copies."""
    return models.groupBy(*KEY).agg(
        F.first("n").alias("n"), F.first("sum").alias("sum"),
        F.first("sumsq").alias("sumsq"), F.first("saved_at").alias("saved_at"))


def latest_model_snapshot(models: DataFrame) -> DataFrame:
    """Per dataset, the clusters of its largest saved version, each once."""
    latest = models.groupBy("dataset_id").agg(F.max("version").alias("version"))
    rows = models.join(F.broadcast(latest), ["dataset_id", "version"])
    return distinct_model_rows(rows).select(
        "dataset_id", "version", "cluster_id", "n", "sum", "sumsq", "saved_at")


def cluster_moments(snapshot: DataFrame) -> DataFrame:
    """Centroid and population deviation of every saved summary."""
    return moments(snapshot).select("dataset_id", "cluster_id", "n", "mean", "sigma")


def center_separation(snapshot: DataFrame) -> DataFrame:
    """Euclidean distance between every unordered pair of centroids of a model.

    The self-join is per dataset over at most k clusters, so it emits k^2/2
    rows per model, never pairs of points.
    """
    m = cluster_moments(snapshot).select("dataset_id", "cluster_id", "mean")
    a, b = m.alias("a"), m.alias("b")
    return a.join(b, (F.col("a.dataset_id") == F.col("b.dataset_id"))
                  & (F.col("a.cluster_id") < F.col("b.cluster_id"))).select(
        F.col("a.dataset_id").alias("dataset_id"), F.col("a.cluster_id").alias("cluster_a"),
        F.col("b.cluster_id").alias("cluster_b"),
        euclidean(F.col("a.mean"), F.col("b.mean")).alias("distance"))


def model_version_drift(models: DataFrame) -> DataFrame:
    """Size change and centroid movement between consecutive saved versions."""
    rows = distinct_model_rows(models)
    versions = rows.select("dataset_id", "version").distinct()
    w = Window.partitionBy("dataset_id").orderBy("version")
    prev = versions.withColumn("prev_version", F.lag("version").over(w)).where(
        F.col("prev_version").isNotNull())
    cur = rows.join(prev, ["dataset_id", "version"])
    old = rows.select("dataset_id", F.col("version").alias("prev_version"), "cluster_id",
                      F.col("n").alias("prev_n"), F.col("sum").alias("prev_sum"))
    j = cur.join(old, ["dataset_id", "prev_version", "cluster_id"])
    shift = euclidean(cluster_mean(F.col("n"), F.col("sum")),
                      cluster_mean(F.col("prev_n"), F.col("prev_sum")))
    return j.select("dataset_id", "version", "cluster_id", "prev_n", "n",
                    shift.alias("mean_shift"))

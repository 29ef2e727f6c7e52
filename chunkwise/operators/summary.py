"""Mergeable cluster summaries: count, per-coordinate sum and sum of squares.

A summary is ``n BIGINT, sum ARRAY<DOUBLE>, sumsq ARRAY<DOUBLE>``.  Summaries
of disjoint point sets add up element by element, so they are built with
partial aggregation (map-side combine) and merged without revisiting points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.arrays import elementwise_sums, rebuild_array
from chunkwise.functions.distance import cluster_mean, cluster_sigma

MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows`` rows.

    Larger inputs are left to a shuffle join, which scales with the data.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def summarize(points: DataFrame, group_cols: list[str], width: int,
              features: str = "features") -> DataFrame:
    """One summary per group: ``group_cols..., n, sum, sumsq``.

    ``width`` is the largest array length in the input (the catalog's
    largest dimension); shorter arrays are handled per row.
    """
    x = F.col(features)
    agg = (points.groupBy(*group_cols)
           .agg(F.count(F.lit(1)).alias("n"),
                *elementwise_sums(x, width, "_s"),
                *elementwise_sums(x, width, "_q", square=True)))
    return agg.select(*group_cols, "n", rebuild_array("_s", width).alias("sum"),
                      rebuild_array("_q", width).alias("sumsq"))


def merge_summaries(base: DataFrame, delta: DataFrame, group_cols: list[str],
                    width: int) -> DataFrame:
    """Add ``delta`` to ``base`` element by element; a missing side counts as zero."""
    both = base.select(*group_cols, "n", "sum", "sumsq").unionByName(
        delta.select(*group_cols, "n", "sum", "sumsq"))
    agg = (both.groupBy(*group_cols)
           .agg(F.sum("n").alias("n"),
                *elementwise_sums(F.col("sum"), width, "_s"),
                *elementwise_sums(F.col("sumsq"), width, "_q")))
    return agg.select(*group_cols, F.col("n").cast("bigint").alias("n"),
                      rebuild_array("_s", width).alias("sum"),
                      rebuild_array("_q", width).alias("sumsq"))


def moments(summaries: DataFrame) -> DataFrame:
    """Add ``mean`` and population ``sigma`` arrays to a summaries table."""
    n = F.col("n")
    return summaries.withColumn("mean", cluster_mean(n, F.col("sum"))).withColumn(
        "sigma", cluster_sigma(n, F.col("sum"), F.col("sumsq")))


def model_arrays(summaries: DataFrame, key_cols: list[str], cluster_col: str = "cluster_id",
                 with_center: bool = False) -> DataFrame:
    """One row per model key with ``clusters``: its summaries as a sorted struct array.

    A model holds at most k clusters, so the array is bounded by k, never by
    the number of points.
    """
    m = moments(summaries)
    fields = [F.col(cluster_col).cast("int").alias("cluster_id"), "n", "mean", "sigma"]
    if with_center:
        fields.append(F.col("mean").alias("center"))
    return m.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("clusters"))

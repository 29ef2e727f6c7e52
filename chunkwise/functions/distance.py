"""Column expressions for point-to-center distances and cluster moments.

All work on ``ARRAY<DOUBLE>`` columns with higher-order functions, so they
run inside the JVM on every executor; nothing here leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkwise.params import SIGMA_FLOOR


def _fold_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def squared_euclidean(x: Column, c: Column) -> Column:
    return _fold_sum(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)))


def euclidean(x: Column, c: Column) -> Column:
    """sqrt(sum_j (x_j - c_j)^2)."""
    return F.sqrt(squared_euclidean(x, c))


def manhattan(x: Column, c: Column) -> Column:
    """sum_j |x_j - c_j| (the k-medians objective)."""
    return _fold_sum(F.zip_with(x, c, lambda a, b: F.abs(a - b)))


def root_manhattan(x: Column, c: Column) -> Column:
    """The square root of the Manhattan distance; ranks like plain L1."""
    return F.sqrt(manhattan(x, c))


def cluster_mean(n: Column, s: Column) -> Column:
    """mean_j = sum_j / n."""
    return F.transform(s, lambda v: v / n)


def cluster_sigma(n: Column, s: Column, sq: Column) -> Column:
    """Population deviation sqrt(max(0, sumsq_j / n - mean_j^2)); never NaN."""
    return F.zip_with(
        s, sq, lambda a, b: F.sqrt(F.greatest(F.lit(0.0), b / n - (a / n) * (a / n))))


def mahalanobis(x: Column, mean: Column, sigma: Column, floor: float = SIGMA_FLOOR) -> Column:
    """sqrt(sum_j ((x_j - mean_j) / max(floor, sigma_j))^2), the diagonal Mahalanobis distance."""
    ms = F.zip_with(mean, sigma, lambda m, s: F.struct(m.alias("m"), s.alias("s")))
    terms = F.zip_with(
        x, ms, lambda a, e: ((a - e["m"]) / F.greatest(F.lit(floor), e["s"]))
        * ((a - e["m"]) / F.greatest(F.lit(floor), e["s"])))
    return F.sqrt(_fold_sum(terms))


def ranked_clusters(x: Column, clusters: Column, metric: str) -> Column:
    """Sorted ``array<struct<distance, cluster_id>>`` of x against every cluster.

    ``clusters`` is an array of structs with ``cluster_id`` and either
    ``center`` (euclidean, manhattan, root_manhattan) or ``mean`` and
    ``sigma`` (mahalanobis).  Ties sort by the lower cluster_id.
    """
    return F.array_sort(_scored(x, clusters, metric))


def nearest(x: Column, clusters: Column, metric: str) -> Column:
    """``struct<distance, cluster_id>`` of the nearest cluster; ties go to the lowest id."""
    return F.array_min(_scored(x, clusters, metric))


def _scored(x: Column, clusters: Column, metric: str) -> Column:
    def score(c: Column) -> Column:
        if metric == "mahalanobis":
            d = mahalanobis(x, c["mean"], c["sigma"])
        elif metric == "euclidean":
            d = euclidean(x, c["center"])
        elif metric == "manhattan":
            d = manhattan(x, c["center"])
        elif metric == "root_manhattan":
            d = root_manhattan(x, c["center"])
        else:
            raise ValueError(f"unknown metric {metric}")
        return F.struct(d.alias("distance"), c["cluster_id"].alias("cluster_id"))

    return F.transform(clusters, score)

"""Shared inputs of the jobs: the catalog, model parameters and point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.operators.small import collect_small
from chunkwise.params import ClusterParams
from chunkwise.sources import landing, tables
from chunkwise.sources.vectors import dedup_points


def catalog_rows(spark: SparkSession, root: str) -> list:
    """The dataset catalog, one row per dataset (a small fixed table)."""
    return collect_small(tables.datasets(spark, root))


def dataset_params(spark: SparkSession, root: str, fmt: str | None = None,
                   **overrides) -> dict[int, ClusterParams]:
    """Default clustering parameters of every dataset, keyed by dataset_id."""
    out = {}
    for r in catalog_rows(spark, root):
        if fmt is not None and r["fmt"] != fmt:
            continue
        out[int(r["dataset_id"])] = ClusterParams(key=int(r["dataset_id"]), dims=int(r["dims"]),
                                                  k=int(r["n_cluster"]), **overrides)
    return out


def round_counts(spark: SparkSession, root: str) -> dict[int, int]:
    """The catalog's number of rounds per dataset."""
    return {int(r["dataset_id"]): int(r["n_rounds"]) for r in catalog_rows(spark, root)}


def vector_points(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated valid vector points: ``dataset_id, round_id, point_id, seq, features``."""
    return dedup_points(tables.vectors(spark, root), tables.datasets(spark, root))


def text_points(spark: SparkSession, root: str) -> DataFrame:
    """Good text points, last line winning per dataset, chunk round and id."""
    return landing.text_points(tables.chunk_files(spark, root), tables.point_lines(spark, root),
                               tables.datasets(spark, root))


def keyed(points: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Points with the model key the clustering operators expect."""
    return points.withColumn("key", F.col(key).cast("bigint"))


# Reference SQL (DuckDB) shared by the tests of the jobs ---------------------------

# Valid vector rows and one reading per (dataset, round, id): the highest seq wins.
DEDUP_POINTS_CTE = """
valid AS (
  SELECT v.dataset_id, v.round_id, v.point_id, v.seq, v.features
  FROM vectors v JOIN datasets d USING (dataset_id)
  WHERE v.features IS NOT NULL AND len(v.features) = d.dims
    AND len(list_filter(v.features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
dedup AS (
  SELECT dataset_id, round_id, point_id, max(seq) AS seq, arg_max(features, seq) AS features
  FROM valid GROUP BY dataset_id, round_id, point_id
)"""

# The latest saved version of every dataset's model, copies collapsed, with moments.
SNAPSHOT_CTE = """
latest AS (SELECT dataset_id, max(version) AS version FROM cluster_models GROUP BY dataset_id),
snap AS (
  SELECT DISTINCT m.dataset_id, m.version, m.cluster_id, m.n, m.sum, m.sumsq,
         CAST(m.saved_at AS TIMESTAMP) AS saved_at
  FROM cluster_models m JOIN latest l USING (dataset_id, version)
),
mom AS (
  SELECT dataset_id, cluster_id, n,
         list_transform(sum, lambda s: s / n) AS mean,
         list_transform(range(1, len(sum) + 1), lambda i:
             sqrt(greatest(0.0, sumsq[i] / n - (sum[i] / n) * (sum[i] / n)))) AS sigma
  FROM snap
)"""

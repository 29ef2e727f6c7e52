"""Readers for the catalog and landing tables stored as Parquet.

Every reader selects only the columns it needs, so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``: ``<root>/<name>.parquet``, in any store that Spark reads."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def datasets(spark: SparkSession, root: str) -> DataFrame:
    """The dataset catalog: one row per dataset with its format, dimension, k and rounds."""
    return read_table(spark, root, "datasets").select(
        "dataset_id", "name", "fmt", "dims", "n_cluster", "n_rounds", "landing_path")


def vectors(spark: SparkSession, root: str) -> DataFrame:
    """Typed points of vector datasets, as landed (duplicates and bad rows included)."""
    return read_table(spark, root, "vectors").select(
        "dataset_id", "round_id", "point_id", "features", "seq",
        F.col("arrived_at").cast("timestamp").alias("arrived_at"))


def cluster_models(spark: SparkSession, root: str) -> DataFrame:
    """Saved cluster summaries, one row per dataset, version and cluster (copies possible)."""
    return read_table(spark, root, "cluster_models").select(
        "dataset_id", "version", "cluster_id", "n", "sum", "sumsq",
        F.col("saved_at").cast("timestamp").alias("saved_at"))


def chunk_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of the landing folders of text datasets."""
    return read_table(spark, root, "chunk_files").select(
        "file_id", "dataset_id", "path",
        F.col("modified_at").cast("timestamp").alias("modified_at"), "size_bytes")


def point_lines(spark: SparkSession, root: str) -> DataFrame:
    """The physical lines of the landing files."""
    return read_table(spark, root, "point_lines").select("file_id", "line_no", "line")


def point_truth(spark: SparkSession, root: str) -> DataFrame:
    """Planted group labels of vector points."""
    return read_table(spark, root, "point_truth").select("dataset_id", "point_id", "truth")


def run_configs(spark: SparkSession, root: str) -> DataFrame:
    """Requested clustering runs with their parameters (nulls mean defaults)."""
    return read_table(spark, root, "run_configs").select(
        "run_id", "dataset_id", "seed", "k", "fraction", "z_max", "alpha",
        "final_alpha", "seed_factor", "max_iter")

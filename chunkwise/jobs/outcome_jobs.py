"""Jobs for those who read a run's outcome: why a point has its label, what a cluster is, which groups hold.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.clustering import all_points, cluster_all_run_configs, run_all_chunks
from chunkwise.jobs.common import dataset_params
from chunkwise.operators.absorb import model_frame, radius_of
from chunkwise.operators.model import latest_model_snapshot
from chunkwise.operators.outcome import compare_models, describe_clusters, explain_labels, stable_groups
from chunkwise.operators.small import collect_small, local_frame, summaries_from_rows
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables


def explain_final_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every point's final label with the step, round and distance that decided it."""
    run, params = run_all_chunks(spark, root, "explain-labels"), dataset_params(spark, root)
    final = radius_of(params, "final_alpha")
    limits = local_frame(spark, [(k, r, final[k]) for k, r in radius_of(params).items()],
                         "key BIGINT, radius DOUBLE, final_radius DOUBLE")
    return explain_labels(run.rounds, run.bootstrap.store.read("swept"), limits).withColumnRenamed("key", "dataset_id")


def describe_final_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Size, most typical point and most telling coordinate of every final cluster.

    A point counts with its reading from the last round that has one.
    """
    run = run_all_chunks(spark, root, "describe-clusters")
    store = run.bootstrap.store
    latest = store.read("points").groupBy("key", "point_id").agg(F.max(F.struct("round_id", "features")).alias("last"))
    clustered = run.labels.where(F.col("cluster_id") >= 0).join(latest, ["key", "point_id"]).select(
        "key", "cluster_id", "point_id", "last.features")
    return describe_clusters(store.write(clustered, "clustered")).withColumnRenamed("key", "dataset_id")


def stable_point_groups(spark: SparkSession, root: str) -> DataFrame:
    """The groups of points that every requested run of a dataset keeps together."""
    return stable_groups(cluster_all_run_configs(spark, root))


def compare_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """The saved model and one trained on all rounds but the newest, both tested on the newest.

    Datasets with points in a single round have nothing to train on and no row.
    """
    params, store = dataset_params(spark, root), RunStore(spark, "test-retrained")
    points = store.write(all_points(spark, root), "all_points")
    newest = local_frame(spark, [(r["key"], r["newest"]) for r in collect_small(points.groupBy("key").agg(
        F.min("round_id").alias("first"), F.max("round_id").alias("newest"))) if r["first"] < r["newest"]],
        "key BIGINT, newest INT")
    points = points.join(newest, "key")
    run = cluster_chunks(points.where(F.col("round_id") < F.col("newest")), params, store)
    saved = summaries_from_rows(collect_small(
        latest_model_snapshot(tables.cluster_models(spark, root)).withColumnRenamed("dataset_id", "key")))
    radius = radius_of(params)
    tested = points.where(F.col("round_id") == F.col("newest"))
    return compare_models(tested, model_frame(spark, saved, radius, keys=params), model_frame(spark, run.final_state, radius)) \
        .withColumnRenamed("key", "dataset_id")

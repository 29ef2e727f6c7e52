"""Jobs on the outcome of whole runs: groups among retained points, new model versions, ranked runs.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.jobs.clustering import all_points, run_all_chunks, run_all_configs
from chunkwise.jobs.common import dataset_params, round_counts
from chunkwise.operators.absorb import radius_of, summaries_table
from chunkwise.operators.compression import compress
from chunkwise.operators.matching import match_clusters, next_ids
from chunkwise.operators.model import latest_model_snapshot
from chunkwise.operators.silhouette import silhouette
from chunkwise.operators.small import collect_small, local_frame
from chunkwise.plans.bootstrap import max_width
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.compression_rounds import CompressionRounds
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables
from chunkwise.sources.registry import ModelRegistry
from chunkwise.sources.sinks import write_assignments, write_round_report


def compress_retained_points(spark: SparkSession, root: str, store: RunStore | None = None) -> DataFrame:
    """Summaries of the groups among the points that the clustering of each dataset left out.

    The run's folder keeps the members with their group, the points that stay
    retained, and the last report row with its compression columns filled.
    """
    store = store or RunStore(spark, "compress-retained")
    run, params = run_all_chunks(spark, root), dataset_params(spark, root)
    left = run.retained.join(run.sweep.where(F.col("label") == -1).select("key", "point_id"), ["key", "point_id"])
    found = compress(left, params, store)
    store.write(found.members.where(F.col("cluster_id").isNotNull()), "compressed")
    store.write(found.members.where(F.col("cluster_id").isNull()), "retained")

    sizes = [(k, len(c), sum(v[0] for v in c.values())) for k, c in found.summaries.items()]
    groups = local_frame(spark, sizes, "key BIGINT, groups BIGINT, members BIGINT")
    last = run.report.groupBy("key").agg(F.max("round_id").alias("round_id"))
    members = F.coalesce("members", F.lit(0))
    store.write(run.report.join(last, ["key", "round_id"]).join(groups, "key", "left").withColumns({
        "nof_cluster_compression": F.coalesce("groups", F.lit(0)), "nof_point_compression": members,
        "nof_point_retained": F.col("nof_point_retained") - members}).select(*run.report.columns), "report")
    return summaries_table(spark, found.summaries).withColumnRenamed("key", "dataset_id")


def cluster_with_compression_set(spark: SparkSession, root: str, store: RunStore | None = None) -> DataFrame:
    """Final label of every point id, with the compression cluster that holds a copy of it, if any.

    Retained points are grouped after every round.  The run's folder keeps all
    three sets of each round, the labels as JSON and the report as CSV.
    """
    store, params = store or RunStore(spark, "compression-set"), dataset_params(spark, root)
    compression = CompressionRounds(spark, params, store)
    run = cluster_chunks(all_points(spark, root), params, store, last_round=round_counts(spark, root), compression=compression)
    held = compression.members().groupBy("key", "point_id").agg(F.max("compression_id").alias("compression_id"))
    labels = store.write(run.labels.join(held, ["key", "point_id"], "left").select(
        F.col("key").alias("dataset_id"), "point_id", "cluster_id", "compression_id"), "labels")
    write_assignments(labels, store.path("labels_json"))
    write_round_report(run.report.withColumnRenamed("key", "dataset_id"), store.path("report_csv"))
    return labels


def publish_retrained_model(spark: SparkSession, root: str, registry: ModelRegistry | None = None) -> DataFrame:
    """The model that a whole run ends with, published as the next version of each dataset.

    Clusters that live on keep their ids; the others get new ones.  ``registry``
    defaults to a new one that holds the saved versions first.
    """
    if registry is None:
        registry = ModelRegistry(spark, RunStore(spark, "registry").root)
        registry.publish(tables.cluster_models(spark, root))
    saved = registry.models()
    run, params = run_all_chunks(spark, root), dataset_params(spark, root)
    new = summaries_table(spark, run.final_state)
    old = latest_model_snapshot(saved).withColumnRenamed("dataset_id", "key")
    radius = local_frame(spark, list(radius_of(params).items()), "key BIGINT, radius DOUBLE")
    matched = match_clusters(new, old, radius)
    last = {int(r["dataset_id"]): (r["version"], r["cluster_id"]) for r in collect_small(
        saved.groupBy("dataset_id").agg(F.max("version").alias("version"), F.max("cluster_id").alias("cluster_id")))}
    ids = []
    for key, clusters in run.final_state.items():
        version, largest = last.get(key, (0, None))
        ids += [(key, version + 1, label, cluster) for label, cluster in next_ids(
            list(clusters), matched.get(key, {}), largest).items()]
    ids = local_frame(spark, ids, "dataset_id BIGINT, version INT, label INT, cluster_id INT")
    registry.publish(new.select(F.col("key").alias("dataset_id"), F.col("cluster_id").alias("label"), "n", "sum", "sumsq")
                     .join(ids, ["dataset_id", "label"]).withColumn("saved_at", F.current_timestamp()))
    return registry.models().join(ids, ["dataset_id", "version", "cluster_id"]).select(
        "dataset_id", "version", "cluster_id", "label", "n", "sum", "sumsq", "saved_at")


def rank_run_configs(spark: SparkSession, root: str) -> DataFrame:
    """Every requested run with its counts, its silhouette and its rank among the runs of its dataset."""
    run = run_all_configs(spark, root)
    labels = run.labels.withColumnRenamed("key", "run_id")
    runs = tables.run_configs(spark, root).select("run_id", "dataset_id")
    latest = run.dataset_points.groupBy("dataset_id", "point_id").agg(F.max(F.struct("round_id", "features")).alias("last"))
    clustered = labels.where(F.col("cluster_id") >= 0).join(F.broadcast(runs), "run_id").join(
        latest, ["dataset_id", "point_id"]).select(F.col("run_id").alias("key"), "cluster_id", "last.features")
    store = RunStore(spark, "rank-runs")
    scores = silhouette(store.write(clustered, "clustered"), max_width(dataset_params(spark, root)))

    retained = F.col("cluster_id") == -1
    counts = labels.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count(F.when(retained, 1)).alias("n_retained"),
        F.count_distinct(F.when(~retained, F.col("cluster_id"))).alias("n_clusters"))
    ranked = Window.partitionBy("dataset_id").orderBy(F.col("silhouette").desc_nulls_last(), "run_id")
    return (runs.join(counts, "run_id", "left").join(scores.withColumnRenamed("key", "run_id"), "run_id", "left")
            .fillna(0, ["n_points", "n_retained", "n_clusters"]).withColumn("silhouette", F.round("silhouette", 6))
            .select("run_id", "dataset_id", "n_points", "n_retained", "n_clusters", "silhouette",
                    F.row_number().over(ranked).alias("rank")))

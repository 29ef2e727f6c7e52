"""Jobs that use the planted groups of labelled vector points.

A labelled point is a distinct ``(dataset_id, point_id, truth)`` row with
``truth >= 0`` whose id has a valid vectors row; the label refers to the
point's first delivered reading, the valid row with the lowest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.hashing import in_fraction, seeded_hash
from chunkwise.jobs.common import dataset_params, keyed, round_counts, vector_points
from chunkwise.jobs.saved_model import latest_model_snapshot
from chunkwise.operators.absorb import model_frame, score_batch
from chunkwise.operators.quantiles import exact_median, exploded_coordinates
from chunkwise.operators.small import collect_small, summaries_from_rows
from chunkwise.operators.summary import merge_summaries as merge_summary_tables
from chunkwise.operators.summary import summarize
from chunkwise.plans.bootstrap import max_width
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables
from chunkwise.sources.vectors import valid_vectors

HOLDOUT_SEED = 42
TRAIN_FRACTION = 0.8


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """``dataset_id, point_id, truth, round_id, features`` of every labelled point."""
    valid = valid_vectors(tables.vectors(spark, root).select(
        "dataset_id", "round_id", "point_id", "seq", "features"), tables.datasets(spark, root))
    first = valid.groupBy("dataset_id", "point_id").agg(
        F.min(F.struct("seq", "round_id", "features")).alias("_f"))
    truth = tables.point_truth(spark, root).where(F.col("truth") >= 0).dropDuplicates(
        ["dataset_id", "point_id", "truth"])
    return truth.join(first, ["dataset_id", "point_id"]).select(
        "dataset_id", "point_id", "truth", F.col("_f.round_id").alias("round_id"),
        F.col("_f.features").alias("features"))


def _width(spark: SparkSession, root: str) -> int:
    return max_width(dataset_params(spark, root))


def truth_seeded_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One summary (n, sum, sumsq) per planted group: a supervised starting model."""
    return summarize(labelled_points(spark, root), ["dataset_id", "truth"], _width(spark, root))


def median_centers(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate-wise exact median of every planted group, the k-medians center update."""
    ex = exploded_coordinates(labelled_points(spark, root), ["dataset_id", "truth"])
    med = exact_median(ex, ["dataset_id", "truth", "dim"])
    return med.groupBy("dataset_id", "truth").agg(
        F.max("n").alias("n"),
        F.array_sort(F.collect_list(F.struct("dim", "median"))).alias("_m")).select(
        "dataset_id", "truth", F.col("n").cast("bigint"),
        F.transform("_m", lambda e: e["median"]).alias("center"))


def merge_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The latest saved summaries plus the planted-group summaries, element by element."""
    base = latest_model_snapshot(spark, root).select("dataset_id", "cluster_id", "n", "sum",
                                                     "sumsq")
    delta = truth_seeded_summaries(spark, root).withColumnRenamed("truth", "cluster_id")
    return merge_summary_tables(base, delta, ["dataset_id", "cluster_id"], _width(spark, root))


def truth_seeded_absorb(spark: SparkSession, root: str) -> DataFrame:
    """Summaries learned from labelled round-1 points, then rounds 2.. absorbed in order."""
    params = dataset_params(spark, root, "vector")
    lab = labelled_points(spark, root).where(F.col("round_id") == 1)
    start = summarize(lab.select(F.col("dataset_id").alias("key"),
                                 F.col("truth").alias("cluster_id"), "features"),
                      ["key", "cluster_id"], max_width(params))
    state = summaries_from_rows(collect_small(start))
    run = cluster_chunks(keyed(vector_points(spark, root)), params,
                         RunStore(spark, "truth-absorb"), last_round=round_counts(spark, root),
                         sweep=False, initial=state, start_round=2)
    return run.rounds.select(F.col("key").alias("dataset_id"), "round_id", "point_id",
                             F.coalesce(F.col("label"), F.lit(-1)).alias("cluster_id"),
                             "distance")


def truth_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of planted-group summaries on held-out labelled points.

    A point is held out by a hash of its id, so the split is reproducible.
    Summaries come from the training points; each held-out point is
    predicted as its nearest summary by Mahalanobis distance.
    """
    params = dataset_params(spark, root)
    lab = keyed(labelled_points(spark, root)).withColumn(
        "train", in_fraction(seeded_hash(F.lit(HOLDOUT_SEED), F.col("point_id")),
                             F.lit(TRAIN_FRACTION)))
    train = summarize(lab.where(F.col("train")).select(
        "key", F.col("truth").alias("cluster_id"), "features"), ["key", "cluster_id"],
        max_width(params))
    state = summaries_from_rows(collect_small(train))
    model = model_frame(spark, state, {k: 0.0 for k in state})
    pred = score_batch(lab.where(~F.col("train")).select("key", "point_id", "truth",
                                                         "features"), model)
    test = pred.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("cluster_id") == F.col("truth"), 1)).alias("correct"))
    counts = lab.groupBy("key").agg(F.count(F.when(F.col("train"), 1)).alias("n_train"),
                                    F.count(F.when(~F.col("train"), 1)).alias("n_all_test"))
    j = counts.join(test, "key", "left")
    n_test = F.col("n_all_test")
    correct = F.coalesce(F.col("correct"), F.lit(0))
    return j.select(F.col("key").alias("dataset_id"), F.col("n_train").cast("bigint"),
                    n_test.cast("bigint").alias("n_test"), correct.cast("bigint").alias("correct"),
                    F.when(n_test > 0, correct / n_test).alias("accuracy"))

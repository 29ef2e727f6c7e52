"""Jobs that read the saved cluster models and score points against them.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import (DEDUP_POINTS_CTE, SNAPSHOT_CTE, dataset_params, keyed,
                                   round_counts)
from chunkwise.jobs.common import vector_points as common_vector_points
from chunkwise.operators import model as model_ops
from chunkwise.operators.absorb import accepted_delta, radius_of, summaries_table
from chunkwise.operators.batch_scoring import score_in_batches
from chunkwise.operators.covariance import covariances, pair_sums
from chunkwise.operators.scoring import (nearest_cluster, nearest_two, pairwise_distances,
                                         score_points)
from chunkwise.operators.small import add_summaries, collect_small, summaries_from_rows
from chunkwise.operators.summary import bounded_broadcast, merge_summaries, model_arrays, summarize
from chunkwise.params import ALPHA
from chunkwise.plans.bootstrap import max_width
from chunkwise.plans.chunked import ChunkedRun, cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.sources import landing, tables
from chunkwise.sources.vectors import dedup_points

QUANTILE_ACCURACY = 10000  # rank error of approximate quantiles: at most n / accuracy


def _max_dims(spark: SparkSession, root: str) -> int:
    return int(tables.datasets(spark, root).agg(F.max("dims")).first()[0])


def latest_model_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, the latest saved version of the cluster model, repeated rows collapsed."""
    return model_ops.latest_model_snapshot(tables.cluster_models(spark, root))


def cluster_moments(spark: SparkSession, root: str) -> DataFrame:
    """Centroid and population deviation of each cluster of the latest saved model."""
    return model_ops.cluster_moments(latest_model_snapshot(spark, root))


def center_separation(spark: SparkSession, root: str) -> DataFrame:
    """Distance between every pair of centroids of each latest model, to spot overlaps."""
    return model_ops.center_separation(latest_model_snapshot(spark, root))


def model_version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Size change and centroid movement between consecutive saved model versions."""
    return model_ops.model_version_drift(tables.cluster_models(spark, root))


def saved_model(spark: SparkSession, root: str) -> DataFrame:
    """The latest saved model as one row per dataset with its clusters array."""
    return model_arrays(latest_model_snapshot(spark, root), ["dataset_id"], with_center=True)


def vector_points(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated valid vector points of every round, with the catalog dimension."""
    cat = tables.datasets(spark, root)
    pts = dedup_points(tables.vectors(spark, root), cat)
    return pts.join(F.broadcast(cat.select("dataset_id", "dims")), "dataset_id")


def _pairwise(spark: SparkSession, root: str, metric: str) -> DataFrame:
    keep = ["dataset_id", "round_id", "point_id"]
    return pairwise_distances(vector_points(spark, root), saved_model(spark, root),
                              ["dataset_id"], metric, keep)


def euclidean_distances(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance from every deduplicated point to every saved centroid of its dataset."""
    return _pairwise(spark, root, "euclidean")


def manhattan_distances(spark: SparkSession, root: str) -> DataFrame:
    """Root-Manhattan distance from every deduplicated point to every saved centroid."""
    return _pairwise(spark, root, "root_manhattan")


def mahalanobis_distances(spark: SparkSession, root: str) -> DataFrame:
    """Diagonal Mahalanobis distance from every deduplicated point to every saved summary."""
    return _pairwise(spark, root, "mahalanobis")


def nearest_center(spark: SparkSession, root: str) -> DataFrame:
    """Closest saved centroid of every deduplicated point under the root-Manhattan metric."""
    pts = vector_points(spark, root).select("dataset_id", "round_id", "point_id", "features")
    return nearest_cluster(pts, saved_model(spark, root), ["dataset_id"],
                           "root_manhattan").drop("features")


def nearest_summary_margin(spark: SparkSession, root: str) -> DataFrame:
    """Best and second-best saved summaries of every point, to measure ambiguity."""
    pts = vector_points(spark, root).select("dataset_id", "round_id", "point_id", "features")
    return nearest_two(pts, saved_model(spark, root), ["dataset_id"],
                       "mahalanobis").drop("features")


def score_with_saved_model(spark: SparkSession, root: str, alpha: float = ALPHA) -> DataFrame:
    """Nearest saved summary of every point and whether it lies within alpha * sqrt(d)."""
    pts = vector_points(spark, root).select("dataset_id", "round_id", "point_id", "dims",
                                            "features")
    radius = F.lit(alpha) * F.sqrt(F.col("dims").cast("double"))
    s = score_points(pts, saved_model(spark, root), ["dataset_id"], radius)
    return s.select("dataset_id", "round_id", "point_id", "cluster_id", "distance", "accepted")


def cluster_covariances(spark: SparkSession, root: str, store: RunStore | None = None) -> DataFrame:
    """Covariance and correlation of every pair of coordinates among each saved cluster's accepted points.

    The run's ``pair_sums`` table holds mergeable sums per round; the result is made from it alone.
    """
    store = store or RunStore(spark, "covariances")
    pts = vector_points(spark, root).select("dataset_id", "round_id", "point_id", "dims", "features")
    radius = F.lit(ALPHA) * F.sqrt(F.col("dims").cast("double"))
    means = cluster_moments(spark, root).select("dataset_id", "cluster_id", F.col("mean").alias("origin"))
    members = score_points(pts, saved_model(spark, root), ["dataset_id"], radius).where("accepted").join(
        bounded_broadcast(means), ["dataset_id", "cluster_id"])
    sums = store.write(pair_sums(members.withColumnRenamed("dataset_id", "key")), "pair_sums")
    return covariances(sums).withColumnRenamed("key", "dataset_id")


def round_drift_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and round: points scored, rejected, rejected share and mean distance."""
    s = score_with_saved_model(spark, root)
    g = s.groupBy("dataset_id", "round_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"),
        F.avg("distance").alias("mean_distance"))
    return g.select("dataset_id", "round_id", "n_points", "n_rejected",
                    (F.col("n_rejected") / F.col("n_points")).alias("rejected_share"),
                    "mean_distance")


def cluster_radius_report(spark: SparkSession, root: str) -> DataFrame:
    """Per saved cluster: points accepted and rejected as nearest, mean and largest distance."""
    s = score_with_saved_model(spark, root)
    acc = F.col("accepted")
    g = s.groupBy("dataset_id", "cluster_id").agg(
        F.count(F.when(acc, 1)).alias("n_accepted"),
        F.count(F.when(~acc, 1)).alias("n_rejected"),
        F.avg(F.when(acc, F.col("distance"))).alias("mean_distance"),
        F.max(F.when(acc, F.col("distance"))).alias("max_distance"))
    clusters = latest_model_snapshot(spark, root).select("dataset_id", "cluster_id")
    return clusters.join(g, ["dataset_id", "cluster_id"], "left").select(
        "dataset_id", "cluster_id",
        F.coalesce(F.col("n_accepted"), F.lit(0)).cast("bigint").alias("n_accepted"),
        F.coalesce(F.col("n_rejected"), F.lit(0)).cast("bigint").alias("n_rejected"),
        "mean_distance", "max_distance")


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 of accepted distances per saved cluster (GK sketches)."""
    s = score_with_saved_model(spark, root).where(F.col("accepted"))
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = s.groupBy("dataset_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("dataset_id", "cluster_id", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _members(spark: SparkSession, root: str) -> DataFrame:
    pts = vector_points(spark, root).select("dataset_id", "round_id", "point_id", "features")
    return nearest_cluster(pts, saved_model(spark, root), ["dataset_id"], "root_manhattan")


def summarize_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Summaries (n, sum, sumsq) of every point's nearest saved centroid, all rounds."""
    return summarize(_members(spark, root), ["dataset_id", "cluster_id"],
                     _max_dims(spark, root))


def cumulative_round_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per-round summaries by nearest saved centroid, rolled up into running totals.

    Per-round summaries hold at most (rounds x k) rows per dataset, so the
    roll-up joins small tables only.
    """
    width = _max_dims(spark, root)
    per_round = summarize(_members(spark, root), ["dataset_id", "round_id", "cluster_id"], width)
    rounds = vector_points(spark, root).select("dataset_id", "round_id").distinct()
    pr = per_round.withColumnRenamed("round_id", "member_round")
    j = rounds.join(pr, (rounds["dataset_id"] == pr["dataset_id"])
                    & (pr["member_round"] <= rounds["round_id"])).select(
        rounds["dataset_id"], rounds["round_id"], "cluster_id", "n", "sum", "sumsq")
    empty = j.limit(0)
    return merge_summaries(j, empty, ["dataset_id", "round_id", "cluster_id"], width)


def nearest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Nearest saved summary of every good text point (last line wins per round)."""
    cat = tables.datasets(spark, root)
    pts = landing.text_points(tables.chunk_files(spark, root), tables.point_lines(spark, root),
                              cat)
    return nearest_cluster(pts, saved_model(spark, root), ["dataset_id"],
                           "mahalanobis").drop("features")


# Folding rounds into the saved model ------------------------------------------

def saved_state(spark: SparkSession, root: str) -> dict:
    """The latest saved summaries as model state keyed by dataset_id.

    Bounded by the number of datasets times their clusters, so it is
    collected and broadcast back to the points.
    """
    snap = latest_model_snapshot(spark, root).select(
        F.col("dataset_id").alias("key"), "cluster_id", "n", "sum", "sumsq")
    return summaries_from_rows(collect_small(snap))


def absorb_batch(spark: SparkSession, root: str) -> DataFrame:
    """Round 2 of every vector dataset absorbed into the latest saved summaries.

    The summaries stay frozen while the batch is scored; the updated
    summaries (accepted points added per cluster) are written as a table.
    """
    params = dataset_params(spark, root, "vector")
    state = {k: v for k, v in saved_state(spark, root).items() if k in params}
    store = RunStore(spark, "absorb-batch")
    batch = keyed(common_vector_points(spark, root)).where(F.col("round_id") == 2).select(
        "key", "point_id", "features")
    scored = store.write(score_in_batches(batch, state, radius_of(params)), "scored")
    updated = add_summaries(state, accepted_delta(scored, max_width(params)))
    store.write(summaries_table(spark, updated), "summaries")
    return scored.select(F.col("key").alias("dataset_id"), "point_id",
                         F.when(F.col("accepted"), F.col("cluster_id")).alias("cluster_id"),
                         "distance")


def fold_rounds(spark: SparkSession, root: str, name: str, sweep: bool, store: RunStore | None = None) -> ChunkedRun:
    """Every round of every vector dataset absorbed in order into its latest saved model.

    With the ``store`` of a run that stopped, it goes on after the last committed round.
    """
    params = dataset_params(spark, root, "vector")
    state = {k: v for k, v in saved_state(spark, root).items() if k in params}
    pts = keyed(common_vector_points(spark, root))
    return cluster_chunks(pts, params, store or RunStore(spark, name), last_round=round_counts(
        spark, root), sweep=sweep, initial=state, start_round=1)


def absorb_chunk_into_model(spark: SparkSession, root: str, store: RunStore | None = None) -> DataFrame:
    """Final summaries after folding every round into the latest saved model.

    Give the same ``store`` again to resume a run that stopped.
    """
    run = fold_rounds(spark, root, "fold-rounds", sweep=False, store=store)
    params = dataset_params(spark, root, "vector")
    final = {k: v for k, v in saved_state(spark, root).items() if k in params}
    final.update(run.final_state)
    return summaries_table(spark, final).select(
        F.col("key").alias("dataset_id"), "cluster_id", "n", "sum", "sumsq")


def retain_points(spark: SparkSession, root: str) -> DataFrame:
    """The retained set after every round was folded into the saved model, before the sweep."""
    run = fold_rounds(spark, root, "retain-points", sweep=False)
    return run.retained.select(F.col("key").alias("dataset_id"), "point_id", "round_id",
                               "features")


def sweep_retained(spark: SparkSession, root: str) -> DataFrame:
    """The last, looser pass over the retained set after every round was folded in."""
    run = fold_rounds(spark, root, "sweep-retained", sweep=True)
    return run.sweep.select(F.col("key").alias("dataset_id"), "point_id", "label", "distance")


def final_assignments(spark: SparkSession, root: str) -> DataFrame:
    """One label per point id after folding and sweeping: -1 while retained, else the highest."""
    run = fold_rounds(spark, root, "final-assignments", sweep=True)
    return run.labels.select(F.col("key").alias("dataset_id"), "point_id", "cluster_id")


# Reference SQL (DuckDB) stating what the saved-model jobs return ------------------

LATEST_MODEL_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE} SELECT * FROM snap"

CLUSTER_MOMENTS_SQL = f"WITH {SNAPSHOT_CTE} SELECT * FROM mom"


def _pairwise_sql(term: str) -> str:
    return f"""WITH {DEDUP_POINTS_CTE}, {SNAPSHOT_CTE},
pairs AS (
  SELECT p.dataset_id, p.round_id, p.point_id, m.cluster_id, p.features,
         list_sum(list_transform(range(1, len(p.features) + 1), lambda i: {term})) AS s
  FROM dedup p JOIN mom m USING (dataset_id)
)"""


EUCLIDEAN_TERM = "(p.features[i] - m.mean[i]) * (p.features[i] - m.mean[i])"
MANHATTAN_TERM = "abs(p.features[i] - m.mean[i])"
MAHALANOBIS_TERM = ("((p.features[i] - m.mean[i]) / greatest(0.000001, m.sigma[i])) * "
                    "((p.features[i] - m.mean[i]) / greatest(0.000001, m.sigma[i]))")

EUCLIDEAN_DISTANCES_SQL = _pairwise_sql(EUCLIDEAN_TERM) + \
    " SELECT dataset_id, round_id, point_id, cluster_id, sqrt(s) AS distance FROM pairs"
MANHATTAN_DISTANCES_SQL = _pairwise_sql(MANHATTAN_TERM) + \
    " SELECT dataset_id, round_id, point_id, cluster_id, sqrt(s) AS distance FROM pairs"
MAHALANOBIS_DISTANCES_SQL = _pairwise_sql(MAHALANOBIS_TERM) + \
    " SELECT dataset_id, round_id, point_id, cluster_id, sqrt(s) AS distance FROM pairs"

NEAREST_CENTER_SQL = _pairwise_sql(MANHATTAN_TERM) + """
SELECT dataset_id, round_id, point_id, cluster_id, sqrt(s) AS distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY dataset_id, round_id, point_id
                           ORDER BY s, cluster_id) = 1"""

SCORE_WITH_SAVED_MODEL_SQL = _pairwise_sql(MAHALANOBIS_TERM) + """
SELECT p.dataset_id, p.round_id, p.point_id, p.cluster_id, sqrt(p.s) AS distance,
       sqrt(p.s) < 4 * sqrt(d.dims) AS accepted
FROM pairs p JOIN datasets d USING (dataset_id)
QUALIFY row_number() OVER (PARTITION BY p.dataset_id, p.round_id, p.point_id
                           ORDER BY p.s, p.cluster_id) = 1"""

NEAREST_SUMMARY_MARGIN_SQL = _pairwise_sql(MAHALANOBIS_TERM) + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, round_id, point_id
                               ORDER BY s, cluster_id) AS r
  FROM pairs
)
SELECT dataset_id, round_id, point_id,
       max(cluster_id) FILTER (WHERE r = 1) AS best_cluster,
       max(sqrt(s)) FILTER (WHERE r = 1) AS best_distance,
       max(cluster_id) FILTER (WHERE r = 2) AS second_cluster,
       max(sqrt(s)) FILTER (WHERE r = 2) AS second_distance
FROM ranked GROUP BY dataset_id, round_id, point_id"""

CENTER_SEPARATION_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT a.dataset_id, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
       sqrt(list_sum(list_transform(range(1, len(a.mean) + 1), lambda i:
           (a.mean[i] - b.mean[i]) * (a.mean[i] - b.mean[i])))) AS distance
FROM mom a JOIN mom b ON a.dataset_id = b.dataset_id AND a.cluster_id < b.cluster_id"""

MODEL_VERSION_DRIFT_SQL = """WITH rows AS (SELECT DISTINCT dataset_id, version, cluster_id, n, sum
                                           FROM cluster_models),
versions AS (
  SELECT dataset_id, version,
         lag(version) OVER (PARTITION BY dataset_id ORDER BY version) AS prev_version
  FROM (SELECT DISTINCT dataset_id, version FROM rows)
)
SELECT c.dataset_id, c.version, c.cluster_id, p.n AS prev_n, c.n,
       sqrt(list_sum(list_transform(range(1, len(c.sum) + 1), lambda i:
           (c.sum[i] / c.n - p.sum[i] / p.n) * (c.sum[i] / c.n - p.sum[i] / p.n)))) AS mean_shift
FROM rows c JOIN versions v USING (dataset_id, version)
JOIN rows p ON p.dataset_id = c.dataset_id AND p.version = v.prev_version
           AND p.cluster_id = c.cluster_id"""

ROUND_DRIFT_MONITOR_SQL = f"""WITH scored AS ({SCORE_WITH_SAVED_MODEL_SQL})
SELECT dataset_id, round_id, count(*) AS n_points,
       count(*) FILTER (WHERE NOT accepted) AS n_rejected,
       count(*) FILTER (WHERE NOT accepted) / count(*) AS rejected_share,
       avg(distance) AS mean_distance
FROM scored GROUP BY dataset_id, round_id"""

CLUSTER_RADIUS_REPORT_SQL = f"""WITH scored AS ({SCORE_WITH_SAVED_MODEL_SQL}),
clusters AS ({LATEST_MODEL_SNAPSHOT_SQL})
SELECT c.dataset_id, c.cluster_id,
       count(s.point_id) FILTER (WHERE s.accepted) AS n_accepted,
       count(s.point_id) FILTER (WHERE NOT s.accepted) AS n_rejected,
       avg(s.distance) FILTER (WHERE s.accepted) AS mean_distance,
       max(s.distance) FILTER (WHERE s.accepted) AS max_distance
FROM clusters c LEFT JOIN scored s USING (dataset_id, cluster_id)
GROUP BY c.dataset_id, c.cluster_id"""

SUMMARIZE_CLUSTERS_SQL = _pairwise_sql(MANHATTAN_TERM) + """,
members AS (
  SELECT dataset_id, cluster_id, features FROM pairs
  QUALIFY row_number() OVER (PARTITION BY dataset_id, round_id, point_id
                             ORDER BY s, cluster_id) = 1
),
ex AS (SELECT dataset_id, cluster_id, i, features[i] AS x
       FROM members, range(1, len(features) + 1) t(i))
SELECT dataset_id, cluster_id, max(n)::BIGINT AS n,
       list(s ORDER BY i) AS sum, list(q ORDER BY i) AS sumsq
FROM (SELECT dataset_id, cluster_id, i, count(*) AS n, sum(x) AS s, sum(x * x) AS q
      FROM ex GROUP BY ALL)
GROUP BY dataset_id, cluster_id"""

"""What a finished run says of its points and clusters, and whether its model is better than another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.functions.distance import manhattan, nearest
from chunkwise.operators.profile import coordinate_profile, profile_arrays
from chunkwise.operators.quantiles import exact_median, exploded_coordinates
from chunkwise.operators.summary import bounded_broadcast
from chunkwise.params import Z_FLOOR


def explain_labels(rounds: DataFrame, swept: DataFrame, limits: DataFrame) -> DataFrame:
    """Each id's final label with the step, round and distance that decided it.

    ``rounds``: ``key, round_id, point_id, status, label, distance`` of every copy,
    label null where it was rejected.  ``swept``: the scored retained set, ``key,
    point_id, round_id, cluster_id, distance, accepted``.  ``limits``: ``key, radius,
    final_radius``.  An id that stays retained has label -1.  Otherwise its highest
    label counts, and of the copies with that label the swept one, else the latest.
    """
    columns = ["key", "point_id", "label", "in_sweep", "round_id", "decided", "nearest_cluster", "distance"]
    kept = rounds.where(F.col("label").isNotNull()).withColumns({
        "in_sweep": F.lit(False), "decided": F.col("status"), "nearest_cluster": F.col("label")})
    last = swept.withColumns({
        "in_sweep": F.lit(True), "label": F.when(F.col("accepted"), F.col("cluster_id")).otherwise(F.lit(-1)),
        "decided": F.when(F.col("accepted"), "swept").otherwise("retained"), "nearest_cluster": F.col("cluster_id")})
    copy = F.struct(*columns[2:])
    chosen = kept.select(*columns).unionByName(last.select(*columns)).groupBy("key", "point_id").agg(
        F.when(F.min("label") == -1, F.min(copy)).otherwise(F.max(copy)).alias("c"))
    return chosen.join(F.broadcast(limits), "key").select(
        "key", "point_id", F.col("c.label").alias("cluster_id"), "c.decided", "c.round_id", "c.nearest_cluster", "c.distance",
        F.when(F.col("c.in_sweep"), F.col("final_radius")).otherwise(F.col("radius")).alias("max_distance"))


def describe_clusters(points: DataFrame) -> DataFrame:
    """Size, most typical point and most telling coordinate of every cluster.

    ``points`` has ``key, cluster_id, point_id, features``, one row per id.  The
    typical point has the smallest L1 distance to the cluster's medians, rounded to 6
    decimals; ties go to the lowest id.  ``main_dim`` is the coordinate whose median
    lies farthest from the model's, in the model's deviations, and ``shift`` how far.
    """
    medians = exact_median(exploded_coordinates(points, ["key", "cluster_id"]), ["key", "cluster_id", "dim"])
    medians = medians.groupBy("key", "cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("dim", "median"))).alias("_m")).select(
        "key", "cluster_id", F.transform("_m", lambda m: m["median"]).alias("median"))
    overall = profile_arrays(coordinate_profile(points, ["key"]), ["key"])
    off = F.round(manhattan(F.col("features"), F.col("median")), 6)
    sizes = points.join(bounded_broadcast(medians), ["key", "cluster_id"]).groupBy("key", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min(F.struct(off.alias("off"), "point_id"))["point_id"].alias("typical_point"))

    spread = F.transform("_sd", lambda s: F.greatest(F.lit(Z_FLOOR), s))
    shifts = F.zip_with(F.zip_with("median", "_med", lambda m, o: m - o), spread, lambda d, s: d / s)
    ranked = F.transform(shifts, lambda s, i: F.struct(F.abs(s).alias("size"), (-i).alias("order"), s.alias("shift")))
    main = F.array_max(ranked)
    total = F.sum("n_points").over(Window.partitionBy("key"))  # over clusters, not points
    return sizes.join(medians, ["key", "cluster_id"]).join(overall, "key").withColumn("_main", main).select(
        "key", "cluster_id", "n_points", (F.col("n_points") / total).alias("share"), "typical_point",
        (1 - F.col("_main.order")).cast("int").alias("main_dim"), F.col("_main.shift").alias("shift"))


def stable_groups(labels: DataFrame) -> DataFrame:
    """The points that all runs keep together: ``dataset_id, point_id, group_id, n_points``.

    ``labels`` has ``dataset_id, run_id, point_id, cluster_id``, where each run labels
    every point of its dataset.  Points with equal labels in every run form a group,
    numbered from 0 by size, then lowest id; a point that any run leaves out gets -1.
    """
    per_point = labels.groupBy("dataset_id", "point_id").agg(
        F.array_sort(F.collect_set(F.struct("run_id", "cluster_id"))).alias("labels"), F.min("cluster_id").alias("least"))
    per_point = per_point.select("dataset_id", "point_id", F.when(F.col("least") >= 0, F.transform(
        "labels", lambda c: c["cluster_id"])).otherwise(F.array(F.lit(-1))).alias("labels"))
    groups = per_point.groupBy("dataset_id", "labels").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("point_id").alias("first"))
    # The window holds one row per group of a dataset: combinations of labels that occur, not points.
    left_out = F.col("labels") == F.array(F.lit(-1))
    order = Window.partitionBy("dataset_id", left_out).orderBy(F.desc("n_points"), "first")
    numbered = groups.select("dataset_id", "labels", "n_points", F.when(left_out, F.lit(-1)).otherwise(
        F.row_number().over(order) - 1).alias("group_id"))
    return per_point.join(numbered, ["dataset_id", "labels"]).select("dataset_id", "point_id", "group_id", "n_points")


def compare_models(points: DataFrame, saved: DataFrame, new: DataFrame) -> DataFrame:
    """Points rejected by, and mean L1 distance to the nearest mean of, two models of each key.

    Both models are ``key, radius, clusters`` with a mean and a deviation per cluster.
    ``publish`` says that the new one lies closer; without a saved one it is true.
    """
    x, measures = F.col("features"), []
    for name, model in (("saved", saved), ("new", new)):
        points = points.join(F.broadcast(model.select("key", F.struct("radius", "clusters").alias(name))), "key", "left")
        clusters = F.col(f"{name}.clusters")
        rejected = nearest(x, clusters, "mahalanobis")["distance"] >= F.col(f"{name}.radius")
        measures += [F.sum(rejected.cast("bigint")).alias(f"{name}_rejected"),
                     F.avg(F.array_min(F.transform(clusters, lambda c: manhattan(x, c["mean"])))).alias(f"{name}_cost")]
    tested = points.groupBy("key").agg(F.count(F.lit(1)).alias("n_points"), *measures)
    return tested.select("key", "n_points", "saved_rejected", "new_rejected", "saved_cost", "new_cost", F.coalesce(
        F.col("new_cost") < F.col("saved_cost"), F.lit(True)).alias("publish"))

"""What a run says of its points and clusters, on small made-up tables worked out by hand."""

import pytest

from chunkwise.jobs.clustering import run_all_chunks
from chunkwise.jobs.outcome_jobs import compare_with_saved_model, describe_final_clusters, explain_final_labels
from chunkwise.operators.absorb import model_frame
from chunkwise.operators.outcome import compare_models, describe_clusters, explain_labels, stable_groups


def test_the_copy_that_decides_a_label(spark):
    rounds = spark.createDataFrame([
        (1, 1, "a", "sampled", 2, 0.5), (1, 2, "a", "absorbed", 2, 0.7), (1, 3, "a", "absorbed", 1, 0.1),
        (1, 1, "b", "sampled", 0, 0.3), (1, 2, "b", "rejected", None, 9.0),
        (1, 1, "c", "absorbed", 3, 0.2), (1, 2, "c", "rejected", None, 5.0),
        (1, 2, "d", "rejected", None, 5.0), (1, 1, "e", "absorbed", 1, 0.4), (1, 3, "e", "rejected", None, 4.5)],
        "key BIGINT, round_id INT, point_id STRING, status STRING, label INT, distance DOUBLE")
    swept = spark.createDataFrame([(1, "b", 2, 4, 8.0, False), (1, "c", 2, 1, 5.0, True), (1, "d", 2, 0, 5.5, True),
                                   (1, "e", 3, 1, 4.5, True)],
                                  "key BIGINT, point_id STRING, round_id INT, cluster_id INT, distance DOUBLE, accepted BOOLEAN")
    limits = spark.createDataFrame([(1, 4.0, 6.0)], "key BIGINT, radius DOUBLE, final_radius DOUBLE")
    assert sorted(tuple(r)[1:] for r in explain_labels(rounds, swept, limits).collect()) == [
        ("a", 2, "absorbed", 2, 2, 0.7, 4.0), ("b", -1, "retained", 2, 4, 8.0, 6.0), ("c", 3, "absorbed", 1, 3, 0.2, 4.0),
        ("d", 0, "swept", 2, 0, 5.5, 6.0), ("e", 1, "swept", 3, 1, 4.5, 6.0)]


def test_description_of_clusters(spark):
    rows = [(1, 0, "b", [0.0, 5.0]), (1, 0, "a", [0.0, 5.0]), (1, 0, "c", [4.0, 5.0]), (1, 1, "d", [10.0, 5.0]), (2, 3, "z", [7.0])]
    points = spark.createDataFrame(rows, "key BIGINT, cluster_id INT, point_id STRING, features ARRAY<DOUBLE>")
    got = {(r["key"], r["cluster_id"]): tuple(r)[2:] for r in describe_clusters(points).collect()}
    deviation = (sum((x - 3.5) ** 2 for x in (0, 0, 4, 10)) / 3) ** 0.5  # the median of the first coordinate is 2
    assert got == {(1, 0): (3, 0.75, "a", 1, pytest.approx(-2 / deviation)), (1, 1): (1, 0.25, "d", 1, pytest.approx(8 / deviation)),
                   (2, 3): (1, 1.0, "z", 1, 0.0)}


def test_groups_that_all_runs_keep(spark):
    first, second = {"a": 0, "b": 0, "c": 0, "d": 1, "e": 1, "f": 1, "g": -1}, {"a": 5, "b": 5, "c": 2, "d": 2, "e": 2, "f": -1, "g": 2}
    rows = [(1, run, i, c) for run, labels in ((7, first), (8, second), (9, second)) for i, c in labels.items()]
    rows += [(2, 10, "x", 3), (2, 10, "y", 1), (2, 10, "Y", 1)]
    labels = spark.createDataFrame(rows, "dataset_id BIGINT, run_id BIGINT, point_id STRING, cluster_id INT")
    assert sorted(map(tuple, stable_groups(labels).collect())) == [
        (1, "a", 0, 2), (1, "b", 0, 2), (1, "c", 2, 1), (1, "d", 1, 2), (1, "e", 1, 2), (1, "f", -1, 2), (1, "g", -1, 2),
        (2, "Y", 0, 2), (2, "x", 1, 1), (2, "y", 0, 2)]


def test_models_compared_on_new_points(spark):
    """Means 0 and 10 with deviation 1 against a mean of 4; the second model has no saved version."""
    points = spark.createDataFrame([(1, [1.0]), (1, [4.0]), (1, [9.0]), (2, [5.0])], "key BIGINT, features ARRAY<DOUBLE>")
    two, one = {0: (2, [0.0], [2.0]), 1: (2, [20.0], [202.0])}, {0: (2, [8.0], [34.0])}
    radius = {1: 4.0, 2: 4.0}
    got = compare_models(points, model_frame(spark, {1: two}, radius), model_frame(spark, {1: one, 2: one}, radius))
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 1, 1, pytest.approx(2.0), pytest.approx(8 / 3), False), (2, 1, None, 0, None, 1.0, True)]


def test_outcome_of_whole_runs(spark, data_dir):
    """On the given tables: labels equal the run's, distances lie on the right side, and sizes add up."""
    root = f"{data_dir}/sf0.001"
    labels = {(r["key"], r["point_id"]): r["cluster_id"] for r in run_all_chunks(spark, root).labels.collect()}
    explained = explain_final_labels(spark, root).collect()
    assert {(r["dataset_id"], r["point_id"]): r["cluster_id"] for r in explained} == labels and len(explained) == len(labels)
    for r in explained:
        assert (r["distance"] < r["max_distance"]) == (r["cluster_id"] != -1)
        assert r["cluster_id"] in (-1, r["nearest_cluster"])
    sizes = {}
    for (key, _), c in labels.items():
        if c >= 0:
            sizes[key, c] = sizes.get((key, c), 0) + 1
    described = describe_final_clusters(spark, root).collect()
    assert {(r["dataset_id"], r["cluster_id"]): r["n_points"] for r in described} == sizes
    assert all(labels[r["dataset_id"], r["typical_point"]] == r["cluster_id"] for r in described)
    tested = compare_with_saved_model(spark, root).collect()
    assert tested and all(r["new_rejected"] <= r["n_points"] and r["publish"] == (
        r["saved_cost"] is None or r["new_cost"] < r["saved_cost"]) for r in tested)

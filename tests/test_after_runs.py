"""Compression clusters, published models, ranked runs and what a stopped run leaves, on made-up points."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from chunkwise.jobs.model_jobs import compress_retained_points, publish_retrained_model, rank_run_configs
from chunkwise.operators.compression import compress
from chunkwise.operators.matching import match_clusters, next_ids
from chunkwise.operators.silhouette import silhouette
from chunkwise.params import ClusterParams
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables
from chunkwise.sources.registry import ModelRegistry

MODEL = "key BIGINT, cluster_id INT, n BIGINT, sum ARRAY<DOUBLE>, sumsq ARRAY<DOUBLE>"


def test_groups_among_retained_points(spark):
    """Two new groups and a lone point; the second model has a single point."""
    rows = [(1, f"a{i}", [100.0 + i % 3, 5.0]) for i in range(9)] + [(1, f"b{i}", [-50.0, float(i)]) for i in range(4)] + [
        (1, "lone", [9000.0, 9000.0]), (2, "only", [1.0])]
    points = spark.createDataFrame(rows, "key BIGINT, point_id STRING, features ARRAY<DOUBLE>")
    params = {1: ClusterParams(key=1, dims=2, k=3), 2: ClusterParams(key=2, dims=1, k=3)}
    found = compress(points, params, RunStore(spark, "test-compress"))
    groups = {}
    for r in found.members.collect():
        groups.setdefault((r["key"], r["cluster_id"]), set()).add(r["point_id"])
    assert sorted(map(sorted, groups.values())) == sorted(
        [[f"a{i}" for i in range(9)], [f"b{i}" for i in range(4)], ["lone"], ["only"]])
    assert groups[1, None] == {"lone"} and groups[2, None] == {"only"} and list(found.summaries) == [1]
    assert sorted(found.summaries[1].values()) == [(4, [-200.0, 6.0], [10000.0, 14.0]), (9, [909.0, 45.0], [91815.0, 225.0])]


def test_clusters_match_one_to_one(spark):
    """Old means 0, 10 and 100 with deviation 1: labels 0 and 1 both want cluster 4, and label 2 is new."""
    old = spark.createDataFrame([(1, c, 4, [4 * m], [4 * (m * m + 1)]) for c, m in ((4, 0.0), (5, 10.0), (9, 100.0))], MODEL)
    new = spark.createDataFrame([(1, label, 2, [2 * m], [0.0]) for label, m in ((0, 1.0), (1, 0.5), (2, 50.0), (3, 9.0))]
                                + [(2, 0, 1, [0.0], [0.0])], MODEL)
    matched = match_clusters(new, old, spark.createDataFrame([(1, 4.0), (2, 4.0)], "key BIGINT, radius DOUBLE"))
    assert matched == {1: {1: 4, 3: 5}}
    assert next_ids([0, 1, 2, 3], matched[1], 9) == {0: 10, 1: 4, 2: 11, 3: 5}
    assert next_ids([0, 1], {}, None) == {0: 0, 1: 1}


def test_failed_publication_is_not_seen(spark, monkeypatch):
    registry = ModelRegistry(spark, RunStore(spark, "test-registry").root)
    assert registry.models().count() == 0
    model = spark.createDataFrame([(1, 0, 2, [2.0], [2.0])], MODEL).select(
        F.col("key").alias("dataset_id"), F.lit(1).alias("version"), "cluster_id", "n", "sum", "sumsq",
        F.current_timestamp().alias("saved_at"))
    registry.publish(model)
    write = RunStore.write

    def stop_at_entry(self, df, name, *args, **options):
        if name == "published":
            raise RuntimeError("stopped")
        return write(self, df, name, *args, **options)

    monkeypatch.setattr(RunStore, "write", stop_at_entry)
    with pytest.raises(RuntimeError, match="stopped"):
        registry.publish(model.withColumn("version", F.lit(2)))
    assert [r["version"] for r in registry.models().collect()] == [1]
    monkeypatch.undo()
    registry.publish(model.withColumn("version", F.lit(2)))
    assert sorted(r["version"] for r in registry.models().collect()) == [1, 2]


@pytest.mark.parametrize("shift", [0.0, 1_000_000.0])
def test_silhouette_equals_pairs_of_points(spark, shift):
    r = random.Random(6)
    rows = [(1, c, [shift + 3 * c + r.random(), r.random()]) for c in (0, 1, 2) for _ in range(12)]
    rows += [(1, 7, [shift + 40.0, 0.0]), (2, 0, [1.0]), (2, 0, [2.0]), (3, 0, [5.0]), (3, 1, [5.0])]
    points = spark.createDataFrame(rows, "key BIGINT, cluster_id INT, features ARRAY<DOUBLE>")
    got = {r["key"]: r["silhouette"] for r in silhouette(points, 2).collect()}

    own = [(c, x) for k, c, x in rows if k == 1]
    scores = []
    for i, (c, x) in enumerate(own):
        far = {}
        for j, (other, y) in enumerate(own):
            if i != j:
                far.setdefault(other, []).append(sum((a - b) ** 2 for a, b in zip(x, y, strict=True)))
        a = far.pop(c, None)
        b = min(sum(d) / len(d) for d in far.values())
        scores.append((b - sum(a) / len(a)) / max(b, sum(a) / len(a)) if a else 0.0)
    assert got == {1: pytest.approx(sum(scores) / len(scores), abs=1e-8), 3: 0.0}


def test_a_partly_written_round_is_not_taken_as_finished(spark):
    store = RunStore(spark, "test-commit")
    table = spark.range(8).repartition(4)
    store.write(table, "summaries_3")
    assert store.find("summaries_3", "id BIGINT") is None
    store.commit("summaries_3")
    assert store.find("summaries_3", "id BIGINT").count() == 8


def test_counts_hold_after_whole_runs(spark, data_dir):
    """The laws of the jobs on the given tables."""
    root, store = f"{data_dir}/sf0.001", RunStore(spark, "test-laws")
    groups = {r["dataset_id"]: r["n"] for r in compress_retained_points(spark, root, store).groupBy("dataset_id").agg(
        F.sum("n").alias("n")).collect()}
    left = {r["key"]: r["n"] for r in store.read("retained").groupBy("key").agg(F.count("*").alias("n")).collect()}
    report = {r["key"]: r for r in store.read("report").collect()}
    assert groups and len(report) == tables.datasets(spark, root).count()
    for key, r in report.items():
        assert (r["nof_point_compression"], r["nof_point_retained"]) == (groups.get(key, 0), left.get(key, 0))

    saved = {(r["dataset_id"], r["cluster_id"]): r["version"] for r in tables.cluster_models(spark, root).orderBy("version").collect()}
    new = publish_retrained_model(spark, root).collect()
    points = {}
    for dataset, rows in itertools.groupby(sorted(new, key=lambda r: r["dataset_id"]), key=lambda r: r["dataset_id"]):
        rows = list(rows)
        assert len({r["cluster_id"] for r in rows}) == len({r["label"] for r in rows}) == len(rows)
        assert {r["version"] for r in rows} == {max((v for (d, _), v in saved.items() if d == dataset), default=0) + 1}
        points[dataset] = sum(r["n"] for r in rows)
    assert points == {key: r["nof_point_discard"] for key, r in report.items() if r["nof_point_discard"]}
    assert any((r["dataset_id"], r["cluster_id"]) in saved for r in new)


def test_ranks_of_runs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ranked = rank_run_configs(spark, root).collect()
    assert len(ranked) == tables.run_configs(spark, root).count()
    for _, rows in itertools.groupby(sorted(ranked, key=lambda r: (r["dataset_id"], r["rank"])), key=lambda r: r["dataset_id"]):
        rows = list(rows)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        scores = [-2.0 if r["silhouette"] is None else r["silhouette"] for r in rows]
        assert scores == sorted(scores, reverse=True)
        assert all((r["silhouette"] is None) == (r["n_clusters"] < 2) for r in rows)

"""Jobs of the chunked clustering: first-chunk stages, whole runs and their reports.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame.  Jobs that run the clustering keep their
intermediate tables in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import (dataset_params, keyed, round_counts, text_points,
                                   vector_points)
from chunkwise.operators.absorb import summaries_table
from chunkwise.operators.batch_scoring import assign
from chunkwise.operators.coreset import core_set_seeds
from chunkwise.operators.kmedians import farthest_first_seeds, kmedians
from chunkwise.operators.profile import coordinate_profile
from chunkwise.operators.small import collect_small, local_frame
from chunkwise.params import ClusterParams, iteration_budget, seed_count
from chunkwise.plans.bootstrap import Bootstrap
from chunkwise.plans.chunked import REPORT_SCHEMA, ChunkedRun, cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.sources import landing, tables
from chunkwise.sources.sinks import (SHARDS, read_assignments, read_round_report, write_assignments,
                                     write_round_report)
from chunkwise.sources.vectors import failure_counts

K_SWEEP = range(2, 17)  # numbers of clusters tried by the k sweep


def first_chunk_bootstrap(spark: SparkSession, root: str, name: str, trace: bool = False,
                          **overrides) -> Bootstrap:
    """The bootstrap stages over round 1 of every vector dataset."""
    params = dataset_params(spark, root, "vector", **overrides)
    store = RunStore(spark, name)
    pts = store.write(keyed(vector_points(spark, root)).where(F.col("round_id") == 1), "first_chunk")
    return Bootstrap(pts, params, store, trace=trace)


def _ds(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("key", "dataset_id")


# First-chunk stages ----------------------------------------------------------

def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and sample deviation per vector dataset and coordinate of round 1."""
    pts = vector_points(spark, root).where(F.col("round_id") == 1)
    prof = coordinate_profile(pts, ["dataset_id"])
    return prof.select("dataset_id", "dim", "n", "median", "stddev")


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Median-centred z-score screen of every vector dataset's first chunk."""
    b = first_chunk_bootstrap(spark, root, "flag-outliers")
    return _ds(b.screened().select("key", "point_id", "max_z", "is_outlier"))


def sample_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 20% hash sample of the first chunk's inliers."""
    b = first_chunk_bootstrap(spark, root, "sample-split")
    return _ds(b.screened().where(~F.col("is_outlier")).select(
        "key", "point_id", "hash", "in_sample"))


def farthest_first_seeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Farthest-first seeds of every vector dataset's first-chunk sample."""
    b = first_chunk_bootstrap(spark, root, "seeds")
    rows = [(k, i, pid, c) for k, seeds in b.seeds().items() for i, (pid, c) in enumerate(seeds)]
    return spark.createDataFrame(
        rows, "dataset_id BIGINT, seed_no INT, point_id STRING, center ARRAY<DOUBLE>")


def seed_from_whole_chunk(spark: SparkSession, root: str) -> DataFrame:
    """Seeds from all inliers of every vector dataset's first chunk, at most 4 times the best radius."""
    b = first_chunk_bootstrap(spark, root, "whole-chunk")
    inliers = b.screened().where(~F.col("is_outlier")).select("key", "point_id", "hash", "features")
    counts = {int(r["key"]): seed_count(b.params[r["key"]].k, 1.0, int(r["n"])) for r in collect_small(
        inliers.groupBy("key").agg(F.count(F.lit(1)).alias("n")))}
    rows = [(k, i, pid, c) for k, seeds in core_set_seeds(inliers, counts, b.store).items() for i, (pid, c) in enumerate(seeds)]
    return spark.createDataFrame(rows, "dataset_id BIGINT, seed_no INT, point_id STRING, center ARRAY<DOUBLE>")


def kmedians_job(spark: SparkSession, root: str) -> DataFrame:
    """k-medians memberships of every vector dataset's first-chunk sample."""
    b = first_chunk_bootstrap(spark, root, "kmedians")
    return _ds(b.memberships().select("key", "point_id", "cluster_id"))


def top_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The k largest k-medians clusters of each sample, ranked by size."""
    b = first_chunk_bootstrap(spark, root, "top-clusters")
    return _ds(b.ranks().where(F.col("label").isNotNull()).select(
        "key", "cluster_id", "n", F.col("label").alias("rank")))


def relabel_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Dense labels of the sample members of kept clusters, 0 for the largest."""
    b = first_chunk_bootstrap(spark, root, "relabel")
    m = b.memberships().join(b.ranks(), ["key", "cluster_id"]).where(
        F.col("label").isNotNull())
    return _ds(m.select("key", "point_id", "cluster_id", "label"))


def trim_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Members evicted from their own cluster's summary in one pass."""
    b = first_chunk_bootstrap(spark, root, "trim")
    return _ds(b.trimmed().where(F.col("label").isNotNull()).select(
        "key", "point_id", "label", "distance", "kept"))


def dissolve_minor_clusters(spark: SparkSession, root: str) -> DataFrame:
    """With twice the seeds, members of clusters outside the top k offered to the kept ones."""
    b = first_chunk_bootstrap(spark, root, "dissolve", seed_factor=2.0)
    d = b.dissolved()
    b.after_dissolve()  # updated summaries, with the absorbed members
    return _ds(d.select("key", "point_id", F.when(F.col("accepted"), F.col("cluster_id"))
                        .otherwise(F.lit(-1)).alias("label"), "distance"))


def bootstrap_model(spark: SparkSession, root: str) -> DataFrame:
    """Status and label of every first-chunk point after the model build."""
    b = first_chunk_bootstrap(spark, root, "bootstrap")
    out = b.store.write(b.outcome(), "outcome")
    state, retained = b.state(), out.where(F.col("label").isNull())
    b.store.write(summaries_table(spark, state), "summaries")
    b.store.write(retained.select("key", "point_id", "round_id", "features"), "retained")
    n_retained = {int(r["key"]): int(r["n"]) for r in collect_small(
        retained.groupBy("key").agg(F.count(F.lit(1)).alias("n")))}
    b.store.write(spark.createDataFrame(
        [(k, 1, len(c), sum(v[0] for v in c.values()), 0, 0, n_retained.get(k, 0)) for k, c in sorted(state.items())],
        REPORT_SCHEMA), "report")
    return _ds(out.select("key", "point_id", "status", "label"))


def kmedians_cost_trace(spark: SparkSession, root: str) -> DataFrame:
    """k-medians objective and moved points at every iteration of every sample."""
    b = first_chunk_bootstrap(spark, root, "cost-trace", trace=True)
    rows = [(k, it, cost, moved) for k, tr in b.kmedians().trace.items()
            for it, cost, moved in tr]
    return spark.createDataFrame(
        rows, "dataset_id BIGINT, iteration INT, cost DOUBLE, moved BIGINT")


def choose_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Final k-medians cost and cluster count for k = 2..16 on every sample.

    The models of all k share one sample and its distributed passes.  The seeds for
    a smaller k are the first ones of those for the largest.
    """
    b = first_chunk_bootstrap(spark, root, "k-sweep")
    sample = b.sample()
    sizes = b.sample_sizes()
    seeds = farthest_first_seeds(sample, {ds: seed_count(max(K_SWEEP), b.params[ds].seed_factor, n) for ds, n in sizes.items()})
    initial, budgets, source = {}, {}, {}
    for ds, n in sizes.items():
        p = b.params[ds]
        for k in K_SWEEP:
            key = ds * 100 + k
            initial[key] = {i: c for i, (_, c) in enumerate(seeds[ds][:seed_count(k, p.seed_factor, n)])}
            budgets[key] = iteration_budget(p.dims, n, k)
            source[key] = ds
    km = kmedians(sample, initial, budgets, source=source)
    runs = sample.select(F.explode(F.array(*[F.col("key") * 100 + k for k in K_SWEEP])).alias("key"), "features")
    m = assign(runs, km.centers)
    g = m.groupBy("key").agg(F.countDistinct("cluster_id").cast("int").alias("clusters"),
                             F.sum("l1").alias("cost"))
    return g.select((F.floor(F.col("key") / 100)).cast("bigint").alias("dataset_id"),
                    (F.col("key") % 100).cast("int").alias("k"), "clusters", "cost")


# Whole runs ------------------------------------------------------------------

def run_vector_chunks(spark: SparkSession, root: str, name: str = "vector-chunks") -> ChunkedRun:
    """The chunked clustering of every vector dataset with default parameters.

    Rows that hold no point are counted in the run's ``failures`` table, by reason.
    """
    params, store = dataset_params(spark, root, "vector"), RunStore(spark, name)
    store.write(failure_counts(tables.vectors(spark, root), tables.datasets(spark, root)), "failures")
    pts = keyed(vector_points(spark, root))
    return cluster_chunks(pts, params, store, last_round=round_counts(spark, root))


def run_text_chunks(spark: SparkSession, root: str, name: str = "text-chunks") -> ChunkedRun:
    """The chunked clustering of every text dataset, rounds by chunk folder.

    Lines that hold no point go to the run's ``quarantine`` table, with the reason.
    """
    params = dataset_params(spark, root, "text")
    store = RunStore(spark, name)
    store.write(landing.quarantine_lines(tables.chunk_files(spark, root), tables.point_lines(spark, root),
                                         tables.datasets(spark, root)), "quarantine")
    pts = keyed(text_points(spark, root))
    return cluster_chunks(pts, params, store, last_round=round_counts(
        spark, root))


def all_points(spark: SparkSession, root: str) -> DataFrame:
    """The points of every dataset, vector and text: ``key, round_id, point_id, features``."""
    columns = ["key", "round_id", "point_id", "features"]
    return keyed(vector_points(spark, root)).select(*columns).unionByName(keyed(text_points(spark, root)).select(*columns))


def run_all_chunks(spark: SparkSession, root: str, name: str = "all-chunks") -> ChunkedRun:
    """The chunked clustering of every dataset, vector and text, in one run."""
    return cluster_chunks(all_points(spark, root), dataset_params(spark, root), RunStore(spark, name),
                          last_round=round_counts(spark, root))


def cluster_vector_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Final label of every vector point id: learned on round 1, absorbed later, swept."""
    return _ds(run_vector_chunks(spark, root).labels)


def round_report(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative progress counters after every round of every vector dataset."""
    return _ds(run_vector_chunks(spark, root, "round-report").report)


def export_assignments_json(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Final labels written as JSON objects per dataset and shard, read back."""
    run = run_vector_chunks(spark, root, "export-json")
    path = run.bootstrap.store.path("labels_json")
    write_assignments(_ds(run.labels), path, shards)
    return read_assignments(spark, path)


def export_round_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """The round report written as one CSV file with a header per dataset, read back."""
    run = run_vector_chunks(spark, root, "export-csv")
    path = run.bootstrap.store.path("report_csv")
    write_round_report(_ds(run.report), path)
    return read_round_report(spark, path)


def cluster_text_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Final label of every text point id, rounds numbered by chunk folder."""
    return _ds(run_text_chunks(spark, root).labels)


def run_params(spark: SparkSession, root: str) -> dict[int, ClusterParams]:
    """Parameters of every requested run, keyed by run_id; nulls take the defaults."""
    cat = {int(r["dataset_id"]): r for r in collect_small(tables.datasets(spark, root))}
    out = {}
    for r in collect_small(tables.run_configs(spark, root)):
        ds = cat.get(int(r["dataset_id"]))
        if ds is None:
            continue
        kw = dict(key=int(r["run_id"]), dims=int(ds["dims"]),
                  k=int(r["k"]) if r["k"] is not None else int(ds["n_cluster"]),
                  seed=int(r["seed"]), fraction=float(r["fraction"]),
                  alpha=float(r["alpha"]), seed_factor=float(r["seed_factor"]))
        if r["z_max"] is not None:
            kw["z_max"] = float(r["z_max"])
        if r["final_alpha"] is not None:
            kw["final_alpha"] = float(r["final_alpha"])
        if r["max_iter"] is not None:
            kw["max_iter"] = int(r["max_iter"])
        out[int(r["run_id"])] = ClusterParams(**kw)
    return out


def run_all_configs(spark: SparkSession, root: str, name: str = "run-configs") -> ChunkedRun:
    """Every requested run at once: each run is its own model key over its dataset's points."""
    params = run_params(spark, root)
    runs = tables.run_configs(spark, root).select("run_id", "dataset_id")
    store = RunStore(spark, name)
    columns = ["dataset_id", "round_id", "point_id", "features"]
    pts = store.write(vector_points(spark, root).select(*columns).unionByName(text_points(spark, root).select(*columns)),
                      "dataset_points")
    # One copy of a dataset's points per run of it: the runs are independent models.
    per_run = pts.join(F.broadcast(runs), "dataset_id").withColumn("key", F.col("run_id"))
    rounds = round_counts(spark, root)
    ds_of = {int(r["run_id"]): int(r["dataset_id"]) for r in collect_small(runs)}
    last = {run: rounds.get(ds, 0) for run, ds in ds_of.items()}
    run = cluster_chunks(per_run, params, store, last_round=last)
    run.dataset_points = pts
    run.labels = store.write(run.labels, "labels")
    run.run_dataset = local_frame(spark, sorted(ds_of.items()), "key BIGINT, dataset_id BIGINT")
    return run


def cluster_all_run_configs(spark: SparkSession, root: str) -> DataFrame:
    """Labels of every point for every requested run configuration.

    The run's folder keeps them, with a report per run and round.
    """
    run = run_all_configs(spark, root)
    return run.labels.join(run.run_dataset, "key").select(
        F.col("key").alias("run_id"), "dataset_id", "point_id", "cluster_id")


def run_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Rand index between the final labels of every pair of runs of a dataset.

    Computed from the contingency table of the two labelings (pairs of
    points are never enumerated): agreeing pairs are C(n, 2) plus twice the
    pairs together in both, minus the pairs together in either.  Runs that share
    no point agree.
    """
    runs = tables.run_configs(spark, root).select("dataset_id", F.col("run_id").alias("run_a"))
    runs = runs.join(runs.withColumnRenamed("run_a", "run_b"), "dataset_id").where(F.col("run_a") < F.col("run_b"))
    labels = cluster_all_run_configs(spark, root)
    a = labels.select("dataset_id", F.col("run_id").alias("run_a"), "point_id",
                      F.col("cluster_id").alias("la"))
    b = labels.select("dataset_id", F.col("run_id").alias("run_b"), "point_id",
                      F.col("cluster_id").alias("lb"))
    both = a.join(b, ["dataset_id", "point_id"]).where(F.col("run_a") < F.col("run_b"))
    pair = ["dataset_id", "run_a", "run_b"]
    return runs.join(rand_index(both, pair, "la", "lb"), pair, "left").select(
        *pair, F.coalesce("n_points", F.lit(0)).alias("n_points"), F.coalesce("rand_index", F.lit(1.0)).alias("rand_index"))


def _pairs(n: F.Column) -> F.Column:
    return n * (n - 1) / 2


def rand_index(both: DataFrame, group: list[str], la: str, lb: str) -> DataFrame:
    """Rand index per group of two labelings from their contingency table."""
    cells = both.groupBy(*group, la, lb).agg(F.count(F.lit(1)).alias("nij"))
    rows = cells.groupBy(*group, la).agg(F.sum("nij").alias("ai"))
    cols = cells.groupBy(*group, lb).agg(F.sum("nij").alias("bj"))
    t = cells.groupBy(*group).agg(F.sum("nij").alias("n"),
                                  F.sum(_pairs(F.col("nij"))).alias("sij"))
    ra = rows.groupBy(*group).agg(F.sum(_pairs(F.col("ai"))).alias("sa"))
    cb = cols.groupBy(*group).agg(F.sum(_pairs(F.col("bj"))).alias("sb"))
    j = t.join(ra, group).join(cb, group)
    total = _pairs(F.col("n"))
    agree = total + 2 * F.col("sij") - F.col("sa") - F.col("sb")
    return j.select(*group, F.col("n").cast("bigint").alias("n_points"),
                    F.when(F.col("n") < 2, F.lit(1.0)).otherwise(F.try_divide(agree, total))
                    .alias("rand_index"))


def cluster_recovery_score(spark: SparkSession, root: str) -> DataFrame:
    """Purity and adjusted Rand index of the final labels against the planted groups."""
    labels = cluster_vector_chunks(spark, root)
    truth = tables.point_truth(spark, root).dropDuplicates(["dataset_id", "point_id"])
    both = labels.join(truth, ["dataset_id", "point_id"])
    cells = both.groupBy("dataset_id", "cluster_id", "truth").agg(
        F.count(F.lit(1)).alias("nij"))
    purity = cells.groupBy("dataset_id", "cluster_id").agg(F.max("nij").alias("m")) \
        .groupBy("dataset_id").agg(F.sum("m").alias("hit"))
    rows = cells.groupBy("dataset_id", "cluster_id").agg(F.sum("nij").alias("ai")) \
        .groupBy("dataset_id").agg(F.sum(_pairs(F.col("ai"))).alias("sa"))
    cols = cells.groupBy("dataset_id", "truth").agg(F.sum("nij").alias("bj")) \
        .groupBy("dataset_id").agg(F.sum(_pairs(F.col("bj"))).alias("sb"))
    t = cells.groupBy("dataset_id").agg(F.sum("nij").alias("n"),
                                        F.sum(_pairs(F.col("nij"))).alias("sij"))
    j = t.join(rows, "dataset_id").join(cols, "dataset_id").join(purity, "dataset_id")
    expected = F.when(_pairs(F.col("n")) == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("sa") * F.col("sb"), _pairs(F.col("n"))))
    maximum = (F.col("sa") + F.col("sb")) / 2
    ari = F.when((maximum - expected) == 0, F.lit(1.0)).otherwise(
        F.try_divide(F.col("sij") - expected, maximum - expected))
    return j.select("dataset_id", F.col("n").cast("bigint").alias("n_points"),
                    (F.col("hit") / F.col("n")).alias("purity"), ari.alias("ari"))

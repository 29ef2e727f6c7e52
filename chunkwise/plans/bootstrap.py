"""Building the initial model of every clustering model from its first chunk.

All models (datasets, or requested runs of datasets) are bootstrapped
together, keyed by ``key``: every step below is one Spark job for all of
them, and only per-model state (profiles, centers, summaries: at most
k x d numbers per model) comes back to the driver.

Steps, each a stage that individual jobs can stop at:

1. screen: median-centred z-score per coordinate; extreme points are retained;
2. split: a reproducible hash sample of the inliers (all inliers if empty);
3. seeds: farthest-first traversal on the sample;
4. k-medians on the sample;
5. rank clusters by size, keep the k largest and relabel them 0..k-1;
6. trim members far from their own cluster's summary;
7. dissolve the clusters outside the top k into the kept ones (surplus seeds only);
8. absorb the rest of the chunk as one batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.distance import mahalanobis
from chunkwise.functions.hashing import in_fraction, seeded_hash
from chunkwise.operators.absorb import accepted_delta, model_frame, radius_of, summaries_of
from chunkwise.operators.batch_scoring import assign, score_in_batches
from chunkwise.operators.batch_screen import screen_in_batches
from chunkwise.operators.cluster_medians import in_blocks
from chunkwise.operators.kmedians import KMediansResult, farthest_first_seeds, kmedians
from chunkwise.operators.small import Summaries, add_summaries, collect_small, local_frame
from chunkwise.params import ClusterParams, iteration_budget, seed_count
from chunkwise.plans.store import RunStore

PARAMS_SCHEMA = ("key BIGINT, dims INT, k INT, seed BIGINT, fraction DOUBLE, z_max DOUBLE, "
                 "alpha DOUBLE, final_alpha DOUBLE, seed_factor DOUBLE")


def params_frame(spark, params: dict[int, ClusterParams]) -> DataFrame:
    """The per-model parameters as a broadcast local relation."""
    rows = [(p.key, p.dims, p.k, p.seed, float(p.fraction), float(p.z_max), float(p.alpha),
             float(p.final_alpha), float(p.seed_factor)) for p in params.values()]
    return local_frame(spark, rows, PARAMS_SCHEMA)


def max_width(params: dict[int, ClusterParams]) -> int:
    return max((p.dims for p in params.values()), default=1)


@dataclass
class Bootstrap:
    """Stages of the first-chunk model build for every model key.

    ``points``: ``key, round_id, point_id, features`` of each model's first
    chunk, one row per point.  It is read several times, so best a stored table.
    """

    points: DataFrame
    params: dict[int, ClusterParams]
    store: RunStore
    trace: bool = False
    _cache: dict = field(default_factory=dict)

    @property
    def spark(self):
        return self.points.sparkSession

    @property
    def width(self) -> int:
        return max_width(self.params)

    # 1-2. Screen and split --------------------------------------------------
    def screened(self) -> DataFrame:
        """``key, round_id, point_id, features, max_z, is_outlier, hash, in_sample``."""
        if "screened" not in self._cache:
            pf = params_frame(self.spark, self.params).select("key", "seed", "fraction")
            pts = self.points.select("key", "round_id", "point_id", "features")
            s = screen_in_batches(pts, {k: p.dims for k, p in self.params.items()},
                                  {k: float(p.z_max) for k, p in self.params.items()}).join(pf, "key")
            h = seeded_hash(F.col("seed"), F.col("point_id"))
            s = s.withColumn("hash", h).withColumn(
                "in_sample", ~F.col("is_outlier") & in_fraction(F.col("hash"), F.col("fraction")))
            s = s.select("key", "round_id", "point_id", "features", "max_z", "is_outlier",
                         "hash", "in_sample")
            self._cache["screened"] = self.store.write(s, "boot_points")
        return self._cache["screened"]

    def sample(self) -> DataFrame:
        """``key, point_id, hash, features`` of the clustering sample.

        A model whose hash sample is empty clusters all of its inliers.
        """
        if "sample" not in self._cache:
            bp = self.screened()
            counts = collect_small(bp.groupBy("key").agg(
                F.count(F.when(~F.col("is_outlier"), 1)).alias("n_in"),
                F.count(F.when(F.col("in_sample"), 1)).alias("n_s")))
            empty = [int(r["key"]) for r in counts if r["n_s"] == 0 and r["n_in"] > 0]
            in_km = F.col("in_sample") | (F.col("key").isin(empty) & ~F.col("is_outlier"))
            self._cache["in_km"] = in_km
            self._cache["n"] = {int(r["key"]): int(r["n_s"] if r["n_s"] else r["n_in"])
                                for r in counts}
            self._cache["sample"] = self.store.write(
                in_blocks(bp.where(in_km).select("key", "point_id", "hash", "features"), self._cache["n"]), "sample")
        return self._cache["sample"]

    def sample_sizes(self) -> dict[int, int]:
        self.sample()
        return {k: n for k, n in self._cache["n"].items() if n > 0}

    # 3-4. Seeds and k-medians -----------------------------------------------
    def seed_counts(self) -> dict[int, int]:
        n = self.sample_sizes()
        return {k: seed_count(self.params[k].k, self.params[k].seed_factor, n[k]) for k in n}

    def budgets(self) -> dict[int, int]:
        n = self.sample_sizes()
        out = {}
        for k, size in n.items():
            p = self.params[k]
            out[k] = p.max_iter if p.max_iter is not None else iteration_budget(p.dims, size, p.k)
        return out

    def seeds(self) -> dict[int, list[tuple]]:
        if "seeds" not in self._cache:
            self._cache["seeds"] = farthest_first_seeds(self.sample(), self.seed_counts())
        return self._cache["seeds"]

    def kmedians(self) -> KMediansResult:
        if "km" not in self._cache:
            initial = {k: {i: c for i, (_, c) in enumerate(s)} for k, s in self.seeds().items()}
            self._cache["km"] = kmedians(self.sample(), initial, self.budgets(),
                                         with_trace=self.trace)
        return self._cache["km"]

    def memberships(self) -> DataFrame:
        """``key, point_id, hash, features, cluster_id, l1``: the last k-medians assignment."""
        if "members" not in self._cache:
            self._cache["members"] = self.store.write(assign(self.sample(), self.kmedians().centers), "memberships")
        return self._cache["members"]

    # 5. Rank and relabel ------------------------------------------------------
    def ranks(self) -> DataFrame:
        """``key, cluster_id, n, label`` for every k-medians cluster; label null outside the top k."""
        if "ranks" not in self._cache:
            sizes = collect_small(self.memberships().groupBy("key", "cluster_id").agg(
                F.count(F.lit(1)).alias("n")))
            per_key: dict[int, list] = {}
            for r in sizes:
                per_key.setdefault(int(r["key"]), []).append((int(r["n"]), int(r["cluster_id"])))
            rows = []
            for key, cl in per_key.items():
                for rank, (n, cid) in enumerate(sorted(cl, key=lambda t: (-t[0], t[1]))):
                    rows.append((key, cid, n, rank if rank < self.params[key].k else None))
            self._cache["ranks"] = local_frame(
                self.spark, rows, "key BIGINT, cluster_id INT, n BIGINT, label INT")
        return self._cache["ranks"]

    # 6. Trim ----------------------------------------------------------------
    def trimmed(self) -> DataFrame:
        """Members with ``label`` (null outside the top k), ``distance`` to their own
        label's untrimmed summary and ``kept``."""
        if "trimmed" not in self._cache:
            lab = self.memberships().join(self.ranks().select("key", "cluster_id", "label"),
                                          ["key", "cluster_id"])
            own = summaries_of(lab.where(F.col("label").isNotNull()), self.width, "label")
            self._cache["untrimmed"] = own
            radius = radius_of(self.params)
            m = model_frame(self.spark, own, radius)
            per_label = m.select("key", "radius", F.explode("clusters").alias("c")).select(
                "key", "radius", F.col("c.cluster_id").alias("label"),
                F.col("c.mean").alias("_mean"), F.col("c.sigma").alias("_sigma"))
            j = lab.join(F.broadcast(per_label), ["key", "label"], "left")
            d = mahalanobis(F.col("features"), F.col("_mean"), F.col("_sigma"))
            out = j.withColumn("distance", F.when(F.col("label").isNotNull(), d)).withColumn(
                "kept", F.col("label").isNotNull() & (F.col("distance") < F.col("radius")))
            out = out.select("key", "point_id", "features", "cluster_id", "label", "distance",
                             "kept")
            self._cache["trimmed"] = self.store.write(out, "trimmed_members")
        return self._cache["trimmed"]

    def kept_summaries(self) -> Summaries:
        if "kept_state" not in self._cache:
            t = self.trimmed()
            self._cache["kept_state"] = summaries_of(t.where(F.col("kept")), self.width, "label")
        return self._cache["kept_state"]

    # 7. Dissolve minor clusters -------------------------------------------
    def dissolved(self) -> DataFrame:
        """Members of clusters outside the top k scored against the kept summaries:
        ``key, point_id, features, cluster_id (label or null), distance, accepted``."""
        if "dissolved" not in self._cache:
            minor = self.trimmed().where(F.col("label").isNull()).select(
                "key", "point_id", "features")
            self._cache["dissolved"] = self.store.write(
                score_in_batches(minor, self.kept_summaries(), radius_of(self.params)), "dissolved")
        return self._cache["dissolved"]

    def after_dissolve(self) -> Summaries:
        if "dissolve_state" not in self._cache:
            state = self.kept_summaries()
            if any(p.seed_factor > 1 for p in self.params.values()):
                state = add_summaries(state, accepted_delta(self.dissolved(), self.width))
            self._cache["dissolve_state"] = state
        return self._cache["dissolve_state"]

    # 8. Absorb the rest -----------------------------------------------------
    def rest(self) -> DataFrame:
        """Non-sampled inliers scored against the summaries after dissolving."""
        if "rest" not in self._cache:
            self.sample()
            rest = self.screened().where(~F.col("is_outlier") & ~self._cache["in_km"]).select(
                "key", "point_id", "features")
            self._cache["rest"] = self.store.write(
                score_in_batches(rest, self.after_dissolve(), radius_of(self.params)), "rest")
        return self._cache["rest"]

    def state(self) -> Summaries:
        """Summaries after the first chunk: kept members, dissolved and absorbed points."""
        if "state" not in self._cache:
            self._cache["state"] = add_summaries(self.after_dissolve(),
                                                 accepted_delta(self.rest(), self.width))
        return self._cache["state"]

    def outcome(self) -> DataFrame:
        """One row per first-chunk point:
        ``key, round_id, point_id, status, label, distance, features``.

        status is outlier, trimmed, sampled, absorbed or rejected; label is
        null for the retained statuses (outlier, trimmed, rejected), whose
        features are kept so the retained set can be rebuilt.
        """
        rounds = self.screened().select("key", "point_id", "round_id")
        outliers = self.screened().where(F.col("is_outlier")).select(
            "key", "point_id", F.lit("outlier").alias("status"), F.lit(None).cast("int").alias(
                "label"), F.col("max_z").alias("distance"), "features")
        t = self.trimmed().where(F.col("label").isNotNull()).select(
            "key", "point_id", F.when(F.col("kept"), "sampled").otherwise("trimmed").alias(
                "status"), F.when(F.col("kept"), F.col("label")).alias("label"), "distance",
            F.when(~F.col("kept"), F.col("features")).alias("features"))
        parts = [outliers, t]
        if any(p.seed_factor > 1 for p in self.params.values()):
            parts.append(_batch_rows(self.dissolved()))
        parts.append(_batch_rows(self.rest()))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows.join(rounds, ["key", "point_id"]).select(
            "key", "round_id", "point_id", "status", "label", "distance", "features")


def _batch_rows(scored: DataFrame) -> DataFrame:
    acc = F.col("accepted")
    return scored.select(
        "key", "point_id", F.when(acc, "absorbed").otherwise("rejected").alias("status"),
        F.when(acc, F.col("cluster_id")).alias("label"), "distance",
        F.when(~acc, F.col("features")).alias("features"))

"""The compression set kept beside the clusters while the rounds of a run go on.

After every round, retained points far from all clusters are offered to the
compression clusters found so far; those that fit none are grouped among
themselves.  A group that first appears in a late chunk is thus found in that
chunk, and not only once the run is over.

Each round writes three tables to the run's store: ``retained_<r>`` (the points
still retained), ``compressed_<r>`` (the points that joined a compression cluster
in the round) and ``compression_<r>`` (the summaries of all of them).  They
follow from the round's points alone, so a rerun writes them again, with equal rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.operators.absorb import accepted_delta, radius_of, summaries_table
from chunkwise.operators.batch_scoring import score_in_batches
from chunkwise.operators.compression import compress
from chunkwise.operators.small import Summaries, add_summaries, collect_small, local_frame
from chunkwise.params import ClusterParams
from chunkwise.plans.bootstrap import max_width
from chunkwise.plans.store import RunStore

POINT_COLUMNS = ["key", "point_id", "round_id", "features"]


def upsert_retained(rejected: DataFrame) -> DataFrame:
    """The retained set from rejected copies: one row per id, the latest round wins."""
    latest = F.max(F.struct("round_id", "features")).alias("_r")
    return rejected.groupBy("key", "point_id").agg(latest).select(
        "key", "point_id", F.col("_r.round_id").alias("round_id"),
        F.col("_r.features").alias("features"))


class CompressionRounds:
    """The retained and the compression set of every model, moved on round by round."""

    def __init__(self, spark: SparkSession, params: dict[int, ClusterParams], store: RunStore):
        self.params, self.store = params, store
        self.state: Summaries = {}  # the compression clusters of every model
        self.sizes: dict[int, dict[int, tuple[int, int, int]]] = {}  # round -> key -> groups, members, retained
        self._open = spark.createDataFrame([], "key BIGINT, point_id STRING, round_id INT, features ARRAY<DOUBLE>")
        self._closed: list[DataFrame] = []
        self._members: list[DataFrame] = []

    def after_round(self, r: int, rejected: DataFrame, clusters: Summaries, keys: list[int], last: list[int]) -> None:
        """Take in the points that round ``r`` rejected, given the clusters as the round left them.

        ``keys`` are the models that have this round and ``last`` those for which it is
        the last one: their retained sets are read no more until the end.
        """
        spark, store, width = rejected.sparkSession, self.store, max_width(self.params)
        held = upsert_retained(self._open.unionByName(rejected.select(*POINT_COLUMNS)))
        near = {k: clusters.get(k, {}) for k in keys}
        scored = store.write(score_in_batches(held, near, radius_of(self.params, "final_alpha")), f"retained_scored_{r}")
        far = scored.where(~F.col("accepted")).select(*POINT_COLUMNS)

        known = F.col("key").isin(list(self.state))
        offered = store.write(score_in_batches(far.where(known), self.state, radius_of(self.params)), f"compression_scored_{r}")
        left = far.where(~known).unionByName(offered.where(~F.col("accepted")).select(*POINT_COLUMNS))
        found = compress(left, self.params, store, f"compression_new_{r}")

        # New clusters are numbered on from the model's earlier ones, in the order of their centers.
        numbers = {key: {c: len(self.state.get(key, {})) + i for i, c in enumerate(sorted(groups))}
                   for key, groups in found.summaries.items()}
        self.state = add_summaries(add_summaries(self.state, accepted_delta(offered, width)), {
            key: {numbers[key][c]: s for c, s in groups.items()} for key, groups in found.summaries.items()})
        store.write(summaries_table(spark, self.state), f"compression_{r}")

        ids = local_frame(spark, [(k, c, n) for k, of_key in numbers.items() for c, n in of_key.items()],
                          "key BIGINT, cluster_id INT, compression_id INT")
        grouped = found.members.join(ids, ["key", "cluster_id"]).select("key", "point_id", "round_id", "compression_id")
        joined = offered.where("accepted").select("key", "point_id", "round_id", F.col("cluster_id").alias("compression_id"))
        self._members.append(store.write(joined.unionByName(grouped), f"compressed_{r}"))

        single = found.members.where(F.col("cluster_id").isNull()).select(*POINT_COLUMNS)
        retained = store.write(scored.where("accepted").select(*POINT_COLUMNS).unionByName(single), f"retained_{r}")
        n = {int(row["key"]): int(row["n"]) for row in collect_small(
            retained.groupBy("key").agg(F.count(F.lit(1)).alias("n")))}
        self.sizes[r] = {k: (len(self.state.get(k, {})), sum(s[0] for s in self.state.get(k, {}).values()), n.get(k, 0))
                         for k in keys}
        self._closed.append(retained.where(F.col("key").isin(last)))
        self._open = retained.where(~F.col("key").isin(last))

    def retained(self) -> DataFrame:
        """``key, point_id, round_id, features`` of every point in neither kind of cluster."""
        return reduce(DataFrame.unionByName, self._closed, self._open)

    def members(self) -> DataFrame:
        """``key, point_id, round_id, compression_id`` of every copy held by a compression cluster."""
        empty = self._open.limit(0).select("key", "point_id", "round_id", F.lit(0).alias("compression_id"))
        return reduce(DataFrame.unionByName, self._members, empty)

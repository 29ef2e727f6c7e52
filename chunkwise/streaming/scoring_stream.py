"""Scoring landed vector rows against the saved model as they arrive.

Every micro-batch validates its rows, scores the valid ones against the
latest saved model (a broadcast table of at most k clusters per dataset)
and writes its results as its own slice of a keyed table.  The table is
upserted on read: per ``(dataset_id, round_id, point_id)`` the row with the
highest ``seq`` wins, so a redelivered row changes nothing and a replayed
micro-batch, which overwrites its own slice, is idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chunkwise.operators.scoring import score_points
from chunkwise.operators.small import collect_small
from chunkwise.sources.vectors import failure_reason

KEY = ["dataset_id", "round_id", "point_id"]


class ScoringStream:
    """Scores every landed row and keeps one current result per point and round."""

    def __init__(self, spark: SparkSession, model: DataFrame, catalog: DataFrame,
                 state_dir: str, alpha: float = 4.0):
        self.spark = spark
        # dataset_id, clusters: one row per dataset, read once for all micro-batches
        self.model = spark.createDataFrame(collect_small(model), model.schema)
        self.catalog = catalog.select("dataset_id", "dims", F.lit(True).alias("_known"))
        self.state_dir = state_dir
        self.alpha = alpha

    def _path(self, name: str, batch: int | None = None) -> str:
        p = os.path.join(self.state_dir, name)
        return p if batch is None else os.path.join(p, f"batch={batch}")

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = batch_df.select("dataset_id", "round_id", "point_id", "seq", "features").join(
            F.broadcast(self.catalog), "dataset_id", "left")
        rows = rows.withColumn("reason", failure_reason(
            F.col("features"), F.col("dims"), F.col("_known").isNotNull()))
        bad = rows.where(F.col("reason").isNotNull()).select(
            "seq", "dataset_id", "round_id", "point_id", "reason")
        good = rows.where(F.col("reason").isNull()).select(
            "dataset_id", "round_id", "point_id", "seq", "dims", "features")
        radius = F.lit(self.alpha) * F.sqrt(F.col("dims").cast("double"))
        scored = score_points(good, self.model, ["dataset_id"], radius).select(
            *KEY, "seq", "cluster_id", "distance", "accepted")
        bad.write.mode("overwrite").parquet(self._path("quarantine", batch_id))
        scored.write.mode("overwrite").parquet(self._path("scored", batch_id))

    def current(self) -> DataFrame:
        """The keyed result table: the highest-seq result per point and round."""
        s = self.spark.read.option("basePath", self._path("scored")).parquet(
            self._path("scored")).drop("batch")
        w = F.max(F.struct("seq", "cluster_id", "distance", "accepted")).alias("_w")
        return s.groupBy(*KEY).agg(w).select(
            *KEY, F.col("_w.seq").alias("seq"), F.col("_w.cluster_id").alias("cluster_id"),
            F.col("_w.distance").alias("distance"), F.col("_w.accepted").alias("accepted"))

    def quarantine(self) -> DataFrame:
        q = self.spark.read.option("basePath", self._path("quarantine")).parquet(
            self._path("quarantine")).drop("batch")
        return q.dropDuplicates(["seq"])

    def run(self, source: DataFrame) -> StreamingQuery:
        q = (source.writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", os.path.join(self.state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

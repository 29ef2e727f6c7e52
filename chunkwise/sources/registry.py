"""Versions of cluster models in a folder; a publication is visible as a whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.plans.store import RunStore

MODEL_SCHEMA = ("dataset_id BIGINT, version INT, cluster_id INT, n BIGINT, sum ARRAY<DOUBLE>, sumsq ARRAY<DOUBLE>, "
                "saved_at TIMESTAMP")


class ModelRegistry:
    """Saved models, one row per dataset, version and cluster.

    Every publication goes to a folder of its own, which readers look into only
    once its entry in the ``published`` table is there.  A run that fails before
    that leaves a folder that nobody reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = RunStore(spark, "models", root=folder)

    def publish(self, models: DataFrame) -> None:
        """Add model versions beside those published before."""
        name = f"models-{uuid.uuid4().hex}"
        columns = [F.col(c.split()[0]).cast(c.split()[1]) for c in MODEL_SCHEMA.split(", ")]
        self.store.write(models.select(*columns), name)
        entry = self.store.spark.createDataFrame([(name,)], "name STRING").coalesce(1)
        self.store.write(entry, "published", mode="append")

    def models(self) -> DataFrame:
        """All published versions."""
        try:
            names = [r["name"] for r in self.store.read("published", "name STRING").collect()]
        except AnalysisException:  # nothing is published yet
            names = []
        if not names:
            return self.store.spark.createDataFrame([], MODEL_SCHEMA)
        return self.store.spark.read.schema(MODEL_SCHEMA).parquet(*[self.store.path(n) for n in names])

"""Intermediate tables of one clustering run, kept in shared storage.

Every stage of the chunked clustering writes its output as a Parquet table
under a fresh folder in the cluster's checkpoint folder
(``spark.checkpoint.dir``) and continues from the written table.  That cuts
the lineage of long iterative plans, and a lost executor only costs the
tasks of the current stage: finished stages are read back from storage
instead of being recomputed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chunkwise.session import scratch_path


class RunStore:
    """A folder of named Parquet tables for one run of a job.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``; pass an
    explicit folder to keep the tables (for example the state of a stream).
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_path(spark, name)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back."""
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        # Read back with the written schema: an empty table has no file to infer it from.
        return self.read(name, df.schema)

    def commit(self, name: str) -> None:
        """Mark table ``name`` as wholly written.

        The marker is a table of one row, so it is there as a whole or not at all.
        """
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self.path(f"{name}-committed"))

    def find(self, name: str, schema: str) -> DataFrame | None:
        """Table ``name`` if an earlier run on this folder committed it."""
        try:
            if self.read(f"{name}-committed", "id BIGINT").isEmpty():
                return None
        except AnalysisException:
            return None
        return self.read(name, schema)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

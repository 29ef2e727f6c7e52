"""Small per-model tables that travel between the driver and the executors.

Models, centers and profiles hold at most (models x k x d) numbers, never a
number of points.  They are collected after each step of an iterative
algorithm and rebuilt as local relations, which cuts the lineage of every
iteration and lets the planner broadcast them with a known size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 2_000_000

SUMMARY_SCHEMA = "key BIGINT, cluster_id INT, n BIGINT, sum ARRAY<DOUBLE>, sumsq ARRAY<DOUBLE>"
CENTER_SCHEMA = "key BIGINT, cluster_id INT, center ARRAY<DOUBLE>"

Summaries = dict  # key -> {cluster_id: (n, [sum], [sumsq])}
Centers = dict  # key -> {cluster_id: [center]}


def collect_small(df: DataFrame, limit: int = MAX_SMALL_ROWS) -> list:
    """Collect a table that is bounded by the number of models and clusters.

    Fails instead of pulling an unexpectedly large table to the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RuntimeError(f"expected at most {limit} rows of model state, got more")
    return rows


def small_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table of a few rows held in the plan, in one partition.

    Rows that come as Arrow data are part of the plan, so Spark knows their number
    and reads them without unpickling.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(pa.Table.from_arrays(columns, fields.names), fields).coalesce(1)


def local_frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A local relation of known size, hinted for broadcast."""
    return F.broadcast(small_table(spark, rows, schema))


def summaries_from_rows(rows) -> Summaries:
    out: Summaries = {}
    for r in rows:
        out.setdefault(int(r["key"]), {})[int(r["cluster_id"])] = (
            int(r["n"]), list(r["sum"]), list(r["sumsq"]))
    return out


def add_summaries(state: Summaries, delta: Summaries) -> Summaries:
    """Element-wise addition of two summary states (a missing side counts as zero)."""
    out = {k: dict(v) for k, v in state.items()}
    for k, cl in delta.items():
        tgt = out.setdefault(k, {})
        for cid, (n, s, q) in cl.items():
            if cid in tgt:
                n0, s0, q0 = tgt[cid]
                tgt[cid] = (n0 + n, [a + b for a, b in zip(s0, s)], [a + b for a, b in zip(q0, q)])
            else:
                tgt[cid] = (n, list(s), list(q))
    return out

"""Vector rows as a stream: effective rounds, validation and the streaming jobs.

The stream reads landed vector rows with a declared schema, in landing
order (one file per trigger at most, so arrival order is kept), and feeds
every micro-batch to :class:`~chunkwise.streaming.chunk_stream.ChunkStream`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chunkwise.operators.small import collect_small, local_frame
from chunkwise.params import ClusterParams
from chunkwise.sources.vectors import failure_reason
from chunkwise.streaming.chunk_stream import ChunkStream

VECTOR_SCHEMA = ("point_id STRING, dataset_id BIGINT, round_id INT, features ARRAY<DOUBLE>, "
                 "arrived_at TIMESTAMP, seq BIGINT")


def with_effective_round(rows: DataFrame, opened: DataFrame) -> DataFrame:
    """Add ``effective_round``: the largest round of the dataset among rows landed so far.

    ``opened`` holds the round each dataset had reached before this batch.
    """
    return _in_open_round(rows, _openings(rows, {r["key"]: r["open_round"] for r in collect_small(opened)}))


def _openings(rows: DataFrame, before: dict[int, int]) -> dict[int, list[tuple[int | None, int]]]:
    """Per dataset, ``(seq, round)`` wherever its rows open a higher round, in ascending order.

    The first entry, without a ``seq``, is the round that was open before, or 0.  There
    is at most one entry per dataset and round, whatever the number of rows.
    """
    firsts = collect_small(rows.groupBy("dataset_id", "round_id").agg(F.min("seq").alias("first_seq")))
    openings: dict[int, list[tuple[int | None, int]]] = {}
    for r in sorted(firsts, key=lambda r: r["first_seq"] or 0):
        reached = openings.setdefault(r["dataset_id"], [(None, before.get(r["dataset_id"], 0))])
        if r["first_seq"] is not None and (r["round_id"] or 0) > reached[-1][1]:
            reached.append((r["first_seq"], r["round_id"]))
    return openings


def _in_open_round(rows: DataFrame, openings: dict) -> DataFrame:
    """Add ``effective_round``, the last round that its dataset opened up to each row.

    The openings are broadcast to the rows, so a hot dataset is never gathered.
    """
    table = local_frame(rows.sparkSession, [(k, o[0][1], [s for s, _ in o[1:]], [r for _, r in o[1:]]) for k, o in openings.items()],
                        "dataset_id BIGINT, _before INT, _seqs ARRAY<BIGINT>, _rounds ARRAY<INT>")
    passed = F.size(F.filter("_seqs", lambda s: s <= F.col("seq")))
    reached = F.when(passed > 0, F.get("_rounds", passed - 1)).otherwise(F.coalesce("_before", F.lit(0)))
    return rows.join(table, "dataset_id", "left").withColumn("effective_round", reached).drop("_before", "_seqs", "_rounds")


def vector_prepare(catalog: DataFrame):
    """The micro-batch preparation of vector rows for :class:`ChunkStream`."""
    dims = local_frame(catalog.sparkSession, [(r["dataset_id"], r["dims"], True) for r in collect_small(catalog)],
                       "dataset_id BIGINT, dims INT, _known BOOLEAN")

    def prepare(batch: DataFrame, open_rounds: dict[int, int]):
        rows = batch.select("dataset_id", "round_id", "point_id", "seq", "features")
        openings = _openings(rows, open_rounds)
        reason = failure_reason(F.col("features"), F.col("dims"), F.col("_known").isNotNull())
        rows = rows.join(dims, "dataset_id", "left").withColumn("reason", reason)
        staged = _in_open_round(rows.where(F.col("reason").isNull()), openings).select(
            F.col("dataset_id").alias("key"), F.col("effective_round").alias("round_id"),
            "point_id", F.col("seq").alias("order"), "features")
        quarantine = rows.where(F.col("reason").isNotNull()).select(
            "seq", "dataset_id", "round_id", "point_id", "reason")
        return staged, quarantine, {key: opened_here[-1][1] for key, opened_here in openings.items()}

    return prepare


def read_vector_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Landed vector files as a stream with the declared schema, in arrival order."""
    return (spark.readStream.schema(VECTOR_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def vector_stream(spark: SparkSession, catalog: DataFrame, params: dict[int, ClusterParams],
                  state_dir: str) -> ChunkStream:
    """The chunked clustering state machine for vector rows, kept in ``state_dir``."""
    return ChunkStream(spark, params, state_dir, vector_prepare(catalog))


def quarantine_counts(stream: ChunkStream) -> DataFrame:
    """Rows set aside by a vector stream per dataset and reason; a row sent twice counts once."""
    return stream.quarantined().groupBy("dataset_id", "reason").agg(
        F.count_distinct("seq").cast("bigint").alias("n_rows"))


def run_stream(stream: ChunkStream, source: DataFrame, name: str = "chunks") -> StreamingQuery:
    """Process every available file, one micro-batch each, and stop.

    The streaming checkpoint lives in the state folder, so running this
    again resumes after the last committed micro-batch.
    """
    q = (source.writeStream.foreachBatch(stream.process_batch)
         .option("checkpointLocation", os.path.join(stream.state_dir, f"checkpoint-{name}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q

"""Landing text files as a stream: files in modification order, late files in the open chunk.

A file stream delivers files by modification time.  A file's effective
round is the largest chunk round among the files of its dataset delivered
up to and including it, so a file that lands after a later chunk has
started joins that later chunk.  Lines are parsed with the same rules as
the batch reader; the last line of an id within a round wins (greatest
path, then the line's position in its file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.functions.lines import clean_line, parse_line
from chunkwise.operators.small import collect_small, local_frame
from chunkwise.params import ClusterParams
from chunkwise.sources.landing import chunk_round
from chunkwise.streaming.chunk_stream import ChunkStream

ORDER_WIDTH = 20  # digits of the zero-padded positions in the line order key


def _landing_folders(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the landing folder name that paths are matched on."""
    return catalog.select("dataset_id", "dims", F.regexp_extract(
        "landing_path", r"([^/]+)/?$", 1).alias("_folder"))


def text_prepare(catalog: DataFrame):
    """The micro-batch preparation of landing text lines for :class:`ChunkStream`."""
    cat = _landing_folders(catalog)

    def prepare(batch: DataFrame, open_rounds: dict[int, int]):
        opened = local_frame(batch.sparkSession, sorted(open_rounds.items()), "dataset_id BIGINT, open_round INT")
        # Positions are taken straight off the scan, before any shuffle.
        batch = batch.withColumn("pos", F.monotonically_increasing_id())
        rows = batch.withColumn("_folder", F.regexp_extract(
            "path", r"/([^/]+)/chunk_[0-9]+/", 1)).join(F.broadcast(cat), "_folder")
        rows = rows.withColumn("chunk_round", chunk_round(F.col("path")))
        # Effective round of each file: files of the batch in delivery order.
        files = rows.select("dataset_id", "path", "modified_at", "chunk_round").distinct()
        w = (Window.partitionBy("dataset_id").orderBy("modified_at", F.col("path").cast("binary"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        files = files.withColumn("_reached", F.max("chunk_round").over(w)).join(
            opened, "dataset_id", "left")
        files = files.select("dataset_id", "path", F.greatest("_reached", F.coalesce(
            F.col("open_round"), F.lit(0))).cast("int").alias("effective_round"))
        reached = files.groupBy(F.col("dataset_id").alias("key")).agg(
            F.max("effective_round").alias("round_id"))
        rows = rows.join(files.drop("dataset_id"), "path")
        cleaned = rows.withColumn("_c", clean_line(F.col("value"))).where(F.col("_c") != "")
        parsed = cleaned.withColumn("_p", parse_line(F.col("_c"), F.col("dims")))
        order = F.concat(F.col("path"), F.lit("\u0000"),
                         F.lpad(F.col("block").cast("string"), ORDER_WIDTH, "0"),
                         F.lpad(F.col("pos").cast("string"), ORDER_WIDTH, "0"))
        staged = parsed.where(F.col("_p.good")).select(
            F.col("dataset_id").alias("key"), F.col("effective_round").alias("round_id"),
            F.col("_p.point_id").alias("point_id"), order.alias("order"),
            F.col("_p.features").alias("features"))
        quarantine = parsed.where(~F.col("_p.good")).select(
            "dataset_id", "path", F.col("value").alias("line"), F.col("_p.reason").alias("reason"))
        return staged, quarantine, {r["key"]: r["round_id"] for r in collect_small(reached)}

    return prepare


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 8
                     ) -> DataFrame:
    """Landing files under ``folder`` as a stream of lines with their file and position.

    Names starting with _ or a dot (markers, checksums) are skipped by the
    file source.
    """
    raw = (spark.readStream.schema("value STRING")
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .option("recursiveFileLookup", "true").text(folder))
    return raw.select("value", F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("_metadata.file_block_start").alias("block"))


def text_stream(spark: SparkSession, catalog: DataFrame, params: dict[int, ClusterParams],
                state_dir: str) -> ChunkStream:
    """The chunked clustering state machine for landing text files, kept in ``state_dir``."""
    return ChunkStream(spark, params, state_dir, text_prepare(catalog), order_type="STRING")

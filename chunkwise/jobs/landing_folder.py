"""From a folder of landing files to result files: labels, progress by round, and the lines that hold no point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import keyed
from chunkwise.operators.small import collect_small, local_frame
from chunkwise.params import ClusterParams
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.sources import landing
from chunkwise.sources.sinks import SHARDS, read_round_report, write_assignments, write_round_report

BAD_LINES_SCHEMA = "dataset_id BIGINT, round_id INT, path STRING, line STRING, reason STRING"


def cluster_landing_folder(spark: SparkSession, folder: str, catalog: DataFrame, labels: str, report: str, bad_lines: str,
                           k: int | None = None, dataset: int | None = None, shards: int = SHARDS) -> DataFrame:
    """Cluster the files ``<dataset's folder>/chunk_NNNN/...`` under ``folder`` and write the results.

    ``labels`` gets JSON objects, ``report`` a CSV file per dataset and ``bad_lines``
    JSON rows with the reason; each is a folder and is overwritten.  The report is
    written last: where it is complete, so are the others.  With ``dataset``, the
    folder is that dataset's own.  ``k`` replaces the catalog's number of clusters.

    Returns the report read back, with the bad lines of each round counted.  A round
    is listed if a file of it has a line that isn't blank.
    """
    if dataset is not None:
        catalog = catalog.where(F.col("dataset_id") == dataset)
    params = {int(r["dataset_id"]): ClusterParams(key=int(r["dataset_id"]), dims=int(r["dims"]), k=k or int(r["n_cluster"]))
              for r in collect_small(catalog.where(F.col("fmt") == "text"))}
    lines = landing.folder_lines(spark, folder)
    lines = landing.dataset_of_path(catalog, lines) if dataset is None else lines.withColumn(
        "dataset_id", F.lit(dataset).cast("bigint"))
    lines = lines.withColumn("round_id", landing.chunk_round(F.col("path")))
    store = RunStore(spark, "landing-folder")
    lines = store.write(landing.parse_lines(lines, catalog), "lines")
    lines.where(~F.col("good")).select("dataset_id", "round_id", "path", "line", "reason").write.mode("overwrite").json(bad_lines)

    arrived = [(int(r["dataset_id"]), int(r["round_id"])) for r in collect_small(
        lines.where(F.col("round_id").isNotNull()).select("dataset_id", "round_id").distinct())]
    last: dict[int, int] = {}
    for key, r in arrived:
        last[key] = max(r, last.get(key, 0))
    run = cluster_chunks(keyed(landing.last_line_wins(lines.where("good"))), params, store, last_round=last)
    write_assignments(run.labels.withColumnRenamed("key", "dataset_id"), labels, shards)
    rounds = local_frame(spark, arrived, "dataset_id BIGINT, round_id INT")
    write_round_report(run.report.withColumnRenamed("key", "dataset_id").join(rounds, ["dataset_id", "round_id"]), report)

    bad = spark.read.schema(BAD_LINES_SCHEMA).json(bad_lines).groupBy("dataset_id", "round_id").agg(
        F.count(F.lit(1)).alias("n_bad_lines"))
    return read_round_report(spark, report).join(bad, ["dataset_id", "round_id"], "left").fillna(0, ["n_bad_lines"])

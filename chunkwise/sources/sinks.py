"""Sinks: labels as JSON objects and the round report as CSV.

Labels are written per dataset as JSON objects ``{"<point id>": label}``.
One object must be built in one task, so a dataset's ids are spread over
``shards`` objects by a hash of the id.  With one shard a dataset is a single
object; give datasets of many million ids more shards than the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType

SHARDS = 16
REPORT_CSV_SCHEMA = ("round_id INT, nof_cluster_discard BIGINT, nof_point_discard BIGINT, "
                     "nof_cluster_compression BIGINT, nof_point_compression BIGINT, "
                     "nof_point_retained BIGINT, dataset_id BIGINT")


def write_assignments(labels: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``dataset_id, point_id, cluster_id`` as one JSON object per dataset and shard.

    Files land in ``path/dataset_id=<id>/shard=<n>/``, one object each.
    """
    shard = F.pmod(F.xxhash64("point_id"), F.lit(shards)).cast("int")
    objs = (labels.withColumn("shard", shard)
            .groupBy("dataset_id", "shard")
            .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.col("point_id"), F.col("cluster_id").cast("int")))))).alias("value")))
    objs.write.mode("overwrite").partitionBy("dataset_id", "shard").text(path)


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Labels read back from :func:`write_assignments` output."""
    raw = spark.read.text(path)
    m = F.from_json("value", MapType(StringType(), IntegerType()))
    return raw.select(F.col("dataset_id").cast("bigint"), F.explode(m).alias(
        "point_id", "cluster_id"))


def write_round_report(report: DataFrame, path: str) -> None:
    """One CSV file with a header per dataset, lines in round order.

    The report has one row per dataset and round, so a dataset's rows fit
    in one task: they are gathered per dataset and sorted within it.
    """
    cols = ["round_id", "nof_cluster_discard", "nof_point_discard", "nof_cluster_compression",
            "nof_point_compression", "nof_point_retained"]
    (report.select("dataset_id", *cols).repartition("dataset_id")
     .sortWithinPartitions("dataset_id", "round_id")
     .write.mode("overwrite").partitionBy("dataset_id").option("header", True).csv(path))


def read_round_report(spark: SparkSession, path: str) -> DataFrame:
    """The report read back from :func:`write_round_report` output."""
    df = spark.read.option("header", True).schema(REPORT_CSV_SCHEMA).csv(path)
    return df.select("dataset_id", "round_id", "nof_cluster_discard", "nof_point_discard",
                     "nof_cluster_compression", "nof_point_compression", "nof_point_retained")

"""Command line: run the chunked clustering and write labels and the round report.

    python -m chunkwise vectors --tables DIR --labels OUT --report OUT [--dataset ID] [--k K]
    python -m chunkwise text --tables DIR --folder LANDING --labels OUT --report OUT --bad-lines OUT \\
        [--dataset ID] [--k K]
"""

from __future__ import annotations

import argparse
import dataclasses

from pyspark.sql import SparkSession

from chunkwise.jobs.common import dataset_params, keyed, round_counts, vector_points
from chunkwise.jobs.landing_folder import cluster_landing_folder
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables
from chunkwise.sources.sinks import SHARDS, write_assignments, write_round_report


def _params(spark, args):
    params = dataset_params(spark, args.tables, "vector")
    if args.dataset is not None:
        params = {k: v for k, v in params.items() if k == args.dataset}
    if args.k is not None:
        params = {k: dataclasses.replace(v, k=args.k) for k, v in params.items()}
    return params


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="chunkwise")
    ap.add_argument("mode", choices=["vectors", "text"])
    ap.add_argument("--tables", required=True, help="folder with the catalog tables")
    ap.add_argument("--folder", help="landing folder of all text datasets, or of --dataset alone (text mode)")
    ap.add_argument("--dataset", type=int, help="only this dataset_id")
    ap.add_argument("--k", type=int, help="number of clusters (default: the catalog's)")
    ap.add_argument("--labels", required=True, help="output folder for JSON labels")
    ap.add_argument("--report", required=True, help="output folder for the CSV report")
    ap.add_argument("--bad-lines", help="output folder for lines that hold no point (text mode)")
    ap.add_argument("--shards", type=int, default=SHARDS, help="JSON objects per dataset")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("chunkwise").getOrCreate()
    if args.mode == "text":
        if args.folder is None or args.bad_lines is None:
            ap.error("text mode needs --folder and --bad-lines")
        cluster_landing_folder(spark, args.folder, tables.datasets(spark, args.tables), args.labels, args.report,
                               args.bad_lines, k=args.k, dataset=args.dataset, shards=args.shards)
        return
    run = cluster_chunks(keyed(vector_points(spark, args.tables)), _params(spark, args), RunStore(spark, "cli"),
                         last_round=round_counts(spark, args.tables))
    write_assignments(run.labels.withColumnRenamed("key", "dataset_id"), args.labels,
                      args.shards)
    write_round_report(run.report.withColumnRenamed("key", "dataset_id"), args.report)


if __name__ == "__main__":
    main()

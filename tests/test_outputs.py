"""Files that jobs write, read back, and small cases of the scores worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from chunkwise.__main__ import main
from chunkwise.jobs.clustering import rand_index
from chunkwise.jobs.landing_folder import cluster_landing_folder
from chunkwise.jobs.vector_jobs import approx_distinct_ids_per_round
from chunkwise.sources import landing, tables
from chunkwise.sources.sinks import read_assignments, write_assignments


def test_labels_survive_json(spark, tmp_path):
    rows = [(1, 'quote " and \\ slash', 0), (1, "é", -1), (1, "", 3), (2, "é", 7)]
    labels = spark.createDataFrame(rows, "dataset_id BIGINT, point_id STRING, cluster_id INT")
    for shards in (1, 3):
        path = str(tmp_path / f"labels-{shards}")
        write_assignments(labels, path, shards)
        assert sorted(map(tuple, read_assignments(spark, path).collect())) == sorted(rows)


def test_rand_index_by_hand(spark):
    # Of the 6 pairs of 4 points, {a,b} is together in both, {a,d}, {b,c}, {b,d} and {a,c} apart in both.
    rows = [(1, 0, 5), (1, 0, 5), (1, 1, 6), (1, 1, 7), (2, 0, 0)]
    both = spark.createDataFrame(rows, "g INT, la INT, lb INT")
    out = {r["g"]: (r["n_points"], r["rand_index"]) for r in rand_index(both, ["g"], "la", "lb").collect()}
    assert out[1] == (4, pytest.approx(5 / 6)) and out[2] == (1, 1.0)


def test_approx_distinct_ids_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r["dataset_id"], r["round_id"]): r["n"] for r in tables.vectors(spark, root)
             .groupBy("dataset_id", "round_id").agg(F.count_distinct("point_id").alias("n")).collect()}
    found = approx_distinct_ids_per_round(spark, root).collect()
    assert len(found) == len(exact)
    for r in found:
        n = exact[r["dataset_id"], r["round_id"]]
        assert abs(r["approx_ids"] - n) <= (2 if n < 100 else 0.02 * n)


def test_folder_to_files(spark, tmp_path):
    """A landing folder of made-up points, two tight groups, through the command line."""
    (spark.createDataFrame([(9, "own", "text", 2, 2, 2, "own")], "dataset_id BIGINT, name STRING, fmt STRING, "
                           "dims INT, n_cluster INT, n_rounds INT, landing_path STRING")
     .write.parquet(str(tmp_path / "tables" / "datasets.parquet")))
    for chunk in (1, 2):
        folder = tmp_path / "own" / f"chunk_{chunk:04d}"
        folder.mkdir(parents=True)
        lines = [f"{chunk}-{i},{i % 2 * 100 + i % 7 * 0.1:.1f},{i % 5 * 0.1:.1f}" for i in range(200)]
        (folder / "points.csv").write_text("\n".join(["broken line", *lines, f"{chunk}-0,100.1,0.1"]) + "\n")
    files, lines = landing.scan_folder(spark, str(tmp_path / "own"))
    points = landing.text_points(files.withColumn("dataset_id", F.lit(9).cast("bigint")), lines,
                                 tables.datasets(spark, str(tmp_path / "tables")))
    assert points.count() == 400
    assert {tuple(r["features"]) for r in points.filter("point_id in ('1-0', '2-0')").collect()} == {(100.1, 0.1)}

    out = {name: str(tmp_path / name) for name in ("labels", "report", "bad")}
    main(["text", "--tables", str(tmp_path / "tables"), "--folder", str(tmp_path / "own"), "--dataset", "9",
          "--labels", out["labels"], "--report", out["report"], "--bad-lines", out["bad"]])
    labels = {r["point_id"]: r["cluster_id"] for r in read_assignments(spark, out["labels"]).collect()}
    assert len(labels) == 400
    near, far = ({labels[f"{c}-{i}"] for c in (1, 2) for i in range(start, 200, 2)} - {-1} for start in (2, 1))
    assert near and far and not near & far
    report = [f.read_text().splitlines() for f in (tmp_path / "report").rglob("*.csv")]
    assert len(report) == 1 and report[0][0].startswith("round_id,") and len(report[0]) == 3
    bad = [json.loads(line) for f in (tmp_path / "bad").glob("*.json") for line in f.read_text().splitlines()]
    assert [b["line"] for b in bad] == ["broken line"] * 2


def test_folders_of_several_datasets(spark, tmp_path):
    """Made-up files: the second dataset starts and ends with rounds of bad lines only; markers and unknown folders don't count."""
    files = {"a/chunk_0001/x.csv": "1,0,0\n2,0,1\n3,1,0\n4,1,1\n", "a/chunk_0003/y/x.csv": "5,0,0\r\n\n6,900,nan\n7,900,900",
             "a/chunk_0004/x.csv": "\n  \n", "b/chunk_0001/x.csv": "name,value\n", "b/chunk_0002/x.csv": "1,5\n2,6\n3,7\nrest\n",
             "b/chunk_0003/x.csv": "8\n9,1,2\n", "b/chunk_0004/_SUCCESS": "no point", "c/chunk_0001/x.csv": "1,1\n"}
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    catalog = spark.createDataFrame([(1, "text", 2, 1, "in/a/"), (2, "text", 1, 1, "in/b"), (3, "vector", 1, 1, "in/c/")],
                                    "dataset_id BIGINT, fmt STRING, dims INT, n_cluster INT, landing_path STRING")
    out = [str(tmp_path / name) for name in ("labels", "report", "bad")]
    rows = cluster_landing_folder(spark, str(tmp_path / "in"), catalog, *out).orderBy("dataset_id", "round_id").collect()
    assert [(r["dataset_id"], r["round_id"], r["n_bad_lines"]) for r in rows] == [(1, 1, 0), (1, 3, 1), (2, 1, 1), (2, 2, 1), (2, 3, 2)]
    assert list(rows[2])[2:] == [0, 0, 0, 0, 0, 1]  # no good line so far
    for r in (rows[1], rows[4]):
        assert r["nof_point_discard"] + r["nof_point_retained"] == {1: 6, 2: 3}[r["dataset_id"]]
    labels = read_assignments(spark, out[0]).collect()
    assert sorted((r["dataset_id"], r["point_id"]) for r in labels) == [(1, i) for i in "123457"] + [(2, i) for i in "123"]
    reasons = [(r["path"], r["reason"]) for r in spark.read.json(out[2]).collect()]
    assert sorted(reasons) == [("a/chunk_0003/y/x.csv", "not_finite"), ("b/chunk_0001/x.csv", "bad_number"),
                               ("b/chunk_0002/x.csv", "no_fields"), ("b/chunk_0003/x.csv", "no_fields"),
                               ("b/chunk_0003/x.csv", "wrong_dimension")]

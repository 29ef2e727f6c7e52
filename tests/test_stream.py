"""The clustering stream equals the batch job on effective rounds, across a restart."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chunkwise.params import ClusterParams
from chunkwise.plans import chunked
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.store import RunStore
from chunkwise.streaming import chunk_stream
from chunkwise.streaming.vector_stream import (VECTOR_SCHEMA, quarantine_counts, read_vector_stream, run_stream,
                                               vector_prepare, vector_stream, with_effective_round)

CATALOG = "dataset_id BIGINT, dims INT"


def landed_rows():
    """Made-up vector rows in landing order, with a late row, a copy and a bad row."""
    rng = np.random.default_rng(3)
    rows, seq = [], 0
    centers = {21: [[0, 0], [500, 500], [-500, 400]], 22: [[0, 0, 0], [900, 0, 900]]}
    for rnd in (1, 2, 3):
        for i in range(3):  # fit no cluster; sent again in every round
            seq += 1
            rows.append((f"far-{i}", 21, rnd, [9000.0 * (i + 1), -7000.0 + rnd], None, seq))
        for i in range(150):
            ds = 21 if i % 2 else 22
            c = centers[ds][rng.integers(len(centers[ds]))]
            x = [float(v + rng.integers(-15, 16)) for v in c]
            seq += 1
            rows.append((f"{rnd}-{i}", ds, rnd, x, None, seq))
            if rnd == 2 and i == 10:
                seq += 1
                rows.append(("late-1", 21, 1, [1.0, 2.0], None, seq))  # lands in round 2
            if rnd == 2 and i == 20:
                rows.append(rows[-1])  # delivered twice, same seq
            if rnd == 3 and i == 5:
                seq += 1
                rows.append(("bad-1", 22, 3, None, None, seq))  # no features
    return rows


def check_changes(out, labels):
    """A copy of the retained set kept up by the changes is the set itself, and after the sweep the points left out."""
    held, change = {}, {"added": 0, "replaced": 1, "removed": 2}
    for r in sorted(out["changes"].collect(), key=lambda r: (r["round_id"], change[r["change"]])):
        if r["change"] == "removed":
            assert held.pop((r["key"], r["point_id"])) and r["features"] is None
            continue
        assert ((r["key"], r["point_id"]) in held) == (r["change"] == "replaced")
        held[r["key"], r["point_id"]] = r["round_id"], r["features"]
    assert set(held) == {k for k, label in labels.items() if label == -1}
    kept = {(r["key"], r["point_id"]): (r["round_id"], r["features"]) for r in out["retained"].collect()}
    assert held.items() <= kept.items()


@pytest.mark.parametrize("compact_after", [2])
def test_stream_equals_batch_after_restart(spark, monkeypatch, compact_after):
    monkeypatch.setattr(chunk_stream, "COMPACT_AFTER", compact_after)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = landed_rows()
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    src = os.path.join(work, "landing")
    # Four files in landing order, with ascending modification times.
    df.repartitionByRange(4, "seq").sortWithinPartitions("seq").write.parquet(
        os.path.join(work, "all"))
    files = sorted(f for f in os.listdir(os.path.join(work, "all")) if f.startswith("part-"))
    os.makedirs(src)
    catalog = spark.createDataFrame([(21, 2), (22, 3)], CATALOG)
    params = {21: ClusterParams(key=21, dims=2, k=3, max_iter=6),
              22: ClusterParams(key=22, dims=3, k=2, max_iter=6)}
    state = os.path.join(work, "state")

    def land(upto):
        for i, f in enumerate(files[:upto]):
            dst = os.path.join(src, f)
            if not os.path.exists(dst):
                os.link(os.path.join(work, "all", f), dst)
            os.utime(dst, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))

    land(2)
    run_stream(vector_stream(spark, catalog, params, state), read_vector_stream(spark, src))
    land(3)
    failing = vector_stream(spark, catalog, params, state)

    def stop(batch_id):
        raise RuntimeError("interrupted before the commit")

    failing.before_commit = stop
    with pytest.raises(StreamingQueryException, match="interrupted before the commit"):
        run_stream(failing, read_vector_stream(spark, src))
    land(4)
    stream = vector_stream(spark, catalog, params, state)
    run_stream(stream, read_vector_stream(spark, src))
    out = stream.finalize(os.path.join(work, "final"))

    eff = with_effective_round(df, spark.createDataFrame([], "key BIGINT, open_round INT"))
    valid = eff.where(F.col("features").isNotNull())
    latest = F.max(F.struct("seq", "features")).alias("_w")
    pts = valid.groupBy("dataset_id", "effective_round", "point_id").agg(latest).select(
        F.col("dataset_id").alias("key"), F.col("effective_round").alias("round_id"),
        "point_id", F.col("_w.features").alias("features"))
    batch = cluster_chunks(pts, params, RunStore(spark, "test-stream-batch"))

    def as_dict(frame, cols):
        return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in frame.collect()}

    assert as_dict(out["labels"], ["key", "point_id", "cluster_id"]) == \
        as_dict(batch.labels, ["key", "point_id", "cluster_id"])
    rep_cols = ["key", "round_id", "nof_cluster_discard", "nof_point_discard",
                "nof_point_retained"]
    assert sorted(tuple(r[c] for c in rep_cols) for r in out["report"].collect()) == \
        sorted(tuple(r[c] for c in rep_cols) for r in batch.report.collect())
    check_changes(out, as_dict(out["labels"], ["key", "point_id", "cluster_id"]))
    assert out["retained"].count() >= stream.retained().count() > 0
    labels = as_dict(out["labels"], ["key", "point_id", "cluster_id"])
    assert (21, "late-1") in labels and (22, "bad-1") not in labels


def test_bad_row_opens_a_round_for_later_batches(spark):
    """A round whose first row is bad, at the end of a batch, also takes the late row that follows."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = [(f"p{i}", 21, 1, [float(i % 3 * 100), float(i)], None, i) for i in range(30)]
    batches = [good + [("bad", 21, 2, None, None, 30)],
               [("late", 21, 1, [1.0, 2.0], None, 31), ("bad", 21, 2, None, None, 30)],
               [("worse", 21, 3, [1.0], None, 32)]]  # the open round ends without a point
    catalog = spark.createDataFrame([(21, 2)], CATALOG)
    params = {21: ClusterParams(key=21, dims=2, k=3, max_iter=4)}
    stream = vector_stream(spark, catalog, params, os.path.join(work, "state"))
    for i, rows in enumerate(batches):
        stream.process_batch(spark.createDataFrame(rows, VECTOR_SCHEMA), i)
    out = stream.finalize(os.path.join(work, "final"))

    pts = spark.createDataFrame([(21, 2 if r[0] == "late" else 1, r[0], r[3]) for b in batches for r in b
                                 if r[3] is not None and len(r[3]) == 2],
                                "key BIGINT, round_id INT, point_id STRING, features ARRAY<DOUBLE>")
    batch = cluster_chunks(pts, params, RunStore(spark, "test-open-round"))
    assert sorted(map(tuple, out["report"].collect())) == sorted(map(tuple, batch.report.collect()))
    assert sorted(map(tuple, out["labels"].collect())) == sorted(map(tuple, batch.labels.collect()))
    assert {(r.reason, r.n_rows) for r in quarantine_counts(stream).collect()} == {
        ("null_features", 1), ("wrong_dimension", 1)}


def test_rounds_of_different_numbers_close_in_one_pass(spark, monkeypatch):
    """Models that close different rounds in a batch are scored together, with the results of the batch job."""
    absorb, passes = chunk_stream.absorb_round, []

    def counted(*args):
        passes.append(args[-1])
        return absorb(*args)

    monkeypatch.setattr(chunk_stream, "absorb_round", counted)
    work, rng, batches = tempfile.mkdtemp(prefix="run-", dir="/tmp"), np.random.default_rng(5), []
    for rounds in ({21: 1, 22: 1}, {21: 2, 22: 3}, {21: 3, 22: 7}):
        batches.append([(f"{r}-{i}" if i else "far", key, r, [float(v) for v in rng.integers(0, 3) * 400 + rng.integers(0, 20, 2)]
                         if i else [9e4, float(r)], None, 1000 * r + 100 * (key - 21) + i)
                        for key, r in rounds.items() for i in range(60)])
    params = {k: ClusterParams(key=k, dims=2, k=3, max_iter=4) for k in (21, 22)}
    stream = vector_stream(spark, spark.createDataFrame([(21, 2), (22, 2)], CATALOG), params, os.path.join(work, "state"))
    for i, rows in enumerate(batches):
        stream.process_batch(spark.createDataFrame(rows, VECTOR_SCHEMA), i)
    out = stream.finalize(os.path.join(work, "final"))
    assert len(passes) == 2  # one for rounds 2 and 3, one for the open rounds 3 and 7

    pts = spark.createDataFrame([(r[1], r[2], r[0], r[3]) for b in batches for r in b],
                                "key BIGINT, round_id INT, point_id STRING, features ARRAY<DOUBLE>")
    batch = cluster_chunks(pts, params, RunStore(spark, "test-one-pass"))
    assert sorted(map(tuple, out["labels"].collect())) == sorted(map(tuple, batch.labels.collect()))
    expected = {tuple(r) for r in batch.report.collect() if (r["key"], r["round_id"]) in {(p[1], p[2]) for b in batches for p in b}}
    assert set(map(tuple, out["report"].collect())) == expected


def test_rerun_goes_on_after_the_last_committed_round(spark, monkeypatch):
    rng = np.random.default_rng(1)
    pts = spark.createDataFrame([(1, r, f"{r}-{i}", [float(rng.integers(0, 4) * 50 + rng.integers(0, 9))] * 2)
                                 for r in (1, 2, 3, 4) for i in range(40)],
                                "key BIGINT, round_id INT, point_id STRING, features ARRAY<DOUBLE>")
    params = {1: ClusterParams(key=1, dims=2, k=4, max_iter=5)}
    whole = cluster_chunks(pts, params, RunStore(spark, "whole"))
    store, absorb, seen = RunStore(spark, "stopped"), chunked.absorb_round, []

    def stop_in_round_3(*args):
        seen.append(args[-1])
        if len(seen) == 2:
            raise RuntimeError("stopped")
        return absorb(*args)

    monkeypatch.setattr(chunked, "absorb_round", stop_in_round_3)
    with pytest.raises(RuntimeError, match="stopped"):
        cluster_chunks(pts, params, store)
    again = cluster_chunks(pts, params, store)
    assert seen == ["scored_round_2", "scored_round_3", "scored_round_3", "scored_round_4"]
    for name in ("labels", "report", "summaries"):
        rows = [sorted(map(str, getattr(run, name).collect())) for run in (whole, again)]
        assert rows[0] == rows[1]


def test_a_larger_backlog_takes_no_more_batches():
    assert [chunk_stream.files_per_trigger(n) for n in (0, 4, 12, 13, 1200)] == [1, 1, 1, 2, 100]
    assert chunk_stream.files_per_trigger(9, least=8) == 8


def test_one_scan_finds_the_rounds_that_a_batch_opens(spark):
    """Late rows join the open round; a row without a round opens none."""
    catalog = spark.createDataFrame([(21, 2), (22, 2)], CATALOG)
    rows = [("a", 21, 1, [1.0, 2.0], None, 1), ("b", 21, 3, None, None, 2), ("c", 21, 2, [1.0, 2.0], None, 3),
            ("d", 22, None, [1.0, 2.0], None, 4)]
    staged, quarantine, reached = vector_prepare(catalog)(spark.createDataFrame(rows, VECTOR_SCHEMA), {22: 4})
    assert reached == {21: 3, 22: 4}
    assert sorted((r["point_id"], r["round_id"]) for r in staged.collect()) == [("a", 1), ("c", 3), ("d", 4)]
    assert [r["point_id"] for r in quarantine.collect()] == ["b"]

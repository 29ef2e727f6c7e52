"""Exact coordinate-wise medians of clusters, by numpy on blocks of points.

Each block of a model's points gives the two middle values of every cluster and
coordinate.  The median of all blocks together lies between the smallest and the
largest of them, so only the values in between are counted, in a second pass.  A
cluster that lies in one block needs none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.batch_scoring import matrix_of_rows, nearest_by_numpy
from chunkwise.operators.quantiles import middle_values
from chunkwise.operators.small import Centers, collect_small, local_frame

BLOCK_POINTS = 100_000  # points of a model kept together, on average
HELD_VALUES = 16_000_000  # numbers that a task gathers before it reduces them
GROUP = ["key", "cluster_id", "dim"]


def in_blocks(points: DataFrame, sizes: dict[int, int], block: int = BLOCK_POINTS) -> DataFrame:
    """The points of each model dealt into blocks of about ``block`` points, each whole in one partition.

    ``sizes`` has the number of points of every key.
    """
    blocks = local_frame(points.sparkSession, [(k, -(-n // block)) for k, n in sizes.items() if n], "key BIGINT, _blocks BIGINT")
    return points.join(blocks, "key").withColumn("_block", F.pmod(F.xxhash64("point_id"), F.col("_blocks"))).repartition(
        "key", "_block").select(*points.columns)


def _passes(points: DataFrame, models: dict[int, list[tuple]], schema: str, reduce) -> DataFrame:
    """``reduce(run, cluster, values)`` for every cluster of every run in each block; it gives the columns after ``GROUP``.

    ``models[key]`` lists ``(run, ids, centers)``: the runs that cluster the points of ``key``.
    ``values`` has one row per coordinate.
    """
    nearest_of, matrix_of, held_values = nearest_by_numpy(), matrix_of_rows(), HELD_VALUES
    names = [column.split()[0] for column in schema.split(", ")]

    def reduced(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for key, parts in held.items():
            x = np.concatenate(parts)
            columns = np.ascontiguousarray(x.T)
            for run, ids, center in models[key]:
                label = nearest_of(x, ids, center, None)[0] if len(ids) > 1 else None
                for c in ids.tolist():
                    own = columns if label is None else columns[:, label == c]
                    if own.shape[1]:
                        dim, *found = reduce(run, c, own)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(dim), run, np.int64)), pa.array(np.full(len(dim), c, np.int32)),
                             pa.array(dim.astype(np.int32)), *[pa.array(f) for f in found]], names=names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            for key in np.unique(keys).tolist():
                if key in models:
                    x = matrix_of(batch["features"], np.flatnonzero(keys == key), models[key][0][2].shape[1])
                    held.setdefault(key, []).append(x)
                    size += x.size
            if size > held_values:
                yield from reduced(held)
                held, size = {}, 0
        yield from reduced(held)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same rows in fewer batches."""
        waiting = []
        for found in blocks(batches):
            waiting.append(found)
            if len(waiting) == 1000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return points.where(F.col("key").isin(list(models))).select("key", "features").mapInArrow(joined, schema)


def cluster_medians(points: DataFrame, centers: Centers, source: dict[int, int] | None = None) -> Centers:
    """The median of every non-empty cluster, given the centers that points are assigned to by L1 distance.

    ``points`` has ``key`` and ``features``.  ``source[run]`` is the key whose points a
    run of ``centers`` clusters, by default its own.
    """
    models: dict[int, list[tuple]] = {}
    for run, c in centers.items():
        ids = sorted(c)
        models.setdefault(run if source is None else source[run], []).append(
            (run, np.array(ids, np.int32), np.array([c[i] for i in ids])))

    def middle(run, cluster, values):
        n = values.shape[1]
        ranks = sorted({(n - 1) // 2, n // 2})
        part = np.partition(values, ranks, axis=1)
        return np.arange(1, len(values) + 1), np.full(len(values), n), part[:, ranks[0]], part[:, ranks[-1]]

    schema = "key BIGINT, cluster_id INT, dim INT"
    found = collect_small(_passes(points, models, f"{schema}, n BIGINT, low DOUBLE, high DOUBLE", middle).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    medians = {(r["key"], r["cluster_id"], r["dim"]): (r["low"] + r["high"]) / 2 for r in found}

    spread = [r for r in found if r["blocks"] > 1 and r["low"] < r["high"]]
    if spread:
        between: dict[tuple, dict[int, tuple]] = {}
        for r in spread:
            between.setdefault((r["key"], r["cluster_id"]), {})[r["dim"]] = (r["low"], r["high"])

        def counted(run, cluster, values):
            """Values between the bounds with their counts, and those below as null."""
            dims, bins, counts = [], [], []
            for dim, (low, high) in between.get((run, cluster), {}).items():
                v = values[dim - 1]
                value, count = np.unique(v[(v >= low) & (v <= high)], return_counts=True)
                dims.append(np.full(len(value) + 1, dim))
                bins.append(np.append(value, np.nan))
                counts.append(np.append(count, np.count_nonzero(v < low)))
            if not dims:
                return np.zeros(0), pa.array([], pa.float64()), np.zeros(0, np.int64)
            return np.concatenate(dims), pa.array(np.concatenate(bins), from_pandas=True), np.concatenate(counts)

        runs = {run for run, _ in between}
        again = {key: open_runs for key, of_key in models.items() if (open_runs := [m for m in of_key if m[0] in runs])}
        counts = _passes(points, again, f"{schema}, _b DOUBLE, _c BIGINT", counted).groupBy(*GROUP, "_b").agg(F.sum("_c").alias("_c"))
        sizes = local_frame(points.sparkSession, [(r["key"], r["cluster_id"], r["dim"], r["n"]) for r in spread], f"{schema}, n BIGINT")
        for r in collect_small(middle_values(counts, sizes, GROUP)):
            medians[r["key"], r["cluster_id"], r["dim"]] = r["median"]

    out: Centers = {}
    for (run, cluster, _), median in sorted(medians.items()):
        out.setdefault(run, {}).setdefault(cluster, []).append(median)
    return out

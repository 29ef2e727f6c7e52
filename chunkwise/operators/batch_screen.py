"""The extreme-value screen of many models by numpy, a batch of rows at a time.

It gives what :func:`chunkwise.operators.profile.screen` gives, without a row for
every coordinate: exact medians come from blocks of points, deviations from sums
around them.  The points are read once for each, so they should be a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from chunkwise.operators.batch_scoring import matrix_of_rows
from chunkwise.operators.cluster_medians import cluster_medians
from chunkwise.operators.small import collect_small
from chunkwise.params import Z_FLOOR


def deviations(points: DataFrame, medians: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The sample deviation of every coordinate, 0 for a single point.

    The sums run over differences from the median, so a large common offset costs no digits.
    """
    matrix_of = matrix_of_rows()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            for key in np.unique(keys).tolist():
                x = matrix_of(batch["features"], np.flatnonzero(keys == key), len(medians[key])) - medians[key]
                n, total, squares = sums.get(key, (0, 0.0, 0.0))
                sums[key] = n + len(x), total + x.sum(0), squares + (x * x).sum(0)
        for key, (n, total, squares) in sums.items():
            width = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(width, key, np.int64)), pa.array(np.arange(width, dtype=np.int32)), pa.array(np.full(width, n, np.int64)),
                 pa.array(total), pa.array(squares)], names=["key", "dim", "n", "total", "squares"])

    sums = points.where(F.col("key").isin(list(medians))).select("key", "features").mapInArrow(
        summed, "key BIGINT, dim INT, n BIGINT, total DOUBLE, squares DOUBLE")
    out = {key: np.zeros(len(median)) for key, median in medians.items()}
    for r in collect_small(sums.groupBy("key", "dim").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])):
        if r["n"] > 1:
            around = r["squares"] - r["total"] * r["total"] / r["n"] if np.isfinite(r["squares"]) else np.inf
            out[r["key"]][r["dim"]] = np.sqrt(max(0.0, around) / (r["n"] - 1))
    return out


def screen_in_batches(points: DataFrame, widths: dict[int, int], z_max: dict[int, float]) -> DataFrame:
    """Add ``max_z`` and ``is_outlier`` (some coordinate's z strictly above its model's ``z_max``).

    ``widths`` has the number of coordinates of each key; points of other keys get no row.
    """
    points = points.where(F.col("key").isin(list(widths)))
    medians = {key: np.array(found[0]) for key, found in cluster_medians(
        points, {key: {0: [0.0] * width} for key, width in widths.items()}).items()}
    scales = {key: np.maximum(Z_FLOOR, found) for key, found in deviations(points, medians).items()}
    matrix_of = matrix_of_rows()

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            largest, limit = np.zeros(len(keys)), np.zeros(len(keys))
            for key in np.unique(keys).tolist():
                rows = np.flatnonzero(keys == key)
                x = matrix_of(batch["features"], rows, len(medians[key]))
                largest[rows], limit[rows] = (np.abs(x - medians[key]) / scales[key]).max(1), z_max[key]
            # Spark takes NaN as greater than every number.
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(largest), pa.array((largest > limit) | np.isnan(largest))],
                                             names=[*batch.schema.names, "max_z", "is_outlier"])

    return points.mapInArrow(screened, StructType([
        *points.schema.fields, StructField("max_z", DoubleType()), StructField("is_outlier", BooleanType())]))

"""The nearest cluster of every point by numpy, a batch of rows at a time.

Spark interprets expressions on arrays element by element.  Here the points of a
batch are compared with one cluster coordinate after the other, all at once.  The
sums run in the same order as those of :mod:`chunkwise.functions.distance`, so both
give the same distances to the last bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from chunkwise.operators.small import Centers, Summaries, local_frame
from chunkwise.params import SIGMA_FLOOR


def moments_of(clusters: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, means and floored deviations of one model's summaries."""
    ids = sorted(clusters)
    n = np.array([[float(clusters[c][0])] for c in ids])
    mean = np.array([clusters[c][1] for c in ids]) / n
    variance = np.array([clusters[c][2] for c in ids]) / n - mean * mean
    return np.array(ids, np.int32), mean, np.maximum(SIGMA_FLOOR, np.sqrt(np.maximum(0.0, variance)))


def nearest_by_numpy():
    """The function that finds the nearest cluster of many points; made here, so that it travels with a plan."""
    def nearest_of(points, ids, center, scale, root=False):
        """Nearest cluster and distance of every row of ``points``; ties go to the first id, NaN comes last.

        With ``scale`` the distance is Mahalanobis, without it L1 or, with ``root``, its square root.
        """
        columns = np.ascontiguousarray(points.T)
        best, label = np.full(len(points), np.nan), np.full(len(points), ids[0])
        for i, c in enumerate(ids):
            distance = np.zeros(len(points))
            for j, x in enumerate(columns):
                z = x - center[i, j]
                if scale is None:
                    distance += np.abs(z)
                else:
                    z /= scale[i, j]
                    distance += z * z
            if scale is not None or root:
                distance = np.sqrt(distance)
            closer = (distance < best) | (np.isnan(best) & ~np.isnan(distance))
            best[closer], label[closer] = distance[closer], c
        return label, best

    return nearest_of


def matrix_of_rows():
    """The function that takes ``rows`` of an Arrow list column as a matrix of ``width`` columns; it travels with a plan."""
    def matrix_of(features, rows, width):
        values, first = features.flatten().to_numpy(), np.concatenate([[0], np.cumsum(features.value_lengths().fill_null(0))])
        return values[first[rows][:, None] + np.arange(width)]

    return matrix_of


def _with_nearest(points: DataFrame, models: dict[int, tuple], distance_name: str) -> DataFrame:
    """Add ``cluster_id`` and the distance, given ids, centers and scales of each key; other keys' rows go.

    With scales the distance is Mahalanobis, without them L1.  All that the tasks call is
    defined in here, so that it travels with the plan and executors need no copy of this package.
    """
    nearest_of, matrix_of = nearest_by_numpy(), matrix_of_rows()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False)
            label, distance, known = np.zeros(len(keys), np.int32), np.zeros(len(keys)), np.zeros(len(keys), bool)
            for key in np.unique(keys).tolist():
                if key in models:
                    rows = np.flatnonzero(keys == key)
                    x = matrix_of(batch["features"], rows, models[key][1].shape[1])
                    label[rows], distance[rows] = nearest_of(x, *models[key])
                    known[rows] = True
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(label), pa.array(distance)],
                                             names=[*batch.schema.names, "cluster_id", distance_name])
            yield out if known.all() else out.filter(pa.array(known))

    return points.mapInArrow(scored, StructType([
        *points.schema.fields, StructField("cluster_id", IntegerType()), StructField(distance_name, DoubleType())]))


def score_in_batches(points: DataFrame, state: Summaries, radius: dict[int, float]) -> DataFrame:
    """Add ``cluster_id``, ``distance`` and ``accepted`` to ``key, features, ...``.

    ``state`` has at most k clusters per model and goes to the tasks with the
    function.  Points of a model without clusters get no row.
    """
    scored = _with_nearest(points, {key: moments_of(clusters) for key, clusters in state.items() if clusters}, "distance")
    limits = local_frame(points.sparkSession, [(key, float(radius[key])) for key, clusters in state.items() if clusters],
                         "key BIGINT, radius DOUBLE")
    return scored.join(limits, "key").select(*scored.columns, (F.col("distance") < F.col("radius")).alias("accepted"))


def assign(points: DataFrame, centers: Centers) -> DataFrame:
    """Add ``cluster_id`` and ``l1`` of the nearest center by L1 distance (ties: lowest id)."""
    return _with_nearest(points, {key: (np.array(sorted(c), np.int32), np.array([c[i] for i in sorted(c)]), None)
                                  for key, c in centers.items() if c}, "l1")


def nearest_saved(points: DataFrame, key: str, clusters: dict[int, list[tuple]], root: bool) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of the nearest cluster of each point's model.

    ``clusters[key]`` lists ``(cluster_id, center, scale)`` by ascending id, with null as scale for L1.
    A cluster that has no center, or one of another width than the point, has the distance null, and null
    comes before all numbers.  Points of other keys get no row.
    """
    nearest_of, matrix_of = nearest_by_numpy(), matrix_of_rows()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitting = {}
        for batch in batches:
            keys, widths = batch[key].to_numpy(), batch["features"].value_lengths().fill_null(-1).to_numpy()
            label, distance, unknown = np.zeros(len(keys), np.int32), np.zeros(len(keys)), np.zeros(len(keys), bool)
            for k, width in np.unique(np.column_stack([keys, widths]), axis=0).tolist():
                if (k, width) not in fitting:
                    unfit = [c for c, center, _ in clusters[k] if center is None or len(center) != width]
                    ids, center, scale = zip(*clusters[k], strict=True)
                    fitting[k, width] = (unfit, None) if unfit else (None, (
                        np.array(ids, np.int32), np.array(center), None if scale[0] is None else np.array(scale)))
                rows = np.flatnonzero((keys == k) & (widths == width))
                unfit, model = fitting[k, width]
                if unfit:
                    label[rows], unknown[rows] = unfit[0], True
                else:
                    label[rows], distance[rows] = nearest_of(matrix_of(batch["features"], rows, width), *model, root)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(label), pa.array(distance, mask=unknown)],
                                             names=[*batch.schema.names, "cluster_id", "distance"])

    return points.where(F.col(key).isin(list(clusters))).mapInArrow(scored, StructType([
        *points.schema.fields, StructField("cluster_id", IntegerType()), StructField("distance", DoubleType())]))

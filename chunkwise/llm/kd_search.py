"""Exact top-k search by inner product with a KD-tree for each shard of vectors.

A tree splits its shard at the median of the widest component until few vectors
are left, and keeps a tight box around each part.  The largest inner product that
a query can have with any point of a box is known from its corners, so a query
visits boxes best first and leaves out those that can't reach its k-th score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.tables import read
from chunkwise.llm.vector_search import HIGHEST, LOWEST, search, searchable

#: Vectors in a leaf, at most.
LEAF = 256


class KdTree:
    """Median splits with tight boxes; all leaves lie at the same depth."""

    def __init__(self, values: np.ndarray, leaf: int = LEAF):
        self.order, self.starts, self.levels = np.arange(len(values)), np.array([0, len(values)]), []
        while True:
            low, high = (f.reduceat(values[self.order], self.starts[:-1]) for f in (np.minimum, np.maximum))
            self.levels.append((low, high))
            if np.diff(self.starts).max() <= leaf:
                return
            middles = (self.starts[:-1] + self.starts[1:]) // 2
            for start, middle, stop, widest in zip(self.starts, middles, self.starts[1:], (high - low).argmax(1), strict=False):
                part = self.order[start:stop]
                self.order[start:stop] = part[np.argpartition(values[part, widest], middle - start)]
            self.starts = np.sort(np.concatenate([self.starts, middles]))

    def bounds(self, queries: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        reach = np.full((len(queries), 1), np.inf)
        for depth, (low, high) in enumerate(self.levels):
            if depth:
                reach = np.repeat(reach, 2, axis=1)
            open_ = np.flatnonzero((reach > -np.inf).any(0))  # boxes that some query may still enter
            best = above @ high[open_].T + below @ low[open_].T
            best += 1 + np.abs(best) * 1e-9  # never below the true bound by rounding
            reach[:, open_] = np.where((best >= floor[:, None]) & (reach[:, open_] > -np.inf), best, -np.inf)
        return reach


def top_scores(queries: DataFrame, candidates: DataFrame, k: int, scale: float = 1.0, **options) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best candidates, or all if there are fewer.

    Both inputs have ``vec_id`` and ``vector``.  Components become floor(scale *
    component), so scores are whole numbers; ties go to the smaller id.  A vector
    is no candidate of its own id.  Null vectors, those with a null or non-finite
    component and rows without an id take no part; of rows that share an id the
    greatest vector counts.  Of vectors that differ in length the shorter one is
    filled up with zeros.  Other columns are ignored.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("vec_id").isNotNull() & searchable(F.col("vector")))
                .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("vector").alias("vector"))
                .withColumn("label", F.lit(0)))

    asked = clean(queries).select(F.col("vec_id").alias("query_id"), "label", "vector",
                                  F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    found = search(asked, clean(candidates), KdTree, k, scale, **options)
    return found.select("query_id", F.posexplode("hits").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20, every: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` most similar embeddings of each embedding whose id is divisible by ``every``."""
    vectors = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_scores(vectors.filter(F.col("vec_id") % every == 0), vectors, k, scale)

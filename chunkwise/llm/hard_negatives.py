"""Hard negatives: rows of another label that score nearly as high as a positive.

An anchor's positives are its best rows of the same label.  A negative must score
within a window below a positive: higher ones are likely unlabelled positives,
lower ones teach little.

Both searches go through a cover tree for each shard.  One more component lifts
all candidates to the same norm, so that their inner products with a query depend
on their distance from it alone.  Each level halves the covering radius; with a
node's centre and radius, the triangle inequality bounds the scores in it from
both sides, and nodes outside a query's window are left out with all below them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.vector_search import HIGHEST, LOWEST, search, searchable
from chunkwise.plans.store import RunStore

#: Vectors in a node that isn't split further, and in an indexed shard.
LEAF, SHARD = 128, 2048
#: A node is split only where its cover has this many times fewer centres than points.
GAIN = 4


class CoverTree:
    """Nodes of halving radius; every point lies within the radius of its node's centre."""

    def __init__(self, values: np.ndarray, leaf: int = LEAF):
        norms = (values * values).sum(1)
        self.values, self.norm = values, norms.max()
        points = np.column_stack([values, np.sqrt(self.norm - norms)])
        self.order, self.starts = np.arange(len(values)), np.array([0, len(values)])
        away = self._distances(points, 0)
        centres, radii = np.array([0]), np.array([away.max()])
        self.levels = [(centres, radii, np.array([0]))]
        open_ = np.array([True])  # nodes that may be split further
        while open_.any():
            nodes = []  # first place, centre, radius, parent, and whether it may be split
            for node, (start, stop) in enumerate(zip(self.starts[:-1], self.starts[1:], strict=True)):
                cover = None
                if open_[node] and stop - start > leaf and radii[node] > 0:
                    cover = self._cover(points, self.order[start:stop], radii[node] / 2)
                if cover is None:
                    nodes.append((start, centres[node], radii[node], node, False))
                    continue
                at = start
                for centre, members, radius in cover:
                    nodes.append((at, centre, radius, node, True))
                    self.order[at:at + len(members)] = members
                    at += len(members)
            starts, centres, radii, parents, open_ = (np.array(c) for c in zip(*nodes, strict=True))
            if open_.any():
                self.starts = np.append(starts, len(values))
                self.levels.append((centres, radii, parents))

    @staticmethod
    def _distances(points: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points - points[centre]) ** 2).sum(1))

    def _cover(self, points: np.ndarray, members: np.ndarray, radius: float) -> list[tuple] | None:
        """Centres further than ``radius`` apart with the points that each covers; None if that takes too many."""
        cover, most, near = [], len(members) // GAIN, points[members]
        while len(members):
            if len(cover) == most:
                return None
            away = self._distances(near, 0)
            covered = away <= radius
            cover.append((members[0], members[covered], away[covered].max()))
            members, near = members[~covered], near[~covered]
        return cover

    def bounds(self, queries: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
        own = (queries * queries).sum(1)[:, None] + self.norm  # less twice the score: the squared distance
        open_ = np.ones((len(queries), 1), bool)
        for centres, radii, parents in self.levels:
            open_ = open_[:, parents]
            some = np.flatnonzero(open_.any(0))
            distance = np.sqrt(np.maximum(own - 2 * queries @ self.values[centres[some]].T, 0))
            slack = 1 + own * 1e-9  # for rounding
            most = (own - np.maximum(distance - radii[some], 0) ** 2) / 2 + slack
            least = (own - (distance + radii[some]) ** 2) / 2 - slack
            open_[:, some] &= (most >= floor[:, None]) & (least <= ceiling[:, None])
        bounds = np.full(open_.shape, -np.inf)
        bounds[:, some] = np.where(open_[:, some], most, -np.inf)
        return bounds


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: float = 1.0, **options) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within the window.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``anchors`` holds some of
    these rows.  Scores are inner products of floor(scale * component); higher
    ones come first, then smaller ids.  The first ``positives`` other rows of an
    anchor's label are its positives.  With each come the first ``negatives``
    rows of another label that score ``percent`` % of the positive's score at
    least and no more than it; with a negative score that is none.  Where there
    are fewer, all are returned.

    Rows with a null id, label or vector, or with a null or non-finite component
    take no part; of rows that share an id the greatest counts.  Shorter vectors
    are filled up with zeros, other columns ignored.
    """
    def clean(part: DataFrame) -> DataFrame:
        return (part.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & searchable(F.col("vector")))
                .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(F.struct("vector", "label")).alias("row"))
                .select("vec_id", "row.vector", "row.label"))

    store = RunStore(rows.sparkSession, "hard-negatives")
    rows, options = clean(rows), {"scale": scale, "shard": SHARD, **options}
    asked = clean(anchors).withColumnRenamed("vec_id", "query_id")
    found = search(asked.withColumns({"low": F.lit(LOWEST), "high": F.lit(HIGHEST)}), rows, CoverTree, positives,
                   same_label=True, **options)
    pairs = store.write(found.select("query_id", F.explode("hits").alias("hit")).select(
        "query_id", F.col("hit.vec_id").alias("positive_id"), (-F.col("hit.cost")).alias("high")), "positives")

    # The lowest whole number that is percent % of the positive's score or more.
    low = F.expr(f"-((-{percent} * high - pmod(-{percent} * high, 100)) div 100)")
    windows = pairs.select("query_id", "high").distinct().filter("high >= 0").withColumn("low", low).join(asked, "query_id")
    hits = search(windows, rows, CoverTree, negatives, same_label=False, **options)
    return pairs.join(hits, ["query_id", "high"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", F.posexplode("hits").alias("at", "hit"), "high").select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), (-F.col("hit.cost")).alias("negative_score"))

"""Exact search by inner product: stated queries against all vectors, shard by shard.

Queries stay in memory in blocks, each with the best candidates found so far,
while the candidates stream past in shards.  A shard is indexed by a tree whose
leaves bound the scores in them.  Every query visits the leaves by their bounds,
best first, and stops at the first that can't improve its worst place; that score
goes with it from shard to shard.  Leaves are scored as matrix products.

Vectors hold whole numbers, so scores are exact and ties are real: they go to the
smaller id.  A task holds one block of queries and one shard, however many
vectors there are, and nothing is dealt by a key of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries in a block, and streams of candidates that each block is compared with.
BLOCK, STREAMS = 250_000, 16
#: Queries and candidates that are multiplied at once.
CHUNK, PIECE = 4096, 256

HIGHEST = int(np.iinfo(np.int64).max)
#: Below every score: the score of an empty place.
LOWEST = -HIGHEST

HITS = "query_id long, high long, hits array<struct<cost: long, vec_id: long>>"


class Tree(Protocol):
    """An index of one shard: ``order`` puts the rows of a leaf together, ``starts`` says where each begins."""

    order: np.ndarray
    starts: np.ndarray

    def bounds(self, queries: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
        """Per query and leaf, no less than any score in it; -inf if all lie below ``floor`` or above ``ceiling``."""


def searchable(vector: Column) -> Column:
    """Whether a vector takes part: not null, and no component null or not finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of floor(scale * component); shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def _widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) if rows.shape[1] < width else rows


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which every partial sum of the products of these rows is exact."""
    reach = float(np.sqrt((a * a).sum(1).max(initial=0.0)) * np.sqrt((b * b).sum(1).max(initial=0.0)))
    return np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64


class Block:
    """Queries with the best ``k`` candidates found so far, best first."""

    def __init__(self, k: int, same_label: bool | None):
        self.k, self.same_label, self.parts = k, same_label, []
        self.values = np.empty((0, 0))

    def add(self, batch: pa.RecordBatch, values: np.ndarray) -> None:
        columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label", "low", "high")]
        self.parts.append((*columns, values))

    def close(self) -> None:
        """All queries are in: from now on candidates come."""
        if self.parts:
            *columns, values = zip(*self.parts, strict=True)
            self.ids, self.labels, self.low, self.high = (np.concatenate(c) for c in columns)
            width = max(v.shape[1] for v in values)
            self.values = np.concatenate([_widened(v, width) for v in values])
            self.scores = np.full((len(self.ids), self.k), LOWEST)
            self.found = np.full((len(self.ids), self.k), HIGHEST)
            self.parts = []

    def visit(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, index: Callable[[np.ndarray], Tree]) -> None:
        """Compare all queries with one shard of candidates."""
        if not len(self.values):
            return
        width = max(self.values.shape[1], values.shape[1])
        self.values, values = _widened(self.values, width), _widened(values, width)
        tree, kind = index(values), exact_type(self.values, values)
        ids, labels, values = ids[tree.order], labels[tree.order], values[tree.order].astype(kind)
        for start in range(0, len(self.ids), CHUNK):
            rows = np.arange(start, min(start + CHUNK, len(self.ids)))
            queries = self.values[rows]
            bounds = tree.bounds(queries, self._floor(rows), self.high[rows])
            queries = queries.astype(kind)
            best_first = np.argsort(-bounds, axis=1)
            done, width = 0, 1
            while done < bounds.shape[1]:  # one leaf first, then as many as were visited before
                leaves = best_first[:, done:done + width]
                reach = np.take_along_axis(bounds, leaves, 1)
                who, place = np.nonzero((reach >= self._floor(rows)[:, None]) & (reach > -np.inf))
                if not len(who):
                    break
                leaf = leaves[who, place]
                for one in np.unique(leaf):
                    own = who[leaf == one]
                    for at in range(tree.starts[one], tree.starts[one + 1], PIECE):
                        piece = slice(at, min(at + PIECE, tree.starts[one + 1]))
                        self._verify(rows[own], queries[own], ids[piece], labels[piece], values[piece])
                done, width = done + width, done + width

    def _floor(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.low[rows], self.scores[rows, -1])

    def _verify(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        """Score candidates exactly and keep those that take a place."""
        scores = queries @ values.T
        who, which = np.nonzero(scores >= self._floor(rows)[:, None].astype(scores.dtype))
        score, row, candidate = scores[who, which].astype(np.int64), rows[who], ids[which]
        worst = self.scores[row, -1]
        fits = ((candidate != self.ids[row]) & (score >= self.low[row]) & (score <= self.high[row])
                & ((score > worst) | (score == worst) & (candidate < self.found[row, -1])))
        if self.same_label is not None:
            fits &= (labels[which] == self.labels[row]) == self.same_label
        if not fits.any():
            return
        row, score, candidate = row[fits], score[fits], candidate[fits]
        held = np.unique(row)
        row = np.concatenate([row, np.repeat(held, self.k)])
        score = np.concatenate([score, self.scores[held].ravel()])
        candidate = np.concatenate([candidate, self.found[held].ravel()])
        order = np.lexsort((candidate, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        order, row, rank = order[rank < self.k], row[rank < self.k], rank[rank < self.k]
        self.scores[row, rank], self.found[row, rank] = score[order], candidate[order]

    def result(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.values), CHUNK):
            part = slice(start, start + CHUNK)
            taken = self.scores[part] != LOWEST
            hits = pa.StructArray.from_arrays([pa.array(-self.scores[part][taken]), pa.array(self.found[part][taken])],
                                              names=["cost", "vec_id"])
            ends = np.concatenate([[0], np.cumsum(taken.sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[part]), pa.array(self.high[part]),
                                              pa.ListArray.from_arrays(ends, hits)], names=["query_id", "high", "hits"])


def _searched(index: Callable[[np.ndarray], Tree], k: int, scale: float, shard: int, same_label: bool | None):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, block, closed = None, Block(k, same_label), False
        for batch in batches:
            cells, kinds = (batch[c].to_numpy() for c in ("cell", "kind"))
            edges = np.flatnonzero(np.diff(cells * 2 + kinds)) + 1
            for start, stop in zip([0, *edges], [*edges, len(batch)], strict=True):
                if cells[start] != cell:
                    block.close()
                    yield from block.result()
                    cell, block, closed = cells[start], Block(k, same_label), False
                for at in range(start, stop, shard):
                    part = batch.slice(at, min(shard, stop - at))
                    values = whole_numbers(part["vector"], scale)
                    if kinds[start] == 0:
                        block.add(part, values)
                        continue
                    if not closed:
                        block.close()
                        closed = True
                    block.visit(part["id"].to_numpy(), part["label"].to_numpy(), values, index)
        block.close()
        yield from block.result()
    return searched


def search(queries: DataFrame, candidates: DataFrame, index: Callable[[np.ndarray], Tree], k: int, scale: float = 1.0,
           shard: int = 8192, same_label: bool | None = None, block: int = BLOCK, streams: int = STREAMS) -> DataFrame:
    """Per query, the ``k`` candidates with the highest inner product, as ``hits`` of (-score, vec_id), best first.

    ``queries`` has ``query_id``, ``vector``, ``label`` and the lowest and highest
    score that counts, ``low`` and ``high``; ``candidates`` has ``vec_id``,
    ``vector`` and ``label``.  A query is never its own candidate.  With
    ``same_label`` only candidates of the query's label count, with False only
    the others.  Components become floor(scale * component); scores must fit in a long.
    ``query_id`` with ``high`` is a query's key.
    """
    blocks = max(1, -(-queries.count() // block))

    def number(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = queries.select(every(streams).alias("stream"), number("query_id", blocks).alias("block"), F.lit(0).alias("kind"),
                           F.col("query_id").alias("id"), "label", "low", "high", "vector")
    offered = candidates.select(number("vec_id", streams).alias("stream"), every(blocks).alias("block"), F.lit(1).alias("kind"),
                                F.col("vec_id").alias("id"), "label", F.lit(0).cast("long").alias("low"),
                                F.lit(0).cast("long").alias("high"), "vector")
    rows = asked.union(offered).select((F.col("block") * streams + F.col("stream")).alias("cell"), "kind", "id",
                                       F.coalesce(F.col("label").cast("long"), F.lit(0)).alias("label"), "low", "high", "vector")
    found = (rows.repartitionById(blocks * streams, "cell").sortWithinPartitions("cell", "kind")
             .mapInArrow(_searched(index, k, scale, shard, same_label), HITS))
    return found.groupBy("query_id", "high").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))

"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.plans.store import RunStore


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Moves the neighbours of every node over to the smallest of them.

    The small step moves a node's smaller neighbours and itself, the large step its larger ones.
    """
    around = edges.select("a", "b") if small else edges.select("a", "b").union(edges.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if small:
        moved = moved.select(F.col("b").alias("a"), "least").union(least)
    else:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), "least")
    return moved.filter("a > least").select("a", F.col("least").alias("b")).distinct()


def components(edges: DataFrame, store: RunStore, name: str = "components") -> DataFrame:
    """Columns ``a`` and ``b``: every node that is not the smallest of its component, and that smallest.

    ``edges`` has two columns of longs.  Alternating steps shorten every path
    until each component is a star; the table of each round is written, so a
    lost executor costs one round at most.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = store.write(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(),
                      f"{name}-0")
    step, before = 0, None
    while True:
        step += 1
        now = store.write(_star(_star(now, small=False), small=True), f"{name}-{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state

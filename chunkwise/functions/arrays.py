"""Element-wise aggregation of fixed-width arrays.

Spark has no element-wise array sum aggregate.  Unrolling it into one
``sum(get(x, j))`` per coordinate keeps the aggregation a plain hash
aggregate with partial (map-side) combining and whole-stage codegen,
instead of exploding every point into one row per coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elementwise_sums(x: Column, width: int, prefix: str, square: bool = False) -> list[Column]:
    """One ``sum`` aggregate per coordinate 0..width-1 (null beyond an array's length)."""
    out = []
    for j in range(width):
        v = F.get(x, j)
        out.append(F.sum(v * v if square else v).alias(f"{prefix}{j}"))
    return out


def rebuild_array(prefix: str, width: int) -> Column:
    """Reassemble per-coordinate sums into an array, dropping coordinates beyond its length."""
    return F.filter(F.array(*[F.col(f"{prefix}{j}") for j in range(width)]),
                    lambda v: v.isNotNull())

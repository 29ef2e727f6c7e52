"""Batches of texts for models that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that a Python worker handles at once.
ROWS = 512


def by_batch(rows: DataFrame, score: Callable[[list[str | None]], list[pa.Array]], schema: str,
             keep_text: bool = False) -> DataFrame:
    """Adds the columns of ``schema``, computed from ``text`` by batches, to the other columns."""
    kept = [c for c in rows.columns if c != "text" or keep_text]
    names = kept + [part.split()[0] for part in schema.split(", ")]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in kept] + score(part["text"].to_pylist()), names=names)

    return rows.mapInArrow(scored, ", ".join([*fields, schema]))


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def bounded_sample(rows: DataFrame, limit: int, by: str | None = None, seed: int = 7) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``doc_id``, so that reruns agree.

    With ``by``, which has few different values and no null, that many of each value.
    """
    group = F.lit("") if by is None else F.col(by)
    shares = [(r["group"], int(min(1.0, limit / r["count"]) * 1_000_000))
              for r in rows.groupBy(group.alias("group")).count().collect()]
    if not shares:
        return rows.limit(0)
    share = F.element_at(F.create_map([F.lit(x) for pair in shares for x in pair]), group)
    return rows.filter(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1_000_000)) < share)

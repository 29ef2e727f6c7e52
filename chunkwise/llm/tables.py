"""Helpers shared by the training-data operators: table reading and column patterns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def unused(name: str, columns: Iterable[str]) -> str:
    """``name``, or a longer one where ``columns`` has it already, in upper or lower case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_hash(frame: DataFrame) -> Column:
    """A hash of all columns of a row, nulls included."""
    return F.xxhash64(*[part for c in frame.columns for part in (frame[c].isNull(), frame[c])])


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; Spark opens the path, so any store that it knows will do."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

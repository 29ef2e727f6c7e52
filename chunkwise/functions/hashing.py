"""Reproducible hashing for sampling and hold-out splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix32(s: Column) -> Column:
    """First 32 bits of the MD5 digest of the UTF-8 string ``s``, as an unsigned BIGINT."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: Column, point_id: Column) -> Column:
    """h(seed || ':' || point_id), the hash that decides sample membership."""
    return md5_prefix32(F.concat(seed.cast("string"), F.lit(":"), point_id))


def in_fraction(h: Column, fraction: Column) -> Column:
    """True when the hash falls in the first ``fraction`` of the 32-bit range."""
    return h < fraction * F.lit(TWO_POW_32)

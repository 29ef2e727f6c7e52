"""Exact medians without funnelling a group through one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so a hot group (a third of all rows) would land in one
task.  Here the exact median is found by selection in two distributed passes:

1. per group, the count and a Greenwald-Khanna bracket ``[lo, hi]`` around
   the middle ranks (``percentile_approx``, bounded memory, partial
   aggregation);
2. per group, the number of values below ``lo`` and the distinct values in
   ``[lo, hi]`` with their counts.  The bracket spans less than a thousandth
   of the group's ranks.

A running count over the bracket's values then picks the values at the
middle ranks; an even count averages the two middle values.  If a bracket
ever missed its ranks the job fails loudly instead of answering wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000  # GK rank error of the bracket: at most n / ACCURACY


def exact_median(values: DataFrame, group_cols: list[str], value: str = "value",
                 accuracy: int = ACCURACY) -> DataFrame:
    """``group_cols..., n, median``: the exact median of ``value`` per group.

    Null values are ignored.  The median of an even count is the mean of the
    two middle values.  Callers group by (model, [cluster,] coordinate), so the
    per-group bracket table is bounded by models x k x d rows and is broadcast.
    """
    slack = 4.0 / accuracy
    v = values.select(*group_cols, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    bracket = v.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - slack), min(1.0, 0.5 + slack)],
                            accuracy).alias("_br"))
    bracket = bracket.select(
        *group_cols, "n", F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"))
    # One row per group: small next to the values, broadcast by the planner.
    tagged = v.join(F.broadcast(bracket), group_cols).where(F.col("_v") <= F.col("_hi"))
    bucket = F.when(F.col("_v") < F.col("_lo"), F.lit(None)).otherwise(F.col("_v"))
    counts = tagged.groupBy(*group_cols, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    return middle_values(counts, bracket, group_cols)


def middle_values(counts: DataFrame, sizes: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group_cols..., n, median`` from counts around the middle of each group.

    ``counts`` has the values ``_b`` of a bracket with their counts ``_c``, and null
    for all values below it; ``sizes`` has ``n``, the number of values of each group.
    """
    w = (Window.partitionBy(*group_cols).orderBy(F.asc_nulls_first("_b"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    cum = cum.withColumn("_start", F.col("_cum") - F.col("_c")).join(
        sizes.select(
        *group_cols, "n", F.floor((F.col("n") - 1) / 2).alias("_r1"), F.floor(F.col("n") / 2).alias("_r2")), group_cols)

    def at(r: str) -> F.Column:
        return F.max(F.when(F.col("_b").isNotNull() & (F.col("_start") <= F.col(r))
                            & (F.col(r) < F.col("_cum")), F.col("_b")))

    picked = cum.groupBy(*group_cols).agg(F.first("n").alias("n"), at("_r1").alias("_m1"),
                                          at("_r2").alias("_m2"))
    median = F.when(F.col("_m1").isNull() | F.col("_m2").isNull(),
                    F.raise_error(F.lit("median bracket missed its ranks"))).otherwise(
        (F.col("_m1") + F.col("_m2")) / 2)
    return picked.select(*group_cols, F.col("n").cast("bigint").alias("n"),
                         median.cast("double").alias("median"))


def exploded_coordinates(points: DataFrame, group_cols: list[str],
                         features: str = "features") -> DataFrame:
    """One row per point and coordinate: ``group_cols..., dim (1-based), value``."""
    return points.select(*group_cols, F.posexplode(features).alias("_pos", "value")).select(
        *group_cols, (F.col("_pos") + 1).cast("int").alias("dim"), "value")

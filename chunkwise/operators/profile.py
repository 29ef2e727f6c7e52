"""Per-coordinate statistics and the extreme-value screen.

Statistics are computed per (model key, coordinate) with distributed
aggregations; each model's profile (d medians and deviations) is then
shipped back to the points as one small row, so scoring every point needs
no shuffle of the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.quantiles import exact_median, exploded_coordinates
from chunkwise.params import Z_FLOOR


def coordinate_profile(points: DataFrame, key_cols: list[str], with_moments: bool = False,
                       features: str = "features") -> DataFrame:
    """``key_cols..., dim, n, median, stddev`` (+ mean, min, max) per coordinate.

    median is exact (mean of the two middle values for an even count);
    stddev is the sample deviation, null when n < 2.
    """
    ex = exploded_coordinates(points, key_cols, features)
    groups = key_cols + ["dim"]
    med = exact_median(ex, groups)
    aggs = [F.stddev_samp("value").alias("stddev")]
    if with_moments:
        aggs += [F.avg("value").alias("mean"), F.min("value").alias("min"),
                 F.max("value").alias("max")]
    mom = ex.groupBy(*groups).agg(*aggs)
    return med.join(mom, groups)


def profile_arrays(profile: DataFrame, key_cols: list[str]) -> DataFrame:
    """One row per model key: ``_med`` and ``_sd`` arrays in coordinate order (sd 0 when n = 1)."""
    entries = F.array_sort(F.collect_list(F.struct(
        "dim", "median", F.coalesce(F.col("stddev"), F.lit(0.0)).alias("sd"))))
    g = profile.groupBy(*key_cols).agg(entries.alias("_e"))
    return g.select(*key_cols, F.transform("_e", lambda e: e["median"]).alias("_med"),
                    F.transform("_e", lambda e: e["sd"]).alias("_sd"))


def _z_scores(features: F.Column) -> F.Column:
    stats = F.zip_with(F.col("_med"), F.col("_sd"),
                       lambda m, s: F.struct(m.alias("m"), s.alias("s")))
    return F.zip_with(features, stats, lambda x, e: F.abs(x - e["m"])
                      / F.greatest(F.lit(Z_FLOOR), e["s"]))


def screen(points: DataFrame, key_cols: list[str], z_max: F.Column,
           features: str = "features") -> DataFrame:
    """Add ``max_z`` and ``is_outlier`` (some z_j strictly above ``z_max``).

    Statistics include the outliers themselves, as the screen is defined.
    """
    prof = profile_arrays(coordinate_profile(points, key_cols, features=features), key_cols)
    # One row per model key (bounded by the catalog), joined to every point.
    j = points.join(F.broadcast(prof), key_cols)
    z = _z_scores(F.col(features))
    return j.withColumn("max_z", F.array_max(z)).withColumn(
        "is_outlier", F.col("max_z") > z_max).drop("_med", "_sd")


def explain_outliers(points: DataFrame, key_cols: list[str], z_max: F.Column,
                     features: str = "features") -> DataFrame:
    """One row per point and coordinate whose z exceeds ``z_max``, with the statistics used."""
    prof = coordinate_profile(points, key_cols, features=features)
    arrays = profile_arrays(prof, key_cols)
    j = points.join(F.broadcast(arrays), key_cols)
    z = _z_scores(F.col(features))
    rows = j.withColumn("_zmax", z_max).select(
        *key_cols, "point_id", "_zmax",
        F.posexplode(F.zip_with(F.col(features), z, lambda x, zz: F.struct(
            x.alias("value"), zz.alias("z")))).alias("_pos", "_e"))
    hit = rows.where(F.col("_e.z") > F.col("_zmax")).select(
        *key_cols, "point_id", (F.col("_pos") + 1).cast("int").alias("dim"),
        F.col("_e.value").alias("value"), F.col("_e.z").alias("z"))
    stats = prof.select(*key_cols, "dim", "median", "stddev")
    return hit.join(F.broadcast(stats), key_cols + ["dim"]).select(
        *key_cols, "point_id", "dim", "value", "median", "stddev", "z")

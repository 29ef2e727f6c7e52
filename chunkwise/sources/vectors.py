"""Validation, deduplication and audits of landed vector rows.

Rows delivered twice are identical in every column (same ``seq``), so
"once per seq" is a plain aggregation keyed by ``seq``; re-sent ids carry a
higher ``seq`` and the latest reading wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def _finite(v):
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF))


def failure_reason(features, dims, known) -> F.Column:
    """First failing rule of a vector row, or null when it passes.

    Rows that pass are told at once; the rules that look at each value, which Spark
    interprets, run only on the others.
    """
    # Null values make the search for NaN null; infinities are the least or the greatest value.
    finite = (~F.array_contains(features, float("nan")) & (F.array_min(features) > F.lit(-INF))
              & (F.array_max(features) < F.lit(INF)))
    return (F.when(known & (F.size(features) == dims) & finite, F.lit(None).cast("string"))
            .when(~known, F.lit("unknown_dataset"))
            .when(features.isNull(), F.lit("null_features"))
            .when(F.size(features) != dims, F.lit("wrong_dimension"))
            .when(F.exists(features, lambda v: v.isNull()), F.lit("null_value"))
            .when(F.exists(features, lambda v: ~_finite(v)), F.lit("not_finite")))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Collapse rows delivered twice: one row per ``seq`` (copies are identical)."""
    cols = [c for c in rows.columns if c != "seq"]
    return rows.groupBy("seq").agg(*[F.first(c).alias(c) for c in cols])


def classify_vectors(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct rows with ``dims`` and ``reason`` (null for valid rows)."""
    cat = F.broadcast(catalog.select("dataset_id", "dims", F.lit(True).alias("_known")))
    r = distinct_rows(rows).join(cat, "dataset_id", "left")
    return r.withColumn("reason", failure_reason(
        F.col("features"), F.col("dims"), F.col("_known").isNotNull())).drop("_known")


def failure_counts(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per dataset and reason, how many rows fail validation; a row delivered twice counts once."""
    cat = F.broadcast(catalog.select("dataset_id", "dims", F.lit(True).alias("_known")))
    reason = failure_reason(F.col("features"), F.col("dims"), F.col("_known").isNotNull())
    return (rows.join(cat, "dataset_id", "left").select("dataset_id", "seq", reason.alias("reason"))
            .where(F.col("reason").isNotNull()).groupBy("dataset_id", "reason")
            .agg(F.count_distinct("seq").alias("n_rows")))


def valid_vectors(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose features are non-null, of the catalog's length and all finite."""
    cat = F.broadcast(catalog.select("dataset_id", "dims"))
    r = rows.join(cat, "dataset_id")
    return r.where(failure_reason(F.col("features"), F.col("dims"), F.lit(True)).isNull())


def dedup_points(rows: DataFrame, catalog: DataFrame, round_col: str = "round_id") -> DataFrame:
    """One valid reading per (dataset_id, round, point_id): the highest ``seq`` wins.

    The key includes the point id, so a hot dataset spreads over many tasks.
    """
    v = valid_vectors(rows, catalog)
    latest = F.max(F.struct(F.col("seq"), F.col("features"))).alias("_w")
    return (v.groupBy("dataset_id", round_col, "point_id").agg(latest)
            .select("dataset_id", F.col(round_col).cast("int").alias("round_id"), "point_id",
                    F.col("_w.seq").alias("seq"), F.col("_w.features").alias("features")))


def round_starts(rows: DataFrame) -> DataFrame:
    """Per dataset, ``array<struct<first_seq, round_id>>``: where each round first appears.

    At most (datasets x rounds) entries, independent of the number of rows.
    """
    firsts = rows.groupBy("dataset_id", "round_id").agg(F.min("seq").alias("first_seq"))
    return firsts.groupBy("dataset_id").agg(F.collect_list(
        F.struct("first_seq", "round_id")).alias("_starts"))


def with_open_round(rows: DataFrame) -> DataFrame:
    """Add ``open_round``: the largest round of the dataset among rows with seq not above this one.

    Computed without a per-dataset window (which would funnel a hot dataset
    through one task): the first seq of every round is a tiny table, joined
    back by broadcast.
    """
    starts = F.broadcast(round_starts(rows))
    r = rows.join(starts, "dataset_id", "left")
    open_round = F.array_max(F.transform(
        F.filter(F.col("_starts"), lambda e: e["first_seq"] <= F.col("seq")),
        lambda e: e["round_id"]))
    return r.withColumn("open_round", open_round.cast("int")).drop("_starts")


def ragged_row_audit(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per dataset and round: distinct rows that are valid, null, short, long or hold bad values."""
    cat = F.broadcast(catalog.select("dataset_id", "dims"))
    f, d = F.col("features"), F.col("dims")
    null_f = f.isNull()
    short = f.isNotNull() & (F.size(f) < d)
    long_ = f.isNotNull() & (F.size(f) > d)
    bad = (f.isNotNull() & (F.size(f) == d)
           & F.exists(f, lambda v: ~_finite(v)))
    # Judged first, so that no feature arrays are shuffled.
    kind = (F.when(null_f, "null").when(short, "short").when(long_, "long").when(bad, "bad")
            .otherwise("valid"))
    r = distinct_rows(rows.join(cat, "dataset_id", "left").select(
        "seq", "dataset_id", "round_id", kind.alias("kind")))

    def cnt(name):
        return F.count(F.when(F.col("kind") == name, 1)).cast("bigint")

    return (r.groupBy("dataset_id", "round_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 cnt("valid").alias("n_valid"), cnt("null").alias("n_null_features"),
                 cnt("short").alias("n_short"), cnt("long").alias("n_long"),
                 cnt("bad").alias("n_bad_value")))


def duplicate_id_audit(rows: DataFrame) -> DataFrame:
    """Ids sent more than once per dataset, with rounds and whether readings conflict.

    Readings are compared through a canonical string of the array, where null
    equals only null, NaN equals NaN and 0.0 equals -0.0.
    """
    r = distinct_rows(rows.select("seq", "dataset_id", "round_id", "point_id", "features"))
    canon = F.when(F.col("features").isNull(), F.lit("<null>")).otherwise(
        F.to_json(F.transform(F.col("features"), lambda v: F.when(
            v.isNull(), F.lit("null")).otherwise((v + F.lit(0.0)).cast("string")))))
    g = (r.groupBy("dataset_id", "point_id")
         .agg(F.count(F.lit(1)).alias("n_sends"),
              F.countDistinct("round_id").alias("n_rounds"),
              F.min("round_id").alias("first_round"), F.max("round_id").alias("last_round"),
              F.min(canon).alias("_lo"), F.max(canon).alias("_hi")))
    return g.where(F.col("n_sends") >= 2).select(
        "dataset_id", "point_id", F.col("n_sends").cast("bigint"),
        F.col("n_rounds").cast("bigint"), "first_round", "last_round",
        (F.col("_lo") != F.col("_hi")).alias("conflicting"))


def late_vector_rows(rows: DataFrame) -> DataFrame:
    """Rows that landed after a later round of their dataset had started."""
    r = with_open_round(distinct_rows(rows.select(
        "seq", "dataset_id", "round_id", "point_id", "arrived_at")))
    return r.where(F.col("open_round") > F.col("round_id")).select(
        "seq", "dataset_id", "round_id", "point_id", "arrived_at", "open_round",
        (F.col("open_round") - F.col("round_id")).cast("int").alias("lag"))

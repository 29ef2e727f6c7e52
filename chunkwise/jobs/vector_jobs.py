"""Jobs over the landed vector rows: deduplication, audits, profiles and screens.

Each job takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import DEDUP_POINTS_CTE, text_points, vector_points
from chunkwise.operators.profile import coordinate_profile, explain_outliers, screen
from chunkwise.params import Z_MAX
from chunkwise.plans.store import RunStore
from chunkwise.sources import tables
from chunkwise.sources import vectors as vec

QUANTILE_ACCURACY = 10000  # rank error of approximate quantiles: at most n / 10000
DISTINCT_RSD = 0.004  # relative standard deviation of the distinct-count sketch


def dedup_points(spark: SparkSession, root: str) -> DataFrame:
    """One valid reading per dataset, round and point id; the latest landed wins."""
    return vector_points(spark, root)


def ragged_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and round: distinct rows that are valid, null, short, long or bad."""
    return vec.ragged_row_audit(tables.vectors(spark, root), tables.datasets(spark, root))


def duplicate_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Point ids sent more than once, with their rounds and whether readings conflict."""
    return vec.duplicate_id_audit(tables.vectors(spark, root))


def validate(rows: DataFrame, catalog: DataFrame, store: RunStore) -> dict:
    """Split vector rows into a quarantine of failing rows and a clean points table."""
    classified = store.write(vec.classify_vectors(
        rows.select("seq", "dataset_id", "round_id", "point_id", "features", "arrived_at"),
        catalog), "classified")
    bad = classified.where(F.col("reason").isNotNull()).select(
        "seq", "dataset_id", "round_id", "point_id", "reason")
    good = classified.where(F.col("reason").isNull()).select(
        "seq", "dataset_id", "round_id", "point_id", "features", "arrived_at")
    return {"quarantine": store.write(bad, "quarantine"),
            "clean": store.write(good, "clean", partition_by=["dataset_id"])}


def validate_vectors_against_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Vector rows failing the catalog's dimension and value rules, with the first reason."""
    out = validate(tables.vectors(spark, root), tables.datasets(spark, root),
                   RunStore(spark, "validate"))
    return out["quarantine"]


def late_vector_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed after a later round of their dataset had started."""
    return vec.late_vector_rows(tables.vectors(spark, root))


def approx_distinct_ids_per_round(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct point ids per dataset and round, next to exact rows."""
    v = tables.vectors(spark, root).select("seq", "dataset_id", "round_id", "point_id")
    # Apart, since next to a distinct count every row would carry a sketch of its own.
    ids = v.groupBy("dataset_id", "round_id").agg(
        F.approx_count_distinct("point_id", DISTINCT_RSD).cast("bigint").alias("approx_ids"))
    rows = v.groupBy("dataset_id", "round_id").agg(F.count_distinct("seq").cast("bigint").alias("n_rows"))
    return rows.join(ids, ["dataset_id", "round_id"]).select("dataset_id", "round_id", "n_rows", "approx_ids")


def approx_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per vector dataset and coordinate."""
    pts = vector_points(spark, root)
    ex = pts.select("dataset_id", F.posexplode("features").alias("_pos", "value")).select(
        "dataset_id", (F.col("_pos") + 1).cast("int").alias("dim"), "value")
    g = ex.groupBy("dataset_id", "dim").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("_q"))
    return g.select("dataset_id", "dim", F.col("n").cast("bigint"), F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p95"))


def profile_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact median of every coordinate of every dataset."""
    pts = vector_points(spark, root).select("dataset_id", "features").unionByName(
        text_points(spark, root).select("dataset_id", "features"))
    prof = coordinate_profile(pts, ["dataset_id"], with_moments=True)
    return prof.select("dataset_id", "dim", "n", "mean", "stddev", "min", "max", "median")


def outlier_screen_by_round(spark: SparkSession, root: str) -> DataFrame:
    """The extreme-value screen applied to every round against its own statistics."""
    pts = vector_points(spark, root).select("dataset_id", "round_id", "point_id", "features")
    s = screen(pts, ["dataset_id", "round_id"], F.lit(Z_MAX))
    return s.select("dataset_id", "round_id", "point_id", "max_z", "is_outlier")


def outlier_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Every coordinate that pushed a first-chunk point over the z-score limit."""
    pts = vector_points(spark, root).where(F.col("round_id") == 1).select(
        "dataset_id", "point_id", "features")
    return explain_outliers(pts, ["dataset_id"], F.lit(Z_MAX))


# Reference SQL (DuckDB) stating what the vector jobs return -------------------------

DEDUP_POINTS_SQL = f"WITH {DEDUP_POINTS_CTE} SELECT * FROM dedup"

# Rows once per seq with the catalog dimension and their class.
DISTINCT_ROWS_CTE = """
rows AS (SELECT DISTINCT ON (seq) * FROM vectors),
classed AS (
  SELECT r.*, d.dims, d.dataset_id IS NOT NULL AS known,
    CASE WHEN r.features IS NULL THEN 'null_features'
         WHEN len(r.features) < d.dims THEN 'short'
         WHEN len(r.features) > d.dims THEN 'long'
         WHEN len(list_filter(r.features, lambda x: x IS NULL)) > 0 THEN 'null_value'
         WHEN len(list_filter(r.features, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite'
    END AS cls
  FROM rows r LEFT JOIN datasets d USING (dataset_id)
)"""

RAGGED_ROW_AUDIT_SQL = f"""WITH {DISTINCT_ROWS_CTE}
SELECT dataset_id, round_id, count(*) AS n_rows, count(*) FILTER (WHERE cls IS NULL) AS n_valid,
       count(*) FILTER (WHERE cls = 'null_features') AS n_null_features,
       count(*) FILTER (WHERE cls = 'short') AS n_short,
       count(*) FILTER (WHERE cls = 'long') AS n_long,
       count(*) FILTER (WHERE cls IN ('null_value', 'not_finite')) AS n_bad_value
FROM classed GROUP BY dataset_id, round_id"""

VALIDATE_VECTORS_AGAINST_CATALOG_SQL = f"""WITH {DISTINCT_ROWS_CTE}
SELECT seq, dataset_id, round_id, point_id,
       CASE WHEN NOT known THEN 'unknown_dataset'
            WHEN cls IN ('short', 'long') THEN 'wrong_dimension' ELSE cls END AS reason
FROM classed WHERE cls IS NOT NULL OR NOT known"""

DUPLICATE_ID_AUDIT_SQL = """WITH rows AS (SELECT DISTINCT ON (seq) * FROM vectors),
canon AS (SELECT *, CASE WHEN features IS NULL THEN '<null>' ELSE
          CAST(list_transform(features, lambda x: coalesce(CAST(x AS VARCHAR), 'null'))
               AS VARCHAR) END AS c FROM rows)
SELECT dataset_id, point_id, count(*) AS n_sends, count(DISTINCT round_id) AS n_rounds,
       min(round_id) AS first_round, max(round_id) AS last_round,
       count(DISTINCT c) > 1 AS conflicting
FROM canon GROUP BY dataset_id, point_id HAVING count(*) >= 2"""

LATE_VECTOR_ROWS_SQL = """WITH rows AS (SELECT DISTINCT ON (seq) * FROM vectors),
opened AS (SELECT *, max(round_id) OVER (PARTITION BY dataset_id ORDER BY seq
                                         ROWS UNBOUNDED PRECEDING) AS open_round FROM rows)
SELECT seq, dataset_id, round_id, point_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
       open_round, open_round - round_id AS lag
FROM opened WHERE open_round > round_id"""

def _coordinate_stats_sql(where: str, group: str) -> str:
    """Per group and coordinate: n, exact median, sample deviation, mean and extremes."""
    return f"""WITH {DEDUP_POINTS_CTE},
ex AS (SELECT {group}, point_id, features, i AS dim, features[i] AS x
       FROM dedup, range(1, len(features) + 1) t(i) {where}),
stats AS (SELECT {group}, dim, count(*) AS n, median(x) AS median, stddev_samp(x) AS stddev,
                 avg(x) AS mean, min(x) AS min, max(x) AS max
          FROM ex GROUP BY {group}, dim)"""


FEATURE_PROFILE_SQL = _coordinate_stats_sql("WHERE round_id = 1", "dataset_id") + """
SELECT dataset_id, dim, n, median, stddev FROM stats"""


def _screen_sql(where: str, group: str) -> str:
    keys = ", ".join(f"e.{c.strip()}" for c in group.split(","))
    join = " AND ".join(f"e.{c.strip()} = s.{c.strip()}" for c in group.split(","))
    return _coordinate_stats_sql(where, group) + f""",
z AS (SELECT {keys}, e.point_id, e.dim, e.x, s.median, s.stddev,
             abs(e.x - s.median) / greatest(0.00001, coalesce(s.stddev, 0.0)) AS z
      FROM ex e JOIN stats s ON {join} AND e.dim = s.dim)"""


FLAG_OUTLIERS_SQL = _screen_sql("WHERE round_id = 1", "dataset_id") + """
SELECT dataset_id, point_id, max(z) AS max_z, max(z) > 10 AS is_outlier
FROM z GROUP BY dataset_id, point_id"""

OUTLIER_SCREEN_BY_ROUND_SQL = _screen_sql("", "dataset_id, round_id") + """
SELECT dataset_id, round_id, point_id, max(z) AS max_z, max(z) > 10 AS is_outlier
FROM z GROUP BY dataset_id, round_id, point_id"""

OUTLIER_EXPLANATIONS_SQL = _screen_sql("WHERE round_id = 1", "dataset_id") + """
SELECT dataset_id, point_id, dim, x AS value, median, stddev, z FROM z WHERE z > 10"""

SAMPLE_SPLIT_SQL = f"""WITH flags AS ({FLAG_OUTLIERS_SQL}),
h AS (SELECT dataset_id, point_id,
             CAST(('0x' || substr(md5('42:' || point_id), 1, 8)) AS BIGINT) AS hash
      FROM flags WHERE NOT is_outlier)
SELECT dataset_id, point_id, hash, hash < 0.2 * 4294967296 AS in_sample FROM h"""

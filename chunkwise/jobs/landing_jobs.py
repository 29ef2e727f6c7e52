"""Jobs over the landing folders of text datasets: listing, parsing, validation, ingest.

Each job takes ``(spark, root)`` and returns a DataFrame.  The file listing
and the lines come from the ``chunk_files`` and ``point_lines`` tables; a
real folder can be scanned into the same shapes with
:func:`chunkwise.sources.landing.scan_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.plans.store import RunStore
from chunkwise.sources import landing, tables


def _inputs(spark: SparkSession, root: str):
    return (tables.chunk_files(spark, root), tables.point_lines(spark, root),
            tables.datasets(spark, root))


def read_points(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of the readable files as id, coordinates and a good flag."""
    return landing.read_points(*_inputs(spark, root))


def assign_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Rounds of each text dataset's data files: by chunk folder and file by file in path order."""
    return landing.assign_rounds(tables.chunk_files(spark, root)).select(
        "file_id", "dataset_id", "path", F.col("chunk_round").cast("int"), "file_round")


def infer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Each file's dimension from its first line, the catalog's, and lines that disagree."""
    return landing.infer_dimension(*_inputs(spark, root))


def file_listing_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file classified: readable, empty, nested, extension and chunk round."""
    return landing.file_listing(tables.chunk_files(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines that cannot become a point, with the first reason.

    Returns the quarantine table that ingestion writes next to the points table.
    """
    return ingest(*_inputs(spark, root), RunStore(spark, "ingest"))["quarantine"]


def stream_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """Data files in file-stream order, flagging those that land after later chunks."""
    return landing.arrival_order(tables.chunk_files(spark, root)).select(
        "file_id", "dataset_id", F.col("chunk_round").cast("int"), "arrival_rank", "late")


def ingest(files: DataFrame, lines: DataFrame, catalog: DataFrame, store: RunStore) -> dict:
    """Parse the landing files once and write the points, the quarantine and per-file counts.

    The points table is partitioned by dataset and round, so later jobs read
    only the slices they need; the quarantine table sits next to it.
    """
    parsed = store.write(landing.parsed_lines(files, lines, catalog), "parsed")
    points = parsed.where(F.col("good")).select(
        "dataset_id", F.col("round_id").cast("int").alias("round_id"), "file_id", "line_no",
        "point_id", "features")
    quarantine = parsed.where(~F.col("good")).select(
        "file_id", "line_no", "dataset_id", "line", "reason")
    counts = landing.line_counts(files, lines, catalog)
    return {
        "points": store.write(points, "points", partition_by=["dataset_id", "round_id"]),
        "quarantine": store.write(quarantine, "quarantine"),
        "file_counts": store.write(counts, "file_counts"),
    }


def ingest_point_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed points of every good landing line, written partitioned by dataset and round."""
    out = ingest(*_inputs(spark, root), RunStore(spark, "ingest"))
    return out["points"].select(F.col("dataset_id").cast("bigint"),
                                F.col("round_id").cast("int"), "file_id", "line_no",
                                "point_id", "features")


# Reference SQL (DuckDB) stating what the landing jobs return ------------------------

# Readable files with their chunk round; lines cleaned and parsed against the catalog.
PARSED_LINES_CTE = r"""
files AS (
  SELECT file_id, dataset_id, path, regexp_extract(path, '[^/]*$') AS name,
         TRY_CAST(NULLIF(regexp_extract(path, '(^|/)chunk_([0-9]+)/', 2), '') AS INTEGER)
             AS chunk_round
  FROM chunk_files
),
readable AS (SELECT * FROM files WHERE NOT (name LIKE '\_%' ESCAPE '\' OR name LIKE '.%')),
cleaned AS (
  SELECT l.file_id, l.line_no, l.line, f.dataset_id, f.path, f.chunk_round, d.dims,
         regexp_replace(regexp_replace(l.line, '^' || chr(65279), ''),
                        '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS c
  FROM point_lines l JOIN readable f USING (file_id) LEFT JOIN datasets d USING (dataset_id)
),
fields AS (
  SELECT *, string_split(c, ',') AS fs FROM cleaned WHERE c <> ''
),
parsed AS (
  SELECT *, fs[1] AS point_id, len(fs) - 1 AS width,
         list_transform(fs[2:], lambda v: regexp_replace(v, '^[ \t]+|[ \t]+$', '', 'g')) AS vals
  FROM fields
),
judged AS (
  SELECT *,
    len(list_filter(vals, lambda v: NOT regexp_full_match(v,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS all_decimal,
    len(list_filter(vals, lambda v: NOT (regexp_full_match(v,
        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        OR regexp_full_match(lower(v), '[+-]?(nan|inf|infinity)')))) = 0 AS all_known
  FROM parsed
),
lines AS (
  SELECT *, (width >= 1 AND all_decimal AND width = dims) AS good,
    CASE WHEN width < 1 THEN 'no_fields' WHEN NOT all_known THEN 'bad_number'
         WHEN NOT all_decimal THEN 'not_finite' WHEN width <> dims THEN 'wrong_dimension'
    END AS reason
  FROM judged
)"""

READ_POINTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_id, line_no, dataset_id, point_id,
       CASE WHEN good THEN list_transform(vals, lambda v: CAST(v AS DOUBLE)) END AS features,
       good
FROM lines"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_id, line_no, dataset_id, line, reason FROM lines WHERE NOT good"""

INGEST_POINT_FILES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT dataset_id, chunk_round AS round_id, file_id, line_no, point_id,
       list_transform(vals, lambda v: CAST(v AS DOUBLE)) AS features
FROM lines WHERE good"""

INFER_DIMENSION_SQL = f"""WITH {PARSED_LINES_CTE},
firsts AS (SELECT file_id, arg_min(width, line_no) AS first_dim FROM lines GROUP BY file_id)
SELECT l.file_id, l.dataset_id, f.first_dim, d.dims AS catalog_dims, count(*) AS n_lines,
       count(*) FILTER (WHERE l.width <> f.first_dim) AS n_ragged
FROM lines l JOIN firsts f USING (file_id) LEFT JOIN datasets d USING (dataset_id)
GROUP BY l.file_id, l.dataset_id, f.first_dim, d.dims"""

FILE_LISTING_ROUNDS_SQL = r"""
SELECT file_id, dataset_id, regexp_extract(path, '[^/]*$') AS name,
       TRY_CAST(NULLIF(regexp_extract(path, '(^|/)chunk_([0-9]+)/', 2), '') AS INTEGER)
           AS round_id,
       NOT (regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\'
            OR regexp_extract(path, '[^/]*$') LIKE '.%') AS readable,
       size_bytes = 0 AS is_empty,
       regexp_matches(path, '(^|/)chunk_[0-9]+/[^/]+/') AS nested,
       lower(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+\.([^.]*)$', 1)) AS extension
FROM chunk_files"""

DATA_FILES_CTE = r"""
data_files AS (
  SELECT file_id, dataset_id, path, modified_at,
         TRY_CAST(NULLIF(regexp_extract(path, '(^|/)chunk_([0-9]+)/', 2), '') AS INTEGER)
             AS chunk_round
  FROM chunk_files
  WHERE size_bytes > 0 AND NOT (regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\'
                                OR regexp_extract(path, '[^/]*$') LIKE '.%')
)"""

ASSIGN_ROUNDS_SQL = f"""WITH {DATA_FILES_CTE}
SELECT file_id, dataset_id, path, chunk_round,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY CAST(path AS BLOB)) AS INTEGER)
           AS file_round
FROM data_files"""

STREAM_ARRIVAL_ORDER_SQL = f"""WITH {DATA_FILES_CTE}
SELECT a.file_id, a.dataset_id, a.chunk_round,
       CAST(row_number() OVER (PARTITION BY a.dataset_id
                               ORDER BY a.modified_at, CAST(a.path AS BLOB)) AS INTEGER)
           AS arrival_rank,
       EXISTS (SELECT 1 FROM data_files b WHERE b.dataset_id = a.dataset_id
               AND b.chunk_round > a.chunk_round AND b.modified_at < a.modified_at) AS late
FROM data_files a"""

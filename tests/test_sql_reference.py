"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from chunkwise.jobs import clustering, landing_jobs, saved_model, vector_jobs

TABLES = ["datasets", "run_configs", "cluster_models", "chunk_files", "point_lines", "vectors",
          "point_truth"]

CASES = {
    "latest_model_snapshot": (saved_model.latest_model_snapshot,
                              saved_model.LATEST_MODEL_SNAPSHOT_SQL),
    "cluster_moments": (saved_model.cluster_moments, saved_model.CLUSTER_MOMENTS_SQL),
    "euclidean_distances": (saved_model.euclidean_distances,
                            saved_model.EUCLIDEAN_DISTANCES_SQL),
    "manhattan_distances": (saved_model.manhattan_distances,
                            saved_model.MANHATTAN_DISTANCES_SQL),
    "mahalanobis_distances": (saved_model.mahalanobis_distances,
                              saved_model.MAHALANOBIS_DISTANCES_SQL),
    "nearest_center": (saved_model.nearest_center, saved_model.NEAREST_CENTER_SQL),
    "center_separation": (saved_model.center_separation, saved_model.CENTER_SEPARATION_SQL),
    "nearest_summary_margin": (saved_model.nearest_summary_margin,
                               saved_model.NEAREST_SUMMARY_MARGIN_SQL),
    "score_with_saved_model": (saved_model.score_with_saved_model,
                               saved_model.SCORE_WITH_SAVED_MODEL_SQL),
    "summarize_clusters": (saved_model.summarize_clusters, saved_model.SUMMARIZE_CLUSTERS_SQL),
    "cluster_radius_report": (saved_model.cluster_radius_report,
                              saved_model.CLUSTER_RADIUS_REPORT_SQL),
    "model_version_drift": (saved_model.model_version_drift,
                            saved_model.MODEL_VERSION_DRIFT_SQL),
    "round_drift_monitor": (saved_model.round_drift_monitor,
                            saved_model.ROUND_DRIFT_MONITOR_SQL),
    "read_points": (landing_jobs.read_points, landing_jobs.READ_POINTS_SQL),
    "quarantine_bad_lines": (landing_jobs.quarantine_bad_lines,
                             landing_jobs.QUARANTINE_BAD_LINES_SQL),
    "ingest_point_files": (landing_jobs.ingest_point_files, landing_jobs.INGEST_POINT_FILES_SQL),
    "infer_dimension": (landing_jobs.infer_dimension, landing_jobs.INFER_DIMENSION_SQL),
    "file_listing_rounds": (landing_jobs.file_listing_rounds,
                            landing_jobs.FILE_LISTING_ROUNDS_SQL),
    "assign_rounds": (landing_jobs.assign_rounds, landing_jobs.ASSIGN_ROUNDS_SQL),
    "stream_arrival_order": (landing_jobs.stream_arrival_order,
                             landing_jobs.STREAM_ARRIVAL_ORDER_SQL),
    "dedup_points": (vector_jobs.dedup_points, vector_jobs.DEDUP_POINTS_SQL),
    "ragged_row_audit": (vector_jobs.ragged_row_audit, vector_jobs.RAGGED_ROW_AUDIT_SQL),
    "validate_vectors_against_catalog": (vector_jobs.validate_vectors_against_catalog,
                                         vector_jobs.VALIDATE_VECTORS_AGAINST_CATALOG_SQL),
    "duplicate_id_audit": (vector_jobs.duplicate_id_audit, vector_jobs.DUPLICATE_ID_AUDIT_SQL),
    "late_vector_rows": (vector_jobs.late_vector_rows, vector_jobs.LATE_VECTOR_ROWS_SQL),
    "feature_profile": (clustering.feature_profile, vector_jobs.FEATURE_PROFILE_SQL),
    "flag_outliers": (clustering.flag_outliers, vector_jobs.FLAG_OUTLIERS_SQL),
    "outlier_screen_by_round": (vector_jobs.outlier_screen_by_round,
                                vector_jobs.OUTLIER_SCREEN_BY_ROUND_SQL),
    "outlier_explanations": (vector_jobs.outlier_explanations,
                             vector_jobs.OUTLIER_EXPLANATIONS_SQL),
    "sample_split": (clustering.sample_split, vector_jobs.SAMPLE_SPLIT_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, tables_dir, name):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=sort_key)
    rel = duck.sql(sql)
    idx = [rel.columns.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=sort_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not close(a, b)]
    assert not bad, bad[:3]

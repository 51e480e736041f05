"""Jobs over source files and snapshots: CSV ingest, fingerprints, builds, audits, loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.operators.prepare import PREPARED_MATERIAL_COLUMNS
from kurikat.plans import build as B
from kurikat.session import scratch_path
from kurikat.sources import snapshot as snap
from kurikat.sources.csv import read_material_csv, read_standard_csv
from kurikat.sources.files import fingerprint
from kurikat.sources.tables import material_exports, snapshot_files, snapshot_manifests, standard_exports


def csv_ingest(spark: SparkSession, material_paths: Sequence[str]) -> DataFrame:
    return read_material_csv(spark, list(material_paths))


def standards_csv_ingest(spark: SparkSession, standard_paths: Sequence[str]) -> DataFrame:
    return read_standard_csv(spark, list(standard_paths)).drop("file")


def source_fingerprint(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    return fingerprint(spark, paths)


def catalog_build(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Build a snapshot from the landed tables (their Parquet files are the fingerprinted sources)."""
    root = snapshot_root or scratch_path(spark, "snapshots")
    sources = [f"{tables_dir.rstrip('/')}/material_exports.parquet", f"{tables_dir.rstrip('/')}/standard_exports.parquet"]
    summary, _ = B.build_catalog(
        spark, material_exports(spark, tables_dir), standard_exports(spark, tables_dir), root, sources,
        "material_exports", "standard_exports",
    )
    return summary


def snapshot_write(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Write the prepared tables as a new snapshot build; one row per table written."""
    return catalog_build(spark, tables_dir, snapshot_root).select("output", "rows", "columns")


def catalog_build_csv(spark: SparkSession, material_paths, standard_paths, snapshot_root: str) -> DataFrame:
    summary, _ = B.build_catalog_from_csv(spark, material_paths, standard_paths, snapshot_root)
    return summary


def snapshot_manifest(spark: SparkSession, material_paths, standard_paths, snapshot_root: str) -> DataFrame:
    """Build a snapshot from CSV sources and return its committed manifest, parsed."""
    _, build_dir = B.build_catalog_from_csv(spark, material_paths, standard_paths, snapshot_root)
    manifests = snap.read_manifests(spark, snapshot_root).filter(
        F.col("snapshot_dir") == snap.normalize_path(F.lit(build_dir))
    )
    return snap.parse_manifest(manifests)


def snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.audit_manifests(snapshot_manifests(spark, tables_dir), snapshot_files(spark, tables_dir))


def snapshot_load(spark: SparkSession, snapshot_root: str | None, material_paths=None, standard_paths=None) -> DataFrame:
    materials, _ = B.load_catalog(spark, snapshot_root, material_paths, standard_paths)
    return materials.select(*PREPARED_MATERIAL_COLUMNS)


def snapshot_refresh(spark: SparkSession, material_paths, standard_paths, snapshot_root: str) -> DataFrame:
    return B.refresh_snapshot(spark, material_paths, standard_paths, snapshot_root)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SNAPSHOT_AUDIT_SQL = """
WITH m AS (
  SELECT build_id, snapshot_dir, manifest,
         json_valid(manifest) AND json_type(manifest) = 'OBJECT' AS is_object
  FROM snapshot_manifests),
h AS (
  SELECT *, is_object
            AND coalesce(json_type(manifest, '$.schema_version') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false)
            AND CAST(json_extract(manifest, '$.schema_version') AS DOUBLE) = 1 AS head_ok
  FROM m WHERE is_object
  UNION ALL
  SELECT *, false AS head_ok FROM m WHERE NOT is_object),
e AS (SELECT h.*, v.name FROM h, (VALUES ('materials.parquet'), ('standards.parquet')) v(name)),
c AS (
  SELECT e.build_id,
         CASE WHEN NOT e.head_ok THEN false
              ELSE coalesce(json_type(e.manifest, '$.outputs."' || e.name || '".size') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false)
                   AND coalesce(CAST(json_extract(e.manifest, '$.outputs."' || e.name || '".size') AS DOUBLE) = f.size_bytes, false)
         END AS ok
  FROM e LEFT JOIN snapshot_files f ON f.path = e.snapshot_dir || '/' || e.name)
SELECT build_id, bool_and(ok) AS valid FROM c GROUP BY build_id
"""

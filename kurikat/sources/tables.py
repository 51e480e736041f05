"""Reading the landed tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurikat.session import spread

MATERIAL_EXPORTS = "material_exports"
EDITORIAL_EXPORTS = "editorial_exports"
STANDARD_EXPORTS = "standard_exports"
CATALOG_SEARCHES = "catalog_searches"
SNAPSHOT_MANIFESTS = "snapshot_manifests"
SNAPSHOT_FILES = "snapshot_files"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def material_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The materials export, spread over the cluster when it arrives as too few file splits
    (every job on it does per-row text work)."""
    return spread(read_table(spark, base_dir, MATERIAL_EXPORTS))


def editorial_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The editors' materials that are to join the catalog; columns as in the materials export."""
    return spread(read_table(spark, base_dir, EDITORIAL_EXPORTS))


def standard_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STANDARD_EXPORTS)


def catalog_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOG_SEARCHES)


def snapshot_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SNAPSHOT_MANIFESTS)


def snapshot_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SNAPSHOT_FILES)

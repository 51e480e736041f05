"""End-to-end catalog builds: exports -> prepared tables -> snapshot with a manifest; loading
the catalog back, and refreshing a snapshot only when its sources changed.

Order of a build: check required columns of both exports, prepare and write materials, read
them back (the folding UDF runs once), merge and write standards from the written materials,
compute link totals, fingerprint the sources, then commit the manifest last.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kurikat.operators.prepare import PREPARED_MATERIAL_COLUMNS, REQUIRED_MATERIAL_COLUMNS, check_columns, prepare_materials
from kurikat.operators.taxonomy import REQUIRED_STANDARD_COLUMNS, link_totals, prepare_standards
from kurikat.sources import snapshot as snap
from kurikat.sources.csv import read_material_csv, read_standard_csv, with_export_order
from kurikat.sources.files import fingerprint

SUMMARY_SCHEMA = (
    "output string, rows bigint, columns array<string>, linked_standard_references bigint, unique_linked_standards bigint"
)


def source_fingerprints(spark: SparkSession, paths: Sequence[str]) -> list[dict]:
    """name, size and sha256 per source file (one row per file: metadata, collected).

    Files are named by themselves, or from their common folder on where two have the same name."""
    if not paths:
        return []
    rows = fingerprint(spark, list(paths)).select("path", "size", "sha256").collect()
    names = [os.path.basename(r.path) for r in rows]
    if len(set(names)) < len(names):
        common = os.path.commonpath([r.path for r in rows])
        names = [os.path.relpath(r.path, common) for r in rows]
    return sorted(({"name": n, "size": r.size, "sha256": r.sha256} for n, r in zip(names, rows)), key=lambda d: d["name"])


def build_catalog(
    spark: SparkSession,
    materials_raw: DataFrame,
    standards_raw: DataFrame,
    snapshot_root: str,
    source_paths: Sequence[str] = (),
    materials_source: str = "materials",
    standards_source: str = "standards",
) -> tuple[DataFrame, str]:
    """Build and commit one snapshot under ``snapshot_root``; returns (summary rows, build dir)."""
    check_columns(materials_raw, REQUIRED_MATERIAL_COLUMNS, materials_source)
    check_columns(standards_raw, REQUIRED_STANDARD_COLUMNS, standards_source)
    build_dir = snap.new_build_dir(snapshot_root)
    snap.write_table(prepare_materials(materials_raw, source=materials_source), f"{build_dir}/{snap.MATERIALS_OUTPUT}")
    materials = spark.read.parquet(f"{build_dir}/{snap.MATERIALS_OUTPUT}")
    snap.write_table(prepare_standards(standards_raw, materials), f"{build_dir}/{snap.STANDARDS_OUTPUT}")
    totals = link_totals(materials).collect()[0]
    outputs = {o: snap.output_summary(spark, build_dir, o) for o in snap.OUTPUTS}
    sources = source_fingerprints(spark, source_paths)
    document = snap.manifest_document(
        sources, outputs, int(totals.linked_standard_references), int(totals.unique_linked_standards)
    )
    snap.write_manifest(spark, build_dir, document)
    summary = [
        (o, info["rows"], info["columns"], int(totals.linked_standard_references), int(totals.unique_linked_standards))
        for o, info in outputs.items()
    ]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA), build_dir


def csv_exports(spark: SparkSession, material_paths: Sequence[str], standard_paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Read both CSV exports; export order (file, line) takes the place of row_id."""
    materials = with_export_order(read_material_csv(spark, list(material_paths)))
    standards = with_export_order(read_standard_csv(spark, list(standard_paths)))
    return materials, standards


def build_catalog_from_csv(
    spark: SparkSession, material_paths: Sequence[str], standard_paths: Sequence[str], snapshot_root: str
) -> tuple[DataFrame, str]:
    materials, standards = csv_exports(spark, material_paths, standard_paths)
    return build_catalog(
        spark, materials, standards, snapshot_root, list(material_paths) + list(standard_paths), "materials CSV", "standards CSV"
    )


def load_catalog(
    spark: SparkSession,
    snapshot_root: str | None,
    material_paths: Sequence[str] | None = None,
    standard_paths: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The prepared (materials, standards): from the newest valid snapshot, else prepared from
    the CSV exports without writing, else an error naming both failures."""
    problems = []
    try:
        current = snap.current_build(spark, snapshot_root)
    except Exception as exc:  # an unreadable snapshot root counts as no snapshot
        current, problems = None, [f"snapshot: {exc}"]
    if current:
        d = current["snapshot_dir"]
        return spark.read.parquet(f"{d}/{snap.MATERIALS_OUTPUT}"), spark.read.parquet(f"{d}/{snap.STANDARDS_OUTPUT}")
    problems.append(f"no valid snapshot under {snapshot_root}")
    if material_paths and standard_paths:
        try:
            materials_raw, standards_raw = csv_exports(spark, material_paths, standard_paths)
            materials = prepare_materials(materials_raw, source="materials CSV").select(*PREPARED_MATERIAL_COLUMNS)
            return materials, prepare_standards(standards_raw, materials)
        except Exception as exc:
            problems.append(f"CSV exports: {exc}")
    else:
        problems.append("no CSV exports given")
    raise RuntimeError("cannot load the catalog: " + "; ".join(problems))


def refresh_snapshot(
    spark: SparkSession, material_paths: Sequence[str], standard_paths: Sequence[str], snapshot_root: str
) -> DataFrame:
    """Rebuild only when the sources differ from those of the newest valid snapshot.

    Returns one row (rebuilt, reason). Safe to stop and rerun at any point: a stopped build has
    no committed manifest, so the next run audits it as absent and builds again.
    """
    sources = source_fingerprints(spark, list(material_paths) + list(standard_paths))
    current = snap.current_build(spark, snapshot_root)
    wanted = {s["name"]: {"sha256": s["sha256"], "size": s["size"]} for s in sources}
    if current is None:
        reason = "no valid snapshot"
    elif current["manifest"].get("sources") != wanted:
        reason = f"sources changed since build {current['build_id']}"
    else:
        return spark.createDataFrame([(False, f"up to date with build {current['build_id']}")], "rebuilt boolean, reason string")
    _, build_dir = build_catalog_from_csv(spark, material_paths, standard_paths, snapshot_root)
    return spark.createDataFrame([(True, f"{reason}; built {build_dir.rsplit('/', 1)[-1]}")], "rebuilt boolean, reason string")

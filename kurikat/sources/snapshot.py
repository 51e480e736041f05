"""Catalog snapshots: versioned build directories, manifests and their audit.

Layout under a snapshot root::

    <root>/<build>/materials.parquet/   prepared materials (zstd Parquet)
    <root>/<build>/standards.parquet/   prepared standards
    <root>/<build>/manifest.json/       one JSON document, written last

``<build>`` is a fresh, sortable directory per build (16 hex digits of the build time in
nanoseconds). A build never touches an earlier one: its outputs go to its own directory and
its manifest is committed only after both outputs exist, so a stopped build leaves no valid
manifest, and readers take the newest build whose manifest audits valid. Nothing is deleted;
retiring old builds is a retention decision left to the operator.

The audit is type-exact: the manifest is parsed as a VARIANT, so a size written as a string,
a truncated document or a JSON array is invalid, never an error.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.sources.files import list_files

SCHEMA_VERSION = 1
MATERIALS_OUTPUT = "materials.parquet"
STANDARDS_OUTPUT = "standards.parquet"
OUTPUTS = (MATERIALS_OUTPUT, STANDARDS_OUTPUT)
MANIFEST_NAME = "manifest.json"
MANIFEST_SCHEMA = (
    "schema_version INT, "
    "sources MAP<STRING, STRUCT<sha256: STRING, size: BIGINT>>, "
    "outputs MAP<STRING, STRUCT<rows: BIGINT, columns: ARRAY<STRING>, size: BIGINT>>, "
    "linked_standard_references BIGINT, unique_linked_standards BIGINT, size_reduction DOUBLE"
)
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def normalize_path(c) -> Column:
    """Local paths may come back as ``file:/x`` or ``file:///x``; compare them as ``/x``."""
    return F.regexp_replace(c, r"^file:/+", "/")


# ---------------------------------------------------------------- audit


def _json_number(v: Column, path: str) -> tuple[Column, Column]:
    """(is a JSON number, its value as decimal) at ``path`` of a variant."""
    t = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.coalesce(t.rlike(_NUMERIC_TYPE), F.lit(False)), F.try_variant_get(v, path, "decimal(38,6)")


def audit_manifests(manifests: DataFrame, files: DataFrame, outputs: Sequence[str] = OUTPUTS) -> DataFrame:
    """One row per build: ``valid`` when its manifest is a JSON object of schema version 1 whose
    outputs list every expected output with a numeric size equal to the file found at
    ``snapshot_dir/<output>``. Inputs: (build_id, snapshot_dir, manifest) and (path, size_bytes).
    """
    v = F.try_parse_json(F.col("manifest"))
    # The parser passes over text behind a document. Text that is valid both inside an array and
    # inside an object has none.
    alone = [F.try_parse_json(F.concat(F.lit(a), F.col("manifest"), F.lit(z))).isNotNull() for a, z in (("[", "]"), ('{"m":', "}"))]
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & alone[0] & alone[1]
    version_numeric, version = _json_number(v, "$.schema_version")
    header = manifests.select(
        "build_id", "snapshot_dir", v.alias("_v"), (is_object & version_numeric & (version == SCHEMA_VERSION)).alias("_head_ok")
    )
    expected = header.select(
        "build_id", "snapshot_dir", "_v", "_head_ok", F.explode(F.array(*[F.lit(o) for o in outputs])).alias("_output")
    )
    checks = expected.select(
        "build_id",
        "_head_ok",
        normalize_path(F.concat(F.col("snapshot_dir"), F.lit("/"), F.col("_output"))).alias("_path"),
        *_entry_size(F.col("_v"), [(o, F.col("_output") == o) for o in outputs]),
    )
    found = files.select(normalize_path(F.col("path")).alias("_path"), F.col("size_bytes"))
    joined = checks.join(found, "_path", "left")
    entry_ok = F.coalesce(joined["_size_numeric"] & (joined["_size"] == joined["size_bytes"]), F.lit(False))
    return joined.groupBy("build_id").agg(
        F.coalesce(F.bool_and(F.col("_head_ok") & entry_ok), F.lit(False)).alias("valid")
    )


def _entry_size(v: Column, cases: list[tuple[str, Column]]) -> list[Column]:
    numeric = F.lit(False)
    value = F.lit(None).cast("decimal(38,6)")
    for name, when in reversed(cases):
        is_num, val = _json_number(v, f"$.outputs['{name}'].size")
        numeric = F.when(when, is_num).otherwise(numeric)
        value = F.when(when, val).otherwise(value)
    return [numeric.alias("_size_numeric"), value.alias("_size")]


# ---------------------------------------------------------------- our own snapshots


def new_build_dir(root: str) -> str:
    return f"{root.rstrip('/')}/{time.time_ns():016x}"


def write_table(df: DataFrame, path: str) -> None:
    """Write one output into a fresh directory (an existing path is an error, never replaced)."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def output_summary(spark: SparkSession, build_dir: str, output: str) -> dict:
    path = f"{build_dir}/{output}"
    written = spark.read.parquet(path)
    size = list_files(spark, path).agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).collect()[0][0]
    return {"rows": written.count(), "columns": written.columns, "size": int(size)}


def write_manifest(spark: SparkSession, build_dir: str, document: dict) -> None:
    """Commit the manifest as the last step of a build (one compact JSON line)."""
    text = json.dumps(document, ensure_ascii=False)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{build_dir}/{MANIFEST_NAME}"
    )


def manifest_document(
    sources: list[dict], outputs: dict[str, dict], references: int, unique: int
) -> dict:
    source_bytes = sum(s["size"] for s in sources)
    output_bytes = sum(o["size"] for o in outputs.values())
    return {
        "schema_version": SCHEMA_VERSION,
        "sources": {s["name"]: {"sha256": s["sha256"], "size": s["size"]} for s in sources},
        "outputs": outputs,
        "linked_standard_references": references,
        "unique_linked_standards": unique,
        "size_reduction": (1.0 - output_bytes / source_bytes) if source_bytes else None,
    }


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """(build_id, snapshot_dir, manifest) of every build under ``root`` that has a manifest."""
    try:
        text = spark.read.option("wholetext", True).text(f"{root.rstrip('/')}/*/{MANIFEST_NAME}")
    except AnalysisException:
        return spark.createDataFrame([], "build_id string, snapshot_dir string, manifest string")
    path = normalize_path(F.col("_metadata.file_path"))
    build_dir = F.regexp_extract(path, rf"^(.*)/{MANIFEST_NAME}/[^/]+$", 1)
    return text.select(
        F.element_at(F.split(build_dir, "/"), -1).alias("build_id"),
        build_dir.alias("snapshot_dir"),
        F.col("value").alias("manifest"),
    )


def output_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, size_bytes) of every output directory under ``root``: the sum of its data files."""
    try:
        files = list_files(spark, root)
    except AnalysisException:
        return spark.createDataFrame([], "path string, size_bytes long")
    path = normalize_path(F.col("path"))
    return (
        files.select(F.regexp_extract(path, r"^(.*)/[^/]+$", 1).alias("path"), "size_bytes")
        .groupBy("path")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )


def audit_root(spark: SparkSession, root: str) -> DataFrame:
    """build_id, snapshot_dir, manifest and valid for every build under ``root``."""
    manifests = read_manifests(spark, root)
    verdicts = audit_manifests(manifests, output_files(spark, root))
    return manifests.join(verdicts, "build_id", "left").withColumn("valid", F.coalesce("valid", F.lit(False)))


def current_build(spark: SparkSession, root: str | None) -> dict | None:
    """The newest valid build under ``root`` as {build_id, snapshot_dir, manifest}, else None."""
    if not root:
        return None
    rows = (
        audit_root(spark, root)
        .filter("valid")
        .orderBy(F.col("build_id").desc())
        .limit(1)
        .select("build_id", "snapshot_dir", "manifest")
        .collect()
    )
    if not rows:
        return None
    r = rows[0]
    return {"build_id": r.build_id, "snapshot_dir": r.snapshot_dir, "manifest": json.loads(r.manifest)}


def parse_manifest(manifests: DataFrame) -> DataFrame:
    """The manifest text parsed into its typed columns."""
    return manifests.select(F.from_json("manifest", MANIFEST_SCHEMA).alias("m")).select("m.*")

"""Summary and relationship jobs over the links between materials and standards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurikat.jobs.common import prepared_materials, prepared_standards
from kurikat.operators import course as C
from kurikat.operators import graph as G
from kurikat.operators import related as R
from kurikat.operators import sketches as K
from kurikat.operators.prepare import prepare_materials
from kurikat.operators.reports import CONTENT_COLUMNS, content_digest
from kurikat.sources.tables import material_exports


def link_totals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.link_totals_approx(prepared_materials(spark, tables_dir))


def top_linked_standards(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return K.top_linked_standards(prepared_materials(spark, tables_dir), k)


def top_linked_standards_approx(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    return K.top_linked_standards_approx(prepared_materials(spark, tables_dir), phi, eps)


def links_per_material_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.links_per_material_quantiles(prepared_materials(spark, tables_dir))


def standard_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.cooccurrence(prepared_materials(spark, tables_dir))


def standard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.connected_groups(prepared_materials(spark, tables_dir))


def related_materials(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    raw = material_exports(spark, tables_dir).withColumn("content", content_digest(CONTENT_COLUMNS))
    return R.related_materials(prepare_materials(raw, source="material_exports", keep=["content"]), k)


def curriculum_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.curriculum_plan(prepared_materials(spark, tables_dir), prepared_standards(spark, tables_dir))

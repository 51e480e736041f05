"""Jobs that prepare, decode or format the material export, column group by column group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurikat.functions import display as D
from kurikat.functions.lists import decode_list, split_keywords
from kurikat.jobs.common import prepared_materials
from kurikat.jobs.sql_text import WS, strip_sql
from kurikat.operators import prepare as P
from kurikat.session import written
from kurikat.sources.tables import material_exports


def materials_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the prepared materials table and returns it as written."""
    return written(spark, prepared_materials(spark, tables_dir), "materials")


def materials_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.project_materials(material_exports(spark, tables_dir))


def list_column_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.decode_list_columns(material_exports(spark, tables_dir))


def keyword_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.keyword_lists(material_exports(spark, tables_dir))


def materials_search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.materials_search_text(material_exports(spark, tables_dir))


def list_cell_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.list_cell_fallbacks(material_exports(spark, tables_dir))


def description_snippet(spark: SparkSession, tables_dir: str, limit: int = 280) -> DataFrame:
    return material_exports(spark, tables_dir).select("row_id", D.snippet("description", limit).alias("snippet"))


def cycle_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_exports(spark, tables_dir).select("row_id", D.cycle_label(decode_list("cyklus")).alias("cycle_label"))


def type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_exports(spark, tables_dir).select(
        "row_id", D.type_label("resource_type").alias("type_label"), D.type_icon("resource_type").alias("type_icon")
    )


def keyword_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_exports(spark, tables_dir).select(
        "row_id", D.keyword_preview(split_keywords("keywords")).alias("keyword_preview")
    )


def link_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_exports(spark, tables_dir).select("row_id", D.clean_link("link").alias("link"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MATERIALS_PROJECT_SQL = """
SELECT row_id, coalesce(link, '') AS link, coalesce(resource_title, '') AS resource_title,
       coalesce(description, '') AS description, coalesce(subject, '') AS subject,
       coalesce(resource_type, '') AS resource_type
FROM material_exports
"""

LINK_CLEANUP_SQL = f"""
SELECT row_id, CASE WHEN s IS NULL OR s = '' OR lower(s) = 'nan' THEN NULL ELSE s END AS link
FROM (SELECT row_id, {strip_sql('link')} AS s FROM material_exports)
"""

DESCRIPTION_SNIPPET_SQL = f"""
WITH t AS (
  SELECT row_id,
         CASE WHEN description IS NULL THEN ''
              ELSE {strip_sql(f"regexp_replace(description, '{WS}+', ' ', 'g')")} END AS s
  FROM material_exports)
SELECT row_id,
       CASE WHEN length(s) <= 280 THEN s
            ELSE regexp_replace(substring(s, 1, 279), ' [^ ]*$', '') || '…' END AS snippet
FROM t
"""

KEYWORD_PREVIEW_SQL = f"""
WITH t AS (
  SELECT row_id,
         list_filter(list_transform(string_split(coalesce(keywords, ''), ','), lambda x: {strip_sql('x')}),
                     lambda x: x <> '') AS k
  FROM material_exports)
SELECT row_id,
       array_to_string(list_slice(k, 1, 6), ' · ') || CASE WHEN len(k) > 6 THEN ' …' ELSE '' END AS keyword_preview
FROM t
"""

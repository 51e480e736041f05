"""Jobs over the taxonomy: link counts, merged standards and the standard listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.jobs.common import prepared_materials, prepared_standards
from kurikat.jobs.sql_text import NUMBER, strip_sql
from kurikat.operators import taxonomy as T
from kurikat.session import written
from kurikat.sources.tables import standard_exports


def cycle_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.coerce_cycles(standard_exports(spark, tables_dir))


def standard_cycle_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.cycle_rejects(standard_exports(spark, tables_dir))


def standards_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.consolidate(standard_exports(spark, tables_dir))


def standards_merge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.merge_labels(standard_exports(spark, tables_dir))


def standards_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the prepared standards table and returns it as written."""
    return written(spark, prepared_standards(spark, tables_dir), "standards")


def standards_search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_standards(spark, tables_dir).select("id", "_search_text")


def link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.link_counts(prepared_materials(spark, tables_dir))


def link_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.link_totals(prepared_materials(spark, tables_dir))


def material_standard_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.standard_edges(prepared_materials(spark, tables_dir))


def linked_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.linked_standards(standard_exports(spark, tables_dir), prepared_materials(spark, tables_dir)).select(
        "row_id", "id", "predmet", "cyklus", "typ", "definicia", "komponent", "tematicky_celok", "typ_standardu"
    )


def standard_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.standard_usage(standard_exports(spark, tables_dir), prepared_materials(spark, tables_dir))


def unknown_standard_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.unknown_standard_refs(prepared_materials(spark, tables_dir), standard_exports(spark, tables_dir))


def unlinked_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.unlinked_standards(standard_exports(spark, tables_dir), prepared_materials(spark, tables_dir))


def standards_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.order_standards(prepared_standards(spark, tables_dir)).select("position", "id")


def standard_candidates(spark: SparkSession, tables_dir: str, subject: str | None = "Matematika", cycle: int | None = 3) -> DataFrame:
    return T.standard_candidates(prepared_standards(spark, tables_dir), subject, cycle)


def standard_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.standard_labels(prepared_standards(spark, tables_dir))


def standard_picker(spark: SparkSession, tables_dir: str, subject: str | None = "Matematika", cycle: int | None = 2) -> DataFrame:
    return T.standard_picker(prepared_standards(spark, tables_dir), subject, cycle)


def standard_picker_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    materials = prepared_materials(spark, tables_dir)
    subjects = materials.select(F.col("subject"))
    return T.standard_picker_all(prepare_standards_from(spark, tables_dir, materials), subjects)


def prepare_standards_from(spark: SparkSession, tables_dir: str, materials: DataFrame) -> DataFrame:
    return T.prepare_standards(standard_exports(spark, tables_dir), materials)


def materials_by_standard_text(spark: SparkSession, tables_dir: str, query: str | None = "ÚLOHA") -> DataFrame:
    """Materials found by what the standards they teach say."""
    materials = prepared_materials(spark, tables_dir)
    return T.materials_by_standard_text(prepare_standards_from(spark, tables_dir, materials), materials, query)


def standard_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and cycle: standards defined, linked, materials linking them, linked share."""
    return T.standard_coverage(standard_exports(spark, tables_dir), prepared_materials(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CYCLE_COERCE_SQL = f"""
SELECT row_id, CASE WHEN regexp_full_match(s, '{NUMBER}') THEN CAST(CAST(s AS DOUBLE) AS BIGINT) END AS cycle
FROM (SELECT row_id, {strip_sql('cyklus')} AS s FROM standard_exports)
"""

STANDARD_CYCLE_REJECTS_SQL = f"""
SELECT row_id, id, cyklus
FROM (SELECT row_id, id, cyklus, {strip_sql('cyklus')} AS s FROM standard_exports)
WHERE s IS NOT NULL AND s <> '' AND NOT regexp_full_match(s, '{NUMBER}')
"""

STANDARDS_CONSOLIDATE_SQL = f"""
SELECT id,
       coalesce(arg_min(p, row_id) FILTER (WHERE p <> ''), '') AS predmet,
       coalesce(arg_min(t, row_id) FILTER (WHERE t <> ''), '') AS typ,
       coalesce(arg_min(d, row_id) FILTER (WHERE d <> ''), '') AS definicia,
       CAST(CAST(arg_min(c, row_id) FILTER (WHERE regexp_full_match(c, '{NUMBER}')) AS DOUBLE) AS BIGINT) AS cyklus
FROM (SELECT row_id, id, {strip_sql('predmet')} AS p, {strip_sql('typ')} AS t,
             {strip_sql('definicia')} AS d, {strip_sql('cyklus')} AS c
      FROM standard_exports WHERE id IS NOT NULL)
GROUP BY id
"""

STANDARDS_MERGE_LABELS_SQL = f"""
WITH lines AS (
  SELECT row_id, id, {strip_sql('komponent')} AS k, {strip_sql('tematicky_celok')} AS t,
         {strip_sql('typ_standardu')} AS s
  FROM standard_exports WHERE id IS NOT NULL),
ids AS (SELECT DISTINCT id FROM lines),
kk AS (SELECT id, string_agg(k, ' · ' ORDER BY f) AS component
       FROM (SELECT id, k, min(row_id) AS f FROM lines WHERE k <> '' GROUP BY id, k) GROUP BY id),
tt AS (SELECT id, string_agg(t, ' · ' ORDER BY f) AS topic
       FROM (SELECT id, t, min(row_id) AS f FROM lines WHERE t <> '' GROUP BY id, t) GROUP BY id),
ss AS (SELECT id, string_agg(s, ' · ' ORDER BY f) AS standard_subtype
       FROM (SELECT id, s, min(row_id) AS f FROM lines WHERE s <> '' GROUP BY id, s) GROUP BY id)
SELECT ids.id, coalesce(component, '') AS component, coalesce(topic, '') AS topic,
       coalesce(standard_subtype, '') AS standard_subtype
FROM ids LEFT JOIN kk USING (id) LEFT JOIN tt USING (id) LEFT JOIN ss USING (id)
"""

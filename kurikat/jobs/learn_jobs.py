"""Learned clean-up jobs: subject inference, standard suggestions and near-duplicate clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurikat.jobs.common import materialized_materials, prepared_materials
from kurikat.operators import learn as L
from kurikat.session import written


def subject_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.infer_subjects(materialized_materials(spark, tables_dir))


def standard_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["row_id", "subject", "_cycles", "_standard_ids", "_search_text"]
    return L.suggest_standards(written(spark, prepared_materials(spark, tables_dir).select(*columns), "texts"))


def near_duplicate_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.near_duplicates(materialized_materials(spark, tables_dir))

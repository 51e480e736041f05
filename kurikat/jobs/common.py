"""Shared inputs of the jobs: the prepared tables derived from the landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurikat.operators.prepare import prepare_materials
from kurikat.session import shared_dir
from kurikat.operators.taxonomy import prepare_standards
from kurikat.sources.tables import material_exports, standard_exports


def prepared_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_materials(material_exports(spark, tables_dir), source="material_exports")


def materialized_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared materials computed once and checkpointed into the shared folder, for jobs that
    read them several times (folding is the costly step and should not be repeated)."""
    shared_dir(spark)
    return prepared_materials(spark, tables_dir).checkpoint(eager=True)


def prepared_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_standards(standard_exports(spark, tables_dir), prepared_materials(spark, tables_dir))

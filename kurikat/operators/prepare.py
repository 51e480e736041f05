"""Preparing raw material export lines for search.

Every raw line becomes one prepared row (nothing is dropped or merged): display strings with
missing values as '', decoded cycle and standard lists, keyword lists, and the folded search
text. Folding runs once per row here, so searches over the prepared (written) table stay on
the JVM and can push ``contains`` filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.functions.lists import decode_list, split_keywords, used_comma_fallback
from kurikat.functions.text import fold

DISPLAY_COLUMNS = ["link", "resource_title", "description", "subject", "resource_type"]
REQUIRED_MATERIAL_COLUMNS = ["resource_title", "description", "subject", "cyklus", "keywords", "standard", "link"]
PREPARED_MATERIAL_COLUMNS = [
    "row_id",
    "link",
    "resource_title",
    "description",
    "subject",
    "resource_type",
    "_cycles",
    "_standard_ids",
    "_keyword_list",
    "_search_text",
    "_title_norm",
]


def check_columns(df: DataFrame, required: list[str], source: str) -> None:
    """Fail naming ``source`` and the sorted missing columns when any required column is absent."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{source}: missing required columns: {', '.join(missing)}")


def _with_optional(df: DataFrame, name: str) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast("string"))


def project_materials(raw: DataFrame, key: str = "row_id") -> DataFrame:
    """The key and the five display strings, null replaced by '' and otherwise unchanged."""
    raw = _with_optional(raw, "resource_type")
    return raw.select(F.col(key), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in DISPLAY_COLUMNS])


def decode_list_columns(raw: DataFrame, key: str = "row_id") -> DataFrame:
    return raw.select(
        F.col(key), decode_list("cyklus").alias("cycles"), decode_list("standard").alias("standard_ids")
    )


def keyword_lists(raw: DataFrame, key: str = "row_id") -> DataFrame:
    return raw.select(F.col(key), split_keywords("keywords").alias("keyword_list"))


def search_text(title, description):
    """Folded search text of title + ' ' + description (null as '', the space always there)."""
    return fold(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit(""))))


def materials_search_text(raw: DataFrame, key: str = "row_id") -> DataFrame:
    return raw.select(
        F.col(key),
        search_text(F.col("resource_title"), F.col("description")).alias("_search_text"),
        fold("resource_title").alias("_title_norm"),
    )


def prepare_materials(
    raw: DataFrame,
    key: str = "row_id",
    source: str = "materials",
    fill_nulls: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw material lines -> prepared materials, one row per input row (a narrow, map-only stage).

    ``fill_nulls=False`` keeps missing display strings as null (they then sort after every
    title and offer no '' subject); ``keep`` carries extra input columns through unchanged.
    """
    check_columns(raw, REQUIRED_MATERIAL_COLUMNS, source)
    raw = _with_optional(raw, "resource_type")
    display = [F.coalesce(F.col(c), F.lit("")).alias(c) if fill_nulls else F.col(c) for c in DISPLAY_COLUMNS]
    return raw.select(
        F.col(key).alias("row_id"),
        *display,
        decode_list("cyklus").alias("_cycles"),
        decode_list("standard").alias("_standard_ids"),
        split_keywords("keywords").alias("_keyword_list"),
        search_text(F.col("resource_title"), F.col("description")).alias("_search_text"),
        fold("resource_title").alias("_title_norm"),
        *[F.col(c) for c in keep],
    )


def list_cell_fallbacks(raw: DataFrame, key: str = "row_id") -> DataFrame:
    """Cycle and standard cells that are no valid Python literal and were split on commas."""
    parts = []
    for name in ("cyklus", "standard"):
        parts.append(
            raw.select(
                F.col(key).alias("row_id"),
                F.lit(name).alias("column_name"),
                F.col(name).alias("cell"),
                decode_list(name).alias("decoded"),
                used_comma_fallback(name).alias("_fallback"),
            )
            .filter("_fallback")
            .drop("_fallback")
        )
    return parts[0].unionByName(parts[1])

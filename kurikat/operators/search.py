"""Searching prepared materials: text match, facet filters, ranking, paging and summaries.

A search request is folded on the driver once (a parameter, not data), so every predicate is a
plain JVM expression over stored columns: ``StringContains`` and ``In`` reach the Parquet scan
of a prepared snapshot, and the ranking is one sort with a unique tie-break (``row_id``).
An empty or null argument switches its filter off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurikat.functions.text import fold_query
from kurikat.operators.ordering import number_rows, page_of


def text_predicate(folded: str) -> Column | None:
    """Literal substring test on the folded search text; None (no filter) for an empty query."""
    if not folded:
        return None
    return F.col("_search_text").contains(F.lit(folded))


def subject_predicate(subjects: Sequence[str] | None) -> Column | None:
    values = [v for v in (subjects or []) if v is not None]
    if not values:
        return None
    return F.col("subject").isin(values)


def cycle_predicate(cycles: Sequence[str] | None) -> Column | None:
    values = [v for v in (cycles or []) if v is not None]
    if not values:
        return None
    return F.arrays_overlap(F.col("_cycles"), F.array(*[F.lit(v) for v in values]))


def standard_predicate(standard_id: str | None) -> Column | None:
    if not standard_id:
        return None
    return F.array_contains(F.col("_standard_ids"), F.lit(standard_id))


def _apply(df: DataFrame, *predicates: Column | None) -> DataFrame:
    """Apply the active predicates as separate conjuncts (a null result drops the row), so each
    one that Parquet supports is pushed into the scan."""
    for p in predicates:
        if p is not None:
            df = df.filter(p)
    return df


def text_search(materials: DataFrame, query: str | None) -> DataFrame:
    return _apply(materials, text_predicate(fold_query(query)))


def subject_filter(materials: DataFrame, subjects: Sequence[str] | None) -> DataFrame:
    return _apply(materials, subject_predicate(subjects))


def cycle_filter(materials: DataFrame, cycles: Sequence[str] | None) -> DataFrame:
    return _apply(materials, cycle_predicate(cycles))


def standard_filter(materials: DataFrame, standard_id: str | None) -> DataFrame:
    return _apply(materials, standard_predicate(standard_id))


def filter_materials(
    materials: DataFrame,
    query: str | None = None,
    subjects: Sequence[str] | None = None,
    cycles: Sequence[str] | None = None,
    standard_id: str | None = None,
) -> DataFrame:
    """All four filters combined with AND in one predicate."""
    return _apply(
        materials,
        text_predicate(fold_query(query)),
        subject_predicate(subjects),
        cycle_predicate(cycles),
        standard_predicate(standard_id),
    )


def title_hit(folded: str) -> Column:
    if not folded:
        return F.lit(0)
    return F.col("_title_norm").contains(F.lit(folded)).cast("int")


def browse_order() -> list[Column]:
    """Title by code point, then row_id. Missing titles are '' and come first, or, in a table
    prepared without filling nulls, are null and come last."""
    return [F.col("resource_title").asc_nulls_last(), F.col("row_id").asc()]


def rank_order(folded: str) -> list[Column]:
    """Title hits first when there is a query, then the browse order."""
    if not folded:
        return browse_order()
    return [F.col("title_hit").desc()] + browse_order()


def catalog_search(
    materials: DataFrame,
    query: str | None = None,
    subjects: Sequence[str] | None = None,
    cycles: Sequence[str] | None = None,
    standard_id: str | None = None,
) -> DataFrame:
    """Every match with its 1-based position in display order: position, row_id, title_hit, title."""
    folded = fold_query(query)
    matches = filter_materials(materials, query, subjects, cycles, standard_id).select(
        "row_id", title_hit(folded).alias("title_hit"), "resource_title"
    )
    return number_rows(matches, rank_order(folded)).select("position", "row_id", "title_hit", "resource_title")


def relevance_rank(materials: DataFrame, query: str | None) -> DataFrame:
    return catalog_search(materials, query)


def title_browse(materials: DataFrame) -> DataFrame:
    return number_rows(materials.select("row_id", "resource_title"), browse_order()).select(
        "position", "row_id", "resource_title"
    )


def search_page(
    materials: DataFrame,
    page: int,
    page_size: int,
    query: str | None = None,
    subjects: Sequence[str] | None = None,
    cycles: Sequence[str] | None = None,
    standard_id: str | None = None,
) -> DataFrame:
    """One page of a search in display order, with positions; all prepared columns are kept."""
    folded = fold_query(query)
    matches = filter_materials(materials, query, subjects, cycles, standard_id).withColumn(
        "title_hit", title_hit(folded)
    )
    return page_of(matches, rank_order(folded), page, page_size)


def paginate(materials: DataFrame, page: int, page_size: int) -> DataFrame:
    return search_page(materials.select("row_id", "resource_title"), page, page_size).select("position", "row_id")


def result_summary(matches: DataFrame, page_size: int) -> DataFrame:
    """match_count, the count with digits grouped by three and separated by spaces, page_count."""
    if page_size is None or page_size < 1:
        raise ValueError("page_size must be at least 1")
    counted = matches.agg(F.count(F.lit(1)).alias("match_count"))
    return counted.select(
        F.col("match_count").cast("long").alias("match_count"),
        grouped_count_text(F.col("match_count")).alias("match_count_text"),
        page_count(F.col("match_count"), F.lit(page_size)).alias("page_count"),
    )


def grouped_count_text(n: Column) -> Column:
    return F.replace(F.format_number(n, 0), F.lit(","), F.lit(" "))


def page_count(n: Column, page_size: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(n.cast("double") / page_size)).cast("long")


def subject_facet(materials: DataFrame) -> DataFrame:
    """Distinct subjects (missing as '') by code point, with positions."""
    subjects = materials.select(F.coalesce(F.col("subject"), F.lit("")).alias("subject")).distinct()
    return number_rows(subjects, [F.col("subject").asc()]).select("position", "subject")

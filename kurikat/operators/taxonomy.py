"""The taxonomy side: link counts, merging standard lines per ID, and standard listings.

Standards arrive as lines: one ID may occur on several lines, scattered through the export.
"First" always means first in file order (``row_id``), never the order rows happen to reach a
task after a shuffle. All per-ID work is keyed aggregation (partial aggregation before the
shuffle absorbs heavily referenced IDs); label lists are de-duplicated per (ID, value) before
they are collected, so a collected list is bounded by the distinct values of one ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kurikat.functions.display import LABEL_SEPARATOR, option_label
from kurikat.functions.text import _col, fold, fold_query, strip
from kurikat.operators.ordering import number_rows
from kurikat.session import shared_dir
from kurikat.functions.lists import explode_items

REQUIRED_STANDARD_COLUMNS = ["id", "predmet", "cyklus", "typ", "definicia"]
# Optional label columns of the standards export -> names in the prepared table.
LABEL_COLUMNS = {"komponent": "component", "tematicky_celok": "topic", "typ_standardu": "standard_subtype"}
PREPARED_STANDARD_COLUMNS = [
    "id",
    "predmet",
    "cyklus",
    "typ",
    "definicia",
    "component",
    "topic",
    "standard_subtype",
    "material_count",
    "_search_text",
]
# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ---------------------------------------------------------------- cycles


def cycle_number(c) -> Column:
    """The cycle text as a double when it is a plain decimal number after stripping, else null."""
    s = strip(_col(c))
    return F.when(s.rlike(NUMERIC_PATTERN), s.cast("double"))


def whole_number(d: Column, what: str = "cycle") -> Column:
    """A double as BIGINT; a nonzero fraction fails the job instead of being rounded."""
    return F.when(d.isNull(), F.lit(None).cast("long")).when(
        d == F.floor(d), d.cast("long")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), d.cast("string"))).cast("long"))


def coerce_cycles(standards: DataFrame) -> DataFrame:
    return standards.select("row_id", whole_number(cycle_number("cyklus")).alias("cycle"))


def cycle_rejects(standards: DataFrame) -> DataFrame:
    """Lines whose cycle text is present (non-blank) but not a number."""
    s = strip(F.col("cyklus"))
    return standards.filter(s.isNotNull() & (s != "") & ~s.rlike(NUMERIC_PATTERN)).select("row_id", "id", "cyklus")


# ---------------------------------------------------------------- links


def standard_edges(materials: DataFrame) -> DataFrame:
    """One row per listed standard ID: row_id, 1-based position in the list, id."""
    return explode_items(materials, F.col("_standard_ids"), "id", "row_id", position="position").select(
        "row_id", "position", "id"
    )


def link_counts(materials: DataFrame) -> DataFrame:
    """Occurrences of every listed ID (repeats within a row count); unknown IDs included."""
    return explode_items(materials, F.col("_standard_ids"), "id").groupBy("id").agg(
        F.count(F.lit(1)).alias("material_count")
    )


def link_totals(materials: DataFrame) -> DataFrame:
    """Total link occurrences and distinct linked IDs (unknown IDs included)."""
    counts = link_counts(materials)
    return counts.agg(
        F.coalesce(F.sum("material_count"), F.lit(0)).cast("long").alias("linked_standard_references"),
        F.count(F.lit(1)).cast("long").alias("unique_linked_standards"),
    )


def linked_standards(standards: DataFrame, materials: DataFrame) -> DataFrame:
    """Raw standard lines whose exact ID some material lists (a semi join on the linked IDs)."""
    linked = explode_items(materials, F.col("_standard_ids"), "id").distinct()
    return standards.join(linked, "id", "left_semi")


def distinct_ids(standards: DataFrame) -> DataFrame:
    return standards.select("id").filter(F.col("id").isNotNull()).distinct()


def standard_usage(standards: DataFrame, materials: DataFrame) -> DataFrame:
    """Every distinct standard ID with its link occurrences, 0 when never referenced."""
    return distinct_ids(standards).join(link_counts(materials), "id", "left").select(
        "id", F.coalesce("material_count", F.lit(0)).cast("long").alias("material_count")
    )


def unknown_standard_refs(materials: DataFrame, standards: DataFrame) -> DataFrame:
    """Listed IDs that no standard line defines: occurrences and distinct listing rows."""
    edges = explode_items(materials, F.col("_standard_ids"), "id", "row_id")
    per_row = edges.groupBy("id", "row_id").agg(F.count(F.lit(1)).alias("n"))
    refs = per_row.groupBy("id").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("materials")
    )
    return refs.join(distinct_ids(standards), "id", "left_anti")


def unlinked_standards(standards: DataFrame, materials: DataFrame) -> DataFrame:
    """Standard IDs no material lists, with their line counts."""
    lines = standards.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    linked = explode_items(materials, F.col("_standard_ids"), "id")
    return lines.join(linked, "id", "left_anti")


# ---------------------------------------------------------------- merging lines per ID


def _with_optional_labels(standards: DataFrame) -> DataFrame:
    for raw in LABEL_COLUMNS:
        if raw not in standards.columns:
            standards = standards.withColumn(raw, F.lit(None).cast("string"))
    return standards


def consolidate(standards: DataFrame) -> DataFrame:
    """One row per non-null ID: first usable predmet, typ, definicia (stripped, else '') and cycle.

    Each column picks on its own, by ``row_id``: ``min_by`` over a key that is null on unusable
    lines, which partial aggregation can combine before the shuffle.
    """
    lines = standards.filter(F.col("id").isNotNull())
    aggs = []
    for name in ("predmet", "typ", "definicia"):
        v = strip(F.col(name))
        usable = v.isNotNull() & (v != "")
        aggs.append(F.coalesce(F.min_by(v, F.when(usable, F.col("row_id"))), F.lit("")).alias(name))
    num = cycle_number("cyklus")
    aggs.append(F.min_by(num, F.when(num.isNotNull(), F.col("row_id"))).alias("_cycle_value"))
    merged = lines.groupBy("id").agg(*aggs)
    return merged.select("id", "predmet", "typ", "definicia", whole_number(F.col("_cycle_value")).alias("cyklus"))


def merge_labels(standards: DataFrame) -> DataFrame:
    """Per ID, the distinct stripped values of each label column in first-seen order, joined by ' · '."""
    standards = _with_optional_labels(standards)
    lines = standards.filter(F.col("id").isNotNull())
    stacked = lines.select(
        "id",
        "row_id",
        F.explode(
            F.array(*[F.struct(F.lit(out).alias("field"), strip(F.col(raw)).alias("value")) for raw, out in LABEL_COLUMNS.items()])
        ).alias("kv"),
    ).select("id", "row_id", "kv.field", "kv.value")
    firsts = (
        stacked.filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("id", "field", "value")
        .agg(F.min("row_id").alias("first_row"))
    )
    aggs = []
    for out in LABEL_COLUMNS.values():
        items = F.array_sort(F.collect_list(F.when(F.col("field") == out, F.struct("first_row", "value"))))
        aggs.append(F.array_join(F.transform(items, lambda x: x["value"]), LABEL_SEPARATOR).alias(out))
    labelled = firsts.groupBy("id").agg(*aggs)
    ids = distinct_ids(lines)
    return ids.join(labelled, "id", "left").select(
        "id", *[F.coalesce(F.col(out), F.lit("")).alias(out) for out in LABEL_COLUMNS.values()]
    )


def standards_search_text(prepared: DataFrame) -> Column:
    return fold(
        F.concat_ws(
            " ",
            F.col("id"),
            F.col("definicia"),
            F.col("component"),
            F.col("topic"),
            F.col("typ"),
            F.col("standard_subtype"),
        )
    )


def prepare_standards(standards: DataFrame, materials: DataFrame) -> DataFrame:
    """Linked standard lines merged into one row per ID with link counts and folded search text."""
    # One row per linked ID (taxonomy-sized): computed once and checkpointed, because it is used
    # three times below and each use would otherwise decode the materials' lists again.
    shared_dir(materials.sparkSession)
    counts = link_counts(materials).checkpoint(eager=True)
    lines = standards.join(counts.select("id"), "id", "left_semi")
    merged = consolidate(lines).join(merge_labels(lines), "id").join(counts, "id")
    out = merged.select(
        "id",
        "predmet",
        "cyklus",
        "typ",
        "definicia",
        "component",
        "topic",
        "standard_subtype",
        F.col("material_count").cast("long").alias("material_count"),
    )
    return out.withColumn("_search_text", standards_search_text(out))


# ---------------------------------------------------------------- listings


def standards_order() -> list[Column]:
    return [
        F.col("predmet").asc_nulls_last(),
        F.col("cyklus").asc_nulls_last(),
        F.col("typ").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]


def order_standards(prepared: DataFrame) -> DataFrame:
    return number_rows(prepared, standards_order())


def _facet_condition(subject: str | None, cycle: int | None) -> Column:
    cond = F.lit(True)
    if subject is not None:
        cond = cond & (F.col("predmet") == F.lit(subject))
    if cycle is not None:
        cond = cond & (F.col("cyklus") == F.lit(int(cycle)))
    return F.coalesce(cond, F.lit(False))


def standard_candidates(prepared: DataFrame, subject: str | None, cycle: int | None) -> DataFrame:
    """Standards fitting a subject and cycle, with their position among all standards."""
    ordered = order_standards(prepared)
    return ordered.filter(_facet_condition(subject, cycle)).select("position", "id", "material_count")


def standard_labels(prepared: DataFrame) -> DataFrame:
    return prepared.select("id", option_label(F.col("definicia"), F.col("id"), F.col("material_count")).alias("label"))


def standard_picker(prepared: DataFrame, subject: str | None, cycle: int | None) -> DataFrame:
    """Picker options for a subject and cycle: position in the list, id, label, option count."""
    chosen = prepared.filter(_facet_condition(subject, cycle)).select(
        "predmet", "cyklus", "typ", "id", option_label(F.col("definicia"), F.col("id"), F.col("material_count")).alias("label")
    )
    return number_rows(chosen, standards_order(), total_name="candidates").select("position", "id", "label", "candidates")


def standard_picker_all(prepared: DataFrame, subjects: DataFrame, cycles: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Picker lists for every subject choice (each offered subject, or all) and cycle choice.

    Each standard emits one row per choice pair it fits (at most four), so no pair of choices
    is crossed with the whole table; the lists are then numbered per pair.
    """
    # A standard's own subject is a choice only when the catalog offers it.
    offered = subjects.select(F.col("subject").alias("predmet")).distinct().withColumn("_own", F.col("predmet"))
    base = prepared.join(offered, "predmet", "left").select(
        "predmet",
        "cyklus",
        "typ",
        "id",
        "_own",
        option_label(F.col("definicia"), F.col("id"), F.col("material_count")).alias("label"),
    )
    no_subject = F.array(F.lit(None).cast("string"))
    subject_choices = F.when(F.col("_own").isNotNull(), F.array(F.lit(None).cast("string"), F.col("_own"))).otherwise(
        no_subject
    )
    no_cycle = F.array(F.lit(None).cast("int"))
    cycle_choices = F.when(
        F.col("cyklus").isin(list(cycles)), F.array(F.lit(None).cast("int"), F.col("cyklus").cast("int"))
    ).otherwise(no_cycle)
    choices = (
        base.withColumn("subject", F.explode(subject_choices))
        .withColumn("cycle", F.explode(cycle_choices))
        .drop("_own")
    )
    numbered = number_rows(choices, standards_order(), group=["subject", "cycle"], total_name="candidates")
    return numbered.select("subject", F.col("cycle").cast("int").alias("cycle"), "position", "id", "label", "candidates")


def materials_by_standard_text(prepared: DataFrame, materials: DataFrame, query: str | None) -> DataFrame:
    """Materials linked to standards whose text contains ``query``, those with most such standards first.
    An empty query finds every prepared standard; the materials' own texts play no part."""
    folded = fold_query(query)
    found = prepared.filter(F.col("_search_text").contains(F.lit(folded))) if folded else prepared
    links = explode_items(materials, F.array_distinct("_standard_ids"), "id", "row_id", "resource_title")
    matched = links.join(found.select("id"), "id").groupBy("row_id", "resource_title").agg(F.count(F.lit(1)).alias("matched_standards"))
    order = [F.col("matched_standards").desc(), F.col("resource_title").asc(), F.col("row_id").asc()]
    return number_rows(matched, order).select("position", "row_id", "resource_title", "matched_standards")


def standard_coverage(standards: DataFrame, materials: DataFrame) -> DataFrame:
    """Per subject and cycle of the merged standards (all IDs of the export): standards defined,
    standards linked by at least one material, distinct materials linking any of them, and the
    linked share. A curation report of where materials are missing.

    Links are de-duplicated per (material, ID) first; the merged standards (taxonomy-sized) are
    joined to them by ID, and distinct materials per group come from a keyed aggregation.
    """
    merged = consolidate(standards).select("id", "predmet", "cyklus")
    edges = explode_items(materials, F.array_distinct("_standard_ids"), "id", "row_id")
    linked = edges.join(merged, "id")
    per_group_materials = (
        linked.select("predmet", "cyklus", "row_id").distinct().groupBy("predmet", "cyklus").agg(F.count(F.lit(1)).alias("materials"))
    )
    linked_ids = linked.select("id").distinct().withColumn("_linked", F.lit(1))
    per_group = (
        merged.join(linked_ids, "id", "left")
        .groupBy("predmet", "cyklus")
        .agg(F.count(F.lit(1)).alias("standards"), F.count("_linked").alias("linked"))
    )
    m = per_group_materials.select(F.col("predmet").alias("_p"), F.col("cyklus").alias("_c"), "materials")
    # Null-safe: standards without a numeric cycle form their own group.
    cond = per_group["predmet"].eqNullSafe(m["_p"]) & per_group["cyklus"].eqNullSafe(m["_c"])
    out = per_group.join(m, cond, "left")
    return out.select(
        "predmet",
        "cyklus",
        F.col("standards").cast("long"),
        F.col("linked").cast("long"),
        F.coalesce("materials", F.lit(0)).cast("long").alias("materials"),
        (F.col("linked") / F.col("standards")).alias("linked_share"),
    )

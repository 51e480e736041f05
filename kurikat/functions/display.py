"""Display expressions for result cards and pickers, all built-in JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kurikat.functions.lists import clean_items
from kurikat.functions.text import _col, collapse_whitespace, strip

ELLIPSIS = "…"
LABEL_SEPARATOR = " · "

# Display labels of the known resource type slugs (exact, stripped slug -> label).
TYPE_LABELS = {
    "ziacka-lekcia": "Žiacka lekcia",
    "student-lesson": "Žiacka lekcia",
    "cvicenie": "Cvičenie",
    "interaktivne-cvicenie": "Interaktívne cvičenie",
    "video": "Video",
    "pdf": "PDF",
    "doplnkovy-material": "Doplnkový materiál",
    "audio-text": "Audio",
    "interactive-book": "Interaktívna kniha",
    "kurz": "Kurz",
    "aktivita": "Aktivita",
    "motivacny-vstup": "Motivačný vstup",
    "idp": "IDP",
}
# Icons of the resource type slugs that have one (exact, stripped slug -> icon).
TYPE_ICONS = {
    "video": "▶",
    "audio-text": "♪",
    "pdf": "PDF",
    "cvicenie": "✓",
    "interaktivne-cvicenie": "✦",
    "interactive-book": "▤",
    "ziacka-lekcia": "▦",
    "student-lesson": "▦",
    "kurz": "▥",
}
DEFAULT_ICON = "◆"
DEFAULT_TYPE_LABEL = "Materiál"
NO_CYCLE_LABEL = "Cyklus neuvedený"
CYCLE_SUFFIX = ". cyklus"


def snippet(c, limit: int = 280) -> Column:
    """Single-line snippet of at most ``limit`` characters; longer text is cut at a word and gets '…'."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    text = collapse_whitespace(F.coalesce(_col(c), F.lit("")))
    head = F.substring(text, 1, limit - 1)
    cut = F.regexp_replace(head, " [^ ]*$", "")
    return F.when(F.char_length(text) <= limit, text).otherwise(F.concat(cut, F.lit(ELLIPSIS)))


def cycle_label(cycles) -> Column:
    """'1, 2. cyklus' from the distinct stripped cycles sorted by code point; a fixed label for none."""
    items = F.array_sort(F.array_distinct(clean_items(F.coalesce(_col(cycles), F.array().cast("array<string>")))))
    return F.when(F.size(items) == 0, F.lit(NO_CYCLE_LABEL)).otherwise(
        F.concat(F.array_join(items, ", "), F.lit(CYCLE_SUFFIX))
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def title_case(c) -> Column:
    """Title case as Python's ``str.title()``: every run of letters starts upper case, rest lower."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def type_slug(c) -> Column:
    return F.coalesce(strip(_col(c)), F.lit(""))


def type_label(c, labels: dict[str, str] | None = None) -> Column:
    """Label of a type slug: the known label, else the slug title-cased with hyphens as spaces."""
    slug = type_slug(c)
    fallback = title_case(F.regexp_replace(slug, "-", " "))
    label = F.coalesce(_lookup(labels or TYPE_LABELS, slug), fallback)
    return F.when(label == "", F.lit(DEFAULT_TYPE_LABEL)).otherwise(label)


def type_icon(c, icons: dict[str, str] | None = None) -> Column:
    return F.coalesce(_lookup(icons or TYPE_ICONS, type_slug(c)), F.lit(DEFAULT_ICON))


def keyword_preview(keywords, shown: int = 6) -> Column:
    """The first ``shown`` keywords joined by ' · ', plus ' …' when there are more."""
    arr = F.coalesce(_col(keywords), F.array().cast("array<string>"))
    head = F.array_join(F.slice(arr, 1, shown), LABEL_SEPARATOR)
    return F.when(F.size(arr) > shown, F.concat(head, F.lit(" " + ELLIPSIS))).otherwise(head)


def clean_link(c) -> Column:
    """Stripped link; null when missing, blank or 'nan' in any case."""
    s = strip(_col(c))
    return F.when(s.isNull() | (s == "") | (F.lower(s) == "nan"), F.lit(None).cast("string")).otherwise(s)


def option_label(definition, ident, count, limit: int = 125) -> Column:
    """Picker label: shortened definition, a space, the ID, a space and the count in parentheses."""
    return F.concat(
        snippet(definition, limit), F.lit(" "), _col(ident), F.lit(" ("), _col(count).cast("string"), F.lit(")")
    )

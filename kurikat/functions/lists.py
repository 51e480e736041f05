"""Decoding list-in-a-string cells and comma-separated keyword cells into string arrays.

List cells hold Python literals (``['1', '2']``, ``(1, 2,)``, ``3``) or free text. Flat lists
of plain integers or escape-free quoted strings are decoded on the JVM with ``from_json``;
only the remaining non-blank cells go to a pandas UDF that evaluates the literal with the
standard library and falls back to a comma split when the text is not a valid literal.
"""

from __future__ import annotations

import ast
import warnings

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurikat.functions.text import _col, is_blank, strip

# The repeats are possessive: an item never has to be read twice, and long lists need no deep stack.
_ITEM = r"""(?:'[^'"\\\x00-\x1f]*+'|"[^'"\\\x00-\x1f]*+"|0|[1-9][0-9]*+)"""
# A flat, non-empty-or-empty bracketed list without a trailing comma: safe for from_json.
FLAT_LIST_PATTERN = rf"^\[ *+(?:{_ITEM}(?: *+, *+{_ITEM})*+)? *+\]$"


def clean_items(arr) -> Column:
    """Strip every item of a string array and drop the blank ones (order and repeats kept)."""
    return F.filter(F.transform(_col(arr), lambda x: strip(x)), lambda x: x.isNotNull() & (x != ""))


def literal_items(text: str) -> list[str] | None:
    """Items of a Python literal in written order, as text; None when ``text`` is no literal."""
    try:
        value = ast.literal_eval(text)
        if isinstance(value, set):
            # The parsed text still has the written order and the repeats; ``set()`` has no items.
            value = [ast.literal_eval(item) for item in getattr(ast.parse(text, mode="eval").body, "elts", [])]
        items = [str(item) for item in value] if isinstance(value, (list, tuple)) else [str(value)]
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None
    # Escapes may spell a character as two halves, which only together are text; a lone half is none.
    return [item.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for item in items]


def decode_list_text(value: str | None) -> tuple[list[str], bool]:
    """Decode one cell; returns (items, used_comma_fallback). Items are stripped, blanks dropped."""
    if value is None:
        return [], False
    text = value.strip()
    if not text:
        return [], False
    items = literal_items(text)
    fallback = items is None
    if fallback:
        items = text.split(",")
    return [s for s in (i.strip() for i in items) if s], fallback


def _decode_series(s: pd.Series) -> pd.DataFrame:
    items, fallbacks = [], []
    # Cells are data: escape-sequence warnings from parsing them are not worth reporting.
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", SyntaxWarning)
        for v in s:
            decoded, fallback = (None, None) if v is None else decode_list_text(v)
            items.append(decoded)
            fallbacks.append(fallback)
    return pd.DataFrame({"items": items, "fallback": fallbacks}, index=s.index)


_decode_udf = F.pandas_udf(
    _decode_series,
    T.StructType([T.StructField("items", T.ArrayType(T.StringType())), T.StructField("fallback", T.BooleanType())]),
)


def flat_list_shape(c) -> Column:
    return strip(_col(c)).rlike(FLAT_LIST_PATTERN)


def _slow_decode(cell: Column) -> Column:
    """The Python decoding of the cells the JVM path does not take (null for the others, since
    ``when`` does not skip a Python UDF). Written identically for items and flag, so Spark
    evaluates it once per cell."""
    return _decode_udf(F.when(~is_blank(cell) & ~flat_list_shape(cell), cell))


def decode_list(c) -> Column:
    """Decode a list-in-a-string column into ``array<string>``; null or blank gives []."""
    cell = _col(c)
    fast_value = clean_items(F.from_json(strip(cell), T.ArrayType(T.StringType())))
    return (
        F.when(is_blank(cell), F.array().cast("array<string>"))
        .when(flat_list_shape(cell), fast_value)
        .otherwise(_slow_decode(cell)["items"])
    )


def used_comma_fallback(c) -> Column:
    """True when a non-blank cell is no valid Python literal and was split on commas."""
    return F.coalesce(_slow_decode(_col(c))["fallback"], F.lit(False))


def split_keywords(c) -> Column:
    """Split a comma-separated cell into stripped, non-blank items; null gives []."""
    return clean_items(F.split(F.coalesce(_col(c), F.lit("")), ",", -1))


def explode_items(df, array, alias: str, *keep, position: str | None = None):
    """One row per item of ``array`` (a row with [] gives none), keeping the ``keep`` columns;
    with ``position``, also the item's 1-based position.

    Written as ``explode_outer`` plus a null filter on the item: for a plain ``explode`` Spark
    infers a non-empty filter on the array and pushes it below exchanges, which evaluates a
    UDF-made array twice. Items of decoded arrays are never null.
    """
    if position:
        out = df.select(*keep, F.posexplode_outer(array).alias("_pos", alias))
        out = out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    else:
        out = df.select(*keep, F.explode_outer(array).alias(alias))
    return out.filter(F.col(alias).isNotNull())

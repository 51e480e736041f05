"""Text expressions: Unicode-aware trimming, whitespace collapsing and case/accent folding.

Trimming and collapsing run on the JVM, and trimming reads only the ends of a text. Folding (full
Unicode case folding, then NFKD, then dropping characters with a nonzero canonical combining class)
has no built-in Spark equivalent, so it is one pandas UDF that folds whole Arrow batches.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every code point Python's str.isspace() accepts, derived by rule, written as a Java regex class.
WHITESPACE_CHARS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
WS_CLASS = "[" + "".join("\\u%04x" % ord(c) for c in WHITESPACE_CHARS) + "]"
FOLDED_TOGETHER = 500


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (as Python's ``str.strip()``); null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def collapse_whitespace(c) -> Column:
    """Turn every run of Unicode whitespace into one space and strip the ends."""
    return strip(F.regexp_replace(_col(c), f"{WS_CLASS}+", " "))


def is_blank(c) -> Column:
    """True when null or empty after stripping."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def _fold_character(character: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", character.casefold()) if not unicodedata.combining(c))


def fold_texts(values: pd.Series) -> pd.Series:
    """Case- and accent-fold a batch of strings. Null gives ''.

    Every character folds on its own, so each distinct one is folded once and then looked up."""
    texts = values.astype(object).fillna("").tolist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    met = np.zeros(0x110000, bool)
    met[codes] = True
    distinct = np.flatnonzero(met)
    folded = [_fold_character(chr(c)) for c in distinct]
    size, first = np.zeros(len(met), np.int32), np.zeros(len(met), np.int32)
    size[distinct] = [len(f) for f in folded]
    first[distinct] = np.cumsum(size[distinct]) - size[distinct]
    sizes = size[codes]
    ends = np.cumsum(sizes)
    at = np.repeat(first[codes], sizes)
    longer = np.flatnonzero(sizes > 1)
    for i in range(1, size.max()):
        longer = longer[sizes[longer] > i]
        at[ends[longer] - sizes[longer] + i] += i
    letters = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), np.uint32)
    whole = letters[at].tobytes().decode("utf-32-le", "surrogatepass")
    bounds = np.append(0, ends)[np.cumsum([0, *map(len, texts)])].tolist()
    return pd.Series([whole[a:b] for a, b in zip(bounds, bounds[1:])], index=values.index, dtype=object)


def fold_text(value: str | None) -> str:
    """:func:`fold_texts` for one string."""
    return fold_texts(pd.Series([value], dtype=object)).iat[0]


def fold_query(query: str | None) -> str:
    """The folded, stripped form of a search query, as matched against folded text."""
    return fold_text(query).strip()


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    # A few texts at a time: folding makes several copies of each.
    parts = [fold_texts(values.iloc[i : i + FOLDED_TOGETHER]) for i in range(0, len(values), FOLDED_TOGETHER)]
    return pd.concat(parts) if parts else values


def fold(c) -> Column:
    """Column version of :func:`fold_text` (null gives '')."""
    return _fold_udf(_col(c))

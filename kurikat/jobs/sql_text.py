"""Text pieces shared by the reference SQL statements (DuckDB dialect, RE2 regular expressions)."""

from __future__ import annotations

from kurikat.functions.text import WHITESPACE_CHARS

# Python's whitespace characters as an RE2 character class.
WS = "[" + "".join("\\x{%x}" % ord(c) for c in WHITESPACE_CHARS) + "]"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_sql(expr: str) -> str:
    """SQL for removing leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"

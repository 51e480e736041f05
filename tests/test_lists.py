"""Decoding single list cells."""

import pytest
from pyspark.sql import functions as F

from kurikat.functions.lists import decode_list, decode_list_text
from kurikat.functions.text import WHITESPACE_CHARS, strip


@pytest.mark.parametrize(
    ("cell", "items", "split"),
    [
        ("set()", [], False),
        ("{'B', 'A', 'B'}", ["B", "A", "B"], False),
        ("{[1]}", ["{[1]}"], True),
        ("(1, 2,)", ["1", "2"], False),
        ("1.10", ["1.1"], False),
        ("01", ["01"], True),
        ("[[1, 2]]", ["[1, 2]"], False),
        ("['1', None]", ["1", "None"], False),
        (r"['\ud83d\ude00 ok', '\ud83d']", ["😀 ok", "\ufffd"], False),
        ("0x" + "f" * 4000, ["0x" + "f" * 4000], True),
    ],
)
def test_decode_list_text(cell, items, split):
    assert decode_list_text(cell) == (items, split)


def test_long_flat_lists_are_decoded(spark):
    # Made up for the test: one cell that lists 20,000 standards.
    ids = [f"MAT-{i}" for i in range(20_000)]
    cells = spark.createDataFrame([(str(ids),)], "cell string")
    assert cells.select(decode_list("cell")).first()[0] == ids


def test_strip_removes_what_python_strips(spark):
    # Made up for the test: every white space on both sides, and characters that only look like it.
    texts = [f"{c}a{c} b{c}{c}" for c in WHITESPACE_CHARS + "\u200b\ufeff\u0000x"] + ["", " \u3000\n", "é\u00a0", "😀 ", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strip("t"), F.col("t")).collect()
    assert [r[0] for r in got] == [None if r.t is None else r.t.strip() for r in got]

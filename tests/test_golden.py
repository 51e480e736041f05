"""Hand-derived cases for the column expressions and operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kurikat.functions import display as D
from kurikat.functions.lists import decode_list, split_keywords
from kurikat.functions.text import fold, fold_text, strip
from kurikat.operators import search as S
from kurikat.operators.prepare import prepare_materials
from kurikat.operators import taxonomy as T


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, c {dtype}")
    return [r.o for r in df.select("i", expr(F.col("c")).alias("o")).orderBy("i").collect()]


def test_fold(spark):
    cases = {None: "", "Ľudová ROZPRÁVKA": "ludova rozpravka", "Straße": "strasse", "Łódź": "łodz", "ﬁ m²": "fi m2", "№": "No", " a  b ": " a  b "}
    got = one_col(spark, list(cases), fold)
    assert got == list(cases.values())
    assert [fold_text(k) for k in cases] == list(cases.values())


def test_strip_unicode_whitespace(spark):
    assert one_col(spark, ["  x　\x1c", None, " \t\n"], strip) == ["x", None, ""]


def test_list_cells(spark):
    cases = [
        (None, []),
        ("  ", []),
        ("[]", []),
        ("['A', ' B ', '', 'A']", ["A", "B", "A"]),
        ("[1, 2]", ["1", "2"]),
        ("1, 2", ["1", "2"]),
        ("(1, 2,)", ["1", "2"]),
        ("3", ["3"]),
        ("1.10", ["1.1"]),
        ("01", ["01"]),
        ("A, B,,", ["A", "B"]),
        ("'A, B'", ["A, B"]),
        ("['A, B']", ["A, B"]),
        ("[A, B]", ["[A", "B]"]),
        ("[None]", ["None"]),
        ("[[1, 2]]", ["[1, 2]"]),
        ('["1", "2"]', ["1", "2"]),
        ("['a\tb']", ["a\tb"]),
        ("{3, 1}", ["3", "1"]),
        ("['1', '2'", ["['1'", "'2'"]),
    ]
    got = one_col(spark, [c for c, _ in cases], decode_list)
    assert got == [e for _, e in cases]


def test_keywords(spark):
    got = one_col(spark, [None, " a,\tb ,,a", "['a', 'b']"], split_keywords)
    assert got == [[], ["a", "b", "a"], ["['a'", "'b']"]]


def test_snippet(spark):
    got = one_col(spark, [None, " aaa \n bbb ", "aaaa bbbbb", "aaaa bbbb cc", "abcdefghijk"], lambda c: D.snippet(c, 10))
    assert got == ["", "aaa bbb", "aaaa bbbbb", "aaaa…", "abcdefghi…"]


def test_cycle_labels(spark):
    got = one_col(spark, [[], ["2", " 1", "2", ""], ["2", "10"]], D.cycle_label, "array<string>")
    assert got == ["Cyklus neuvedený", "1, 2. cyklus", "10, 2. cyklus"]


def test_type_labels(spark):
    values = [" video ", "idp", "h5p-quiz", "", None, "VIDEO", "student-lesson"]
    labels = one_col(spark, values, D.type_label)
    icons = one_col(spark, values, D.type_icon)
    assert labels == ["Video", "IDP", "H5P Quiz", "Materiál", "Materiál", "Video", "Žiacka lekcia"]
    assert icons == ["▶", "◆", "◆", "◆", "◆", "◆", "▦"]


def test_keyword_preview(spark):
    got = one_col(spark, [[], list("abcdef"), list("abcdefg")], D.keyword_preview, "array<string>")
    assert got == ["", "a · b · c · d · e · f", "a · b · c · d · e · f …"]


def test_links(spark):
    assert one_col(spark, [" https://example.org/1 ", " NaN ", "", None], D.clean_link) == [
        "https://example.org/1",
        None,
        None,
        None,
    ]


@pytest.fixture(scope="module")
def five(spark):
    # Made up for the test: five materials covering a missing title, subject and description.
    rows = [
        (1, "Zlomky", "Úvod", "MAT", ["1", "2"], ["A", "A", "B"]),
        (2, "Delenie", "Aj zlomky, 50%", "MAT", ["2"], ["A"]),
        (3, "Čítanie", "Ľudová rozprávka", "SJL", ["1"], ["B", "X"]),
        (4, None, "ZLOMKY", None, [], []),
        (5, "abeceda", None, "SJL", ["3"], []),
    ]
    raw = spark.createDataFrame(
        rows, "row_id long, resource_title string, description string, subject string, _cycles array<string>, _standard_ids array<string>"
    )
    return raw.select(
        "row_id",
        F.coalesce("resource_title", F.lit("")).alias("resource_title"),
        F.coalesce("subject", F.lit("")).alias("subject"),
        "_cycles",
        "_standard_ids",
        fold(F.concat(F.coalesce("resource_title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))).alias("_search_text"),
        fold("resource_title").alias("_title_norm"),
    )


def ids(df):
    return [r.row_id for r in df.orderBy("position").collect()]


@pytest.mark.parametrize(
    "request_args,expected",
    [
        (dict(query=""), [4, 2, 1, 5, 3]),
        (dict(query=" ZLÓMKY "), [1, 4, 2]),
        (dict(query="zlomky uvod"), [1]),
        (dict(query="uvod zlomky"), []),
        (dict(query="%"), [2]),
        (dict(cycles=["1", "3"]), [1, 5, 3]),
        (dict(subjects=["MAT"], standard_id="B"), [1]),
    ],
)
def test_search_golden(five, request_args, expected):
    assert ids(S.catalog_search(five, **request_args)) == expected


@pytest.fixture(scope="module")
def five_unfilled(spark, five):
    raw = spark.createDataFrame(
        [
            (1, "Zlomky", "Úvod", "MAT", "['1', '2']", "['A', 'A', 'B']"),
            (2, "Delenie", "Aj zlomky, 50%", "MAT", "['2']", "['A']"),
            (3, "Čítanie", "Ľudová rozprávka", "SJL", "['1']", "['B', 'X']"),
            (4, None, "ZLOMKY", None, "[]", "[]"),
            (5, "abeceda", None, "SJL", "['3']", "[]"),
        ],
        "row_id long, resource_title string, description string, subject string, cyklus string, standard string",
    ).withColumn("keywords", F.lit(None).cast("string")).withColumn("link", F.lit(None).cast("string"))
    return prepare_materials(raw, fill_nulls=False)


@pytest.mark.parametrize(
    "request_args,expected",
    [(dict(query=""), [2, 1, 5, 3, 4]), (dict(query=" ZLÓMKY "), [1, 2, 4]), (dict(cycles=["1", "3"]), [1, 5, 3])],
)
def test_search_unfilled_golden(five_unfilled, request_args, expected):
    assert ids(S.catalog_search(five_unfilled, **request_args)) == expected


def test_search_unfilled_page(five_unfilled):
    assert ids(S.search_page(five_unfilled, 2, 2)) == [5, 3]


def test_search_page_golden(five):
    assert ids(S.search_page(five, 2, 2)) == [1, 5]
    assert ids(S.search_page(five, 9, 2)) == []
    with pytest.raises(ValueError):
        S.search_page(five, 1, 0)


def test_standards_golden(spark, five):
    # Made up for the test: standard lines with blanks, a non-numeric cycle and padded labels.
    std = spark.createDataFrame(
        [
            (1, "A", " ", "x", "t1", None, "k2"),
            (2, "A", " MAT ", "2.0", "t2", "Prvá", "k1"),
            (3, "A", "SJL", "1", None, "Druhá", " k2 "),
            (4, "B", "MAT", None, None, "Iná", None),
            (5, "C", "MAT", "1", "t1", "Navyše", "k3"),
        ],
        "row_id long, id string, predmet string, cyklus string, typ string, definicia string, komponent string",
    )
    prepared = T.prepare_standards(std, five)
    got = {r.id: r for r in prepared.collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a.predmet, a.cyklus, a.typ, a.definicia, a.component, a.material_count) == ("MAT", 2, "t1", "Prvá", "k2 · k1", 3)
    assert (b.predmet, b.cyklus, b.typ, b.definicia, b.component, b.material_count) == ("MAT", None, "", "Iná", "", 2)
    assert [r.label for r in T.standard_labels(prepared).orderBy("id").collect()] == ["Prvá A (3)", "Iná B (2)"]
    assert [r.id for r in T.standard_candidates(prepared, "MAT", 2).collect()] == ["A"]
    totals = T.link_totals(five).collect()[0]
    assert (totals.linked_standard_references, totals.unique_linked_standards) == (6, 3)


def test_fraction_cycle_fails(spark):
    std = spark.createDataFrame([(1, "A", "1.5")], "row_id long, id string, cyklus string")
    with pytest.raises(Exception, match="whole number"):
        T.coerce_cycles(std).collect()

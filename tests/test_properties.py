"""Properties over generated rows: decoding agrees with Python, filters only remove rows,
and neither row order nor partitioning changes results."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kurikat.operators import search as S
from kurikat.operators.ordering import number_rows
from kurikat.operators.prepare import prepare_materials
from kurikat.operators.taxonomy import consolidate, merge_labels

_text = st.text(alphabet=st.sampled_from(list("ab1 ,'\"[]()\t\\ňŽ.-")), max_size=12)
_item = st.one_of(
    st.integers(-5, 120).map(str),
    _text.map(repr),
    st.sampled_from(["None", "1.0", "01", "[1, 2]", "' x '", '"y"', "''"]),
)
_cell = st.one_of(
    st.none(),
    _text,
    st.lists(_item, max_size=5).map(lambda xs: "[" + ", ".join(xs) + "]"),
    st.lists(_item, max_size=4).map(lambda xs: "(" + ", ".join(xs) + ",)"),
    st.lists(_item, max_size=4).map(lambda xs: ", ".join(xs)),
    st.lists(_item, max_size=3).map(lambda xs: "[" + ",".join(xs)),
)
FAST = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


_rows = st.lists(
    st.tuples(
        st.sampled_from(["Zlomky", "zlomky a", "Úloha", "ÚLOHA 2", "", None, "Čas", "abeceda"]),
        st.sampled_from(["MAT", "SJL", "", None]),
        st.sampled_from(["['1']", "['2', '3']", "[]", "1, 3", None]),
        st.sampled_from(["['A']", "['A', 'B', 'A']", "[]", "C", None]),
    ),
    min_size=5,
    max_size=60,
)


def _materials(spark, rows):
    raw = spark.createDataFrame(
        [(i, t, "opis " + str(i % 3), s, c, k) for i, (t, s, c, k) in enumerate(rows)],
        "row_id long, resource_title string, description string, subject string, cyklus string, standard string",
    ).withColumn("keywords", F.lit(None).cast("string")).withColumn("link", F.lit(None).cast("string"))
    return prepare_materials(raw).checkpoint()


@FAST
@given(rows=_rows, query=st.sampled_from(["", "zlomky", "uloha", "a"]))
def test_filters_only_remove_rows(spark, rows, query):
    m = _materials(spark, rows)
    base = {r.row_id for r in S.filter_materials(m, query).collect()}
    narrower = {r.row_id for r in S.filter_materials(m, query, ["MAT"], ["1"], "A").collect()}
    assert narrower <= base
    for facet in (dict(subjects=["MAT"]), dict(cycles=["2"]), dict(standard_id="A")):
        assert {r.row_id for r in S.filter_materials(m, query, **facet).collect()} <= base


@FAST
@given(rows=_rows, parts=st.integers(1, 7))
def test_order_and_partitioning_change_nothing(spark, rows, parts):
    m = _materials(spark, rows)
    shuffled = m.orderBy(F.rand(parts)).repartition(parts)
    a = sorted(tuple(r) for r in number_rows(m.select("row_id", "resource_title"), S.browse_order()).collect())
    b = sorted(tuple(r) for r in number_rows(shuffled.select("row_id", "resource_title"), S.browse_order()).collect())
    assert a == b
    std = spark.createDataFrame(
        [(i, ["A", "B", "C"][i % 3], [" MAT", "SJL", None][i % 2], ["1", "x", "2.0"][i % 3], "t", "d", f"k{i % 4}") for i in range(len(rows))],
        "row_id long, id string, predmet string, cyklus string, typ string, definicia string, komponent string",
    )
    moved = std.orderBy(F.rand(7)).repartition(parts)
    assert sorted(consolidate(std).collect()) == sorted(consolidate(moved).collect())
    assert sorted(merge_labels(std).collect()) == sorted(merge_labels(moved).collect())


_cell_text = st.one_of(
    st.text(alphabet=st.sampled_from(list('ab ,"\\\n\r\tčŽ;\'[]ﬁ')), max_size=10),
    st.sampled_from(["NA", "null", " NaN ", "None", "n/a"]),
)


@FAST
@given(rows=st.lists(st.lists(_cell_text, min_size=8, max_size=8), min_size=1, max_size=40))
def test_csv_cells_round_trip(spark, rows):
    import csv
    import os
    import tempfile

    from kurikat.sources.csv import MISSING_VALUE_TOKENS, read_material_csv

    header = ["resource_title", "description", "subject", "cyklus", "keywords", "standard", "link", "resource_type"]
    path = os.path.join(tempfile.mkdtemp(prefix="kurikat-csv-"), "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)
    got = read_material_csv(spark, [path]).orderBy("line").collect()
    assert [r.line for r in got] == list(range(1, len(rows) + 1))
    for r, cells in zip(got, rows):
        assert [r[c] for c in header] == [None if v == "" or v in MISSING_VALUE_TOKENS else v for v in cells]

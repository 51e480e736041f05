"""Physical plans of searches over a written snapshot: pushdown, pruning, top-k, no Python."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from kurikat.jobs.common import prepared_materials
from kurikat.operators import search as S
from kurikat.sources.snapshot import write_table


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def snapshot(spark, small_tables):
    path = os.path.join(tempfile.mkdtemp(prefix="kurikat-plan-"), "materials.parquet")
    write_table(prepared_materials(spark, small_tables), path)
    return spark.read.parquet(path)


def test_search_page_is_jvm_top_k(snapshot):
    text = plan(S.search_page(snapshot, 1, 12, "úloha", ["Matematika"], ["2"]).select("position", "row_id"))
    assert "TakeOrderedAndProject" in text
    assert "StringContains(_search_text,uloha)" in text
    assert "In(subject" in text or "EqualTo(subject" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "description" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_result_summary_is_one_aggregate(snapshot):
    text = plan(S.result_summary(S.filter_materials(snapshot, "úloha"), 12))
    assert "ArrowEvalPython" not in text
    assert "ReadSchema: struct<_search_text:string>" in text


def test_link_counts_aggregate_partially(spark, small_tables):
    from kurikat.operators.taxonomy import link_counts

    text = plan(link_counts(prepared_materials(spark, small_tables)), "simple")
    assert "partial_count" in text
    # The list-decoding UDF runs once: no inferred filter evaluates it a second time.
    assert text.count("ArrowEvalPython") == 1

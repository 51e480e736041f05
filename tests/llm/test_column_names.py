"""Columns of the input keep their values, whatever they are called."""

from __future__ import annotations

import pytest

import corpus_pipeline
from kurikat.llm import mixing, substrings

NAMES = ["_row", "_id", "_tag", "_spans", "_kept", "_source", "_lot", "_block", "_start", "row", "id", "tag", "spans", "kept", "mix"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"some plain text number {i} " * 9, "a", "en", 5, *[f"{n}{i}" for n in NAMES]) for i in range(6)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string, lang string, n_chars long", *[f"{n} string" for n in NAMES]]))


def own(df) -> set:
    return set(map(tuple, df.select("doc_id", *NAMES).collect()))


def test_operators_keep_columns(docs):
    assert own(substrings.remove_repeats(docs)) == own(docs)
    assert own(mixing.mix(docs, max_repeats=2.0)) == own(docs)


def test_stages_keep_columns(spark, docs):
    assert own(corpus_pipeline.keep_first_of_near_duplicates(spark, docs, "")) <= own(docs)
    assert own(corpus_pipeline.cut_repeated_passages(spark, docs, "")) == own(docs)
    assert own(corpus_pipeline.mix_sources(spark, docs, "")) == own(docs)

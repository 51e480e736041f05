"""Related materials and course plans against brute force over whole tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from kurikat.operators import course
from kurikat.operators.related import related_materials

CONTENT = ["resource_title", "description", "subject", "cyklus", "keywords", "standard", "link", "resource_type"]


@pytest.fixture(scope="module")
def raw(tables):
    df = pd.read_parquet(f"{tables}/material_exports.parquet")
    return df.astype(object).where(df.notna(), None)


def best_sums(lists: list[set], contents: list, k: int) -> float:
    """The similarities of every row's truly best k others, added up."""
    ids = {i: n for n, i in enumerate(set().union(*lists))}
    member = np.zeros((len(lists), len(ids)), np.float32)
    for row, own in zip(member, lists):
        row[[ids[i] for i in own]] = 1
    shared, size = member @ member.T, member.sum(axis=1)
    similar = shared / np.maximum(size[:, None] + size - shared, 1)
    content = np.unique(contents, return_inverse=True)[1]
    similar[content[:, None] == content] = 0
    return float(np.sort(similar, axis=1)[:, -k:].sum())


def test_materials_with_equal_lists_are_related_but_copies_are_not(spark):
    # Made up for the test: one list on many rows, two of which are copies of each other.
    rows = [(i, f"text {max(i, 2)}", ["A", "B"]) for i in range(1, 9)] + [(9, "other", ["C"]), (10, "none", [])]
    materials = spark.createDataFrame(rows, "row_id long, content string, _standard_ids array<string>")
    got = related_materials(materials, k=3).collect()
    assert {r.row_id for r in got} == set(range(1, 9))
    assert all(r.similarity == 1 and {r.row_id, r.related_row_id} != {1, 2} for r in got)
    assert len(got) == 8 * 3

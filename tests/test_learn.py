"""Learned jobs: held-out accuracy, suggestion hit rate, and near duplicates on built rows."""

from __future__ import annotations

import collections
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kurikat.jobs import learn_jobs as LJ
from kurikat.operators import learn as L
from kurikat.operators.prepare import prepare_materials


def test_subject_inference_beats_majority(spark, tables):
    raw = pd.read_parquet(f"{tables}/material_exports.parquet").set_index("row_id")
    got = LJ.subject_inference(spark, tables).toPandas()
    held = got[got.held_out]
    truth = [str(raw.subject[r]).strip() for r in held.row_id]
    accuracy = sum(p == t for p, t in zip(held.predicted_subject, truth)) / len(truth)
    majority = collections.Counter(truth).most_common(1)[0][1] / len(truth)
    assert accuracy >= majority + 0.05
    no_subject = {r for r, s in raw.subject.items() if s is None or not str(s).strip()}
    assert set(got[~got.held_out].row_id) == no_subject
    assert set(held.row_id) == {r for r in raw.index if r % 10 == 0 and r not in no_subject}


@pytest.mark.parametrize("table, times", [("material_exports", 1), ("editorial_exports", 2)])
def test_standard_suggestions_find_held_out_links(spark, tables, table, times):
    """The editors' texts tell their standards, so they must do much better than popularity there."""
    materials = prepare_materials(spark.read.parquet(f"{tables}/{table}.parquet")).checkpoint()
    # Hide the links of every 10th tagged row and check they are suggested back.
    hidden = materials.filter((F.size("_standard_ids") > 0) & (F.col("row_id") % 10 == 0))
    truth = {r.row_id: set(r._standard_ids) for r in hidden.select("row_id", "_standard_ids").collect()}
    masked = materials.withColumn(
        "_standard_ids",
        F.when(F.col("row_id").isin(list(truth)), F.array().cast("array<string>")).otherwise(F.col("_standard_ids")),
    )
    got = L.suggest_standards(masked).toPandas()
    by_row = got.groupby("row_id").id.apply(set)
    hits = sum(1 for r, ids in truth.items() if by_row[r] & ids)
    counts = collections.Counter(i for ids in truth.values() for i in ids)
    popular = {i for i, _ in counts.most_common(3)}
    assert hits > times * sum(1 for ids in truth.values() if ids & popular)
    assert (got.groupby("row_id").size() == 3).all()


def test_near_duplicates_built_rows(spark):
    rnd = random.Random(7)
    words = ["zlomky", "delenie", "čítanie", "rozprávka", "úloha", "príklad", "sčítanie", "násobenie", "geometria", "uhol"]

    def text(n):
        return " ".join(rnd.choice(words) + str(rnd.randint(0, 999)) for _ in range(n))

    # Made up for the test: random word texts with an exact copy, a case and spacing variant,
    # a small edit and unrelated rows.
    base = text(120)
    other = text(120)
    rows = [
        (1, "Zlomky", base),
        (2, "Zlomky", base),  # exact copy of 1: one unit
        (3, "ZLOMKY ", base.replace(" ", "  ")),  # case and spacing variant
        (4, "Zlomky", base[:-20] + " koniec"),  # small edit at the end
        (5, "Iné", other),  # unrelated
        (6, None, None),  # empty row
    ]
    raw = spark.createDataFrame(
        [(r, t, d, "MAT", "[]", "", "[]", "", "") for r, t, d in rows],
        "row_id long, resource_title string, description string, subject string, cyklus string, keywords string, standard string, link string, resource_type string",
    )
    got = {r.row_id: (r.group_id, r.group_size, r.texts) for r in L.near_duplicates(prepare_materials(raw)).collect()}
    assert got == {1: (1, 4, 3), 2: (1, 4, 3), 3: (1, 4, 3), 4: (1, 4, 3)}


def test_suggestions_add_up_all_evidence(spark):
    # Made up for the test: texts, subjects and cycles that speak for different standards.
    rows = [(i, ["M", "S"][i % 2], [str(i % 3)], [f"ID{i % 7}", f"ID{i % 4}"] if i % 5 else [], f"slovo{i % 7} text{i % 6}") for i in range(120)]
    materials = spark.createDataFrame(rows, "row_id long, subject string, _cycles array<string>, _standard_ids array<string>, _search_text string")
    evidence: dict = {}
    for r in L.standard_evidence(materials.filter("size(_standard_ids) > 0")).collect():
        evidence.setdefault(r.feature.name, {})[r.id] = r.weight
    got: dict = {}
    for r in L.suggest_standards(materials).orderBy("row_id", "rank").collect():
        got.setdefault(r.row_id, []).append(r.score)
    # Overall popularity adds less than a millionth.
    for row_id, subject, cycles, ids, text in rows:
        scores: dict = {}
        for name in [] if ids else [*text.split(), f"{cycles[0]}|{subject.lower()}"]:
            for standard, weight in evidence.get(name, {}).items():
                scores[standard] = scores.get(standard, 0) + weight
        assert got.get(row_id, []) == pytest.approx(sorted(scores.values(), reverse=True)[:3], abs=1e-5)

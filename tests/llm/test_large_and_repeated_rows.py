"""Very long texts, repeated rows and held-out accuracy, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from kurikat.llm import mixing, quality, substrings


def prose(seed: int, words: int) -> str:
    """Words of two to nine letters, with a full stop now and then."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) + "." * (draw.random() < 0.1) for _ in range(words))


def test_passages_of_very_long_texts_and_repeated_rows_match_brute_force(spark):
    long = prose(1, 20_000)
    texts = {1: long, 2: prose(2, 50) + long[5_000:9_000] + prose(3, 50), 3: long[-150:], 4: long, 5: prose(4, 300) + long[7_000:7_099]}
    texts |= {i: prose(i, 15) + long[:120] + prose(-i, 15) for i in range(10, 40)}  # one passage, ever new surroundings
    rows = [*texts.items(), (2, texts[2]), (5, texts[5]), (5, texts[5])]
    seen: set[str] = set()
    expected = {}
    for i, text in sorted(texts.items()):
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 99):
            gone[s : s + 100] |= text[s : s + 100] in seen
            seen.add(text[s : s + 100])
        expected[i] = "".join(c for c, g in zip(text, gone) if not g)
    for partitions in (1, 7):  # copies in one batch are settled there, others only after they were dealt
        got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)).collect()
        assert Counter((r.doc_id, r.kept_text) for r in got) == Counter((i, expected[i]) for i, _ in rows)


def test_quality_is_told_on_documents_without_a_known_label(spark):
    good = [(i, prose(i, 80)) for i in range(0, 600, 2)]
    poor = [(i, "$$ buy | now % " * 20 + prose(i, 5)) for i in range(1, 600, 2)]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, quality int")
    held_out = [r for r in quality.score_documents(docs, labels).collect() if r.held_out]
    assert len(held_out) > 100
    assert sum(r.predicted == 1 - r.doc_id % 2 for r in held_out) >= 0.97 * len(held_out)


def test_sources_are_read_to_their_target_weights(spark):
    rows = [(i, prose(i, 5 + i % 30), "abc"[(i % 10 > 5) + (i % 10 > 8)]) for i in range(6000)]
    tokens = Counter()
    for _, text, source in rows:
        tokens[source] += len(text.split()) + 1
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2.0).collect()
    read = Counter()
    for r in mixed:
        read[r.source] += len(r.text.split()) + 1
    wanted = mixing.target_weights(dict(tokens), max_repeats=2.0)
    assert all(abs(read[s] / sum(read.values()) - wanted[s]) < 0.01 for s in "abc")
    times = Counter(r.doc_id for r in mixed)
    assert len(times) == len(rows) and max(times.values()) == 2


def test_copies_of_a_passage_are_not_dealt_to_several_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_OCCURRENCES", 5)
    passage = prose(5, 30)
    rows = [(i, passage) for i in range(40)] + [(40 + i, prose(50 + i, 9) + passage + prose(90 + i, 9)) for i in range(3)]
    texts = spark.createDataFrame(rows, "id long, text string").repartition(9).selectExpr("id", "xxhash64(text) AS tag", "text")
    asked = [a for r in substrings._compared_segments(texts).collect() for a in r.asked]
    assert asked and {a.shards for a in asked} == {1}


def test_common_passage_in_different_texts_is_shared_out_by_its_surroundings(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_OCCURRENCES", 40)
    rows = [(i, prose(1000 + i, 12) + prose(5, 30)[:60] + prose(2000 + i, 12)) for i in range(300)]
    texts = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "xxhash64(text) AS tag", "text")
    compared = substrings._compared_segments(texts).localCheckpoint()
    assert max(a.shards for r in compared.collect() for a in r.asked) > 1
    # A shard of its own for each anchor: no string has to be handed on and merged.
    assert {r.shards for r in substrings._dealt_segments(texts, compared).collect()} == {1}

"""The training-data operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kurikat.llm import language_model, mixing, neighbours, pieces, quality, rules, simhash, substrings, tokens, warc
from kurikat.session import scratch_path

DOCS = "doc_id long, text string, source string, fingerprint string"
_random = random.Random(3)
_words = ["alpha", "beta", "gamma", "delta", "Über", "été", "x", "zeta,"]
_long = " ".join(_random.choice(_words) + str(i % 97) for i in range(400))
TEXTS = [None, "", " \n\t ", "one", _long, _long, "Start " + _long[:900] + " end", "The " * 300, "a b c d e " * 5, "日本 語 🙂 " * 20, _long[500:]]
ROWS = [(i, t, "hot" if i % 3 else None, None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 2)) for i in range(len(ROWS))], "doc_id long, quality int")


def test_near_duplicates_match_all_pairs(docs, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(int(r.fingerprint, 16) == prints[i] for i, r in got.items())
    assert simhash.near_duplicates(empty).count() == 0


def test_long_and_short_posting_lists_link_alike():
    random = np.random.default_rng(1)
    for spread, size in ((9, 200), (14, 700), (20, 700), (24, 700)):
        prints = np.unique(random.integers(0, 1 << spread, size).astype(np.uint64))
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
        root = np.arange(len(prints))
        while (least := np.where(near, root, len(prints)).min(axis=1)).tolist() != root.tolist():
            root = least
        assert simhash._sets_by_comparing(prints, 2).tolist() == root.tolist()
        assert simhash._sets_by_flips(prints, 2).tolist() == root.tolist()


def test_repeated_strings_match_brute_force(docs, empty, monkeypatch):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s : s + 100] |= data[s : s + 100] in seen
            seen.add(data[s : s + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    for occurrences in (20_000, 1):  # the second deals every anchor to several shards
        monkeypatch.setattr(substrings, "SHARD_OCCURRENCES", occurrences)
        got = substrings.remove_repeats(docs).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected
    assert substrings.remove_repeats(empty).count() == 0


def test_rule_statistics_and_learning(docs, empty, labels):
    got = {r.doc_id: r for r in rules.judge_documents(docs, labels).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert not (got[i].base_failed and got[i].kept)
    assert rules.judge_documents(empty, labels).count() == 0


def test_learned_rules_find_a_planted_threshold(spark):
    rows = [(i, f"word{i} " * (3 if i % 4 else 1) + "plain text of enough words here today " + "# " * (30 * (i % 4 == 0))) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(240)], "doc_id long, quality int")
    statistics = rules.document_statistics(docs).join(known.selectExpr("doc_id", "quality = 0 as poor"), "doc_id")
    learned = rules.learn_rules(statistics)
    judged = statistics.select("poor", rules.verdict(learned).alias("kept")).collect()
    assert learned and all(r.kept != r.poor for r in judged)


def test_rules_are_learned_for_every_kind_of_poor_text(spark):
    kinds = len(rules.FEATURES)
    rows = [(i, i % 20 < kinds, *(10.0 if i % 20 == k else 1.0 for k in range(kinds))) for i in range(1200)]
    labelled = spark.createDataFrame(rows, ", ".join(["doc_id long, poor boolean", *(f"{f} double" for f in rules.FEATURES)]))
    learned = rules.learn_rules(labelled)
    assert len(learned) == kinds
    assert labelled.filter(rules.verdict(learned) == F.col("poor")).count() == 0


def test_quality_scores(spark, docs, empty, labels):
    got = quality.score_documents(docs, labels).collect()
    assert len(got) == len(ROWS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert quality.score_documents(docs, labels.limit(0)).count() == len(ROWS)
    assert quality.score_documents(empty, labels).count() == 0


def test_mixture_repeats_small_sources_and_drops_nothing(spark, docs, empty):
    rows = [(i, "w " * 20, "big" if i % 10 else "small", None) for i in range(1000)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), max_repeats=3.0)
    reads = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert reads["big"] == 900 and abs(reads["small"] - 300) <= 3
    assert mixing.mix(docs, max_repeats=2.0).select("doc_id").distinct().count() == len(ROWS)
    assert mixing.mix(empty, max_repeats=2.0).count() == 0
    weights = mixing.target_weights({"a": 900, "b": 100}, target_entropy=0.5)
    assert abs(mixing.entropy(weights) - 0.5) < 1e-6


def test_mixture_reaches_entropies_below_that_of_the_shares():
    assert abs(mixing.entropy(mixing.target_weights({"a": 900, "b": 100}, target_entropy=0.1)) - 0.1) < 1e-6
    assert mixing.target_weights({"a": 900, "b": 100}, target_entropy=0.0) == pytest.approx({"a": 0.9, "b": 0.1})
    assert mixing.target_weights({"a": 5, "b": 5}, target_entropy=0.1) == {"a": 0.5, "b": 0.5}


def test_pages_survive_their_archive(spark):
    pages = [(1, "http://a.example/\r\nx", "<p>WARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"), (2, None, "<p>é</p>"), (3, "u", "<p>é</p>"), (4, "u", None), (5, "u", "")]
    path = scratch_path(spark, "test-warc")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "page_id", "url", "html")
    got = {r.page_id: r for r in warc.resolve_revisits(warc.assemble_transactions(warc.read_records(spark, path))).collect()}
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len((h or "").encode()) for i, _, h in pages}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 2, 4: None, 5: 4}


def test_pages_with_missing_or_repeated_ids_are_captures_of_their_own(spark):
    pages = [(None, "a", "<p>one</p>"), (None, "b", "<p>two, longer</p>"), (7, "c", "<p>three</p>"), (7, "d", "<p>and four</p>"), (7, "e", "<p>three</p>"), (9, "f", "<p>one</p>")]
    path = scratch_path(spark, "test-warc")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "page_id", "url", "html")
    got = warc.resolve_revisits(warc.assemble_transactions(warc.read_records(spark, path))).collect()
    assert sorted((r.target_uri, r.page_id, r.payload_bytes) for r in got) == [(u, i, len(h)) for i, u, h in pages]
    assert {r.target_uri: r.refers_to for r in got if r.record_type == "revisit"} in ({"a": 9, "c": 7}, {"a": 9, "e": 7})


def test_token_blocks_round_trip_whole_and_from_checkpoints():
    ids = np.random.default_rng(2).zipf(1.3, 1_500_000).clip(max=40_000).astype(np.uint32)
    table = tokens.Frequencies.from_counts(np.bincount(ids))
    lanes, offsets, states, words = tokens.encode_block(ids, table)
    assert (tokens.decode_block(len(ids), lanes, offsets, states, words, table) == ids).all()
    span = tokens.CHECKPOINT_STEPS * lanes
    assert (tokens.decode_block(len(ids), lanes, offsets, states, words, table, 1, 1) == ids[span : 2 * span]).all()


def test_token_files_hold_the_tokenizers_ids(spark, docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    path = scratch_path(spark, "test-tokens")
    tokens.write_documents(docs, path, file)
    for r in sorted(tokens.read_tokens(spark, path).collect()):
        ids = [*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    tokens.write_documents(empty, path + "-empty", file)
    assert tokens.read_tokens(spark, path + "-empty").count() == 0


def test_pieces_equal_the_library_and_decode(spark, docs):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=file), pieces.PieceEncoder.load(file)
    rows = docs.select("doc_id", pieces.encode("text", encoder).alias("ids")).select("*", pieces.decode("ids", encoder).alias("text")).collect()
    for r in rows:
        assert r.ids == library.encode(TEXTS[r.doc_id] or "") and r.text == (TEXTS[r.doc_id] or "")


def test_unigram_pieces_have_the_best_score():
    encoder = pieces.PieceEncoder({p: (i, s) for i, (p, s) in enumerate({"a": -3.0, "b": -3.0, "ab": -4.0, "aba": -4.5, "ba": -3.5}.items())}, [0] * 256, merges=False)
    assert list(encoder.segment(["aba", "abab", "abba"])) == [["aba"], ["aba", "b"], ["ab", "ba"]]


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)] + [(i, [1.0] * 8) for i in range(400, 430)]
    odd = [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [1.0, 2.0])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    found = 0
    for q in range(0, 430, 100):
        near = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(near)), near)) if i != q][:10]
        found += len({r.vec_id for r in got if r.query_id == q} & set(best))
    assert {r.query_id for r in got} == {0, 100, 200, 300, 400} and found >= 45
    assert [r.vec_id for r in sorted(got) if r.query_id == 400] == list(range(401, 411))


def test_language_model_base_is_exact(docs, empty):
    got = language_model.score_documents(docs).collect()
    assert len(got) == len(ROWS) and all(r.score < 0 for r in got)
    assert all(r.n_tokens == len((TEXTS[r.doc_id] or "").encode().split()) + 1 for r in got)
    assert all(r.n_known == r.n_tokens for r in got if not r.held_out)
    assert language_model.score_documents(empty).count() == 0


@pytest.mark.parametrize("deleted", [1 << 40, 1])  # no text or every text is kept back for the weights, which so stay at one half
def test_language_model_counts_ngrams_of_all_words(spark, monkeypatch, deleted):
    rng = random.Random(5)  # made-up words, more than any short list of common ones
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(300)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, "", texts[0]])]
    monkeypatch.setattr(language_model, "DELETED", deleted)
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    grams: Counter = Counter()
    for i, text in rows:
        words = ["\n", *text.split(), "\n"]
        if not got[i].held_out:
            grams.update(tuple(words[k - n : k]) for k in range(2, len(words) + 1) for n in (1, 2, 3) if k >= n)
    total, different = (f(n for g, n in grams.items() if len(g) == 1) for f in (sum, lambda x: len(list(x))))
    assert different > 1023 and any(r.held_out for r in got.values()) and got[0].train_tokens == total
    for i, text in rows:
        words, score = ["\n", *text.split(), "\n"], 0.0
        for k in range(1, len(words)):
            p = (grams[words[k],] + 1) / (total + different + 1)
            for n in (1, 2)[: k]:
                context = tuple(words[k - n : k])
                seen = grams[context]
                p = (p + grams[*context, words[k]] / seen) / 2 if seen else p
            score += np.log10(p)
        assert abs(got[i].score - score) < 1e-6 * abs(score)


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    rng = random.Random(8)  # texts made up for the test: plain words are good, rows of signs are poor

    def text(good: bool) -> str:
        return " ".join(rng.choice("river stone window garden letter morning".split()) + str(rng.randrange(999)) if good else rng.choice(["#", "$$", "!!!"]) for _ in range(60))

    known = [(i, text(i % 2 == 1)) for i in range(200)]
    good, other, poor = text(True), text(True), text(False)
    spark.createDataFrame([(i, i % 2) for i, _ in known], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, poor), (None, good), (901, good), (901, good), (901, other), (902, poor), (902, other)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([r for r in known if r[0] % 2] + [r for r in odd if r[1] != poor])
    first = corpus_pipeline.keep_first_of_near_duplicates(spark, spark.createDataFrame(odd, docs.schema), str(tmp_path))
    assert Counter(map(tuple, first.collect())) == Counter([(901, good), (901, other), (902, poor)])

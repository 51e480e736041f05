"""Near-duplicates by MinHash, the Merkle manifest and tokenizer alignment against brute force.

All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from kurikat.llm import alignment, merkle, minhash
from kurikat.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, set long, row string, `group` string"
_random = random.Random(8)
LONG = " ".join(f"w{_random.randrange(9000)}" for _ in range(20_000))
WORDS = LONG.split()[:200]


def _edited(changes: int) -> str:
    return " ".join("new" if i < changes * 9 and i % 9 == 0 else w for i, w in enumerate(WORDS))


TEXTS = [
    None, "", " \n ", "one", "ONE", "one two", " ".join(WORDS), " ".join(WORDS).upper(), _edited(2), _edited(4), _edited(8),
    LONG, LONG + " end", "Été 日本 語 🙂  x\n\n y ", "<|endoftext|> <s> a▁b", "\r\n;\r\n foo", "don't, 's  t!", "नमस्ते दुनिया " * 3,
]
ROWS = [(i, t, ["b", None, "é", "a"][i % 4] if i % 3 else "a", 7, "x", None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[6], (None, "one", None, 1, None, "g")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_minhash_groups_match_all_pairs(docs, empty, monkeypatch):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j, y in enumerate(sets) if x and y and 5 * len(x & y) >= 4 * len(x | y))]) for i, x in enumerate(sets)]
    expected = Counter((i, len(sets[i]), group[i], group[i] == i) for i in [*range(len(sets)), 6])
    expected[None, 1, 3, False] += 1  # the row without an id joins the other copies of its text
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == expected
    assert minhash.near_duplicates(empty).count() == 0
    # Without stars every link has to be found within its bucket, here dealt into parts of few sets.
    monkeypatch.setattr(minhash, "STARS", 0)
    monkeypatch.setattr(minhash, "BLOCK_SETS", 3)
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == expected


def test_signatures_agree_as_often_as_sets_are_similar():
    random_hashes = np.random.default_rng(2)
    for size in (5, 60, 3000):
        agree = []
        for _ in range(60):
            union = random_hashes.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            one, other = np.sort(union), np.sort(union[: size * 4 // 5])
            agree.append((minhash.signature(one) == minhash.signature(other)).mean())
        assert np.mean(agree) == pytest.approx(0.8, abs=0.06)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0]


@pytest.mark.parametrize("height", [10, 1])  # the second needs several tiers of blocks
def test_manifest_root_and_paths(spark, docs, empty, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "LEAVES", 1 << height)
    path = scratch_path(spark, "manifest")
    rows = docs.withColumn("leaf", merkle.leaf("doc_id", "text"))
    merkle.write_manifest(rows, path, "leaf", "lang", "doc_id")
    spelled = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append((-1 if r.doc_id is None else r.doc_id, digest(spelled(r.doc_id), spelled(r.text))))
    subroots = {lang: tree([leaf for _, leaf in sorted(own)]) for lang, own in groups.items()}
    root = tree([subroots[lang] for lang in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))])
    assert merkle.read_root(spark, path) == root
    found = merkle.read_paths(spark, path).withColumn("folded", merkle.fold("digest", "path")).withColumn("wrong", merkle.fold(F.lit("0" * 64), "path"))
    found = found.select("row.*", "digest", "subroot", "folded", "wrong").collect()
    assert len(found) == docs.count()
    assert all(r.folded == root != r.wrong and r.leaf == r.digest and r.subroot == subroots[r.lang] for r in found)
    none = scratch_path(spark, "manifest")
    merkle.write_manifest(empty.withColumn("leaf", merkle.leaf("doc_id")), none, "leaf", "lang", "doc_id")
    assert merkle.read_root(spark, none) is None and merkle.read_paths(spark, none).count() == 0


def test_block_addresses_fill_a_tree():
    for levels in range(1, 12):
        places = np.concatenate([merkle.address(levels, d, np.arange(1 << d)) for d in range(levels)])
        assert sorted(places.tolist()) == list(range((1 << levels) - 1))


def test_alignment_matches_decoded_bytes(docs, empty):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printed} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printed)}

    def groups(text: str | None) -> tuple[int, int, str]:
        if not text:
            return 0, 0, ""
        pieces = b.encode(text)
        sides = [
            [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
            [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in pieces],
        ]
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in sides):
            return 0, 0, ""
        ends = [dict(zip(np.cumsum([len(s) for _, s in side]).tolist(), range(1, len(side) + 1))) for side in sides]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        named = [[str(i) for i, _ in side] for side in sides]
        return len(sides[0]), len(sides[1]), ";".join(
            "|".join(",".join(names[x:y]) for names, x, y in zip(named, before, after)) for before, after in zip(cuts, cuts[1:])
        )

    aligned = alignment.align(docs, *files)
    expected = {i: groups(t) for i, t in enumerate(TEXTS)}
    got = aligned.collect()
    assert len(got) == len(ROWS) + 2
    assert all((r.n_a, r.n_b, r.groups) == (expected[r.doc_id] if r.doc_id is not None else expected[3]) for r in got)

    last = lambda g: tuple(int(side.split(",")[-1]) for side in g.split("|"))
    links = {i: [last(g) for g in text.split(";")] if text else [] for i, (_, _, text) in expected.items()}
    counts = Counter(x for i in [*links, 6, 3] for x in links[i])
    most: Counter = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    weighed = alignment.weigh_links(aligned, alignment.count_links(aligned), files[1]).filter("doc_id is not null").collect()
    for r in weighed:
        own = links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own))
    nothing = alignment.align(empty, *files)
    assert alignment.weigh_links(nothing, alignment.count_links(nothing), files[1]).count() == 0

"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked within a few bits.

Finding the links uses an inverted index over the fingerprints' byte positions. Fingerprints that
differ in at most ``b`` bits differ in at most ``b`` of their 8 bytes, so a pair shares at least
``8 - b`` positional bytes. The index is keyed by two of the four byte pairs at once (six keys a
fingerprint): with up to two differing bytes, at least two byte pairs agree, so every linked pair
meets under some key, and a posting list holds 2**-32 of unrelated fingerprints instead of 2**-8.
Inside a list the shared positional bytes of each pair are tallied, pairs below the guaranteed
minimum are passed over, and the rest are verified by their differing bits.

Only distinct fingerprints are indexed, so copies cost nothing, and a posting list reports its
connected sets (one row per member), never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.llm.batches import as_bytes, whole_groups
from kurikat.operators.graph import components
from kurikat.session import shared_dir

HASH_SEED = 42
MAX_BITS = 2
# Posting lists up to this size compare their members directly; in longer ones every member looks
# up the fingerprints a few flipped bits away, which grows with the list and not with its square.
DIRECT_SIZE = 500


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: ASCII letters lower-cased, words split at ASCII white space,
    shingles of ``shingle`` words counted with repeats (the whole text if it has fewer words).
    A bit is set when more than half of the shingle hashes have it; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams: Iterable[bytes] = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number, one row per input row."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in as_bytes(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(sign, "doc_id long, print long")


def _near(some: np.ndarray, others: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``others`` lie within ``bits`` of any of ``some``."""
    found = np.zeros(len(others), bool)
    for start in range(0, len(some), 64):
        diff = some[start : start + 64, None] ^ others[None, :]
        shared = np.zeros(diff.shape, np.uint8)
        for position in range(8):
            shared += ((diff >> np.uint64(8 * position)) & np.uint64(255)) == 0
        row, col = np.nonzero(shared >= 8 - bits)
        found[col[np.bitwise_count(diff[row, col]) <= bits]] = True
    return found


def _sets_by_comparing(prints: np.ndarray, bits: int) -> np.ndarray:
    """Connected sets of a short list: each is followed from its first member."""
    root = np.arange(len(prints))
    rest = np.arange(len(prints))
    while len(rest):
        first, rest = rest[0], rest[1:]
        frontier = prints[[first]]
        while len(frontier) and len(rest):
            hit = _near(frontier, prints[rest], bits)
            root[rest[hit]] = first
            frontier, rest = prints[rest[hit]], rest[~hit]
    return root


def _sets_by_flips(prints: np.ndarray, bits: int) -> np.ndarray:
    """Connected sets of a long list: for every pattern of flipped bits, all members look up their
    partner at once, and sets that a partner joins are merged."""
    root = np.arange(len(prints))
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    free = [np.uint64(1 << i) for i in range(64) if varying >> i & 1]
    for flips in (f for n in range(1, bits + 1) for f in combinations(free, n)):
        probe = prints ^ np.bitwise_or.reduce(np.array(flips, np.uint64))
        partner = np.minimum(np.searchsorted(prints, probe), len(prints) - 1)
        member = np.flatnonzero(prints[partner] == probe)
        partner = partner[member]
        while (apart := root[member] != root[partner]).any():
            member, partner = member[apart], partner[apart]
            ends = np.sort([root[member], root[partner]], axis=0)
            np.minimum.at(root, ends[1], ends[0])
            while (root[root] != root).any():
                root = root[root]
    return root


def linked_sets(prints: np.ndarray, bits: int = MAX_BITS) -> np.ndarray:
    """For sorted distinct fingerprints, the index of the first member of each one's connected set."""
    return (_sets_by_flips if len(prints) > DIRECT_SIZE else _sets_by_comparing)(prints, bits)


def _tally(table: pa.Table, bits: int) -> pa.RecordBatch:
    """Connected sets of every posting list in the table: (posting, head, print) of sets over one."""
    key = table.column("posting").to_numpy()
    prints = table.column("print").to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    out: list[tuple[np.ndarray, np.ndarray]] = []
    pair = starts[sizes == 2]  # by far the most lists: checked all at once
    near = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= bits]
    out += [(near, near), (near, near + 1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        order = start + np.argsort(prints[start : start + size])
        root = linked_sets(prints[order], bits)
        in_set = np.bincount(root, minlength=size)[root] > 1
        out.append((order[root[in_set]], order[in_set]))
    head, member = (np.concatenate(x).astype(np.int64) for x in zip(*out))
    signed = prints.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(key[head]), pa.array(signed[head]), pa.array(signed[member])], ["posting", "head", "print"])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (smallest doc_id reachable over links)
    for every row of ``docs``; fingerprints link when at most ``bits`` (0 to 2) of their bits differ.

    Texts without words share fingerprint 0 and link like any other. Rows with a null doc_id
    keep it; a component of such rows only has a null component_id. Repeated rows are each kept.
    Other columns of ``docs`` are ignored whatever their names; an empty table gives an empty one.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be 0 to {MAX_BITS}")
    shared_dir(docs.sparkSession)
    signed = with_fingerprint(docs, id_col, text_col, shingle).checkpoint(eager=True)
    parts = [F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [
        F.lit(n << 32).bitwiseOR(F.shiftleft(parts[a], 16)).bitwiseOR(parts[b])
        for n, (a, b) in enumerate(combinations(range(4), 2))
    ]
    index = signed.select("print").distinct().select(F.explode(F.array(*keys)).alias("posting"), "print")
    postings = index.repartition("posting").sortWithinPartitions("posting")
    sets = postings.mapInArrow(
        lambda batches: (_tally(t, bits) for t in whole_groups(batches, "posting")), "posting long, head long, print long"
    )
    groups = components(sets.select(F.struct("posting", "head").alias("row_id"), F.col("print").alias("id")))
    groups = groups.select(F.col("id").alias("print"), F.col("group_id").alias("_group"))
    labelled = signed.join(groups, "print", "left").withColumn("_group", F.coalesce("_group", "print"))
    heads = labelled.groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(heads, "_group").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

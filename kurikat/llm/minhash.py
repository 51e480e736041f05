"""MinHash near-duplicates: one permutation, optimal densification, banded buckets, verified stars.

A document's shingles are hashed once. The hashes' range is cut into 252 bins, and the smallest hash
of each bin is the signature. An empty bin borrows from the first filled one in a random order of its
own, the same for all documents, so bins agree as often as the sets are similar, in short texts too.
Six bins form a band; sets that are equal in a band share a bucket. At a similarity of 0.8 a pair
misses all 42 buckets three times in a million, and less often above.

A bucket of n sets gives n - 1 candidate pairs: a star around one of them. Each pair is verified on the
full shingle sets. A bucket whose sets are in several groups after that gets a second star, around another
set. What is still apart then is compared within the bucket, some hundred sets at a time, on the full sets
wherever signatures agree about as often as those of similar sets do. So no link is lost to the choice of
centres, and only links leave the task. Copies count once, so a large group of them adds no pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.llm.batches import as_bytes, whole_groups
from kurikat.operators.graph import components
from kurikat.session import scratch_path

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 42
ROWS = 6
STARS = 2
BLOCK_SETS = 500
BINS = BANDS * ROWS
_random = np.random.default_rng(20)
# For each bin all bins in a random order, and odd factors that mix a band into one key.
_ORDERS = np.argsort(_random.random((BINS, BINS)), axis=1)
_FACTORS = _random.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """The sorted distinct hashes of a UTF-8 text's word shingles: ASCII letters lower-cased, words split
    at ASCII white space, the whole sequence if it has fewer words, nothing without words."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, grams, repeat(0)), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; ``hashes`` are sorted and not empty."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    least = np.zeros(BINS, np.uint64)
    least[bins[first]] = hashes[first]
    orders = _ORDERS[~filled]
    lender = orders[np.arange(len(orders)), filled[orders].argmax(axis=1)]
    least[~filled] = least[lender]
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    keys = (least.reshape(BANDS, ROWS) * _FACTORS).sum(axis=1, dtype=np.uint64)
    return ((keys ^ (keys >> np.uint64(31))) * _FACTORS[:, 0]).view(np.int64)


def _sketch(shingle: int):
    def run(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for text in as_bytes(texts):
            hashes = shingle_set(text, shingle)
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            keys.append(band_keys(signature(hashes)) if len(hashes) else np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["size", "digest", "keys"])

    return F.arrow_udf(run, "size long, digest binary, keys array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The ``pairs`` (one, centre) whose shingle sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = lru_cache(64)(lambda text: shingle_set(text, shingle))
        for b in batches:
            keep = []
            for one, centre in zip(as_bytes(b.column(2)), as_bytes(b.column(3))):
                x, y = hashes(one), hashes(centre)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared >= similarity * (len(x) + len(y) - shared) * (1 - 1e-12))
            yield b.select(["one", "centre"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.select(F.col("set").alias("one"), F.col("text").alias("one_text")), "one")
    both = both.join(texts.select(F.col("set").alias("centre"), F.col("text").alias("centre_text")), "centre")
    return both.select("one", "centre", "one_text", "centre_text").mapInArrow(compare, "one long, centre long")


def _marks(shingle: int):
    """A byte for every bin of a text's signature."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([signature(shingle_set(t, shingle)).astype(np.uint8).tobytes() for t in as_bytes(texts)], pa.binary())

    return F.arrow_udf(run, "binary")


def _cells(table: pa.Table) -> Iterator[pa.Table]:
    """The parts of a sorted table that are alike in key, low and high."""
    keys = np.stack([table.column(c).to_numpy() for c in ["key", "low", "high"]])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), table.num_rows]):
        yield table.slice(start, end - start)


def _still_apart(buckets: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links (one, centre) of sets that share a bucket but no group.

    A large bucket is dealt into parts, and each pair of parts is a task's work by itself. Full sets are
    compared where signatures agree often enough, up to five standard deviations below what similar sets
    have on average, and only in the first band that the two share.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in (c for table in whole_groups(batches, "key", "low", "high") for c in _cells(table)):
            sets, sizes, groups, part = (cell.column(c).to_numpy() for c in ["set", "size", "group", "part"])
            marks = np.frombuffer(b"".join(as_bytes(cell.column("marks").combine_chunks())), np.uint8).reshape(-1, BANDS, ROWS)
            flat = marks.reshape(-1, BINS)
            words = as_bytes(cell.column("text").combine_chunks())
            hashes = cache(lambda n: shingle_set(words[n], shingle))
            band = (marks == marks[0]).all(axis=(0, 2)).argmax()
            low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
            others = np.flatnonzero(part == high)
            for i in np.flatnonzero(part == low):
                fits = (groups[others] != groups[i]) & ((sets[others] < sets[i]) | (low != high))
                small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                near = others[fits & (small >= large * similarity * (1 - 1e-12))]
                agree = flat[near] == flat[i]
                margin = 5 * np.sqrt(similarity * (1 - similarity) / np.minimum(BINS, np.minimum(sizes[near], sizes[i])))
                near = near[np.count_nonzero(agree, axis=1) >= BINS * (similarity - margin)]
                near = near[(marks[near] == marks[i]).all(axis=2).argmax(axis=1) == band]
                if not len(near):
                    continue
                own, rest = hashes(i), [hashes(n) for n in near]
                held = np.concatenate(rest)
                found = own[np.minimum(np.searchsorted(own, held), len(own) - 1)] == held
                shared = np.add.reduceat(found, np.cumsum([0, *map(len, rest[:-1])]), dtype=np.int64)
                near = near[shared >= similarity * (sizes[near] + sizes[i] - shared) * (1 - 1e-12)]
                pair = [pa.array(np.maximum(sets[near], sets[i])), pa.array(np.minimum(sets[near], sets[i]))]
                yield pa.RecordBatch.from_arrays(pair, ["one", "centre"])

    members = texts.join(buckets.select("set").distinct(), "set", "left_semi").select("set", "text", _marks(shingle)("text").alias("marks"))
    parts = buckets.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("parts"))
    dealt = buckets.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set", "size", "group"
    )
    # With a number of partitions given, they aren't merged again for being small: the work lies in the comparing.
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cells.join(members, "set").repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high")
    return placed.mapInArrow(compare, "one long, centre long")


def _star_pairs(buckets: DataFrame, stars: DataFrame, similarity: float) -> DataFrame:
    """Pairs (one, centre) of each bucket's centre and its sets of other groups."""
    pairs = buckets.join(stars, "key").filter(
        (F.col("set") != F.col("star.set")) & (F.col("group") != F.col("star.group"))
        & (F.least("size", "star.size") >= F.greatest("size", "star.size") * similarity * (1 - 1e-12))
    )
    return pairs.select(F.greatest("set", "star.set").alias("one"), F.least("set", "star.set").alias("centre")).distinct()


def _groups(buckets: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """(set, group) of all sets that link to another; ``buckets`` holds (key, set, size)."""
    nothing = buckets.sparkSession.createDataFrame([], "set long, group long")
    labels, links = nothing, None
    for turn in range(STARS + 1):
        labelled = buckets.join(labels, "set", "left").withColumn("group", F.coalesce("group", "set"))
        mixed = labelled.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most")
        buckets = labelled.join(mixed.select("key"), "key").checkpoint(eager=True)
        if buckets.isEmpty():
            break
        # The same order of sets in all buckets: those that share many of them mostly share the centre too.
        order = F.xxhash64(F.lit(turn), "set") if turn else F.col("set")
        stars = buckets.groupBy("key").agg(F.min_by(F.struct("set", "size", "group"), order).alias("star"))
        if turn < STARS:
            found = _verified(_star_pairs(buckets, stars, similarity), texts, shingle, similarity)
        else:
            found = _still_apart(buckets, texts, shingle, similarity)
        found = found.checkpoint(eager=True)
        links = found if links is None else links.unionByName(found)
        if not found.isEmpty():
            members = links.select(F.col("centre").alias("row_id"), F.explode(F.array("one", "centre")).alias("id"))
            labels = components(members).select(F.col("id").alias("set"), F.col("group_id").alias("group"))
        buckets = buckets.drop("group").join(stars.select("key", F.col("star.set").alias("set")), ["key", "set"], "left_anti")
    return labels


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY
) -> DataFrame:
    """doc_id, n_shingles (distinct ones), component_id (smallest doc_id reachable over links) and kept
    (whether that is the row's own) for every row of ``docs``. Documents link when their sets of
    shingles have at least ``similarity`` (0.8 or more) of their union in common.

    Texts that are null or have no words link with nothing. Repeated rows each get a row and link like
    other copies. A component without any id has none; its rows are kept. Other columns are ignored
    whatever their names, and an empty table gives an empty one.
    """
    if not SIMILARITY <= similarity <= 1:
        raise ValueError(f"similarity must be {SIMILARITY} to 1")
    spark = docs.sparkSession
    path = scratch_path(spark, "sketches")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketched = texts.withColumn("sketch", _sketch(shingle)("text")).withColumn("set", F.monotonically_increasing_id())
    sketched.select("set", "doc_id", "text", "sketch.*").write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    # The first row with a set stands for all its copies.
    sets = rows.filter("size > 0").groupBy("digest").agg(F.min("set").alias("set"), F.min("doc_id").alias("first")).checkpoint(eager=True)
    keyed = rows.select("set", "size", F.explode("keys").alias("key")).join(sets.select("set"), "set", "left_semi")
    shared = keyed.groupBy("key").agg(F.min("set").alias("least"), F.max("set").alias("most")).filter("least < most")
    buckets = keyed.join(shared.select("key"), "key").checkpoint(eager=True)
    candidates = scratch_path(spark, "candidates")
    alike = rows.select("set", "text").join(buckets.select("set").distinct(), "set", "left_semi")
    alike.write.option("compression", "zstd").parquet(candidates)
    groups = sets.join(_groups(buckets, spark.read.parquet(candidates), shingle, similarity), "set", "left").withColumn("group", F.coalesce("group", "set"))
    firsts = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(firsts, "group").select("digest", "component_id")
    linked = rows.select("doc_id", F.col("size").alias("n_shingles"), "digest").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

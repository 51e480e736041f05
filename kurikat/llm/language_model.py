"""Language-model scores by deleted interpolation of word n-grams, beside a word unigram base.

The model predicts each word from none, one and two words before it. For every context length it has
the maximum-likelihood estimate from the training texts, and mixes it with the shorter contexts'
estimate by a weight that depends on how often the context was seen. The weights are learned by
expectation-maximisation on training texts deleted from the counts, which count again for the scores.

The n-grams cover the whole vocabulary, so their table grows with the corpus and no task can hold it.
Texts are packed into blocks, and every block sends its distinct n-grams, as sorted 64-bit keys, to
the shards that own them. A shard adds up the counts and answers each block with the totals in the
order of its keys. One exchange so both counts the corpus and looks every document up in the counts.
A context's count is that of the n-gram it is, so nothing else has to be looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.llm.batches import Numbering, as_bytes, whole_groups
from kurikat.session import scratch_path

END = b"\n"  # ends each text, and stands before its first word; words hold no white space
ORDER = 2
BUCKETS = 24
DELETED = 32  # one training text in so many is kept from the counts, for the weights
EM_STEPS = 6
BLOCK_BYTES = 8 << 20  # of text
SHARD_BYTES = 32 << 20  # of text whose n-grams of one length a shard takes
LEAST_SHARDS = 64  # so that a small corpus is spread over tasks too
COUNTED, KEPT_BACK, HELD_OUT = range(3)  # what a block's texts are for
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _press(values: np.ndarray) -> bytes:
    """64-bit numbers, first all their lowest bytes, then the next ones: high bytes are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), 1)


def _unpress(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).reshape(-1).view(np.uint64)


def ngrams(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """For every word the keys of the one, two and three words that end there, and where texts start.
    At a text's start three words would reach into the text before; that key has no meaning."""
    number = Numbering()
    words = [number.of([*t.lower().split(), END]) for t in texts]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
    keys = [hashes[np.concatenate(words)]]
    for _ in range(ORDER):
        keys.append(np.roll(keys[-1], 1) * _SPREAD + keys[0])
    return keys, np.cumsum([0, *map(len, words[:-1])])


def _inside(keys: list[np.ndarray], starts: np.ndarray) -> list[np.ndarray]:
    return [*keys[:ORDER], np.delete(keys[ORDER], starts)]


def pack_texts(rows: DataFrame) -> DataFrame:
    """Rows of (doc_id, part, text) as blocks of texts for one purpose."""

    def block(part: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        sizes = list(map(len, texts))
        columns = {
            "part": pa.array([part], pa.int32()), "bytes": pa.array([sum(sizes)], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
            "sizes": pa.array([sizes], pa.list_(pa.int64())), "packed": pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {part: ([], []) for part in (COUNTED, KEPT_BACK, HELD_OUT)}
        room = dict.fromkeys(held, BLOCK_BYTES)
        for batch in batches:
            for doc, part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
                held[part][0].append(doc)
                held[part][1].append(text)
                room[part] -= len(text) + len(END)
                if room[part] <= 0:
                    yield block(part, *held[part])
                    held[part], room[part] = ([], []), BLOCK_BYTES
        for part, (ids, texts) in held.items():
            if ids:
                yield block(part, ids, texts)

    return rows.mapInArrow(pack, "part int, bytes long, ids array<long>, sizes array<long>, packed binary")


def _texts(sizes: list[int], packed: bytes) -> list[bytes]:
    joined, ends = zstandard.decompress(packed), np.cumsum(sizes).tolist()
    return [joined[end - size : end] for end, size in zip(ends, sizes)]


def count_ngrams(blocks: DataFrame, shards: int) -> DataFrame:
    """For every block, length and shard the training counts of the block's distinct n-grams in the
    order of their keys: in the counted texts, and in those kept back for the weights.

    ``tokens``, ``words``, ``all_tokens`` and ``all_words`` add up to the number of tokens and of
    different words in the counted texts and in all training texts."""
    edges = (np.arange(1, shards, dtype=object) * (1 << 64) // shards).astype(np.uint64)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part, sizes, packed in zip(*(c.to_pylist() for c in batch.columns)):
                for length, keys in enumerate(_inside(*ngrams(_texts(sizes, packed)))):
                    keys, n = np.unique(keys, return_counts=True)
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    gaps = np.diff(keys, prepend=np.uint64(0))
                    rows = []
                    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        if b > a:
                            gaps[a] = keys[a]
                            rows.append((length, shard, block, part, _press(gaps[a:b]), _press(n[a:b])))
                    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                    names = ["length", "shard", "block", "part", "keys", "n"]
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for table in whole_groups(batches, "length", "shard"):
            length, shard = (table.column(c).to_numpy() for c in ("length", "shard"))
            cuts = [0, *(np.flatnonzero(np.diff(length) | np.diff(shard)) + 1).tolist(), table.num_rows]
            yield from (table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))

    def answer(table: pa.Table) -> pa.RecordBatch:
        length, shard, block, part, keys, n = (table.column(c).to_pylist() for c in ("length", "shard", "block", "part", "keys", "n"))
        keys = [np.cumsum(_unpress(k), dtype=np.uint64) for k in keys]
        ends = np.cumsum(list(map(len, keys)))
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        times, purpose = np.concatenate(list(map(_unpress, n))), np.repeat(part, list(map(len, keys)))
        found = [np.bincount(at, times * (purpose == p), len(distinct)).astype(np.int64) for p in (COUNTED, KEPT_BACK)]
        counted, kept_back = ([_press(x) for x in np.split(f[at], ends[:-1])] for f in found)
        sums = [x for f in (found[0], found[0] + found[1]) for x in (int(f.sum()), int((f > 0).sum()))] if length[0] == 0 else [0] * 4
        columns = [pa.array(length, pa.int32()), pa.array(shard, pa.int32()), pa.array(block, pa.int64()), pa.array(counted, pa.binary()), pa.array(kept_back, pa.binary())]
        columns += [pa.array([x] + [0] * (len(block) - 1), pa.int64()) for x in sums]
        return pa.RecordBatch.from_arrays(columns, ["length", "shard", "block", "counted", "kept_back", "tokens", "words", "all_tokens", "all_words"])

    sent = blocks.select("block", "part", "sizes", "packed").mapInArrow(send, "length int, shard int, block long, part int, keys binary, n binary")
    dealt = sent.repartition("length", "shard").sortWithinPartitions("length", "shard")
    schema = "length int, shard int, block long, counted binary, kept_back binary, tokens long, words long, all_tokens long, all_words long"
    return dealt.mapInArrow(lambda batches: map(answer, one_by_one(batches)), schema)


def _looked_up(texts: list[bytes], answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word, how often its n-grams of each length occur in the counted texts and in those
    kept back (a row per length), and where texts start."""
    keys, starts = ngrams(texts)
    counts = np.zeros((2, ORDER + 1, len(keys[0])), np.int64)
    inside = np.delete(np.arange(len(keys[0])), starts)
    answers = sorted(answers, key=lambda a: (a["length"], a["shard"]))
    for length, own in enumerate(_inside(keys, starts)):
        if len(own):
            at = np.unique(own, return_inverse=True)[1]
            for i, name in enumerate(("counted", "kept_back")):
                found = np.concatenate([_unpress(a[name]) for a in answers if a["length"] == length])[at]
                counts[i, length, inside if length == ORDER else slice(None)] = found
    return counts[0], counts[1], starts


def estimates(counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word the estimate by each context of one word or more, and the bucket of the
    context's count, from the counts of the n-grams that end there."""
    contexts = np.roll(counts[:ORDER], 1, axis=1)
    contexts[1:, starts] = 0
    own = counts[1:] / np.maximum(contexts, 1)
    bucket = np.minimum(BUCKETS - 1, np.log2(np.maximum(contexts, 0.5)).astype(int) + 1)
    return own, bucket + BUCKETS * np.arange(ORDER)[:, None]


def mix(base: np.ndarray, own: np.ndarray, bucket: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of every word by contexts of up to each length (a row each, from none on)."""
    so_far = [base]
    for estimate, weight in zip(own, weights[bucket]):
        so_far.append(weight * estimate + (1 - weight) * so_far[-1])
    return np.array(so_far)


def expect(base: np.ndarray, own: np.ndarray, bucket: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each weight, how often its estimate and how often anything up to it explains a word."""
    so_far = mix(base, own, bucket, weights)
    reach = np.ones(len(base))
    found = np.zeros((2, len(weights)))
    for k in range(ORDER - 1, -1, -1):
        share = weights[bucket[k]] * own[k] / so_far[k + 1]
        found[0] += np.bincount(bucket[k], reach * share, len(weights))
        found[1] += np.bincount(bucket[k], reach, len(weights))
        reach = reach * (1 - share)
    return found


def learn_weights(looked_up: DataFrame, tokens: int, words: int) -> np.ndarray:
    """The weight of each bucket of contexts, learned from the blocks kept back with their answers."""
    spark = looked_up.sparkSession

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, packed, answers in zip(*(c.to_pylist() for c in batch.columns)):
                counts, _, starts = _looked_up(_texts(sizes, packed), answers)
                own, bucket = estimates(counts, starts)
                base = (counts[0] + 1) / (tokens + words + 1)
                columns = [np.vstack([base, own]).astype(np.float32).tobytes(), bucket.astype(np.uint8).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["estimates", "buckets"])

    path = scratch_path(spark, "kept-back-estimates")
    looked_up.select("sizes", "packed", "answers").mapInArrow(measure, "estimates binary, buckets binary").write.option("compression", "zstd").parquet(path)
    measured = spark.read.schema("estimates binary, buckets binary").parquet(path)
    weights = np.full(ORDER * BUCKETS, 0.5)
    weights[::BUCKETS] = 0  # contexts never seen
    for _ in range(EM_STEPS):

        def step(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            found = np.zeros((2, len(weights)))
            for batch in batches:
                for values, buckets in zip(*(c.to_pylist() for c in batch.columns)):
                    base, *own = np.frombuffer(values, np.float32).reshape(ORDER + 1, -1).astype(float)
                    found += expect(base, np.array(own), np.frombuffer(buckets, np.uint8).reshape(ORDER, -1), weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(found[0]), pa.array(found[1])], ["i", "own", "all"])

        weights = weights.copy()
        for i, own, everything in measured.mapInArrow(step, "i long, own double, all double").groupBy("i").agg(F.sum("own"), F.sum("all")).collect():
            if everything > 0:
                weights[i] = min(own / everything, 0.9999)
    return weights


def score_documents(docs: DataFrame, holdout: tuple[int, int] = (7, 2), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for every row.

    Tokens are words split at ASCII white space, ASCII letters in lower case, and one end per text.
    Rows whose crc32 of the id as text leaves remainder ``holdout[1]`` modulo ``holdout[0]`` never
    teach. Scores are log10 probabilities of the whole text, ``base_score`` by add-one word counts.
    Null and empty texts are an end alone; rows with repeated or null ids (not held out) are kept;
    other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    modulus, remainder = holdout
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder, F.lit(False))
    text = F.coalesce(F.col(text_col), F.lit(""))
    part = F.when(held_out, HELD_OUT).when(F.pmod(F.xxhash64(text), F.lit(DELETED)) == 0, KEPT_BACK).otherwise(COUNTED)
    blocks_path, answers_path = scratch_path(spark, "text-blocks"), scratch_path(spark, "ngram-counts")
    packed = pack_texts(docs.select(F.col(id_col).cast("long").alias("doc_id"), part.alias("part"), text.alias("text")))
    packed.withColumn("block", F.monotonically_increasing_id()).write.option("compression", "none").parquet(blocks_path)
    blocks = spark.read.parquet(blocks_path)
    size = blocks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    count_ngrams(blocks, max(LEAST_SHARDS, size // SHARD_BYTES)).write.option("compression", "none").parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    tokens, words, all_tokens, all_words = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "all_tokens", "all_words")]).first()
    by_block = answers.groupBy("block").agg(F.collect_list(F.struct("length", "shard", "counted", "kept_back")).alias("answers"))
    weights = learn_weights(blocks.filter(F.col("part") == KEPT_BACK).join(by_block, "block"), tokens, words)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, sizes, packed, answers in zip(*(c.to_pylist() for c in batch.columns)):
                counted, kept_back, starts = _looked_up(_texts(sizes, packed), answers)
                counts = counted + kept_back  # with the weights learned, all training texts count
                known = counts[0]
                base = (known + 1) / (all_tokens + all_words + 1)
                mixed = mix(base, *estimates(counts, starts), weights)[-1]
                columns = {
                    "doc_id": pa.array(ids, pa.int64()), "held_out": pa.array([part == HELD_OUT] * len(ids)), "n_tokens": pa.array(np.diff(starts, append=len(known))),
                    "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)), "train_tokens": pa.array([all_tokens] * len(ids), pa.int64()),
                    "base_score": pa.array(np.add.reduceat(np.log10(base), starts)), "score": pa.array(np.add.reduceat(np.log10(mixed), starts)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.join(by_block, "block").select("part", "ids", "sizes", "packed", "answers").mapInArrow(score, schema)

"""Token-id files: documents as token ids, packed with a range asymmetric numeral system (rANS).

All blocks share one frequency table, counted over the whole corpus and stored beside them, so each
block can be read alone. A block holds whole documents. Its ids are dealt over up to 1,024
interleaved lanes, each a coder state of its own, which numpy moves forward together. Checkpoints
keep all lane states every few hundred steps, so a block can also be decoded in parts, and a
checksum over the ids guards each block.

The files are Parquet tables that Spark writes and reads: ``frequencies`` (id, frequency) and
``blocks`` in ascending order of document id (``part``, then ``first``, a block's first position in
its part).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.llm.batches import Numbering, as_bytes, spell_out
from kurikat.session import scratch_path

SCALE_BITS = 20  # frequencies add up to 2**20, so vocabularies may have up to a million ids
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63) and move 32 bits at a time
WORD = np.uint64(32)
LANES = 1024
CHECKPOINT_STEPS = 512
BLOCK_IDS = 1 << 20
CACHED_WORDS = 1_000_000

PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Byte-level vocabularies spell bytes that do not print as the characters from 256 on, in order.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}

BLOCK_SCHEMA = (
    "part int, first long, doc_ids array<long>, doc_sizes array<int>, lanes int, "
    "offsets array<int>, states binary, words binary, checksum long"
)


@dataclass(frozen=True)
class Frequencies:
    """Each id's share of the 2**20 slots, where its slots start, and the id of each slot."""

    frequency: np.ndarray
    start: np.ndarray
    slot: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray) -> Frequencies:
        f = frequency.astype(np.uint64)
        return cls(f, np.cumsum(f) - f, np.repeat(np.arange(len(f), dtype=np.uint32), frequency))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Frequencies:
        """Scales counts so that every id that occurs keeps at least one slot."""
        slots = 1 << SCALE_BITS
        if np.count_nonzero(counts) > slots // 2:
            raise ValueError(f"more than {slots // 2} different ids")
        scaled = np.where(counts > 0, np.maximum(1, counts / max(1, counts.sum()) * slots), 0).astype(np.int64)
        order = np.argsort(-scaled, kind="stable")
        surplus = int(scaled.sum()) - slots
        while counts.any() and surplus:
            # The most frequent ids take what rounding left over, or give what it overdrew.
            for i in order[: max(1, abs(surplus))]:
                step = min(surplus, int(scaled[i]) // 2) if surplus > 0 else surplus
                scaled[i] -= step
                surplus -= step
                if not surplus:
                    break
        return cls.of(scaled)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[int, list[int], bytes, bytes]:
    """(lanes, word offset of each checkpoint, lane states of each checkpoint, words) of ``ids``."""
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    state = np.full(lanes, LOW)
    most = (LOW >> np.uint64(SCALE_BITS)) << WORD
    written: list[np.ndarray] = []
    total = 0
    marks: list[tuple[int, np.ndarray]] = []
    for step in range((len(ids) - 1) // lanes, -1, -1):  # the decoder gets the ids in order
        own = ids[step * lanes : (step + 1) * lanes]
        x, f = state[: len(own)], table.frequency[own]
        full = x >= most * f
        written.append(x[full].astype(np.uint32))
        total += len(written[-1])
        x = np.where(full, x >> WORD, x)
        whole = x // f
        state[: len(own)] = (whole << np.uint64(SCALE_BITS)) + (x - whole * f) + table.start[own]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((total, state.copy()))
    marks.reverse()
    words = np.concatenate(written[::-1]) if written else np.zeros(0, np.uint32)
    states = b"".join(s.astype("<u8").tobytes() for _, s in marks)
    return lanes, [total - n for n, _ in marks], states, words.astype("<u4").tobytes()


def decode_block(n: int, lanes: int, offsets: list[int], states: bytes, words: bytes, table: Frequencies, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The block's ``n`` ids, or those of ``checkpoints`` sections from ``checkpoint`` on."""
    stream = np.frombuffer(words, "<u4").astype(np.uint64)
    span = CHECKPOINT_STEPS * lanes
    begin = checkpoint * span
    end = n if checkpoints is None else min(n, begin + checkpoints * span)
    out = np.empty(max(0, end - begin), np.uint32)
    if not len(out):
        return out
    state = np.frombuffer(states, "<u8").reshape(-1, lanes)[checkpoint].copy()
    at = offsets[checkpoint]
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for done in range(0, len(out), lanes):
        size = min(lanes, len(out) - done)
        x = state[:size]
        slot = x & mask
        ids = table.slot[slot]
        out[done : done + size] = ids
        x = table.frequency[ids] * (x >> np.uint64(SCALE_BITS)) + slot - table.start[ids]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << WORD | stream[at : at + len(low)]
        at += len(low)
        state[:size] = x
    return out


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Between words the tokenizer carries nothing over, so a text's ids are its words' ids in a row.
    New words are encoded together with a separator of one id between them; words that hold the
    separator or spell a special token are encoded alone.
    """

    SEPARATOR = "|"

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = re.compile(b"|".join(re.escape(s.encode()) for s in [self.SEPARATOR, *special]))
        self.stems: dict[str, list[int]] = {}
        self.marks: dict[str, list[int]] = {"": []}
        # Other tokenizers may treat letters differently; theirs all go through the full encoding.
        self.has_plain = self.plain("ÉlanVital,") == self.tokenizer.encode("ÉlanVital,", add_special_tokens=False).ids
        (self.separator_id,) = self.tokenizer.encode(self.SEPARATOR, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.number = Numbering()
        self.stems = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def plain(self, word: str) -> list[int] | None:
        """The ids of Latin letters with punctuation behind them, straight from the merge model:
        lower-cased and spelled in its byte alphabet, which is all that would be done to them."""
        match = PLAIN.fullmatch(word)
        if not match:
            return None
        stem, marks = match[1].lower(), match[2]
        if stem not in self.stems:
            spelled = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_ALPHABET)
            self.stems[stem] = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        if marks not in self.marks:
            self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return self.stems[stem] + self.marks[marks]

    def learn(self, words: list[bytes]) -> None:
        found: dict[bytes, list[int]] = {}
        joined: list[bytes] = []
        for word in words:
            text = word.decode()
            if self.has_plain and (ids := self.plain(text)) is not None:
                found[word] = ids
            elif self.apart.search(word):
                found[word] = self.tokenizer.encode(text, add_special_tokens=False).ids
            else:
                joined.append(word)
        for i in range(0, len(joined), 5000):
            text = f" {self.SEPARATOR} ".join(w.decode() for w in joined[i : i + 5000])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = [*np.flatnonzero(ids == self.separator_id), len(ids)]
            found.update((w, ids[a:b].tolist()) for w, a, b in zip(joined[i : i + 5000], [0, *(e + 1 for e in ends)], ends))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(found[w]) for w in words], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found[w] for w in words), np.uint32)])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.number) > CACHED_WORDS:
            self.forget()
        known = len(self.number)
        words = [self.number.of(t.split()) for t in texts]
        self.learn(list(islice(self.number, known, None)))
        return [spell_out(self.ids, self.starts, w) for w in words]


def largest_id(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values())


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", kind: str = "<u4") -> DataFrame:
    """doc_id and its ids (as binary of the numpy type ``kind``) with ``end_id`` at the end."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                b = batch.slice(start, 1000)
                ids = [np.append(x, np.uint32(end_id)).astype(kind).tobytes() for x in tokenizer.encode(as_bytes(b.column(1)))]
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, ids binary")


def count_ids(tokens: DataFrame, kind: str = "<u4") -> np.ndarray:
    """How often each id occurs; the driver gets one number per vocabulary entry."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for b in batches:
            own = np.bincount(np.frombuffer(b"".join(as_bytes(b.column(0))), kind), minlength=len(totals))
            own[: len(totals)] += totals
            totals = own
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_tokens(tokens: DataFrame, path: str, kind: str = "<u4") -> None:
    """Writes rows of (doc_id, ids) below ``path``, in ascending order of doc_id (null first).
    ``kind`` is the numpy type of the ids given; the files do not depend on it."""
    spark = tokens.sparkSession
    table = Frequencies.from_counts(count_ids(tokens, kind))
    used = np.flatnonzero(table.frequency)
    spark.createDataFrame([(int(i), int(table.frequency[i])) for i in used], "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        docs: list[tuple] = []
        held, width = 0, np.dtype(kind).itemsize

        def block() -> pa.RecordBatch:
            sizes = [len(ids) // width for _, ids in docs]
            data = np.frombuffer(b"".join(ids for _, ids in docs), kind).astype("<u4")
            coded = encode_block(data, table)
            row = [part, first, [d for d, _ in docs], sizes, *coded, zlib.crc32(data)]
            names = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for b in batches:
            for doc in zip(b.column(0).to_pylist(), as_bytes(b.column(1))):
                docs.append(doc)
                held += len(doc[1]) // width
                if held >= BLOCK_IDS:
                    yield block()
                    first, docs, held = first + held, [], 0
        if docs:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document below ``path``.
    A block whose ids do not match its checksum stops the job."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    frequency = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        frequency[r.id] = r.frequency
    blocks = spark.read.parquet(f"{path}/blocks")
    ids_in = F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    before, total = {}, 0
    for part, n in blocks.groupBy("part").agg(F.sum(ids_in)).orderBy("part").collect():  # one row per file
        before[part], total = total, total + n

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequencies.of(frequency)
        for b in batches:
            for r in (row for i in range(b.num_rows) for row in b.slice(i, 1).to_pylist()):
                sizes = np.array(r["doc_sizes"], np.int64)
                ids = decode_block(int(sizes.sum()), r["lanes"], r["offsets"], r["states"], r["words"], table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != r["checksum"]:
                    raise ValueError(f"damaged block at {r['first']} of part {r['part']}")
                ends = np.cumsum(sizes)
                starts = before[r["part"]] + r["first"] + ends - sizes
                columns = [pa.array(r["doc_ids"], pa.int64()), pa.array(starts), pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def write_documents(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenizes whole texts and writes their ids below ``path``.

    A null or empty text is its end id alone. Repeated ids and null ids are written as rows of their
    own, other columns are ignored, and an empty table gives files without documents.
    """
    staged = scratch_path(docs.sparkSession, "token-ids")
    # Ids of vocabularies up to 65,536 entries are staged and shuffled at half the width.
    kind = "<u2" if max(end_id, largest_id(tokenizer_file)) < 1 << 16 else "<u4"
    tokenize(docs, tokenizer_file, end_id, id_col, text_col, kind).write.option("compression", "zstd").parquet(staged)
    write_tokens(docs.sparkSession.read.parquet(staged), path, kind)

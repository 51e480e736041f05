"""Exact substring de-duplication with suffix arrays.

Removes every byte covered by a string of 100 bytes that also starts earlier in the corpus. Equal
strings must meet in one shard without every suffix travelling there, so texts are first cut at
anchors: the 16-byte gram with the smallest hash inside each 100-byte window. Equal windows have equal
anchors, an anchor serves up to 85 windows in a row, and those windows' text is one short segment.

Segments first meet by anchor as digests, without their text. One that equals an earlier one goes as a
whole, and one whose anchor occurs nowhere else stays as a whole. Only segments that share an anchor with
a different one are dealt to shards as text. There a suffix array is built by Larsson-Sadakane refinement,
Kasai's common prefixes show runs of suffixes that share 100 bytes, and all but the earliest string of a
run go. An anchor with very many such segments sits in a common passage with different surroundings, so its
segments are cut again where other anchors change, and each shard gets the windows that agree on all of them.
Only windows that are still very many, mostly copies, are dealt to several shards, and the strings each of
them kept are merged by binary search for their first occurrence.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kurikat.llm.batches import as_bytes, whole_groups
from kurikat.session import scratch_path, written

WIDTH = 100
GRAM = 16
OTHER_ANCHORS = (1, 2, 3)
REACH = WIDTH - GRAM + 1  # grams in a window
# Different segments with one anchor that one shard takes.
SHARD_OCCURRENCES = 20_000
KEY = ["id", "tag"]
FOUND = "digest binary, id long, tag long, start int, stop int"
_B = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: bytes, choice: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first window) of each run of windows with one anchor; the last run ends with the text.
    Every ``choice`` hashes differently, and so picks other anchors."""
    n = len(text) - GRAM + 1
    if n < REACH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, power, size = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), _B, 1
    while size < GRAM:
        grams = grams[:-size] * power + grams[size:]
        power, size = power * power, size * 2
    for _ in range(1 + choice):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The gram's place in the low half makes the leftmost of equal grams the smallest.
    least, span = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64), 1
    while span < REACH:
        step = min(span, REACH - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return grams[place[first]].view(np.int64), first


def surroundings(segment: bytes, anchor: int) -> list[tuple[int, int, int]]:
    """(key, first byte, end) of each run of the segment's windows that agree on the other anchors too."""
    windows = len(segment) - WIDTH + 1
    key = np.full(windows, anchor, np.int64).view(np.uint64)
    for choice in OTHER_ANCHORS:
        found, first = anchors(segment, choice)
        key = (key ^ (key >> np.uint64(32))) * _B + np.repeat(found.view(np.uint64), np.diff(first, append=windows))
    opens = np.append(0, np.flatnonzero(np.diff(key)) + 1)
    return list(zip(key.view(np.int64)[opens].tolist(), opens.tolist(), (np.append(opens[1:], windows) + WIDTH - 1).tolist()))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order: sorted by 8 bytes, then groups that are still tied are refined by the
    rank of the suffix as many bytes further on, which doubles the bytes compared each time."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | padded[k : n + k]
    order = np.argsort(head, kind="stable")
    new = np.diff(head[order], prepend=~head[order[0]]) != 0
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    compared = 8
    while len(tied := np.flatnonzero(~(new & np.append(new[1:], True)))):
        suffixes = order[tied]
        key = rank[suffixes] * (n + 2) + rank[np.minimum(suffixes + compared, n)] + 1
        by = np.argsort(key, kind="stable")
        order[tied] = suffixes[by]
        new[tied] |= np.diff(key[by], prepend=-1) != 0
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        compared *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, limit: int = WIDTH) -> np.ndarray:
    """How many bytes (up to ``limit``) each suffix shares with the one before it in ``order``.

    Kasai's walk: the next suffix of a text shares at least one byte less than the last one did. All
    texts, which begin at ``starts``, are walked side by side."""
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], n
    padded = np.concatenate([data.astype(np.int16), np.arange(-1, -limit - 2, -1, dtype=np.int16)])
    shared = np.zeros(n, np.int64)
    sizes = np.diff(starts, append=n)
    length = np.zeros(len(starts), np.int64)
    for t in range(int(sizes.max(initial=0))):
        lanes = np.flatnonzero(sizes > t)
        here = starts[lanes] + t
        there = before[here]
        now = np.maximum(length[lanes] - 1, 0)
        going = np.flatnonzero(there < n)
        now[there == n] = 0
        while len(going):
            at = now[going]
            going = going[(at < limit) & (padded[np.minimum(here[going] + at, n + limit)] == padded[np.minimum(there[going] + at, n + limit)])]
            now[going] += 1
        length[lanes] = shared[here] = now
    return shared


def repeated_windows(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(segment, offset, whether an equal string starts earlier) of every window of the segments,
    which are in corpus order."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    starts = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    run = np.cumsum(common_prefixes(data, order, starts)[order] < WIDTH)
    segment = np.repeat(np.arange(len(sizes)), sizes)[order]
    inside = order - starts[segment] <= sizes[segment] - WIDTH
    at, run, segment = order[inside], run[inside], segment[inside]
    earliest = np.full(run.max(initial=0) + 1, len(data))
    np.minimum.at(earliest, run, at)
    return segment, at - starts[segment], at > earliest[run]


def _joined_windows(segment: np.ndarray, offset: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(segment, first offset, last offset) of each run of windows that overlap or touch."""
    order = np.lexsort((offset, segment))
    segment, offset = segment[order], offset[order]
    opens = (np.diff(segment, prepend=-1) != 0) | (np.diff(offset, prepend=0) > WIDTH)
    closes = np.append(opens[1:], True)[: len(opens)]
    return zip(segment[opens].tolist(), offset[opens].tolist(), offset[closes].tolist())


def _found(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["digest", *KEY, "start", "stop"])


def _search_shard(table: pa.Table) -> pa.RecordBatch:
    """Removed spans (no digest), and for anchors with several shards the strings kept (a digest)."""
    kept = sorted(set(zip(*(table.column(c).to_pylist() for c in (*KEY, "start", "anchor", "segment", "shards")))))
    out: list[tuple] = []
    times: dict[int, int] = {}
    for row in kept:
        times[row[3]] = times.get(row[3], 0) + 1
    kept = [r for r in kept if times[r[3]] > 1 or r[5] > 1]
    if kept:
        segment, offset, repeated = repeated_windows([r[4] for r in kept])
        for s, first, last in _joined_windows(segment[repeated], offset[repeated]):
            out.append((None, kept[s][0], kept[s][1], kept[s][2] + first, kept[s][2] + last + WIDTH))
        for s, o in zip(segment[~repeated].tolist(), offset[~repeated].tolist()):
            if kept[s][5] > 1:
                string = kept[s][4][o : o + WIDTH]
                out.append((xxhash.xxh3_128_digest(string), kept[s][0], kept[s][1], kept[s][2] + o, kept[s][2] + o + WIDTH))
    return _found(out)


def _merge_shards(table: pa.Table) -> pa.RecordBatch:
    """Of strings that several shards kept, all but the first in the corpus."""
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("digest", *KEY, "start", "stop"))))
    digests = [r[0] for r in rows]
    firsts = (rows[bisect_left(digests, r[0])] for r in rows)
    return _found([(None, *row[1:]) for row, first in zip(rows, firsts) if row[1:4] > first[1:4]])


def _keys(docs: DataFrame, id_col: str, text_col: str) -> list:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text")]


def _segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The segments of a batch of texts: where they lie, their anchor and their digest.

    Those that equal an earlier one of the batch are settled here, so copies that lie together cost
    little: they have no digest, touching ones are joined, and their anchor is only a number to spread them by."""
    ids, tags = (batch.column(i).to_numpy() for i in (0, 1))
    texts = as_bytes(batch.column(2))
    found = [anchors(t) for t in texts]
    none = np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(texts)), np.fromiter((len(h) for h, _ in found), np.int64, len(found)))
    anchor, start = (np.concatenate([none, *(f[i] for f in found)]) for i in (0, 1))
    last = [np.append(first[1:], len(t) - WIDTH + 1)[: len(first)] for (_, first), t in zip(found, texts)]
    stop = np.concatenate([none, *last]) + WIDTH - 1
    digest = np.fromiter((xxhash.xxh3_64_intdigest(texts[d][a:b]) for d, a, b in zip(doc.tolist(), start.tolist(), stop.tolist())), np.uint64, len(doc))
    order = np.lexsort((start, tags[doc], ids[doc], digest))
    before, after = order[:-1], order[1:]
    same_place = (ids[doc[before]] == ids[doc[after]]) & (tags[doc[before]] == tags[doc[after]]) & (start[before] == start[after])
    known = np.zeros(len(doc), bool)
    known[after[(digest[before] == digest[after]) & ~same_place]] = True
    goes_on = np.zeros(len(doc), bool)
    goes_on[1:] = known[1:] & known[:-1] & (doc[1:] == doc[:-1])
    opens = np.flatnonzero(~goes_on)
    stop = stop[np.append(opens[1:], len(doc))[: len(opens)] - 1]
    doc, start, known = doc[opens], start[opens], known[opens]
    anchor = np.where(known, tags[doc] ^ start, anchor[opens])
    columns = [ids[doc], tags[doc], anchor, start.astype(np.int32), stop.astype(np.int32)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(digest[opens].view(np.int64), mask=known)], [*KEY, "anchor", "start", "stop", "digest"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every segment that a document is asked for; those of very common anchors in parts."""
    unpress = zstandard.ZstdDecompressor()
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
    for b in batches:
        for at in range(0, b.num_rows, 500):
            rows: list[tuple] = []
            for doc, tag, packed, places in zip(*(c.to_pylist() for c in b.slice(at, 500).columns)):
                text = unpress.decompress(packed)
                for p in places:
                    start, segment = p["start"], text[p["start"] : p["stop"]]
                    parts = surroundings(segment, p["anchor"]) if p["shards"] > 1 else [(p["anchor"], 0, len(segment))]
                    rows += [(doc, tag, start + a, anchor, p["shards"], segment[a:b]) for anchor, a, b in parts]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], [*KEY, "start", "anchor", "shards", "segment"])


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=1)
    for b in batches:
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(map(press.compress, as_bytes(b.column(2))), pa.binary())], [*KEY, "packed"])


def _compared_segments(texts: DataFrame) -> DataFrame:
    """Per document with any: the spans that equal an earlier segment (known), and the segments that share
    an anchor with a different one (asked)."""
    places = texts.mapInArrow(lambda batches: map(_segments, batches), "id long, tag long, anchor long, start int, stop int, digest long")
    anchor = Window.partitionBy("anchor")
    before = F.lag(F.struct("digest", *KEY, "start")).over(anchor.orderBy("digest", *KEY, "start"))
    placed = places.select("*", before.alias("before"))
    moved = F.struct(*KEY, "start") != F.struct(*(F.col("before")[c].alias(c) for c in (*KEY, "start")))
    known = F.col("digest").isNull() | F.coalesce((F.col("before.digest") == F.col("digest")) & moved, F.lit(False))
    compared = placed.withColumn("known", known).select(
        "*", F.min("digest").over(anchor).alias("least"), F.max("digest").over(anchor).alias("most"),
        F.ceil(F.count_if(~F.col("known")).over(anchor) / SHARD_OCCURRENCES).cast("int").alias("shards"),
    )
    narrow = compared.filter("known or least < most").select(
        *KEY, "start", "stop", *(F.when(~F.col("known"), F.col(c)).alias(c) for c in ("anchor", "shards"))
    )
    # Dealt by document before they are gathered: single rows are smaller than lists of one.
    return narrow.repartition(*KEY).groupBy(*KEY).agg(
        F.collect_list(F.when(F.col("anchor").isNull(), F.struct("start", "stop"))).alias("known"),
        F.collect_list(F.when(F.col("anchor").isNotNull(), F.struct("start", "stop", "anchor", "shards"))).alias("asked"),
    )


def _dealt_segments(texts: DataFrame, compared: DataFrame) -> DataFrame:
    """The asked segments with their text, the anchor they meet by and the number of shards it is dealt to."""
    asked = compared.filter(F.size("asked") > 0).select(*KEY, "asked")
    segments = texts.mapInArrow(_pack, "id long, tag long, packed binary").join(asked, KEY).select(*KEY, "packed", "asked")
    segments = segments.mapInArrow(_cut, "id long, tag long, start int, anchor long, shards int, segment binary")
    segments = written(texts.sparkSession, segments, "segment-texts")
    many = segments.filter("shards > 1").groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SHARD_OCCURRENCES).cast("int").alias("many"))
    # There is at most one such anchor for every SHARD_OCCURRENCES segments.
    dealt = segments.join(F.broadcast(many.filter("many > 1")), "anchor", "left")
    return dealt.withColumn("shards", F.coalesce("many", F.lit(1))).drop("many")


def _removed_spans(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Two tables of id, tag and spans to remove, each with one row for a document that has any."""
    spark = docs.sparkSession
    texts = docs.select(*_keys(docs, id_col, text_col))
    path = scratch_path(spark, "segments")
    _compared_segments(texts).write.option("compression", "zstd").parquet(path)
    compared = spark.read.parquet(path)
    segments = _dealt_segments(texts, compared)
    shard = F.pmod(F.xxhash64(*KEY), F.col("shards"))
    dealt = segments.withColumn("shard", shard).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    found_path = scratch_path(spark, "repeats")
    dealt.mapInArrow(lambda batches: map(_search_shard, whole_groups(batches, "anchor", "shard")), FOUND).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    kept = found.filter("digest is not null").repartition("digest").sortWithinPartitions("digest")
    merged = kept.mapInArrow(lambda batches: map(_merge_shards, whole_groups(batches, "digest")), FOUND)
    spans = found.filter("digest is null").unionByName(merged)
    return compared.select(*KEY, "known"), spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("found"))


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted overlapping or touching spans as maximal ones."""
    out: list[tuple[int, int]] = []
    for s in spans:
        if out and s["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["stop"]))
        else:
            out.append((s["start"], s["stop"]))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with n_bytes, n_removed, n_spans, kept_sha256 and kept_text added.

    Texts are UTF-8 bytes; null is an empty text. Strings never cross documents, and are judged on
    the input. Earlier means a smaller doc_id (null first), then an earlier start. Rows that repeat
    both id and text are one document and lose the same bytes; texts that only share an id are
    separate. kept_text leaves out characters that a cut went through. Columns of ``docs`` with the
    added names are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    known, found = _removed_spans(docs, id_col, text_col)
    key_id, tag, _ = _keys(docs, id_col, text_col)
    rows = docs.select(key_id, tag, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(known, KEY, "left").join(found, KEY, "left")
    spans = F.array_sort(F.concat(*(F.coalesce(c, F.array().cast("array<struct<start:int,stop:int>>")) for c in ("known", "found"))))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(as_bytes(texts), spans.to_pylist()):
            cuts = merge_spans(cuts or [])
            edges = [0, *(x for cut in cuts for x in cut), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(text), len(text) - len(kept), len(cuts), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], added)

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return rows.withColumn("kept", F.arrow_udf(keep, schema)(F.col("row")[text_col], spans)).select(*others, "kept.*")

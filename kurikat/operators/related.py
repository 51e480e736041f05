"""Materials with similar standards, found by sorting instead of comparing all pairs.

Materials that list the same standards form one set. Every set gets 16 sort keys, each a row of MinHash
values: the more alike two sets are, the longer the beginning their keys share, and the closer together
they are sorted. Each set is compared, exactly, with the 24 sets on either side of it in every order.
The work thus grows with the number of sets, however popular a standard is, and no key gathers the sets
that list it. Sets sorted to the ends of a partition see neighbours on one side only in that order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurikat.session import shared_dir

ORDERS = 16
DEPTH = 5
REACH = 24
_random = np.random.default_rng(5)
_FACTORS, _SHIFTS = _random.integers(0, 1 << 63, (2, ORDERS * DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def _sort_keys(ids: pa.Array) -> pa.Array:
    """The sort keys of sets of 64-bit hashes."""
    keys = []
    for row in ids:
        hashes = row.values.to_numpy().view(np.uint64)
        mixed = hashes[:, None] * _FACTORS + _SHIFTS
        keys.append(((mixed ^ (mixed >> np.uint64(32))) * _FACTORS).min(axis=0).view(np.int64))
    flat = np.concatenate([np.zeros(0, np.int64), *keys])
    rows = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, DEPTH, dtype=np.int32)), pa.array(flat))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * ORDERS), rows)


def _neighbours(k: int):
    """Compares each of the sorted sets with the ``REACH`` before it; every set's best ``k`` come out."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: deque[tuple[int, frozenset, list]] = deque()
        done: list[tuple[int, int, float]] = []

        def leave() -> None:
            name, _, found = near.popleft()
            done.extend((name, other, similarity) for similarity, other in nlargest(k, set(found)))

        def flush() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in done], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["set", "other", "similarity"])

        for batch in batches:
            for name, ids in zip(batch.column("set").to_pylist(), map(frozenset, batch.column("hashes").to_pylist())):
                found: list[tuple[float, int]] = []
                for other, other_ids, other_found in near:
                    if (shared := len(ids & other_ids)) and other != name:
                        similarity = shared / (len(ids) + len(other_ids) - shared)
                        found.append((similarity, other))
                        other_found.append((similarity, name))
                near.append((name, ids, found))
                if len(near) > REACH:
                    leave()
            yield flush()
        while near:
            leave()
        yield flush()

    return compare


def similar_sets(sets: DataFrame, k: int) -> DataFrame:
    """(set, other, similarity): up to ``k`` most similar others of every row of (set, hashes)."""
    keyed = sets.withColumn("keys", F.arrow_udf(_sort_keys, "array<array<long>>")("hashes"))
    placed = keyed.select("set", "hashes", F.posexplode("keys").alias("order", "key"))
    found = placed.repartitionByRange("order", "key").sortWithinPartitions("order", "key").select("set", "hashes")
    found = found.mapInArrow(_neighbours(k), "set long, other long, similarity double")
    best = F.slice(F.sort_array(F.collect_set(F.struct("similarity", "other")), asc=False), 1, k)
    return found.groupBy("set").agg(best.alias("best")).select("set", F.explode("best").alias("b")).select("set", "b.other", "b.similarity")


def _first(n: int, rank: Column, partition: list[str], order: list[str]) -> Column:
    return rank.over(Window.partitionBy(*partition).orderBy(*order)) <= n


def related_materials(materials: DataFrame, k: int = 5) -> DataFrame:
    """row_id, rank, related_row_id, similarity: for every material up to ``k`` others whose standards are
    most alike (listed by both, divided by listed by either), copies of the material itself left out.

    ``materials`` are prepared ones with a column ``content``, which is equal for copies.
    """
    shared_dir(materials.sparkSession)
    ids = F.array_sort(F.transform(F.array_distinct("_standard_ids"), lambda i: F.xxhash64(i)))
    listed = materials.select("row_id", "content", ids.alias("hashes")).filter(F.size("hashes") > 0)
    sets = listed.groupBy("hashes").agg(F.min("row_id").alias("set")).checkpoint(eager=True)
    rows = listed.join(sets, "hashes").select("row_id", "content", "set").checkpoint(eager=True)
    # k rows each of k + 1 contents are enough to leave any one content out.
    shown = rows.withColumn("keep", _first(k, F.row_number(), ["set", "content"], ["row_id"])).filter("keep")
    shown = shown.withColumn("keep", _first(k + 1, F.dense_rank(), ["set"], ["content"])).filter("keep")
    offers = shown.groupBy("set").agg(F.array_sort(F.collect_list(F.struct("row_id", "content"))).alias("offer"))

    others = similar_sets(sets, k).unionByName(sets.select("set", F.col("set").alias("other"), F.lit(1.0).alias("similarity")))
    own = F.col("set") == F.col("other")
    offered = others.join(offers.withColumnRenamed("set", "other"), "other").withColumn(
        "offer", F.transform(F.when(own, F.col("offer")).otherwise(F.slice("offer", 1, k)), lambda o: F.struct(F.col("similarity"), o.row_id.alias("row_id"), o.content.alias("content")))
    )
    choices = offered.groupBy("set").agg(F.sort_array(F.flatten(F.collect_list("offer")), asc=False).alias("choices"))
    best = F.slice(F.filter("choices", lambda c: c.content != F.col("content")), 1, k)
    related = rows.join(choices, "set").select("row_id", F.posexplode(best).alias("place", "c"))
    return related.select("row_id", (F.col("place") + 1).alias("rank"), F.col("c.row_id").alias("related_row_id"), "c.similarity")

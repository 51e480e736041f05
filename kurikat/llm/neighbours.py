"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Each vector is found from a fixed entry point by greedy search over the graph built so far, and the
vectors met on the way are its candidate neighbours. Pruning keeps a candidate only if no kept one is
much nearer to it than the vector itself is, which leaves few but diverse edges, long ones included.
Queries run a beam search over every shard's graph, and their best finds are merged by exact
distance. Equal vectors are one node, so that copies cannot fill a neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurikat.session import shared_dir

DEGREE = 24
BUILD_BEAM = 40
SEARCH_BEAM = 256
SHARD_VECTORS = 16_384
BATCH = 1024
NOBODY = -1


def _distances(points: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``to`` to its row of ``ids``; infinite for absent ids."""
    diff = points[ids] - to[:, None, :]
    return np.where(ids == NOBODY, np.float32(np.inf), np.einsum("bcd,bcd->bc", diff, diff))


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest points found for each query, nearest first (absent: -1)."""
    beam = np.full((len(queries), width), NOBODY)
    beam[:, 0] = entry
    near = _distances(points, beam, queries)
    done = beam == NOBODY
    active = np.arange(len(queries))
    while len(active):
        at = np.argmin(done[active], axis=1)  # nearest entry whose edges were not followed yet
        done[active, at] = True
        found = edges[beam[active, at]]
        found = np.where((found[:, :, None] == beam[active][:, None, :]).any(axis=2), NOBODY, found)
        ids = np.hstack([beam[active], found])
        dist = np.hstack([near[active], _distances(points, found, queries[active])])
        seen = np.hstack([done[active], found == NOBODY])
        best = np.argsort(dist, axis=1, kind="stable")[:, :width]
        beam[active], near[active], done[active] = (np.take_along_axis(x, best, axis=1) for x in (ids, dist, seen))
        active = active[~done[active].all(axis=1)]
    return beam


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each node out of its candidates (repeats allowed)."""
    own = points[nodes]
    dist = _distances(points, np.where(candidates == nodes[:, None], NOBODY, candidates), own)
    chosen = np.full((len(nodes), DEGREE), NOBODY)
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    for k in range(DEGREE):
        at = np.argmin(dist, axis=1)
        left = np.isfinite(dist[rows, at])
        if not left.any():
            break
        chosen[left, k] = candidates[rows, at][left]
        diff = vectors - vectors[rows, at][:, None, :]
        dist[slack**2 * np.einsum("bcd,bcd->bc", diff, diff) <= dist] = np.inf
        dist[rows, at] = np.inf
    return chosen


def build_graph(points: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """(edges, entry point) of a shard's vectors."""
    n = len(points)
    rng = np.random.default_rng(seed)
    edges = rng.integers(0, n, (n, DEGREE))
    entry = int(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    for slack in (1.0, 1.2):
        for nodes in np.array_split(rng.permutation(n), -(-n // BATCH)):
            found = beam_search(points, edges, entry, points[nodes], BUILD_BEAM)
            edges[nodes] = robust_prune(points, nodes, np.hstack([found, edges[nodes]]), slack)
            # Edges back: every new neighbour takes the node as a candidate, in rounds of DEGREE.
            source, target = np.repeat(nodes, DEGREE), edges[nodes].ravel()
            source, target = source[target != NOBODY], target[target != NOBODY]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            rank = np.arange(len(target)) - np.searchsorted(target, target)
            for turn in range(0, int(rank.max(initial=-1)) + 1, DEGREE):
                now = (rank >= turn) & (rank < turn + DEGREE)
                back, row = np.unique(target[now], return_inverse=True)
                offered = np.full((len(back), DEGREE), NOBODY)
                offered[row, rank[now] - turn] = source[now]
                edges[back] = robust_prune(points, back, np.hstack([edges[back], offered]), slack)
    return edges, entry


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Shard:
    """The vectors of one shard, the ids that share each, and their graph."""

    def __init__(self, ids: list[list[int]], vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.points = vectors.astype(np.float32)
        self.edges, self.entry = build_graph(self.points)

    def nearest(self, query_ids: list[int], queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        found = beam_search(self.points, self.edges, self.entry, queries.astype(np.float32), max(SEARCH_BEAM, k + 1))
        for query, vector, nodes in zip(query_ids, queries, found):
            nodes = nodes[nodes != NOBODY]
            exact = np.sqrt(((self.vectors[nodes] - vector) ** 2).sum(axis=1))
            near = sorted((d, i) for d, node in zip(exact.tolist(), nodes) for i in self.ids[node] if i != query)
            yield from ((query, i, d) for d, i in near[:k])


def nearest_neighbours(vectors: DataFrame, k: int = 10, query_every: int = 100, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest rows found for each row whose id is divisible
    by ``query_every``, by Euclidean distance, ties to the smaller id; all others if there are fewer.

    Null vectors or ids, all-zero vectors, vectors with null, infinite or not-a-number components and
    vectors of another length than most take no part. Rows that repeat an id count once per
    different vector. Other columns are ignored; an empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(usable & F.col("id").isNotNull())
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    order = Window.partitionBy("vector").orderBy("id")
    nodes = (
        rows.distinct().withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.collect_list("id").alias("ids")).checkpoint(eager=True)
    )
    lengths = nodes.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = lengths or (0, 0)
    shards = max(1, -(-total // SHARD_VECTORS))
    of_length = F.size("vector") == length
    stored = nodes.filter(of_length).select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "ids", "vector")
    # The stated query set meets every shard, whose task reads it in batches behind its vectors.
    asked = rows.filter(of_length & (F.col("id") % query_every == 0)).distinct().select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(1).alias("asks"), F.array("id").alias("ids"), "vector"
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shard: Shard | None = None
        for batch in batches:
            run = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                if part.column(1)[0].as_py() == 0:
                    if shard is not None or (held and held[0].column(0)[0] != part.column(0)[0]):
                        held, shard = [], None
                    held.append(part)
                    continue
                if held and held[0].column(0)[0] == part.column(0)[0]:
                    if shard is None:
                        ids = [i for h in held for i in h.column(2).to_pylist()]
                        shard = Shard(ids, np.concatenate([_vectors(h.column(3)) for h in held]))
                    answers = list(shard.nearest([i[0] for i in part.column(2).to_pylist()], _vectors(part.column(3)), k))
                    kinds = (pa.int64(), pa.int64(), pa.float64())
                    columns = [pa.array([a[c] for a in answers], kind) for c, kind in enumerate(kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    found = found.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

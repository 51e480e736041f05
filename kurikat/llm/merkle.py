"""A Merkle manifest of a table: every row's digest, hashed up in pairs to one root.

Rows are leaves. Those of one group (a language, say) form a tree of their own, whose root is a leaf
of the tree over all groups. Both trees are cut into blocks of up to 1,024 leaves; the roots of the
blocks are the leaves of the next tier, until one block is left.

A block keeps its nodes in a van Emde Boas layout: a tree is cut at half its height, the upper half
comes first, then each lower subtree, and all of them are laid out the same way. A walk from a leaf to
the root thus stays within a few stretches of memory whatever the size of a cache line or page. No
pointers are stored: ``address`` works out where a node lies, both to build a block and to find siblings.

A digest is the lower-case hex SHA-256 of its inputs, joined; an odd last node is hashed alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurikat.operators.ordering import number_rows

HEIGHT = 10
LEAVES = 1 << HEIGHT
DIGEST = 32  # bytes
PATH = "array<struct<before: string, after: string>>"


def leaf(*columns: Column | str) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the text, null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings(path: Column | str) -> Column:
    """All digests of a path in a row, from the leaf up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), "")


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes number ``index`` of a depth lie in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    lower, below = levels - upper, depth - upper
    subtree = index >> below
    return (1 << upper) - 1 + subtree * ((1 << lower) - 1) + address(lower, below, index - (subtree << below))


def height_of(size: int) -> int:
    """The height of a block of a tier with ``size`` nodes: lower only if it is the only block."""
    return min(HEIGHT, (size - 1).bit_length())


def build_block(digests: list[str], height: int) -> bytes:
    """All nodes over up to ``2 ** height`` leaves; places without a node stay zero."""
    nodes = np.zeros(((2 << height) - 1, DIGEST), np.uint8)
    for depth in range(height, -1, -1):
        if depth < height:
            digests = [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        nodes[address(height + 1, depth, np.arange(len(digests)))] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, DIGEST)
    return nodes.tobytes()


def sibling_paths(block: bytes, leaves: int, height: int, above: list[dict]) -> pa.Array:
    """Each leaf's siblings up to the root of the block, then those ``above`` it."""
    spelled = [x for step in above for x in (step["before"], step["after"])]
    ends = np.cumsum([0, *[2 * DIGEST] * (len(block) // DIGEST), 0, *map(len, spelled)]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer((block.hex() + "".join(spelled)).encode()))
    none = len(block) // DIGEST
    before = np.full((leaves, height + len(above)), none)
    after = before.copy()
    for up in range(height):
        node = np.arange(leaves) >> up
        sibling = node ^ 1
        at = address(height + 1, height - up, sibling)
        before[:, up] = np.where(sibling < node, at, none)
        after[:, up] = np.where((sibling > node) & (sibling <= node[-1]), at, none)
    before[:, height:] = none + 1 + 2 * np.arange(len(above))
    after[:, height:] = none + 2 + 2 * np.arange(len(above))
    steps = pa.StructArray.from_arrays([texts.take(pa.array(x.ravel())) for x in (before, after)], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1, dtype=np.int32) * before.shape[1]), steps)


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Writes the blocks over ``nodes`` (group, position from 0, size of the group, digest, row) tier
    by tier; returns (group, digest) of each group's root."""
    spark = nodes.sparkSession
    row_type = nodes.schema["row"].dataType

    def build(digests: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([build_block(d, height_of(n)) for d, n in zip(digests.to_pylist(), sizes.to_pylist())], pa.binary())

    tier = 0
    while tier == 0 or not nodes.isEmpty():
        packed = nodes.groupBy("group", "size", F.shiftright("position", HEIGHT).alias("block"))
        blocks = packed.agg(F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("leaves"))
        blocks = blocks.withColumn("tree", F.arrow_udf(build, "binary")(F.transform("leaves", lambda x: x.digest), "size"))
        blocks.write.option("compression", "zstd").parquet(f"{path}/tier={tier}")
        root = F.lower(F.hex(F.substring("tree", 1, DIGEST))).alias("digest")
        written = spark.read.schema(blocks.schema).parquet(f"{path}/tier={tier}")
        size = F.ceil(F.col("size") / LEAVES).cast("long").alias("size")
        nodes = written.filter(F.col("size") > LEAVES).select("group", F.col("block").alias("position"), size, root, F.lit(None).cast(row_type).alias("row"))
        tier += 1
    return spark.read.schema(blocks.schema).parquet(path).filter(F.col("size") <= LEAVES).select("group", root)


def _paths(spark: SparkSession, path: str, above: DataFrame) -> DataFrame:
    """(group, position, digest, row, subroot, path) of every leaf written below ``path``; ``above``
    holds each group's subroot and the path from there."""
    blocks = spark.read.parquet(path)
    row = blocks.schema["leaves"].dataType.elementType
    schema = f"group string, position long, digest string, row {row['row'].dataType.simpleString()}, subroot string, path {PATH}"

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                group, size, tree, outer, subroot = (b.column(c)[i].as_py() for c in ("group", "size", "tree", "path", "subroot"))
                leaves = b.column("leaves")[i].values
                paths = sibling_paths(tree, len(leaves), height_of(size), outer)
                columns = [pa.array([group] * len(leaves), pa.string()), *leaves.flatten(), pa.array([subroot] * len(leaves), pa.string()), paths]
                yield pa.RecordBatch.from_arrays(columns, ["group", "position", "digest", "row", "subroot", "path"])

    found = None
    for tier in range(blocks.agg(F.coalesce(F.max("tier"), F.lit(0))).first()[0], -1, -1):
        own = blocks.filter(F.col("tier") == tier).drop("tier")
        outer = own.filter(F.col("size") <= LEAVES).join(above, "group")
        if found is not None:
            upper = found.select("group", F.col("position").alias("block"), "subroot", "path")
            outer = outer.unionByName(own.filter(F.col("size") > LEAVES).join(upper, ["group", "block"]))
        found = outer.mapInArrow(walk, schema)
    return found


def write_manifest(rows: DataFrame, path: str, digest_col: str, group_col: str, order_col: str) -> None:
    """Writes the trees over ``rows`` below ``path``: one per value of ``group_col``, with the leaves
    ``digest_col`` in ascending order of ``order_col``, and one over the groups, in order of their values.

    Null is a group of its own and comes first, as null does in ``order_col``; rows that tie there go
    by digest. Repeated rows are leaves of their own. All columns of ``rows`` are kept beside their
    leaves whatever their names (keep large ones out). An empty table has no root.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(digest_col).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    # Written first, since sorting reads its input twice and digests are costly.
    leaves.write.option("compression", "zstd").parquet(f"{path}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{path}/leaves")
    order = [F.col("row").getField(order_col).asc_nulls_first(), F.col("digest").asc()]
    numbered = number_rows(leaves, order, ["group"], total_name="size").withColumn("position", F.col("position") - 1)
    roots = _grow(numbered, f"{path}/groups").select(F.lit("").alias("group"), "digest", F.struct("group").alias("row"))
    numbered = number_rows(roots, [F.col("row.group").asc()], ["group"], total_name="size").withColumn("position", F.col("position") - 1)
    _grow(numbered, f"{path}/top").select("digest").coalesce(1).write.parquet(f"{path}/root")


def read_root(spark: SparkSession, path: str) -> str | None:
    """The digest of the whole table, null for an empty one."""
    row = spark.read.schema("digest string").parquet(f"{path}/root").first()
    return row and row.digest


def read_paths(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a manifest with its leaf ``digest``, the ``subroot`` of its group and the ``path``
    from the leaf to the root: per level the sibling before and after it, '' where there is none."""
    start = spark.createDataFrame([("", "", [])], f"group string, subroot string, path {PATH}")
    top = _paths(spark, f"{path}/top", start)
    above = top.select("row.group", F.col("digest").alias("subroot"), "path")
    return _paths(spark, f"{path}/groups", above).select("row", "digest", "subroot", "path")

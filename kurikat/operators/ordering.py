"""Distributed ordering: 1-based positions within groups, and single pages of an ordered result.

Spark has no distributed ``row_number``: a window without ``partitionBy`` moves every row into
one task, and a window per group moves a whole (possibly huge) group into one task. Positions
are computed instead as follows:

1. range-partition and sort on (group keys, order keys); range bounds come from a sample, so a
   hot group is spread over many partitions instead of landing in one task;
2. tag each row with its partition and its index inside the partition
   (``monotonically_increasing_id`` encodes both);
3. count rows per (partition, group) - a table of at most #groups + #partitions rows - and turn
   the counts into offsets with a window per group over those small blocks;
4. join the offsets back: position = offset + index inside the block + 1.

The tagged rows are checkpointed (reliably, into the shared ``spark.checkpoint.dir``) before
they are counted and joined: both uses must see one physical partitioning, and two separate
range exchanges may sample different bounds. The checkpoint also survives lost executors.
The order must be total (end with a unique key such as ``row_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurikat.session import shared_dir

_LOCAL_MASK = (1 << 33) - 1
# Pages up to this offset are cut with a bounded top-k; later pages number the whole result.
TOP_K_PAGE_LIMIT = 100_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
    total_name: str | None = None,
) -> DataFrame:
    """Add 1-based ``name`` numbering rows by ``order`` within each ``group`` (whole frame if none).

    With ``total_name`` the size of each row's group is added as well.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*keys)
        .withColumn("_nr_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_nr_part", F.shiftright("_nr_id", 33))
        .withColumn("_nr_local", F.col("_nr_id").bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    blocks = tagged.groupBy("_nr_part", *group).agg(
        F.min("_nr_local").alias("_nr_first"), F.count(F.lit(1)).alias("_nr_n")
    )
    w = Window.partitionBy(*group).orderBy("_nr_part")
    blocks = blocks.withColumn(
        "_nr_before", F.coalesce(F.sum("_nr_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if total_name:
        blocks = blocks.withColumn(total_name, F.sum("_nr_n").over(Window.partitionBy(*group)))
    renamed = blocks.select(
        F.col("_nr_part").alias("_nb_part"),
        *[F.col(g).alias(f"_nb_g{i}") for i, g in enumerate(group)],
        "_nr_first",
        "_nr_before",
        *([total_name] if total_name else []),
    )
    cond = tagged["_nr_part"] == renamed["_nb_part"]
    for i, g in enumerate(group):
        cond = cond & tagged[g].eqNullSafe(renamed[f"_nb_g{i}"])
    if not group:
        # One row per partition: a broadcast whose size is bounded by the partition count.
        renamed = F.broadcast(renamed)
    joined = tagged.join(renamed, cond, "inner")
    out = joined.withColumn(
        name, (F.col("_nr_before") + F.col("_nr_local") - F.col("_nr_first") + F.lit(1)).cast("long")
    )
    if total_name:
        out = out.withColumn(total_name, F.col(total_name).cast("long"))
    return out.drop(
        "_nr_id", "_nr_part", "_nr_local", "_nb_part", "_nr_first", "_nr_before", *[f"_nb_g{i}" for i in range(len(group))]
    )


def check_page(page: int, page_size: int) -> None:
    if page is None or page_size is None or page < 1 or page_size < 1:
        raise ValueError(f"page and page_size must be at least 1 (got page={page}, page_size={page_size})")


def page_of(df: DataFrame, order: Sequence[Column], page: int, page_size: int, name: str = "position") -> DataFrame:
    """Rows at positions (page-1)*page_size+1 .. page*page_size of ``order``, with their position.

    Early pages use a top-k (``TakeOrderedAndProject``: each task keeps offset + size rows);
    deep pages number the whole result distributedly and filter, so no task holds the prefix.
    """
    check_page(page, page_size)
    start = (page - 1) * page_size
    if start + page_size <= TOP_K_PAGE_LIMIT:
        top = df.orderBy(*order).offset(start).limit(page_size)
        # At most page_size rows reach this single-partition window.
        return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long"))
    numbered = number_rows(df, order, name=name)
    return numbered.filter((F.col(name) > start) & (F.col(name) <= start + page_size))


def max_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among all rows strictly earlier in ``order`` (null for
    the first row). Computed like :func:`number_rows`: a range-partitioned sort, the maximum of
    every earlier partition (a table of one row per partition), and a running maximum inside
    each partition, so no task holds more than one partition's rows.
    """
    shared_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mb_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_mb_part", F.shiftright("_mb_id", 33))
    )
    parts = tagged.groupBy("_mb_part").agg(F.max(value).alias("_mb_pmax"))
    earlier = Window.orderBy("_mb_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_mb_part").alias("_mb_p"), F.max("_mb_pmax").over(earlier).alias("_mb_prev"))
    inside = Window.partitionBy("_mb_part").orderBy("_mb_id").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_mb_local", F.max(value).over(inside))
    # One row per partition: a broadcast bounded by the partition count.
    joined = local.join(F.broadcast(parts), local["_mb_part"] == parts["_mb_p"])
    best = F.when(F.col("_mb_prev").isNull(), F.col("_mb_local")).when(
        F.col("_mb_local").isNull(), F.col("_mb_prev")
    ).otherwise(F.greatest("_mb_prev", "_mb_local"))
    return joined.withColumn(name, best).drop("_mb_id", "_mb_part", "_mb_p", "_mb_prev", "_mb_local")

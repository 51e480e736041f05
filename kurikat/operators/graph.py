"""Relations between standards that are listed together on materials.

Co-occurrence pairs are generated per material from its own (distinct, sorted) ID list on the
JVM, so the work per row is quadratic only in that row's list length, and counted with partial
aggregation. Connected components use min-label propagation over the bipartite graph of sets
and IDs: each round is two keyed aggregations (a hub ID is absorbed by partial aggregation) plus
a pointer-jumping join (a label takes its own label's label), and the labels are checkpointed
every round, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurikat.session import shared_dir
from kurikat.functions.lists import explode_items

MAX_ROUNDS = 100


def cooccurrence(materials: DataFrame) -> DataFrame:
    """Per unordered pair of distinct IDs (id_a < id_b): how many rows list both."""
    ids = F.array_sort(F.array_distinct("_standard_ids"))
    pairs = F.flatten(
        F.transform(
            ids,
            lambda a, i: F.transform(F.slice(ids, i + 2, F.size(ids)), lambda b: F.struct(a.alias("id_a"), b.alias("id_b"))),
        )
    )
    exploded = explode_items(materials, pairs, "p").select("p.id_a", "p.id_b")
    return exploded.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).cast("long").alias("materials"))


def first_links(materials: DataFrame) -> DataFrame:
    """Every listed ID as a member (id) of the set named by the smallest ID of its row (row_id), each pair once.

    That joins the same IDs as the rows do, but the pairs are as few as the standards' own relations,
    however many materials repeat them."""
    links = F.transform("_standard_ids", lambda i: F.struct(F.array_min("_standard_ids").alias("row_id"), i.alias("id")))
    return explode_items(materials, F.array_distinct(links), "link").select("link.*").distinct()


def connected_groups(materials: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """id, group_id (smallest id of its component) and group_size for every listed ID."""
    return components(first_links(materials), max_rounds)


def components(memberships: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Connected components of nodes that share a set: input (row_id, id) says node ``id`` is in
    set ``row_id``; output id, group_id (smallest id of the component) and group_size."""
    spark = memberships.sparkSession
    shared_dir(spark)
    edges = memberships.select("row_id", "id").distinct().checkpoint(eager=True)
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    for _ in range(max_rounds):
        row_label = edges.join(labels, "id").groupBy("row_id").agg(F.min("label").alias("row_label"))
        spread_labels = edges.join(row_label, "row_id").groupBy("id").agg(F.min("row_label").alias("label"))
        # Pointer jumping: a label is itself a node of the component, so take its label too
        # when smaller; chains then shorten geometrically instead of by one link per round.
        hop = spread_labels.select(F.col("id").alias("label"), F.col("label").alias("_hop"))
        new = (
            spread_labels.join(hop, "label", "left")
            .select("id", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")

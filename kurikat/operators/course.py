"""Short lists of materials that together cover all standards of a subject and cycle.

The greedy choice, always the material with most standards not covered yet, gives short lists, but
looks at every material after each choice. Here the materials with most standards of every subject and
cycle, a fixed number of them, are gathered per round, and choices are made among those as long as none
left out could add much more than the one chosen. Then covered standards are taken off all materials,
and the next round begins. A course of up to that many materials takes one round.
"""

from __future__ import annotations

from heapq import heapify, heappop, heapreplace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurikat.functions.lists import explode_items
from kurikat.operators.ordering import number_rows
from kurikat.session import shared_dir

CANDIDATES = 20_000
LEAST_SHARE = 0.8
CHOICES = "course string, round int, choice long, row_id long, ids array<string>"


def choose(row_ids: list[int], lists: list[list[str]], outside: int) -> list[tuple[int, list[str]]]:
    """Greedy choices (row_id, standards that it adds), until one adds less than ``LEAST_SHARE`` of the
    ``outside`` standards that a material not given here may have."""
    left = [set(ids) for ids in lists]
    heap = [(-len(ids), row, i) for i, (row, ids) in enumerate(zip(row_ids, left))]
    heapify(heap)
    covered: set[str] = set()
    chosen = []
    while heap:
        size, row, i = heap[0]
        left[i] -= covered
        if -size > len(left[i]):  # counted before later choices; it may no longer be the best
            if left[i]:
                heapreplace(heap, (-len(left[i]), row, i))
            else:
                heappop(heap)
        elif -size < LEAST_SHARE * outside:
            break
        else:
            chosen.append((row, sorted(left[i])))
            covered |= left[i]
            heappop(heap)
    return chosen


def curriculum_plan(materials: DataFrame, standards: DataFrame, candidates: int = CANDIDATES) -> DataFrame:
    """predmet, cyklus, step, row_id, new_standards: for every subject and cycle of the prepared
    ``standards`` materials that list all of them, in the order chosen. At every step no material would
    have added more than 1.25 times the standards that the chosen one adds."""
    shared_dir(materials.sparkSession)
    course = F.concat(F.coalesce(F.col("cyklus").cast("string"), F.lit("")), F.lit("|"), "predmet")
    courses = standards.select("id", "predmet", "cyklus", course.alias("course")).checkpoint(eager=True)
    links = explode_items(materials, F.array_distinct("_standard_ids"), "id", "row_id").join(courses.select("id", "course"), "id")
    lists = links.groupBy("course", "row_id").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    # Of materials with the same standards one is enough.
    lists = lists.groupBy("course", "ids").agg(F.min("row_id").alias("row_id")).checkpoint(eager=True)

    def choose_in_course(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        head = group[group.place <= candidates]
        outside = len(group.ids.iloc[-1]) if len(group) > len(head) else 0
        chosen = choose(head.row_id.tolist(), head.ids.tolist(), outside)
        rows = [(group.course.iloc[0], int(group["round"].iloc[0]), n, row, ids) for n, (row, ids) in enumerate(chosen)]
        return pd.DataFrame(rows, columns=["course", "round", "choice", "row_id", "ids"])

    best_first = Window.partitionBy("course").orderBy(F.size("ids").desc(), "row_id")
    rounds: list[DataFrame] = []
    while not lists.isEmpty():
        head = lists.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= candidates + 1)
        head = head.withColumn("round", F.lit(len(rounds)))
        rounds.append(head.groupBy("course").applyInPandas(choose_in_course, CHOICES).checkpoint(eager=True))
        covered = rounds[-1].select("course", F.explode("ids").alias("id"))
        open_lists = lists.select("course", "row_id", F.explode("ids").alias("id")).join(covered, ["course", "id"], "left_anti")
        lists = open_lists.groupBy("course", "row_id").agg(F.collect_set("id").alias("ids")).checkpoint(eager=True)
    if not rounds:
        return materials.sparkSession.createDataFrame([], "predmet string, cyklus long, step long, row_id long, new_standards long")
    chosen = rounds[0]
    for more in rounds[1:]:
        chosen = chosen.unionByName(more)
    steps = number_rows(chosen, [F.col("round").asc(), F.col("choice").asc()], ["course"], name="step")
    names = courses.select("course", "predmet", "cyklus").distinct()
    return steps.join(names, "course").select("predmet", "cyklus", "step", "row_id", F.size("ids").cast("long").alias("new_standards"))

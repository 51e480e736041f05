"""Approximate and top-k summaries of the material-to-standard links.

* distinct linked IDs: HyperLogLog++ (``approx_count_distinct``); sketches merge exactly, so the
  estimate does not depend on row order or partitioning;
* heavy hitters: a Misra-Gries summary per task with at most ``ceil(1/eps)`` counters, merged by
  summing (each partition's error is at most eps times its own occurrences, so the merged counts
  underestimate by at most eps x N); memory per task is bounded whatever the key skew;
* link-count quantiles: ``percentile_approx`` with a rank error far below the required bound.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kurikat.operators.taxonomy import link_counts
from kurikat.functions.lists import explode_items

# Relative standard deviation of the distinct-count sketch; 2% error is four deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of percentile_approx: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def link_totals_approx(materials: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    ids = explode_items(materials, F.col("_standard_ids"), "id")
    return ids.agg(
        F.count(F.lit(1)).cast("long").alias("linked_standard_references"),
        F.approx_count_distinct("id", rsd).cast("double").alias("unique_linked_standards_est"),
    )


def top_linked_standards(materials: DataFrame, k: int = 100) -> DataFrame:
    """The k IDs with the most occurrences (ties by id): a bounded top-k, then ranks on k rows."""
    top = link_counts(materials).orderBy(F.col("material_count").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("material_count").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", F.col("material_count").cast("long"))


def _misra_gries(capacity: int):
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf["id"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"id": summary.index.astype(object), "n": summary.values.astype("int64")})

    return summarize


def top_linked_standards_approx(materials: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """IDs whose share of all link occurrences may reach ``phi``, with counts within eps x N."""
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    capacity = math.ceil(1 / eps)
    n_total = materials.agg(F.coalesce(F.sum(F.size("_standard_ids")), F.lit(0))).collect()[0][0]
    ids = explode_items(materials, F.col("_standard_ids"), "id")
    summaries = ids.mapInPandas(_misra_gries(capacity), "id string, n long")
    merged = summaries.groupBy("id").agg(F.sum("n").alias("est_count"))
    return merged.filter(F.col("est_count") >= F.lit((phi - eps) * n_total)).select("id", F.col("est_count").cast("long"))


def links_per_material_quantiles(materials: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    x = F.size("_standard_ids")
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    agg = materials.agg(
        F.count(F.lit(1)).cast("long").alias("materials"),
        F.avg(x).cast("double").alias("mean_links"),
        F.max(x).cast("long").alias("max_links"),
        q.alias("q"),
    )
    return agg.select(
        "materials",
        "mean_links",
        "max_links",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )

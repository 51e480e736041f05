"""Distributed numbering when one group holds most rows and spans many partitions."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from kurikat.operators.ordering import max_before, number_rows, page_of


def test_hot_group_spans_partitions(spark):
    rnd = random.Random(3)
    # Made up for the test: a hot group "H" with most rows, ties on the title, a few small groups.
    rows = [(i, "H" if i % 10 else f"g{i % 7}", rnd.choice(["a", "b", "c", None])) for i in range(6000)]
    df = spark.createDataFrame(rows, "row_id long, grp string, title string").repartition(6)
    out = number_rows(df, [F.col("title").asc_nulls_last(), F.col("row_id").asc()], group=["grp"], total_name="n")
    got = out.toPandas()
    pdf = pd.DataFrame(rows, columns=["row_id", "grp", "title"])
    pdf["t"] = pdf.title.fillna("\U0010ffff")
    pdf = pdf.sort_values(["grp", "t", "row_id"])
    pdf["position"] = pdf.groupby("grp").cumcount() + 1
    merged = got.merge(pdf[["row_id", "position"]], on="row_id", suffixes=("", "_exp"))
    assert len(merged) == 6000
    assert (merged.position == merged.position_exp).all()
    assert (got.groupby("grp").n.first() == pdf.groupby("grp").size()).all()
    assert got[got.grp == "H"].position.is_unique


def test_deep_page_uses_full_numbering(spark):
    df = spark.range(0, 250_000).withColumn("t", (F.col("id") * 7919 % 1000).cast("string"))
    order = [F.col("t").asc(), F.col("id").asc()]
    page = page_of(df, order, page=4000, page_size=50).orderBy("position").toPandas()
    expected = sorted(((str(i * 7919 % 1000), i) for i in range(250_000)))[3999 * 50 : 4000 * 50]
    assert page.position.tolist() == list(range(3999 * 50 + 1, 4000 * 50 + 1))
    assert list(zip(page.t, page.id)) == expected


def test_max_before(spark):
    # Made up for the test: export times that sometimes go back.
    values = [5, 3, 8, 8, 1, 9, 2, 10, 4]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, v long").repartition(3)
    got = {r.row_id: r.before for r in max_before(df, [F.col("row_id")], "v", "before").collect()}
    expected = {i: (max(values[:i]) if i else None) for i in range(len(values))}
    assert got == expected

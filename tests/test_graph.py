"""Connected components on shapes that need many propagation steps."""

from __future__ import annotations

from kurikat.operators import graph
from kurikat.operators.graph import components


def test_long_chain_converges(spark):
    # Made up for the test: sets {i, i+1} chaining 241 nodes, plus a separate pair.
    n = 240
    rows = [(f"s{i}", f"{j:05d}") for i in range(n) for j in (i, i + 1)] + [("t", "x1"), ("t", "x2")]
    got = {r.id: (r.group_id, r.group_size) for r in components(spark.createDataFrame(rows, "row_id string, id string")).collect()}
    assert all(got[f"{j:05d}"] == ("00000", n + 1) for j in range(n + 1))
    assert got["x1"] == got["x2"] == ("x1", 2)


def test_materials_that_repeat_links_add_none_to_the_graph(spark):
    lists = [["b", "a", "b"], ["c", "b"], ["d"], []]
    materials = spark.createDataFrame([(i, lists[i % 4]) for i in range(400)], "row_id long, _standard_ids array<string>")
    assert sorted(map(tuple, graph.first_links(materials).collect())) == [("a", "a"), ("a", "b"), ("b", "b"), ("b", "c"), ("d", "d")]
    groups = {r.id: (r.group_id, r.group_size) for r in graph.connected_groups(materials).collect()}
    assert groups == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}

"""Connected components over long chains, hubs and lone nodes."""

from sirenflow.operators.components import components, linked_components


def test_long_chain_becomes_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 600)] + [(1000, 1001)], "a long, b long")
    labels = {r.node: r.label for r in linked_components(links, "a", "b").collect()}
    assert labels == {**{i: 1 for i in range(1, 601)}, 1000: 1000, 1001: 1000}


def test_groups_chained_through_shared_nodes(spark):
    rows = [(f"n{i:03}", g) for i in range(300) for g in (i, i + 1)] + [("z", -1)]
    got = {r.node: r.label for r in components(spark.createDataFrame(rows, "node string, grp long"), "node", "grp")
           .collect()}
    assert got == {**{f"n{i:03}": "n000" for i in range(300)}, "z": "z"}


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []

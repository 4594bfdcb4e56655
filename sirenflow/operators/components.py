"""Connected components by alternating star steps.

Links are kept as (hi, lo) pairs. A large-star step points every neighbour
above a node at the smallest node in reach; a small-star step does the same
for the neighbours below. Alternating them shrinks any component to one star
around its smallest node in a number of rounds that grows with the logarithm
of its size, so long chains need no more than a few rounds. Each round is
aggregations and joins on node ids; its outcome is written to the shared
checkpoint folder, so losing an executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.session import Scratch


def _downward(links: DataFrame, a: str, b: str) -> DataFrame:
    return (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .where("hi != lo").distinct())


def _star_round(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    reach = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(reach, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    below = large.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return below.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node that has a link to another one.

    `label` is the smallest node of the component. Nodes without a link to a
    different node are not listed.
    """
    scratch = Scratch(links.sparkSession)
    digest = [F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))]
    pairs = scratch.save(_downward(links, a, b))
    state = pairs.agg(*digest).first()
    while state[0]:
        pairs = scratch.save(_star_round(pairs))
        scratch.drop_older()
        state, before = pairs.agg(*digest).first(), state
        if state == before:
            break
    roots = pairs.select(F.col("lo").alias("node")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(
        roots.select("node", F.col("node").alias("label")))


def components(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    `membership` has one row per (node, group); nodes that share a group are
    linked. Returns (node, label).
    """
    m = membership.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    heads = m.groupBy("g").agg(F.min("n").alias("head"))
    labels = linked_components(m.join(heads, "g"), "n", "head")
    return (m.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("label", "n").alias("label")))

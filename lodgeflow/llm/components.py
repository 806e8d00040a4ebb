"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.staging import stage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` may repeat and may join a node to itself; nodes without links to
    another are left out.  Large and small stars alternate: every node hands its
    larger, then its smaller neighbours to the smallest one it knows, until
    nothing changes.  Each round is a few shuffles over the links left, every
    group is reduced to its minimum before it is shuffled, and the rounds grow
    with the logarithm of the longest path.
    """
    pairs = stage(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where("node != component")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if state == before or not state[0]:
            return pairs
        before = state
        pairs = stage(_small_star(_large_star(pairs)), "components")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Every node's larger neighbours, joined to the smallest of the node and its neighbours."""
    larger = pairs.select(F.col("component").alias("at"), F.col("node").alias("other"))
    both = larger.union(pairs.select(F.col("node").alias("at"), F.col("component").alias("other")))
    smallest = both.groupBy("at").agg(F.min("other").alias("least")).hint("rebalance")
    joined = larger.join(smallest, "at")
    return joined.select(F.col("other").alias("node"), F.least("at", "least").alias("component"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, joined to the smallest of them."""
    smallest = pairs.groupBy("node").agg(F.min("component").alias("least"))
    handed = (
        pairs.join(smallest.hint("rebalance"), "node")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .where("node != component")
    )
    return handed.union(smallest.select("node", F.col("least").alias("component"))).distinct()

"""Connected components of a stored edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so long chains shorten by half. Labels are written
    after every round; the rounds end when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("was"), F.least("component", "near").alias("component")))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        moved = stored(
            lower.join(jump, lower["component"] == jump["at"])
            .select("node", "was", F.least("component", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return labels

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then the
    label of that label, so the reach doubles and long chains end in few rounds.
    """
    both = staged(links.select(F.col(a).alias("node"), F.col(b).alias("other"))
                  .union(links.select(b, a)).distinct(), "links")
    labels = staged(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other") \
            .groupBy("node").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("step"))
        ahead = labels.select(F.col("node").alias("step"), F.col("component").alias("next"))
        moved = staged(stepped.join(ahead, "step", "left").select(
            "node", F.coalesce("next", "step").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels

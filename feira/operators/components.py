"""Connected components of a graph given as links between node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in `links` (a, b).

    component is the smallest node id that can be reached. Each round a node
    takes the smallest label among its neighbours and itself, then the label of
    its label, which doubles the distance that labels travel. Labels only ever
    get smaller, so the rounds end when none changes. Every round is
    checkpointed to the session's checkpoint folder: plans stay short and a lost
    executor repeats one round at most. Links may repeat and may be given in
    one direction.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")).checkpoint()
    changed = not labels.isEmpty()
    while changed:
        offered = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        nearest = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("near"))
        # The label is itself a node, so its own label is at least as small.
        target = labels.select(F.col("node").alias("near"), F.col("component").alias("beyond"))
        before = labels.withColumnRenamed("component", "before")
        moved = nearest.join(target, "near").join(before, "node")
        moved = moved.select("node", F.least("near", "beyond").alias("component"), "before").checkpoint()
        changed = not moved.where("component <> before").isEmpty()
        labels = moved.drop("before")
    return labels

"""Connected components of a graph given as edges, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.stages import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (columns ``a`` and ``b``).

    In each pass a node takes the smallest label among its neighbours and then
    the label of that label's node, so long chains shrink by half or more. A
    pass only moves labels, with a partial minimum on the map side, so a node
    with very many neighbours is no burden.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                     .select("node", F.least("node", "least").alias("component")))
    while True:
        offered = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer")))
        nearer = labels.join(offered, "node").select("node", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = written(nearer.join(target, "component", "left").select("node", "old", F.least("component", "further").alias("component")))
        changed = after.filter("component <> old").limit(1).count()
        labels = after.select("node", "component")
        if not changed:
            return labels

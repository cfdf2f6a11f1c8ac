"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to ``node``, ``component``: the smallest node that can be reached. Loops are allowed.

    Every node joins its smallest neighbour, which leaves a smaller graph of
    the nodes that were joined; this repeats until no link is left. The number
    of rounds grows with the logarithm of the longest path.
    """
    links = written(links.select("a", "b").distinct(), "components")
    labels = None
    while True:
        both = links.union(links.select("b", "a"))
        joined = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "node"), "components")
        if labels is None:
            labels = joined.select("node", F.col("to").alias("component"))
        else:
            moved = joined.select(F.col("node").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = written(labels, "components")
        links = (
            links.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
        links = written(links, "components")
        if links.isEmpty():
            return labels

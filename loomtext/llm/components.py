"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns node and component.

    ``edges`` has long columns ``a`` and ``b``.  Every round each node takes
    the smallest component among its neighbours and then the component of
    that, so distances halve; the rounds end when nothing changes.  Sums over
    neighbours are combined before they are shuffled, and each round is
    written, so a node with very many edges is no task of its own.
    """
    both = materialize(
        edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct(), "edges"
    )
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        of_neighbour = both.join(labels.withColumnRenamed("node", "b"), "b")
        lowest = of_neighbour.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        reached = labels.join(lowest, "node").select("node", "component", F.least("component", "near").alias("low"))
        parents = labels.select(F.col("node").alias("low"), F.col("component").alias("above"))
        step = reached.join(parents, "low").select("node", F.least("low", "above").alias("component"), F.col("component").alias("before"))
        moved = materialize(step, "components")
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels

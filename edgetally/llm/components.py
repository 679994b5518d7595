"""Connected components of a large graph by alternating star contraction.

Every step replaces edges by edges to the smallest neighbour (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), using only grouped
minima and joins. A node with a third of all edges is pre-aggregated before
the shuffle, and the minima are written before the edges meet them: Spark
splits a hot partition only where both inputs of a join come from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = stored(both.groupBy("high").agg(F.min("low").alias("near")), "components-nearest")
    return (
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        .join(smallest.withColumnRenamed("high", "node"), "node")
        .select(F.col("other").alias("high"), F.least("near", "node").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest one."""
    smallest = stored(edges.groupBy("high").agg(F.min("low").alias("near")), "components-nearest")
    moved = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("near").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("near", "low"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which itself has none."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("below")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("below"))
    )
    links = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return links.filter("below > 1 or (below = 1 and least = 0)").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not its component's smallest node.

    ``edges`` has the long columns ``low < high``. An empty graph gives an
    empty result.
    """
    current = stored(edges.select("low", "high").distinct(), "components")
    while not _is_settled(current):
        step = _small_star(_large_star(current).filter("low < high")).filter("low < high").distinct()
        current = stored(step, "components")
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))

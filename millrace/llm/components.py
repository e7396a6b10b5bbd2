"""Connected components of a graph given as edges, by alternating star contractions.

Each round replaces a node's edges by edges to its smallest neighbour, first towards larger
neighbours and then towards smaller ones, until every component is a star around its smallest
node. Only joins and minima are used, so no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges ``(node, root)`` with ``node > root``."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    upward = (
        both.join(least, "node").filter(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    )
    below = upward.groupBy("node").agg(F.min("root").alias("least"))
    downward = upward.join(below, "node").filter(F.col("root") != F.col("least")).select(
        F.col("root").alias("node"), F.col("least").alias("root")
    )
    return downward.union(below.select("node", F.col("least").alias("root"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge and isn't its component's smallest node.

    ``edges`` has two columns of node ids in any order; repeated edges and edges from a node to
    itself change nothing. A node that is missing from the result is its own root.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = stored(
        edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "edges"
    )
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).alias("mark")
    before = current.agg(mark).first()["mark"]
    while before[0]:
        current = stored(_contract(current), "edges")
        after = current.agg(mark).first()["mark"]
        if after == before:
            break
        before = after
    return current

"""Connected components of a graph that is too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.streaming.workspace import checkpointed


def _hang_on_least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Per `node`, the least id among itself and its `other` ends, joined back to
    its edges. The minimum is aggregated before any shuffle, and the join can
    split the edges of a node that has very many."""
    least = edges.groupBy(node).agg(F.min(other).alias("least"))
    return edges.join(least, node).withColumn("least", F.least(node, "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge, where component is the
    smallest node id reachable. `edges` has two id columns, a and b, of one type that
    can be ordered; direction, repeats and self-links do not matter.

    Alternates two steps until every node hangs directly on the least node of
    its component: each node's larger neighbours move to its least neighbour,
    then its smaller neighbours do. The number of rounds grows with the
    logarithm of the longest chain of links.
    """
    edges = checkpointed(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() or \
            edges.groupBy("a").count().where("count > 1").limit(1).count():
        both = edges.union(edges.select("b", "a"))
        larger = _hang_on_least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = _hang_on_least(larger.distinct(), "a", "b")
        smaller = down.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = checkpointed(smaller.union(down.select("a", F.col("least").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

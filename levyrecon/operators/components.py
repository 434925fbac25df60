"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.session import stored


def _settled(edges: DataFrame) -> bool:
    """Whether each larger end has one edge only, to a node that is no larger end itself."""
    ends = edges.select("a", F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("a").agg(F.max("up").alias("up"), F.count("*").alias("n")).where("up = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b), each node with an edge to another as (node, component).

    `component` is the smallest node that can be reached. Every round first ties the larger
    neighbours of each node to its smallest one, then the smaller ones too, which keeps the
    components and at least halves the long paths; it ends when all nodes hang on their smallest
    node directly. Minima are combined before each shuffle, so that a node with very many edges
    costs one row for each task. Rounds are written to the shared checkpoint folder. They are kept to
    few exchanges, as each one costs the driver a thread and a part of the plan.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a <> b").distinct())
    while not _settled(edges):
        # In each edge a > b: a node's smallest neighbour is its smallest b, or itself if it is no a.
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        larger = edges.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(larger.join(least, "a").select(F.inline(tied)).where("a <> b").distinct())
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component")

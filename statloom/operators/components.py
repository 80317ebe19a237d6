"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node min aggregation
and a join, so a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import skew_safe_join
from statloom.sinks.workspace import Store


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest id reachable from it.

    The smallest node of each component is omitted from the result.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("component"),
    )
    edges = edges.where(F.col("node") != F.col("component"))
    while True:
        edges = store(_small_star(_large_star(edges)))
        if _has_converged(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = skew_safe_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "component"),
        ["component"],
    )
    return joined.select("node", F.coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("component") == F.col("lowest"), F.col("node")).otherwise(
        F.col("component")
    )
    joined = skew_safe_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(
        node.alias("node"), F.col("lowest").alias("component")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one component, treating each component root as assigned to itself."""
    assignments = edges.select(
        F.explode(F.array("node", "component")).alias("node"), "component"
    )
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("component") != F.max("component")).alias("disputed")
    )
    return conflict_flags.where("disputed").count() == 0

"""Graph connectivity over an edge table ``(source, target)``, in logarithmically many passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from doclake.relational.joins import salted_join
from doclake.scratch import materialize, materialize_with_metric


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, depth)`` for the shortest path between each reachable node pair.

    Each iteration doubles the path length covered: a shortest path longer than ``covered_depth``
    is a prefix of exactly ``covered_depth`` edges followed by an already known path.
    """
    is_self_loop = col("source") == col("target")
    direct_paths = (
        edges.filter(~is_self_loop)
        .select("source", "target", lit(1).alias("depth"))
        .distinct()
    )
    paths, max_depth = materialize_with_metric(direct_paths, F.max("depth"))
    covered_depth = 1
    while max_depth == covered_depth:
        prefixes = paths.filter(col("depth") == covered_depth).select(
            "source", col("target").alias("via")
        )
        suffixes = paths.withColumnRenamed("source", "via")
        extended_paths = salted_join(prefixes, suffixes, "via", by="source").select(
            "source", "target", (col("depth") + covered_depth).alias("depth")
        )
        merged = paths.unionByName(extended_paths.filter(~is_self_loop))
        paths, max_depth = materialize_with_metric(
            merged.groupBy("source", "target").agg(F.min("depth").alias("depth")),
            F.max("depth"),
        )
        covered_depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a component's root is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count or collects adjacency lists.
    """
    parent_edges = materialize(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges), parent_edges))
    return parent_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, "root", "left", by="node")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, previous_edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = salted_join(
        edges, _min_neighbours(edges), "node", by="root", like=previous_edges
    )
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "name")
    )
    has_extra_edges = ((F.max("has_root") == 1) & (count("*") > 1)).alias(
        "is_unsettled"
    )
    return (
        endpoints.groupBy("name").agg(has_extra_edges).filter("is_unsettled").isEmpty()
    )

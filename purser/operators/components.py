"""Connected components of a graph of any size, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from purser.operators.lookup import skew_join
from purser.shuffles import narrow_shuffles
from purser.workspace import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of the same orderable type; self-loops, duplicates and nulls are
    ignored. Each iteration runs the large-star and small-star steps of Kiveris et al. (2014). Both
    need only a minimum per node, so no task collects an adjacency list, and long chains converge
    in few iterations.
    """
    src, dst = (edges[name] for name in edges.columns)
    directed_edges = checkpoint(
        edges.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )
    with narrow_shuffles(directed_edges.sparkSession, directed_edges.count()):
        while not _is_star_forest(directed_edges):
            directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = skew_join(edges, _find_min_neighbours(edges, "root"), ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("root") == col("lowest")
    return (
        skew_join(edges, _find_min_neighbours(edges, "node"), ["node"])
        .select(
            when(is_min_neighbour, col("node")).otherwise(col("root")).alias("node"),
            col("lowest").alias("root"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()

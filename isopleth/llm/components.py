"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.llm.frames import join_lookup
from isopleth.session import stage_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for the edges ``(a, b)``, where the root is the smallest node in the component.

    Roots have no row of their own. Each iteration roughly halves the longest path and is staged as Parquet before
    the next begins.
    """
    oriented_edges = input_edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = stage_as_parquet(oriented_edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = stage_as_parquet(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("key")).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, F.col("root"), _min_neighbours(edges), spread_by=F.col("node")
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, F.col("node"), _min_neighbours(edges), spread_by=F.col("root")
    )
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()

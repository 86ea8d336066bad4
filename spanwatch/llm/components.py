"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from spanwatch.session import materialize, write_out


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` of its connected component.

    The root is the component's smallest node and has no row of its own. The number of iterations
    grows logarithmically with component size, and adjacency lists are never collected.
    """
    edges = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        edges.selectExpr("greatest(one, other) node", "least(one, other) root")
    )
    while not _is_star_forest(edges):
        edges = write_out(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Materialized separately: Spark splits a skewed join only if both inputs are direct shuffles.
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )
    return materialize(min_neighbours)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("has_root").alias("leaf")
    )
    return degrees.filter("leaf = 1 AND degree > 1").count() == 0

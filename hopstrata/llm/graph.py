"""Find connected components using only joins and aggregations.

Large-star and small-star steps alternate until every component is a star rooted at its smallest
node. Neither step increases the edge count, and even a long chain converges in a logarithmic number
of iterations (Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from hopstrata.operators.joins import salted_join
from hopstrata.storage.workspace import materialize_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Root nodes are omitted. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    canonical_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize_to_parquet(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges


def with_root(df: DataFrame, node_column: str, roots: DataFrame) -> DataFrame:
    """Add the ``root`` for ``node_column`` from the output of ``find_connected_components``."""
    joined = salted_join(
        df, roots.withColumnRenamed("node", node_column), [node_column], "left"
    )
    return joined.withColumn("root", coalesce("root", node_column))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.filter("is_leaf AND n > 1").isEmpty()

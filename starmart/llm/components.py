"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join. The edge count never grows, and a path of n nodes converges
in about log n iterations. Edges are materialized after each iteration, so losing an executor costs
at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges (``node``, ``other``).

    The root is the smallest node in a component and has no output row of its own.
    """
    edges_df = _stored(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _stored(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "root")


def _stored(edges_df: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller node, drop self-loops, deduplicate and materialize."""
    endpoint_cols = ("node", "other")
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    return materialize(oriented_df.filter("node > other").distinct())


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("via")).agg(
        F.min("other").alias("lowest")
    )
    joined_df = edges_df.join(min_neighbour_df, F.col("other") == F.col("via"), "left")
    return joined_df.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(
        edges_df.groupBy("node").agg(F.min("other").alias("lowest")), "node"
    )
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("other"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("other", "node")).alias("is_larger", "end")
    )
    is_unconverged = (F.max("is_larger") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )

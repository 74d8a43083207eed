"""Connected components of a graph given as a DataFrame of edges.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), whose iteration count grows with the logarithm of the longest path. Between
iterations, each task also applies path compression to its local edges.
"""

from functools import partial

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

from tallyhouse.operators import walks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize, get_max_rows_per_group


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` must have two columns of bigint ids. Root nodes get no row of their own.
    """
    endpoint_cols = edges.columns
    parent_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    compress_paths = partial(
        walks.shorten_chains, chunk_rows=get_max_rows_per_group(edges.sparkSession)
    )
    while True:
        distinct_edges = parent_edges.filter(col("node") != col("parent")).distinct()
        parent_edges = materialize(
            distinct_edges.mapInArrow(compress_paths, "node long, parent long")
        )
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "root")
        parent_edges = _small_star(_large_star(parent_edges))


def _with_min_parent(df: DataFrame, edges: DataFrame, of: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(of)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(df, min_parents, of)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = _with_min_parent(edges, edges, of="parent")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = _with_min_parent(edges, edges, of="node")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()

"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the longest path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.operators.joins import skew_safe_join


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` connected to another node, with the minimum node id in its component as ``component``."""
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("lower")
    )
    edges = checkpoint_df(edges.filter(col("node") != col("lower")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_df(_small_star(_large_star(edges)))
    members = edges.select(
        explode(array("node", "lower")).alias("node"), col("lower").alias("component")
    )
    return members.distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = skew_safe_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "lower"),
        ["lower"],
        "node",
        "left",
    )
    return joined.select("node", coalesce("least", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    src_node = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    joined = skew_safe_join(edges, _find_min_neighbours(edges), ["node"], "lower")
    return joined.select(src_node.alias("node"), col("least").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "lower")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()

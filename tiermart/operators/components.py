"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter, and the edge count
never increases. A node's neighbours are aggregated to their minimum, never collected into a list.
"""

from collections.abc import Callable
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tiermart.operators.joins import lookup
from tiermart.storage.scratch import pin, release_checkpoints


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _get_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _get_min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _get_pending_steps(edges: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Return the steps that would still change the graph; empty once every component is a star."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower"), F.sum(1 - col("is_high")).alias("higher")
    )
    lower, higher = col("lower"), col("higher")
    is_pending = degrees.agg(
        bool_or((lower > 0) & (higher > 0)), bool_or(lower > 1)
    ).first()
    return list(compress((_large_star, _small_star), is_pending))


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `component`'s minimum node, which itself gets no row."""
    edges = pin(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while steps := _get_pending_steps(edges):
        for step in steps:
            edges, previous_edges = pin(step(edges)), edges
            release_checkpoints(previous_edges)
    return edges.select(col("high").alias("node"), col("low").alias("component"))

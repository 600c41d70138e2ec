"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in path length, and the number of edges never grows. Each node's minimum neighbour is computed with a partial
aggregation and joined back, so the edges of a high-degree node are never collected in a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.frames import record
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import materialize, release_materialized


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's minimum node.

    `edges` has two non-null columns of the same orderable type. `checkpoint` materializes each iteration's edges.
    """
    endpoints = edges.columns
    links = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    links = checkpoint(links.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        previous_links = links
        links = checkpoint(_small_star(_large_star(links)))
        release_materialized(previous_links)
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(links.select("low", "low").distinct())


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has exactly one neighbour."""
    endpoints = F.array(
        record(node=F.col("high"), has_lower=True),
        record(node=F.col("low"), has_lower=False),
    )
    is_inner = F.bool_or("has_lower") & (F.count("*") > 1)
    return (
        links.select(F.inline(endpoints))
        .groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _min_lower_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_lower_neighbours(links).withColumnRenamed("high", "low")
    return lookup(links, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to their minimum."""
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(links, _min_lower_neighbours(links), "high")
    return joined.select(
        relinked_node.alias("high"), F.col("least").alias("low")
    ).distinct()

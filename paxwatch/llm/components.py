"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.storage.scratch import broadcast_if_small, stage


def _stage_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.filter(F.col("node") != F.col("component")).distinct(), "components"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, with their minimum neighbour as ``least``."""
    endpoints = F.array(
        F.struct("node", F.col("component").alias("smaller")),
        F.struct(F.col("component").alias("node"), F.lit(None).alias("smaller")),
    )
    n_roles = F.count("smaller") + F.max(F.col("smaller").isNull().cast("int"))
    node_stats = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.min("smaller").alias("least"), n_roles.alias("roles"))
    )
    return broadcast_if_small(
        node_stats.filter(F.col("roles") > 1).select(
            F.col("node").alias("component"), "least"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node id.

    The smallest node of each component is omitted. The number of iterations is roughly logarithmic in the longest
    path. Neighbours are reduced to their minimum before any shuffle, so nodes can have arbitrarily high degree.
    """
    current_edges = _stage_edges(
        edges.select(
            F.greatest(*edges.columns).alias("node"),
            F.least(*edges.columns).alias("component"),
        )
    )
    min_component = F.coalesce("least", "component").alias("component")
    while not (unconverged := _find_unconverged_nodes(current_edges)).isEmpty():
        large_star_edges = current_edges.join(unconverged, "component", "left").select(
            "node", min_component
        )
        parent_ranges = large_star_edges.groupBy("node").agg(
            F.min("component").alias("least"), F.max("component").alias("most")
        )
        multi_parent_nodes = broadcast_if_small(
            parent_ranges.filter(F.col("least") < F.col("most")).drop("most")
        )
        endpoints = F.explode(F.array("node", "component")).alias("node")
        current_edges = _stage_edges(
            large_star_edges.join(multi_parent_nodes, "node", "left").select(
                endpoints, min_component
            )
        )
    return current_edges

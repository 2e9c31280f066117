"""Clustering of bucketed candidate sets into verified connected components, without enumerating all pairs.

Only connectivity matters, so sets in the same component are never compared. In the first round each bucket compares
one pivot with its other members, which merges most duplicate clusters. Later rounds sample increasingly many pivots
from the members outside their bucket's largest component, until every pair is connected, verified as dissimilar or
pruned by an exact bound. The result is therefore identical to an all-pairs comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.components import connected_components
from paxwatch.llm.minhash import BITMAP_WORDS
from paxwatch.storage.scratch import broadcast_if_small, stage

_PIVOT_GROWTH = 32
_SALTS = 4096


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold given their overlap and summed sizes, in integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def max_candidate_size(size: Column, overlap: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a set that can be similar to one of ``size``, sharing at most ``overlap`` shingles."""
    return (
        F.floor(
            overlap
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        - size
    )


def _select_active_members(members: DataFrame, n_pivots: int) -> DataFrame:
    """Select the members that can still gain an edge, and flag the pivots.

    A bucket's pivots are the member with the largest ``reach`` and about ``n_pivots`` members sampled from outside
    its largest component.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max(F.struct("reach", "node")).alias("centre"),
        F.bool_or("active").alias("active"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "n").alias("main"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("centre").alias("centre"),
        F.bool_or("active").alias("any_active"),
    )
    can_link = F.col("any_active") & (F.col("centre.reach") >= F.col("smallest"))
    unresolved_buckets = bucket_stats.filter((F.col("outsiders") > 0) & can_link)
    passes_size_filter = (F.col("reach") >= F.col("smallest")) & (
        F.col("size") <= F.col("centre.reach")
    )
    is_sampled = (F.col("component") != F.col("main")) & (
        F.pmod(F.xxhash64("node", F.lit(n_pivots)), "outsiders") < n_pivots
    )
    is_pivot = (F.col("node") == F.col("centre.node")) | is_sampled
    pending = members.join(broadcast_if_small(unresolved_buckets), "bucket").filter(
        passes_size_filter
    )
    return stage(
        pending.select(*members.columns, is_pivot.alias("pivot")), "open-buckets"
    )


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each pivot with its bucket's members from other components that pass the size and bitmap filters."""
    pivots = members.filter("pivot").select(
        "bucket", F.struct(*members.columns).alias("other")
    )
    other = F.col("other")
    size_sum = F.col("size") + other["size"]
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(other["bitmap"][i]))
        for i in range(BITMAP_WORDS)
    )
    # The bitmaps bound the overlap: 2 * overlap <= size_sum - hamming_distance.
    is_candidate = (
        (F.col("component") != other["component"])
        & (~F.col("pivot") | (F.col("node") < other["node"]))
        & (F.col("active") | other["active"])
        & (F.col("size") <= other["reach"])
        & (other["size"] <= F.col("reach"))
        & _meets_jaccard_threshold(size_sum - hamming_distance, 2 * size_sum, threshold)
    )
    candidates = members.join(broadcast_if_small(pivots), "bucket").filter(is_candidate)
    return candidates.select("node", other["node"].alias("pivot")).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold.

    The join on pivot is salted, and each pivot's set is replicated once per salt.
    """
    salted_pairs = broadcast_if_small(
        pairs.withColumn("salt", F.pmod(F.xxhash64("node"), _SALTS))
    )
    candidates = sets.select("node", "size", "shingles").join(salted_pairs, "node")
    pivots = sets.select(
        F.col("node").alias("pivot"), F.struct("size", "shingles").alias("other")
    )
    replicated_pivots = pivots.join(
        salted_pairs.select("pivot", "salt").distinct(), "pivot"
    )
    overlap = F.size(F.array_intersect("shingles", "other.shingles")).cast("long")
    joined = candidates.join(replicated_pivots.hint("merge"), ["pivot", "salt"])
    return joined.filter(
        _meets_jaccard_threshold(
            overlap, F.col("size") + F.col("other.size"), threshold
        )
    ).select("node", "pivot")


def link_buckets(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``connected_components`` of the similar pairs that share a bucket.

    ``sets`` has ``node`` and ``shingles``. ``members`` has ``bucket``, ``node``, ``size``, ``bitmap``, ``reach``
    (its ``max_candidate_size`` in this bucket) and ``active``; pairs of inactive members are skipped.
    """
    components = members.select("node", F.col("node").alias("component")).limit(0)
    labelled = members.withColumn("component", F.col("node"))
    n_pivots = 0
    while not (pending := _select_active_members(labelled, n_pivots)).isEmpty():
        edges = _verify_pairs(
            _generate_candidate_pairs(pending, threshold), sets, threshold
        )
        components = connected_components(edges.union(components))
        relabelled = (
            pending.filter(~F.col("pivot"))
            .drop("pivot", "component")
            .join(components, "node", "left")
        )
        labelled = relabelled.withColumn("component", F.coalesce("component", "node"))
        n_pivots = max(n_pivots, 1) * _PIVOT_GROWTH
    return components

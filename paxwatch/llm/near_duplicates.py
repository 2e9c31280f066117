"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes that share an LSH table key (a pair of MinHash half-keys) become candidates.
3. Boilerplate or heavy duplication can produce oversized buckets. Their nodes are re-bucketed by their rarest
   shingles. This prefix filter (Xiao et al., 2008) retains every similar pair and prunes most others.
4. Candidates are verified against their full shingle sets, and matches are grouped into connected components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.llm.linking import max_candidate_size, link_buckets
from paxwatch.llm.minhash import TensoredBanding, build_shingle_set, sketch
from paxwatch.llm.rows import (
    document_key,
    semi_join_documents,
    with_lookup,
    anti_join_documents,
)
from paxwatch.storage.scratch import broadcast_if_small, stage


def _min_id_key() -> Column:
    """Select the key with the smallest ``doc_id`` in a group, with nulls last."""
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one member, and add the bucket size as ``count``."""
    return members.join(
        broadcast_if_small(
            members.groupBy("bucket").count().filter(F.col("count") > 1)
        ),
        "bucket",
    )


def _build_lsh_buckets(nodes: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Assign nodes to LSH buckets. Table keys match only if both halves do, so only shared half-keys are paired."""
    shared_halves = _drop_singleton_buckets(
        nodes.select("node", F.explode("halves").alias("bucket"))
    )
    node_halves = stage(
        shared_halves.groupBy("node").agg(
            F.sort_array(F.collect_list("bucket")).alias("halves")
        ),
        "shared-halves",
    )
    first_halves = node_halves.select(
        "node", "halves", F.posexplode("halves").alias("place", "first")
    )
    pairs = first_halves.withColumn(
        "second", F.explode(F.slice("halves", F.col("place") + 2, banding.collections))
    )
    return stage(
        _drop_singleton_buckets(
            pairs.select("node", F.xxhash64("first", "second").alias("bucket"))
        ),
        "buckets",
    )


def _stage_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text").join(
        broadcast_if_small(candidates), "key"
    )
    shingle_sets = texts.dropDuplicates(["node"]).withColumn(
        "set", build_shingle_set("text", shingle_words)
    )
    return stage(
        shingle_sets.select("node", "size", "crowded", "set.*"), "shingle-sets"
    )


def _build_bucket_members(
    small_buckets: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Deduplicate the small LSH buckets, and re-bucket nodes from oversized ones by their shared prefix shingles.

    With a node's shingles ordered rarest first, ``rest`` is the length of the suffix starting at the bucket's
    shingle. It is an upper bound on the overlap with any node that shares no rarer shingle.
    """
    groups = (
        small_buckets.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .drop("bucket")
    )
    lsh_members = groups.distinct().select(
        F.xxhash64("nodes").alias("bucket"), F.explode("nodes").alias("node")
    )

    shingles = _drop_singleton_buckets(
        shingle_sets.filter("crowded").select(
            "node", "size", F.explode("shingles").alias("bucket")
        )
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    ranked = shingles.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    in_prefix = (
        F.col("rest") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefix_members = ranked.filter(in_prefix).select("bucket", "node", "rest")

    enriched = lsh_members.unionByName(prefix_members, allowMissingColumns=True).join(
        shingle_sets.drop("shingles"), "node"
    )
    max_size = max_candidate_size(F.col("size"), F.coalesce("rest", "size"), threshold)
    is_active = F.col("rest").isNotNull() | ~F.col("crowded")
    members = enriched.select(
        "bucket",
        "node",
        "size",
        "bitmap",
        max_size.alias("reach"),
        is_active.alias("active"),
    )
    return stage(members, "bucket-members")


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: TensoredBanding = TensoredBanding(),
    crowded_above: int = 32,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id),
    ``kept`` (true for that representative document) and ``key`` (the row's ``document_key``). Text is split on ASCII
    whitespace and only A-Z is lowercased. A text shorter than a shingle counts as one shingle; a text with no words
    never matches. Null ids sort last, and duplicate rows get the same result.

    There are no false positives. The false negative probability for a similar pair is at most
    ``banding.miss_probability``: by default 6e-5 at a similarity of 0.8 and 6e-7 at 0.85. Buckets larger than
    ``crowded_above`` are prefix-filtered, which affects performance but does not reduce recall.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sketched = docs.select(
        document_key().alias("key"),
        sketch("text", shingle_words, banding).alias("sketch"),
    )
    sketches = stage(sketched.select("key", "sketch.*"), "sketches")
    by_digest = sketches.filter(F.col("size") > 0).groupBy("digest", "size")
    deduplicated = by_digest.agg(
        _min_id_key().alias("key"),
        F.first("halves").alias("halves"),
        F.count("*").alias("copies"),
    )
    nodes = stage(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    buckets = _build_lsh_buckets(nodes, banding)
    is_oversized = F.col("count") > crowded_above
    candidates = buckets.groupBy("node").agg(F.bool_or(is_oversized).alias("crowded"))
    shingle_sets = _stage_shingle_sets(
        docs,
        nodes.select("node", "key", "size").join(candidates, "node"),
        shingle_words,
    )
    components = link_buckets(
        _build_bucket_members(
            buckets.filter(~is_oversized), shingle_sets, min_similarity
        ),
        shingle_sets,
        min_similarity,
    )

    assignments = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = assignments.groupBy("component").agg(
        _min_id_key().alias("leader"), F.sum("copies").alias("documents")
    )
    duplicate_nodes = assignments.join(
        broadcast_if_small(clusters.filter(F.col("documents") > 1)), "component"
    )
    representative_key = F.coalesce("leader", "key")
    return with_lookup(
        sketches, F.col("digest"), duplicate_nodes.select("digest", "leader"), "leader"
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == F.col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` cluster, even if that row has exact duplicates."""
    key_counts = (
        find_near_duplicates(docs, threshold, shingle_words)
        .groupBy("key", "kept")
        .count()
    )
    duplicates = stage(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    representatives = semi_join_documents(
        docs, duplicates.filter("kept").select("key")
    ).dropDuplicates(["doc_id", "text"])
    return anti_join_documents(docs, duplicates.select("key")).unionByName(
        representatives
    )

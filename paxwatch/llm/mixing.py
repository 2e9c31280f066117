"""Mix sources to target weights using deterministic sampling with a per-source hash threshold.

A source upsampled to 2.4 times its size contributes every document twice, plus a third copy of those whose hash is
below a threshold. The threshold is found by radix selection to avoid a sort: sizes are aggregated by hash prefix,
and only the bucket containing the target is split on the next bits. All budgets use the same hash, so a smaller mix
is always a subset of a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.llm.rows import HASH_RANGE, unique_column_name, uniform_hash, with_lookup
from paxwatch.llm.words import WORD_PATTERN
from paxwatch.operators.ordering import with_row_number
from paxwatch.storage.scratch import broadcast_if_small, stage

_BITS_PER_LEVEL = 10


def _sampling_hash() -> Column:
    return uniform_hash(F.lit("mix"), "doc_id", "text")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Stage each row's ``doc_id``, ``source``, word count (``size``) and sampling hash (``draw``).

    Planning reads only this table, so it never rescans the text.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return stage(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash().alias("draw")
        ),
        "sizes",
    )


def cycle_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_targets(
    sources: DataFrame, total_words: float, max_epochs: float
) -> Column:
    """Allocate ``total_words`` by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (total_words - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(weight * scale, cap)
        scale = next_scale


def _refine_hash_thresholds(
    sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each pending hash range into buckets and narrow it to the bucket containing its target.

    ``threshold`` is the start of the range and ``missing`` is the number of words still needed from it. The search
    ends at a bucket with a single distinct hash, which is included if that brings the total closer to the target.
    """
    ranges = pending.withColumnRenamed("source", "searched")
    parent_shift = shift + _BITS_PER_LEVEL
    same_prefix = F.shiftright("draw", parent_shift) == F.shiftright(
        "threshold", parent_shift
    )
    rows_in_range = sizes.join(
        broadcast_if_small(ranges),
        F.col("source").eqNullSafe(F.col("searched")) & same_prefix,
    )
    bucket = F.shiftleft(F.shiftright("draw", shift), shift).alias("bucket")
    histogram = rows_in_range.groupBy(*pending.columns, bucket).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("first"),
        F.max("draw").alias("last"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    remainders = histogram.withColumn(
        "missing", F.col("missing") - (cumulative_words - F.col("words"))
    )
    boundary_buckets = remainders.filter(
        (F.col("missing") > 0) & (F.col("missing") <= F.col("words"))
    )
    is_single_hash = F.col("first") == F.col("last")
    should_include = 2 * F.col("missing") >= F.col("words")
    updates = {
        "threshold": F.when(
            is_single_hash, F.col("first") + should_include.cast("long")
        ).otherwise(F.col("bucket")),
        "missing": F.when(is_single_hash, 0).otherwise(F.col("missing")),
    }
    return boundary_buckets.withColumns(updates).select(pending.columns)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and the hash ``threshold`` for each source and budget.

    ``sizes`` is the output of ``compute_document_sizes``. ``weights`` has ``source`` and ``weight`` columns; null is
    a valid source, and a source without a positive weight contributes nothing. Each budget is a multiple of the
    corpus size. A source contributes at most ``max_epochs`` times its size, and deviates from its target by at most
    half a document. Duplicate rows count as one document in that bound because they are sampled together.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 0:
        raise ValueError(
            "Give at least one budget; budgets and the limit on epochs must not be negative"
        )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)))
    )
    weighted = with_lookup(source_sizes, F.col("source"), source_weights, "weight")
    sources = stage(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0

    budget_targets = [
        F.struct(
            F.lit(budget).alias("budget"),
            _allocate_targets(sources, budget * corpus_size, max_epochs).alias(
                "target"
            ),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    target_words = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    initial_cols = {
        "epochs": F.floor(target_words / epoch_size),
        "threshold": F.lit(0).cast("long"),
        "missing": target_words % epoch_size,
    }
    plan = sources.select(
        "source", "source_size", F.inline(F.array(*budget_targets))
    ).withColumns(initial_cols)

    for shift in range(
        HASH_RANGE.bit_length() - 1 - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL
    ):
        pending = plan.filter(F.col("missing") > 0)
        if pending.isEmpty():
            break
        plan = stage(
            plan.filter(F.col("missing") == 0).unionByName(
                _refine_hash_thresholds(sizes, pending, shift)
            ),
            "mix-plan",
        )
    return plan.drop("missing")


def _with_allocation(
    df: DataFrame, plan: DataFrame, budget: float, output_col: str
) -> DataFrame:
    budget_plan = plan.filter(F.col("budget") == float(budget))
    if budget_plan.isEmpty() and not plan.isEmpty():
        raise ValueError(f"The plan was not made for the budget {budget}")
    return with_lookup(
        df,
        F.col("source"),
        budget_plan.select("source", F.struct(*plan.columns)),
        output_col,
    )


def _copies(allocation: Column, sampling_hash: Column) -> Column:
    return F.coalesce(
        allocation["epochs"] + (sampling_hash < allocation["threshold"]).cast("long"),
        F.lit(0),
    )


def count_copies(sizes: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return each document's ``copies`` in the mix, words contributed (``taken``), and its source's size and target.

    ``sizes`` is the output of ``compute_document_sizes``.
    """
    copies = _copies(F.col("share"), F.col("draw"))
    return _with_allocation(sizes, plan, budget, "share").select(
        "doc_id",
        "size",
        "share.source_size",
        "share.target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def sample_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Sample documents according to ``plan``, returning one row per copy with a 1-based ``epoch`` column."""
    allocation_col = unique_column_name(docs, "share")
    copies = _copies(F.col(allocation_col), _sampling_hash())
    epochs = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int"))))
    return (
        _with_allocation(docs, plan, budget, allocation_col)
        .withColumn("epoch", epochs)
        .drop(allocation_col)
    )

"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile cutoff.

A document's strength is linear in its text features, and P(a is preferred to b) = sigmoid(strength(a) - strength(b)).
Pairwise preferences determine strengths only up to an additive constant, so the cutoff is a quantile of all strengths.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm import signals
from paxwatch.llm.rows import bounded_sample, document_key, anti_join_documents
from paxwatch.storage.scratch import stage

_BINS = 1 << 16
_MINORITY_DOCS_PER_BUCKET = 4
_NEWTON_STEPS = 50


def _features() -> list[Column]:
    """Return the feature columns, each in [0, 1]. Square roots let the model fit nonlinear effects at small ratios."""
    base_features = [
        *signals.signal_ratios().values(),
        signals.safe_ratio("n_distinct_words", "n_words"),
        signals.safe_ratio("n_words", "word_chars"),
        signals.safe_ratio("n_lines", "n_words"),
        1 / (1 + F.col("n_words")),
    ]
    return [*base_features, *map(F.sqrt, base_features)]


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature."""

    weights: tuple[float, ...]

    def strength(self) -> Column:
        """Compute a row's Bradley-Terry strength from the columns added by ``signals.with_counts``."""
        return sum(
            feature * weight for feature, weight in zip(_features(), self.weights)
        )


@dataclass(frozen=True)
class QualityCutoff:
    """The ``strength`` below which documents are rejected, and the fraction of the corpus rejected (``quantile``)."""

    strength: float
    quantile: float


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))


def build_preference_pairs(labels: DataFrame) -> DataFrame:
    """Convert ``quality`` labels (1 good, 0 bad; conflicts resolve to good) into ``winner`` and ``loser`` id pairs.

    Documents are hashed into buckets and each is paired with one opposite-label document from the same bucket, so
    the number of pairs is linear in the number of labels.
    """
    unique_labels = stage(_deduplicate_labels(labels), "verdicts")
    n_minority = min(
        (row["count"] for row in unique_labels.groupBy("quality").count().collect()),
        default=0,
    )
    bucketed = unique_labels.withColumn(
        "bucket",
        F.pmod(F.xxhash64("doc_id"), max(n_minority // _MINORITY_DOCS_PER_BUCKET, 1)),
    )
    by_opposite_label = bucketed.groupBy(
        "bucket", (1 - F.col("quality")).alias("quality")
    )
    counterparts = by_opposite_label.agg(
        F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("opponent")
    )
    is_preferred = F.col("quality") == 1
    return bucketed.join(counterparts, ["bucket", "quality"]).select(
        F.when(is_preferred, F.col("doc_id"))
        .otherwise(F.col("opponent"))
        .alias("winner"),
        F.when(is_preferred, F.col("opponent"))
        .otherwise(F.col("doc_id"))
        .alias("loser"),
    )


def fit_preferences(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the L2-regularised logistic loss on winner-minus-loser features using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ weights).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = 0.5 - 0.5 * np.tanh(feature_diffs @ weights / 2)
        hessian = (
            feature_diffs.T * (error_prob * (1 - error_prob))
        ) @ feature_diffs + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, feature_diffs.T @ error_prob - l2_penalty * weights
        )
        while np.abs(step).max() > 1e-8 and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            break
        weights = weights + step
    return weights


def fit_ranker(
    doc_stats: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    l2_penalty: float = 0.1,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids.

    ``doc_stats`` is the output of ``signals.with_counts``. Only the feature differences are collected to the driver.
    Pairs that reference a missing document are ignored, and features are averaged over rows with the same id. If
    there are no pairs, all documents get the same strength.
    """
    sampled_pairs = stage(
        bounded_sample(pairs.select("winner", "loser"), ["winner", "loser"], max_pairs),
        "preferences",
    )
    sampled_ids = sampled_pairs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    )
    sampled_docs = doc_stats.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    features = sampled_docs.groupBy("doc_id").agg(F.array(*map(F.avg, _features())))
    pair_features = sampled_pairs.join(
        features.toDF("winner", "better"), "winner"
    ).join(features.toDF("loser", "worse"), "loser")
    difference = F.zip_with("better", "worse", lambda x, y: x - y).alias("difference")
    table = pair_features.select("winner", "loser", difference).toArrow()
    sorted_diffs = table.sort_by([("winner", "ascending"), ("loser", "ascending")])[
        "difference"
    ].combine_chunks()
    feature_diffs = (
        sorted_diffs.flatten().to_numpy().reshape(len(table), len(_features()))
    )
    return Ranker(tuple(fit_preferences(feature_diffs, l2_penalty).tolist()))


def compute_quality_cutoff(
    doc_stats: DataFrame, ranker: Ranker, quantile: float | DataFrame
) -> QualityCutoff:
    """Compute a strength cutoff from a fixed-size histogram of all rows. The cutoff never splits ties.

    ``quantile`` is the maximum fraction of documents to reject. If a labels DataFrame is passed instead, the cutoff
    that misclassifies the fewest labelled documents is used, taking the median of equally good candidates.
    """
    min_strength = sum(min(weight, 0) for weight in ranker.weights)
    bin_width = (sum(map(abs, ranker.weights)) or 1.0) / (_BINS - 1)
    bin_index = F.greatest(
        F.least(
            F.floor((ranker.strength() - min_strength) / bin_width), F.lit(_BINS - 1)
        ),
        F.lit(0),
    )
    binned = doc_stats.select("doc_id", bin_index.alias("bin"))

    def compute_cumulative_counts(df: DataFrame, **exprs: Column) -> list[np.ndarray]:
        sums = (
            df.groupBy("bin")
            .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
            .toArrow()
        )
        edges = sums["bin"].to_numpy() + 1
        return [
            np.cumsum(np.bincount(edges, sums[name].to_numpy(), _BINS + 1))
            for name in exprs
        ]

    (docs_below,) = compute_cumulative_counts(binned, documents=F.lit(1))
    if isinstance(quantile, DataFrame):
        labelled = binned.join(_deduplicate_labels(quantile), "doc_id")
        good_below, bad_below = compute_cumulative_counts(
            labelled, good=F.col("quality"), bad=1 - F.col("quality")
        )
        errors = good_below + bad_below[-1] - bad_below
        best_edges = np.flatnonzero(errors == errors.min())
        edge = (
            best_edges[len(best_edges) // 2] if good_below[-1] and bad_below[-1] else 0
        )
    else:
        edge = np.searchsorted(docs_below, quantile * docs_below[-1], side="right") - 1
    return QualityCutoff(
        float(min_strength + edge * bin_width),
        float(docs_below[edge] / max(docs_below[-1], 1)),
    )


def score_quality(
    doc_stats: DataFrame, ranker: Ranker, cutoff: QualityCutoff
) -> DataFrame:
    """Add the columns ``strength``, ``score`` and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score is the probability of being preferred to a document exactly at the cutoff. It depends only on the
    text, and is also defined for empty text.
    """
    with_strength = doc_stats.withColumn("strength", ranker.strength())
    scored = with_strength.withColumn(
        "score", 1 / (1 + F.exp(cutoff.strength - F.col("strength")))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Fit a ranker on the labels and score every row, scanning the text only once.

    Returns ``doc_id``, ``key`` (the ``document_key``) and the columns added by ``score_quality``. If ``quantile`` is
    omitted, it is tuned on the labels. Every score is 0.5 unless the labels cover both good and bad documents.
    """
    docs_with_counts = signals.with_counts(docs.select("doc_id", "text")).withColumn(
        "key", document_key()
    )
    doc_stats = stage(docs_with_counts.drop("text"), "text-counts")
    matched_labels = stage(
        labels.select("doc_id", "quality").join(doc_stats, "doc_id", "left_semi"),
        "labels",
    )
    ranker = fit_ranker(doc_stats, build_preference_pairs(matched_labels))
    cutoff = compute_quality_cutoff(
        doc_stats, ranker, matched_labels if quantile is None else quantile
    )
    return score_quality(doc_stats, ranker, cutoff).select(
        "doc_id", "key", "strength", "score", "predicted"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Drop the rows that ``classify_quality`` rejects and return the rest unchanged."""
    rejected = classify_quality(docs, labels, quantile).filter(F.col("predicted") == 0)
    return anti_join_documents(docs, rejected.select("key").distinct())

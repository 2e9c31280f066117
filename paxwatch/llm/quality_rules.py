"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule rejects documents in which one signal, such as the symbol ratio, exceeds a cutoff. Cutoffs are calibrated
per stratum on labelled documents. If each of R rules rejects at most k of a stratum's n good examples, then the
probability that their combined false rejection rate in that stratum exceeds ``risk`` is at most

    P(Binomial(n, risk) < R * (k + 1))

by the theory of tolerance regions (Wald, 1943; Tukey, 1947). The factor R corrects for using multiple rules, and the
significance level is divided by the number of strata (Bonferroni), so the bound holds for all strata simultaneously.
Loosening a cutoff preserves the bound, so bad examples can be used to select among the cutoffs that satisfy it
without further correction.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.llm import signals
from paxwatch.llm.rows import unique_column_name, with_lookup
from paxwatch.storage.scratch import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_HISTOGRAM_BINS = 1000


def fails_base_rules() -> Column:
    """Check whether a document is too short or too repetitive, using the columns added by ``signals.with_counts``."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def max_false_rejections(n_good: int, n_rules: int, risk: float, alpha: float) -> int:
    """Return how many good examples each rule may reject under the exact binomial bound.

    Returns -1 if there are too few examples to satisfy the bound at significance level ``alpha``.
    """
    counts = np.arange(min(math.ceil(n_good * risk), n_good))
    log_ratios = np.log((n_good - counts) / (counts + 1) * risk / (1 - risk))
    log_pmf = n_good * math.log1p(-risk) + np.concatenate([[0], np.cumsum(log_ratios)])
    n_blocks = np.searchsorted(
        np.logaddexp.accumulate(log_pmf), math.log(alpha), side="right"
    )
    return int(n_blocks) // n_rules - 1


def _histograms(doc_stats: DataFrame, labels: DataFrame, stratum_col: str) -> DataFrame:
    """Count good and bad examples by stratum, rule and bin, with at most ``_HISTOGRAM_BINS + 1`` bins per histogram."""
    rules = signals.signal_ratios()
    unique_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    bin_cols = [
        F.ceil(ratio * _HISTOGRAM_BINS).alias(rule) for rule, ratio in rules.items()
    ]
    binned = doc_stats.where(~fails_base_rules()).select(
        "doc_id", F.col(stratum_col).alias("stratum"), *bin_cols
    )
    examples = binned.distinct().join(unique_labels, "doc_id")
    by_rule = examples.unpivot(
        ["stratum", "quality"], list(rules), "rule", "level"
    ).groupBy("stratum", "rule", "level")
    return by_rule.agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    )


def calibrate_cutoffs(
    doc_stats: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    false_rejection_cost: float = 10.0,
) -> DataFrame:
    """Calibrate per-stratum cutoffs on all labelled documents that pass the base rules.

    ``doc_stats`` is the output of ``signals.with_counts``. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad,
    other values ignored; conflicts resolve to good). Duplicate rows count once, and null is a separate stratum. With
    probability ``confidence``, the false rejection rate among documents that pass the base rules is at most ``risk``
    in every stratum.

    Among the cutoffs that satisfy this bound, each rule uses the one that maximises
    ``bad_rejected - false_rejection_cost * good_rejected``, taking the loosest on ties. Returns ``stratum``,
    ``rule``, ``cutoff`` and the supporting counts ``n_good``, ``allowed``, ``good_rejected`` and ``bad_rejected``.
    A rule is omitted if no cutoff satisfies the bound with a positive gain.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "The risk must lie between 0 and 1, and the confidence from 0.5 up to 1"
        )
    histograms = stage(_histograms(doc_stats, labels, stratum_col), "rule-histograms")
    n_rules = len(signals.signal_ratios())
    alpha = (1 - confidence) / max(histograms.select("stratum").distinct().count(), 1)

    @F.pandas_udf("long")
    def max_false_rejections_udf(n_good: pd.Series) -> pd.Series:
        return n_good.map(
            {
                n: max_false_rejections(int(n), n_rules, risk, alpha)
                for n in n_good.unique()
            }
        )

    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(F.desc("level"))
    # Each candidate cutoff is the midpoint between two non-empty bins, and rejects the upper bin and all above it.
    candidates = histograms.select(
        "stratum",
        "rule",
        (
            (F.col("level") - 1 + F.lead("level").over(descending_window))
            / (2 * _HISTOGRAM_BINS)
        ).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(descending_window).alias("good_rejected"),
        F.sum("bad").over(descending_window).alias("bad_rejected"),
    ).withColumn("allowed", max_false_rejections_udf("n_good"))
    gain = F.col("bad_rejected") - false_rejection_cost * F.col("good_rejected")
    eligible = candidates.where(
        F.col("cutoff").isNotNull()
        & (F.col("good_rejected") <= F.col("allowed"))
        & (gain > 0)
    )
    best = F.max_by(
        F.struct("cutoff", "n_good", "allowed", "good_rejected", "bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    return (
        eligible.groupBy("stratum", "rule")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_rules(
    doc_stats: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add the columns ``base_failed``, ``failed_rules`` (names of the calibrated rules that failed) and ``kept``.

    A ratio equal to its cutoff passes. Strata without cutoffs are checked against the base rules only. Empty text
    fails the base rules.
    """
    cutoffs_col = unique_column_name(doc_stats, "cutoffs")
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    )
    violations = [
        F.when(ratio > F.try_element_at(cutoffs_col, F.lit(rule)), F.lit(rule))
        for rule, ratio in signals.signal_ratios().items()
    ]
    failed_rules = F.array_compact(F.array(*violations))
    result_cols = {
        "base_failed": fails_base_rules(),
        "failed_rules": failed_rules,
        "kept": ~fails_base_rules() & (F.size(failed_rules) == 0),
    }
    return (
        with_lookup(doc_stats, F.col(stratum_col), cutoffs_by_stratum, cutoffs_col)
        .withColumns(result_cols)
        .drop(cutoffs_col)
    )

"""Test text statistics, risk-controlled quality rules and the pairwise ranker. The low-quality texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxwatch.llm import quality_ranking, queries
from paxwatch.llm.quality_rules import (
    max_false_rejections,
    apply_rules,
    calibrate_cutoffs,
)
from paxwatch.llm.signals import with_counts
from paxwatch.sources.tables import read_table
from tests.builders import column, table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LABEL_SCHEMA,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_columns(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def with_symbols(rng, symbol_rate):
    return " ".join(
        word + "#" * (rng.random() < symbol_rate)
        for word in random_text(rng, 60).split()
    )


def test_counts_match_reference_on_unlabeled_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "A ", "é#", "\n", "\n", "\r", " ", "\N{AIRPLANE DEPARTURE}"]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(400)
    ] + edge_case_rows()
    counts_df = with_counts(with_clashing_columns(documents(spark, rows)))
    result_df = apply_rules(
        counts_df, calibrate_cutoffs(counts_df, table(spark, [], LABEL_SCHEMA))
    )
    expected = [
        (*base, not base[-1])
        for base in (expected_base_columns(*row[:2]) for row in rows)
    ]
    assert_same_rows(result_df.select(*BASE_COLUMNS, "kept"), expected)


@pytest.mark.parametrize("n", [0, 1, 89, 90, 300, 1000])
@pytest.mark.parametrize("rules", [1, 6])
def test_max_false_rejections_meets_exact_binomial_bound(n, rules):
    def tail_probability(allowed):
        risk = Fraction(1, 20)
        return sum(
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(rules * (allowed + 1))
        )

    allowed = max_false_rejections(n, rules, 0.05, 0.01)
    assert tail_probability(allowed) <= 0.01 < tail_probability(allowed + 1)


def test_cutoffs_are_calibrated_per_stratum_within_risk_bound(spark):
    rng = random.Random(2)
    # For each stratum: symbols per word in good and in bad documents, and the number of good examples.
    strata = {"prose": (0.0, 0.4, 500), None: (0.4, 0.75, 900), "rare": (0.0, 0.9, 20)}
    examples = [
        (with_symbols(rng, good_rate if quality else bad_rate), lang, quality)
        for lang, (good_rate, bad_rate, count) in strata.items()
        for quality in [1] * count + [0] * (count // 2)
        for _ in range(2)
    ]
    counts_df = with_counts(
        documents(
            spark, [(n, text, lang) for n, (text, lang, _) in enumerate(examples)]
        )
    )
    labels = table(
        spark, [(n, example[2]) for n, example in enumerate(examples)], LABEL_SCHEMA
    )
    cutoffs = calibrate_cutoffs(
        counts_df, labels.filter("doc_id % 2 = 0"), false_rejection_cost=0
    )
    assert all(row.good_rejected <= row.allowed for row in cutoffs.collect())

    held_out_df = apply_rules(counts_df, cutoffs).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = held_out_df.groupBy("lang", "quality").agg(
        F.avg(F.col("kept").cast("int"))
    )
    pass_rates = {row[:2]: row[2] for row in collect_rows(pass_rates_df)}
    assert all(pass_rates[lang, 1] >= 0.95 for lang in strata)
    assert (
        pass_rates["prose", 0] < 0.02
        and pass_rates[None, 0] < 0.1
        and pass_rates["rare", 0] == 1
    )


def test_rule_query_counts_match_reference(spark, medium_dir):
    docs = collect_rows(
        read_table(spark, medium_dir, queries.DOCUMENTS).select("doc_id", "text")
    )
    result = collect_rows(queries.quality_rule_verdicts(spark, medium_dir))
    assert_same_rows(
        [row[:7] for row in result], [expected_base_columns(*row) for row in docs]
    )
    assert not any(row[6] and row[7] for row in result)


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    differences = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    first_wins = differences @ weights > rng.logistic(size=len(differences))
    fitted = quality_ranking.fit_preferences(
        np.where(first_wins[:, None], differences, -differences), 0.1
    )
    assert fitted == pytest.approx(weights, abs=0.1)


def test_preference_pairs_rank_good_over_bad_and_are_bounded_by_label_count(spark):
    labels = [
        *((n, int(n % 5 > 0)) for n in range(1000)),
        (None, 0),
        (1, None),
        (1, 0),
        (2000, 7),
    ]
    pairs = collect_rows(
        quality_ranking.build_preference_pairs(table(spark, labels, LABEL_SCHEMA))
    )
    assert 900 < len(pairs) <= 1000 and all(
        winner % 5 and not loser % 5 for winner, loser in pairs
    )


def test_quantile_cutoff_rejects_lowest_scores_without_splitting_ties(spark):
    texts = ["word " * 20 + "#" * n for n in (0, 0, 2, 4, 6, 8, 10, 10, 14, 16)]
    counts_df = with_counts(documents(spark, enumerate(texts)))
    pairs = table(
        spark, [(n, n + 2) for n in range(8)] + [(0, 77)], "winner bigint, loser bigint"
    )
    ranker = quality_ranking.fit_ranker(counts_df, pairs)
    for quantile, rejected_ids in [(0.0, []), (0.3, [8, 9]), (0.4, [6, 7, 8, 9])]:
        cutoff = quality_ranking.compute_quality_cutoff(counts_df, ranker, quantile)
        scored_df = quality_ranking.score_quality(counts_df, ranker, cutoff)
        assert (
            column(scored_df.filter("predicted = 0"), "doc_id") == rejected_ids
            and cutoff.quantile == len(rejected_ids) / 10
        )


@pytest.mark.parametrize("labels", [[], [(9007, 1)], [(9007, 0), (5, 1)]])
def test_keeps_all_edge_case_rows_when_a_label_class_is_missing(spark, labels):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    scored_df = quality_ranking.classify_quality(
        docs, table(spark, labels, LABEL_SCHEMA)
    )
    assert_same_rows(
        scored_df.select("doc_id", "score", "predicted"),
        [(row[0], 0.5, 1) for row in edge_case_rows()],
    )


def test_ranking_query_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    labels = dict(
        collect_rows(
            read_table(spark, medium_dir, queries.LABELS).select("doc_id", "quality")
        )
    )
    result = collect_rows(queries.quality_scores(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, held_out, _, _ in result
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in result
    )
    test_predictions = {
        n: predicted for n, held_out, _, predicted in result if held_out and n in labels
    }
    assert (
        np.mean([labels[n] == predicted for n, predicted in test_predictions.items()])
        >= 0.97
    )

    flipped_labels = [
        (n, 1 - quality if n in test_predictions else quality)
        for n, quality in labels.items()
    ]
    table(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, medium_dir, queries.DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), result)

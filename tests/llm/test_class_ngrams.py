"""Tests of the class bigram model against a pure-Python reference, and of its clustering on a known grammar."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from paxwatch.llm import queries, word_classes
from paxwatch.llm.class_ngrams import fit_class_bigrams, score_texts
from paxwatch.llm.word_classes import log_likelihood, compute_move_gains
from paxwatch.sources.tables import read_table
from paxwatch.storage import scratch
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)

END_TOKEN = None


def tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def expected_unigram_columns(text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    unigram_log_prob = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(counts[token] > 0 for token in tokens), unigram_log_prob


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(1)
    bigrams = rng.integers(0, 4, (9, 9))
    classes = rng.integers(0, 4, 9)

    def count_transitions(assignments):
        return np.eye(4)[assignments].T @ bigrams @ np.eye(4)[assignments]

    for word in range(9):
        is_other_word = np.arange(9) != word
        successor_counts, predecessor_counts = (
            np.bincount(classes, counts * is_other_word, 4)
            for counts in (bigrams[word], bigrams[:, word])
        )
        log_likelihoods = [
            log_likelihood(
                count_transitions(np.where(is_other_word, classes, target_class))
            )
            for target_class in range(4)
        ]
        gains = compute_move_gains(
            count_transitions(classes),
            classes[word],
            successor_counts,
            predecessor_counts,
            bigrams[word, word],
        )
        assert gains == pytest.approx(
            np.array(log_likelihoods) - log_likelihoods[classes[word]]
        )


def test_scores_match_reference_for_frequent_rare_and_unseen_words(spark):
    rng = random.Random(1)
    train_rows = [
        (n, random_text(rng, rng.randrange(80))) for n in range(40)
    ] + edge_case_rows()
    eval_rows = [*train_rows, (50, "never seen QQQ"), (51, random_text(rng, 50))]
    model = fit_class_bigrams(
        documents(spark, train_rows), n_classes=5, rounds=2, words_in_memory=60
    )

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    words = sorted({word for row in eval_rows for word in tokenize(row[1])[:-1]})
    class_by_token = {
        END_TOKEN: 0,
        **dict(zip(words, model.classes_of(pa.array(words)))),
    }
    transition_counts = Counter(
        (class_by_token[a], class_by_token[b])
        for row in train_rows
        for a, b in pairwise([END_TOKEN, *tokenize(row[1])])
    )
    class_token_counts = Counter()
    class_vocab_sizes = Counter(class_by_token[token] for token in counts)
    for token, count in counts.items():
        class_token_counts[class_by_token[token]] += count

    def log_probability(prev_token, token):
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        emission = (
            1
            if token is END_TOKEN
            else (counts[token] + 0.5)
            / (
                class_token_counts[token_class]
                + 0.5 * (class_vocab_sizes[token_class] + 1)
            )
        )
        return math.log10(
            (transition_counts[prev_class, token_class] + 0.5)
            / (class_token_counts[prev_class] + 0.5 * 6)
            * emission
        )

    def expected_row(row):
        tokens = tokenize(row[1])
        score = math.fsum(map(log_probability, [END_TOKEN, *tokens], tokens))
        return (
            row[0],
            *expected_unigram_columns(row[1], counts),
            score,
            10 ** (-score / len(tokens)),
        )

    assert_same_rows(
        score_texts(with_clashing_columns(documents(spark, eval_rows)), model),
        map(expected_row, eval_rows),
    )


def test_clustering_learns_word_order(spark):
    rng = random.Random(2)
    word_groups = [
        [f"{pos_tag}{n}" for n in range(8)] for pos_tag in ("article", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(words) for _ in range(20) for words in word_groups)
        for _ in range(60)
    ]
    model = fit_class_bigrams(documents(spark, enumerate(texts[1:])), n_classes=6)
    classes = [set(model.classes_of(pa.array(words)).tolist()) for words in word_groups]
    assert sum(map(len, classes)) == len(set.union(*classes))

    shuffled = " ".join(rng.sample(texts[0].split(), 60))
    scored = score_texts(
        documents(spark, enumerate([texts[0], shuffled])), model
    ).orderBy("doc_id")
    (ordered_perplexity,), (shuffled_perplexity,) = collect_rows(
        scored.select("perplexity")
    )
    assert ordered_perplexity < 9 and shuffled_perplexity > 50


def test_words_seen_twice_are_clustered_by_context_in_large_vocabulary(spark):
    nouns, verbs = (
        [f"{pos_tag}{n}ing" for n in range(10_000)] for pos_tag in ("noun", "verb")
    )
    texts = [
        *(f"the {noun} stands" for noun in nouns),
        *(f"we {verb} often" for verb in verbs),
    ] * 2
    docs = documents(spark, enumerate(texts))
    initial_model, trained_model = (
        fit_class_bigrams(docs, n_classes=16, rounds=rounds, words_in_memory=100)
        for rounds in (0, 1)
    )
    for words, context in [(verbs, "we often"), (nouns, "the stands")]:
        initial_classes, final_classes = (
            model.classes_of(pa.array(words))
            for model in (initial_model, trained_model)
        )
        moved = final_classes != initial_classes
        # Only half of the words are eligible to move in each round, and a few are already in their best class.
        assert 0.4 < moved.mean() < 0.55
        predecessor_counts, successor_counts = (
            2 * np.eye(17)[initial_model.classes_of(pa.array([context]))]
        )
        for source_class, target_class in set(
            zip(initial_classes[moved], final_classes[moved])
        ):
            gains = compute_move_gains(
                initial_model.transitions,
                source_class,
                successor_counts,
                predecessor_counts,
                0,
            )
            assert gains[target_class] == pytest.approx(gains[1:].max())


def test_scores_are_independent_of_memory_limits(spark, monkeypatch):
    rng = random.Random(3)
    docs = documents(
        spark, [(n, f"{random_text(rng, 80)} echo echo echo") for n in range(40)]
    )
    in_memory_scores = collect_rows(
        score_texts(docs, fit_class_bigrams(docs, n_classes=5, rounds=2))
    )
    monkeypatch.setattr(word_classes, "_CELLS_PER_BLOCK", 1000)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    low_memory_model = fit_class_bigrams(
        docs.repartition(3), n_classes=5, rounds=2, words_in_memory=0
    )
    assert_same_rows(score_texts(docs, low_memory_model), in_memory_scores)


def test_empty_corpus_yields_uniform_model(spark):
    model = fit_class_bigrams(documents(spark, []), n_classes=3, rounds=1)
    assert score_texts(documents(spark, []), model).isEmpty()
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 3 * math.log10(1 / 4), 4.0)],
    )


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    texts = dict(
        collect_rows(
            read_table(spark, medium_dir, queries.DOCUMENTS).select("doc_id", "text")
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    result = collect_rows(queries.class_bigram_scores(spark, medium_dir))
    unigram_columns = {
        doc_id: expected_unigram_columns(text, counts) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, held_out[doc_id], n_tokens, n_known, counts.total(), unigram_log_prob)
        for doc_id, (n_tokens, n_known, unigram_log_prob) in unigram_columns.items()
    ]
    assert_same_rows([row[:6] for row in result], expected)
    assert sum(row[6] - row[5] for row in result if row[1]) > 0

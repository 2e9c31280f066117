"""Test source mixing against a reference implementation that sorts by hash."""

import random
from collections import Counter

import pytest

from paxwatch.llm import mixing, queries
from tests.builders import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    weights = mixing.cycle_weights(documents(spark, edge_case_rows()), (5, 2, 1))
    assert dict(collect_rows(weights)) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 120,
        "large": 570,
        None: 200,
        "empty": 0,
        "unweighted": 100,
    }
    sizes_df = mixing.compute_document_sizes(
        documents(
            spark, [(1, "w " * size, "en", source) for source, size in sizes.items()]
        )
    )
    weights = table(
        spark,
        [("tiny", 5), ("small", 2), ("large", 1), (None, 1), ("empty", 1)],
        WEIGHT_SCHEMA,
    )
    plan = mixing.plan_mix(sizes_df, weights, budgets=(1, 10))
    targets = {
        row[:2]: row[2]
        for row in collect_rows(plan.select("budget", "source", "target"))
    }
    assert [targets[1, source] for source in sizes] == [30, 360, 305, 305, 0, 0]
    assert [targets[10, source] for source in sizes] == [30, 360, 1710, 600, 0, 0]


def test_thresholds_match_hash_sort_and_samples_are_nested_across_budgets(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(30), "en", rng.choice(["hot"] * 8 + ["a", None]))
        for n in range(20_000)
    ]
    sizes_df = mixing.compute_document_sizes(documents(spark, rows))
    budgets = (0.01, 0.3, 1.2)
    plan = mixing.plan_mix(sizes_df, mixing.cycle_weights(sizes_df, (1, 4, 2)), budgets)
    targets = {
        row[:2]: row[2:]
        for row in collect_rows(
            plan.select("budget", "source", "target", "source_size")
        )
    }
    rows_by_hash = sorted(collect_rows(sizes_df), key=lambda row: row[3])
    previous_copies = Counter()
    for budget in budgets:
        expected, cumulative_sizes = [], Counter()
        for n, source, size, _ in rows_by_hash:
            target, source_size = targets[budget, source]
            epochs, remainder = divmod(round(target), source_size)
            expected.append(
                (
                    n,
                    size
                    * (epochs + (cumulative_sizes[source] + size / 2 <= remainder)),
                )
            )
            cumulative_sizes[source] += size
        result = collect_rows(
            mixing.count_copies(sizes_df, plan, budget).select(
                "doc_id", "taken", "copies"
            )
        )
        assert_same_rows([row[:2] for row in result], expected)
        copies = Counter({n: count for n, _, count in result})
        assert previous_copies <= copies
        previous_copies = copies


def test_sample_mix_matches_copy_counts_on_edge_cases(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    sizes_df = mixing.compute_document_sizes(docs)
    assert_same_rows(
        sizes_df.select("doc_id", "size"),
        [(row[0], len(split_words(row[1]))) for row in edge_case_rows()],
    )
    plan = mixing.plan_mix(sizes_df, mixing.cycle_weights(sizes_df, (5, 2, 1)))
    copy_counts = collect_rows(
        mixing.count_copies(sizes_df, plan).select("doc_id", "copies")
    )
    expected = [(n, epoch + 1) for n, copies in copy_counts for epoch in range(copies)]
    assert_same_rows(
        mixing.sample_mix(docs.repartition(3), plan).select("doc_id", "epoch"), expected
    )
    with pytest.raises(ValueError, match="not made for the budget"):
        mixing.sample_mix(docs, plan, 0.5)


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )

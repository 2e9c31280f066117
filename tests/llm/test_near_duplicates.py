"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from paxwatch.llm import queries
from paxwatch.llm.components import connected_components
from paxwatch.llm.minhash import TensoredBanding, sketch
from paxwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from paxwatch.sources.tables import read_table
from paxwatch.storage import scratch
from tests.builders import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)


def shingles(text):
    words = split_words(lower_ascii(text))
    return {
        " ".join(words[i : i + 5])
        for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def connected_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows, threshold):
    sets = {n: shingles(text) for n, text in rows}
    min_jaccard = Fraction(str(threshold))

    def is_similar(a, b):
        return (overlap := len(a & b)) and overlap >= min_jaccard * (
            len(a) + len(b) - overlap
        )

    labels = connected_component_labels(
        sets,
        (
            (a, b)
            for a, b in itertools.combinations(sets, 2)
            if is_similar(sets[a], sets[b])
        ),
    )
    return [(n, len(sets[n]), labels[n], labels[n] == n) for n in sets]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["x", "y", "z z", ""])
    return " ".join(words)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(150, n) for n in range(100, 200)]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    labels = connected_component_labels(range(600), edges)
    result_df = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        result_df, [(node, label) for node, label in labels.items() if node != label]
    )


def test_half_band_collision_rate_matches_jaccard_prediction(spark):
    rng = random.Random(2)
    texts = [
        text
        for base in (random_text(rng, 200) for _ in range(300))
        for text in (base, apply_random_edits(rng, base, 4))
    ]
    sketches_df = documents(spark, enumerate(texts)).select(
        sketch("text", 5, TensoredBanding())["halves"]
    )
    half_bands = [set(row[0]) for row in collect_rows(sketches_df)]
    sets = list(map(shingles, texts))
    collisions = sum(len(a & b) for a, b in zip(half_bands[::2], half_bands[1::2]))
    expected = sum(
        24 * (len(a & b) / len(a | b)) ** 4 for a, b in zip(sets[::2], sets[1::2])
    )
    assert collisions == pytest.approx(expected, rel=0.05)
    assert (
        TensoredBanding().miss_probability(0.8) < 6e-5
        and TensoredBanding().miss_probability(0.85) < 6e-7
    )


@pytest.mark.parametrize(
    ("threshold", "crowded_above", "broadcast"),
    [(0.85, 32, 0), (0.8, 3, 1e7), (0.8, 1000, 1e7)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, threshold, crowded_above, broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast)
    rng = random.Random(3)
    original = random_text(rng, 130)
    boilerplate = random_text(rng, 100)
    long_text = random_text(rng, 400).split()
    texts = [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(300)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(4, 60))}" for _ in range(150)
    ]
    texts += [" ".join(long_text[start : start + 120]) for start in range(0, 280, 7)]
    texts += [random_text(rng, 50)] * 100 + ["a b", "A\tB", "b a", "", " ", None]
    # Boundary cases: sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85, and 16 of 20 gives 0.8.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ppqq", [24, 21, 24, 20])
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, rows), threshold, crowded_above=crowded_above
    )
    assert_same_rows(result_df.drop("key"), brute_force_clusters(rows, threshold))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = edge_case_rows()
    null_id_duplicate = (7, rows[5][1] + " more")
    long_text_duplicate = (9999, rows[4][1].upper() + " more")
    docs = with_clashing_columns(
        documents(spark, [*rows, null_id_duplicate, long_text_duplicate])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row[:2] for row in [*rows, null_id_duplicate]} - {rows[5][:2]},
    )


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, queries.DOCUMENTS).select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        brute_force_clusters(rows, 0.85),
    )

"""Test the prefix-filtered join against a brute-force comparison of every window with every passage."""

import math
import random
import re
from pathlib import Path

import duckdb
import pytest

from paxwatch.llm import queries, sql
from paxwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import column, table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_overlap(doc_id, text, items, window_words=13, min_containment=1.0):
    words = split(text)
    covered = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(len(item), window_words or len(item))
        ngram_size = min(size, 3)
        offsets, windows = range(size - ngram_size + 1), [
            item[i : i + size] for i in range(len(item) - size + 1)
        ]
        for start in range(len(words) - size + 1):
            passage = words[start : start + size]
            overlaps = (
                sum(
                    passage[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                for window in windows
            )
            if passage in windows or (
                min_containment < 1
                and max(overlaps) >= math.ceil(min_containment * len(offsets))
            ):
                covered.update(range(start, start + size))
                matched_ids.add(item_id)
    starts = sorted(p for p in covered if p - 1 not in covered)
    ends = sorted(p + 1 for p in covered if p + 1 not in covered)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return (
        doc_id,
        len(words),
        len(covered),
        spans,
        sorted(map(str, matched_ids - {None})),
        0 < len(words) <= 20 * len(covered),
    )


@pytest.mark.parametrize(
    ("window_words", "min_containment"), [(6, 1.0), (8, 0.5), (None, 0.75)]
)
def test_matches_brute_force_on_small_vocabulary(spark, window_words, min_containment):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices(["a", "B,", "é"], k=rng.randrange(60))))
        for n in range(60)
    ]
    items = [
        (n, "-".join(rng.choices(["A", "b", "é"], k=rng.randrange(4, 14))))
        for n in range(12)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        window_words,
        min_containment=min_containment,
    )
    assert_same_rows(
        result_df.drop("key"),
        [
            brute_force_overlap(*row, items, window_words, min_containment)
            for row in rows
        ],
    )


def test_matches_brute_force_on_edge_cases(spark):
    rows = edge_case_rows()
    last_words = " ".join(rows[4][1].split()[-15:])
    repeated_text = rows[9][1]
    items = [
        (10, last_words),
        (9, repeated_text),
        (9, repeated_text),
        (2, "ONE!"),
        (3, "a b"),
    ]
    items += [(4, None), (5, "?"), (None, rows[5][1])]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        find_contamination(docs, benchmark).drop("key"),
        [brute_force_overlap(*row[:2], items) for row in rows],
    )


def test_drops_documents_at_five_percent_overlap(spark):
    rng = random.Random(2)
    item = random_text(rng, 13)
    docs = documents(
        spark,
        [
            (1, f"{random_text(rng, 247)} {item}"),
            (2, f"{random_text(rng, 248)} {item}"),
            (3, item[:-1]),
        ],
    )
    assert sorted(
        column(
            drop_contaminated(docs, table(spark, [(1, item)], BENCHMARK_SCHEMA)),
            "doc_id",
        )
    ) == [2, 3]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert_same_rows(result_df.drop("key"), [(1, 1, 0, [], [], False)])


def test_benchmark_overlap_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        for name in (queries.DOCUMENTS, queries.BENCHMARK):
            connection.read_parquet(
                str(Path(small_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(sql.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, small_dir), expected)

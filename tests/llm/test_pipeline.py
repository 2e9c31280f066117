"""Test the pipeline end to end on a corpus with each kind of defect injected, and every query on empty tables."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paxwatch.llm import queries
from paxwatch.sources.tables import read_table
from paxwatch.storage.scratch import stage
from tests.builders import arrow_table
from tests.comparing import collect_rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

SCHEMAS = {
    queries.DOCUMENTS: DOCUMENT_SCHEMA,
    queries.LABELS: LABEL_SCHEMA,
    queries.BENCHMARK: BENCHMARK_SCHEMA,
    queries.PAGES: "page_id bigint, url string",
}
JVM_ONLY_QUERIES = [
    queries.license_matches,
    queries.secret_findings,
    queries.url_verdicts,
]
OTHER_QUERIES = [
    queries.class_bigram_scores,
    queries.benchmark_overlap,
    queries.quality_rule_verdicts,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.source_mix,
    corpus_pipeline.run,
]


def write_folder(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rng = random.Random(1)
    item = random_text(rng, 30)
    secret = "Zx81Qp0vLr7TnK3mWb9YcJ5h"
    texts = {n: random_text(rng, rng.randrange(50, 300)) for n in range(200)}
    low_quality = {
        n: random_text(rng, 80).replace(" ", "$$$ ") for n in range(200, 240)
    }
    injected = {
        300: texts[0],
        301: texts[1] + " more",
        302: f"{random_text(rng, 90)} {item}",
        303: f"{random_text(rng, 200)} {secret}",
    }
    rows = [
        (n, text, "en", "abc"[n % 3], len(text))
        for n, text in (texts | low_quality | injected).items()
    ]
    labels = [(n, int(n in texts)) for n in range(0, 240, 2)]
    data_dir = write_folder(
        tmp_path,
        documents=rows + edge_case_rows(),
        labels=labels,
        benchmark=[(1, item)],
    )

    docs, dropped_ids = (
        with_clashing_columns(read_table(spark, data_dir, queries.DOCUMENTS)),
        {},
    )
    for name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            n
            for (n,) in collect_rows(
                docs.select("doc_id").subtract(output_df.select("doc_id"))
            )
            if n in range(400)
        }
        docs = output_df
    assert list(dropped_ids.values()) == [set(low_quality), {300, 301}, {302}, set()]
    masked_text = injected[303].replace(secret, "[SECRET]")
    regular_docs = docs.where("doc_id BETWEEN 0 AND 400")
    remaining = {
        row[0]: row[1:]
        for row in collect_rows(regular_docs.select("doc_id", "text", "n_chars"))
    }
    assert remaining == {
        n: (text, len(text)) for n, text in (texts | {303: masked_text}).items()
    }

    mixed_rows = corpus_pipeline.mix_sources(spark, regular_docs, data_dir).collect()
    word_counts = [
        sum(len(row.text.split()) for row in mixed_rows if row.source == source)
        for source in "abc"
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.01
    )


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + OTHER_QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_folder(tmp_path)).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_scans_and_url_rules_need_no_python_worker(spark, small_dir, query, capsys):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        name in plan
        for name in ("Python", "Pandas", "Arrow", "NestedLoop", "Cartesian")
    )

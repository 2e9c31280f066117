"""Test lookup joins when the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from paxwatch.llm.rows import with_lookup
from paxwatch.storage import scratch

SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def as_on_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    for name, value in SKEW_JOIN_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in SKEW_JOIN_SETTINGS:
        spark.conf.unset(name)


def test_lookup_matches_hot_null_key_using_skew_join(
    spark, as_on_a_large_corpus, capsys
):
    df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    joined_df = with_lookup(df, F.col("key"), df.groupBy("key").count(), "copies")
    assert all(
        row.copies == (10_000 if row.key is None else 1) for row in joined_df.collect()
    )
    joined_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out

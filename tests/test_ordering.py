"""Compare distributed row numbers and running totals with Spark's built-in single-task windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paxwatch.operators import ordering
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = [[], ["key"]]


@pytest.fixture
def skewed(spark):
    """Return skewed data: 50% of rows share one key, 10% have a null key, and some values are null."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 10 != 1, (row_id % 37).cast("string")
    )
    value = F.when(row_id % 11 != 0, row_id * 7 % 13 - 3)
    return spark.range(3000, numPartitions=5).select(
        row_id, key.alias("key"), value.alias("value")
    )


def order():
    return [F.desc("value"), "id"]


@pytest.mark.parametrize("group", GROUPS)
def test_row_numbers(skewed, group):
    expected = skewed.withColumn(
        "n",
        F.row_number().over(Window.partitionBy(*group).orderBy(*order())).cast("long"),
    )
    assert_same_rows(ordering.with_row_number(skewed, "n", order(), group), expected)


@pytest.mark.parametrize("max_rows_per_task", [0, 100, 10_000])
def test_row_number_and_lead_are_independent_of_skew_threshold(
    skewed, max_rows_per_task
):
    window = Window.partitionBy("key").orderBy(*order())
    expected = skewed.withColumns(
        {
            "n": F.row_number().over(window).cast("long"),
            "next": F.lead("id").over(window),
        }
    )
    assert_same_rows(
        ordering.with_row_number_and_lead(
            skewed, "n", order(), ["key"], {"next": "id"}, max_rows_per_task
        ),
        expected,
    )


@pytest.mark.parametrize("group", GROUPS)
def test_running_totals(skewed, group):
    group_window = Window.partitionBy(*group)
    totals = {
        "running_total": F.sum("value").over(group_window.orderBy(*order())),
        "group_total": F.sum("value").over(group_window),
    }
    assert_same_rows(
        ordering.with_running_total(skewed, "value", order(), group),
        skewed.withColumns(totals),
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(skewed, k):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*order()))
    )
    assert_same_rows(
        ordering.top_k_per_group(skewed, "n", order(), ["key"], k),
        expected.filter(F.col("n") <= k),
    )


def test_hot_key_is_spread_across_partitions(skewed):
    hot_key_df = ordering.with_row_number(skewed, "n", order(), ["key"]).filter(
        F.col("key") == "hot"
    )
    assert hot_key_df.select(F.spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize("group", GROUPS)
def test_empty_input_returns_no_rows(skewed, group):
    assert ordering.with_row_number(
        skewed.filter("id < 0"), "n", order(), group
    ).isEmpty()

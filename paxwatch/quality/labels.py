"""Detect inconsistent labels that split one destination into multiple series.

Totals by label are checkpointed before filtering because they are read twice, and because predicate pushdown would
otherwise evaluate the filter on the label of every input record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.numbers import sums
from paxwatch.functions.text import fold_spelling
from paxwatch.operators.cleaning import UNSPECIFIED
from paxwatch.operators.condensing import date_span, record_count
from paxwatch.storage.scratch import broadcast_if_small, checkpoint


def _with_most_frequent_label(
    totals: DataFrame, label_col: str, group_col: str, output_col: str
) -> DataFrame:
    """Keep groups with multiple labels and add each group's most frequent label, breaking ties by ascending label."""
    most_frequent = F.min_by(label_col, F.struct(-F.col("records"), label_col))
    group_stats = totals.groupBy(group_col).agg(
        most_frequent.alias(output_col), F.count("*").alias("alternatives")
    )
    conflicts = broadcast_if_small(group_stats.filter(F.col("alternatives") > 1))
    return totals.join(conflicts, group_col).select(*totals.columns, output_col)


def continent_conflicts(master: DataFrame) -> DataFrame:
    """Find destinations mapped to multiple continents and flag the most frequent continent for each."""
    destination = F.col("destination")
    continent = F.col("destination_continent")
    pairs = master.groupBy(destination, continent).agg(
        record_count(master).alias("records"), *sums("passengers"), *date_span(master)
    )
    specified_pairs = checkpoint(pairs).filter(
        (destination != UNSPECIFIED.title()) & (continent != UNSPECIFIED.title())
    )
    conflicts = _with_most_frequent_label(
        specified_pairs, "destination_continent", "destination", "usual"
    )
    return conflicts.withColumn("is_main", continent == F.col("usual")).drop("usual")


def spelling_variants(master: DataFrame) -> DataFrame:
    """Find destinations that differ only in accents, spaces or punctuation, each with its most frequent spelling.

    Spellings are grouped by their normalized form, which avoids pairwise comparisons.
    """
    spellings = master.groupBy("destination").agg(
        record_count(master).alias("records"), *sums("passengers")
    )
    match_key = fold_spelling(F.col("destination"))
    normalized = checkpoint(
        spellings.select(
            "destination", match_key.alias("folded"), "records", "passengers"
        )
    )
    return _with_most_frequent_label(
        normalized.filter(F.col("folded") != ""),
        "destination",
        "folded",
        "main_spelling",
    )

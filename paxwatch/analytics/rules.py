"""Alert rule evaluation: backtesting, accuracy metrics and threshold tuning for an alert budget."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paxwatch.config import DEFAULT_RULES, AlertRules
from paxwatch.functions.numbers import is_finite, sum_where, sums
from paxwatch.operators.combining import union_by_name
from paxwatch.operators.monitor import breaches_thresholds, is_watched
from paxwatch.operators.ordering import with_running_total
from paxwatch.schemas import ROUTE, ROUTE_MONTH
from paxwatch.storage.scratch import checkpoint

# Maximum number of rules whose results fit in a bitmask stored as a positive long.
RULES_PER_PASS = 63

_RULE_METRICS = ("passengers", "passengers_yoy_pct", "rolling_gap_pct")
_THRESHOLDS = ("min_volume", "yoy_limit", "gap_limit")

# Aggregates rows into additive counts, grouped by their ``flags`` bitmask.
FlagAggregator = Callable[[DataFrame], DataFrame]


def _iter_rule_batches(rules: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Iterate over the rules in batches of up to ``RULES_PER_PASS``, replacing NaN thresholds with ``None``."""
    cleaned = rules.select(
        "rule_id", *(F.nanvl(name, F.lit(None)).alias(name) for name in _THRESHOLDS)
    )
    return batched(cleaned.toLocalIterator(), RULES_PER_PASS)


def _score_batch(
    df: DataFrame, batch: Sequence[Row], aggregator: FlagAggregator
) -> DataFrame:
    """Score a batch of rules by aggregating on a ``flags`` bitmask (one bit per rule), avoiding a cross join."""
    predicates = [
        breaches_thresholds(rule.min_volume, rule.yoy_limit, rule.gap_limit)
        for rule in batch
    ]
    flags = sum(
        (
            F.shiftleft(predicate.cast("bigint"), bit)
            for bit, predicate in enumerate(predicates)
        ),
        F.lit(0),
    )
    counts = aggregator(df.withColumn("flags", flags))
    rule_ids = F.lit([rule.rule_id for rule in batch]).cast("array<bigint>")
    by_rule = counts.select("*", F.posexplode(rule_ids).alias("place", "rule_id"))
    return (
        by_rule.filter(F.getbit("flags", "place") == 1)
        .groupBy("rule_id")
        .agg(*sums(*counts.drop("flags").columns))
    )


def _score_rules(
    df: DataFrame, rules: DataFrame, aggregator: FlagAggregator
) -> DataFrame:
    """Return one row of counts per rule, with zeros for rules that flag nothing."""
    batch_scores = [
        checkpoint(_score_batch(df, batch, aggregator))
        for batch in _iter_rule_batches(rules)
    ]
    scores = union_by_name(batch_scores or [_score_batch(df, [], aggregator)])
    return rules.select("rule_id").join(scores, "rule_id", "left").fillna(0)


def alert_rule_backtest(monitor: DataFrame, rules: DataFrame) -> DataFrame:
    """Backtest each candidate rule over the full monitor history and compare its alerts with the current ones."""
    metrics = checkpoint(
        monitor.select(*ROUTE_MONTH, *_RULE_METRICS, is_watched().alias("watched"))
    )
    latest_month, current_alert_count = metrics.agg(
        F.max("date"), F.count_if("watched")
    ).first()

    def count_by_flags(flagged: DataFrame) -> DataFrame:
        by_route = checkpoint(
            flagged.groupBy(*ROUTE, "flags").agg(
                F.count("*").alias("watch_rows"),
                F.count_if(F.col("date") == F.lit(latest_month)).alias(
                    "latest_watch_rows"
                ),
                F.count_if(~F.col("watched")).alias("added_rows"),
            )
        )
        row_counts = by_route.groupBy("flags").agg(
            *sums("watch_rows", "latest_watch_rows", "added_rows")
        )
        route_flags = by_route.groupBy(*ROUTE).agg(F.bit_or("flags").alias("flags"))
        return union_by_name(
            [
                row_counts,
                route_flags.groupBy("flags").agg(F.count("*").alias("watched_routes")),
            ]
        )

    dropped = current_alert_count - (F.col("watch_rows") - F.col("added_rows"))
    return _score_rules(metrics, rules, count_by_flags).select(
        "rule_id",
        "watch_rows",
        "watched_routes",
        "latest_watch_rows",
        "added_rows",
        dropped.alias("dropped_rows"),
    )


def alert_rule_accuracy(
    monitor: DataFrame, rules: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute each candidate rule's confusion matrix, precision and recall on route-months that have a verdict."""
    labeled = checkpoint(
        monitor.join(verdicts, list(ROUTE_MONTH)).select(*_RULE_METRICS, "verdict")
    )
    verdict_aggs = [
        F.count_if("verdict").alias("true_alerts"),
        F.count_if(~F.col("verdict")).alias("false_alerts"),
    ]
    positive_count, negative_count = labeled.agg(*verdict_aggs).first()
    true_positives = F.col("true_alerts")
    false_positives = F.col("false_alerts")
    return _score_rules(
        labeled, rules, lambda flagged: flagged.groupBy("flags").agg(*verdict_aggs)
    ).withColumns(
        {
            "missed": positive_count - true_positives,
            "true_quiet": negative_count - false_positives,
            "precision_rate": F.try_divide(
                true_positives, true_positives + false_positives
            ),
            "recall_rate": F.try_divide(true_positives, F.lit(positive_count)),
        }
    )


def alert_budget_thresholds(
    monitor: DataFrame, rows_per_alert: int = 20, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact thresholds per segment and metric that flag one in ``rows_per_alert`` high-volume route-months.

    The quantile is derived from a distributed running count, so no single task has to hold all of a segment's values.
    """
    group_cols = ["segment_label", "metric"]
    abs_changes = monitor.filter(F.col("passengers") >= rules.min_volume).select(
        "segment_label",
        F.abs("passengers_yoy_pct").alias("yoy"),
        F.abs("rolling_gap_pct").alias("gap"),
    )
    value, row_count = F.col("value"), F.col("rows")
    values = abs_changes.unpivot(
        "segment_label", ["yoy", "gap"], "metric", "value"
    ).filter(is_finite(value))
    value_counts = values.groupBy(*group_cols, "value").agg(F.count("*").alias("rows"))
    running_counts = with_running_total(
        value_counts, "rows", ["value"], group_cols
    ).withColumnRenamed("group_total", "value_count")

    reaches_quantile = rows_per_alert * F.col("running_total") >= (
        rows_per_alert - 1
    ) * F.col("value_count")
    current_threshold = F.when(F.col("metric") == "yoy", rules.yoy_limit).otherwise(
        rules.gap_limit
    )
    return running_counts.groupBy(*group_cols, "value_count").agg(
        F.min(F.when(reaches_quantile, value)).alias("proposed_limit"),
        sum_where(value >= current_threshold, row_count).alias("hits_now"),
        sum_where(reaches_quantile, row_count).alias("hits_proposed"),
    )

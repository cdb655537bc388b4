"""The four analyst-facing Gold objects: three summaries and the review queue.

All summaries are rolled up from one small pre-aggregated totals table, so a refresh scans the
transactions once and new batches can be merged incrementally without rereading earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import schemas
from cardsift.functions.measures import (
    sum_counts_for_priority,
    mean_amount,
    percentage,
    volume_aggregates,
)
from cardsift.rules import PRIORITIES

# Maps each review queue column to its Silver source column.
QUEUE_COLUMNS = {
    "review_transaction_id": "transaction_id",
    "transaction_time": "transaction_timestamp",
    "transaction_amount": "amount",
    "amount_range": "amount_bucket",
    "time_segment": "time_of_day",
    "time_window": "time_band",
    "rapid_repeat_indicator": "rapid_repeat_flag",
    "repeated_pattern_indicator": "repeated_anonymized_pattern_flag",
    "amount_outlier_indicator": "amount_outlier_flag",
    "amount_deviation_score": "amount_z_score",
    "amount_percentile_rank": "amount_percentile",
    "review_score": "review_score",
    "review_priority": "review_priority",
    "review_reason": "risk_reason",
}
# All Silver columns required to build the Gold objects.
GOLD_INPUTS = (*QUEUE_COLUMNS.values(), "transaction_date", "fraud_label")

_RISK_DIMENSIONS = ("time_segment", "time_window", "amount_range", "review_priority")
_TOTALS_KEY = ("transaction_date", *_RISK_DIMENSIONS)
# Metrics that can be merged by summing, mapped to their SQL aggregates over transactions.
_ADDITIVE_METRICS = {
    "transaction_count": "count(*)",
    "transaction_amount": "sum(amount)",
    "historical_fraud_count": "count_if(fraud_label = 'Fraud')",
    "rapid_repeat_count": "count_if(rapid_repeat_flag)",
    "repeated_pattern_count": "count_if(repeated_anonymized_pattern_flag)",
    "z_score_count": "count(amount_z_score)",
    "z_score_sum": "sum(amount_z_score)",
    "percentile_sum": "sum(amount_percentile)",
}


class GoldObjects(NamedTuple):
    """A consistent snapshot of all Gold objects read by reports and dashboards."""

    daily_summary: DataFrame
    amount_bucket_summary: DataFrame
    risk_time_summary: DataFrame
    review_queue: DataFrame


def review_queue(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project scored transactions to the analyst-facing queue columns.

    The label, anonymized features and lineage are dropped unless listed in ``keep``.
    """
    return scored.selectExpr(
        *[f"{source} AS {alias}" for alias, source in QUEUE_COLUMNS.items()], *keep
    )


def gold_totals(scored: DataFrame) -> DataFrame:
    """Compute mergeable totals by date and risk dimensions, with at most 120 rows per date."""
    dimensions = [
        F.expr(f"{QUEUE_COLUMNS[name]} AS {name}") for name in _RISK_DIMENSIONS
    ]
    return scored.groupBy("transaction_date", *dimensions).agg(
        *[
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in _ADDITIVE_METRICS.items()
        ],
        F.expr("min(amount) AS minimum_transaction_amount"),
        F.expr("max(amount) AS maximum_transaction_amount"),
    )


def _merge_aggregates() -> list[Column]:
    types = {
        name: schemas.GOLD_TOTALS[name].dataType.simpleString()
        for name in _ADDITIVE_METRICS
    }
    return [
        *[
            F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
            for name, dtype in types.items()
        ],
        F.expr("min(minimum_transaction_amount) AS minimum_transaction_amount"),
        F.expr("max(maximum_transaction_amount) AS maximum_transaction_amount"),
    ]


def merge_totals(partials: Sequence[DataFrame]) -> DataFrame:
    """Merge partial aggregates into a single totals table."""
    return (
        reduce(DataFrame.unionByName, partials)
        .groupBy(*_TOTALS_KEY)
        .agg(*_merge_aggregates())
    )


def _roll_up(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    count_col = "transaction_count"
    fraud_col = "historical_fraud_count"
    priority_counts = [
        sum_counts_for_priority(priority).alias(
            f"{priority.lower()}_review_priority_count"
        )
        for priority in PRIORITIES
    ]
    return (
        totals.groupBy(*group_cols)
        .agg(*_merge_aggregates(), *priority_counts)
        .withColumns(
            {
                "average_transaction_amount": mean_amount(
                    "transaction_amount", count_col
                ),
                "historical_legitimate_count": F.expr(f"{count_col} - {fraud_col}"),
                "historical_fraud_percentage": percentage(fraud_col, count_col),
                "average_amount_z_score": F.expr(
                    "try_divide(z_score_sum, z_score_count)"
                ),
                "average_amount_percentile": F.expr(f"percentile_sum / {count_col}"),
            }
        )
    )


def daily_summary(totals: DataFrame) -> DataFrame:
    """Summarize volume, amounts, historical labels, priorities and rapid repeats by date."""
    return _roll_up(totals, ["transaction_date"]).select(schemas.DAILY_SUMMARY.names)


def daily_volume(transactions: DataFrame) -> DataFrame:
    """Compute daily summary columns that don't require scoring, directly from transactions."""
    return transactions.groupBy("transaction_date").agg(
        *volume_aggregates(),
        mean_amount("sum(amount)", "count(*)").alias("average_transaction_amount"),
        percentage(_ADDITIVE_METRICS["historical_fraud_count"], "count(*)").alias(
            "historical_fraud_percentage"
        ),
    )


def amount_bucket_summary(totals: DataFrame) -> DataFrame:
    """Summarize volume, value, historical fraud, priorities and rapid repeats by amount range."""
    return _roll_up(totals, ["amount_range"]).select(
        schemas.AMOUNT_BUCKET_SUMMARY.names
    )


def risk_time_summary(totals: DataFrame) -> DataFrame:
    """Summarize volume, value and signals by time segment and window, amount range and priority."""
    return _roll_up(totals, _RISK_DIMENSIONS).select(schemas.RISK_TIME_SUMMARY.names)


def gold_objects(scored: DataFrame, totals: DataFrame) -> GoldObjects:
    """Build all four Gold objects from scored transactions and their totals."""
    return GoldObjects(
        daily_summary(totals),
        amount_bucket_summary(totals),
        risk_time_summary(totals),
        review_queue(scored),
    )


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each date in a merged daily summary as INSERTED, UPDATED or UNCHANGED."""
    old_count = F.col("old_count")
    previous = before.select(
        "transaction_date", F.col("transaction_count").alias("old_count")
    )
    action = (
        F.when(old_count.isNull(), "INSERTED")
        .when(old_count == F.col("transaction_count"), "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined = after.join(previous, "transaction_date", "left")
    return joined.select(*after.columns, action.alias("merge_action"))


def withdrawal_effects(withdrawn: DataFrame, restated: DataFrame) -> DataFrame:
    """Join each date's withdrawn totals to the remaining totals in the restated daily summary."""
    withdrawn_totals = withdrawn.groupBy("transaction_date").agg(*volume_aggregates())
    remaining_totals = restated.select(
        "transaction_date",
        "transaction_count",
        "transaction_amount",
        "minimum_transaction_amount",
        "maximum_transaction_amount",
        "historical_fraud_count",
        "high_review_priority_count",
    )
    withdrawn_totals = withdrawn_totals.toDF(
        "transaction_date", "withdrawn_count", "withdrawn_amount"
    )
    joined = withdrawn_totals.join(remaining_totals, "transaction_date", "full")
    return joined.fillna(
        0, [name for name in joined.columns if not name.startswith(("min", "max"))]
    )

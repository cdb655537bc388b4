"""Time, amount and repeat features for standardized transactions.

Features that compare a transaction with its batch take a scope, supplied by ``apply_per_batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import categories
from cardsift.operators.batch_scope import BatchScope
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import PATTERN_COLUMNS


def add_event_time(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``transaction_timestamp``, ``transaction_date`` and ``transaction_hour``."""
    timestamped = rows.withColumn(
        "transaction_timestamp", categories.event_timestamp("time", rules)
    )
    return timestamped.selectExpr(
        "*",
        "CAST(transaction_timestamp AS DATE) AS transaction_date",
        "hour(transaction_timestamp) AS transaction_hour",
    )


def time_segments(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``time_of_day`` and ``time_band``, derived from ``transaction_hour``."""
    return rows.withColumns(
        {
            "time_of_day": categories.time_of_day("transaction_hour", rules),
            "time_band": categories.time_band("transaction_hour", rules),
        }
    )


def amount_bucket(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``amount_bucket``, the fixed range that the amount falls in."""
    return rows.withColumn("amount_bucket", categories.amount_range("amount", rules))


def add_row_features(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add all row-level features, which depend only on the transaction itself."""
    return amount_bucket(time_segments(add_event_time(rows, rules), rules), rules)


def amount_percentile(rows: DataFrame, scope: BatchScope) -> DataFrame:
    """Add ``amount_percentile``: the fraction of the batch's other rows with a smaller amount."""
    percent_rank = F.expr("round(smaller_count / greatest(group_size - 1, 1), 6)")
    ranked = scope.amount_rank(rows).withColumn("amount_percentile", percent_rank)
    return ranked.drop("smaller_count", "group_size")


def amount_z_score(rows: DataFrame, scope: BatchScope) -> DataFrame:
    """Add ``amount_z_score`` relative to the batch; null if its amounts have no variance."""
    z_score = F.expr("round((amount - mean_amount) / amount_deviation, 6)")
    scored = scope.amount_spread(rows).withColumn("amount_z_score", z_score)
    return scored.drop("mean_amount", "amount_deviation")


def amount_outlier(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``amount_outlier_flag`` based on the z-score; false if the z-score is null."""
    is_outlier = F.expr(f"(abs(amount_z_score) >= {rules.outlier_z_score}) IS TRUE")
    return rows.withColumn("amount_outlier_flag", is_outlier)


def add_previous_transaction(
    rows: DataFrame, scope: BatchScope, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add the timestamp and amount of the previous row in the batch; null for the first row."""
    columns = {
        "previous_transaction_timestamp": categories.event_timestamp(
            "previous.time", rules
        ),
        "previous_amount": F.col("previous.amount"),
    }
    return scope.previous(rows, "previous").withColumns(columns).drop("previous")


def rapid_repeat(
    rows: DataFrame, scope: BatchScope, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``rapid_repeat_flag``: same amount as the previous row, within the configured time."""
    is_recent = f"time - previous.time <= {rules.rapid_repeat_seconds}"
    flag = F.expr(f"(amount = previous.amount AND {is_recent}) IS TRUE")
    return (
        scope.previous(rows, "previous")
        .withColumn("rapid_repeat_flag", flag)
        .drop("previous")
    )


def add_pattern_key(rows: DataFrame) -> DataFrame:
    """Add ``pattern_key``, a hash that identifies the pattern without exposing feature values."""
    # Adding 0 normalizes -0.0 to 0.0; they are equal but have different string representations.
    values_sql = ", ".join(f"{name} + 0" for name in PATTERN_COLUMNS)
    return rows.withColumn(
        "pattern_key", F.expr(f"sha2(concat_ws('||', {values_sql}), 256)")
    )


def repeated_pattern(
    rows: DataFrame, scope: BatchScope, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``pattern_count`` over a trailing time window in the batch, and flag counts above 1."""
    with_counts = scope.pattern_count(rows, rules.pattern_seconds)
    return with_counts.withColumn(
        "repeated_anonymized_pattern_flag", F.expr("pattern_count > 1")
    )

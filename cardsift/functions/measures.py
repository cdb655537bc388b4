"""Aggregates and ratios with the data types and rounding that the reports require.

String arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.schemas import MONEY_MEAN, MONEY_TOTAL, PERCENTAGE
from cardsift.statuses import FAIL, PASS


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or amount with 0."""
    return F.coalesce(value, F.lit(0))


def sum_amounts(amount: str) -> Column:
    """Return the exact sum of amounts, or 0 for empty input."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL.simpleString()})")


def sum_counts(count: str) -> Column:
    """Return the sum of counts, or 0 for empty input."""
    return F.expr(f"coalesce(sum({count}), 0)")


def volume_aggregates(amount: str = "amount") -> list[Column]:
    """Aggregate transactions into ``transaction_count`` and ``transaction_amount``."""
    return [
        F.expr("count(*) AS transaction_count"),
        sum_amounts(amount).alias("transaction_amount"),
    ]


def volume_rollup_aggregates() -> list[Column]:
    """Roll up pre-aggregated ``transaction_count`` and ``transaction_amount`` values."""
    return [
        sum_counts("transaction_count").alias("transaction_count"),
        sum_amounts("transaction_amount").alias("transaction_amount"),
    ]


def sum_counts_for_priority(priority: str) -> Column:
    """Sum the pre-aggregated transaction counts for one review priority."""
    return sum_counts(f"if(review_priority = '{priority}', transaction_count, 0)")


def mean_amount(total: str, count: str) -> Column:
    """Compute the mean amount in decimal arithmetic, rounded half-up to six places."""
    # A maximum-precision dividend gives the quotient a scale of exactly 6, avoiding double rounding.
    return F.expr(
        f"CAST(CAST({total} AS DECIMAL(38, 2)) / {count} AS {MONEY_MEAN.simpleString()})"
    )


def percentage(part: str, whole: str) -> Column:
    """Compute a percentage in decimal arithmetic, rounded half-up to two places."""
    return F.expr(f"CAST(100.0 * {part} / {whole} AS {PERCENTAGE.simpleString()})")


def is_fraud() -> Column:
    """Check whether the source retrospectively labelled the transaction as fraud."""
    return F.expr("fraud_label = 'Fraud'")


def pass_if(condition: Column) -> Column:
    """Return PASS if the condition is true, or FAIL if it is false or null."""
    return F.when(condition, PASS).otherwise(FAIL)

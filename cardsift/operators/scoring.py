"""Rule-based review scoring, and the transformation from Bronze rows to scored transactions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.categories import priority_from_score, concat_reasons
from cardsift.operators import features, quality
from cardsift.operators.batch_scope import BatchScope, apply_per_batch
from cardsift.rules import DEFAULT_SCORING_CONFIG, NO_REASON, ScoringConfig
from cardsift.schemas import (
    ARRIVAL_COLUMNS,
    BATCH_KEY,
    FEATURES,
    PATTERN_COLUMNS,
    SILVER,
)

# Input columns for computing features and scores.
SCORING_INPUTS = ("transaction_id", "time", *PATTERN_COLUMNS, "class", "fraud_label")
# Additional columns passed through from Bronze to Silver.
_PASSTHROUGH_COLUMNS = (
    *(name for name in FEATURES if name not in PATTERN_COLUMNS),
    "record_hash",
    *ARRIVAL_COLUMNS,
)


def review_score(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``review_score``, the total points of all matching rules."""
    points = " + ".join(
        f"if({rule.condition}, {rule.points}, 0)" for rule in rules.score_rules
    )
    return rows.withColumn("review_score", F.expr(points))


def review_priority(
    scored: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``review_priority`` from the score."""
    return scored.withColumn(
        "review_priority", priority_from_score("review_score", rules)
    )


def risk_reason(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Add ``risk_reason``, which lists the reasons of all matching rules."""
    reasons = [(rule.condition, rule.reason) for rule in rules.score_rules]
    return rows.withColumn("risk_reason", concat_reasons(reasons, NO_REASON))


def score(
    transactions: DataFrame,
    scope: BatchScope,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Add every feature, the score, the priority and the reasons to standardized transactions."""
    return (
        _with_features(transactions, scope, rules)
        .transform(review_score, rules)
        .transform(review_priority, rules)
        .transform(risk_reason, rules)
    )


def _with_features(
    transactions: DataFrame, scope: BatchScope, rules: ScoringConfig
) -> DataFrame:
    """Add all feature columns.

    Sorts and windows copy rows field by field, so passthrough columns are temporarily packed into
    a single struct.
    """
    input_columns = transactions.columns
    passthrough = [name for name in input_columns if name in _PASSTHROUGH_COLUMNS]
    if passthrough:
        transactions = transactions.withColumn("unread", F.struct(*passthrough)).drop(
            *passthrough
        )
    enriched = (
        transactions.transform(features.rapid_repeat, scope, rules)
        .transform(features.amount_percentile, scope)
        .transform(features.amount_z_score, scope)
        .transform(features.repeated_pattern, scope, rules)
        .transform(features.amount_outlier, rules)
        .transform(features.add_row_features, rules)
    )
    if not passthrough:
        return enriched
    feature_columns = [
        name for name in enriched.columns if name not in (*input_columns, "unread")
    ]
    return enriched.select(
        *(f"unread.{c}" if c in passthrough else c for c in input_columns),
        *feature_columns,
    )


def apply_to_valid_batches(
    bronze: DataFrame,
    transform: Callable[[DataFrame, BatchScope], DataFrame],
    carry: Sequence[str] = (),
    batch_sizes: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and validate each Bronze batch, then apply ``transform`` to the remaining rows.

    The result contains the batch key, scoring inputs, ``carry`` columns and computed columns.
    ``batch_sizes`` is passed to ``apply_per_batch`` as ``sizes``.
    """
    columns = list(dict.fromkeys([*BATCH_KEY, *SCORING_INPUTS, *carry]))
    return apply_per_batch(
        bronze,
        transform,
        per_row=lambda df: quality.add_record_identity(quality.valid_rows(df)),
        prepare=lambda df: quality.standardize(
            quality.dedupe_identified_records(df)
        ).select(columns),
        sizes=batch_sizes,
    )


def scored_transactions(
    bronze: DataFrame,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return Silver rows without the feature and lineage columns that reports don't use."""
    return apply_to_valid_batches(bronze, partial(score, rules=rules), carry)


def silver_transactions(
    bronze: DataFrame,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
    batch_sizes: DataFrame | None = None,
) -> DataFrame:
    """Transform committed Bronze rows into Silver rows with all 59 columns."""
    scored = apply_to_valid_batches(
        bronze, partial(score, rules=rules), _PASSTHROUGH_COLUMNS, batch_sizes
    )
    quality_flags = {
        "has_nulls": False,
        "is_valid_amount": True,
        "is_valid_class": True,
    }
    flagged = scored.withColumns(
        {name: F.lit(value) for name, value in quality_flags.items()}
    )
    return quality.add_validation_status(flagged).select(SILVER.names)

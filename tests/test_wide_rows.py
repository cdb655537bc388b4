"""Tests for optimizations that keep wide transaction rows cheap to score and copy."""

from __future__ import annotations

from dataclasses import replace

from cardsift.operators.batch_scope import WholeBatchScope
from cardsift.operators.scoring import silver_transactions
from cardsift.rules import DEFAULT_SCORING_CONFIG
from tests.building import make_df, make_transaction, values

# Synthetic payments for testing.
PAYMENTS = [
    make_transaction(n, 9 - n, v6=-n, v28=n, run_id=f"run_{n}") for n in (1, 2, 3)
]


def test_columns_unused_by_window_functions_are_packed_into_one_column(
    spark, monkeypatch
):
    window_input_columns = set()
    original_pattern_count = WholeBatchScope.pattern_count

    def spy_pattern_count(scope, df, seconds):
        window_input_columns.update(df.columns)
        return original_pattern_count(scope, df, seconds)

    monkeypatch.setattr(WholeBatchScope, "pattern_count", spy_pattern_count)
    rule = replace(DEFAULT_SCORING_CONFIG.score_rules[0], condition="feature_28 > 2")
    config = replace(DEFAULT_SCORING_CONFIG, score_rules=(rule,))
    silver_df = silver_transactions(make_df(spark, PAYMENTS), config)
    assert values(
        silver_df, "time", "feature_06", "feature_28", "run_id", "review_score"
    ) == [
        (1, -1, 1, "run_1", 0),
        (2, -2, 2, "run_2", 0),
        (3, -3, 3, "run_3", rule.points),
    ]
    assert (
        "feature_05" in window_input_columns
        and not {"feature_06", "feature_28", "run_id"} & window_input_columns
    )

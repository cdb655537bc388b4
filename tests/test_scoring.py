"""Tests for the Silver scoring rules against hand-calculated results."""

from __future__ import annotations

import hashlib
import math
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsift.operators import quality
from cardsift.operators.scoring import scored_transactions
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoreRule
from cardsift.skew import MAX_GROUP_ROWS_CONF
from tests.building import make_df, make_transaction, values

# Each tuple is (time, amount, v1, expected score, expected priority).
WORKED_EXAMPLE = [
    (3_600, 5, 1, 3, "Medium"),
    (3_610, 5, 1, 8, "High"),
    (3_621, 5, 2, 3, "Medium"),
    (32_400, 50, 3, 0, "Low"),
    (32_405, 50, 4, 4, "Medium"),
    (32_700, 50, 3, 2, "Low"),
    (33_001, 50, 3, 0, "Low"),
    (61_200, 100, 5, 0, "Low"),
    (61_201, 10, 6, 0, "Low"),
    (61_202, 100, 7, 0, "Low"),
    (64_800, 500, 8, 2, "Low"),
    (75_600, 9_000, 9, 4, "Medium"),
]


@pytest.fixture(params=["whole batches", "sliced batches"])
def score(request, spark, configure):
    """Return a function that scores and sorts Bronze rows, parametrized over both batch plans."""
    if request.param == "sliced batches":
        configure(MAX_GROUP_ROWS_CONF, 1)

    def score_rows(rows, config=DEFAULT_SCORING_CONFIG):
        scored_rows = scored_transactions(make_df(spark, rows), config).collect()
        return sorted(
            scored_rows, key=lambda row: (row.batch_id, row.time, row.transaction_id)
        )

    return score_rows


def test_scores_match_worked_example(score):
    rows = score(
        [
            make_transaction(time, amount, v1=v1)
            for time, amount, v1, _, _ in WORKED_EXAMPLE
        ]
    )
    assert [(r.review_score, r.review_priority) for r in rows] == [
        e[3:] for e in WORKED_EXAMPLE
    ]
    assert rows[3].risk_reason == "No review indicators"
    assert (
        rows[4].risk_reason
        == "Rapid repeated transaction; Rapid repeat during business hours"
    )
    assert rows[-1].risk_reason == (
        "Extreme amount bucket; Amount outlier; Night-time context paired with extreme amount"
    )


def test_batch_statistics_use_only_valid_deduplicated_rows(score):
    rows = score(
        [make_transaction(36_000 + n * 400, 20) for n in range(11)] * 2
        + [
            make_transaction(50_000, 400),
            make_transaction(50_001, 1e6, label=9),
            make_transaction(1, 7, "b"),
        ]
        + [make_transaction(n * 999, 0.1, "c") for n in range(3)]
    )
    assert [r.review_score for r in rows[:12]] == [0] * 11 + [1]
    assert [r.amount_percentile for r in rows] == [0] * 11 + [1] + [0] * 4
    assert [r.amount_z_score for r in rows[11:]] == [round(11 / math.sqrt(12), 6)] + [
        None
    ] * 4


def test_same_second_flags_both_rows_as_repeated_pattern_but_only_higher_id_as_rapid(
    score,
):
    rows = score([make_transaction(5.1, 20), make_transaction(5.9, 20)])
    assert [r.repeated_anonymized_pattern_flag for r in rows] == [True, True]
    assert [r.rapid_repeat_flag for r in rows] == [False, True]


def test_custom_scoring_config_is_applied(score):
    config = replace(
        DEFAULT_SCORING_CONFIG,
        time_zero="2030-01-01 12:00:00",
        rapid_repeat_seconds=60,
        score_rules=(ScoreRule("It's quick \\o/", 7, "rapid_repeat_flag"),),
    )
    last_row = score([make_transaction(0, 20), make_transaction(60, 20)], config)[-1]
    assert (last_row.review_score, last_row.risk_reason) == (7, "It's quick \\o/")
    assert last_row.transaction_timestamp == datetime(2030, 1, 1, 12, 1)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.builds(
            make_transaction,
            time=st.sampled_from(
                [3_290, 3_299, 3_300, 3_590, 3_599, 3_600, 3_601, 3_900]
            ),
            amount=st.sampled_from([1, 2, 600]),
            batch=st.sampled_from("ab"),
            v1=st.sampled_from([0.0, 1.0]),
            v9=st.integers(0, 3),
        ),
        min_size=40,
        max_size=80,
    )
)
def test_features_match_brute_force_reference(score, bronze_rows):
    rows = score(bronze_rows)
    assert len(rows) == len({tuple(row.values()) for row in bronze_rows})
    for row in rows:
        batch = [other for other in rows if other.batch_id == row.batch_id]
        previous_rows = batch[: batch.index(row)][-1:]
        same_pattern_rows = [
            o for o in batch if (o.amount, o.feature_01) == (row.amount, row.feature_01)
        ]
        smaller_count = sum(other.amount < row.amount for other in batch)
        assert row.amount_percentile == pytest.approx(
            smaller_count / max(len(batch) - 1, 1), abs=1e-6
        )
        assert row.rapid_repeat_flag == any(
            other.amount == row.amount and row.time - other.time <= 10
            for other in previous_rows
        )
        assert row.repeated_anonymized_pattern_flag == any(
            other is not row and 0 <= row.time - other.time <= 300
            for other in same_pattern_rows
        )


def test_standardize_truncates_time_and_rounds_amount_after_validation(spark):
    rows = [
        make_transaction(1.9, 9.995),
        make_transaction(-1.9, 0),
        make_transaction(5, -0.001),
    ]
    valid_df = quality.standardize_valid(make_df(spark, rows))
    assert values(valid_df, "time", "amount") == [
        (-1, Decimal("0.00")),
        (1, Decimal("10.00")),
    ]


def test_rejected_rows_list_all_validation_reasons(spark):
    rows = [
        make_transaction(1, None),
        make_transaction(1, math.nan),
        make_transaction(2, 1, label=2),
        make_transaction(3, 1, v9=None),
    ]
    assert values(
        quality.rejected_rows(make_df(spark, rows)), "time", "validation_reason"
    ) == [
        (1, "NULL_VALUE_PRESENT; NEGATIVE_AMOUNT"),
        (2, "INVALID_CLASS_VALUE"),
        (3, "NULL_VALUE_PRESENT"),
    ]


def test_transaction_id_is_sha256_of_finite_values_as_json(spark):
    row = {
        "time": 12.0,
        "v1": 0.000512,
        "v2": math.inf,
        "v3": -0.25,
        "amount": 1e7,
        "class": 1,
    }
    expected_json = '{"Time":12.0,"V1":5.12E-4,"V3":-0.25,"Amount":1.0E7,"Class":1}'
    result_df = quality.add_record_identity(make_df(spark, [row]))
    assert values(result_df, "transaction_id") == [
        "txn_" + hashlib.sha256(expected_json.encode()).hexdigest()
    ]

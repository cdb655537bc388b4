"""Tests for dashboard and analysis queries against hand-computed results for three small batches.

batch  time                amount  label  triggered rules                 score  priority
a      1 Aug 02:00:00      5       -      extreme, night                  3      Medium
a      1 Aug 02:00:03      5       fraud  rapid, pattern, extreme, night  8      High
a, b   1 Aug 10:00:00      100     -                                      0      Low
b      1 Aug 02:05:03      5       -      extreme, night                  3      Medium
b      1 Aug 02:10:04      5       -      extreme, night                  3      Medium
b, c   2 Aug 13:00:00      600     fraud  extreme                         2      Low
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardsift.queries import analysis, dashboard
from tests.building import make_audit_record, make_transaction, values, write_inputs

FIRST, SECOND = date(2026, 8, 1), date(2026, 8, 2)
NIGHT = 2 * 3_600
MORNING = 10 * 3_600
NEXT_DAY = 37 * 3_600
EVERYTHING, LOW_FROM_100, NOTHING = 1, 2, 3


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Return a helper that runs a query with an optional filter and collects sorted tuples."""
    folder = write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        bronze_transactions=[
            make_transaction(NIGHT, 5, "a"),
            make_transaction(NIGHT + 3, 5, "a", label=1),
            *(make_transaction(MORNING, 100, batch) for batch in "ab"),
            make_transaction(NIGHT + 303, 5, "b"),
            make_transaction(NIGHT + 604, 5, "b"),
            *(make_transaction(NEXT_DAY, 600, batch, label=1) for batch in "bc"),
            make_transaction(MORNING, 100, "never committed"),
        ],
        file_audit=[make_audit_record(batch) for batch in "abc"],
        queue_filters=[
            {"filter_id": EVERYTHING},
            {
                "filter_id": LOW_FROM_100,
                "priorities": ["Low"],
                "min_amount": Decimal(100),
            },
            {"filter_id": NOTHING, "date_from": SECOND, "date_to": FIRST},
        ],
    )

    def run_query(query, condition="true"):
        result_df = query(spark, folder).where(condition)
        return values(result_df, *result_df.columns)

    return run_query


def test_dashboard_kpis(rows):
    assert rows(dashboard.dashboard_refresh) == [
        (EVERYTHING, 8, 1_420, 1, 3, 1),
        (LOW_FROM_100, 4, 1_400, 0, 0, 0),
        (NOTHING, 0, 0, 0, 0, 0),
    ]


def test_priority_snapshot_and_daily_trend(rows):
    assert rows(dashboard.priority_snapshot, f"filter_id <> {LOW_FROM_100}") == [
        (EVERYTHING, "High", 1, 5),
        (EVERYTHING, "Low", 4, 1_400),
        (EVERYTHING, "Medium", 3, 15),
        *((NOTHING, priority, 0, 0) for priority in ("High", "Low", "Medium")),
    ]
    assert rows(dashboard.daily_trend) == [
        (EVERYTHING, FIRST, 6, 220),
        (EVERYTHING, SECOND, 2, 1_200),
        (LOW_FROM_100, FIRST, 2, 200),
        (LOW_FROM_100, SECOND, 2, 1_200),
    ]


def test_priority_pivot_and_mix(rows):
    assert [
        row[1:]
        for row in rows(dashboard.priority_pivot, f"filter_id <> {LOW_FROM_100}")
    ] == [
        ("time_segment", "Afternoon", 0, 0, 2),
        ("time_segment", "Morning", 0, 0, 2),
        ("time_segment", "Night", 1, 3, 0),
        ("time_window", "Business Hours", 0, 0, 4),
        ("time_window", "Off Hours", 1, 3, 0),
        ("transaction_date", "2026-08-01", 1, 3, 2),
        ("transaction_date", "2026-08-02", 0, 0, 2),
    ]
    assert [
        row[3:] for row in rows(dashboard.priority_mix, "dimension_value = 'Night'")
    ] == [
        ("High", 1, 0.25),
        ("Low", 0, 0),
        ("Medium", 3, 0.75),
    ]


def test_amount_range_profile_and_shares(rows):
    profile = rows(dashboard.amount_range_profile, f"filter_id = {EVERYTHING}")
    assert [row[1:] for row in profile] == [
        ("High", 2, 200, 0, 100, 100, 0.2, 0.1, 0.1),
        ("Low", 0, 0, 0, None, None, 0, None, None),
        ("Medium", 0, 0, 0, None, None, 0, None, None),
        ("Very High", 2, 1_200, 0, 600, 600, 1.2, 0.6, 0.6),
        ("Very Low", 4, 20, 1, 5, 5, 0.02, 0.005, 0.005),
    ]
    shares = [row[-1] for row in rows(dashboard.amount_shares, "amount_range = 'High'")]
    assert shares == pytest.approx([100 * 200 / 1_420, 25, 100 * 200 / 1_400, 50, 0, 0])


def test_overlapping_batches(rows):
    assert rows(analysis.batch_overlap) == [
        ("a", "a.csv", "b", "b.csv", 1, 100, 1 / 3),
        ("b", "b.csv", "c", "c.csv", 1, 600, 1),
    ]


def test_episode_spans_batches_with_max_gap_of_300_seconds(rows):
    [episode] = rows(analysis.pattern_episodes)
    assert episode[1:] == (
        datetime(2026, 8, 1, 2),
        datetime(2026, 8, 1, 2, 5, 3),
        5,
        3,
        15,
        1,
    )


def test_rule_effectiveness_metrics(rows):
    assert rows(analysis.rule_effectiveness) == [
        ("Amount outlier", 0, 0, None, 0, None),
        ("Extreme amount bucket", 6, 3, 0.5, 1, pytest.approx(4 / 3)),
        (
            "Night-time context paired with extreme amount",
            4,
            1,
            0.25,
            1 / 3,
            pytest.approx(2 / 3),
        ),
        ("Rapid repeat during business hours", 0, 0, None, 0, None),
        ("Rapid repeated transaction", 1, 1, 1, 1 / 3, pytest.approx(8 / 3)),
        ("Repeated anonymized feature pattern", 1, 1, 1, 1 / 3, pytest.approx(8 / 3)),
    ]


def test_threshold_sweep_and_review_capacity(rows):
    assert [row[1:] for row in rows(analysis.score_threshold_sweep)] == [
        (8, 3, 1_205, 3 / 8, 1, 1),
        *[(6, 3, 1_205, 1 / 2, 1, 3 / 5)] * 2,
        (4, 1, 5, 1 / 4, 1 / 3, 3 / 5),
        *[(1, 1, 5, 1, 1 / 3, 0)] * 5,
        (0, 0, 0, None, 0, 0),
    ]
    capacity = rows(analysis.daily_review_capacity)
    assert capacity == [(FIRST, 6, 6, 1, 0, 0, 0), (SECOND, 2, 2, 2, 0, 0, 0)]

"""Tests for answering questions from a review queue much larger than any result limit."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cardsift.operators import answers, gold
from cardsift.operators.scoring import scored_transactions
from cardsift.plans.analysts import serve_and_log
from cardsift.schemas import ANALYST_QUESTIONS, REPORT_REQUESTS
from cardsift.sources.scratch import materialize
from tests.building import make_df, make_timestamp, make_transaction, values

ROW_COUNT = 60_000
QUESTIONS = [
    "Which 30 transactions should be reviewed first?",
    "Show the 40 smallest transactions",
    "Show the 1,000 largest transactions",
    "Show the 20 most recent transactions below $3",
    "Show transactions on 2030-01-01",
]


@pytest.fixture(scope="module")
def objects(spark):
    """Build a synthetic review queue with many ties, nulls and NaNs in its sort keys."""
    column_exprs = {
        "review_transaction_id": "'txn_' || sha2(string(id), 256)",
        "transaction_amount": "CAST(id % 7 AS DECIMAL(18, 2))",
        # These timestamps span the daylight saving gap in the session time zone.
        "transaction_time": "TIMESTAMP_NTZ '2026-09-27 01:30' + id % 101 * INTERVAL 1 MINUTE",
        "review_priority": "elt(int(id % 3) + 1, 'High', 'Medium', 'Low')",
        "rapid_repeat_indicator": "nullif(id % 5, 4) % 2 = 1",
        "amount_percentile_rank": "if(id % 997 = 0, double('NaN'), nullif(id % 11, 0) / 10)",
    }
    template_df = materialize(
        gold.review_queue(scored_transactions(make_df(spark, [make_transaction(1, 5)])))
    )
    queue_df = (
        spark.range(ROW_COUNT)
        .crossJoin(template_df)
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    )
    return gold.GoldObjects(None, None, None, materialize(queue_df.drop("id")))


@pytest.fixture
def questions(spark):
    rows = [{"question_id": n, "question": text} for n, text in enumerate(QUESTIONS)]
    return make_df(
        spark, [row | {"asked_ts": make_timestamp()} for row in rows], ANALYST_QUESTIONS
    )


@pytest.fixture
def sorted_rows(monkeypatch):
    """Record the input row count of each ``top_per_group`` call used to sort answers."""
    counts = []
    original_top_per_group = answers.top_per_group

    def spy_top_per_group(df, *args):
        counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(answers, "top_per_group", spy_top_per_group)
    return counts


def test_logs_full_result_counts_without_sorting_all_matches(
    spark, objects, questions, sorted_rows, tmp_path
):
    log_df = serve_and_log(
        objects, questions, make_df(spark, [], REPORT_REQUESTS), str(tmp_path)
    )
    assert values(log_df, "source_id", "row_count") == list(
        enumerate([30, 40, 1_000, 20, 0])
    )
    assert sum(sorted_rows) < ROW_COUNT

"""Tests for natural-language questions on six synthetic payments, with hand-computed answers."""

from __future__ import annotations

import json
from datetime import date

import pytest

from cardsift.operators import gold
from cardsift.operators.answers import answer_questions
from cardsift.operators.reads import row_as_json
from cardsift.operators.scoring import scored_transactions
from cardsift.plans.analysts import serve_and_log
from cardsift.queries import reports
from cardsift.schemas import ANALYST_QUESTIONS, REPORT_REQUESTS, REQUEST_LOG
from cardsift.sources.inputs import read_input
from cardsift.sources.scratch import materialize
from tests.building import make_df, make_timestamp, make_transaction, values
from tests.comparing import assert_same_rows, run_sql_definition

FIRST, SECOND = date(2026, 8, 1), date(2026, 8, 2)
HOUR, DAY = 3_600, 86_400
# A single batch. Amounts in review order: the second 5, 600, the first 5, 200, 100, 20.
PAYMENTS = [
    make_transaction(2 * HOUR, 5),  # Night, extreme amount: Medium
    make_transaction(
        2 * HOUR + 3, 5, label=1
    ),  # also a rapid repeat and a repeated pattern: High
    make_transaction(10 * HOUR, 100),  # Morning, business hours: Low
    make_transaction(DAY + 6 * HOUR, 20),  # Morning, off hours: Low
    make_transaction(DAY + 18 * HOUR, 200, label=1),  # Evening: Low
    make_transaction(DAY + 23 * HOUR, 600, label=1),  # Night, extreme amount: Medium
]


@pytest.fixture(scope="module")
def objects(spark):
    scored_df = materialize(scored_transactions(make_df(spark, PAYMENTS)))
    return gold.GoldObjects(
        *map(materialize, gold.gold_objects(scored_df, gold.gold_totals(scored_df)))
    )


def test_gold_scan_count_is_independent_of_question_count(spark, objects, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100m")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    queue_df = objects.review_queue.mapInArrow(count_rows, objects.review_queue.schema)
    for question_count in (10, 10_000):
        prefixes = "List High priority Night", "How many High priority Night"
        questions = [
            {"question_id": n, "question": f"{prefixes[n % 2]} transactions above ${n}"}
            for n in range(question_count)
        ]
        rows_read.value = 0
        questions = make_df(spark, questions, ANALYST_QUESTIONS)
        answers_df = answer_questions(
            objects._replace(review_queue=queue_df), questions
        )
        assert (
            answers_df.where("row_json IS NOT NULL").count() == 3 + question_count // 2
        )
        assert rows_read.value == 2 * len(PAYMENTS)


def test_each_request_is_logged_exactly_once(spark, objects, tmp_path):
    texts = [
        "Daily totals",
        "Daily totals",
        "List Afternoon payments",
        None,
        "x" * 5_000,
    ]
    questions = [
        {
            "question_id": n,
            "question": text,
            "session_id": "s",
            "asked_ts": make_timestamp(),
        }
        for n, text in enumerate(texts)
    ]
    requests = [
        {"request_id": 0, "gold_object": " Review_Queue", "row_limit": 4},
        {"request_id": 1},
    ]

    def serve(questions, requests):
        input_dfs = make_df(spark, questions, ANALYST_QUESTIONS), make_df(
            spark, requests, REPORT_REQUESTS
        )
        return serve_and_log(objects, *input_dfs, str(tmp_path))

    initial_log_df = serve(questions[:1], [])
    log_df = serve(questions, requests)
    assert values(
        log_df, "request_kind", "source_id", "request_text", "outcome", "row_count"
    ) == [
        ("QUESTION", 0, texts[0], "OK", 2),
        ("QUESTION", 1, texts[1], "OK", 2),
        ("QUESTION", 2, texts[2], "OK", 0),
        ("QUESTION", 3, None, "REFUSED_LENGTH", None),
        ("QUESTION", 4, texts[4], "REFUSED_LENGTH", None),
        ("REPORT", 0, " Review_Queue", "OK", 4),
        ("REPORT", 1, None, "REFUSED_OBJECT", None),
    ]
    assert initial_log_df.exceptAll(log_df).isEmpty()
    assert_same_rows(serve(questions, requests), log_df)
    answer_rows = (
        spark.read.parquet(str(tmp_path / "answers")).where("question_id = 1").head(2)
    )
    assert sorted(
        json.loads(row.row_json)["transaction_amount"] for row in answer_rows
    ) == [110, 820]


def test_every_sample_question_and_request_is_logged(spark, sample_folder):
    log_df = reports.analyst_request_log(spark, sample_folder)
    assert log_df.schema == REQUEST_LOG
    questions_df = read_input(spark, sample_folder, "analyst_questions")
    logged = log_df.where("request_kind = 'QUESTION'")
    assert values(logged, *REQUEST_LOG.names[1:5]) == values(
        questions_df, *questions_df.columns[:4]
    )
    expected = (
        run_sql_definition(sample_folder, "gold_query")
        .drop(["matching_rows"])
        .to_pylist()
    )
    logged = values(
        log_df.where("request_kind = 'REPORT'"), "source_id", "outcome", "row_count"
    )
    assert logged == sorted(tuple(row.values()) for row in expected)
    for row in log_df.collect():
        references_gold_object = any(
            name in (row.executed_read or "") for name in gold.GoldObjects._fields
        )
        assert (
            (row.outcome == "OK")
            == (row.row_count is not None)
            == references_gold_object
        )

"""Analyst-facing jobs: refresh dashboard panels, and serve and log requests and questions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators import dashboard, requests
from cardsift.operators.answers import answer_questions
from cardsift.operators.gold import GoldObjects
from cardsift.plans.steps import write_concurrently
from cardsift.schemas import ANSWERS, REQUEST_LOG, RESPONSES
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import AppendOnlyTable, SnapshotTable
from cardsift.statuses import OK

_SESSION_COLUMNS = ("session_id", "asked_ts")


def _publish(folder: str, name: str, rows: DataFrame) -> DataFrame:
    return SnapshotTable(rows.sparkSession, f"{folder}/{name}", rows.schema).replace(
        rows
    )


def refresh_dashboard(
    queue: DataFrame, selections: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the KPIs and panels for every selection, and return them keyed by name.

    The queue is read once, so all panels reflect the same snapshot and their totals reconcile.
    """
    totals = materialize(
        dashboard.selection_totals(dashboard.filter_queue(queue, selections))
    )
    panels = {
        "headline": dashboard.queue_kpis(totals, selections),
        "priority_snapshot": dashboard.priority_snapshot(totals, selections),
        "daily_trend": dashboard.daily_trend(totals),
        "amount_range_profile": dashboard.amount_range_profile(totals, selections),
    }
    writes = [partial(_publish, folder, name, df) for name, df in panels.items()]
    return dict(zip(panels, write_concurrently(queue.sparkSession, *writes)))


def serve_requests(
    gold: GoldObjects, report_requests: DataFrame, folder: str
) -> DataFrame:
    """Append each accepted request's results to ``responses``, and return all request outcomes.

    Requests are validated first, so only the objects referenced by accepted requests are accessed.
    """
    validated = requests.validate_requests(report_requests)
    object_names = (
        validated.where(F.col("outcome") == OK)
        .select("gold_object")
        .distinct()
        .collect()
    )
    objects = {name: getattr(gold, name) for (name,) in object_names}
    responses_table = AppendOnlyTable(
        validated.sparkSession, f"{folder}/responses", RESPONSES
    )
    responses = responses_table.append(requests.build_responses(objects, validated))
    return requests.request_outcomes(objects, validated, responses)


def serve_questions(gold: GoldObjects, questions: DataFrame, folder: str) -> DataFrame:
    """Append each question's answer to ``answers``, one row per line, and return the written rows.

    A refusal or an empty answer is written as a single row with a null ``row_position``.
    """
    answers_table = AppendOnlyTable(
        questions.sparkSession, f"{folder}/answers", ANSWERS
    )
    return answers_table.append(answer_questions(gold, questions))


def serve_and_log(
    gold: GoldObjects, questions: DataFrame, report_requests: DataFrame, folder: str
) -> DataFrame:
    """Serve the questions and requests not yet in ``request_log``, and return the full log.

    Each gets one record, even if refused, with the number of rows returned. Records contain the
    request and the executed read, but no session settings.
    """
    log = AppendOnlyTable(questions.sparkSession, f"{folder}/request_log", REQUEST_LOG)

    def filter_unlogged(rows: DataFrame, kind: str, id_column: str) -> DataFrame:
        logged = log.read().where(F.col("request_kind") == kind)
        return materialize(
            rows.join(logged, F.col(id_column) == F.col("source_id"), "left_anti")
        )

    def append_to_log(
        served: DataFrame, kind: str, id_column: str, text_column: str
    ) -> None:
        renamed = served.withColumnsRenamed(
            {id_column: "source_id", text_column: "request_text"}
        )
        audit_columns = {
            "request_kind": F.lit(kind),
            "logged_ts": F.current_timestamp(),
        }
        log.append(renamed.withColumns(audit_columns))

    if not (pending := filter_unlogged(questions, "QUESTION", "question_id")).isEmpty():
        row_count = F.when(F.col("outcome") == OK, F.count("row_position")).alias(
            "row_count"
        )
        answers = serve_questions(gold, pending, folder)
        outcomes = answers.groupBy("question_id", "outcome", "executed_read").agg(
            row_count
        )
        append_to_log(
            pending.join(outcomes, "question_id"), "QUESTION", "question_id", "question"
        )
    if not (
        pending := filter_unlogged(report_requests, "REPORT", "request_id")
    ).isEmpty():
        outcomes = serve_requests(gold, pending, folder).withColumnRenamed(
            "returned_rows", "row_count"
        )
        sessionless = pending.withColumns(dict.fromkeys(_SESSION_COLUMNS, F.lit(None)))
        append_to_log(
            sessionless.join(outcomes, "request_id"),
            "REPORT",
            "request_id",
            "gold_object",
        )
    return log.read()

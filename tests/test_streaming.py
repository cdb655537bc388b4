"""Tests for streaming jobs across multiple micro-batches, restarts and mid-batch failures."""

from __future__ import annotations

import math
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardsift.operators.audit import committed_rows
from cardsift.plans.gate import gate_uploads
from cardsift.sources.inputs import stream_input
from cardsift.sources.landing_folder import LandingFolder
from cardsift.streaming import runner, transactions
from cardsift.streaming.failures import FailureAlerts
from cardsift.streaming.ingest import ingest_folder
from cardsift.streaming.transactions import GoldRefresh, PatternAlerts
from tests.building import (
    BUCKET,
    make_csv_content,
    make_csv_line,
    append_stream_file,
    write_landing_file,
    make_load_event,
    make_transaction,
    values,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a table and runs a stream until it catches up."""

    def append_and_process(table_name, rows, start_query):
        append_stream_file(tmp_path, table_name, rows)
        if query := start_query(
            stream_input(spark, str(tmp_path), table_name, files_per_trigger=1)
        ):
            query.awaitTermination()

    return append_and_process


@pytest.fixture
def feed_roughly(feed, monkeypatch):
    """Return a function that feeds rows in three micro-batches, forcing a replay of the second.

    The second micro-batch fails after it is processed but before it is committed.
    """
    original_handler = runner.handle_delivery
    call_counter = count()

    def handle_then_fail_once(*args):
        original_handler(*args)
        if next(call_counter) == 1:
            raise ConnectionError("Lost before the delivery was acknowledged")

    monkeypatch.setattr(runner, "handle_delivery", handle_then_fail_once)

    def feed_with_replay(table_name, rows, start_query):
        batch_size = len(rows) // 3
        feed(table_name, rows[:batch_size], start_query)
        with pytest.raises(StreamingQueryException, match="Lost before"):
            feed(table_name, rows[batch_size : 2 * batch_size], start_query)
        feed(table_name, rows[2 * batch_size :], start_query)

    return feed_with_replay


def test_late_row_triggers_alert_for_previously_processed_row(warehouse, feed):
    job = PatternAlerts(warehouse)
    feed(
        "bronze_transactions",
        [make_transaction(400, 5), make_transaction(400, 5)],
        job.start,
    )
    assert job.read().isEmpty()
    feed("bronze_transactions", [make_transaction(100, 5)], job.start)
    assert [
        str(timestamp) for timestamp in values(job.read(), "transaction_timestamp")
    ] == ["2026-08-01 00:06:40"]


def test_pattern_alerts_read_only_day_partitions_near_micro_batch(warehouse, feed):
    job = PatternAlerts(warehouse)
    midnight = 5 * 86_400
    feed(
        "bronze_transactions",
        [
            make_transaction(1, 5),
            make_transaction(2, 5),
            make_transaction(midnight + 9, 5),
        ],
        job.start,
    )
    [old_partition_file] = Path(warehouse.root).glob(
        "streams/seen_patterns/*/day=0/*.parquet"
    )
    old_partition_file.write_text("Deliberately corrupted, so that reading it fails.")
    feed("bronze_transactions", [make_transaction(midnight - 9, 5)], job.start)
    assert job.read().count() == 2


def test_singleton_and_already_resolved_rows_are_filtered_before_matching(
    warehouse, feed, monkeypatch
):
    candidate_times = []
    original_repeating_seconds = transactions.repeating_seconds

    def spy_repeating_seconds(df, *args):
        candidate_times.append(sorted(set(values(df, "time"))))
        return original_repeating_seconds(df, *args)

    monkeypatch.setattr(transactions, "repeating_seconds", spy_repeating_seconds)
    job = PatternAlerts(warehouse)
    singleton_rows = [make_transaction(n, n) for n in range(10, 60)]
    feed(
        "bronze_transactions",
        [
            *singleton_rows,
            make_transaction(1, 5),
            make_transaction(2, 5),
            make_transaction(3_600, 7),
        ],
        job.start,
    )
    feed(
        "bronze_transactions",
        [make_transaction(3_300, 7), make_transaction(3, 5, "b")],
        job.start,
    )
    assert candidate_times == [[1, 2], [3_300, 3_600]]
    assert values(job.read(), "amount") == [5, 7]


def test_backlog_of_interleaved_batches_is_scored_once(warehouse, feed, tmp_path):
    micro_batches = [
        [make_transaction(n, 5, batch_id) for batch_id in "abc"] for n in range(10)
    ]
    for rows in micro_batches[:-1]:
        append_stream_file(tmp_path, "bronze_transactions", rows)
    feed("bronze_transactions", micro_batches[-1], GoldRefresh(warehouse).run)
    assert warehouse.serving.scan().count() == warehouse.serving.read().count() == 30
    feed(
        "bronze_transactions",
        [make_transaction(1, 5, "d")],
        GoldRefresh(warehouse, refresh_seconds=0).run,
    )
    assert warehouse.serving.scan().count() == 31
    assert values(warehouse.gold.daily_summary.read(), "transaction_count") == [31]


def test_late_success_event_retracts_failure_alert(warehouse, feed):
    job = FailureAlerts(warehouse)
    feed(
        "load_events",
        [make_load_event(n, "run", "FAILED") for n in range(3)],
        job.start,
    )
    assert values(job.read(), "rejected_s3_uri") == [
        f"{BUCKET}/reject/validation_failed/run.csv"
    ]
    feed("load_events", [make_load_event(5, "another run", "FAILED")], job.start)
    assert job.changes.read().count() == 1
    feed("load_events", [make_load_event(9, "run", "SUCCESS")], job.start)
    assert job.read().isEmpty()


def test_ingest_folder_processes_oldest_files_first_and_resumes(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    content = make_csv_content(make_csv_line(1, 5))
    write_landing_file(landing_dir, "a copy.csv", content, hours=2)
    write_landing_file(landing_dir, "süd/the original.csv", content, hours=1)
    ingest_folder(str(landing_dir), warehouse, files_per_step=1).awaitTermination()
    write_landing_file(landing_dir, "bad.csv", "note\n", hours=3)
    write_landing_file(
        landing_dir,
        "judged by hand.csv",
        make_csv_content(make_csv_line(2, 6)),
        hours=4,
    )
    gate_uploads(LandingFolder(warehouse.spark, str(landing_dir)), warehouse)
    ingest_folder(str(landing_dir), warehouse, files_per_step=1).awaitTermination()
    assert values(warehouse.file_routes.read(), "routed_key") == [
        "archive/judged by hand.csv",
        "archive/süd/the original.csv",
        "reject/duplicates/a copy.csv",
        "reject/validation_failed/bad.csv",
    ]
    assert values(warehouse.gold.daily_summary.read(), "transaction_count") == [2]

"""Tests for individual jobs: persisted output, idempotency and handling of corrupted tables."""

from __future__ import annotations

from datetime import UTC
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsift.operators import audit, checks
from cardsift.operators.gold import review_queue
from cardsift.operators.scoring import silver_transactions
from cardsift.plans.bronze import load_bronze, load_bronze_by_name
from cardsift.plans.gate import gate_uploads
from cardsift.plans.gold import merge_gold, refresh_gold
from cardsift.plans.loader_reports import upsert_audit
from cardsift.plans.publish import publish_batch, publish_batches, withdraw_superseded
from cardsift.schemas import BATCH_AUDIT, LANDING_FILES, LOAD_EVENTS
from cardsift.sources.landing import UploadTable
from cardsift.sources.scratch import materialize
from tests.building import (
    BUCKET,
    make_audit_record,
    make_csv_content,
    make_csv_line,
    make_df,
    make_load_event,
    make_transaction,
    sha256,
    make_upload,
    values,
)

CSV_WITH_DUPLICATES = make_csv_content(
    make_csv_line(1, "1.5"), make_csv_line(1, "1.50")
)
PAYMENTS = [
    make_transaction(1, 5),
    make_transaction(2, 5),
    make_transaction(2, 5, "b"),
    make_transaction(90_000, 70, "b"),
]


def make_upload_table(spark, *uploads):
    return UploadTable(make_df(spark, uploads, LANDING_FILES), BUCKET)


@pytest.fixture(scope="module")
def silver(spark):
    return materialize(silver_transactions(make_df(spark, PAYMENTS)))


def test_gate_uploads_persists_decisions_and_audits_each_rejection_once(
    spark, warehouse
):
    contents = [CSV_WITH_DUPLICATES, CSV_WITH_DUPLICATES, "Time,note\n1,x\n"]
    landing = make_upload_table(
        spark, *[make_upload(n, f"landing/{n}.csv", c) for n, c in enumerate(contents)]
    )
    for _ in range(2):
        gate_uploads(landing, warehouse)
    assert warehouse.gate_decisions.read().count() == 3
    duplicate, malformed = warehouse.file_audit.read().orderBy("status").collect()
    assert (
        duplicate.run_id == f"duplicate_{duplicate.batch_id}"
        and duplicate.rejection_reason
    )
    assert duplicate.routed_s3_uri == f"{BUCKET}/reject/duplicates/1.csv"
    assert "Unexpected: [note]" in malformed.error_message


def test_load_bronze_is_idempotent(spark, warehouse):
    empty_etag_upload = make_upload(1, "landing/a.csv", CSV_WITH_DUPLICATES) | {
        "etag": '""'
    }
    landing = make_upload_table(
        spark, empty_etag_upload, make_upload(2, "landing/b.csv", "") | {"etag": ""}
    )
    assert values(load_bronze(landing, warehouse), "action", "rows_after") == [
        ("LOADED", 2)
    ]
    assert values(load_bronze(landing, warehouse), "action", "rows_after") == [
        ("SKIPPED", 2)
    ]
    audit_df = warehouse.file_audit.read()
    assert values(
        audit_df, "status", "source_etag", "file_size_bytes", "content_sha256"
    ) == [
        ("FAILED", None, 0, sha256("")),
        ("RUNNING", None, len(CSV_WITH_DUPLICATES), sha256(CSV_WITH_DUPLICATES)),
        ("SUCCESS", None, len(CSV_WITH_DUPLICATES), sha256(CSV_WITH_DUPLICATES)),
    ]
    [(load_ts, ingestion_date)] = set(
        values(warehouse.bronze.read(), "load_ts", "ingestion_date")
    )
    assert load_ts.astimezone(UTC).date() == ingestion_date


def test_load_bronze_by_name_keeps_one_audit_record_per_file_name(spark, warehouse):
    initial_uploads = [
        make_upload(1, "landing/a.csv", ""),
        make_upload(2, "landing/a.csv", CSV_WITH_DUPLICATES),
        make_upload(3, "landing/b.csv", ""),
    ]
    load_bronze_by_name(make_upload_table(spark, *initial_uploads), warehouse)
    initial_audit_df = warehouse.current_audit.read()
    assert values(
        initial_audit_df,
        "source_file_name",
        "status",
        "bronze_row_count",
        "error_message",
    ) == [
        ("a.csv", "SUCCESS", 1, None),
        ("b.csv", "FAILED", None, "The file is empty."),
    ]
    rerun_df = load_bronze_by_name(
        make_upload_table(
            spark,
            initial_uploads[1],
            make_upload(4, "landing/b.csv", CSV_WITH_DUPLICATES),
        ),
        warehouse,
    )
    assert values(rerun_df, "upload_id", "status") == [(2, "SKIPPED"), (4, "SUCCESS")]
    assert values(warehouse.bronze.read(), "source_file") == ["a.csv", "b.csv"]
    changed_df = warehouse.current_audit.read().exceptAll(initial_audit_df)
    assert values(changed_df, "source_file_name", "status") == [("b.csv", "SUCCESS")]


def test_reconcile_silver_detects_corrupted_rows(spark, silver):
    # These rows are deliberately corrupted.
    valid_df = silver.where("time = 1")
    null_overrides = dict.fromkeys(
        ["transaction_id", "transaction_timestamp", "amount", "fraud_label"],
        F.lit(None),
    )
    invalid_overrides = {"amount": F.lit(-1), "review_priority": F.lit("HIGH")}
    corrupted_df = valid_df.union(valid_df.withColumns(null_overrides)).union(
        valid_df.withColumns(invalid_overrides)
    )
    audit_df = make_df(spark, [make_audit_record(silver_row_count=1)], BATCH_AUDIT)
    [result] = checks.reconcile_silver(corrupted_df, audit_df).collect()
    assert result[2:] == (1, 3, "FAIL", 1, 1, 1, 1, 1, 1, 1)


def test_queue_for_batch_includes_duplicates_from_other_batches(silver):
    assert (
        checks.queue_for_batch(review_queue(silver), silver, "a", "a.csv").count() == 3
    )


def test_upsert_audit_keeps_latest_record_when_older_event_is_replayed(
    spark, warehouse
):
    older = make_load_event(1, "a", "SUCCESS")
    newer = make_load_event(2, "a", "RUNNING")
    for events in ([older], [newer], [older, make_load_event(0, "b", "FAILED")]):
        audit_df = upsert_audit(warehouse, make_df(spark, events, LOAD_EVENTS))
    assert values(audit_df, "run_id", "status") == [("a", "RUNNING"), ("b", "FAILED")]
    assert values(audit.filter_successes(audit_df), "run_id") == []

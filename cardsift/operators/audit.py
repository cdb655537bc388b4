"""Query and build the audit records that track committed loads, pending work and run outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.functions.object_keys import replace_uri_key, destination_uri
from cardsift.operators.ordering import count_smaller_values
from cardsift.schemas import (
    CURRENT_AUDIT,
    LOAD_KEY,
    STORED_BATCH_AUDIT,
    STORED_FILE_AUDIT,
)
from cardsift.skew import is_broadcastable, join_lookup
from cardsift.sources.scratch import materialize
from cardsift.statuses import (
    BRONZE_TARGET,
    DUPLICATE_CONTENT,
    FAILED,
    RUNNING,
    SILVER_TARGET,
    SUCCESS,
)

MAX_ERROR_LENGTH = 4_000
# One initial attempt plus two retries.
MAX_ATTEMPTS = 3


def filter_successes(audit: DataFrame) -> DataFrame:
    """Return the SUCCESS records. A success is final: later records never revoke it."""
    return audit.where(F.col("status") == SUCCESS)


def with_batch_key(audit: DataFrame) -> DataFrame:
    """Rename the file name column of audit records or uploads to ``source_file``, as in data rows."""
    return audit.withColumnRenamed("source_file_name", "source_file")


def committed_rows(bronze: DataFrame, file_audit: DataFrame) -> DataFrame:
    """Return the Bronze rows whose load has a SUCCESS record, excluding incomplete loads."""
    return filter_by_keys(bronze, filter_successes(file_audit).select(*LOAD_KEY))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of the audit-derived ``keys`` on all key columns."""
    key_columns = keys.columns
    if df.isStreaming or is_broadcastable(keys):
        return join_lookup(df, keys, key_columns, "left_semi")
    # The audit grows with its table, but incomplete work is rare. An anti-join broadcasts only
    # the few excluded keys, whereas a semi-join on the rest would shuffle the whole table.
    excluded_keys = (
        df.select(key_columns)
        .distinct()
        .join(keys.distinct(), key_columns, "left_anti")
    )
    return join_lookup(df, materialize(excluded_keys), key_columns, "left_anti")


def import_audit_records(
    records: DataFrame, rows_attempt: int | None = None
) -> DataFrame:
    """Tag external audit records with the ``rows_attempt`` of the warehouse's copy of their rows."""
    return records.withColumn("rows_attempt", F.lit(rows_attempt))


def unloaded_rows(
    df: DataFrame, audit: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the pending rows, whose key has no SUCCESS record yet."""
    return join_lookup(df, filter_successes(audit), key_columns, "left_anti")


def get_latest_audit_counts(
    audit: DataFrame, key_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Return ``count_column`` from each key's last completed success as ``audit_row_count``."""
    latest = F.max(F.struct("completed_ts", count_column))
    return (
        filter_successes(audit)
        .groupBy(*key_columns)
        .agg(latest[count_column].alias("audit_row_count"))
    )


def _build_audit_records(
    df: DataFrame,
    target_schema: StructType,
    status: Column,
    overrides: dict[str, Column],
) -> DataFrame:
    """Add the audit status and timestamps, filling missing ``target_schema`` fields with null."""
    now = F.current_timestamp()
    null_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in target_schema
        if f.name not in df.columns
    }
    start_columns = {} if "started_ts" in df.columns else {"started_ts": now}
    status_columns = {
        "status": status,
        "completed_ts": F.when(~status.isin(RUNNING), now),
    }
    return df.withColumns(null_columns | start_columns | status_columns | overrides)


def build_file_records(
    uploads: DataFrame, status: Column | str, **overrides: Column
) -> DataFrame:
    """Add the file audit columns to inspected uploads."""
    file_metadata = {
        "source_etag": F.nullif(F.col("etag"), F.lit("")),
        "file_size_bytes": F.col("size_bytes"),
        "content_sha256": F.nullif(F.col("content_sha256"), F.lit("")),
        "target_table": F.lit(BRONZE_TARGET),
    }
    return _build_audit_records(
        uploads, STORED_FILE_AUDIT, F.lit(status), file_metadata | overrides
    )


def build_decision_records(decisions: DataFrame) -> DataFrame:
    """Build file audit records for validation decisions, with reason and destination but no counts."""
    outcome = F.col("outcome")
    reason = F.col("reason")
    return build_file_records(
        decisions,
        outcome,
        error_message=F.when(outcome == FAILED, reason),
        rejection_reason=F.when(outcome == DUPLICATE_CONTENT, reason),
        routed_s3_uri=replace_uri_key(
            F.col("source_s3_uri"), F.col("object_key"), F.col("routed_key")
        ),
    )


def build_running_batch_records(loads: DataFrame) -> DataFrame:
    """Build one RUNNING audit record per batch from Bronze loads and their row counts."""
    batches = loads.groupBy(
        "batch_id", F.col("source_file").alias("source_file_name")
    ).agg(
        F.max("source_s3_uri").alias("source_s3_uri"),
        F.max("run_id").alias("run_id"),
        F.sum("bronze_row_count").alias("bronze_row_count"),
    )
    overrides = {"target_table": F.lit(SILVER_TARGET)}
    return _build_audit_records(batches, STORED_BATCH_AUDIT, F.lit(RUNNING), overrides)


def close_records(
    running: DataFrame, status: Column | str, **overrides: Column
) -> DataFrame:
    """Set the final status and completion time on RUNNING records, preserving the start time."""
    status_columns = {"status": F.lit(status), "completed_ts": F.current_timestamp()}
    return running.withColumns(status_columns | overrides)


def truncate_error(message: Column) -> Column:
    """Truncate an error message to the maximum length for audit tables and alerts."""
    return F.left(message, F.lit(MAX_ERROR_LENGTH))


def audit_history(batch_audit: DataFrame) -> DataFrame:
    """Return every Silver attempt with its removed row count, ranked newest first per batch."""
    batch_key = ["batch_id", "source_file_name"]
    with_age = batch_audit.withColumn("age", -F.unix_micros("started_ts"))
    newer_counts = count_smaller_values(
        with_age, batch_key, "age", band=F.floor(F.col("age") / 3_600_000_000)
    )
    return join_lookup(with_age, newer_counts, [*batch_key, "age"]).select(
        *batch_key,
        (F.col("smaller_count") + 1).alias("recency_rank"),
        "status",
        "bronze_row_count",
        "silver_row_count",
        (F.col("bronze_row_count") - F.col("silver_row_count")).alias("rows_removed"),
        "started_ts",
        "completed_ts",
        "error_message",
    )


def get_latest_per_file_name(
    records: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest record per file name by ``order_by``, in the current audit schema."""
    if "event_id" not in records.columns:
        records = records.withColumn("event_id", F.lit(None).cast("long"))
    truncated = records.withColumn(
        "error_message", truncate_error(F.col("error_message"))
    )
    latest = F.max_by(F.struct(*CURRENT_AUDIT.names), F.struct(*order_by)).alias(
        "latest"
    )
    return truncated.groupBy("source_file_name").agg(latest).select("latest.*")


def current_audit(file_audit: DataFrame) -> DataFrame:
    """Return the latest attempt for each file name."""
    return get_latest_per_file_name(file_audit, ["started_ts", "run_id", "status"])


def upsert_records(current: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert one run's final records into the current audit, preferring SUCCESS within the run."""
    updates = get_latest_per_file_name(records, [F.col("status") == SUCCESS, "run_id"])
    return current.join(updates, "source_file_name", "left_anti").unionByName(updates)


def upsert_events(current: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert loader events into the current audit.

    Each row stores the ID of the event that wrote it and is only replaced by a later event, so
    late, duplicate and out-of-order events are safe.
    """
    updates = events.withColumns(
        {
            "started_ts": F.col("event_ts"),
            "completed_ts": F.when(
                F.col("status").isin(SUCCESS, FAILED), F.col("event_ts")
            ),
        }
    )
    return get_latest_per_file_name(
        current.unionByName(updates.select(current.columns)), ["event_id"]
    )


def run_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per loader run; ``outcome`` and destination are null while it may retry."""
    status = F.col("status")
    file_columns = ["source_file_name", "source_s3_uri", "batch_id"]
    runs = (
        events.select("run_id", "event_id", "status", *file_columns)
        .distinct()
        .groupBy("run_id")
        .agg(
            F.max_by(F.struct(*file_columns), "event_id").alias("file"),
            F.bool_or(status == SUCCESS).alias("succeeded"),
            F.count_if(status == FAILED).alias("failure_count"),
        )
    )
    outcome = run_outcome(F.col("succeeded"), F.col("failure_count"))
    return runs.select(
        "run_id",
        "file.*",
        outcome.alias("outcome"),
        "failure_count",
        destination_uri(F.col("file.source_s3_uri"), outcome).alias("routed_s3_uri"),
    )


def run_outcome(succeeded: Column, failure_count: Column) -> Column:
    """Return SUCCESS, FAILED once retries are exhausted, or null for a run still in progress."""
    return F.when(succeeded, SUCCESS).when(failure_count >= MAX_ATTEMPTS, FAILED)

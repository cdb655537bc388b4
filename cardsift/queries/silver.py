"""Queries for the Silver table and its intermediate transformations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators import audit, checks, features, quality, reports, scoring
from cardsift.operators.batch_scope import BatchScope
from cardsift.plans.silver import build_silver
from cardsift.queries import common
from cardsift.schemas import ARRIVAL_COLUMNS, BATCH_KEY, BRONZE, FEATURES, VALIDATION
from cardsift.skew import repartition_small_input

_KEY_COLUMNS = (*BATCH_KEY, "transaction_id")


def _compute_feature(
    spark: SparkSession,
    folder: str,
    feature_fn: Callable[[DataFrame, BatchScope], DataFrame],
) -> DataFrame:
    return scoring.apply_to_valid_batches(common.committed(spark, folder), feature_fn)


def committed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return committed Bronze rows, excluding loads that never succeeded."""
    return common.committed(spark, folder).select(BRONZE.names)


def record_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record hash and transaction ID of every Bronze row, committed or not."""
    hashed_df = quality.add_record_identity(
        repartition_small_input(common.table(spark, folder, "bronze_transactions"))
    )
    return hashed_df.select(*BATCH_KEY, "record_hash", "transaction_id")


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate committed rows within each batch and return them with their copy counts."""
    deduped_df = quality.dedupe_records(
        repartition_small_input(common.committed(spark, folder))
    )
    return deduped_df.select(*_KEY_COLUMNS, *ARRIVAL_COLUMNS, "copy_count")


def validation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation flags, status and reasons for each deduplicated committed row."""
    deduped_df = quality.dedupe_records(
        repartition_small_input(common.committed(spark, folder))
    )
    validated_df = quality.add_validation_status(
        quality.add_validation_flags(deduped_df)
    )
    return validated_df.select(*_KEY_COLUMNS, *VALIDATION.names)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows in a rejects table and return them with their rejection reasons."""
    rejects_table = common.create_scratch_warehouse(spark).rejects
    rejected_df = rejects_table.append(
        quality.rejected_rows(common.committed(spark, folder))
    )
    return rejected_df.select(
        *_KEY_COLUMNS, "time", "amount", "class", *VALIDATION.names
    )


def standardize_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each committed batch's valid, deduplicated rows with Silver column names and types."""
    return common.load_valid_transactions(spark, folder).select(
        *_KEY_COLUMNS, "time", *FEATURES, "amount", "class", "fraud_label"
    )


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's timestamp, date, hour, time of day and business-hours band."""
    time_columns = ["transaction_timestamp", "transaction_date", "transaction_hour"]
    segmented_df = features.time_segments(common.load_dated_transactions(spark, folder))
    return segmented_df.select(*_KEY_COLUMNS, *time_columns, "time_of_day", "time_band")


def amount_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each amount's fixed bucket and its exact percentile within the batch."""
    ranked_df = features.amount_bucket(
        _compute_feature(spark, folder, features.amount_percentile)
    )
    return ranked_df.select(
        *_KEY_COLUMNS, "amount", "amount_bucket", "amount_percentile"
    )


def amount_z_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each amount's z-score within the batch and its outlier flag."""
    flagged_df = features.amount_outlier(
        _compute_feature(spark, folder, features.amount_z_score)
    )
    return flagged_df.select(
        *_KEY_COLUMNS, "amount", "amount_z_score", "amount_outlier_flag"
    )


def previous_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with the timestamp and amount of the previous one in its batch."""
    lagged_df = features.add_event_time(
        _compute_feature(spark, folder, features.add_previous_transaction)
    )
    lag_columns = ["previous_transaction_timestamp", "previous_amount"]
    return lagged_df.select(
        *_KEY_COLUMNS, "transaction_timestamp", "amount", *lag_columns
    )


def rapid_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Flag transactions that repeat the previous transaction's amount within ten seconds."""
    return _compute_feature(spark, folder, features.rapid_repeat).select(
        *_KEY_COLUMNS, "rapid_repeat_flag"
    )


def pattern_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's pattern key, which analysts can use to find matching transactions."""
    return features.add_pattern_key(
        common.load_valid_transactions(spark, folder)
    ).select(*_KEY_COLUMNS, "pattern_key")


def repeated_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each transaction's pattern in its batch over the trailing five minutes."""
    flagged_df = _compute_feature(spark, folder, features.repeated_pattern)
    return flagged_df.select(
        *_KEY_COLUMNS, "pattern_count", "repeated_anonymized_pattern_flag"
    )


def review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's review score, review priority and risk reasons."""
    return common.load_scored_transactions(spark, folder).select(
        *_KEY_COLUMNS, "review_score", "review_priority", "risk_reason"
    )


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver from all committed batches and return the stored table."""
    return common.create_warehouse_with_silver(spark, folder).silver.read()


def read_largest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and read the batch with the most rows, breaking ties by ascending batch key."""
    silver_table = common.create_warehouse_with_silver(spark, folder).silver
    batch_key = (
        silver_table.committed()
        .orderBy(F.desc("silver_row_count"), *BATCH_KEY)
        .select(*BATCH_KEY)
        .first()
    )
    return silver_table.read_batch(*batch_key) if batch_key else silver_table.read()


def silver_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Silver for incomplete batches and return their statuses and row counts."""
    warehouse = common.create_scratch_warehouse(spark)
    warehouse.batch_audit.append(
        audit.import_audit_records(common.table(spark, folder, "batch_audit"))
    )
    audit_df = audit.with_batch_key(
        build_silver(warehouse, common.committed(spark, folder))
    )
    removed_count_columns = ["duplicate_rows_removed", "invalid_rows_removed"]
    return audit_df.select(
        *BATCH_KEY,
        "status",
        "bronze_row_count",
        *removed_count_columns,
        "silver_row_count",
    )


def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver, then reconcile each batch with its audit record and check for invalid rows."""
    silver_df = silver_transform(spark, folder)
    return checks.reconcile_silver(
        silver_df, common.table(spark, folder, "batch_audit")
    )


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all build attempts for each Silver batch, ranked newest first."""
    return audit.audit_history(common.table(spark, folder, "batch_audit"))


def priority_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compare review priorities with historical labels in each batch, by count and amount."""
    return checks.priority_by_label(common.load_scored_transactions(spark, folder))


def top_silver_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 review candidates in each batch."""
    return reports.top_silver_candidates(common.load_scored_transactions(spark, folder))

"""Reconcile landing files against the audit tables to track progress and detect stalled loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators import files
from cardsift.operators.audit import filter_successes
from cardsift.schemas import LOAD_KEY, UPLOAD_KEY
from cardsift.sources.landing import add_upload_metadata
from cardsift.statuses import (
    BRONZE_DONE,
    DUPLICATE_CONTENT,
    FAILED,
    IGNORED,
    NOT_STARTED,
    PASS,
    PENDING,
    RUNNING,
    SILVER_DONE,
    STRANDED,
    SUCCESS,
    UNMOVED,
)

# A load with multiple audit records takes the first matching status in this order.
_STATUS_PRECEDENCE = (SUCCESS, DUPLICATE_CONTENT, FAILED, RUNNING)


def reconcile_landing(
    listing_df: DataFrame,
    seen_df: DataFrame,
    file_audit_df: DataFrame,
    batch_audit_df: DataFrame,
    bucket_uri: str,
    start_after: datetime | None = None,
) -> DataFrame:
    """Return the ``stage`` and ``result`` of every file version in ``listing_df`` or ``seen_df``.

    The result is PENDING if the watcher has yet to pick up the file, or IGNORED if it is too old
    to be picked up. It is STRANDED if it was dispatched but neither reached Silver nor was
    rejected, and UNMOVED if processing finished but it is still in the landing folder.
    """
    listed_keys_df = listing_df.select(
        *UPLOAD_KEY, "modified_ts", F.lit(True).alias("is_listed")
    )
    seen_keys_df = seen_df.select(*UPLOAD_KEY, F.lit(False).alias("is_listed"))
    is_recent = (
        F.lit(True)
        if start_after is None
        else F.col("modified_ts") > F.lit(start_after)
    )
    versions_df = (
        files.landing_files(
            listed_keys_df.unionByName(seen_keys_df, allowMissingColumns=True)
        )
        .groupBy(*UPLOAD_KEY)
        .agg(
            F.bool_or("is_listed").alias("in_landing"),
            F.bool_or(~F.col("is_listed")).alias("is_seen"),
            F.bool_or(is_recent).alias("is_recent"),
        )
    )
    stage = F.coalesce("stage", F.lit(NOT_STARTED))
    result = (
        F.when(
            ~F.col("is_seen"), F.when(F.col("is_recent"), PENDING).otherwise(IGNORED)
        )
        .when(stage.isin(BRONZE_DONE, RUNNING, NOT_STARTED), STRANDED)
        .when(F.col("in_landing"), UNMOVED)
        .otherwise(PASS)
    )
    return (
        add_upload_metadata(versions_df, bucket_uri)
        .join(_get_load_stages(file_audit_df, batch_audit_df), list(LOAD_KEY), "left")
        .select(
            *UPLOAD_KEY,
            "batch_id",
            "in_landing",
            stage.alias("stage"),
            result.alias("result"),
        )
    )


def _get_load_stages(file_audit_df: DataFrame, batch_audit_df: DataFrame) -> DataFrame:
    """Aggregate the audit records into one row per load with its current stage."""
    status_matches = [
        F.when(F.bool_or(F.col("status") == status), status)
        for status in _STATUS_PRECEDENCE
    ]
    loads_df = file_audit_df.groupBy(*LOAD_KEY).agg(
        F.coalesce(*status_matches).alias("status")
    )
    silver_done_df = (
        filter_successes(batch_audit_df)
        .select(*LOAD_KEY)
        .distinct()
        .withColumn("done", F.lit(SILVER_DONE))
    )
    completed_stage = F.when(
        F.col("status") == SUCCESS, F.coalesce("done", F.lit(BRONZE_DONE))
    )
    stage = F.coalesce(completed_stage, "status").alias("stage")
    return loads_df.join(silver_done_df, list(LOAD_KEY), "left").select(
        *LOAD_KEY, stage
    )


def upload_outcomes(decisions_df: DataFrame, file_audit_df: DataFrame) -> DataFrame:
    """Join each upload decision to the status, hash and row count of its latest completed audit.

    ``hash_source`` indicates whether the hash was computed from the file or looked up by ETag.
    """
    join_keys = ["source_s3_uri", "etag"]
    # Versions of a key with the same ETag prefix share a load, so its Bronze count covers them all.
    upload_row_count = F.least("source_row_count", "bronze_row_count")
    audit_record = F.struct(
        "completed_ts",
        "status",
        "content_sha256",
        F.when(F.col("status") == SUCCESS, upload_row_count).alias("bronze_row_count"),
    )
    latest_audit_df = (
        file_audit_df.where(F.col("status") != RUNNING)
        .withColumn("etag", F.coalesce("source_etag", F.lit("")))
        .groupBy(join_keys)
        .agg(F.max(audit_record).alias("last"))
    )
    return decisions_df.join(latest_audit_df, join_keys, "left").select(
        "upload_id",
        "etag",
        "batch_id",
        "last.status",
        "hash_source",
        "last.content_sha256",
        "last.bronze_row_count",
    )

"""Streaming queries. Each runs until it has processed every file in its input table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.audit import committed_rows
from cardsift.queries import common
from cardsift.schemas import UPLOAD_KEY
from cardsift.skew import repartition_small_input
from cardsift.sources.inputs import stream_input
from cardsift.streaming.failures import FailureAlerts
from cardsift.streaming.ingest import ContentDeduplicator, ingest
from cardsift.streaming.transactions import (
    GoldRefresh,
    PatternAlerts,
    RecordDeduplicator,
)


def _read_unordered_stream(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Stream a table in micro-batches of a few files per core, for order-independent jobs."""
    return stream_input(
        spark, folder, table_name, 4 * spark.sparkContext.defaultParallelism
    )


def _read_committed_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream_df = _read_unordered_stream(spark, folder, "bronze_transactions")
    bronze_df = repartition_small_input(
        stream_df, read_from=common.table(spark, folder, "bronze_transactions")
    )
    return committed_rows(bronze_df, common.table(spark, folder, "file_audit"))


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest files through all layers and return each file's status, row counts and destination."""
    warehouse = common.create_scratch_warehouse(spark)
    upload_ids_df = _read_unordered_stream(spark, folder, "landing_files").select(
        "upload_id"
    )
    load_uploads = partial(common.load_uploads, spark, folder)
    history = common.load_history(spark, folder)
    ingest(upload_ids_df, load_uploads, warehouse, history).awaitTermination()
    return warehouse.file_routes.read().drop(*UPLOAD_KEY)


def stream_content_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate files by content and return received, accepted and rejected counts per hash."""
    job = ContentDeduplicator(common.create_scratch_warehouse(spark))
    uploads_df = _read_unordered_stream(spark, folder, "landing_files")
    prior_audit_df = common.table(spark, folder, "file_audit")
    job.start(uploads_df, common.BUCKET_URI, prior_audit_df).awaitTermination()
    return job.tally()


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh Gold as Bronze rows arrive and return the stored daily summary."""
    warehouse = common.create_scratch_warehouse(spark)
    GoldRefresh(warehouse).run(_read_committed_stream(spark, folder))
    return warehouse.gold.daily_summary.read()


def stream_dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream and return each valid transaction exactly once."""
    job = RecordDeduplicator(common.create_scratch_warehouse(spark))
    job.start(_read_committed_stream(spark, folder)).awaitTermination()
    return job.read()


def stream_pattern_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each repeated-pattern transaction in the stream and return the alerts."""
    job = PatternAlerts(common.create_scratch_warehouse(spark))
    job.start(_read_committed_stream(spark, folder)).awaitTermination()
    return job.read()


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Consume load events and return an alert for each permanently failed run."""
    job = FailureAlerts(common.create_scratch_warehouse(spark))
    job.start(_read_unordered_stream(spark, folder, "load_events")).awaitTermination()
    return job.read()

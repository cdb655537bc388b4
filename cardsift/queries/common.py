"""Shared input loaders and warehouse setup for queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import audit, features, gold, quality, scoring
from cardsift.plans.gate import IngestionHistory
from cardsift.plans.silver import build_silver
from cardsift.schemas import BATCH_KEY
from cardsift.session import apply_default_conf
from cardsift.sources.inputs import read_input
from cardsift.sources.landing import UploadTable
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.warehouse import Warehouse

# The bucket that ``landing_files`` lists, and the time at which monitoring of it started.
BUCKET_URI = "s3://intake.example"
WATCH_START_TS = datetime(2026, 8, 3, tzinfo=UTC)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the library's default session config and read an input table."""
    return read_input(apply_default_conf(spark), folder, name)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def load_uploads(spark: SparkSession, folder: str) -> UploadTable:
    """Load the uploaded files as a landing source."""
    return UploadTable(table(spark, folder, "landing_files"), BUCKET_URI)


def load_history(spark: SparkSession, folder: str) -> IngestionHistory:
    """Load the history of previously seen and ingested files."""
    seen_files, file_audit = (
        table(spark, folder, name) for name in ("seen_files", "file_audit")
    )
    return IngestionHistory(seen_files, file_audit, WATCH_START_TS)


def committed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze rows from successful loads."""
    bronze = table(spark, folder, "bronze_transactions")
    return audit.committed_rows(bronze, table(spark, folder, "file_audit"))


def create_warehouse_with_silver(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse and build Silver from all committed batches."""
    warehouse = create_scratch_warehouse(spark)
    build_silver(warehouse, committed(spark, folder))
    return warehouse


def load_valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid transactions, deduplicated within each batch."""
    return quality.standardize_valid(committed(spark, folder))


def load_dated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``load_valid_transactions`` with timestamp, date and hour columns added."""
    return features.add_event_time(load_valid_transactions(spark, folder))


def load_dated_with_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Load dated transactions without the cost of deduplication, which min and max don't need."""
    return features.add_event_time(
        quality.valid_rows_with_duplicates(committed(spark, folder))
    )


def distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid transactions, deduplicated across all batches."""
    return quality.standardize_valid(committed(spark, folder), by=())


def load_scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid transactions with their features and scores."""
    return scoring.scored_transactions(committed(spark, folder))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the base aggregates that the Gold summaries roll up."""
    return gold.gold_totals(load_scored_transactions(spark, folder))


def load_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review queue from the scored transactions."""
    return gold.review_queue(load_scored_transactions(spark, folder))


def load_review_queue_with_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review queue with the batch key, the final tiebreaker in the review order."""
    return gold.review_queue(load_scored_transactions(spark, folder), keep=BATCH_KEY)

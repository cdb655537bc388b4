"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas
from cardsift.sources.filesystem import escape_glob

INPUT_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "seen_files": schemas.SEEN_FILES,
    "bronze_transactions": schemas.BRONZE,
    "file_audit": schemas.FILE_AUDIT,
    "batch_audit": schemas.BATCH_AUDIT,
    "load_events": schemas.LOAD_EVENTS,
    "queue_filters": schemas.QUEUE_FILTERS,
    "report_requests": schemas.REPORT_REQUESTS,
    "analyst_questions": schemas.ANALYST_QUESTIONS,
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Streaming sources reject a single-file path, so use a glob, which can match a file or a folder.
    return reader.parquet(f"{escape_glob(folder)}/{{{name}.parquet}}")


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Read an object store's Parquet inventory report using the upload notification schema."""
    return spark.read.schema(schemas.UPLOAD_NOTIFICATIONS).parquet(escape_glob(folder))


def stream_upload_notifications(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream an object store's upload notifications from a folder of Parquet files."""
    reader = spark.readStream.schema(schemas.UPLOAD_NOTIFICATIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(escape_glob(folder))

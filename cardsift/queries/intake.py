"""Queries for landing file validation and Bronze ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.object_keys import is_file
from cardsift.operators import audit, checks, files, progress
from cardsift.operators.ordering import number_rows
from cardsift.plans import bronze, gate, loader_reports
from cardsift.plans.landing import process_landing
from cardsift.plans.quarantine import quarantine_uploads
from cardsift.queries import common
from cardsift.sources.landing import UploadTable


def _inspect_landing_files(landing: UploadTable) -> DataFrame:
    return landing.inspect_all().where(is_file(F.col("object_key")))


def _read_source_rows(landing: UploadTable, *upload_columns: str) -> DataFrame:
    valid_files = files.check_file_schemas(_inspect_landing_files(landing)).where(
        files.is_well_formed()
    )
    return files.read_landing_csv(
        landing, valid_files.select(*upload_columns, "content")
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """List unprocessed landing files with their batch IDs, numbered oldest first."""
    listing = common.load_uploads(spark, folder).listing()
    seen_files = common.table(spark, folder, "seen_files")
    columns = ["object_key", "etag", "modified_ts", "source_file_name", "batch_id"]
    pending = files.pending_files(listing, seen_files, common.WATCH_START_TS).select(
        "upload_id", *columns
    )
    numbered = number_rows(pending, files.OLDEST_FIRST, "queue_position")
    return numbered.select("upload_id", "queue_position", *columns)


def check_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded file's header and report missing and unexpected columns."""
    checked = files.check_file_schemas(
        _inspect_landing_files(common.load_uploads(spark, folder))
    )
    return checked.select(
        "upload_id",
        "missing_columns",
        "unexpected_columns",
        "data_line_count",
        "verdict",
    )


def read_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed files into one typed row per data line. Invalid values become null."""
    return _read_source_rows(common.load_uploads(spark, folder), "upload_id")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each well-formed file's control totals for reconciliation with the sender's."""
    return files.file_manifest(
        _read_source_rows(common.load_uploads(spark, folder), "upload_id", "object_key")
    )


def known_etag_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content hash for each ETag already loaded into Bronze."""
    return files.known_etag_hashes(common.table(spark, folder, "file_audit"))


def flag_processed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Flag landing files whose file name has already been loaded."""
    uploads = files.landing_files(common.load_uploads(spark, folder).listing())
    flagged = files.flag_processed_names(
        uploads, common.table(spark, folder, "file_audit")
    )
    return flagged.select("upload_id", "source_file_name", "is_processed")


def flag_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's content hash and whether its ETag or content is already in Bronze."""
    inspected = _inspect_landing_files(common.load_uploads(spark, folder))
    flagged = files.flag_duplicate_files(
        inspected, common.table(spark, folder, "file_audit")
    )
    return flagged.select(
        "upload_id", "content_sha256", "known_sha256", "matched_by", "is_duplicate"
    )


def landing_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each pending file as accepted, rejected as a duplicate or rejected as malformed."""
    landing = common.load_uploads(spark, folder)
    history = common.load_history(spark, folder)
    decisions = gate.gate_uploads(
        landing, common.create_scratch_warehouse(spark), history
    )
    return decisions.select(
        "upload_id", "source_file_name", "batch_id", "run_id", "outcome", "routed_key"
    )


def gate_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending files and bytes by outcome and hash source (download or ETag lookup)."""
    landing = common.load_uploads(spark, folder)
    history = common.load_history(spark, folder)
    decisions = gate.gate_uploads(
        landing, common.create_scratch_warehouse(spark), history
    )
    return decisions.groupBy("hash_source", "outcome").agg(
        F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report ingestion progress for each listed or seen file, flagging stuck or unmoved files."""
    audit_tables = [
        common.table(spark, folder, name)
        for name in ("seen_files", "file_audit", "batch_audit")
    ]
    listing = common.load_uploads(spark, folder).listing()
    return progress.reconcile_landing(
        listing, *audit_tables, common.BUCKET_URI, common.WATCH_START_TS
    )


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed files and lines, and return the quarantined records."""
    return quarantine_uploads(
        common.load_uploads(spark, folder), common.create_scratch_warehouse(spark)
    )


def landing_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Process pending files through every layer and return the stored daily summary."""
    warehouse = common.create_scratch_warehouse(spark)
    process_landing(
        common.load_uploads(spark, folder),
        warehouse,
        common.load_history(spark, folder),
    )
    return warehouse.gold.daily_summary.read()


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every well-formed landing file into an empty Bronze table and return the table."""
    warehouse = common.create_scratch_warehouse(spark)
    bronze.load_bronze(common.load_uploads(spark, folder), warehouse)
    return warehouse.bronze.read()


def bronze_load_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Load each new file name once, dropping duplicate rows, and return each upload's status."""
    warehouse = common.create_scratch_warehouse(spark)
    prior_audit = warehouse.file_audit.append(
        audit.import_audit_records(common.table(spark, folder, "file_audit"))
    )
    warehouse.current_audit.replace(audit.current_audit(prior_audit))
    return bronze.load_bronze_by_name(common.load_uploads(spark, folder), warehouse)


def bronze_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume ingestion on a copy of the Bronze and audit tables, and return each load's action."""
    warehouse = common.create_scratch_warehouse(spark)
    warehouse.bronze.append(common.table(spark, folder, "bronze_transactions"))
    prior_audit = common.table(spark, folder, "file_audit")
    warehouse.file_audit.append(
        audit.import_audit_records(prior_audit, warehouse.bronze.last_attempt())
    )
    return bronze.load_bronze(common.load_uploads(spark, folder), warehouse)


def bronze_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each Bronze load against the file audit, reporting PASS, FAIL or UNCOMMITTED."""
    bronze_rows = common.table(spark, folder, "bronze_transactions")
    return checks.reconcile_bronze(
        bronze_rows, common.table(spark, folder, "file_audit")
    )


def current_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest load attempt for each file name."""
    return audit.current_audit(common.table(spark, folder, "file_audit")).drop(
        "event_id"
    )


def audit_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert loader events and return the current audit row for each file name."""
    warehouse = common.create_scratch_warehouse(spark)
    warehouse.current_audit.replace(
        audit.current_audit(common.table(spark, folder, "file_audit"))
    )
    events = common.table(spark, folder, "load_events")
    return loader_reports.upsert_audit(warehouse, events).drop("event_id")


def route_finished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive or reject destination for each loader run in a terminal state."""
    events = common.table(spark, folder, "load_events")
    return loader_reports.route_runs(common.create_scratch_warehouse(spark), events)

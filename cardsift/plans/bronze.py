"""CSV ingestion into Bronze. A load is committed only once its SUCCESS audit record is written."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import coalesce_zero
from cardsift.functions.object_keys import routed_key
from cardsift.operators import audit, files, quality
from cardsift.operators.checks import count_rows_by_key
from cardsift.plans.gate import audit_rejections
from cardsift.plans.steps import FILES_PER_STEP, iter_chunks, audit_on_failure
from cardsift.schemas import LOAD_KEY, LONG, STRING, UPLOAD_KEY, schema
from cardsift.session import tune_small_file_reads
from cardsift.sources.frames import create_scratch_table
from cardsift.sources.landing import LandingSource
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import ACCEPTED, FAILED, RUNNING, SKIPPED, SUCCESS

_LOAD_INPUT_COLUMNS = (
    "upload_id",
    "content_uri",
    "repeated_headers",
    "source_file_name",
    "run_id",
    *LOAD_KEY,
)
_NAME_STATUS_SCHEMA = schema(
    ("upload_id", LONG),
    ("source_file_name status", STRING),
    ("source_row_count bronze_row_count", LONG),
)
_INCOMPLETE_LOAD_ERROR = (
    "The file changed, vanished or became unreadable while it was being loaded."
)


def load_files(
    landing: LandingSource, warehouse: Warehouse, uploads: DataFrame
) -> None:
    """Load and commit the given well-formed uploads, skipping any that are already committed."""
    pending = audit.unloaded_rows(uploads, warehouse.file_audit.read(), LOAD_KEY)
    for chunk in iter_chunks(pending, LOAD_KEY):
        with scratch_scope(warehouse.spark):
            warehouse.file_audit.append(_write_bronze_rows(landing, warehouse, chunk))


def _write_bronze_rows(
    landing: LandingSource,
    warehouse: Warehouse,
    uploads: DataFrame,
    drop_copies: bool = False,
) -> DataFrame:
    """Write uploads to Bronze, and return the audit records that commit or fail each load.

    The write supersedes any rows left by an interrupted run. ``drop_copies`` deduplicates rows
    within each file. Otherwise every line is kept, and a load fails if it has fewer rows than data
    lines. A load also fails if the file has changed since it was inspected.
    """
    start_records = audit.build_file_records(
        uploads, RUNNING, source_row_count=F.col("data_line_count")
    )
    running = warehouse.file_audit.append(start_records)
    attempt = warehouse.bronze.last_attempt() + 1
    with audit_on_failure(warehouse.file_audit, running):
        df = files.read_landing_csv(landing, uploads.select(*_LOAD_INPUT_COLUMNS))
        if drop_copies:
            df = quality.distinct_source_rows(df)
        with tune_small_file_reads(df.sparkSession):
            written = warehouse.bronze.append(files.add_lineage(df), attempt)

    changed = landing.changed(uploads).select(*LOAD_KEY)
    counts = count_rows_by_key(written, LOAD_KEY, "row_count").join(
        changed, list(LOAD_KEY), "left_anti"
    )
    is_complete = coalesce_zero("row_count") >= (
        1 if drop_copies else F.col("source_row_count")
    )
    return audit.close_records(
        running.join(counts, list(LOAD_KEY), "left"),
        F.when(is_complete, SUCCESS).otherwise(FAILED),
        rows_attempt=F.lit(attempt),
        bronze_row_count=F.col("row_count"),
        error_message=F.when(~is_complete, _INCOMPLETE_LOAD_ERROR),
    )


def _stored_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Return the row count of each load's latest attempt, whether or not it was committed."""
    attempts = count_rows_by_key(
        warehouse.bronze.scan(), [*LOAD_KEY, "attempt"], count_column
    )
    return attempts.groupBy(*LOAD_KEY).agg(
        F.max_by(count_column, "attempt").alias(count_column)
    )


def _iter_file_chunks(
    landing: LandingSource, files_per_step: int
) -> Iterator[DataFrame]:
    return iter_chunks(
        files.landing_files(landing.listing()), files.OLDEST_FIRST, files_per_step
    )


def _inspect_and_validate(landing: LandingSource, uploads: DataFrame) -> DataFrame:
    return materialize(files.check_file_schemas(landing.inspect(uploads)))


def _mark_as_failed(malformed: DataFrame) -> DataFrame:
    failed = F.lit(FAILED)
    destination = routed_key(F.col("object_key"), failed)
    return files.keep_earliest_per_key(malformed, UPLOAD_KEY).withColumns(
        {"outcome": failed, "reason": files.schema_error(), "routed_key": destination}
    )


def load_bronze(
    landing: LandingSource, warehouse: Warehouse, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Load each well-formed landing file once per URI and batch, without deduplicating by content.

    Returns one row per incoming or previously stored load, with its row counts before and after
    and the action taken: LOADED, REPLACED, SKIPPED (already committed) or UNTOUCHED.
    """
    counts_before = _stored_counts(warehouse, "rows_before")
    audit_before = warehouse.file_audit.read()
    incoming_loads = create_scratch_table(warehouse.spark, schema((LOAD_KEY, STRING)))
    for uploads in _iter_file_chunks(landing, files_per_step):
        with scratch_scope(warehouse.spark):
            validated = _inspect_and_validate(landing, uploads)
            well_formed = files.keep_earliest_per_key(
                validated.where(files.is_well_formed()), LOAD_KEY
            )
            audit_rejections(
                warehouse, _mark_as_failed(validated.where(~files.is_well_formed()))
            )
            load_files(landing, warehouse, well_formed)
            incoming_loads.append(well_formed)

    committed = audit.filter_successes(audit_before).select(
        *LOAD_KEY, F.lit(True).alias("committed")
    )
    action = (
        F.when(F.col("offered").isNull(), "UNTOUCHED")
        .when(F.col("committed"), SKIPPED)
        .when(F.col("rows_before") > 0, "REPLACED")
        .otherwise("LOADED")
    )
    return (
        incoming_loads.read()
        .distinct()
        .withColumn("offered", F.lit(True))
        .join(committed.distinct(), list(LOAD_KEY), "left")
        .join(counts_before, list(LOAD_KEY), "full")
        .join(_stored_counts(warehouse, "rows_after"), list(LOAD_KEY), "left")
        .fillna(0, ["rows_before", "rows_after"])
        .select(*LOAD_KEY, action.alias("action"), "rows_before", "rows_after")
    )


def load_bronze_by_name(
    landing: LandingSource, warehouse: Warehouse, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Load each file name once, regardless of content, and deduplicate rows within each file.

    Intended for sources that name every file uniquely. Returns each upload's status and row counts.
    """
    statuses = create_scratch_table(warehouse.spark, _NAME_STATUS_SCHEMA)
    for uploads in _iter_file_chunks(landing, files_per_step):
        with scratch_scope(warehouse.spark):
            statuses.append(_load_new_names(landing, warehouse, uploads))
    return statuses.read()


def _load_new_names(
    landing: LandingSource, warehouse: Warehouse, uploads: DataFrame
) -> DataFrame:
    flagged = files.flag_processed_names(
        _inspect_and_validate(landing, uploads), warehouse.file_audit.read()
    )
    decisions = materialize(files.classify_by_name(flagged))
    outcome = F.col("outcome")
    failures = _mark_as_failed(decisions.where(outcome == FAILED))
    audit_rejections(warehouse, failures)
    end_records = _write_bronze_rows(
        landing, warehouse, decisions.where(outcome == ACCEPTED), drop_copies=True
    )

    # Commit last: a rerun skips committed names, so it would never add them to the current audit.
    records = end_records.unionByName(
        audit.build_decision_records(failures), allowMissingColumns=True
    )
    warehouse.current_audit.replace(
        audit.upsert_records(warehouse.current_audit.read(), records)
    )
    load_results = warehouse.file_audit.append(end_records).withColumn(
        "outcome", F.lit(ACCEPTED)
    )
    return decisions.join(load_results, ["source_file_name", "outcome"], "left").select(
        "upload_id",
        "source_file_name",
        F.coalesce("status", "outcome").alias("status"),
        "source_row_count",
        "bronze_row_count",
    )

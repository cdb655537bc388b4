"""Quarantine malformed uploads and lines in raw form, since Bronze stores only nulls for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import coalesce_zero
from cardsift.operators import audit, files
from cardsift.operators.checks import count_rows_by_key
from cardsift.operators.quarantine import bronze_rejects
from cardsift.plans.steps import FILES_PER_STEP, iter_chunks
from cardsift.sources.landing import LandingSource
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import SUCCESS


def quarantine_uploads(
    landing: LandingSource, warehouse: Warehouse, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Quarantine rejects from unchecked landing files and return the full quarantine table.

    Duplicate files are checked like any other. Each upload gets an audit record with its reject
    count, which also commits those rejects: reruns skip audited files, and uncommitted rows from
    an interrupted run are ignored.
    """
    uploads = files.keep_earliest_per_key(
        files.landing_files(landing.listing()), ("upload_id",)
    )
    pending = audit.unloaded_rows(
        uploads, warehouse.quarantine_audit.read(), ["upload_id"]
    )
    for chunk in iter_chunks(pending, files.OLDEST_FIRST, files_per_step):
        with scratch_scope(warehouse.spark):
            _quarantine_chunk(landing, warehouse, chunk)
    return warehouse.quarantine.read()


def _quarantine_chunk(
    landing: LandingSource, warehouse: Warehouse, uploads: DataFrame
) -> None:
    """Quarantine a chunk. Files modified mid-run aren't audited, so their rows stay uncommitted."""
    checked = materialize(files.check_file_schemas(landing.inspect(uploads)))
    attempt = warehouse.quarantine.last_attempt() + 1
    rejects = warehouse.quarantine.append(bronze_rejects(landing, checked), attempt)
    unchanged = checked.join(landing.changed(checked), "upload_id", "left_anti")
    with_counts = unchanged.join(
        count_rows_by_key(rejects, ["upload_id"], "rejects"), "upload_id", "left"
    )
    audit_columns = {
        "reject_count": coalesce_zero("rejects"),
        "rows_attempt": F.lit(attempt),
    }
    warehouse.quarantine_audit.append(
        audit.close_records(with_counts, SUCCESS, **audit_columns)
    )

"""Ingestion gate: accept or reject each new upload once, and persist the decision.

Classification has two stages. Uploads with a known ETag are marked as duplicates from metadata
alone; only the remaining uploads are read, hashed and validated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators import audit, files
from cardsift.plans.steps import FILES_PER_STEP, iter_chunks
from cardsift.schemas import FILE_AUDIT, FINGERPRINTS, SEEN_FILES, UPLOAD_KEY
from cardsift.skew import join_lookup
from cardsift.sources.frames import create_scratch_table
from cardsift.sources.landing import LandingSource
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.tables import empty
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import ACCEPTED, FROM_BYTES, SUCCESS


@dataclass(frozen=True)
class IngestionHistory:
    """Ingestion state from before this warehouse took over the landing folder.

    Uploads in ``seen_files`` or not modified after ``start_after`` are skipped. Content that
    ``file_audit`` shows as loaded is rejected as a duplicate.
    """

    seen_files: DataFrame
    file_audit: DataFrame
    start_after: datetime | None = None

    @classmethod
    def blank(
        cls, spark: SparkSession, start_after: datetime | None = None
    ) -> IngestionHistory:
        """Return an empty history, for a landing folder with no previous loads."""
        return cls(empty(spark, SEEN_FILES), empty(spark, FILE_AUDIT), start_after)


def get_unrouted_decisions(warehouse: Warehouse) -> DataFrame:
    """Return the decisions for uploads not yet routed to their final destination."""
    routed = warehouse.file_routes.read()
    return warehouse.gate_decisions.read().join(routed, list(UPLOAD_KEY), "left_anti")


def iter_pending_chunks(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory,
    files_per_step: int,
) -> Iterator[DataFrame]:
    """Iterate over chunks of uploads with an unseen (key, ETag) pair, oldest first."""
    seen = seen_uploads(warehouse, history)
    pending = files.pending_files(landing.listing(), seen, history.start_after)
    return iter_chunks(pending, files.OLDEST_FIRST, files_per_step)


def seen_uploads(warehouse: Warehouse, history: IngestionHistory) -> DataFrame:
    """Return the key and ETag of every upload already classified or listed in ``history``."""
    return (
        warehouse.gate_decisions.read()
        .select(*UPLOAD_KEY)
        .union(history.seen_files.select(*UPLOAD_KEY))
    )


def classify_uploads(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory,
    pending: DataFrame,
) -> None:
    """Classify the pending uploads and persist the decisions.

    The same write marks each upload as seen, so an interrupted run can't lose or repeat a decision.
    """
    prior_audit = history.file_audit.select(FILE_AUDIT.names)
    projected_audit = _projected_file_audit(warehouse)
    loaded_contents = files.loaded_contents(prior_audit.union(projected_audit))

    def inspect_uploads(uploads: DataFrame) -> DataFrame:
        validated = materialize(files.check_file_schemas(landing.inspect(uploads)))
        dedup_columns = {"is_duplicate": F.lit(False), "hash_source": F.lit(FROM_BYTES)}
        return files.flag_accepted_contents(
            validated.withColumns(dedup_columns), loaded_contents
        )

    known_etags = files.known_etag_hashes(
        prior_audit.union(projected_audit) if landing.trusts_etags else prior_audit
    )
    unmatched = join_lookup(pending, known_etags, "etag", "left_anti")
    flagged = (
        _inspect_once_per_etag(unmatched, inspect_uploads)
        if landing.trusts_etags
        else inspect_uploads(unmatched)
    )
    flagged = flagged.unionByName(
        files.find_duplicates_by_etag(pending, known_etags), allowMissingColumns=True
    )
    warehouse.gate_decisions.append(files.classify_by_content(flagged))


def _inspect_once_per_etag(
    uploads: DataFrame, inspect_uploads: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Flag uploads as if each ETag became known as soon as a file with that ETag is accepted.

    Initially only the oldest upload per ETag is inspected, and the rest are assumed to be
    duplicates. If the oldest is rejected, the rest are inspected too. Each iteration resolves at
    least the oldest unresolved upload, and nearly always all of them.
    """
    uploads = materialize(uploads)

    def find_duplicates(originals: DataFrame) -> DataFrame:
        return materialize(
            files.find_duplicates_by_etag(uploads, files.first_etag_hashes(originals))
        )

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, "upload_id", "left_anti")

    duplicates = find_duplicates(uploads.withColumn("content_sha256", F.lit("")))
    uninspected = duplicates.select(uploads.columns)
    flagged = inspect_uploads(anti_join(uploads, uninspected))
    converged = duplicates.isEmpty()
    while not converged:
        prev_duplicates = duplicates
        duplicates = find_duplicates(
            materialize(
                files.select_new_content_uploads(anti_join(flagged, prev_duplicates))
            )
        )
        converged = (
            anti_join(prev_duplicates, duplicates)
            .union(anti_join(duplicates, prev_duplicates))
            .isEmpty()
        )
        to_inspect = anti_join(uninspected, duplicates)
        if not (converged or to_inspect.isEmpty()):
            flagged = flagged.unionByName(inspect_uploads(to_inspect))
            uninspected = materialize(anti_join(uninspected, to_inspect))
    return anti_join(flagged, duplicates).unionByName(
        duplicates, allowMissingColumns=True
    )


def fingerprint_files(
    landing: LandingSource, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Return each landing file's size, SHA-256, data line count and header validation result.

    No gate decisions are recorded.
    """
    uploads = files.landing_files(landing.listing())
    fingerprints = create_scratch_table(uploads.sparkSession, FINGERPRINTS)
    for chunk in iter_chunks(uploads, files.OLDEST_FIRST, files_per_step):
        with scratch_scope(uploads.sparkSession):
            fingerprints.append(files.check_file_schemas(landing.inspect(chunk)))
    return fingerprints.read()


def gate_uploads(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory | None = None,
) -> DataFrame:
    """Classify all pending uploads, audit the rejections, and return all unrouted decisions."""
    history = history or IngestionHistory.blank(warehouse.spark)
    for pending in iter_pending_chunks(landing, warehouse, history, FILES_PER_STEP):
        classify_uploads(landing, warehouse, history, pending)
    decisions = get_unrouted_decisions(warehouse)
    audit_rejections(warehouse, decisions.where(F.col("outcome") != ACCEPTED))
    return decisions


def _projected_file_audit(warehouse: Warehouse) -> DataFrame:
    """Return the file audit plus the SUCCESS records expected for accepted, unrouted uploads."""
    in_progress = get_unrouted_decisions(warehouse).where(F.col("outcome") == ACCEPTED)
    expected = audit.build_file_records(in_progress, SUCCESS).select(FILE_AUDIT.names)
    return warehouse.file_audit.read().select(FILE_AUDIT.names).union(expected)


def audit_rejections(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Append a file audit record for each rejected upload that doesn't already have one."""
    join_keys = ["source_s3_uri", "source_etag", "status"]
    records = audit.build_decision_records(rejected).alias("new")
    join_conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in join_keys
    ]
    existing = warehouse.file_audit.read().select(join_keys).distinct().alias("old")
    missing = records.join(existing, join_conditions, "left_anti")
    if not missing.isEmpty():
        warehouse.file_audit.append(missing)

"""Streaming file ingestion through all layers, and standalone deduplication by file content."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.operators import audit, files
from cardsift.plans.gate import IngestionHistory
from cardsift.plans.landing import load_pending, process_landing
from cardsift.plans.steps import FILES_PER_STEP
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import UPLOAD_AUDIT
from cardsift.sources.landing import LandingSource, UploadTable
from cardsift.sources.landing_folder import LandingFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import ACCEPTED, DUPLICATE_CONTENT
from cardsift.streaming.runner import start_stream


def ingest(
    trigger_df: DataFrame,
    open_landing: Callable[[], LandingSource],
    warehouse: Warehouse,
    history: IngestionHistory | None = None,
    files_per_step: int = FILES_PER_STEP,
    poll_seconds: int | None = None,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> StreamingQuery:
    """On each ``trigger_df`` micro-batch, process pending uploads through all layers exactly once.

    A micro-batch only acts as a trigger. The pending uploads and their order are derived from the
    full listing and the stored decisions, so micro-batch size and order do not affect the result.
    """

    def handle_micro_batch(*_: object) -> None:
        process_landing(open_landing(), warehouse, history, rules, files_per_step)

    return start_stream(
        trigger_df, handle_micro_batch, warehouse.checkpoint("ingest"), poll_seconds
    )


def ingest_folder(
    landing_folder: str,
    warehouse: Warehouse,
    history: IngestionHistory | None = None,
    files_per_step: int = FILES_PER_STEP,
    poll_seconds: int | None = None,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
    inventory: DataFrame | None = None,
    bronze_only: bool = False,
) -> StreamingQuery:
    """Watch a folder and ingest new CSV files through all layers, or into Bronze only.

    ``inventory`` is a stream of upload notifications with the columns that ``LandingFolder``
    describes. If given, the folder is never listed and the job runs only when notifications arrive.
    Notifications may be duplicated. Each micro-batch is processed oldest first, so for an ordered
    feed, micro-batch size does not affect the result. A notified file that is missing is audited as
    FAILED.

    Without ``inventory``, the folder is listed on every trigger. Spark's built-in file source is
    unsuitable because it skips old, empty, hidden and overwritten files.
    """
    spark = warehouse.spark
    job = load_pending if bronze_only else partial(process_landing, rules=rules)

    def handle_trigger(*_: object) -> None:
        job(
            LandingFolder(spark, landing_folder),
            warehouse,
            history,
            files_per_step=files_per_step,
        )

    def handle_notifications(notifications_df: DataFrame, _: int) -> None:
        landing = LandingFolder(
            spark, landing_folder, notifications_df, audits_missing=True
        )
        job(landing, warehouse, history, files_per_step=files_per_step)

    if inventory is not None:
        return start_stream(
            inventory, handle_notifications, warehouse.checkpoint("feed"), poll_seconds
        )
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(
        trigger_df, handle_trigger, warehouse.checkpoint("ingest"), poll_seconds
    )


class ContentDeduplicator:
    """Deduplicates well-formed files by content, using its ``audit`` table as state."""

    def __init__(self, warehouse: Warehouse):
        self.audit = warehouse.log("upload_audit", UPLOAD_AUDIT)
        self._checkpoint = warehouse.checkpoint("content_dedupe")

    def start(
        self,
        uploads_df: DataFrame,
        bucket_uri: str,
        prior_audit_df: DataFrame,
        poll_seconds: int | None = None,
    ) -> StreamingQuery:
        """Write one record per upload: ACCEPTED, or DUPLICATE_CONTENT with its destination."""

        def handle_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
            audit_df = self.audit.read()
            accepted_df = audit_df.where(audit_df.status == ACCEPTED)
            new_df = materialize(
                micro_batch_df.join(audit_df, "upload_id", "left_anti")
            )
            flagged_df = files.flag_duplicate_files(new_df, prior_audit_df)
            flagged_df = files.flag_accepted_contents(flagged_df, accepted_df)
            self.audit.append(
                audit.build_decision_records(files.classify_by_content(flagged_df))
            )

        inspected_df = files.landing_files(
            UploadTable(uploads_df, bucket_uri).inspect_all()
        )
        valid_df = files.check_file_schemas(inspected_df).where(files.is_well_formed())
        return start_stream(
            valid_df.drop("content"), handle_micro_batch, self._checkpoint, poll_seconds
        )

    def tally(self) -> DataFrame:
        """Return the upload, accepted and duplicate counts per content hash."""
        return (
            self.audit.read()
            .groupBy("content_sha256")
            .agg(
                F.count("*").alias("upload_count"),
                F.count_if(F.col("status") == ACCEPTED).alias("accepted_count"),
                F.count_if(F.col("status") == DUPLICATE_CONTENT).alias(
                    "duplicate_count"
                ),
            )
        )

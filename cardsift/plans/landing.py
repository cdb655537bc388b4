"""Restartable end-to-end pipeline from new landing files to refreshed Gold tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.audit import with_batch_key, unloaded_rows
from cardsift.operators.files import route_files
from cardsift.plans import gate
from cardsift.plans.bronze import load_files
from cardsift.plans.gate import IngestionHistory
from cardsift.plans.gold import merge_gold
from cardsift.plans.publish import ServingMismatchError, publish_pending
from cardsift.plans.silver import build_due_batches
from cardsift.plans.steps import FILES_PER_STEP
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import LOAD_KEY
from cardsift.sources.landing import LandingSource
from cardsift.sources.landing_folder import LandingFolder
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import ACCEPTED, FAILED


def process_landing(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory | None = None,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
    files_per_step: int = FILES_PER_STEP,
) -> None:
    """Process new uploads through the ingestion gate, Bronze, Silver, the serving table and Gold.

    Uploads are processed oldest first in chunks of ``files_per_step``; the chunk size doesn't
    affect the result. Each layer derives its pending work from the stored tables, and an upload
    stays unrouted until the final step, so the run can be interrupted and restarted at any point.
    """
    process_unrouted = partial(_finish_unrouted_uploads, landing, warehouse, rules)
    _for_each_chunk(landing, warehouse, history, files_per_step, process_unrouted)


def load_pending(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> None:
    """Process new uploads like ``process_landing``, but stop after Bronze.

    Rejected and failed uploads are routed. Loaded uploads stay unrouted until ``process_landing``
    has run them through the downstream layers.
    """

    def process_unrouted() -> None:
        decisions = _load_unrouted_uploads(landing, warehouse)
        is_accepted = F.col("outcome") == ACCEPTED
        audit_records = warehouse.file_audit.read()
        failed = unloaded_rows(decisions.where(is_accepted), audit_records, LOAD_KEY)
        if not (
            to_route := decisions.where(~is_accepted).unionByName(failed)
        ).isEmpty():
            warehouse.file_routes.append(
                route_files(to_route, warehouse.serving.committed())
            )

    _for_each_chunk(landing, warehouse, history, files_per_step, process_unrouted)


def process_folder(
    spark: SparkSession,
    landing_folder: str,
    warehouse_root: str,
    history: IngestionHistory | None = None,
    inventory: DataFrame | None = None,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> Warehouse:
    """Run ``process_landing`` on a folder of CSV files, writing to ``warehouse_root``."""
    warehouse = Warehouse(spark, warehouse_root)
    process_landing(
        LandingFolder(spark, landing_folder, inventory), warehouse, history, rules
    )
    return warehouse


def _for_each_chunk(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory | None,
    files_per_step: int,
    process_unrouted: Callable[[], None],
) -> None:
    """Resume uploads left by an interrupted run, then classify and process each pending chunk."""
    history = history or IngestionHistory.blank(warehouse.spark)
    with scratch_scope(warehouse.spark):
        if not gate.get_unrouted_decisions(warehouse).isEmpty():
            process_unrouted()
        for pending in gate.iter_pending_chunks(
            landing, warehouse, history, files_per_step
        ):
            with scratch_scope(warehouse.spark):
                gate.classify_uploads(landing, warehouse, history, pending)
                process_unrouted()


def _load_unrouted_uploads(landing: LandingSource, warehouse: Warehouse) -> DataFrame:
    """Audit rejected uploads, load accepted uploads, and return all unrouted decisions."""
    decisions = materialize(gate.get_unrouted_decisions(warehouse))
    gate.audit_rejections(warehouse, decisions.where(F.col("outcome") != ACCEPTED))
    load_files(landing, warehouse, decisions.where(F.col("outcome") == ACCEPTED))
    return decisions


def _finish_unrouted_uploads(
    landing: LandingSource, warehouse: Warehouse, rules: ScoringConfig
) -> None:
    decisions = _load_unrouted_uploads(landing, warehouse)
    accepted = decisions.where(F.col("outcome") == ACCEPTED)
    build_due_batches(warehouse, rules=rules)
    published = publish_pending(warehouse, with_batch_key(accepted))
    if mismatch := published.where(F.col("status") == FAILED).first():
        raise ServingMismatchError(
            f"Batch {mismatch.batch_id} of {mismatch.source_file} has {mismatch.silver_row_count} rows in "
            f"Silver but {mismatch.serving_row_count} in the serving table."
        )
    merge_gold(warehouse.gold)
    warehouse.file_routes.append(route_files(decisions, warehouse.serving.committed()))

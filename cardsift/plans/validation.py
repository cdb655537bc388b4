"""Reconcile each warehouse layer against its audit table and its upstream layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsift.operators import checks
from cardsift.operators.progress import reconcile_landing
from cardsift.plans.gate import IngestionHistory, seen_uploads
from cardsift.plans.publish import servable_batches
from cardsift.sources.landing import LandingSource
from cardsift.sources.warehouse import Warehouse


def validate_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Reconcile the stored rows and return the checks by name, each with a ``result`` column."""
    silver = warehouse.silver.read()
    serving = warehouse.serving.read()
    gold = warehouse.gold.read()
    return {
        "bronze": checks.reconcile_bronze(
            warehouse.bronze.read(), warehouse.file_audit.read()
        ),
        "silver": checks.reconcile_silver(silver, warehouse.batch_audit.read()),
        "serving": checks.reconcile_publish(
            servable_batches(warehouse), silver, serving
        ),
        "gold": checks.reconcile_gold(serving, gold),
        "queue": checks.reconcile_queue(serving, gold.review_queue),
    }


def validate_landing(
    landing: LandingSource,
    warehouse: Warehouse,
    history: IngestionHistory | None = None,
) -> DataFrame:
    """Return the ingestion progress of each listed or seen file; see ``reconcile_landing``."""
    history = history or IngestionHistory.blank(warehouse.spark)
    return reconcile_landing(
        landing.listing(),
        seen_uploads(warehouse, history),
        warehouse.file_audit.read().unionByName(
            history.file_audit, allowMissingColumns=True
        ),
        warehouse.batch_audit.read(),
        landing.bucket_uri,
        history.start_after,
    )

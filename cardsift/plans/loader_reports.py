"""Update the audit and routing tables from loader status events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators import audit
from cardsift.sources.warehouse import Warehouse


def upsert_audit(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert events into the current audit table (one row per file name) and return the table."""
    return warehouse.current_audit.replace(
        audit.upsert_events(warehouse.current_audit.read(), events)
    )


def route_runs(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write and return each finished run's file destination, excluding runs that may retry."""
    return warehouse.run_routes.replace(
        audit.run_outcomes(events).where(F.col("outcome").isNotNull())
    )

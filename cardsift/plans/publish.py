"""Publish and withdraw Silver batches in the serving table that Gold is built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.checks import reconcile_gold, reconcile_publish
from cardsift.operators.resends import superseded_batches
from cardsift.plans.gold import merge_gold
from cardsift.schemas import BATCH_KEY
from cardsift.session import limit_codegen_fields
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import FAILED, PASS, SUCCESS, WITHDRAWN


class ServingMismatchError(RuntimeError):
    """Raised when the serving table fails reconciliation with an upstream or downstream layer."""


def write_serving_rows(
    warehouse: Warehouse, scored: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Store whole batches in place of what was served of them, and return their audit records.

    ``expected`` gives each batch's ``silver_row_count``. A batch of which another number is stored
    is audited as FAILED, and so stays invisible.
    """
    attempt = warehouse.serving.last_attempt() + 1
    records = (
        warehouse.serving.append(scored, attempt)
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("serving_row_count"),
            F.collect_set("transaction_date").alias("transaction_dates"),
        )
    )
    if expected is None:
        records = records.withColumn("silver_row_count", F.col("serving_row_count"))
    else:
        records = expected.select(*BATCH_KEY, "silver_row_count").join(
            records, list(BATCH_KEY), "left"
        )
    counts_match = F.col("serving_row_count") == F.col("silver_row_count")
    records = records.fillna(0, ["serving_row_count"]).withColumn(
        "rows_attempt", F.lit(attempt)
    )
    return _append_publish_audit(
        warehouse, records, F.when(counts_match, SUCCESS).otherwise(FAILED)
    )


def publish_pending(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Publish the given Silver batches that were never published and return their audit records."""
    processed = warehouse.publish_audit.read().where(F.col("status") != FAILED)
    pending = (
        warehouse.silver.committed()
        .where("silver_row_count > 0")
        .join(batches, list(BATCH_KEY), "left_semi")
        .join(processed, list(BATCH_KEY), "left_anti")
    )
    silver_rows = warehouse.silver.read_if_any(pending)
    if silver_rows is None:
        return processed.limit(0)
    with limit_codegen_fields(warehouse.spark):
        return write_serving_rows(warehouse, silver_rows, expected=pending)


def publish_batches(
    warehouse: Warehouse, batches: DataFrame | None = None
) -> DataFrame:
    """Run ``publish_pending`` on ``batches``, defaulting to all Silver batches not withdrawn.

    Returns each batch's Silver and serving row counts, computed from the stored rows. A batch with
    no Silver rows fails without blocking the others.
    """
    batches = servable_batches(warehouse) if batches is None else batches
    publish_pending(warehouse, batches)
    silver, serving = (
        table.read(table.committed().join(batches, list(BATCH_KEY), "left_semi"))
        for table in (warehouse.silver, warehouse.serving)
    )
    return reconcile_publish(batches, silver, serving)


def publish_batch(warehouse: Warehouse, batch_id: str, source_file: str) -> DataFrame:
    """Run ``publish_batches`` for a single batch."""
    batch = warehouse.spark.sql(
        "SELECT ? AS batch_id, ? AS source_file", [batch_id, source_file]
    )
    return publish_batches(warehouse, batch)


def servable_batches(warehouse: Warehouse) -> DataFrame:
    """Return the keys of batches that have Silver rows and have not been withdrawn."""
    withdrawn = warehouse.publish_audit.read().where(F.col("status") == WITHDRAWN)
    silver_batches = (
        warehouse.silver.committed().where("silver_row_count > 0").select(*BATCH_KEY)
    )
    return silver_batches.join(withdrawn, list(BATCH_KEY), "left_anti")


def withdraw_superseded(warehouse: Warehouse) -> DataFrame:
    """Withdraw batches superseded by a corrected file from the serving table and Gold.

    A WITHDRAWN audit record soft-deletes a batch's rows and prevents republishing. Bronze and
    Silver are unchanged. Returns the rows withdrawn by this run.
    """
    serving = warehouse.serving
    superseded = superseded_batches(serving.read())
    to_withdraw = serving.committed().join(superseded, list(BATCH_KEY), "left_semi")
    records = _append_publish_audit(warehouse, to_withdraw, F.lit(WITHDRAWN))
    merge_gold(warehouse.gold)
    results = reconcile_gold(serving.read(), warehouse.gold.read())
    if mismatch := results.where(F.col("result") != PASS).first():
        raise ServingMismatchError(
            f"The restated {mismatch.table_name} disagrees with the serving table."
        )
    return serving.read(records)


def _append_publish_audit(
    warehouse: Warehouse, records: DataFrame, status: Column
) -> DataFrame:
    completion_columns = {"status": status, "completed_ts": F.current_timestamp()}
    return warehouse.publish_audit.append(records.withColumns(completion_columns))

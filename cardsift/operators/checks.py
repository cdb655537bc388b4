"""Reconciliation checks between layers. Each reports on every batch instead of failing fast.

Both sides are aggregated to one row per key before joining, so a very large batch adds no join
cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.measures import (
    volume_rollup_aggregates,
    sum_counts,
    sum_amounts,
    coalesce_zero,
    pass_if,
    volume_aggregates,
)
from cardsift.operators.audit import with_batch_key, get_latest_audit_counts
from cardsift.operators.gold import GoldObjects
from cardsift.rules import PRIORITIES
from cardsift.schemas import BATCH_KEY, LOAD_KEY, MONEY_TOTAL
from cardsift.skew import join_lookup

SERVING_TABLE = "serving_transactions"
UNCOMMITTED = "UNCOMMITTED"


def count_rows_by_key(
    df: DataFrame, key_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*key_columns).agg(F.count("*").alias(count_column))


def reconcile_bronze(bronze: DataFrame, file_audit: DataFrame) -> DataFrame:
    """Compare each load's row count with the audit, also flagging uncommitted and missing loads."""
    audit_counts = get_latest_audit_counts(
        file_audit, LOAD_KEY, "bronze_row_count"
    ).withColumn("claimed", F.lit(True))
    actual_count = coalesce_zero("actual_row_count")
    result = F.when(F.col("claimed"), pass_if(actual_count == F.col("audit_row_count")))
    return (
        count_rows_by_key(bronze, LOAD_KEY, "actual_row_count")
        .join(audit_counts, list(LOAD_KEY), "full")
        .select(
            *LOAD_KEY,
            actual_count.alias("actual_row_count"),
            "audit_row_count",
            result.otherwise(UNCOMMITTED).alias("result"),
        )
    )


def quality_profile(silver: DataFrame) -> DataFrame:
    """Count rows, null fields, invalid values and duplicate IDs per batch."""
    is_valid_label = F.col("fraud_label").isin("Fraud", "Legitimate")
    is_valid_priority = F.col("review_priority").isin(*PRIORITIES)
    violations = {
        "null_transaction_id_count": F.col("transaction_id").isNull(),
        "null_transaction_timestamp_count": F.col("transaction_timestamp").isNull(),
        "null_amount_count": F.col("amount").isNull(),
        "negative_amount_count": F.col("amount") < 0,
        "invalid_fraud_label_count": ~is_valid_label.eqNullSafe(True),
        "invalid_review_priority_count": ~is_valid_priority.eqNullSafe(True),
    }
    counts_per_id = silver.groupBy(*BATCH_KEY, "transaction_id").agg(
        F.count("*").alias("copies"),
        *[F.count_if(condition).alias(n) for n, condition in violations.items()],
    )
    is_duplicate = (F.col("copies") > 1) & F.col("transaction_id").isNotNull()
    return counts_per_id.groupBy(*BATCH_KEY).agg(
        F.sum("copies").alias("actual_row_count"),
        *[F.sum(name).alias(name) for name in violations],
        F.count_if(is_duplicate).alias("duplicate_id_count"),
    )


def reconcile_silver(silver: DataFrame, batch_audit: DataFrame) -> DataFrame:
    """Profile each batch and compare its row count with the audit. A missing audit count fails."""
    profile = quality_profile(silver)
    count_column, *violation_columns = [
        name for name in profile.columns if name not in BATCH_KEY
    ]
    audit_counts = get_latest_audit_counts(
        with_batch_key(batch_audit), BATCH_KEY, "silver_row_count"
    )
    result = pass_if(F.col(count_column) == F.col("audit_row_count")).alias("result")
    return (
        profile.join(audit_counts, list(BATCH_KEY), "full")
        .fillna(0, [count_column, *violation_columns])
        .select(*BATCH_KEY, "audit_row_count", count_column, result, *violation_columns)
    )


def reconcile_publish(
    batches: DataFrame, silver: DataFrame, serving: DataFrame
) -> DataFrame:
    """Check that each given batch has the same nonzero row count in Silver and the serving table."""
    serving_totals = serving.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("serving_row_count"),
        sum_amounts("amount").alias("serving_amount"),
    )
    counts_match = F.col("silver_row_count") == F.col("serving_row_count")
    return (
        batches.select(*BATCH_KEY)
        .distinct()
        .join(
            count_rows_by_key(silver, BATCH_KEY, "silver_row_count"),
            list(BATCH_KEY),
            "left",
        )
        .join(serving_totals, list(BATCH_KEY), "left")
        .select(
            *BATCH_KEY,
            coalesce_zero("silver_row_count").alias("silver_row_count"),
            coalesce_zero("serving_row_count").alias("serving_row_count"),
            coalesce_zero("serving_amount").cast(MONEY_TOTAL).alias("serving_amount"),
            pass_if(counts_match).alias("result"),
        )
    )


def silver_totals(silver: DataFrame) -> DataFrame:
    """Compute ``silver_row_count`` and ``silver_amount`` for each batch."""
    return silver.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("silver_row_count"),
        sum_amounts("amount").alias("silver_amount"),
    )


def reconcile_staged_load(
    expected_totals: DataFrame, staged: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Check each batch's staged count, loaded count and loaded amount against ``silver_totals``."""
    loaded_totals = loaded.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("loaded_row_count"),
        sum_amounts("amount").alias("loaded_amount"),
        F.count_if(F.isnull("amount_z_score")).alias("null_z_score_count"),
        F.max("transaction_timestamp").alias("last_transaction_time"),
        F.max("load_ts").alias("last_load_ts"),
    )
    totals_match = F.expr(
        "staged_row_count = silver_row_count AND loaded_row_count = silver_row_count "
        "AND loaded_amount = silver_amount"
    )
    return (
        expected_totals.join(
            count_rows_by_key(staged, BATCH_KEY, "staged_row_count"),
            list(BATCH_KEY),
            "left",
        )
        .join(loaded_totals, list(BATCH_KEY), "left")
        .fillna(0)
        .withColumn("result", pass_if(totals_match))
        .drop("silver_amount")
    )


def object_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, underlying transaction count and total amount."""

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        weight = "transaction_count" if "transaction_count" in table.columns else "1"
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_counts(weight).alias("transaction_count"),
            sum_amounts("transaction_amount").alias("transaction_amount"),
        )

    return reduce(
        DataFrame.unionByName, (compute_totals(*item) for item in tables.items())
    )


def reconcile_gold(serving: DataFrame, gold: GoldObjects) -> DataFrame:
    """Check that every Gold object matches the serving table's transaction count and amount."""
    amounts = serving.select(F.col("amount").alias("transaction_amount"))
    totals = F.struct("transaction_count", "transaction_amount")
    serving_totals = F.max(F.when(F.col("table_name") == SERVING_TABLE, totals))
    table_totals = object_row_counts({SERVING_TABLE: amounts, **gold._asdict()})
    return table_totals.withColumn(
        "result", pass_if(totals == serving_totals.over(Window.partitionBy()))
    )


def _profile_columns() -> list[Column]:
    return [
        *volume_aggregates(),
        F.min("transaction_timestamp").alias("first_transaction_time"),
        F.max("transaction_timestamp").alias("last_transaction_time"),
    ]


def batch_profile(serving: DataFrame) -> DataFrame:
    """Return the transaction count, total amount and time range of each batch."""
    return serving.groupBy(*BATCH_KEY).agg(*_profile_columns())


def queue_for_batch(
    queue: DataFrame, serving: DataFrame, batch_id: str, source_file: str
) -> DataFrame:
    """Return the queue rows, from any batch, whose transaction ID appears in the given batch."""
    batch_df = serving.where(
        (F.col("batch_id") == batch_id) & (F.col("source_file") == source_file)
    )
    ids = batch_df.select(F.col("transaction_id").alias("review_transaction_id"))
    return queue.join(ids, "review_transaction_id", "left_semi")


def reconcile_queue(serving: DataFrame, queue: DataFrame) -> DataFrame:
    """Profile each batch and check that its matching queue row count equals its transaction count."""
    ids = queue.select(F.col("review_transaction_id").alias("transaction_id"))
    queue_counts = count_rows_by_key(ids, ["transaction_id"], "shown")
    return (
        join_lookup(serving, queue_counts, "transaction_id", "left")
        .groupBy(*BATCH_KEY)
        .agg(*_profile_columns(), sum_counts("shown").alias("queue_row_count"))
        .withColumn(
            "result", pass_if(F.col("queue_row_count") == F.col("transaction_count"))
        )
    )


def priority_distribution(serving: DataFrame, queue: DataFrame) -> DataFrame:
    """Aggregate queue rows by priority for every batch that contains their transaction ID.

    The queue is pre-aggregated per ID, so an ID shared by many batches can't cause a join explosion.
    """
    transaction_id = F.col("review_transaction_id").alias("transaction_id")
    queue_totals = queue.groupBy(transaction_id, "review_priority").agg(
        *volume_aggregates("transaction_amount")
    )
    joined = join_lookup(
        serving.select(*BATCH_KEY, "transaction_id"), queue_totals, "transaction_id"
    )
    return joined.groupBy(*BATCH_KEY, "review_priority").agg(
        *volume_rollup_aggregates()
    )


def priority_by_label(silver: DataFrame) -> DataFrame:
    """Aggregate count and amount by batch, review priority and historical label."""
    label = F.col("fraud_label").alias("historical_label")
    return silver.groupBy(*BATCH_KEY, "review_priority", label).agg(
        *volume_aggregates()
    )

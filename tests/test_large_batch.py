"""Tests that a large batch stored in only a few of a table's files is processed in parallel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsift import skew
from cardsift.operators.batch_scope import apply_per_batch
from cardsift.sources.inputs import read_input, stream_input
from cardsift.streaming.transactions import GoldRefresh
from tests.building import append_stream_file, make_transaction, values

TABLE = "bronze_transactions"


@pytest.fixture
def folder(spark, tmp_path):
    """Write six files of synthetic transactions per core. One 600-row batch spans three files."""
    for start in (0, 200, 400):
        append_stream_file(
            tmp_path, TABLE, [make_transaction(start + n, 5, "big") for n in range(200)]
        )
    for index in range(3, 6 * spark.sparkContext.defaultParallelism):
        append_stream_file(tmp_path, TABLE, [make_transaction(index, 5, str(index))])
    return str(tmp_path)


def test_oversized_batch_uses_one_task_per_file(spark, configure, monkeypatch, folder):
    configure(skew.MAX_GROUP_ROWS_CONF, 100)
    # Simulate a table that is too large to shuffle before the per-row transformations.
    monkeypatch.setattr(skew, "_BYTES_TO_KEEP_A_CORE_BUSY", 1)
    result_df = apply_per_batch(
        read_input(spark, folder, TABLE),
        compute=lambda df, scope: df,
        per_row=lambda df: df.withColumn("task", F.spark_partition_id()),
        prepare=lambda df: df,
    )
    assert (
        values(result_df.where("batch_id = 'big'").groupBy("task").count(), "count")
        == [200] * 3
    )


def test_micro_batch_does_not_coalesce_large_batch_into_one_file(
    spark, warehouse, folder
):
    GoldRefresh(warehouse).run(stream_input(spark, folder, TABLE))
    stored_df = spark.read.parquet(f"{warehouse.root}/streams/arrived_rows")
    rows_per_file_df = (
        stored_df.where("batch_id = 'big'").groupBy("_metadata.file_name").count()
    )
    assert values(rows_per_file_df, "count") == [200] * 3
    daily_df = warehouse.gold.daily_summary.read()
    assert values(daily_df, "transaction_count") == [
        read_input(spark, folder, TABLE).count()
    ]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None

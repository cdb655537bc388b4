"""Tests for partition pruning by batch or date. Unrelated files are corrupted to detect reads."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsift.operators.scoring import silver_transactions
from cardsift.plans.gold import date_index, merge_gold, read_dates, refresh_gold
from cardsift.plans.publish import write_serving_rows
from cardsift.sources import tables
from cardsift.sources.inputs import stream_input
from cardsift.sources.scratch import materialize
from cardsift.streaming.transactions import GoldRefresh
from tests.building import (
    corrupt_files,
    append_stream_file,
    make_df,
    make_transaction,
    values,
)

SECONDS_PER_DAY = 86_400


def list_data_files(table, without):
    """List the table's Parquet files, excluding the write attempts in ``without``."""
    files = Path(table.path).glob("attempt=*/*.parquet")
    return [
        file for file in files if int(file.parent.name.partition("=")[2]) not in without
    ]


def test_batch_and_date_reads_prune_unrelated_partitions(spark, warehouse, monkeypatch):
    # Write attempt n contains batch n, dated August n. Attempt 12 also has a late row for August 1.
    rows = [
        make_transaction((n - 1) * SECONDS_PER_DAY, n, str(n)) for n in range(1, 21)
    ] + [make_transaction(5, 50, "12")]
    silver_df = materialize(silver_transactions(make_df(spark, rows)))
    serving = warehouse.serving
    for batch_number in range(1, 21):
        write_serving_rows(
            warehouse, silver_df.where(F.col("batch_id") == str(batch_number))
        )
    refresh_gold(warehouse.gold)
    index_rows = values(
        date_index(serving), "transaction_date", "batch_row_count", "write_count"
    )
    assert index_rows[:2] == [(date(2026, 8, 1), 3, 2), (date(2026, 8, 2), 1, 1)]
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_MAX_NAMED_ATTEMPTS", 1)
        assert values(read_dates(serving, [date(2026, 8, 1)]), "amount") == [1, 50]

    corrupt_files(list_data_files(serving, without={1, 12}))
    first_batch_df = serving.read_batch("1", "1.csv")
    assert values(first_batch_df, "amount") == [1]
    folders = {
        Path(file).parent
        for file in first_batch_df.inputFiles()
        if serving.path in file
    }
    assert [folder.name for folder in folders] == ["attempt=000000001"]
    assert serving.read_batch("1", "other.csv").isEmpty()

    write_serving_rows(
        warehouse, silver_transactions(make_df(spark, [make_transaction(9, 7, "1")]))
    )
    merge_gold(warehouse.gold)
    merge_gold(warehouse.gold, restate=[date(2026, 8, 12), date(2030, 1, 1)])
    daily_df = warehouse.gold.daily_summary.read().orderBy("transaction_date")
    assert [row.transaction_amount for row in daily_df.collect()] == [57, *range(2, 21)]


def test_late_data_rereads_only_micro_batches_containing_its_batch(
    spark, warehouse, tmp_path
):
    def run_stream(*micro_batches):
        for rows in micro_batches:
            append_stream_file(tmp_path, "bronze_transactions", rows)
        GoldRefresh(warehouse).run(
            stream_input(spark, str(tmp_path), "bronze_transactions", 1)
        )

    run_stream([make_transaction(1, 5)])
    run_stream(
        [make_transaction(SECONDS_PER_DAY, 6, "b")],
        [make_transaction(2 * SECONDS_PER_DAY, 7, "c")],
    )
    corrupt_files(
        Path(warehouse.root).glob("streams/arrived_rows/attempt=*[23]/*.parquet")
    )
    corrupt_files(list_data_files(warehouse.serving, without={1}))
    run_stream([make_transaction(2, 5)])
    daily_df = warehouse.gold.daily_summary.read()
    assert values(daily_df, "transaction_amount", "rapid_repeat_count") == [
        (6, 0),
        (7, 0),
        (10, 1),
    ]

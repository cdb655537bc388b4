"""Tests for summing per-partition arrays in dense and sparse modes."""

from __future__ import annotations

import numpy as np
import pytest

from cardsift.llm.tasks import sum_partitions


@pytest.mark.parametrize("mostly_zero", [False, True])
@pytest.mark.parametrize(("rows", "partitions"), [(0, 1), (3, 1), (500, 40)])
def test_sum_partitions_matches_global_counts(spark, rows, partitions, mostly_zero):
    def count_partition(batches):
        counts = np.zeros((2, 1_000), np.uint16)
        for batch in batches:
            ids = batch["id"].to_numpy()
            np.add.at(counts, (ids % 2, ids % 7), 1)
        return counts

    expected = np.zeros((2, 1_000), np.uint16)
    for row_id in range(rows):
        expected[row_id % 2, row_id % 7] += 1
    ids_df = spark.range(rows, numPartitions=partitions)
    assert np.array_equal(
        sum_partitions(ids_df, count_partition, mostly_zero=mostly_zero), expected
    )

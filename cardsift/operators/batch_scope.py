"""Skew-aware computation of features that compare a transaction with the rest of its batch.

Most batches are small, and window functions handle them in a single shuffle. But one file can hold
a third of all rows, and one amount, pattern or second a third of that file. ``apply_per_batch``
measures batch sizes and routes oversized batches to a second plan in which every group is bounded
in size. Both plans produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import Protocol

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.operators.ordering import count_smaller_values, overlapping_blocks
from cardsift.schemas import BATCH_KEY, PATTERN_COLUMNS
from cardsift.session import use_small_splits
from cardsift.skew import (
    get_parallelism,
    repartition_small_input,
    join_lookup,
    has_too_few_splits,
    get_max_group_rows,
    get_shuffle_partitions,
    split_hot_keys,
)
from cardsift.sources.scratch import materialize

# Sort order of transactions within a batch. Fractional seconds and arrival order are ignored.
SEQUENCE = ("time", "transaction_id")

_MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 16
# Amounts are long-tailed, so use equal-width bands on a log scale (at most 38,000 bands).
_BANDS_PER_LOG_UNIT = 1_024


class BatchScope(Protocol):
    """Interface for the per-batch computations that features use. Each method adds columns."""

    def amount_rank(self, df: DataFrame) -> DataFrame:
        """Add ``smaller_count`` (rows with a smaller amount) and ``group_size`` (total rows)."""

    def amount_spread(self, df: DataFrame) -> DataFrame:
        """Add ``mean_amount`` and ``amount_deviation`` (sample stddev; null for constant amounts)."""

    def previous(
        self, df: DataFrame, output_column: str, alike: Sequence[str] = ()
    ) -> DataFrame:
        """Add a struct of time, ID and amount from the previous row that matches on ``alike``."""

    def pattern_count(self, df: DataFrame, seconds: int) -> DataFrame:
        """Add ``pattern_count``: same-pattern rows in this second or the preceding ``seconds``."""


def apply_per_batch(
    df: DataFrame,
    compute: Callable[[DataFrame, BatchScope], DataFrame],
    per_row: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``compute`` to all batches, choosing the scope by batch size.

    ``per_row`` and then ``prepare`` convert the input to standardized transactions. ``per_row``
    runs in the scan stage, so columns that only it reads are not shuffled, unless the input has
    too few splits for all cores and is shuffled first. For regular batches, ``prepare`` reuses the
    single shuffle. For oversized ones its output is materialized, so it should drop unused columns.

    Pass ``sizes``, with a ``count`` per ``batch_id``, to skip measuring the batches.
    """
    regular, oversized = split_hot_keys(df, "batch_id", sizes)
    results = []
    if regular is not None:
        if has_too_few_splits(regular):
            partitioned = per_row(regular.repartition(*BATCH_KEY))
        else:
            partitioned = per_row(regular).repartition(*BATCH_KEY)
        results.append(compute(prepare(partitioned), WholeBatchScope()))
    if oversized is not None:
        # A batch is stored contiguously, so splits sized for the whole table put it in one task.
        with use_small_splits(df.sparkSession):
            population = materialize(
                prepare(per_row(repartition_small_input(oversized)))
            )
        results.append(compute(population, SlicedBatchScope(population)))
    return reduce(DataFrame.unionByName, results)


def _sequence_entry() -> Column:
    return F.struct(*SEQUENCE, "amount")


def _amount_stats_columns(over: Callable[[Column], Column]) -> list[Column]:
    # Rounding can give equal amounts a tiny nonzero stddev, so compare min and max instead.
    has_variance = over(F.min("amount")) < over(F.max("amount"))
    return [
        over(F.avg("amount")).alias("mean_amount"),
        F.when(has_variance, over(F.stddev_samp("amount"))).alias("amount_deviation"),
    ]


class WholeBatchScope:
    """``BatchScope`` using window functions, for batches known to fit in a single task."""

    def __init__(self, by: Sequence[str] = BATCH_KEY):
        self._by = list(by)

    def amount_rank(self, df: DataFrame) -> DataFrame:
        amount_window = Window.partitionBy(self._by).orderBy("amount")
        full_window = amount_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "smaller_count": F.rank().over(amount_window) - 1,
                "group_size": F.count("*").over(full_window),
            }
        )

    def amount_spread(self, df: DataFrame) -> DataFrame:
        # Use the same ordering as amount_rank so that Spark computes both in one pass.
        amount_window = Window.partitionBy(self._by).orderBy("amount")
        full_window = amount_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*", *_amount_stats_columns(lambda aggregate: aggregate.over(full_window))
        )

    def previous(
        self, df: DataFrame, output_column: str, alike: Sequence[str] = ()
    ) -> DataFrame:
        sequence_window = Window.partitionBy(*self._by, *alike).orderBy(*SEQUENCE)
        return df.withColumn(
            output_column, F.lag(_sequence_entry()).over(sequence_window)
        )

    def pattern_count(self, df: DataFrame, seconds: int) -> DataFrame:
        # Put a feature first in the key: it sorts faster than batch or amount, which have many ties.
        time_window = Window.partitionBy(*reversed(PATTERN_COLUMNS), *self._by).orderBy(
            "time"
        )
        # Two cumulative frames cost O(1) per row; a sliding frame is recomputed for every second.
        running_count = F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_count = F.count("*").over(
            time_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        )
        return df.withColumn("pattern_count", running_count - expired_count)


class SlicedBatchScope:
    """``BatchScope`` using pre-aggregated lookups and time slices, for any batch size or skew.

    ``population`` holds the materialized transactions that the statistics are computed over.
    """

    def __init__(self, population: DataFrame, by: Sequence[str] = BATCH_KEY):
        self._population = population
        self._by = list(by)

    def amount_rank(self, df: DataFrame) -> DataFrame:
        band = F.floor(F.log1p("amount") * _BANDS_PER_LOG_UNIT)
        ranks = count_smaller_values(self._population, self._by, "amount", band)
        return self._look_up(df, ranks, ["amount"])

    def amount_spread(self, df: DataFrame) -> DataFrame:
        stats = self._population.groupBy(self._by).agg(
            *_amount_stats_columns(lambda column: column)
        )
        return self._look_up(df, materialize(stats), [])

    def previous(
        self, df: DataFrame, output_column: str, alike: Sequence[str] = ()
    ) -> DataFrame:
        """Lag within each slice; the first row gets the last row of its group's previous slice."""
        group_keys = [*self._by, *alike]
        slice_groups = self._sliced(self._population).groupBy("slice", *group_keys)
        cross_slice_window = Window.partitionBy(group_keys).orderBy("slice")
        boundary_rows = slice_groups.agg(
            F.max(_sequence_entry()).alias("last_row")
        ).select(
            *group_keys,
            "slice",
            F.lag("last_row").over(cross_slice_window).alias("carried"),
        )
        slice_window = Window.partitionBy("slice", *group_keys).orderBy(*SEQUENCE)
        return (
            self._sliced(df)
            .repartition(get_shuffle_partitions(df), *self._by, "slice")
            .withColumn(output_column, F.lag(_sequence_entry()).over(slice_window))
            .join(boundary_rows, [*group_keys, "slice"], "left")
            .withColumn(output_column, F.coalesce(output_column, "carried"))
            .drop("slice", "carried")
        )

    def pattern_count(self, df: DataFrame, seconds: int) -> DataFrame:
        """Sum per-second counts over a trailing window, so a hot pattern can't enlarge the frame."""
        pattern_key = [*self._by, *PATTERN_COLUMNS]
        counts_per_second = self._population.groupBy(*pattern_key, "time").count()
        trailing_window = (
            Window.partitionBy(*pattern_key, "block")
            .orderBy("time")
            .rangeBetween(-seconds, 0)
        )
        repeat_counts = (
            overlapping_blocks(counts_per_second, seconds)
            .withColumn("pattern_count", F.sum("count").over(trailing_window))
            .where(F.col("is_own_block") & (F.col("pattern_count") > 1))
            .select(*pattern_key, "time", "pattern_count")
        )
        with_counts = self._look_up(df, repeat_counts, [*PATTERN_COLUMNS, "time"])
        return with_counts.withColumn(
            "pattern_count", F.coalesce("pattern_count", F.lit(1))
        )

    def _look_up(
        self, df: DataFrame, lookup: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return join_lookup(
            df, lookup, [*self._by, *join_keys], "left", measured_on=self._population
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        sliced = self._slicer.transform(df.withColumn("moment", _sequence_sort_key()))
        return sliced.withColumn("slice", F.col("slice").cast("int")).drop("moment")

    @cached_property
    def _slicer(self) -> Bucketizer:
        """Bucketizer that splits the sequence into similar-sized slices. Sampling only affects balance."""
        row_count = max(self._population.count(), 1)
        cores = get_parallelism(self._population)
        num_slices = min(
            _MAX_SLICES,
            max(16 * cores, 2 * row_count // get_max_group_rows(self._population)),
        )
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        sample = (
            self._population.sample(fraction, seed=0)
            .select(_sequence_sort_key())
            .toArrow()
        )
        sort_keys = np.sort(sample.column(0).to_numpy())
        boundaries = np.unique(
            np.append(sort_keys[:: max(1, len(sort_keys) // num_slices)], 0.0)
        )
        splits = [-np.inf, *boundaries.tolist(), np.inf]
        return Bucketizer(splits=splits, inputCol="moment", outputCol="slice")


def _sequence_sort_key() -> Column:
    """Return a numeric key that is non-decreasing in ``SEQUENCE`` order.

    The leading digits of the ID's hash form the fractional part, so even one second can be split.
    """
    leading_digits = F.conv(F.substring("transaction_id", len("txn_") + 1, 5), 16, 10)
    return F.col("time") + leading_digits.cast("double") / 16**5

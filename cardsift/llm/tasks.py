"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.workers import RecordBatches, map_batches

Summary = TypeVar("Summary")

SLICE_BYTES = 4 << 20
# Number of partial sums combined per task.
_FAN_IN = 32
# Number of summaries merged per task. Lower because merging is slower than summing.
_MERGE_FAN_IN = 8


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totaling at most ``max_size`` or holding one item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, cutoff, side="right"))
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> RecordBatches:
    """Split batches into slices holding at most ``max_bytes`` of ``column``, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in chunk_by_size(sizes, max_bytes):
            yield batch[chunk]


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of a text or binary column, replacing it with the output columns."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_schema)])

    def transform_batches(batches: RecordBatches) -> RecordBatches:
        for batch in slice_batches(batches, column, max_bytes):
            passthrough_cols = [batch[field.name] for field in passthrough_fields]
            yield pa.record_batch(
                [*passthrough_cols, *func(batch[column])], names=schema.names
            )

    return map_batches(df, transform_batches, schema)


def sum_partitions(
    df: DataFrame,
    summarize: Callable[[RecordBatches], np.ndarray],
    num_partitions: int | None = None,
    mostly_zero: bool = False,
) -> np.ndarray:
    """Compute one fixed-size array per partition and sum the arrays with a tree reduction.

    ``summarize`` must return zeros for empty input. Only the total is collected to the driver.
    Pass ``num_partitions`` if ``df`` is not materialized, since looking it up would compute ``df``.
    Set ``mostly_zero`` to shuffle large sparse arrays compressed, so that a task holds only one at
    full size.
    """
    zero = summarize(iter(()))
    dtype, size = zero.dtype, zero.size

    def serialize(total: np.ndarray) -> RecordBatches:
        if total.any():
            payload = total.tobytes()
            payload = (
                pa.compress(payload, "zstd", asbytes=True) if mostly_zero else payload
            )
            yield pa.record_batch([pa.array([payload])], names=["total"])

    def deserialize(payload: bytes | pa.Buffer) -> np.ndarray:
        payload = (
            pa.decompress(payload, size * dtype.itemsize, "zstd", True)
            if mostly_zero
            else payload
        )
        return np.frombuffer(payload, dtype)

    def sum_batches(batches: RecordBatches) -> RecordBatches:
        total = np.zeros(size, dtype)
        for batch in batches:
            for partial_sum in batch["total"]:
                total += deserialize(partial_sum.as_buffer())
        return serialize(total)

    partials = map_batches(
        df, lambda batches: serialize(summarize(batches)), "total binary"
    )
    num_tasks = num_partitions or df.rdd.getNumPartitions()
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        partials = map_batches(
            partials.repartition(num_tasks), sum_batches, "total binary"
        )
    return sum(
        (deserialize(row.total).reshape(zero.shape) for row in partials.collect()), zero
    )


def merge_partitions(
    df: DataFrame,
    summarize: Callable[[RecordBatches], Summary | None],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Tree-reduce bounded-size summaries, like ``sum_partitions``. Return None for empty input."""

    def serialize(summary: Summary | None) -> RecordBatches:
        if summary is not None:
            yield pa.record_batch(
                [pa.array([pickle.dumps(summary)])], names=["summary"]
            )

    def merge_serialized(payloads: Iterable[bytes]) -> Summary | None:
        summaries = map(pickle.loads, payloads)
        return reduce(merge, summaries, next(summaries, None))

    def merge_batches(batches: RecordBatches) -> RecordBatches:
        return serialize(
            merge_serialized(
                payload.as_py() for batch in batches for payload in batch["summary"]
            )
        )

    partials = map_batches(
        df, lambda batches: serialize(summarize(batches)), "summary binary"
    )
    num_tasks = df.rdd.getNumPartitions()
    while num_tasks > _MERGE_FAN_IN:
        num_tasks = math.ceil(num_tasks / _MERGE_FAN_IN)
        with_task_id = partials.withColumn("task", F.spark_partition_id() % num_tasks)
        partials = map_batches(
            with_task_id.repartitionById(num_tasks, "task"),
            merge_batches,
            "summary binary",
        )
    return merge_serialized(row.summary for row in partials.collect())

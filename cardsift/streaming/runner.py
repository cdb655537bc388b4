"""Helpers for starting streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsift.sources.scratch import scratch_scope

MicroBatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    rows: DataFrame,
    handler: MicroBatchHandler,
    checkpoint: str,
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(rows, micro_batch_id)`` for each micro-batch.

    With ``poll_seconds``, the query runs until stopped; otherwise it ends after processing the
    available data. Spark replays an interrupted micro-batch with the same ID, so ``handler`` must
    be idempotent.
    """
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(
        partial(handle_delivery, handler)
    )
    return start_writer(rows, writer, checkpoint, poll_seconds)


def start_writer(
    rows: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Start a stream writer. ``poll_seconds`` selects the trigger as in ``start_stream``."""
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _default_to_rocksdb(rows.sparkSession):
        return writer.option("checkpointLocation", checkpoint).start()


def handle_delivery(
    handler: MicroBatchHandler, rows: DataFrame, micro_batch_id: int
) -> None:
    """Process one micro-batch and clean up its intermediate results."""
    with scratch_scope(rows.sparkSession):
        handler(rows, micro_batch_id)


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session already configures a state store provider.

    Late rows are never dropped, so state has no watermark and must not be limited by heap size.
    """
    if spark.conf.get(_STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)

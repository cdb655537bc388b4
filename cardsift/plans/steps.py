"""Shared job helpers for chunking, failure auditing and concurrent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.audit import close_records, truncate_error
from cardsift.operators.ordering import Order, number_rows
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import AppendOnlyTable
from cardsift.statuses import FAILED

# Maximum uploads processed per step. Larger backlogs are split across several steps.
FILES_PER_STEP = 10_000


def iter_chunks(
    backlog: DataFrame, order: Order, size: int = FILES_PER_STEP
) -> Iterator[DataFrame]:
    """Materialize the backlog and yield ordered chunks of at most ``size`` rows (none if empty)."""
    backlog = materialize(backlog)
    row_count = backlog.count()
    if row_count > size:
        numbered = materialize(number_rows(backlog, order, "turn"))
        for offset in range(0, row_count, size):
            yield numbered.where(F.col("turn").between(offset + 1, offset + size)).drop(
                "turn"
            )
    elif row_count:
        yield backlog


@contextmanager
def audit_on_failure(
    audit_table: AppendOnlyTable, running: DataFrame
) -> Iterator[None]:
    """On exception, close the RUNNING records as FAILED with the error message, then re-raise."""
    try:
        yield
    except Exception as error:
        audit_table.append(
            close_records(
                running, FAILED, error_message=truncate_error(F.lit(str(error)))
            )
        )
        raise


def write_concurrently(
    spark: SparkSession, *writes: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent writes concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(writes), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
        return [future.result() for future in futures]

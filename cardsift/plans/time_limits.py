"""Query timeouts that keep one analyst's read from monopolizing the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

# Default timeout for interactive queries.
READ_TIMEOUT_SECONDS = 30
# Only running jobs can be cancelled and a query runs several in sequence, so cancel repeatedly.
_CANCEL_INTERVAL_SECONDS = 0.1


@contextmanager
def time_limit(
    spark: SparkSession, seconds: float | None = READ_TIMEOUT_SECONDS
) -> Iterator[None]:
    """Cancel the block's Spark jobs after ``seconds`` and raise ``TimeoutError``.

    Other threads' jobs in the session are unaffected. DataFrames are lazy, so run the action inside
    the block. It succeeds if it finishes before being cancelled. None or 0 disables the timeout.
    """
    if not seconds:
        yield
        return
    sc = spark.sparkContext
    tag = f"cardsift-time-limit-{uuid.uuid4().hex}"
    finished, timed_out = Event(), Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    watchdog = Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield
    except Exception as error:
        # Spark includes the tag in cancellation errors, distinguishing them from other failures.
        if timed_out.is_set() and tag in str(error):
            raise TimeoutError(
                f"The read was stopped after {seconds:g} seconds."
            ) from error
        raise
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)

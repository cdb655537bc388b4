"""Alerts for loader runs that failed after exhausting their retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions.object_keys import destination_uri
from cardsift.operators.audit import MAX_ATTEMPTS, run_outcome, truncate_error
from cardsift.schemas import FAILURE_ALERTS, STRING, schema
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import FAILED, SUCCESS
from cardsift.streaming.runner import start_stream

# A theta sketch of this size counts up to 32 distinct events exactly and stays bounded beyond that.
_FAILURE_SKETCH_BITS = 5


class FailureAlerts:
    """Maintains one alert per run that exhausted its retries. A late success clears the alert.

    Each micro-batch appends only runs with exhausted retries to ``changes``. Reads use the latest
    record per run, so replaying a micro-batch is safe.
    """

    def __init__(self, warehouse: Warehouse):
        self.changes = warehouse.log(
            "failure_alerts", schema(FAILURE_ALERTS, ("outcome", STRING))
        )
        self._checkpoint = warehouse.checkpoint("failure_alerts")

    def start(
        self, events_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Consume a stream of loader events, which may be late, duplicated or out of order."""
        return start_stream(
            _find_exhausted_runs(events_df),
            self._handle,
            self._checkpoint,
            poll_seconds,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        latest = F.max_by(F.struct(*self.changes.schema.names), "attempt").alias(
            "latest"
        )
        runs_df = self.changes.scan().groupBy("run_id").agg(latest).select("latest.*")
        return runs_df.where(F.col("outcome") == FAILED).drop("outcome")

    def _handle(self, updates_df: DataFrame, _: int) -> None:
        self.changes.append(updates_df)


def _find_exhausted_runs(events_df: DataFrame) -> DataFrame:
    """Find runs with no retries left, using fixed-size state that ignores duplicates and order."""
    failure_id = F.when(F.col("status") == FAILED, F.col("event_id"))
    failure_count = F.theta_sketch_estimate(
        F.theta_sketch_agg(failure_id, _FAILURE_SKETCH_BITS)
    )
    file_info = F.struct("source_file_name", "source_s3_uri", "batch_id")
    runs_df = events_df.groupBy("run_id").agg(
        F.max_by(file_info, "event_id").alias("file"),
        F.max_by(truncate_error(F.col("error_message")), failure_id).alias(
            "error_message"
        ),
        run_outcome(F.bool_or(F.col("status") == SUCCESS), failure_count).alias(
            "outcome"
        ),
        failure_count.alias("failures"),
    )
    rejected_uri = destination_uri(F.col("file.source_s3_uri"), F.lit(FAILED)).alias(
        "rejected_s3_uri"
    )
    exhausted_df = runs_df.where(F.col("failures") >= MAX_ATTEMPTS)
    return exhausted_df.select(
        "run_id", "outcome", "file.*", "error_message", rejected_uri
    )

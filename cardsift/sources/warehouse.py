"""Warehouse table layout under a single root folder. Each table is created on its first write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift import schemas
from cardsift.operators.gold import GoldObjects, review_queue
from cardsift.schemas import BATCH_KEY, INT, LOAD_KEY, schema
from cardsift.sources.tables import AuditedTable, AppendOnlyTable, SnapshotTable


class GoldTables:
    """The persisted Gold tables derived from a table of scored transactions."""

    def __init__(self, spark: SparkSession, path: str, source: AuditedTable):
        self.source = source
        self.totals = SnapshotTable(
            spark, f"{path}/totals", schema(schemas.GOLD_TOTALS, ("merged_until", INT))
        )
        self.daily_summary = SnapshotTable(
            spark, f"{path}/daily_summary", schemas.DAILY_SUMMARY
        )
        self.amount_bucket_summary = SnapshotTable(
            spark, f"{path}/amount_bucket_summary", schemas.AMOUNT_BUCKET_SUMMARY
        )
        self.risk_time_summary = SnapshotTable(
            spark, f"{path}/risk_time_summary", schemas.RISK_TIME_SUMMARY
        )

    def merged_until(self) -> int:
        """Return the high-water mark: the last source audit attempt merged into totals, or 0."""
        row = self.totals.read().select("merged_until").first()
        return row[0] if row else 0

    def read(self) -> GoldObjects:
        """Return the three summaries and the review queue, which is a view over the source."""
        return GoldObjects(
            self.daily_summary.read(),
            self.amount_bucket_summary.read(),
            self.risk_time_summary.read(),
            self.review_queue(),
        )

    def review_queue(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the review queue with any extra source columns listed in ``keep``."""
        return review_queue(self.source.read(), keep)


class Warehouse:
    """The tables of every layer from Bronze to Gold, plus their audit and operational logs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")

        self.gate_decisions = self.log("gate_decisions", schemas.GATE_DECISIONS)
        self.file_routes = self.log("file_routes", schemas.FILE_ROUTES)
        self.file_audit = self.log("file_audit", schemas.STORED_FILE_AUDIT)
        self.batch_audit = self.log("batch_audit", schemas.STORED_BATCH_AUDIT)
        self.publish_audit = self.log("publish_audit", schemas.PUBLISH_AUDIT)
        self.quarantine_audit = self.log("quarantine_audit", schemas.QUARANTINE_AUDIT)
        self.current_audit = SnapshotTable(
            spark, f"{root}/ops/current_audit", schemas.CURRENT_AUDIT
        )
        self.fingerprints = SnapshotTable(
            spark, f"{root}/ops/fingerprints", schemas.FINGERPRINTS
        )
        self.run_routes = SnapshotTable(
            spark, f"{root}/ops/run_routes", schemas.RUN_ROUTES
        )

        self.bronze = AuditedTable(
            f"{root}/bronze/transactions", schemas.BRONZE, self.file_audit, LOAD_KEY
        )
        self.silver = AuditedTable(
            f"{root}/silver/transactions", schemas.SILVER, self.batch_audit, BATCH_KEY
        )
        self.rejects = AuditedTable(
            f"{root}/rejects/silver", schemas.REJECTS, self.batch_audit, BATCH_KEY
        )
        self.quarantine = AuditedTable(
            f"{root}/rejects/bronze",
            schemas.BRONZE_REJECTS,
            self.quarantine_audit,
            ["upload_id"],
        )
        self.serving = AuditedTable(
            f"{root}/serving/transactions",
            schemas.SILVER,
            self.publish_audit,
            BATCH_KEY,
        )
        self.gold = GoldTables(spark, f"{root}/gold", self.serving)

    def log(self, name: str, table_schema: StructType) -> AppendOnlyTable:
        """Return the operational log table with the given name."""
        return AppendOnlyTable(self.spark, f"{self.root}/ops/{name}", table_schema)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

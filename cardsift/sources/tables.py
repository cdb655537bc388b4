"""Parquet tables that are append-only, so an interrupted job cannot corrupt existing rows.

Each append is a regular Spark write to its own partition, ``attempt=N``. In a transaction table,
rows become visible once a SUCCESS audit record references their batch and attempt. That record is
the only commit marker. Each table assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.operators.audit import with_batch_key, filter_by_keys, filter_successes
from cardsift.schemas import INT, schema
from cardsift.sources.filesystem import (
    escape_glob,
    make_exists_check,
    filter_existing_paths,
    last_match,
    resolve_path,
)
from cardsift.statuses import SUCCESS, WITHDRAWN

# Maximum number of attempt partitions passed to a reader as explicit paths.
_MAX_NAMED_ATTEMPTS = 2_000


def conform_to_schema(rows: DataFrame, target: StructType) -> DataFrame:
    """Select the target schema's columns by name, in schema order, casting where types differ."""
    source_types = dict(rows.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in target}
    return rows.selectExpr(
        *[
            c if source_types.get(c) == dtype else f"CAST({c} AS {dtype}) AS {c}"
            for c, dtype in target_types.items()
        ]
    )


def empty(spark: SparkSession, target: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in target
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class AppendOnlyTable:
    """An append-only table, such as an audit log. Reads as empty before its first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = table_schema
        self._partition_by = partition_by
        self._last_seen = 0

    def last_attempt(self, holding: str = "") -> int:
        """Return the latest attempt number (containing the file ``holding``, if given), or 0.

        The table is listed once. Attempt numbers are contiguous, so later calls only probe for the
        next partition, and streaming appends don't slow down as partitions accumulate.
        """
        exists = make_exists_check(self.spark)
        latest = self._last_seen
        if not (latest and exists(self._folder(latest))):
            latest_partition = last_match(self.spark, self.path, "attempt=*")
            latest = int(latest_partition.rpartition("=")[2]) if latest_partition else 0
        while exists(self._folder(latest + 1)):
            latest += 1
        self._last_seen = latest
        while latest and holding and not exists(f"{self._folder(latest)}/{holding}"):
            latest -= 1
        return latest

    def append(self, rows: DataFrame, attempt: int | None = None) -> DataFrame:
        """Write rows, by default as the next attempt, and return them as stored."""
        next_attempt = self.last_attempt() + 1
        attempt = attempt or next_attempt
        for skipped in range(next_attempt, attempt):
            filesystem, hadoop_path = resolve_path(self.spark, self._folder(skipped))
            filesystem.mkdirs(hadoop_path)
        writer = conform_to_schema(rows, self.schema).write.partitionBy(
            *self._partition_by
        )
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.parquet(self._folder(attempt))
        return self._read_folders(self._folder(attempt)).select(self.schema.names)

    def scan(self) -> DataFrame:
        """Return all rows written so far, including the ``attempt`` column."""
        latest = self.last_attempt()
        if not latest:
            return empty(self.spark, schema(self.schema, ("attempt", INT)))
        # Without the upper bound, Spark treats earlier and later scans in one plan as identical.
        return self._read_folders(self.path).where(f"attempt <= {latest}")

    def scan_named(self, attempts_df: DataFrame) -> DataFrame | None:
        """Scan the partitions listed in the ``attempt`` column, or return None if it lists none.

        Other partitions are neither listed nor read. Above ``_MAX_NAMED_ATTEMPTS``, the whole range
        from the lowest to the highest attempt is read instead, and the caller's join filters it.
        """
        distinct_df = attempts_df.select("attempt").dropna().distinct()
        attempts = sorted(
            attempt for (attempt,) in distinct_df.take(_MAX_NAMED_ATTEMPTS + 1)
        )
        if len(attempts) > _MAX_NAMED_ATTEMPTS:
            first, last = distinct_df.agg(F.min("attempt"), F.max("attempt")).first()
            return self.scan().where(F.col("attempt").between(first, last))
        folders = filter_existing_paths(
            self.spark, [self._folder(attempt) for attempt in attempts]
        )
        if not folders:
            return (
                empty(self.spark, schema(self.schema, ("attempt", INT)))
                if attempts
                else None
            )
        return self._read_folders(*folders)

    def read(self) -> DataFrame:
        """Return all records."""
        return self.scan().select(self.schema.names)

    def _folder(self, attempt: int) -> str:
        return f"{self.path}/attempt={attempt:09d}"

    def _read_folders(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(schema(self.schema, ("attempt", INT)))
        return reader.option("basePath", self.path).parquet(*map(escape_glob, folders))


class SnapshotTable(AppendOnlyTable):
    """A small table, such as a summary, where each write is a full snapshot."""

    def read(self) -> DataFrame:
        """Return the latest successfully written snapshot."""
        attempt = self.last_attempt(holding="_SUCCESS")
        if not attempt:
            return empty(self.spark, self.schema)
        return self._read_folders(self._folder(attempt)).select(self.schema.names)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the new snapshot and return them as stored."""
        return self.append(rows)


class AuditedTable(AppendOnlyTable):
    """A transaction table whose rows are committed in ``audit`` by ``key`` and ``rows_attempt``.

    A single write can contain any number of batches, so the file count scales with data volume
    rather than with the number of uploads.
    """

    def __init__(
        self,
        path: str,
        table_schema: StructType,
        audit: AppendOnlyTable,
        key: Sequence[str],
    ):
        super().__init__(audit.spark, path, table_schema)
        self.audit = audit
        self.key = list(key)

    def committed(self) -> DataFrame:
        """Return the latest SUCCESS record for each batch that has not since been withdrawn."""
        records = with_batch_key(self.audit.scan()).where(
            F.col("status").isin(SUCCESS, WITHDRAWN)
        )
        non_key_columns = [name for name in records.columns if name not in self.key]
        latest = F.max_by(F.struct(*non_key_columns), "attempt").alias("latest")
        return filter_successes(
            records.groupBy(self.key).agg(latest).select(*self.key, "latest.*")
        )

    def read(self, records: DataFrame | None = None) -> DataFrame:
        """Return all committed rows, or only those for the given ``committed`` records.

        The audit log acts as an index: only partitions referenced by the records are read.
        """
        if records is None:
            return filter_by_keys(self.scan(), self._named_by(None)).select(
                self.schema.names
            )
        df = self.read_if_any(records)
        return empty(self.spark, self.schema) if df is None else df

    def read_batch(self, *key: object) -> DataFrame:
        """Read the batch with this ``key`` from the single partition that contains it."""
        matches_key = reduce(
            and_, (F.col(n) == v for n, v in zip(self.key, key, strict=True))
        )
        return self.read(self.committed().where(matches_key)).where(matches_key)

    def view(self) -> DataFrame:
        """Return the committed rows as a lazy semi join that is not evaluated until queried."""
        keys_df = self._named_by(None)
        return (
            self.scan()
            .join(keys_df, keys_df.columns, "left_semi")
            .select(self.schema.names)
        )

    def read_if_any(self, records: DataFrame) -> DataFrame | None:
        """Return the rows for the given ``committed`` records, or None if there are no records."""
        keys_df = self._named_by(records)
        df = self.scan_named(keys_df)
        return (
            None
            if df is None
            else filter_by_keys(df, keys_df).select(self.schema.names)
        )

    def _named_by(self, records: DataFrame | None) -> DataFrame:
        records = self.committed() if records is None else records
        return records.select(*self.key, F.col("rows_attempt").alias("attempt"))

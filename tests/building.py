"""Test data builders. All transactions, files and audit records are synthetic."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.schemas import BRONZE, SOURCE_COLUMNS, SOURCE_FEATURES, SOURCE_HEADER
from cardsift.sources.inputs import INPUT_SCHEMAS

BUCKET = "s3://intake.example"
HEADER = ",".join(SOURCE_HEADER)


def make_timestamp(hours: float = 0) -> datetime:
    return datetime(2026, 8, 10, tzinfo=UTC) + timedelta(hours=hours)


def make_transaction(
    time, amount, batch: str = "a", label=0, loaded: float = 0, **overrides
) -> dict:
    """Build a Bronze row with features defaulting to 0."""
    return {
        "time": time,
        **dict.fromkeys(SOURCE_FEATURES, 0.0),
        "amount": amount,
        "class": label,
        "load_ts": make_timestamp(loaded),
        "source_file": f"{batch}.csv",
        "source_s3_uri": f"{BUCKET}/landing/{batch}.csv",
        "batch_id": batch,
        "ingestion_date": make_timestamp(loaded).date(),
        "run_id": f"bronze_{batch}",
    } | overrides


def make_audit_record(batch: str = "a", status: str = "SUCCESS", **overrides) -> dict:
    """Build a record for the file audit or batch audit table."""
    return {
        "source_file_name": f"{batch}.csv",
        "source_s3_uri": f"{BUCKET}/landing/{batch}.csv",
        "batch_id": batch,
        "run_id": f"bronze_{batch}",
        "status": status,
        "started_ts": make_timestamp(),
        "target_table": "bronze.transactions_raw",
    } | overrides


def make_load_event(event_id: int, run: str, status: str, **overrides) -> dict:
    return (
        make_audit_record(
            run, status, run_id=run, event_id=event_id, event_ts=make_timestamp()
        )
        | overrides
    )


def make_csv_line(time, amount, label=0, **features) -> str:
    row = make_transaction(time, amount, label=label, **features)
    return ",".join(str(row[name]) for name in SOURCE_COLUMNS)


def make_csv_content(*lines: str, header: str = HEADER, end: str = "\n") -> str:
    return end.join([header, *lines]) + end


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def make_upload(
    upload_id: int, key: str, content: str, etag: str | None = None, **overrides
) -> dict:
    """Build a landing file record. By default, modification times follow upload ID order."""
    return {
        "upload_id": upload_id,
        "object_key": key,
        "etag": f'"{etag or sha256(content)[:32]}"',
        "size_bytes": len(content.encode()),
        "modified_ts": make_timestamp(upload_id),
        "content": content,
    } | overrides


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BRONZE
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a file to a streaming input table, with a later mtime than the existing files."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"{file_index}.parquet"
    pq.write_table(_to_arrow_table(rows, INPUT_SCHEMAS[name]), path)
    _set_mtime(path, file_index)


def write_landing_file(
    landing_dir: Path, name: str, content: str, hours: float = 0
) -> None:
    """Write a file to the landing directory without newline translation."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    _set_mtime(path, hours)


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid content so that any job reading them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_text("Corrupted by a test.")


def _set_mtime(path: Path, hours: float) -> None:
    os.utime(path, (make_timestamp(hours).timestamp(),) * 2)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]

"""Tests for persisted tables and scratch directories."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardsift.schemas import INT, LONG, STRING, schema
from cardsift.sources import tables
from cardsift.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from cardsift.sources.tables import AuditedTable, AppendOnlyTable, SnapshotTable
from tests.building import make_df, values

ROW_SCHEMA = schema(("key", STRING), ("value", LONG))
RECORD_SCHEMA = schema(("key status", STRING), ("rows_attempt", INT))


@pytest.fixture
def rows(spark):
    def build_df(**values_by_key):
        return make_df(
            spark,
            [
                {"key": k, "value": v}
                for k, key_values in values_by_key.items()
                for v in key_values
            ],
            ROW_SCHEMA,
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    root = tmp_path / "odd [name] {1}*"
    return AuditedTable(
        f"{root}/rows",
        ROW_SCHEMA,
        AppendOnlyTable(spark, f"{root}/audit", RECORD_SCHEMA),
        ["key"],
    )


@pytest.fixture
def audit(spark, table):
    def append_audit_records(keys, status="SUCCESS"):
        common_fields = {"status": status, "rows_attempt": table.last_attempt()}
        return table.audit.append(
            make_df(
                spark, [common_fields | {"key": key} for key in keys], RECORD_SCHEMA
            )
        )

    return append_audit_records


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert (table.read().count(), table.committed().count(), table.last_attempt()) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_read_returns_only_rows_from_latest_committed_attempt_per_key(
    table, rows, audit, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    table.append(rows(a=[1, 1], b=[2], c=[3], d=[4], unaudited=[5]))
    assert table.read().isEmpty()
    audit("abcd")
    table.append(rows(a=[6], b=[7]))
    audit("a", "FAILED")
    assert values(table.read(), "value") == [1, 1, 2, 3, 4]
    audit("bc")
    audit("d", "WITHDRAWN")
    assert values(table.read(), "key", "value") == [("a", 1), ("a", 1), ("b", 7)]


def test_reading_new_batches_skips_older_writes(table, rows, audit):
    table.append(rows(a=[1]))
    table.append(rows(b=[2]))
    for file in Path(table.path).glob("attempt=*1/*.parquet"):
        file.write_text("Deliberately corrupted, so that reading it fails.")
    new_audit_df = audit("b")
    assert values(table.read_if_any(new_audit_df), "value") == [2]
    assert table.read_if_any(new_audit_df.limit(0)) is None


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, rows):
    snapshot = SnapshotTable(spark, str(tmp_path), ROW_SCHEMA)
    snapshot.replace(rows(a=[1]))
    with pytest.raises(PySparkException):
        snapshot.replace(
            spark.range(2).select(F.lit("x").alias("key"), F.expr("1 div id AS value"))
        )
    assert values(snapshot.read(), "value") == [1]
    snapshot.replace(snapshot.read().withColumn("value", F.col("value") + 1))
    assert values(snapshot.read(), "value") == [2]


def test_append_only_table_keeps_duplicates_and_resolves_columns_by_name(
    spark, tmp_path, rows
):
    log_table = AppendOnlyTable(spark, str(tmp_path), ROW_SCHEMA)
    log_table.append(rows(a=[1]))
    log_table.append(rows(a=[1]).select("value", F.lit(0).alias("surplus"), "key"))
    assert values(log_table.read(), "key", "value") == [("a", 1), ("a", 1)]


def test_readers_see_new_writes_without_relisting_table(
    spark, tmp_path, rows, monkeypatch
):
    writer, reader, idle_reader = (
        SnapshotTable(spark, str(tmp_path), ROW_SCHEMA) for _ in range(3)
    )
    writer.replace(rows(a=[1]))
    assert [table.last_attempt() for table in (writer, reader, idle_reader)] == [
        1,
        1,
        1,
    ]
    with monkeypatch.context() as patch:
        patch.setattr(tables, "last_match", None)
        writer.replace(rows(a=[2]))
        writer.append(rows(a=[5]), attempt=5)
        assert (reader.last_attempt(), values(reader.read(), "value")) == (5, [5])
        assert values(reader.scan(), "attempt", "value") == [(1, 1), (2, 2), (5, 5)]
    for expired_dir in tmp_path.glob("attempt=*[12]"):
        shutil.rmtree(expired_dir)
    assert values(idle_reader.read(), "value") == [5]


def test_scratch_scope_removes_only_directories_it_created(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    existing_dir = Path(create_scratch_folder(spark, "kept"))
    with scratch_scope(spark):
        assert materialize(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [existing_dir]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)

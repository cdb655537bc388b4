"""Tests for CSV export ordering, formatting, overwrites and partial failures."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cardsift.schemas import QUEUE_FILTERS
from cardsift.sources import exports
from cardsift.sources.exports import QUEUE_HEADERS, QueueExport, ReportExport
from tests.building import values

HEADER_LINE = ",".join(QUEUE_HEADERS.values()) + "\n"
HIGH, LOW = ({"priorities": [name], "row_limit": 1} for name in ("High", "Low"))
NO_MATCH_FILTER = {"search_text": "no such ID"}


@pytest.fixture
def many_files(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", 5_000)


@pytest.fixture
def break_one_task(monkeypatch):
    """Return a callable that makes only the third task of each subsequent export fail."""
    original_writer = exports._csv_writer

    def failing_writer(df, **options):
        error_expr = F.when(F.spark_partition_id() == 2, F.raise_error("Executor lost"))
        last_column = df.columns[-1]
        return original_writer(
            df.withColumn(last_column, error_expr.otherwise(F.col(last_column))),
            **options,
        )

    return lambda: monkeypatch.setattr(exports, "_csv_writer", failing_writer)


def read_csv_parts(folder):
    parts = sorted(Path(folder).glob("*.csv"))
    return [
        list(csv.reader(part.read_text(encoding="utf-8").splitlines()))
        for part in parts
    ]


def test_read_raises_before_first_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been exported"):
        QueueExport(spark, str(tmp_path)).read()


def test_report_export_raises_instead_of_truncating(spark, tmp_path):
    with pytest.raises(ValueError, match="not 1,500"):
        ReportExport(spark, str(tmp_path)).write(spark.range(1_500), ["id"])


def test_report_export_quotes_all_fields_and_uses_crlf(spark, mounted, tmp_path):
    report_df = spark.sql(
        """SELECT * FROM VALUES (' a "b", é', 0.50), (NULL, NULL), ('', 1) AS t(a_note, share)"""
    )
    export = ReportExport(spark, mounted)
    export.write(report_df, ["share"])
    lines = ['"A Note","Share"', '"",""', '" a ""b"", é","0.50"', '"","1.00"']
    [part] = tmp_path.rglob("*.csv")
    assert part.read_bytes().decode() == "".join(f"{line}\r\n" for line in lines)
    assert values(export.read_lines(), "line_number", "line_text") == list(
        enumerate(lines, 1)
    )

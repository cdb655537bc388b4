"""Tests for quarantining files and lines, and reconciling landing files with the audit tables."""

from __future__ import annotations

import pytest

from cardsift.operators.progress import reconcile_landing
from cardsift.plans.quarantine import quarantine_uploads
from cardsift.schemas import BATCH_AUDIT, FILE_AUDIT, LANDING_FILES, SEEN_FILES
from cardsift.sources.landing import UploadTable
from cardsift.sources.landing_folder import LandingFolder
from tests.building import (
    BUCKET,
    HEADER,
    make_audit_record,
    make_csv_content,
    make_csv_line,
    write_landing_file,
    make_df,
    make_timestamp,
    make_upload,
    values,
)

# Lines with a reject reason are deliberately malformed; the rest should not be quarantined.
LINE_CASES = [
    (make_csv_line(1, 5), None, None),
    ("", None, None),
    (make_csv_line(2, '"1,204.50"', v3="n/a"), "BAD_VALUE", "v3,amount"),
    (make_csv_line(3, -1, label=7, v1="", v2='" "'), None, None),
    ("  4,x ", "TOO_FEW_CELLS", "v1"),
    ("   ", None, None),
    (make_csv_line(5, 5) + ",x", "TOO_MANY_CELLS", ""),
    (make_csv_line("1e9", 5, label="1.0"), "BAD_VALUE", "time,class"),
    (HEADER, "BAD_VALUE", HEADER.lower()),
]


def make_upload_table(spark, *uploads):
    return UploadTable(make_df(spark, uploads, LANDING_FILES), BUCKET)


@pytest.mark.parametrize("source", ["table", "folder"])
def test_quarantine_preserves_raw_text_and_line_numbers(
    spark, warehouse, tmp_path, configure, source
):
    configure("spark.sql.files.maxPartitionBytes", 3_000)
    cases = LINE_CASES * 10
    header = f"\N{BOM}\r\n{HEADER}"
    line_endings = {"a.csv": "\n", "_b.csv": "\r\n", "c.csv": "\r"}
    contents = {
        name: make_csv_content(*[case[0] for case in cases], header=header, end=eol)
        for name, eol in line_endings.items()
    }
    contents["d.csv"] = HEADER
    for name, content in contents.items():
        write_landing_file(tmp_path / "landing", name, content)
    uploads = [
        make_upload(n, f"landing/{name}", contents[name])
        for n, name in enumerate(contents)
    ]
    landing = {
        "table": make_upload_table(spark, *uploads),
        "folder": LandingFolder(spark, str(tmp_path / "landing")),
    }[source]

    malformed_lines = [
        (line_number, *case)
        for line_number, case in enumerate(cases, start=3)
        if case[1]
    ]
    expected = [
        (f"landing/{name}", *line)
        for name in sorted(line_endings)
        for line in malformed_lines
    ]
    rejects_df = quarantine_uploads(landing, warehouse)
    assert values(
        rejects_df, "object_key", "line_number", "raw_line", "reason", "bad_columns"
    ) == [
        *expected,
        ("landing/d.csv", 0, None, "NO_ROWS", None),
    ]


def test_rejects_are_written_once_across_failures_reruns_and_new_uploads(
    spark, warehouse, monkeypatch
):
    initial_uploads = [
        make_upload(1, "landing/a.csv", ""),
        make_upload(2, "landing/b.csv", make_csv_content(make_csv_line(1, 5))),
    ]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse.quarantine_audit, "append", None)
        quarantine_uploads(make_upload_table(spark, *initial_uploads), warehouse)
    assert values(
        quarantine_uploads(make_upload_table(spark, *initial_uploads), warehouse),
        "upload_id",
    ) == [1]

    landing = make_upload_table(
        spark,
        *initial_uploads,
        make_upload(3, "landing/copy.csv", ""),
        make_upload(4, "other/x", ""),
    )
    assert values(quarantine_uploads(landing, warehouse), "upload_id") == [1, 3]
    monkeypatch.setattr(landing, "inspect", None)
    assert values(quarantine_uploads(landing, warehouse), "upload_id") == [1, 3]
    audit_rows = values(warehouse.quarantine_audit.read(), "upload_id", "reject_count")
    assert audit_rows == [(1, 1), (2, 0), (3, 1)]


def test_reconciliation_reports_stage_of_each_file(spark):
    # Name: (upload hours, is seen, file statuses, batch statuses, expected stage, expected result).
    cases = {
        "new": ([-5, 5], False, [], [], "NOT_STARTED", "PENDING"),
        "old": ([0], False, [], [], "NOT_STARTED", "IGNORED"),
        "dropped": ([], True, [], ["SUCCESS"], "NOT_STARTED", "STRANDED"),
        "hung": ([1], True, ["RUNNING"], [], "RUNNING", "STRANDED"),
        "half": (
            [],
            True,
            ["FAILED", "SUCCESS"],
            ["FAILED"],
            "BRONZE_DONE",
            "STRANDED",
        ),
        "failed": ([1], True, ["RUNNING", "FAILED"], [], "FAILED", "UNMOVED"),
        "copy": (
            [],
            True,
            ["FAILED", "DUPLICATE_CONTENT"],
            [],
            "DUPLICATE_CONTENT",
            "PASS",
        ),
        "done": ([], True, ["SUCCESS"] * 2, ["SUCCESS"] * 2, "SILVER_DONE", "PASS"),
    }
    uploads = [make_upload(0, "landing/folder/", "")]
    seen_files = []
    audits = ([], [])
    for name, (hours, is_seen, *statuses_per_audit, _, _) in cases.items():
        key = f"landing/{name}.csv"
        uploads += [make_upload(hour, key, "", etag=name) for hour in hours]
        seen_files += [{"object_key": key, "etag": name}] * is_seen
        for audit_rows, statuses in zip(audits, statuses_per_audit):
            audit_rows += [
                make_audit_record(name, status, batch_id=f"s3_{name}")
                for status in statuses
            ]
    results_df = reconcile_landing(
        make_upload_table(spark, *uploads).listing(),
        make_df(spark, seen_files, SEEN_FILES),
        make_df(spark, audits[0], FILE_AUDIT),
        make_df(spark, audits[1], BATCH_AUDIT),
        BUCKET,
        start_after=make_timestamp(),
    )
    assert values(results_df, "etag", "in_landing", "stage", "result") == sorted(
        (name, bool(case[0]), *case[-2:]) for name, case in cases.items()
    )

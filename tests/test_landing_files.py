"""Tests for listing, reading and skipping landing files on any filesystem Spark can access."""

from __future__ import annotations

import hashlib
import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from cardsift.operators.progress import upload_outcomes
from cardsift.plans.gate import IngestionHistory, fingerprint_files, gate_uploads
from cardsift.plans.landing import load_pending, process_folder
from cardsift.schemas import FILE_AUDIT, LANDING_FILES, SEEN_FILES
from cardsift.sources import filesystem, frames, landing_folder, raw_files
from cardsift.sources.inputs import stream_upload_notifications
from cardsift.sources.landing_folder import LandingFolder
from cardsift.sources.tables import empty
from cardsift.streaming import runner
from cardsift.streaming.ingest import ingest_folder
from tests.building import (
    HEADER,
    make_audit_record,
    make_csv_content,
    make_csv_line,
    append_stream_file,
    write_landing_file,
    make_df,
    sha256,
    make_upload,
    values,
)

OUTCOME_COLUMNS = (
    "upload_id",
    "status",
    "hash_source",
    "content_sha256",
    "bronze_row_count",
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def opened(monkeypatch):
    """Record the names of files whose status is looked up, which precedes every read."""
    names = set()
    original_file_states = landing_folder.file_states

    def spy_file_states(spark, uris):
        names.update(uri.rpartition("/")[2] for uri in uris)
        return original_file_states(spark, uris)

    monkeypatch.setattr(landing_folder, "file_states", spy_file_states)
    return names


def make_valid_csv(elapsed_seconds, lines=1):
    return make_csv_content(
        *[make_csv_line(elapsed_seconds, 5 + i) for i in range(lines)]
    )


def stage_uploads(landing, entries):
    """Write files from ``(etag, content)`` pairs and return upload notifications, oldest first."""
    for upload_id, (_, content) in enumerate(entries):
        write_landing_file(landing, f"{upload_id}.csv", content)
    return [
        make_upload(n, f"landing/{n}.csv", text, etag)
        for n, (etag, text) in enumerate(entries)
    ]


def reference_outcomes(entries):
    hash_by_etag, outcomes = {}, []
    for upload_id, (etag, content) in enumerate(entries):
        if etag in hash_by_etag:
            outcomes.append(
                (upload_id, "DUPLICATE_CONTENT", "AUDIT", hash_by_etag[etag], None)
            )
        elif sha256(content) in hash_by_etag.values():
            outcomes.append(
                (upload_id, "DUPLICATE_CONTENT", "BYTES", sha256(content), None)
            )
        elif not content.startswith(HEADER):
            outcomes.append((upload_id, "FAILED", "BYTES", sha256(content), None))
        else:
            hash_by_etag[etag] = sha256(content)
            outcomes.append(
                (
                    upload_id,
                    "SUCCESS",
                    "BYTES",
                    sha256(content),
                    content.count("\n") - 1,
                )
            )
    return outcomes


def read_outcomes(warehouse):
    outcomes_df = upload_outcomes(
        warehouse.gate_decisions.read(), warehouse.file_audit.read()
    )
    return values(outcomes_df, *OUTCOME_COLUMNS)


def test_paginated_listing_returns_all_files(spark, landing, mounted, monkeypatch):
    monkeypatch.setattr(filesystem, "_ENTRIES_PER_PAGE", 3)
    monkeypatch.setattr(frames, "_RECORDS_AT_ONCE", 25)
    names = [f"day={n % 20}/{n}.csv" for n in range(40)] + [
        f"{n}.csv" for n in range(9)
    ]
    names += ["_a.csv", ".b", "_c/.d/e/é 10:30 [1].csv"]
    for size, name in enumerate(names):
        write_landing_file(landing, name, "x" * size)
    (landing / "nothing").mkdir()
    listing_df = LandingFolder(spark, f"{mounted}/landing").listing()
    expected = sorted((f"landing/{name}", size) for size, name in enumerate(names))
    assert values(listing_df, "object_key", "size_bytes") == expected
    footers = [
        pq.read_metadata(uri.removeprefix("file://")) for uri in listing_df.inputFiles()
    ]
    assert sorted(footer.num_rows for footer in footers) == [2, 25, 25]


def test_missing_landing_folder_raises(spark, landing):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(landing)).listing()


def test_regular_files_load_via_session_filesystem_without_python_workers(
    spark, landing, mounted, monkeypatch
):
    monkeypatch.setattr(DataFrame, "mapInArrow", None)
    write_landing_file(landing, "süd/a+b %20 [1].csv", make_valid_csv(1, lines=3))
    write_landing_file(
        landing,
        "_staging/day=1/b#?.csv",
        make_csv_content(make_csv_line(2, 5), HEADER.lower()),
    )
    write_landing_file(landing, "empty.csv", "")
    warehouse = process_folder(spark, f"{mounted}/landing", f"{mounted}/warehouse")
    assert values(warehouse.file_routes.read(), "routed_key", "bronze_row_count") == [
        ("archive/_staging/day=1/b#?.csv", 2),
        ("archive/süd/a+b %20 [1].csv", 3),
        ("reject/validation_failed/empty.csv", None),
    ]
    uris = set(values(warehouse.bronze.read().where("time = 1"), "source_s3_uri"))
    assert uris == {f"{mounted}/landing/süd/a+b %20 [1].csv"}
    assert values(warehouse.gold.daily_summary.read(), "transaction_count") == [4]


@pytest.mark.parametrize("arrow_reaches_store", [True, False])
def test_streaming_large_or_specially_named_files_preserves_hashes_and_row_counts(
    spark, landing, mounted, warehouse, monkeypatch, arrow_reaches_store
):
    if not arrow_reaches_store:
        monkeypatch.setattr(
            raw_files, "_resolved", lambda resolve, uri: resolve(uri)[1].toString()
        )
    contents = {
        "_hidden.csv": make_valid_csv(1),
        "plain.csv.GZ": make_valid_csv(2),
        "large.csv": make_valid_csv(3, lines=50),
    }
    for name, content in contents.items():
        write_landing_file(landing, name, content)
    load_pending(
        LandingFolder(spark, f"{mounted}/landing", held_bytes=1_000), warehouse
    )
    assert values(
        warehouse.bronze.committed(),
        "source_file",
        "content_sha256",
        "bronze_row_count",
    ) == [
        (name, sha256(text), text.count("\n") - 1)
        for name, text in sorted(contents.items())
    ]


def test_chunks_split_on_line_endings_and_oversized_line_raises(monkeypatch):
    chunks = iter([b"ab", b"c\r", b"\nd", b"e\nf", b""])
    assert list(raw_files._iter_line_aligned_chunks(lambda _: next(chunks))) == [
        b"abc\r",
        b"\n",
        b"de\n",
        b"f",
    ]
    monkeypatch.setattr(raw_files, "MAX_LINE_BYTES", 10)
    with pytest.raises(OSError, match="longer than 10 bytes"):
        list(raw_files._iter_line_aligned_chunks(lambda _: b"xxx"))


def test_fingerprints_empty_and_non_utf8_files(spark, landing):
    write_landing_file(landing, "empty.csv", "")
    # This file is deliberately not UTF-8.
    content = b"\xff\xfe\x00\n\xc3"
    (landing / "binary.csv").write_bytes(content)
    fingerprints_df = fingerprint_files(
        LandingFolder(spark, str(landing)), files_per_step=1
    )
    assert values(
        fingerprints_df, "size_bytes", "content_sha256", "data_line_count", "verdict"
    ) == [
        (0, sha256(""), 0, "EMPTY"),
        (5, hashlib.sha256(content).hexdigest(), 1, "BAD_HEADER"),
    ]


def test_read_failure_does_not_affect_other_files(spark, landing, warehouse):
    write_landing_file(landing, "sound.csv", make_valid_csv(1))
    fs, path = filesystem.resolve_path(spark, str(landing / "damaged.csv"))
    stream = fs.create(path)
    stream.write(make_valid_csv(2, lines=40).encode())
    stream.close()
    # The file is deliberately corrupted: it no longer matches the checksum that Hadoop stored.
    write_landing_file(landing, "damaged.csv", make_valid_csv(3, lines=40))
    load_pending(LandingFolder(spark, str(landing)), warehouse)
    assert values(warehouse.bronze.read(), "source_file") == ["sound.csv"]
    routes = values(warehouse.file_routes.read(), "routed_key")
    assert routes == ["reject/validation_failed/damaged.csv"]


def test_file_overwritten_after_gating_loads_only_new_version(
    spark, landing, warehouse
):
    write_landing_file(landing, "a.csv", make_valid_csv(1))
    gate_uploads(LandingFolder(spark, str(landing)), warehouse)
    write_landing_file(landing, "a.csv", make_valid_csv(2), hours=1)
    load_pending(LandingFolder(spark, str(landing)), warehouse)
    assert values(warehouse.bronze.read(), "time") == [2]
    assert values(warehouse.bronze.committed(), "content_sha256") == [
        sha256(make_valid_csv(2))
    ]


def test_known_etag_is_deduplicated_with_stored_hash_without_opening_file(
    spark, landing, warehouse, opened
):
    notifications = stage_uploads(
        landing,
        [
            ("old", make_valid_csv(0)),
            ("new", make_valid_csv(1)),
            ("new", make_valid_csv(2)),
        ],
    )
    prior_audit_df = make_df(
        spark, [make_audit_record(source_etag="old", content_sha256="ab")], FILE_AUDIT
    )
    for inventory in (notifications[:2], notifications):
        folder = LandingFolder(
            spark, str(landing), make_df(spark, inventory, LANDING_FILES)
        )
        load_pending(
            folder,
            warehouse,
            IngestionHistory(empty(spark, SEEN_FILES), prior_audit_df),
        )
    duplicates_df = warehouse.file_audit.read().where("status = 'DUPLICATE_CONTENT'")
    assert values(
        duplicates_df,
        "source_etag",
        "content_sha256",
        "file_size_bytes",
        "routed_s3_uri",
    ) == [
        (
            "new",
            sha256(make_valid_csv(1)),
            len(make_valid_csv(2)),
            f"file:{landing.parent}/reject/duplicates/2.csv",
        ),
        (
            "old",
            "ab",
            len(make_valid_csv(0)),
            f"file:{landing.parent}/reject/duplicates/0.csv",
        ),
    ]
    assert opened == {"1.csv"}


@pytest.mark.parametrize(("feed_files", "files_per_step"), [(1, 99), (1, 7), (3, 99)])
def test_notification_stream_matches_sequential_processing(
    spark, landing, warehouse, tmp_path, monkeypatch, opened, feed_files, files_per_step
):
    # The third file duplicates the second and is not loaded, so the fourth can reuse its ETag.
    entries = [
        ("a", "bad"),
        ("a", make_valid_csv(1)),
        ("b", make_valid_csv(1)),
        ("b", make_valid_csv(2)),
        ("a", make_valid_csv(3)),
    ]
    rng = random.Random(4)
    entries += [
        (rng.choice("bcde"), rng.choice(["", *map(make_valid_csv, range(6))]))
        for _ in range(7)
    ]
    notifications = stage_uploads(landing, entries)
    chunk_size = len(entries) // feed_files
    for start in range(0, len(entries), chunk_size):
        append_stream_file(
            tmp_path,
            "landing_files",
            notifications[start : start + chunk_size] + notifications[:1],
        )
    monkeypatch.setattr(landing_folder, "walk", None)

    def run_ingestion():
        stream_df = stream_upload_notifications(
            spark, str(tmp_path / "landing_files.parquet"), files_per_trigger=1
        )
        ingest_folder(
            str(landing),
            warehouse,
            None,
            files_per_step,
            inventory=stream_df,
            bronze_only=True,
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LandingFolder, "changed", None)
        run_ingestion()
    run_ingestion()
    expected = reference_outcomes(entries)
    assert read_outcomes(warehouse) == expected
    assert warehouse.bronze.read().count() == sum(
        row[1] == "SUCCESS" for row in expected
    )
    assert {f"{row[0]}.csv" for row in expected if row[2] == "BYTES"} <= opened


def test_notification_stream_updates_gold_skips_duplicate_reads_and_rerun_is_noop(
    spark, landing, warehouse, tmp_path, monkeypatch, opened
):
    notifications = stage_uploads(landing, [("same", make_valid_csv(1))] * 30)
    append_stream_file(
        tmp_path,
        "landing_files",
        [*notifications, make_upload(30, "landing/absent.csv", make_valid_csv(2))],
    )
    original_handler = runner.handle_delivery
    micro_batch_counter = count()
    monkeypatch.setattr(landing_folder, "walk", None)
    monkeypatch.setattr(
        runner,
        "handle_delivery",
        lambda *args: (next(micro_batch_counter), original_handler(*args)),
    )
    for _ in range(2):
        stream_df = stream_upload_notifications(
            spark, str(tmp_path / "landing_files.parquet")
        )
        ingest_folder(str(landing), warehouse, inventory=stream_df).awaitTermination()
    statuses = [row[1] for row in read_outcomes(warehouse)]
    assert statuses == ["SUCCESS", *["DUPLICATE_CONTENT"] * 29, "FAILED"]
    assert opened == {"0.csv", "absent.csv"} and next(micro_batch_counter) == 1
    assert values(warehouse.gold.daily_summary.read(), "transaction_count") == [1]

"""End-to-end tests on real CSV files: duplicate, invalid and late files, reruns and crashes."""

from __future__ import annotations

import gzip
import inspect
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardsift.operators import files
from cardsift.plans.gate import gate_uploads
from cardsift.plans.landing import process_folder, process_landing
from cardsift.plans.publish import ServingMismatchError
from cardsift.plans.validation import validate_warehouse
from cardsift.queries import common
from cardsift.schemas import LANDING_FILES, SOURCE_COLUMNS
from cardsift.sources.landing import UploadTable
from cardsift.sources.landing_folder import LandingFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import AppendOnlyTable
from cardsift.streaming.ingest import ingest_folder
from tests import awkward
from tests.building import (
    BUCKET,
    HEADER,
    make_csv_content,
    make_csv_line,
    write_landing_file,
    make_df,
    sha256,
    make_upload,
    values,
)
from tests.comparing import assert_same_rows, get_exchange_columns

# Four rows, including one duplicate and one invalid row.
VALID_CSV = make_csv_content(
    make_csv_line(10, 5),
    make_csv_line(10, 5),
    make_csv_line(90_000, 700, 1),
    make_csv_line(20, -1),
)
LATE_ARRIVING_CSV = make_csv_content(make_csv_line(15, 5))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "the bucket" / "landing"


def read_daily_counts(warehouse):
    return values(
        warehouse.gold.daily_summary.read(), "transaction_date", "transaction_count"
    )


def test_process_folder_loads_all_layers_idempotently(spark, landing, warehouse):
    write_landing_file(landing, "süd/a+b %20 [1].csv", VALID_CSV, hours=1)
    write_landing_file(landing, "copy.csv", VALID_CSV, hours=2)
    write_landing_file(landing, "empty.csv", "")
    write_landing_file(landing, "partial.csv", "Time,Amount\n1,2\n")
    write_landing_file(landing, "invalid.csv", make_csv_content(make_csv_line(1, -5)))
    process_folder(spark, str(landing), warehouse.root)

    routes_df = warehouse.file_routes.read()
    assert values(
        routes_df, "routed_key", "status", "bronze_row_count", "serving_row_count"
    ) == [
        ("archive/süd/a+b %20 [1].csv", "SUCCESS", 4, 2),
        ("reject/duplicates/copy.csv", "DUPLICATE_CONTENT", None, None),
        ("reject/validation_failed/empty.csv", "FAILED", None, None),
        ("reject/validation_failed/invalid.csv", "FAILED", 1, 0),
        ("reject/validation_failed/partial.csv", "FAILED", None, None),
    ]
    same_hash_df = warehouse.file_audit.read().where(
        F.col("content_sha256") == sha256(VALID_CSV)
    )
    assert values(
        same_hash_df, "status", "source_row_count", "bronze_row_count", "routed_s3_uri"
    ) == [
        (
            "DUPLICATE_CONTENT",
            None,
            None,
            f"file:{landing.parent}/reject/duplicates/copy.csv",
        ),
        ("RUNNING", 4, None, None),
        ("SUCCESS", 4, 4, None),
    ]
    count_columns = [
        "bronze_row_count",
        "duplicate_rows_removed",
        "invalid_rows_removed",
        "silver_row_count",
    ]
    successful_batches_df = warehouse.batch_audit.read().where("status = 'SUCCESS'")
    assert values(successful_batches_df, *count_columns) == [(1, 0, 1, 0), (4, 1, 1, 2)]
    assert values(warehouse.rejects.read(), "amount") == [-5, -1]
    assert read_daily_counts(warehouse) == [
        (date(2026, 8, 1), 1),
        (date(2026, 8, 2), 1),
    ]

    paths_before_rerun = sorted(landing.parent.parent.rglob("*"))
    process_folder(spark, str(landing), warehouse.root)
    assert sorted(landing.parent.parent.rglob("*")) == paths_before_rerun

    write_landing_file(landing, "partial.csv", LATE_ARRIVING_CSV, hours=900)
    write_landing_file(landing, "copy.csv", VALID_CSV, hours=901)
    process_folder(spark, str(landing), warehouse.root)
    assert read_daily_counts(warehouse) == [
        (date(2026, 8, 1), 2),
        (date(2026, 8, 2), 1),
    ]
    for name, results_df in validate_warehouse(warehouse).items():
        assert set(values(results_df, "result")) == {"PASS"}, name


@pytest.mark.parametrize("watched", [False, True])
def test_processes_all_files_and_isolates_failures(spark, landing, warehouse, watched):
    def run_ingestion():
        if watched:
            ingest_folder(str(landing), warehouse).awaitTermination()
        else:
            process_folder(spark, str(landing), warehouse.root)
        return values(warehouse.file_routes.read(), "routed_key")

    write_landing_file(landing, "good.csv", VALID_CSV, hours=1_000)
    assert run_ingestion() == ["archive/good.csv"]
    names = [
        "good.csv",
        "30 days old.csv",
        "_a.csv",
        ".b.csv",
        "plain.csv.gz",
        "pay 10:30.csv",
    ]
    for index, name in enumerate(names):
        write_landing_file(
            landing, name, make_csv_content(make_csv_line(index, 5)), hours=280
        )
    write_landing_file(landing, "_sub/empty.csv", "")
    (landing / "packed.csv.gz").write_bytes(gzip.compress(LATE_ARRIVING_CSV.encode()))
    failed = [
        "reject/validation_failed/_sub/empty.csv",
        "reject/validation_failed/packed.csv.gz",
    ]
    expected = sorted([f"archive/{name}" for name in ["good.csv", *names]] + failed)
    assert run_ingestion() == run_ingestion() == expected
    audit_df = warehouse.file_audit.read().where("status <> 'RUNNING'")
    assert values(audit_df, "status") == ["FAILED"] * 2 + ["SUCCESS"] * 7
    assert warehouse.serving.read().count() == 8


def test_unreadable_file_is_audited_and_routed(spark, landing, warehouse):
    write_landing_file(landing, "a.csv", VALID_CSV)
    (landing / "loop.csv").symlink_to("loop.csv")
    uploads = [
        make_upload(1, "landing/loop.csv", LATE_ARRIVING_CSV),
        make_upload(2, "landing/a.csv", VALID_CSV),
    ]
    process_folder(
        spark,
        str(landing),
        warehouse.root,
        None,
        make_df(spark, uploads, LANDING_FILES),
    )
    routes = values(warehouse.file_routes.read(), "routed_key")
    assert routes == ["archive/a.csv", "reject/validation_failed/loop.csv"]
    [error] = values(
        warehouse.file_audit.read().where("status = 'FAILED'"), "error_message"
    )
    assert error.startswith("The file can't be read")


def test_hashes_only_pending_uploads_without_shuffling_content(
    spark, sample_folder, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    source = common.load_uploads(spark, sample_folder)
    pending_df = materialize(source.listing().limit(3))
    plan = source.inspect(pending_df)._jdf.queryExecution().executedPlan()
    assert plan.toString().rindex("sha2") < plan.toString().index("BroadcastHashJoin")
    assert "content" not in get_exchange_columns(source.inspect(pending_df))
    assert "content" not in get_exchange_columns(source.data_lines(pending_df))


def test_uploads_above_limit_are_not_broadcast(
    spark, sample_folder, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("cardsift.sources.landing._MAX_BROADCAST_UPLOADS", 2)
    source = common.load_uploads(spark, sample_folder)
    inspected_df = source.inspect(materialize(source.listing().limit(3)))
    assert (
        "Broadcast" not in inspected_df._jdf.queryExecution().executedPlan().toString()
    )
    assert inspected_df.where("content_sha256 IS NOT NULL").count() == 3


@pytest.mark.parametrize("held_bytes", [0, 1 << 20])
def test_folder_and_table_sources_return_same_rows(
    spark, landing, configure, held_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 1_500)
    # The last file is deliberately malformed: a line with far too many fields, an unclosed quote,
    # lines containing only a tab or a control character, and a quoted field full of commas.
    contents = [entry["content"] for entry in awkward.landing_files()]
    quoted_commas_line = make_csv_line(5, 6, v2='"' + "," * 30_001 + '"')
    extra_fields_line = make_csv_line(1, 2) + "," * 30_000
    contents.append(
        make_csv_content(
            extra_fields_line,
            '"7,8',
            "\t",
            "\x01",
            quoted_commas_line,
            make_csv_line(3, 4),
        )
    )
    uploads = [
        make_upload(n, f"landing/{n}.csv", content)
        for n, content in enumerate(contents)
    ]
    for n, content in enumerate(contents):
        write_landing_file(landing, f"{n}.csv", content)

    def read_source(source):
        checked_df = materialize(
            files.check_file_schemas(source.inspect(source.listing()))
        )
        metadata_columns = [
            "content_sha256",
            "size_bytes",
            "data_line_count",
            "verdict",
            "unexpected_columns",
        ]
        parsed_df = files.read_landing_csv(
            source, checked_df.where(files.is_well_formed())
        )
        return checked_df.select("object_key", *metadata_columns), parsed_df.select(
            "object_key", *SOURCE_COLUMNS
        )

    folder_dfs = read_source(LandingFolder(spark, str(landing), held_bytes=held_bytes))
    table_dfs = read_source(UploadTable(make_df(spark, uploads, LANDING_FILES), BUCKET))
    for actual_df, expected_df in zip(folder_dfs, table_dfs):
        assert_same_rows(actual_df, expected_df)
    malformed_df = folder_dfs[1].where(F.col("object_key") == uploads[-1]["object_key"])
    assert values(malformed_df, "amount") == [None, None, None, 2, 4, 6]


def test_large_file_is_split_across_tasks_and_only_first_header_is_dropped(
    spark, landing, configure
):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    write_landing_file(
        landing,
        "large.csv",
        make_csv_content(*[make_csv_line(n, 1) for n in range(500)], *[HEADER] * 200),
    )
    folder = LandingFolder(spark, str(landing))
    df = files.read_landing_csv(folder, folder.inspect(folder.listing()))
    df = df.withColumn("task", F.spark_partition_id())
    assert values(df, "time") == [None] * 200 + list(range(500))
    assert len(set(values(df.where("time IS NOT NULL"), "task"))) > 1


class SimulatedCrash(BaseException):
    """Simulate a machine failure by aborting the run without letting error handlers record it."""


def test_recovers_from_crash_before_each_write(spark, warehouse, monkeypatch):
    uploads = [
        make_upload(1, "landing/a.csv", VALID_CSV),
        make_upload(2, "landing/b.csv", VALID_CSV),
    ]
    source = UploadTable(make_df(spark, uploads, LANDING_FILES), BUCKET)
    original_append = AppendOnlyTable.append
    crashed_call_sites = set()

    def crash_once_per_call_site(self, *args):
        caller = inspect.currentframe().f_back
        call_site = self.path, caller.f_code.co_filename, caller.f_lineno
        if call_site not in crashed_call_sites:
            crashed_call_sites.add(call_site)
            raise SimulatedCrash
        return original_append(self, *args)

    monkeypatch.setattr(AppendOnlyTable, "append", crash_once_per_call_site)
    while not warehouse.file_routes.last_attempt():
        try:
            process_landing(source, warehouse)
        except SimulatedCrash:
            continue

    assert len(crashed_call_sites) == 16
    layers = [warehouse.bronze, warehouse.rejects, warehouse.silver, warehouse.serving]
    assert [layer.read().count() for layer in layers] == [4, 1, 2, 2]
    assert read_daily_counts(warehouse) == [
        (date(2026, 8, 1), 1),
        (date(2026, 8, 2), 1),
    ]
    for df in (
        warehouse.file_audit.read().where("status <> 'RUNNING'"),
        warehouse.file_routes.read(),
    ):
        assert values(df, "status") == ["DUPLICATE_CONTENT", "SUCCESS"]
    assert set(values(validate_warehouse(warehouse)["gold"], "result")) == {"PASS"}


def test_file_deleted_after_gating_fails_and_can_be_reuploaded(
    spark, landing, warehouse
):
    write_landing_file(landing, "a.csv", VALID_CSV)
    gate_uploads(LandingFolder(spark, str(landing)), warehouse)
    (landing / "a.csv").unlink()
    process_folder(spark, str(landing), warehouse.root)
    write_landing_file(landing, "again.csv", VALID_CSV)
    process_folder(spark, str(landing), warehouse.root)
    assert values(warehouse.file_routes.read(), "routed_key") == [
        "archive/again.csv",
        "reject/validation_failed/a.csv",
    ]


def test_uses_inventory_etags_and_tolerates_stale_inventory(spark, landing, warehouse):
    write_landing_file(landing, "a.csv", VALID_CSV)
    write_landing_file(landing, "unlisted.csv", LATE_ARRIVING_CSV)
    uploads = [
        make_upload(1, "landing/a.csv", VALID_CSV, "tag"),
        make_upload(2, "landing/gone.csv", LATE_ARRIVING_CSV),
    ]
    folder = LandingFolder(spark, str(landing), make_df(spark, uploads, LANDING_FILES))
    assert values(gate_uploads(folder, warehouse), "batch_id", "outcome") == [
        ("s3_tag", "ACCEPTED")
    ]


def test_serving_and_silver_count_mismatch_blocks_gold_refresh(
    spark, warehouse, monkeypatch
):
    source = UploadTable(
        make_df(spark, [make_upload(1, "landing/a.csv", VALID_CSV)], LANDING_FILES),
        BUCKET,
    )
    original_append = warehouse.serving.append
    monkeypatch.setattr(
        warehouse.serving,
        "append",
        lambda df, attempt: original_append(df.where("class = 1"), attempt),
    )
    with pytest.raises(ServingMismatchError, match="2 rows in Silver but 1"):
        process_landing(source, warehouse)
    assert read_daily_counts(warehouse) == []
    assert warehouse.gold.read().review_queue.isEmpty()

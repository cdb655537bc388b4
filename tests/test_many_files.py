"""Tests that operations on thousands of files avoid a JVM call or Spark task per file."""

from __future__ import annotations

import shutil

import pytest

from cardsift.sources import filesystem
from cardsift.sources.frames import scan_files
from tests.building import write_landing_file, make_timestamp, values

FILE_COUNT = 2_000


@pytest.fixture
def uris(tmp_path):
    """Write one file per folder, each containing its own index, and return their URIs."""
    for index in range(FILE_COUNT):
        write_landing_file(tmp_path, f"{index}/ü [1].csv", str(index))
    return [f"file:{tmp_path}/{index}/ü [1].csv" for index in range(FILE_COUNT)]


def test_existence_checks_are_batched(spark, uris, mounted, jvm_calls):
    existing = [*uris, f"{mounted}/7"]
    assert (
        filesystem.filter_existing_paths(
            spark, [f"{uris[0]}.gone", *existing, f"{mounted}/gone"]
        )
        == existing
    )
    assert len(jvm_calls) < FILE_COUNT / 2


def test_file_status_lookups_are_batched_and_tolerate_missing_files(
    spark, uris, jvm_calls
):
    missing_uri = f"{uris[9]}.gone"
    folder_uri = uris[5].rpartition("/")[0]
    states = {
        state.uri: state
        for state in filesystem.file_states(spark, [*uris, missing_uri, folder_uri])
    }
    assert len(jvm_calls) < FILE_COUNT
    assert (
        states[missing_uri] == filesystem.FileState(missing_uri)
        and not states[folder_uri].opens
    )
    for index, uri in enumerate(uris):
        size = len(str(index))
        mtime_ms = int(make_timestamp().timestamp() * 1_000)
        assert states[uri] == filesystem.FileState(
            uri, size, f"{size}:{mtime_ms}", opens=True
        )


def test_scan_planning_uses_bounded_task_count(spark, uris):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", uris[0])
    try:
        df = scan_files(spark, "text", {uri: uri for uri in uris[:200]}, lenient=False)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert values(df, "content_uri", "value") == sorted(
        (uris[n], str(n)) for n in range(200)
    )
    tracker = sc.statusTracker()
    [job] = map(tracker.getJobInfo, tracker.getJobIdsForGroup(uris[0]))
    assert tracker.getStageInfo(job.stageIds[0]).numTasks <= 2 * sc.defaultParallelism


def test_folder_listings_are_batched(spark, tmp_path, uris, jvm_calls):
    entries = list(filesystem.walk(spark, str(tmp_path)))
    assert len(jvm_calls) < 2 * FILE_COUNT
    expected = [(uri, len(str(index))) for index, uri in enumerate(uris)]
    assert sorted((entry.uri, entry.size_bytes) for entry in entries) == sorted(
        expected
    )


def test_folder_deleted_during_walk_does_not_affect_siblings(spark, tmp_path):
    for name in ("top.csv", "a/1.csv", "b/2.csv", "c/3.csv"):
        write_landing_file(tmp_path, name, "")
    entries = filesystem.walk(spark, str(tmp_path))
    assert next(entries).uri.endswith("top.csv")
    shutil.rmtree(tmp_path / "b")
    assert sorted(entry.uri.rpartition("/")[2] for entry in entries) == [
        "1.csv",
        "3.csv",
    ]

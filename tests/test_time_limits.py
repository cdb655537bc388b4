"""Tests that a timeout cancels only the Spark jobs belonging to its own `time_limit` block."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cardsift.plans.time_limits import time_limit
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import SnapshotTable
from tests.building import values


def make_long_running_df(spark):
    """Return a single-row DataFrame that takes hours to compute on one core."""
    return spark.range(10**14, numPartitions=1).agg(F.max(F.xxhash64("id")).alias("id"))


@pytest.mark.parametrize(
    "action",
    [
        lambda df: df.collect(),
        materialize,
        lambda df: df.sparkSession.range(9).join(F.broadcast(df), "id").count(),
    ],
    ids=["collect", "write", "broadcast"],
)
def test_timeout_cancels_job_and_leaves_session_usable(spark, action):
    with pytest.raises(TimeoutError, match="after 0.5 seconds"), time_limit(spark, 0.5):
        action(make_long_running_df(spark))
    assert not spark.sparkContext.getJobTags()
    assert spark.range(3).count() == 3


def test_job_started_after_timeout_is_cancelled_without_affecting_other_threads(spark):
    with ThreadPoolExecutor(1) as pool, pytest.raises(TimeoutError), time_limit(
        spark, 0.01
    ):
        slow_df = spark.range(1).selectExpr(
            "reflect('java.lang.Thread', 'sleep', id + 500)"
        )
        assert len(pool.submit(slow_df.collect).result()) == 1
        other_thread_completed = True
        make_long_running_df(spark).collect()
    assert other_thread_completed


@pytest.mark.parametrize("seconds", [None, 0, 600])
def test_job_completes_when_timeout_is_disabled_or_not_reached(spark, seconds):
    with time_limit(spark, seconds):
        assert spark.range(3).count() == 3


def test_unrelated_error_is_not_reported_as_timeout(spark):
    with pytest.raises(KeyError), time_limit(spark, 0.01):
        time.sleep(0.1)
        raise KeyError


def test_cancelled_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), spark.range(0).schema)
    table.replace(spark.range(2))
    with pytest.raises(TimeoutError), time_limit(spark, 0.5):
        table.replace(make_long_running_df(spark))
    assert values(table.read(), "id") == [0, 1]

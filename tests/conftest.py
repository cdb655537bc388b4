"""Shared fixtures for the local Spark session and test input folders."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql import SparkSession

from cardsift.session import apply_default_conf
from cardsift.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session with DST and a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield apply_default_conf(session)
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def jvm_calls(monkeypatch) -> list[str]:
    """Record the name of each Java method called through Py4J during the test."""
    method_names = []
    original_call = JavaMember.__call__

    def record_call(member: JavaMember, *args: object) -> object:
        method_names.append(member.name)
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", record_call)
    return method_names


@pytest.fixture
def mounted(configure, tmp_path) -> str:
    """Mount ``tmp_path`` in the session's ViewFs and return a URI that only Hadoop can open."""
    mount_table = f"t{uuid.uuid4().hex}"
    configure(f"fs.viewfs.mounttable.{mount_table}.link./data", f"file://{tmp_path}")
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

"""Helpers for running this package's Python functions on executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RecordBatches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[RecordBatches], RecordBatches],
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapInArrow``, ensuring workers can import this package from a source checkout."""
    _add_checkout_to_pythonpath(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must bound the group size."""
    _add_checkout_to_pythonpath(groups.session)
    return groups.applyInArrow(lambda table: func(table), schema)


def map_records(
    df: DataFrame, func: Callable[[dict], dict], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row as a dict. Intended for rows that each represent a whole file."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([func(row)], arrow_schema)

    return map_batches(df, process_partition, schema)


def _add_checkout_to_pythonpath(spark: SparkSession) -> None:
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    repo_root = str(Path(__file__).resolve().parents[1])
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])

"""Scratch storage for intermediate results, kept in a shared folder to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.filesystem import escape_glob, resolve_path

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = f"{get_checkpoint_dir(spark)}/cardsift-{purpose}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    created_folders = _scoped_folders.get()
    if created_folders is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so streams don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem, hadoop_path = resolve_path(spark, folder)
            filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Unlike caching, this truncates the lineage, allows column pruning and gives Spark accurate size
    statistics, so it broadcasts the result exactly when it is small enough. ``compact`` uses zstd
    to halve the size of hexadecimal IDs, which the default codec does not compress.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.options(**_COMPRESSION_OPTIONS if compact else {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))

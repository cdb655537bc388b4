"""Streaming reads for the few landing files that Spark's readers skip or cannot load whole.

Each file is processed by a single task using PyArrow. If PyArrow cannot reach the storage system or
lacks credentials, the file is streamed on the driver through the session's Hadoop filesystem
instead. That fallback works for any storage system but is not distributed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.functions import csv_text
from cardsift.schemas import LONG, STRING, schema
from cardsift.sources.filesystem import (
    translate_hadoop_errors,
    map_parallel,
    make_path_resolver,
)
from cardsift.sources.frames import create_local_df
from cardsift.sources.scratch import materialize, create_scratch_folder
from cardsift.sources.tables import empty
from cardsift.workers import map_records

FILE_STATS_SCHEMA = schema(
    ("content_uri content_sha256 header", STRING),
    ("data_line_count repeated_headers", LONG),
    ("read_error", STRING),
)
# A line must fit in memory. A file with a longer line is audited as unreadable, never truncated.
MAX_LINE_BYTES = 64 << 20

_CHUNK_BYTES = 8 << 20
_FILE_TASK_SCHEMA = schema(("content_uri source target", STRING))
_COPY_RESULT_SCHEMA = schema(("content_uri target read_error", STRING))
_HEADER_PATTERN = re.compile(csv_text.HEADER_LINE_PATTERN.encode())

# Opens a URI (for writing if the flag is set) and yields the stream's ``read`` or ``write`` method.
FileOpener = Callable[[str, bool], AbstractContextManager[Callable[..., Any]]]
FileProcessor = Callable[[FileOpener, dict], dict]


def compute_file_stats(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Compute a ``FILE_STATS_SCHEMA`` row per file in one pass, buffering a few MB at a time."""
    return (
        _process_files(spark, dict.fromkeys(uris), _facts, FILE_STATS_SCHEMA)
        if uris
        else empty(spark, FILE_STATS_SCHEMA)
    )


def copy_to_scratch(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Copy readable files to scratch paths that Spark accepts and return a URI-to-copy mapping."""
    if not uris:
        return {}
    folder = _resolved(
        make_path_resolver(spark), create_scratch_folder(spark, "copies")
    )
    targets = {uri: f"{folder}/{index}.csv" for index, uri in enumerate(uris)}
    copied_df = _process_files(spark, targets, _copy_file, _COPY_RESULT_SCHEMA).where(
        "read_error IS NULL"
    )
    return dict(copied_df.select("content_uri", "target").collect())


def _facts(opener: FileOpener, file: dict) -> dict:
    digest = hashlib.sha256()
    header = None
    line_count = 0
    header_count = 0
    with opener(file["source"], False) as read:
        for index, chunk in enumerate(_iter_line_aligned_chunks(read)):
            digest.update(chunk)
            text = chunk if index else chunk.removeprefix("\N{BOM}".encode())
            lines = [line for line in text.splitlines() if line.strip(b" ")]
            if lines and header is None:
                header = lines[0].lstrip(b" ").decode(errors="replace")
            line_count += len(lines)
            header_count += sum(map(bool, map(_HEADER_PATTERN.fullmatch, lines)))
    return {
        "content_sha256": digest.hexdigest(),
        "header": header,
        "data_line_count": max(line_count - 1, 0),
        "repeated_headers": max(header_count - 1, 0),
    }


def _iter_line_aligned_chunks(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """Yield all bytes of a stream in chunks that end on line boundaries."""
    buffer = b""
    while chunk := read(_CHUNK_BYTES):
        buffer += chunk
        if end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1:
            yield buffer[:end]
            buffer = buffer[end:]
        if len(buffer) > MAX_LINE_BYTES:
            raise OSError(f"A line is longer than {MAX_LINE_BYTES:,} bytes.")
    yield buffer


def _copy_file(opener: FileOpener, file: dict) -> dict:
    """Copy one file. Idempotent: a retried task writes the same bytes to the same path."""
    with opener(file["source"], False) as read, opener(file["target"], True) as write:
        while chunk := read(_CHUNK_BYTES):
            write(chunk)
    return {}


def _process_files(
    spark: SparkSession,
    targets: Mapping[str, str | None],
    processor: FileProcessor,
    result_schema: StructType,
) -> DataFrame:
    """Apply ``processor`` to each file and return a row with its result or ``read_error``."""
    resolver = make_path_resolver(spark)
    sources = map_parallel(partial(_resolved, resolver), targets)
    files = {
        uri: {"content_uri": uri, "source": source, "target": targets[uri]}
        for uri, source in zip(targets, sources, strict=True)
    }
    num_partitions = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    files_df = create_local_df(spark, files.values(), _FILE_TASK_SCHEMA).repartition(
        num_partitions
    )
    process_on_executor = partial(_try_process_file, processor, _open_with_arrow)
    results_df = materialize(map_records(files_df, process_on_executor, result_schema))

    failed = results_df.where("read_error IS NOT NULL").select("content_uri").collect()
    process_on_driver = partial(
        _try_process_file, processor, partial(_open_with_hadoop, resolver)
    )
    retried = map_parallel(process_on_driver, [files[uri] for (uri,) in failed])
    return results_df.where("read_error IS NULL").union(
        create_local_df(spark, retried, result_schema)
    )


def _try_process_file(processor: FileProcessor, opener: FileOpener, file: dict) -> dict:
    try:
        return file | processor(opener, file)
    except (OSError, pa.ArrowException) as error:
        return file | {"read_error": str(error)}


def _resolved(resolver: Callable, uri: str) -> str:
    """Resolve a URI to its physical location, since only Hadoop can read mount tables."""
    filesystem, hadoop_path = resolver(uri)
    try:
        with translate_hadoop_errors():
            return filesystem.resolvePath(hadoop_path).toString()
    except OSError:
        return uri


@contextmanager
def _open_with_hadoop(
    resolver: Callable, uri: str, for_writing: bool
) -> Iterator[Callable]:
    filesystem, hadoop_path = resolver(uri)
    open_stream = filesystem.create if for_writing else filesystem.open
    with translate_hadoop_errors(), closing(open_stream(hadoop_path)) as stream:
        yield stream.write if for_writing else stream.readNBytes


@contextmanager
def _open_with_arrow(uri: str, for_writing: bool) -> Iterator[Callable]:
    base_uri, key = re.fullmatch(r"(?s)([^:]+:(?://[^/]*)?)(.*)", uri).groups()
    filesystem, root = _get_arrow_filesystem(base_uri)
    open_stream = (
        filesystem.open_output_stream if for_writing else filesystem.open_input_stream
    )
    with open_stream(root.rstrip("/") + key, compression=None) as stream:
        yield stream.write if for_writing else stream.read


@cache
def _get_arrow_filesystem(base_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", base_uri) + "/")

"""Build DataFrames from driver-side storage records and from the files they reference."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from cardsift.schemas import LONG, STRING, schema
from cardsift.session import limit_listing_parallelism
from cardsift.sources.filesystem import encode_uris, escape_glob
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.tables import AppendOnlyTable, empty

_RECORDS_AT_ONCE = 100_000
# Content schema for each of Spark's raw file formats.
_CONTENT_SCHEMAS = {
    "binaryFile": schema(("content", BinaryType())),
    "text": schema(("value", STRING)),
}


def create_local_df(
    spark: SparkSession, records: Iterable[dict], record_schema: StructType
) -> DataFrame:
    """Create a DataFrame from a bounded number of records, using Arrow to avoid Python workers."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(record_schema))
    return (
        spark.createDataFrame(table, record_schema)
        if table.num_rows
        else empty(spark, record_schema)
    )


def create_scratch_table(
    spark: SparkSession, table_schema: StructType
) -> AppendOnlyTable:
    """Create a scratch table for accumulating results incrementally."""
    return AppendOnlyTable(
        spark, create_scratch_folder(spark, "gathered"), table_schema
    )


def spool_to_df(
    spark: SparkSession, records: Iterator[dict], record_schema: StructType
) -> DataFrame:
    """Create a DataFrame from any number of records, spooling them in batches to bound memory use."""
    spool = create_scratch_table(spark, record_schema)
    while batch := list(islice(records, _RECORDS_AT_ONCE)):
        spool.append(create_local_df(spark, batch, record_schema).coalesce(1))
    return spool.read()


def scan_files(
    spark: SparkSession, file_format: str, paths: Mapping[str, str], lenient: bool
) -> DataFrame:
    """Read a bounded number of files, keyed by ``content_uri``, as ``binaryFile`` or ``text``.

    Each row includes its ``content_uri`` and ``split`` offset. If ``lenient``, a read error skips
    the rest of that file without failing the scan, so the caller must verify the row counts.
    """
    content_schema = _CONTENT_SCHEMAS[file_format]
    if not paths:
        return empty(
            spark, schema(("content_uri", STRING), ("split", LONG), content_schema)
        )
    uri_path_pairs = zip(paths, encode_uris(spark, paths.values()), strict=True)
    lookup_records = [
        {"content_uri": uri, "path": path} for uri, path in uri_path_pairs
    ]
    with limit_listing_parallelism(spark):
        files_df = spark.read.load(
            [escape_glob(path) for path in paths.values()],
            file_format,
            ignoreCorruptFiles=lenient,
            ignoreMissingFiles=lenient,
            # Disable partition discovery for folders with names such as "day=1".
            recursiveFileLookup=True,
        )
    content_df = files_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        *content_schema.names,
    )
    lookup_df = create_local_df(
        spark, lookup_records, schema(("content_uri path", STRING))
    )
    return content_df.join(F.broadcast(lookup_df), "path").select(
        "content_uri", "split", *content_schema.names
    )

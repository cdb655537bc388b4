"""Landing source for CSV files of any name and size, on any store that the session can read.

Uses Spark's built-in readers: ``binaryFile`` to fingerprint files for validation, and the splittable
text reader for lines. These skip some file names and treat others as compressed. ``raw_files`` is
the fallback only for those files and for hashing files that are too large to fit in memory.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import csv_text, object_keys
from cardsift.operators.ordering import number_presorted_rows
from cardsift.schemas import LONG, SOURCE_HEADER, STRING, schema
from cardsift.sources import raw_files
from cardsift.sources.filesystem import FileState, file_states, resolve_path, walk
from cardsift.sources.frames import create_local_df, scan_files, spool_to_df
from cardsift.sources.landing import add_content_stats, add_upload_metadata
from cardsift.sources.scratch import materialize

# File names that Spark's readers treat as hidden, or as compressed regardless of their content.
_UNSUPPORTED_NAME_PATTERN = re.compile(
    r"(?i)(/[_.][^/]*|\.(_COPYING_|bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?))\Z"
)
_LISTING_SCHEMA = schema(("uri etag", STRING), ("size_bytes modified_millis", LONG))
_FILE_STATE_SCHEMA = schema(
    ("uri", STRING), ("size_bytes", LONG), ("version etag error", STRING)
)
_STALE_UPLOAD_MESSAGE = "It has vanished or been replaced since it was announced."
_REPEATS_PER_ARRAY = 10_000


class LandingFolder:
    """Landing source backed by a folder tree. Pass its methods a bounded number of uploads at a time.

    If ``inventory`` is given, the folder is never listed. It must identify files by ``object_key``,
    ``size_bytes`` and ``modified_ts``, and may also provide the store's ``etag``, an ``upload_id``
    and a ``content_uri`` for versions not stored under their object key. Folder listings include
    ETags when the store derives them from content. A missing ETag defaults to a hash of the key,
    size and modification time. Either way, a file overwritten with different content is a new upload.

    A file that is missing, or whose size or ETag has changed, stays pending unless
    ``audits_missing`` is set, in which case it fails as unreadable. Files of up to ``held_bytes``
    are loaded fully into memory for hashing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inventory: DataFrame | None = None,
        *,
        trusts_etags: bool = True,
        audits_missing: bool = False,
        held_bytes: int = raw_files.MAX_LINE_BYTES,
    ):
        _, hadoop_path = resolve_path(spark, path)
        if f"{hadoop_path.getName()}/" != object_keys.LANDING_PREFIX:
            raise ValueError(
                f"A landing folder's path must end in {object_keys.LANDING_PREFIX}: {path}"
            )
        self.trusts_etags = trusts_etags
        self._spark = spark
        self.bucket_uri = hadoop_path.getParent().toString().rstrip("/") + "/"
        self._inventory = inventory
        self._audits_missing = audits_missing
        self._held_bytes = held_bytes

    def listing(self) -> DataFrame:
        files_df = self._list() if self._inventory is None else self._inventory

        def col_or_default(name: str, default: Column) -> Column:
            return F.coalesce(name, default) if name in files_df.columns else default

        etag = col_or_default("etag", F.md5(_build_version_key()))
        object_uri = F.concat(F.lit(self.bucket_uri), "object_key")
        uploads = files_df.select(
            col_or_default("upload_id", F.xxhash64(_build_version_key(), etag)).alias(
                "upload_id"
            ),
            "object_key",
            etag.alias("etag"),
            "size_bytes",
            "modified_ts",
            col_or_default("content_uri", object_uri).alias("content_uri"),
        )
        return add_upload_metadata(uploads, self.bucket_uri)

    def inspect(self, uploads: DataFrame) -> DataFrame:
        states = self._look_up(uploads)
        inspected_df = self._with_states(uploads, states).join(
            self._facts(states), "content_uri", "left"
        )
        current_size = F.col("present_size")
        is_replaced = ~current_size.eqNullSafe(F.col("size_bytes")) | (
            _has_etag_changed() & self.trusts_etags
        )
        is_stale = F.col("error").isNull() & is_replaced
        content_hash = F.when(current_size == 0, F.sha2(F.lit(""), 256)).otherwise(
            F.col("content_sha256")
        )
        return inspected_df.where(~is_stale | F.lit(self._audits_missing)).select(
            *uploads.columns,
            F.when(~is_stale, content_hash).alias("content_sha256"),
            "header",
            F.zeroifnull("data_line_count").alias("data_line_count"),
            "repeated_headers",
            F.col("version").alias("file_version"),
            F.coalesce(
                "error", F.when(is_stale, _STALE_UPLOAD_MESSAGE), "read_error"
            ).alias("read_error"),
        )

    def data_lines(self, uploads: DataFrame) -> DataFrame:
        """Return one row per data line of the inspected uploads.

        Large files are split across tasks, so no task knows which line is first. The scan therefore
        drops all header lines, then adds back the repeated headers, which count as data.
        """
        lines_df = self._lines(uploads, lenient=True).withColumn(
            "line", F.ltrim("line")
        )
        lines_df = lines_df.where(
            (F.col("line") != "") & ~csv_text.is_header(F.col("line"))
        )
        repeat_count = F.col("repeated_headers")
        header = F.lit(",".join(SOURCE_HEADER))
        remaining_count = F.explode(
            F.sequence(repeat_count, F.lit(1), F.lit(-_REPEATS_PER_ARRAY))
        )
        headers = F.array_repeat(
            header, F.least("to_go", F.lit(_REPEATS_PER_ARRAY)).cast("int")
        )
        repeated_headers_df = uploads.where(repeat_count > 0).withColumn(
            "to_go", remaining_count
        )
        repeated_headers_df = repeated_headers_df.select(
            *uploads.columns, F.explode(headers)
        )
        return lines_df.select(*uploads.columns, "line").union(repeated_headers_df)

    def numbered_lines(self, uploads: DataFrame, wanted: Column) -> DataFrame:
        """Number all lines and return those matching ``wanted``. Only their text is materialized."""
        lines_df = self._lines(
            uploads.select("upload_id", "content_uri"), lenient=False
        )
        masked_df = lines_df.select(
            "upload_id", "split", F.when(wanted, F.col("line")).alias("line")
        )
        numbered_df = number_presorted_rows(
            masked_df, F.col("split"), "line_number", by=["upload_id"]
        )
        return numbered_df.where("line IS NOT NULL").select(
            "upload_id", "line_number", "line"
        )

    def changed(self, uploads: DataFrame) -> DataFrame:
        current_df = self._with_states(uploads, self._look_up(uploads))
        return current_df.where("NOT file_version <=> version").select(uploads.columns)

    def _list(self) -> DataFrame:
        entries = walk(self._spark, self.bucket_uri + object_keys.LANDING_PREFIX)
        return spool_to_df(
            self._spark, (entry._asdict() for entry in entries), _LISTING_SCHEMA
        ).select(
            F.substr("uri", F.lit(len(self.bucket_uri) + 1)).alias("object_key"),
            "size_bytes",
            F.timestamp_millis("modified_millis").alias("modified_ts"),
            "etag",
        )

    def _look_up(self, uploads: DataFrame) -> list[FileState]:
        return file_states(
            self._spark, {uri for (uri,) in uploads.select("content_uri").collect()}
        )

    def _with_states(self, uploads: DataFrame, states: list[FileState]) -> DataFrame:
        states_df = create_local_df(
            self._spark, [state._asdict() for state in states], _FILE_STATE_SCHEMA
        )
        column_renames = {
            "uri": "content_uri",
            "size_bytes": "present_size",
            "etag": "present_etag",
        }
        return uploads.join(states_df.withColumnsRenamed(column_renames), "content_uri")

    def _facts(self, states: list[FileState]) -> DataFrame:
        """Compute content stats for each non-empty file.

        Files that Spark can't scan or fails to read are streamed instead, which also captures the error.
        """
        scannable_uris = [
            s.uri
            for s in states
            if _is_spark_readable(s) and s.size_bytes <= self._held_bytes
        ]
        files_df = scan_files(
            self._spark,
            "binaryFile",
            {uri: uri for uri in scannable_uris},
            lenient=True,
        )
        text_df = files_df.withColumn("content", F.col("content").cast("string"))
        stats_df = materialize(
            add_content_stats(text_df).select(raw_files.FILE_STATS_SCHEMA.names)
        )
        scanned_uris = {uri for (uri,) in stats_df.select("content_uri").collect()}
        fallback_uris = [
            state.uri
            for state in states
            if state.size_bytes and state.uri not in scanned_uris
        ]
        return stats_df.union(raw_files.compute_file_stats(self._spark, fallback_uris))

    def _lines(self, uploads: DataFrame, lenient: bool) -> DataFrame:
        """Return one row per ``line``, with its ``split`` offset and the upload's columns."""
        states = [state for state in self._look_up(uploads) if state.size_bytes]
        paths = {state.uri: state.uri for state in states if _is_spark_readable(state)}
        paths |= raw_files.copy_to_scratch(
            self._spark, [s.uri for s in states if s.uri not in paths]
        )
        lines_df = scan_files(self._spark, "text", paths, lenient)
        return lines_df.withColumnRenamed("value", "line").join(
            F.broadcast(uploads), "content_uri"
        )


def _build_version_key() -> Column:
    return F.concat_ws("|", "object_key", "size_bytes", F.unix_micros("modified_ts"))


def _has_etag_changed() -> Column:
    """Check whether the object's ETag has changed, so its hash isn't recorded under the old ETag."""
    is_store_etag = (F.col("etag") != F.md5(_build_version_key())) & F.expr(
        "content_uri = source_s3_uri"
    )
    return (is_store_etag & F.expr("present_etag <> etag")).eqNullSafe(True)


def _is_spark_readable(state: FileState) -> bool:
    return (
        state.opens
        and state.size_bytes > 0
        and not _UNSUPPORTED_NAME_PATTERN.search(state.uri)
    )

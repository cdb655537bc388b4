"""The landing source protocol and an implementation backed by a table of file contents."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import csv_text, object_keys
from cardsift.skew import repartition_small_input, is_broadcastable

# Row count threshold for broadcasting upload metadata.
_MAX_BROADCAST_UPLOADS = 200_000


class LandingSource(Protocol):
    """Interface that load jobs use to read files from a landing zone."""

    # Whether to mark an upload as a duplicate without reading it when its ETag matches that of an
    # accepted upload from this source.
    trusts_etags: bool
    # Base URI that object keys are relative to.
    bucket_uri: str

    def listing(self) -> DataFrame:
        """Return one row per upload with the ``add_upload_metadata`` columns. Reads no content."""

    def inspect(self, uploads: DataFrame) -> DataFrame:
        """Read only the given listed uploads and compute the stats needed for file validation.

        Adds ``content_sha256``, ``header``, ``data_line_count``, ``repeated_headers``, the
        ``file_version`` that was read and, for unreadable files, the ``read_error``.
        """

    def data_lines(self, uploads: DataFrame) -> DataFrame:
        """Return one row per data line of the inspected uploads, with their columns plus ``line``."""

    def numbered_lines(self, uploads: DataFrame, wanted: Column) -> DataFrame:
        """Return ``upload_id``, ``line_number`` and the raw ``line`` for lines matching ``wanted``.

        Line numbers start at 1 and include the header and blank lines.
        """

    def changed(self, uploads: DataFrame) -> DataFrame:
        """Return the uploads whose file version has changed since they were inspected."""


def add_upload_metadata(objects: DataFrame, bucket_uri: str) -> DataFrame:
    """Unquote each object's ETag and derive its file name, URI, batch ID and run ID."""
    key = F.col("object_key")
    etag = object_keys.unquote_etag(F.col("etag"))
    batch_id = object_keys.batch_id(etag)
    return objects.withColumns(
        {
            "etag": etag,
            "source_file_name": object_keys.file_name(key),
            "source_s3_uri": F.concat(F.lit(bucket_uri.rstrip("/") + "/"), key),
            "batch_id": batch_id,
            "run_id": F.concat(F.lit("bronze_"), batch_id),
        }
    )


class UploadTable:
    """Landing source backed by a table with one row per upload and the file's text in ``content``."""

    # The content is already available, so deduplicate on it instead of on ETags.
    trusts_etags = False

    def __init__(self, uploads: DataFrame, bucket_uri: str):
        self._uploads = uploads
        self.bucket_uri = bucket_uri

    def listing(self) -> DataFrame:
        listing_df = self._uploads.drop("content").withColumn(
            "content_uri", F.lit(None).cast("string")
        )
        return add_upload_metadata(listing_df, self.bucket_uri)

    def inspect(self, uploads: DataFrame) -> DataFrame:
        return add_content_stats(self._with_content(uploads)).drop("content")

    def inspect_all(self) -> DataFrame:
        """Inspect every upload in the listing, keeping ``content`` to avoid a join."""
        return add_upload_metadata(add_content_stats(self._uploads), self.bucket_uri)

    def data_lines(self, uploads: DataFrame) -> DataFrame:
        if "content" not in uploads.columns:
            uploads = self._with_content(uploads)
        text = csv_text.strip_byte_order_mark(F.col("content"))
        lines_df = uploads.select(
            "*",
            F.posexplode(csv_text.split_non_blank_lines(text)).alias("place", "line"),
        )
        return repartition_small_input(
            lines_df.where("place > 0").drop("content", "place"), self._uploads
        )

    def numbered_lines(self, uploads: DataFrame, wanted: Column) -> DataFrame:
        text = csv_text.strip_byte_order_mark(F.col("content"))
        exploded_lines = F.posexplode(csv_text.split_raw_lines(text)).alias(
            "place", "line"
        )
        lines_df = self._with_content(uploads.select("upload_id")).select(
            "upload_id", exploded_lines
        )
        return lines_df.where(wanted).selectExpr(
            "upload_id", "place + 1L AS line_number", "line"
        )

    def changed(self, uploads: DataFrame) -> DataFrame:
        return uploads.limit(0)

    def _with_content(self, uploads: DataFrame) -> DataFrame:
        """Join ``content`` onto the uploads, broadcasting small batches to avoid shuffling file text."""
        should_broadcast = (
            is_broadcastable(uploads) or uploads.count() <= _MAX_BROADCAST_UPLOADS
        )
        content_df = self._uploads.select("upload_id", "content")
        return (F.broadcast(uploads) if should_broadcast else uploads).join(
            content_df, "upload_id"
        )


def add_content_stats(files: DataFrame) -> DataFrame:
    """Add the ``LandingSource.inspect`` columns, computed from each file's full ``content``."""
    text = csv_text.strip_byte_order_mark(F.col("content"))
    return files.withColumns(
        {
            "content_sha256": F.sha2("content", 256),
            "header": csv_text.first_line(text),
            "data_line_count": F.greatest(csv_text.line_count(text) - 1, F.lit(0)).cast(
                "long"
            ),
            "repeated_headers": F.greatest(
                csv_text.header_count(text) - 1, F.lit(0)
            ).cast("long"),
            "file_version": F.lit(None).cast("string"),
            "read_error": F.lit(None).cast("string"),
        }
    )

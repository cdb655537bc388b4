"""Column expressions that derive file names, batch IDs and destinations from object keys and ETags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.statuses import DUPLICATE_CONTENT, FAILED, SUCCESS

# Key prefixes for incoming files and for the destination of each terminal status.
LANDING_PREFIX = "landing/"
DESTINATION_PREFIXES = {
    SUCCESS: "archive/",
    DUPLICATE_CONTENT: "reject/duplicates/",
    FAILED: "reject/validation_failed/",
}


def is_file(key: Column) -> Column:
    """Check whether a key is a file rather than a directory marker."""
    return ~key.endswith("/")


def is_landing_file(key: Column) -> Column:
    """Check whether a key is a file under the landing prefix."""
    return key.startswith(LANDING_PREFIX) & is_file(key)


def file_name(key: Column) -> Column:
    """Return the last path segment of a key."""
    return F.substring_index(key, "/", -1)


def unquote_etag(etag: Column) -> Column:
    """Strip the double quotes that object stores put around an ETag."""
    return F.btrim(etag, F.lit('"'))


def batch_id(etag: Column) -> Column:
    """Derive a file's batch ID from its unquoted ETag."""
    return F.concat(F.lit("s3_"), F.substring(etag, 1, 12))


def routed_key(key: Column, status: Column) -> Column:
    """Return the destination key for a landing file with a terminal status, otherwise null."""
    prefix = F.coalesce(
        *[F.when(status == name, path) for name, path in DESTINATION_PREFIXES.items()]
    )
    return F.when(
        key.startswith(LANDING_PREFIX),
        F.concat(prefix, F.substr(key, F.lit(len(LANDING_PREFIX) + 1))),
    )


def destination_uri(uri: Column, status: Column) -> Column:
    """Apply ``routed_key`` to the key in a full ``s3://bucket/key`` URI."""
    bucket = F.nullif(F.regexp_extract(uri, "^s3://[^/]+/", 0), F.lit(""))
    return F.concat(bucket, routed_key(F.substr(uri, F.length(bucket) + 1), status))


def replace_uri_key(uri: Column, key: Column, new_key: Column) -> Column:
    """Replace the trailing ``key`` in ``uri`` with ``new_key``, keeping the same bucket."""
    return F.concat(F.left(uri, F.length(uri) - F.length(key)), new_key)

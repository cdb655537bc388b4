"""File-level operators: new file detection, schema validation, deduplication and routing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import object_keys
from cardsift.functions.categories import ascii_lower, event_timestamp, utc_date
from cardsift.functions.csv_text import parse_header_names, parse_source_fields
from cardsift.functions.measures import sum_amounts
from cardsift.operators.audit import with_batch_key, truncate_error, filter_successes
from cardsift.operators.quality import cast_source
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import BATCH_KEY, MONEY, SOURCE_HEADER, UPLOAD_KEY
from cardsift.skew import join_lookup
from cardsift.sources.landing import LandingSource
from cardsift.statuses import (
    ACCEPTED,
    BAD_HEADER,
    BRONZE_TARGET,
    DUPLICATE_CONTENT,
    EMPTY,
    FAILED,
    FROM_AUDIT,
    NO_ROWS,
    OK,
    SKIPPED,
    SUCCESS,
    UNREADABLE,
)

# Sort columns that define the processing order of uploads.
OLDEST_FIRST = ("modified_ts", "object_key", "upload_id")

DUPLICATE_REASON = "A file with this content was accepted before."


def keep_earliest_per_key(uploads: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Deduplicate uploads on ``key_cols``, keeping the earliest arrival."""
    earliest = F.min_by(F.struct(*uploads.columns), F.struct(*OLDEST_FIRST))
    return uploads.groupBy(*key_cols).agg(earliest.alias("oldest")).select("oldest.*")


def landing_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to files in the landing folder or its subfolders."""
    return listing.where(object_keys.is_landing_file(F.col("object_key")))


def pending_files(
    listing: DataFrame, seen: DataFrame, start_after: datetime | None = None
) -> DataFrame:
    """Return one row per unprocessed landing file version.

    A known key with a new ETag counts as a new version. ``start_after`` excludes files that were
    already in the folder when monitoring started.
    """
    files = landing_files(listing)
    if start_after is not None:
        files = files.where(F.col("modified_ts") > F.lit(start_after))
    return keep_earliest_per_key(files, UPLOAD_KEY).join(
        seen, list(UPLOAD_KEY), "left_anti"
    )


def check_file_schemas(inspected: DataFrame) -> DataFrame:
    """Validate each file, adding ``verdict``, ``missing_columns`` and ``unexpected_columns``.

    Fields are read by position, so a header with the right names in the wrong order is invalid too.
    """
    source_header = F.split(F.lit(",".join(SOURCE_HEADER)), ",")
    expected_lower = F.split(F.lit(",".join(SOURCE_HEADER).lower()), ",")
    actual_header = F.col("names")
    actual_lower = F.col("folded")
    missing = F.filter(
        source_header, lambda name: ~F.array_contains(actual_lower, ascii_lower(name))
    )
    unexpected = F.filter(
        actual_header, lambda name: ~F.array_contains(expected_lower, ascii_lower(name))
    )
    verdict = (
        F.when(F.col("read_error").isNotNull(), UNREADABLE)
        .when(F.col("header").isNull(), EMPTY)
        .when(actual_lower != expected_lower, BAD_HEADER)
        .when(F.col("data_line_count") == 0, NO_ROWS)
        .otherwise(OK)
    )
    return (
        inspected.withColumn(
            "names", F.coalesce(parse_header_names(F.col("header")), F.array())
        )
        .withColumn("folded", F.transform(actual_header, ascii_lower))
        .withColumns(
            {
                "missing_columns": F.array_join(missing, ","),
                "unexpected_columns": F.array_join(unexpected, ","),
                "verdict": verdict,
            }
        )
        .drop("header", "names", "folded")
    )


def is_well_formed() -> Column:
    """Return a predicate that is true for files that passed validation and can be loaded."""
    return F.col("verdict") == OK


def schema_error() -> Column:
    """Build the validation error message for a file's sender; null if the file is valid."""
    verdict = F.col("verdict")
    bad_header_message = F.format_string(
        "The header must be Time, V1 to V28, Amount, Class. Missing: [%s]. Unexpected: [%s].",
        "missing_columns",
        "unexpected_columns",
    )
    unreadable_message = F.concat(F.lit("The file can't be read: "), "read_error")
    return (
        F.when(verdict == UNREADABLE, truncate_error(unreadable_message))
        .when(verdict == EMPTY, "The file is empty.")
        .when(verdict == BAD_HEADER, truncate_error(bad_header_message))
        .when(verdict == NO_ROWS, "The file has a header but no rows.")
    )


def loaded_contents(file_audit: DataFrame) -> DataFrame:
    """Return the audit records of successful Bronze loads that have a content hash."""
    in_bronze = F.col("target_table") == BRONZE_TARGET
    return filter_successes(file_audit).where(
        in_bronze & F.col("content_sha256").isNotNull()
    )


def known_etag_hashes(file_audit: DataFrame) -> DataFrame:
    """Map each ETag loaded into Bronze to the content hash of its latest load, ``known_sha256``."""
    latest_hash = F.max(F.struct("completed_ts", "content_sha256"))["content_sha256"]
    loads = loaded_contents(file_audit).where(F.col("source_etag").isNotNull())
    return loads.groupBy(F.col("source_etag").alias("etag")).agg(
        latest_hash.alias("known_sha256")
    )


def first_etag_hashes(uploads: DataFrame) -> DataFrame:
    """Return the ``known_sha256`` and arrival order of the earliest inspected upload per ETag."""
    earliest = keep_earliest_per_key(uploads.where(F.col("etag") != ""), ("etag",))
    first_seen = F.struct(*OLDEST_FIRST).alias("since")
    return earliest.select(
        "etag", F.col("content_sha256").alias("known_sha256"), first_seen
    )


def find_duplicates_by_etag(uploads: DataFrame, etag_hashes: DataFrame) -> DataFrame:
    """Return uploads with an ETag in ``etag_hashes``, flagged as duplicates with the known hash.

    If ``etag_hashes`` has a ``since`` column, only uploads that arrived later are duplicates.
    """
    matched = join_lookup(uploads, etag_hashes, "etag")
    if "since" in etag_hashes.columns:
        matched = matched.where(F.struct(*OLDEST_FIRST) > F.col("since"))
    return matched.select(
        *uploads.columns,
        F.col("known_sha256").alias("content_sha256"),
        F.lit(FROM_AUDIT).alias("hash_source"),
        F.lit(True).alias("is_duplicate"),
    )


def _flag_known_keys(
    uploads: DataFrame, lookup: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a non-null flag indicating whether each upload's ``join_key`` exists in ``lookup``."""
    known_keys = lookup.select(join_key).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(uploads, known_keys, join_key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def flag_duplicate_files(inspected: DataFrame, file_audit: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: the ETag or content was already loaded into Bronze under any name."""
    with_hashes = join_lookup(inspected, known_etag_hashes(file_audit), "etag", "left")
    flagged = _flag_known_keys(
        with_hashes, loaded_contents(file_audit), "content_sha256", "is_loaded"
    )
    matched_by = F.when(F.col("known_sha256").isNotNull(), "ETAG").when(
        F.col("is_loaded"), "CONTENT"
    )
    flags = {"matched_by": matched_by, "is_duplicate": matched_by.isNotNull()}
    return flagged.withColumns(flags).drop("is_loaded")


def flag_accepted_contents(flagged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Extend ``is_duplicate`` to uploads whose content hash appears in ``accepted``."""
    joined = _flag_known_keys(flagged, accepted, "content_sha256", "is_accepted")
    is_duplicate = F.col("is_duplicate") | F.col("is_accepted")
    return joined.withColumn("is_duplicate", is_duplicate).drop("is_accepted")


def flag_processed_names(uploads: DataFrame, audit: DataFrame) -> DataFrame:
    """Add ``is_processed``: a file with this name already succeeded, regardless of content."""
    return _flag_known_keys(
        uploads, filter_successes(audit), "source_file_name", "is_processed"
    )


def select_new_content_uploads(flagged: DataFrame) -> DataFrame:
    """Return the earliest well-formed upload for each content hash not yet loaded.

    The uploads must already have been validated and flagged for duplicates.
    """
    candidates = flagged.where(~F.col("is_duplicate") & is_well_formed())
    return keep_earliest_per_key(candidates, ("content_sha256",))


def classify_by_content(flagged: DataFrame) -> DataFrame:
    """Add ``outcome``, ``reason`` and ``routed_key`` to validated and flagged uploads.

    Equivalent to processing them sequentially, oldest first: the earliest well-formed upload of
    each new content hash is accepted, and a duplicate of a malformed file fails like the original.
    """
    new_uploads = select_new_content_uploads(flagged)
    outcome = (
        F.when(F.col("is_first"), ACCEPTED)
        .when(F.col("is_duplicate") | is_well_formed(), DUPLICATE_CONTENT)
        .otherwise(FAILED)
    )
    is_duplicate = outcome == DUPLICATE_CONTENT
    duplicate_run_id = F.concat(F.lit("duplicate_"), "batch_id")
    joined = flagged.join(
        new_uploads.select("upload_id", F.lit(True).alias("is_first")),
        "upload_id",
        "left",
    )
    return joined.withColumns(
        {
            "outcome": outcome,
            "reason": F.when(is_duplicate, DUPLICATE_REASON).otherwise(schema_error()),
            "routed_key": object_keys.routed_key(F.col("object_key"), outcome),
            "run_id": F.when(is_duplicate, duplicate_run_id).otherwise(F.col("run_id")),
        }
    ).drop("is_first")


def classify_by_name(flagged: DataFrame) -> DataFrame:
    """Add ``outcome`` to validated uploads, allowing each file name to be loaded only once.

    The earliest well-formed upload of a new name is accepted. Earlier malformed uploads fail, and
    all later uploads are skipped.
    """
    arrival_order = F.struct(*OLDEST_FIRST)
    earliest_valid = (
        flagged.where(is_well_formed())
        .groupBy("source_file_name")
        .agg(F.min(arrival_order).alias("first_good"))
    )
    outcome = (
        F.when(F.col("is_processed") | (arrival_order > F.col("first_good")), SKIPPED)
        .when(is_well_formed(), ACCEPTED)
        .otherwise(FAILED)
    )
    joined = join_lookup(flagged, earliest_valid, "source_file_name", "left")
    return joined.withColumn("outcome", outcome).drop("first_good")


def route_files(classified: DataFrame, published: DataFrame) -> DataFrame:
    """Set the final ``status`` and ``routed_key`` of uploads from each batch's published row count.

    An accepted file with no valid rows is marked as failed.
    """
    is_accepted = F.col("outcome") == ACCEPTED
    serving_count = F.when(is_accepted, F.coalesce("serving_row_count", F.lit(0)))
    status = (
        F.when(serving_count > 0, SUCCESS)
        .when(is_accepted, FAILED)
        .otherwise(F.col("outcome"))
    )
    counts = published.select(*BATCH_KEY, "serving_row_count")
    return join_lookup(
        with_batch_key(classified), counts, BATCH_KEY, "left"
    ).withColumns(
        {
            "status": status,
            "bronze_row_count": F.when(is_accepted, F.col("data_line_count")),
            "serving_row_count": serving_count,
            "routed_key": object_keys.routed_key(F.col("object_key"), status),
        }
    )


def read_landing_csv(landing: LandingSource, uploads: DataFrame) -> DataFrame:
    """Parse each data line of well-formed uploads into a typed row, keeping the upload columns."""
    # A generator expression parses each line only once, however many fields are used downstream.
    fields = F.inline(F.array(parse_source_fields("line")))
    return cast_source(landing.data_lines(uploads).select("*", fields).drop("line"))


def add_lineage(rows: DataFrame) -> DataFrame:
    """Add the batch key, load timestamp and UTC ingestion date to newly read rows."""
    timestamped = with_batch_key(rows).withColumn("load_ts", F.current_timestamp())
    return timestamped.withColumn("ingestion_date", utc_date("load_ts"))


def file_manifest(
    rows: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Compute control totals per upload, including duplicate and invalid rows."""
    return rows.groupBy("upload_id", "object_key").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("class") == 1).alias("historical_fraud_rows"),
        sum_amounts(f"CAST(amount AS {MONEY.simpleString()})").alias("total_amount"),
        F.to_date(event_timestamp("min(time)", rules)).alias("first_date"),
        F.to_date(event_timestamp("max(time)", rules)).alias("last_date"),
    )

"""Column groups and explicit schemas for all tables. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
MONEY_MEAN = DecimalType(22, 6)
PERCENTAGE = DecimalType(5, 2)

SOURCE_FEATURES = tuple(f"v{n}" for n in range(1, 29))
SOURCE_DOUBLES = ("time", *SOURCE_FEATURES, "amount")
SOURCE_COLUMNS = (*SOURCE_DOUBLES, "class")
SOURCE_HEADER = tuple(name.capitalize() for name in SOURCE_COLUMNS)
FEATURES = tuple(f"feature_{n:02d}" for n in range(1, 29))

# Identifies one version of a landing file.
UPLOAD_KEY = ("object_key", "etag")
# Identifies a load, which is written to Bronze once and committed in the file audit.
LOAD_KEY = ("source_s3_uri", "batch_id")
# Identifies a batch, the unit of deduplication, scoring and publishing.
BATCH_KEY = ("batch_id", "source_file")
# There is no card or merchant key, so these columns are a proxy for matching similar payments.
PATTERN_COLUMNS = ("amount", *FEATURES[:5])
# Ingestion metadata, in the sort order used to choose which duplicate to keep.
ARRIVAL_COLUMNS = ("load_ts", "run_id", "source_s3_uri", "ingestion_date")


def schema(*parts: StructType | tuple[str | Iterable[str], DataType]) -> StructType:
    """Build a schema from other schemas and ``(names, type)`` pairs.

    ``names`` is a space-separated string or an iterable of column names.
    """
    fields = []
    for part in parts:
        if isinstance(part, StructType):
            fields += part.fields
        else:
            names, data_type = part
            names = names.split() if isinstance(names, str) else names
            fields += [StructField(name, data_type) for name in names]
    return StructType(fields)


def select_fields(source_schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([source_schema[name] for name in names])


SOURCE_CELLS = schema((SOURCE_COLUMNS, STRING))
SOURCE = schema((SOURCE_DOUBLES, DOUBLE), ("class", INT))
LINEAGE = schema(
    ("load_ts", TIMESTAMP),
    ("source_file source_s3_uri batch_id", STRING),
    ("ingestion_date", DATE),
    ("run_id", STRING),
)
VALIDATION = schema(
    ("has_nulls is_valid_amount is_valid_class", BOOLEAN),
    ("validation_status validation_reason", STRING),
)

BRONZE = schema(SOURCE, LINEAGE)
REJECTS = schema(("transaction_id", STRING), SOURCE, VALIDATION, LINEAGE)
SILVER = schema(
    ("transaction_id", STRING),
    ("transaction_timestamp", TIMESTAMP_NTZ),
    ("transaction_date", DATE),
    ("transaction_hour", INT),
    ("time_of_day time_band", STRING),
    ("time", LONG),
    (FEATURES, DOUBLE),
    ("amount", MONEY),
    ("amount_bucket", STRING),
    ("amount_z_score amount_percentile", DOUBLE),
    ("amount_outlier_flag", BOOLEAN),
    ("class", INT),
    ("fraud_label", STRING),
    VALIDATION,
    ("rapid_repeat_flag repeated_anonymized_pattern_flag", BOOLEAN),
    ("review_score", INT),
    ("review_priority risk_reason record_hash", STRING),
    LINEAGE,
)

LANDING_FILES = schema(
    ("upload_id", LONG),
    ("object_key etag", STRING),
    ("size_bytes", LONG),
    ("modified_ts", TIMESTAMP),
    ("content", STRING),
)
# Object store upload notifications. Only the key, size and modification time are required.
UPLOAD_NOTIFICATIONS = schema(
    select_fields(LANDING_FILES, LANDING_FILES.names[:-1]), ("content_uri", STRING)
)
SEEN_FILES = schema((UPLOAD_KEY, STRING))
FINGERPRINTS = schema(
    ("object_key", STRING),
    ("size_bytes", LONG),
    ("content_sha256", STRING),
    ("data_line_count", LONG),
    ("verdict", STRING),
)
GATE_DECISIONS = schema(
    ("upload_id", LONG),
    (
        "object_key etag source_file_name source_s3_uri batch_id run_id content_sha256",
        STRING,
    ),
    ("size_bytes data_line_count repeated_headers", LONG),
    ("content_uri file_version hash_source outcome reason routed_key", STRING),
)
BRONZE_REJECTS = schema(
    ("upload_id line_number", LONG),
    ("object_key batch_id reason bad_columns raw_line", STRING),
)
FILE_ROUTES = schema(
    ("upload_id", LONG),
    ("object_key etag batch_id status", STRING),
    ("bronze_row_count serving_row_count", LONG),
    ("routed_key", STRING),
)
FILE_AUDIT = schema(
    ("source_file_name source_s3_uri source_etag", STRING),
    ("file_size_bytes", LONG),
    ("content_sha256 batch_id run_id status", STRING),
    ("source_row_count bronze_row_count", LONG),
    ("started_ts completed_ts", TIMESTAMP),
    ("error_message rejection_reason routed_s3_uri target_table", STRING),
)
UPLOAD_AUDIT = schema(("upload_id", LONG), FILE_AUDIT)
BATCH_AUDIT = schema(
    ("source_file_name source_s3_uri batch_id run_id status", STRING),
    (
        "bronze_row_count duplicate_rows_removed invalid_rows_removed silver_row_count",
        LONG,
    ),
    ("started_ts completed_ts", TIMESTAMP),
    ("error_message target_table", STRING),
)
# In warehouse audit tables, a SUCCESS record also references the write attempt holding its rows.
_ROWS_ATTEMPT = ("rows_attempt", INT)
STORED_FILE_AUDIT = schema(FILE_AUDIT, _ROWS_ATTEMPT)
STORED_BATCH_AUDIT = schema(BATCH_AUDIT, _ROWS_ATTEMPT)
QUARANTINE_AUDIT = schema(
    ("upload_id", LONG),
    ("object_key etag status", STRING),
    ("reject_count", LONG),
    ("completed_ts", TIMESTAMP),
    _ROWS_ATTEMPT,
)
PUBLISH_AUDIT = schema(
    ((*BATCH_KEY, "status"), STRING),
    ("silver_row_count serving_row_count", LONG),
    ("transaction_dates", ArrayType(DATE)),
    ("completed_ts", TIMESTAMP),
    _ROWS_ATTEMPT,
)
HANDOVER_AUDIT = schema(
    (BATCH_KEY, STRING),
    ("silver_row_count staged_row_count loaded_row_count", LONG),
    ("loaded_amount", MONEY_TOTAL),
    ("null_z_score_count", LONG),
    ("last_transaction_time", TIMESTAMP_NTZ),
    ("last_load_ts", TIMESTAMP),
    ("result staged_folder archive_folder", STRING),
)
CURRENT_AUDIT = schema(
    ("source_file_name source_s3_uri batch_id run_id status", STRING),
    ("source_row_count bronze_row_count", LONG),
    ("started_ts completed_ts", TIMESTAMP),
    ("error_message", STRING),
    ("event_id", LONG),
)
LOAD_EVENTS = schema(
    ("event_id", LONG),
    ("event_ts", TIMESTAMP),
    ("run_id source_file_name source_s3_uri batch_id status", STRING),
    ("source_row_count bronze_row_count", LONG),
    ("error_message", STRING),
)
RUN_ROUTES = schema(
    ("run_id source_file_name source_s3_uri batch_id outcome", STRING),
    ("failure_count", LONG),
    ("routed_s3_uri", STRING),
)
FAILURE_ALERTS = schema(
    ("run_id source_file_name batch_id error_message rejected_s3_uri", STRING)
)

QUEUE_FILTERS = schema(
    ("filter_id", LONG),
    ("priorities time_segments time_windows amount_ranges", ArrayType(STRING)),
    ("date_from date_to", DATE),
    ("min_amount max_amount", MONEY),
    ("search_text", STRING),
    ("row_limit", INT),
)
REPORT_REQUESTS = schema(
    ("request_id", LONG),
    ("gold_object review_priority time_segment time_window amount_range", STRING),
    ("row_limit", INT),
)
ANALYST_QUESTIONS = schema(
    ("question_id", LONG),
    ("session_id", STRING),
    ("asked_ts", TIMESTAMP),
    ("question review_priority time_segment time_window amount_range", STRING),
    ("date_from date_to", DATE),
    ("min_amount max_amount", MONEY),
    ("search_text", STRING),
)
_RESPONSE_ROW = schema(("row_position", INT), ("row_json", STRING))
RESPONSES = schema(("request_id", LONG), ("gold_object", STRING), _RESPONSE_ROW)
ANSWERS = schema(
    ("question_id", LONG), ("outcome reply executed_read", STRING), _RESPONSE_ROW
)
REQUEST_LOG = schema(
    ("request_kind", STRING),
    ("source_id", LONG),
    ("session_id", STRING),
    ("asked_ts", TIMESTAMP),
    ("request_text outcome", STRING),
    ("row_count", LONG),
    ("executed_read", STRING),
    ("logged_ts", TIMESTAMP),
)

_VOLUME = schema(("transaction_count", LONG), ("transaction_amount", MONEY_TOTAL))
_PRIORITY_COUNTS = schema(
    (
        "high_review_priority_count medium_review_priority_count low_review_priority_count",
        LONG,
    )
)
GOLD_TOTALS = schema(
    ("transaction_date", DATE),
    ("time_segment time_window amount_range review_priority", STRING),
    _VOLUME,
    ("minimum_transaction_amount maximum_transaction_amount", MONEY),
    (
        "historical_fraud_count rapid_repeat_count repeated_pattern_count z_score_count",
        LONG,
    ),
    ("z_score_sum percentile_sum", DOUBLE),
)
DAILY_SUMMARY = schema(
    ("transaction_date", DATE),
    _VOLUME,
    ("average_transaction_amount", MONEY_MEAN),
    ("minimum_transaction_amount maximum_transaction_amount", MONEY),
    ("historical_fraud_count historical_legitimate_count", LONG),
    ("historical_fraud_percentage", PERCENTAGE),
    _PRIORITY_COUNTS,
    ("rapid_repeat_count", LONG),
)
AMOUNT_BUCKET_SUMMARY = schema(
    ("amount_range", STRING),
    _VOLUME,
    ("average_transaction_amount", MONEY_MEAN),
    ("historical_fraud_count", LONG),
    _PRIORITY_COUNTS,
    ("rapid_repeat_count", LONG),
)
RISK_TIME_SUMMARY = schema(
    ("time_segment time_window amount_range review_priority", STRING),
    _VOLUME,
    ("average_transaction_amount", MONEY_MEAN),
    ("rapid_repeat_count repeated_pattern_count historical_fraud_count", LONG),
    ("average_amount_z_score average_amount_percentile", DOUBLE),
)

"""Transform Bronze rows into transactions: assign IDs, deduplicate, validate and standardize."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import source_values
from cardsift.functions.categories import concat_reasons
from cardsift.schemas import (
    ARRIVAL_COLUMNS,
    BATCH_KEY,
    FEATURES,
    MONEY,
    PATTERN_COLUMNS,
    SOURCE,
    SOURCE_COLUMNS,
    SOURCE_FEATURES,
)
from cardsift.skew import repartition_small_input

VALID = "VALID"
INVALID = "INVALID"

# A valid row has no missing values, a non-negative amount before rounding, and a known label.
_IS_COMPLETE = source_values.all_valid_sql()
_IS_VALID_AMOUNT = "amount >= 0"
_IS_VALID_CLASS = "class IN (0, 1)"
_IS_VALID = f"{_IS_VALID_AMOUNT} AND {_IS_VALID_CLASS} AND {_IS_COMPLETE}"
# (condition, reason) pairs, in the order the reasons are reported.
_REJECTION_RULES = (
    ("has_nulls", "NULL_VALUE_PRESENT"),
    ("NOT is_valid_amount", "NEGATIVE_AMOUNT"),
    ("NOT is_valid_class", "INVALID_CLASS_VALUE"),
)
_UNSCORED_FEATURES = tuple(
    old for old, new in zip(SOURCE_FEATURES, FEATURES) if new not in PATTERN_COLUMNS
)


def _with_source_columns(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Replace the 31 source columns with SQL expressions, preserving column order."""
    replacements = dict(zip(SOURCE_COLUMNS, exprs))
    return df.selectExpr(
        *[f"{replacements.get(c, f'`{c}`')} AS `{c}`" for c in df.columns]
    )


def cast_source(raw_df: DataFrame) -> DataFrame:
    """Cast the 31 source columns to numeric types. Invalid values become null; rows are kept."""
    cast_exprs = [
        f"try_cast({field.name} AS {field.dataType.simpleString()})" for field in SOURCE
    ]
    return nullify_unusable_values(_with_source_columns(raw_df, cast_exprs))


def nullify_unusable_values(df: DataFrame) -> DataFrame:
    """Replace NaN, infinite and out-of-range source values with null."""
    return _with_source_columns(
        df, [source_values.valid_or_null_sql(c) for c in SOURCE_COLUMNS]
    )


def distinct_source_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a file's rows on all 31 typed values, treating nulls as equal."""
    return df.distinct()


def add_record_identity(df: DataFrame) -> DataFrame:
    """Add ``record_hash`` and ``transaction_id``, both derived only from the source values."""
    serialized_df = df.withColumn("record_json", source_values.record_json())
    hashed_df = serialized_df.withColumn(
        "record_hash", source_values.record_hash("record_json")
    )
    return hashed_df.withColumn("transaction_id", source_values.transaction_id()).drop(
        "record_json"
    )


def dedupe_records(bronze_df: DataFrame, by: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Keep the earliest copy of each record per batch, adding its hash, ID and ``copy_count``."""
    return dedupe_identified_records(add_record_identity(bronze_df), by)


def dedupe_identified_records(
    hashed_df: DataFrame, by: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Deduplicate rows that already have a ``record_hash``. See ``dedupe_records``.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle and
    unused columns are pruned. Callers need either all or none of the unscored features, so these
    are packed into one struct for a faster shuffle.
    """
    agg_exprs = [
        *[
            f"any_value({name}) AS {name}"
            for name in SOURCE_COLUMNS
            if name not in _UNSCORED_FEATURES
        ],
        f"any_value(struct({', '.join(_UNSCORED_FEATURES)})) AS unscored",
        f"min(struct({', '.join(ARRIVAL_COLUMNS)})) AS arrival",
        "count(*) AS copy_count",
    ]
    # Group by the hash first: Spark sorts fastest when the leading column has high cardinality.
    return (
        hashed_df.groupBy("record_hash", *by)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("* EXCEPT (unscored, arrival)", "unscored.*", "arrival.*")
        .withColumn("transaction_id", source_values.transaction_id())
    )


def add_validation_flags(df: DataFrame) -> DataFrame:
    """Add the non-null flags ``has_nulls``, ``is_valid_amount`` and ``is_valid_class``."""
    return nullify_unusable_values(df).selectExpr(
        "*",
        f"({_IS_COMPLETE}) IS NOT TRUE AS has_nulls",
        f"({_IS_VALID_AMOUNT}) IS TRUE AS is_valid_amount",
        f"({_IS_VALID_CLASS}) IS TRUE AS is_valid_class",
    )


def add_validation_status(flagged_df: DataFrame) -> DataFrame:
    """Derive ``validation_status`` and all applicable reasons from the validation flags."""
    is_invalid = F.expr(" OR ".join(condition for condition, _ in _REJECTION_RULES))
    return flagged_df.withColumns(
        {
            "validation_status": F.when(is_invalid, INVALID).otherwise(VALID),
            "validation_reason": concat_reasons(_REJECTION_RULES, VALID),
        }
    )


def valid_rows(bronze_df: DataFrame) -> DataFrame:
    """Filter to valid rows. Safe before deduplication, since duplicates validate identically."""
    return bronze_df.where(_IS_VALID)


def rejected_rows(bronze_df: DataFrame, by: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Return each batch's distinct invalid rows with their values and rejection reasons."""
    invalid_df = dedupe_records(bronze_df.where(f"({_IS_VALID}) IS NOT TRUE"), by)
    return add_validation_status(add_validation_flags(invalid_df))


def standardize(valid_df: DataFrame) -> DataFrame:
    """Apply Silver column names and types: whole seconds, cent precision and a readable label."""
    column_exprs = {
        old: f"{old} AS {new}" for old, new in zip(SOURCE_FEATURES, FEATURES)
    } | {
        "time": "CAST(time AS BIGINT) AS time",
        "amount": f"CAST(amount AS {MONEY.simpleString()}) AS amount",
    }
    return valid_df.selectExpr(
        *[column_exprs.get(name, f"`{name}`") for name in valid_df.columns],
        "if(class = 1, 'Fraud', 'Legitimate') AS fraud_label",
    )


def valid_rows_with_duplicates(bronze_df: DataFrame) -> DataFrame:
    """Return valid rows with their ID and rule inputs. Stateless, for use in streaming queries."""
    # Drop before renaming: Spark infers a constraint for every combination of old and new column
    # names in the hash expression, which runs out of memory with all 28 features.
    return standardize(
        add_record_identity(valid_rows(bronze_df)).drop(*_UNSCORED_FEATURES)
    )


def standardize_valid(bronze_df: DataFrame, by: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Standardize valid transactions, deduplicated per batch, or globally with ``by=()``."""
    return standardize(
        dedupe_records(valid_rows(repartition_small_input(bronze_df)), by)
    )

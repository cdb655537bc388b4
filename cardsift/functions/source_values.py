"""Validation rules for source values, and the record hash and ID derived from those values.

The 31-column expressions are built as SQL strings, which need only one JVM call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.schemas import SOURCE_COLUMNS, SOURCE_HEADER

# Beyond these magnitudes, time is not a plausible offset in seconds and amount overflows its decimal type.
_MAGNITUDE_LIMITS = {"time": "1e9", "amount": "1e16"}
# Matches the exponent of numbers with magnitude >= 1e10 or < 1e-7.
_EXTREME_EXPONENT_PATTERN = "E(-?[0-9]{2}|-[89])"


def _is_valid_sql(col_name: str) -> str:
    if col_name == "class":
        return f"{col_name} IS NOT NULL"
    # Spark orders NaN above infinity, so one comparison rejects both.
    limit = _MAGNITUDE_LIMITS.get(col_name, "double('Infinity')")
    return f"abs({col_name}) < {limit}"


def valid_or_null_sql(col_name: str) -> str:
    """Build SQL that replaces NaN, infinite and out-of-range values in a source column with null."""
    return f"if({_is_valid_sql(col_name)}, {col_name}, NULL)"


def all_valid_sql() -> str:
    """Build SQL that is true if all 31 source values are non-null and valid, else false or null."""
    return " AND ".join(_is_valid_sql(col_name) for col_name in SOURCE_COLUMNS)


def record_json() -> Column:
    """Serialize the valid source values as compact JSON, keyed by the source header names."""
    fields = ", ".join(
        f"'{header_name}', {valid_or_null_sql(col_name)}"
        for header_name, col_name in zip(SOURCE_HEADER, SOURCE_COLUMNS)
    )
    return F.expr(f"to_json(named_struct({fields}), map('ignoreNullFields', 'true'))")


def record_hash(json_col: str) -> Column:
    """Compute the SHA-256 of a ``record_json`` column, with numbers in shortest round-trip form.

    Before version 19, Java formats some very large and very small numbers with extra digits, e.g.
    2.0E23 as 1.9999999999999998E23. Only these rare values are normalized.
    """
    candidates = (
        "transform(sequence(1, 16), n -> format_string('%.' || n || 'E', double(part)))"
    )
    shortest = f"filter({candidates}, spelling -> double(spelling) = double(part))[0]"
    canonical = f"regexp_replace({shortest}, 'E[+]?(-?)0*', 'E$1')"
    parts = f"split({json_col}, '(?<=:)|(?=[,}}])')"
    normalized = f"transform({parts}, part -> if(part RLIKE '{_EXTREME_EXPONENT_PATTERN}', {canonical}, part))"
    has_extreme_exponent = (
        f"contains({json_col}, 'E') AND {json_col} RLIKE '{_EXTREME_EXPONENT_PATTERN}'"
    )
    return F.expr(
        f"sha2(if({has_extreme_exponent}, array_join({normalized}, ''), {json_col}), 256)"
    )


def transaction_id() -> Column:
    """Derive the analyst-facing ID from the ``record_hash`` column."""
    return F.expr("concat('txn_', record_hash)")

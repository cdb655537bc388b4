"""Time, amount and priority categories.

Arguments are column names or SQL expressions. Every scoring plan uses these expressions, so they
are built as SQL strings, which need one JVM call where Column operators need dozens.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.rules import AMOUNT_RANGES, DEFAULT_SCORING_CONFIG, ScoringConfig


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _case_when(cases: Iterable[tuple[str, str | int]], otherwise: str | int) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {sql_literal(result)}" for condition, result in cases
    )
    return F.expr(f"CASE {branches} ELSE {sql_literal(otherwise)} END")


def _hour_between_sql(hour: str, bounds: tuple[int, int]) -> str:
    return f"{hour} >= {bounds[0]} AND {hour} <= {bounds[1]}"


def event_timestamp(
    offset_seconds: str, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> Column:
    """Convert an offset to a timestamp truncated to seconds, independent of the session time zone."""
    base_timestamp = f"TIMESTAMP_NTZ {sql_literal(rules.time_zero)}"
    return F.expr(
        f"timestampadd(SECOND, CAST({offset_seconds} AS BIGINT), {base_timestamp})"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, independent of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def time_of_day(hour: str, rules: ScoringConfig = DEFAULT_SCORING_CONFIG) -> Column:
    """Classify an hour as Morning, Afternoon, Evening or Night."""
    segments = [
        (_hour_between_sql(hour, rules.morning_hours), "Morning"),
        (_hour_between_sql(hour, rules.afternoon_hours), "Afternoon"),
        (_hour_between_sql(hour, rules.evening_hours), "Evening"),
    ]
    return _case_when(segments, "Night")


def time_band(hour: str, rules: ScoringConfig = DEFAULT_SCORING_CONFIG) -> Column:
    """Business Hours or Off Hours."""
    return _case_when(
        [(_hour_between_sql(hour, rules.business_hours), "Business Hours")], "Off Hours"
    )


def amount_range(amount: str, rules: ScoringConfig = DEFAULT_SCORING_CONFIG) -> Column:
    """Bucket an amount into one of five ranges (lower bound inclusive, upper bound exclusive)."""
    conditions = [f"{amount} < {upper_bound}" for upper_bound in rules.amount_edges]
    return _case_when(zip(conditions, AMOUNT_RANGES), AMOUNT_RANGES[-1])


def priority_from_score(
    score: str, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> Column:
    """Map a score to High, Medium or Low priority."""
    bands = [
        (f"{score} >= {rules.high_priority_score}", "High"),
        (f"{score} >= {rules.medium_priority_score}", "Medium"),
    ]
    return _case_when(bands, "Low")


def concat_reasons(reasons: Iterable[tuple[str, str]], default: str) -> Column:
    """Concatenate the reasons of all matching ``(condition, reason)`` pairs with semicolons."""
    reasons_sql = ", ".join(
        f"if({condition}, {sql_literal(reason)}, NULL)" for condition, reason in reasons
    )
    return F.expr(
        f"coalesce(nullif(concat_ws('; ', {reasons_sql}), ''), {sql_literal(default)})"
    )


def display_rank(value: str, sort_order: Sequence[str]) -> Column:
    """Return the 1-based position of a value in ``sort_order``. Unlisted values rank last."""
    cases = [
        (f"{value} = {sql_literal(name)}", rank)
        for rank, name in enumerate(sort_order, start=1)
    ]
    return _case_when(cases, len(sort_order) + 1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this avoids loading Unicode tables."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_array(values: Iterable[str | int]) -> Column:
    """Build an array column from a short list of literals."""
    return F.expr(f"array({', '.join(map(sql_literal, values))})")


def explode_literals(values: Iterable[str | int]) -> Column:
    """Explode a short list of literals, repeating each input row once per value."""
    return F.explode(literal_array(values))

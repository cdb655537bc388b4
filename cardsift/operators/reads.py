"""Governed Gold queries, restricted to the four approved objects and at most 1,000 rows.

Queries are structured objects rather than SQL strings, which prevents SQL injection and writes.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.categories import ascii_lower
from cardsift.functions.measures import sum_counts, mean_amount, sum_amounts, percentage
from cardsift.operators.gold import QUEUE_COLUMNS, GoldObjects
from cardsift.operators.ordering import top_rows
from cardsift.operators.reports import MAX_REPORT_ROWS, review_order
from cardsift.rules import CATEGORIES, PRIORITIES

QUEUE = "review_queue"
DEFAULT_QUEUE_ROWS = 100
REFUSED_OBJECT = "REFUSED_OBJECT"
REFUSED_LIMIT = "REFUSED_LIMIT"
REFUSED_COLUMN = "REFUSED_COLUMN"

DATE = "transaction_date"
AMOUNT = "transaction_amount"
COUNT = "transaction_count"
MEAN, LEAST, GREATEST = (
    f"{kind}_{AMOUNT}" for kind in ("average", "minimum", "maximum")
)
FRAUD_COUNT = "historical_fraud_count"
FRAUD_PERCENTAGE = "historical_fraud_percentage"
INDICATORS = ("rapid_repeat", "repeated_pattern", "amount_outlier")

# Alternative column names used by analysts.
_COLUMN_ALIASES = {"amount_bucket": "amount_range"}


class QueryRefusedError(ValueError):
    """Raised when a query or question violates an access rule, identified by ``outcome``."""

    def __init__(self, outcome: str, message: str):
        super().__init__(message)
        self.outcome = outcome


class Condition(NamedTuple):
    """A filter predicate.

    ``test`` is a comparison such as ``<=``, ``contains``, or ``in`` / ``not in`` for categories.
    """

    column: str
    test: str
    value: object


@dataclass(frozen=True)
class GoldQuery:
    """A query that selects rows from a Gold object or aggregates the metrics in ``figures``.

    ``filters`` maps category columns to values; blank values and columns the object lacks are
    ignored. ``where`` conditions are combined with AND. Without ``group_by``, metrics are
    aggregated over all rows. Prefix a name in ``order_by`` with "-" to sort descending.
    """

    gold_object: str
    columns: Sequence[str] = ()
    filters: Mapping[str, str | None] = field(default_factory=dict)
    where: Sequence[Condition] = ()
    group_by: Sequence[str] = ()
    figures: Sequence[str] = ()
    order_by: Sequence[str] = ()
    limit: int | None = None

    def __str__(self) -> str:
        """Format the query for the request log."""
        clauses = {
            "read": self.gold_object,
            "showing": ", ".join([*self.columns, *self.figures]),
            "filtered by": ", ".join(
                f"{name} {value!r}" for name, value in self.filters.items()
            ),
            "where": " and ".join(
                " ".join(map(str, condition)) for condition in self.where
            ),
            "per": ", ".join(self.group_by),
            "ordered by": ", ".join(self.order_by),
            "limit": str(self.row_limit),
        }
        return " ".join(
            f"{keyword} {text}" for keyword, text in clauses.items() if text
        )

    @property
    def object_name(self) -> str:
        return self.gold_object.strip(" ").lower()

    @property
    def row_limit(self) -> int:
        is_queue_listing = self.object_name == QUEUE and not self.figures
        default = DEFAULT_QUEUE_ROWS if is_queue_listing else MAX_REPORT_ROWS
        return default if self.limit is None else self.limit


class _ObjectSpec(NamedTuple):
    """A Gold object's dimensions and the row-level SQL expression aggregated for each metric."""

    dimensions: frozenset[str]
    parts: Mapping[str, str]


def _build_object_spec(
    dimensions: Iterable[str], stored: Iterable[str], **computed: str
) -> _ObjectSpec:
    metric_exprs = (
        {name: name for name in (COUNT, AMOUNT, *stored)} | computed | {MEAN: AMOUNT}
    )
    if FRAUD_COUNT in metric_exprs:
        metric_exprs[FRAUD_PERCENTAGE] = FRAUD_COUNT
    return _ObjectSpec(frozenset(dimensions), metric_exprs)


def _priority_counts(weight: str) -> dict[str, str]:
    return {
        f"{name.lower()}_review_priority_count": f"if(review_priority = '{name}', {weight}, 0)"
        for name in PRIORITIES
    }


_SUMMARY_COUNTS = (FRAUD_COUNT, "rapid_repeat_count", *_priority_counts(COUNT))
# Smallest object first.
OBJECT_SPECS = {
    "amount_bucket_summary": _build_object_spec(["amount_range"], _SUMMARY_COUNTS),
    "risk_time_summary": _build_object_spec(
        CATEGORIES,
        [*_SUMMARY_COUNTS, "repeated_pattern_count"],
        **_priority_counts(COUNT),
    ),
    "daily_summary": _build_object_spec([DATE], [*_SUMMARY_COUNTS, LEAST, GREATEST]),
    QUEUE: _build_object_spec(
        [DATE, *QUEUE_COLUMNS],
        [],
        **{COUNT: "1", LEAST: AMOUNT, GREATEST: AMOUNT},
        **{f"{name}_count": f"int({name}_indicator)" for name in INDICATORS},
        **_priority_counts("1"),
    ),
}


def select_gold_object(dimensions: Iterable[str], metrics: Iterable[str]) -> str:
    """Return the smallest Gold object that supports the requested dimensions and metrics."""
    dimensions = set(dimensions)
    metrics = set(metrics)
    for name, spec in OBJECT_SPECS.items():
        if dimensions <= spec.dimensions and metrics <= spec.parts.keys():
            return name
    raise QueryRefusedError(
        REFUSED_COLUMN,
        "Gold counts historical labels only by date or only by category.",
    )


def category_key(value: Column) -> Column:
    """Normalize a category for filtering: lowercase, underscores as spaces, and null as empty."""
    with_spaces = F.replace(F.coalesce(value, F.lit("")), F.lit("_"), F.lit(" "))
    key = ascii_lower(F.trim(with_spaces))
    return F.when(key == "early morning", "morning").otherwise(key)


def _is_in_categories(column: Column, values: Iterable[str]) -> Column:
    return ascii_lower(column).isin([category_key(F.lit(value)) for value in values])


_FILTER_OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": _is_in_categories,
    "not in": lambda column, values: ~_is_in_categories(column, values),
    "contains": lambda column, text: column.contains(ascii_lower(F.trim(F.lit(text)))),
}


def default_sort_order(df: DataFrame) -> list[Column | str]:
    """Return review order for the queue, or column order for summaries, which list keys first."""
    return [
        *(review_order(df) if "review_transaction_id" in df.columns else []),
        *df.columns,
    ]


def row_as_json(columns: Sequence[str]) -> Column:
    """Serialize a row as JSON, so one table can hold results from any Gold object."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias(
        "row_json"
    )


def validate_query(query: GoldQuery) -> GoldQuery:
    """Return the query if its object and limit are allowed, or raise ``QueryRefusedError``."""
    if query.object_name not in OBJECT_SPECS:
        raise QueryRefusedError(
            REFUSED_OBJECT, f"Only these can be read: {', '.join(OBJECT_SPECS)}."
        )
    if not 0 <= query.row_limit <= MAX_REPORT_ROWS:
        raise QueryRefusedError(
            REFUSED_LIMIT, f"A result holds from 0 to {MAX_REPORT_ROWS:,} rows."
        )
    return query


def gold_query(gold: GoldObjects, query: GoldQuery) -> DataFrame:
    """Return the query results, numbered by ``row_position``.

    Raises ``QueryRefusedError`` before reading any data if the query is not allowed.
    """
    query = validate_query(query)
    df, spec = getattr(gold, query.object_name), OBJECT_SPECS[query.object_name]
    for name, value in query.filters.items():
        if (name := _resolve_column(name, CATEGORIES)) in df.columns:
            df = df.where(
                (category_key(F.lit(value)) == "")
                | _is_in_categories(F.col(name), [value])
            )

    def resolve_dimension(name: str, available: Iterable[str]) -> Column:
        name = _resolve_column(name, available)
        return (
            F.col(name)
            if name in df.columns
            else F.to_date("transaction_time").alias(name)
        )

    for name, op, value in query.where:
        column = resolve_dimension(name, [*spec.dimensions, *df.columns])
        df = df.where(
            _FILTER_OPERATORS[_resolve_column(op, _FILTER_OPERATORS)](column, value)
        )
    if query.figures:
        grouped = df.groupBy(
            [resolve_dimension(name, spec.dimensions) for name in query.group_by]
        )
        metrics = [_resolve_column(name, spec.parts) for name in query.figures]
        df = grouped.agg(
            *(aggregate_metric(name, spec.parts).alias(name) for name in metrics)
        )

    requested_order = [
        (F.desc if name.startswith("-") else F.asc)(
            _resolve_column(name.removeprefix("-"), df.columns)
        )
        for name in query.order_by
    ]
    output_columns = [
        _resolve_column(name, df.columns) for name in query.columns
    ] or df.columns
    top_df = top_rows(
        df, [*requested_order, *default_sort_order(df)], query.row_limit, "row_position"
    )
    return top_df.select("row_position", *output_columns)


def _resolve_column(name: str, available: Iterable[str]) -> str:
    name = _COLUMN_ALIASES.get(name.lower(), name.lower())
    if name not in available:
        raise QueryRefusedError(REFUSED_COLUMN, f"{name!r} can't be used here.")
    return name


def aggregate_metric(name: str, metric_exprs: Mapping[str, str]) -> Column:
    """Build a metric's aggregate. On empty input, counts and totals are 0 and the rest are null."""
    expr = metric_exprs[name]
    count_expr = f"sum({metric_exprs[COUNT]})"
    if name in (MEAN, FRAUD_PERCENTAGE):
        return (mean_amount if name == MEAN else percentage)(f"sum({expr})", count_expr)
    return {AMOUNT: sum_amounts, LEAST: F.min, GREATEST: F.max}.get(name, sum_counts)(
        expr
    )

"""Dashboard filters and panels, computed for multiple analyst selections in a single pass.

``selections`` is a DataFrame with the ``QUEUE_FILTERS`` schema. Panels are built from
``selection_totals``, which pre-aggregates the filtered queue before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.categories import (
    literal_array,
    ascii_lower,
    display_rank,
    explode_literals,
)
from cardsift.functions.measures import (
    volume_rollup_aggregates,
    sum_counts_for_priority,
    sum_counts,
    coalesce_zero,
    volume_aggregates,
)
from cardsift.operators.ordering import top_per_group
from cardsift.operators.reports import review_order
from cardsift.rules import AMOUNT_RANGES, CATEGORIES, PRIORITIES
from cardsift.schemas import BATCH_KEY, MONEY
from cardsift.skew import join_lookup

DEFAULT_ROW_LIMIT = 100

# Queue columns displayed on the dashboard.
SHOWN_COLUMNS = (
    "review_transaction_id",
    "transaction_time",
    "transaction_amount",
    "amount_range",
    "time_segment",
    "time_window",
    "rapid_repeat_indicator",
    "amount_deviation_score",
    "amount_percentile_rank",
    "review_priority",
)
# Maps each category column to the selection column that lists its allowed values.
_FILTER_LIST_COLUMNS = {
    "review_priority": "priorities",
    "time_segment": "time_segments",
    "time_window": "time_windows",
    "amount_range": "amount_ranges",
}
_PIVOT_DIMENSIONS = ("time_window", "time_segment", "transaction_date")


def normalize_queue(queue: DataFrame) -> DataFrame:
    """Select and cast the displayed columns, and add ``transaction_date``.

    Invalid timestamps become null; invalid amounts and indicators become 0.
    """
    timestamp = F.col("transaction_time").try_cast("timestamp_ntz")
    return queue.select(
        *SHOWN_COLUMNS, *[c for c in BATCH_KEY if c in queue.columns]
    ).withColumns(
        {
            "transaction_time": timestamp,
            "transaction_amount": coalesce_zero(
                F.col("transaction_amount").try_cast(MONEY)
            ).cast(MONEY),
            "rapid_repeat_indicator": coalesce_zero(
                F.col("rapid_repeat_indicator").try_cast("int")
            ),
            "transaction_date": F.to_date(timestamp),
        }
    )


def _id_contains(search_term: Column) -> Column:
    """Match IDs by substring. IDs are always lowercase, so only the term needs lowercasing."""
    return F.col("review_transaction_id").contains(search_term)


def _normalize_search_term(search_term: Column) -> Column:
    return ascii_lower(F.trim(F.coalesce(search_term, F.lit(""))))


def _within_bounds(value_col: str, lower_col: str, upper_col: str) -> Column:
    """Check that a value is within inclusive bounds, treating a null bound as unbounded."""
    meets_lower = F.col(lower_col).isNull() | (F.col(value_col) >= F.col(lower_col))
    return meets_lower & (
        F.col(upper_col).isNull() | (F.col(value_col) <= F.col(upper_col))
    )


def search_queue(queue: DataFrame, search_term: str | None) -> DataFrame:
    """Filter by a literal, case-insensitive ID substring. A blank term matches all rows."""
    return queue.where(_id_contains(_normalize_search_term(F.lit(search_term))))


def filter_queue(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per selection and normalized queue row that matches all of its filters.

    Each selection is exploded into its allowed category combinations (at most 120), so queue rows
    are matched to selections with an equi-join instead of a cross join.
    """
    filters = selections.withColumn(
        "search_text", _normalize_search_term(F.col("search_text"))
    )
    for category, list_col in _FILTER_LIST_COLUMNS.items():
        all_values = literal_array(CATEGORIES[category])
        values = F.when(
            F.size(list_col) > 0, F.array_intersect(all_values, list_col)
        ).otherwise(all_values)
        filters = filters.withColumn(category, F.explode(values))
    normalized = normalize_queue(queue)
    max_combinations = math.prod(map(len, CATEGORIES.values()))
    return (
        join_lookup(
            normalized, filters, list(_FILTER_LIST_COLUMNS), fan_out=max_combinations
        )
        .where(
            _within_bounds("transaction_date", "date_from", "date_to")
            & _within_bounds("transaction_amount", "min_amount", "max_amount")
            & _id_contains(F.col("search_text"))
        )
        .select("filter_id", *normalized.columns)
    )


def top_filtered_queue(queue: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the top ``row_limit`` queue rows for each selection, ranked in review order."""
    limits = selections.select("filter_id", "row_limit").fillna(
        DEFAULT_ROW_LIMIT, ["row_limit"]
    )
    max_limit = limits.agg(coalesce_zero(F.max("row_limit"))).first()[0]
    filtered = filter_queue(queue, selections)
    return (
        top_per_group(
            filtered, ["filter_id"], review_order(filtered), max_limit, "queue_position"
        )
        .join(limits, "filter_id")
        .where(F.col("queue_position") <= F.col("row_limit"))
        .select("filter_id", "queue_position", *SHOWN_COLUMNS)
    )


def selection_totals(filtered: DataFrame) -> DataFrame:
    """Aggregate by selection, date and category combination, as the input to every panel."""
    return filtered.groupBy("filter_id", "transaction_date", *CATEGORIES).agg(
        *volume_aggregates("transaction_amount"),
        F.min("transaction_amount").alias("minimum_amount"),
        F.max("transaction_amount").alias("maximum_amount"),
        F.sum("rapid_repeat_indicator").alias("rapid_repeat_count"),
    )


def _fill_missing_categories(
    totals: DataFrame, selections: DataFrame, category: str, values: Sequence[str]
) -> DataFrame:
    """Add a placeholder row per selection and category value, so panels include empty groups."""
    placeholders = selections.select(
        "filter_id", explode_literals(values).alias(category)
    )
    return totals.unionByName(placeholders, allowMissingColumns=True)


def queue_kpis(totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPIs for each selection. All are 0 if the selection matches no rows."""
    padded_totals = totals.unionByName(
        selections.select("filter_id"), allowMissingColumns=True
    )
    return padded_totals.groupBy("filter_id").agg(
        *volume_rollup_aggregates(),
        sum_counts_for_priority("High").alias("high_count"),
        sum_counts_for_priority("Medium").alias("medium_count"),
        sum_counts("rapid_repeat_count").alias("rapid_repeat_count"),
    )


def priority_snapshot(totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's transaction count and amount for all three priorities."""
    padded_totals = _fill_missing_categories(
        totals, selections, "review_priority", PRIORITIES
    )
    return padded_totals.groupBy("filter_id", "review_priority").agg(
        *volume_rollup_aggregates()
    )


def daily_trend(totals: DataFrame) -> DataFrame:
    """Return each selection's transaction count and amount per date with matching rows."""
    dated_totals = totals.where(F.col("transaction_date").isNotNull())
    return dated_totals.groupBy("filter_id", "transaction_date").agg(
        *volume_rollup_aggregates()
    )


def priority_pivot(
    totals: DataFrame, dimensions: Sequence[str] = _PIVOT_DIMENSIONS
) -> DataFrame:
    """Pivot the three priority counts into columns, per selection, dimension and value."""
    stringified = totals.withColumns(
        {name: F.col(name).cast("string") for name in dimensions}
    )
    id_cols = ["filter_id", "review_priority", "transaction_count"]
    return (
        stringified.unpivot(id_cols, list(dimensions), "dimension", "dimension_value")
        .groupBy("filter_id", "dimension", "dimension_value")
        .agg(
            *[
                sum_counts_for_priority(p).alias(f"{p.lower()}_count")
                for p in PRIORITIES
            ]
        )
    )


def priority_mix(pivot: DataFrame) -> DataFrame:
    """Unpivot priority counts to long format and add each priority's share of its group."""
    counts = {priority: F.col(f"{priority.lower()}_count") for priority in PRIORITIES}
    id_cols = ["filter_id", "dimension", "dimension_value", "total"]
    return (
        pivot.withColumns(counts | {"total": sum(counts.values())})
        .unpivot(id_cols, list(PRIORITIES), "review_priority", "transaction_count")
        .withColumn("share", F.col("transaction_count") / F.col("total"))
        .drop("total")
    )


def amount_range_profile(totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Return volume, High priority count and min/max amount for all five ranges per selection.

    Columns with a ``_k`` suffix are in thousands.
    """
    amount_cols = ["transaction_amount", "minimum_amount", "maximum_amount"]
    return (
        _fill_missing_categories(totals, selections, "amount_range", AMOUNT_RANGES)
        .groupBy("filter_id", "amount_range")
        .agg(
            *volume_rollup_aggregates(),
            sum_counts_for_priority("High").alias("high_priority_count"),
            F.min("minimum_amount").alias("minimum_amount"),
            F.max("maximum_amount").alias("maximum_amount"),
        )
        .withColumns(
            {f"{name}_k": F.col(name).cast("double") / 1_000 for name in amount_cols}
        )
    )


def stack_amount_metrics(profile: DataFrame) -> DataFrame:
    """Unpivot each range's count and amount into a single ``metric_value`` column."""
    metrics = ["transaction_count", "transaction_amount"]
    numeric = profile.withColumns(
        {name: F.col(name).cast("double") for name in metrics}
    )
    stacked = numeric.unpivot(
        ["filter_id", "amount_range"], metrics, "metric", "metric_value"
    )
    return stacked.select("filter_id", "metric", "amount_range", "metric_value")


def amount_shares(profile: DataFrame) -> DataFrame:
    """Compute each range's percentage of its selection's count and amount; 0 if the total is 0."""
    total = F.sum("metric_value").over(Window.partitionBy("filter_id", "metric"))
    share = coalesce_zero(F.try_divide(100 * F.col("metric_value"), total))
    return stack_amount_metrics(profile).withColumn("percentage", share)


def filter_options(queue: DataFrame) -> DataFrame:
    """Rank the distinct values of each category column in display order, unknown values last."""
    value = F.col("option_value")
    ranks = [
        F.when(F.col("dimension") == column, display_rank("option_value", values))
        for column, values in CATEGORIES.items()
    ]
    window = Window.partitionBy("dimension").orderBy(F.coalesce(*ranks), value)
    return (
        queue.unpivot([], list(CATEGORIES), "dimension", "option_value")
        .where(value.isNotNull())
        .distinct()
        .withColumn("display_order", F.row_number().over(window))
    )


def filter_bounds(queue: DataFrame) -> DataFrame:
    """Return a single row with the bounds for the date and amount filter controls."""
    return queue.agg(
        F.to_date(F.min("transaction_time")).alias("first_date"),
        F.to_date(F.max("transaction_time")).alias("latest_date"),
        F.min("transaction_amount").alias("minimum_amount"),
        F.max("transaction_amount").alias("maximum_amount"),
    )

"""Standard reports. Every sort order ends with a tie-breaker, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.categories import display_rank
from cardsift.functions.measures import volume_rollup_aggregates, volume_aggregates
from cardsift.operators.ordering import top_per_group, top_rows
from cardsift.rules import PRIORITIES
from cardsift.schemas import BATCH_KEY, MONEY_TOTAL

# Maximum number of rows in a report or query result.
MAX_REPORT_ROWS = 1_000

_POSITION = "report_position"
_ALL = "All"
_REPORT_COLUMNS = (
    "review_transaction_id",
    "transaction_time",
    "transaction_amount",
    "time_segment",
    "review_priority",
    "review_score",
)


def _priority_rank() -> Column:
    return display_rank("review_priority", PRIORITIES)


def review_order(queue_df: DataFrame) -> list[Column | str]:
    """Return the review queue sort order. The batch key, if present, is the final tie-breaker."""
    return [
        _priority_rank(),
        F.desc("rapid_repeat_indicator"),
        F.desc("amount_percentile_rank"),
        F.desc("transaction_time"),
        "review_transaction_id",
        *[name for name in BATCH_KEY if name in queue_df.columns],
    ]


def review_place() -> Column:
    """Build a key that is non-decreasing in ``review_order``, to compare rows without sorting."""
    percentile = F.col("amount_percentile_rank")
    time = wall_clock_micros("transaction_time")
    parts = [_priority_rank()]
    for value in (F.col("rapid_repeat_indicator").cast("int"), percentile, time):
        # Descending order puts NaN first and nulls last.
        parts += [
            F.when(F.isnan(value), -1).otherwise(F.isnull(value).cast("int")),
            -value,
        ]
    parts.append(F.col("review_transaction_id"))
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def wall_clock_micros(name: str) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, including times in a DST gap."""
    minutes = (
        f"(unix_date(CAST({name} AS DATE)) * 24L + hour({name})) * 60 + minute({name})"
    )
    return F.expr(
        f"({minutes}) * 60000000 + bigint(extract(SECOND FROM {name}) * 1000000)"
    )


def top_review_queue(queue_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` transactions in review order."""
    return top_rows(queue_df, review_order(queue_df), k, "queue_position").drop(
        *BATCH_KEY
    )


def top_silver_candidates(silver_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` review candidates per batch, favouring larger amounts."""
    order = [
        _priority_rank(),
        F.desc("rapid_repeat_flag"),
        F.desc("amount"),
        F.desc("transaction_timestamp"),
        "transaction_id",
    ]
    return top_per_group(silver_df, BATCH_KEY, order, k, _POSITION).select(
        *BATCH_KEY,
        _POSITION,
        "transaction_id",
        "transaction_timestamp",
        "amount",
        "amount_bucket",
        "time_of_day",
        "time_band",
        "rapid_repeat_flag",
        "repeated_anonymized_pattern_flag",
        "amount_outlier_flag",
        "review_priority",
    )


def recent_high_priority(
    queue_df: DataFrame, overall_limit: int = 100, segment_limit: int = 20
) -> DataFrame:
    """Return the latest High-priority transactions, overall and per time segment."""
    order = [
        F.desc("transaction_time"),
        "review_transaction_id",
        F.desc("review_score"),
    ]
    high_priority_df = queue_df.where(F.col("review_priority") == "High").select(
        *_REPORT_COLUMNS
    )
    scoped_df = high_priority_df.withColumn(
        "report_scope", F.explode(F.array(F.lit(_ALL), "time_segment"))
    )
    limit = F.when(F.col("report_scope") == _ALL, overall_limit).otherwise(
        segment_limit
    )
    latest_df = top_per_group(
        scoped_df, ["report_scope"], order, max(overall_limit, segment_limit), _POSITION
    )
    return latest_df.where(F.col(_POSITION) <= limit).select(
        "report_scope", _POSITION, *_REPORT_COLUMNS
    )


def high_value_reviews(
    queue_df: DataFrame,
    segment: str = "Morning",
    amount_threshold: int = 500,
    k: int = 100,
) -> DataFrame:
    """Rank a time segment's High-priority transactions above ``amount_threshold`` by score."""
    filtered_df = queue_df.where(
        (F.col("review_priority") == "High")
        & (F.col("time_segment") == segment)
        & (F.col("transaction_amount") > amount_threshold)
    )
    order = [F.desc("review_score"), "review_transaction_id"]
    return top_rows(filtered_df.select(*_REPORT_COLUMNS), order, k, _POSITION)


def largest_transactions(queue_df: DataFrame, k: int = 20) -> DataFrame:
    """The largest transactions, of any priority."""
    order = [
        F.desc("transaction_amount"),
        "review_transaction_id",
        F.desc("review_score"),
    ]
    return top_rows(
        queue_df.select(*_REPORT_COLUMNS[:3], "amount_range", *_REPORT_COLUMNS[3:]),
        order,
        k,
        _POSITION,
    )


def segment_totals(risk_time_df: DataFrame) -> DataFrame:
    """Sum counts and amounts by time segment and priority, with segment subtotals under "All"."""
    grouping_sets = [["time_segment", "review_priority"], ["time_segment"]]
    grouped = risk_time_df.groupingSets(
        grouping_sets, "time_segment", "review_priority"
    )
    return grouped.agg(*volume_rollup_aggregates()).fillna(_ALL, ["review_priority"])


def busiest_risk_cells(risk_time_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the segment, window, range and priority combinations with the most transactions."""
    dimensions = ["time_segment", "time_window", "amount_range", "review_priority"]
    cells_df = risk_time_df.select(
        *dimensions, "transaction_count", "transaction_amount"
    )
    return top_rows(cells_df, [F.desc("transaction_count"), *dimensions], k, _POSITION)


def ranges_by_high_priority(amount_summary_df: DataFrame) -> DataFrame:
    """Rank amount ranges by their High-priority transaction count."""
    high_count_col = "high_review_priority_count"
    ranges_df = amount_summary_df.select(
        "amount_range", "transaction_count", "transaction_amount", high_count_col
    )
    return top_rows(
        ranges_df, [F.desc(high_count_col), "amount_range"], MAX_REPORT_ROWS, _POSITION
    )


def daily_performance(daily_df: DataFrame) -> DataFrame:
    """Return count, amount and historical fraud percentage by date, up to ``MAX_REPORT_ROWS``."""
    metrics = ["transaction_count", "transaction_amount", "historical_fraud_percentage"]
    earliest_df = daily_df.orderBy("transaction_date").limit(MAX_REPORT_ROWS)
    return earliest_df.select("transaction_date", *metrics)


def recent_days(daily_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the count, total and average amount for the latest ``k`` dates with transactions."""
    metrics = ["transaction_count", "transaction_amount", "average_transaction_amount"]
    latest_df = top_rows(daily_df, [F.desc("transaction_date")], k, _POSITION)
    return latest_df.select("transaction_date", _POSITION, *metrics)


def data_freshness(daily_df: DataFrame) -> DataFrame:
    """Return one row with the latest transaction date in Gold (null if Gold is empty)."""
    return daily_df.agg(F.max("transaction_date").alias("latest_transaction_date"))


def late_restatements(transactions_df: DataFrame) -> DataFrame:
    """Return incremental and running totals for each transaction date by ingestion date."""
    running_window = Window.partitionBy("transaction_date").orderBy("ingestion_date")
    increments_df = transactions_df.groupBy("transaction_date", "ingestion_date").agg(
        *volume_aggregates()
    )
    return increments_df.select(
        "transaction_date",
        "ingestion_date",
        F.datediff("ingestion_date", "transaction_date").alias("days_late"),
        F.col("transaction_count").alias("added_count"),
        F.col("transaction_amount").alias("added_amount"),
        F.sum("transaction_count").over(running_window).alias("running_count"),
        F.sum("transaction_amount")
        .over(running_window)
        .cast(MONEY_TOTAL)
        .alias("running_amount"),
    )

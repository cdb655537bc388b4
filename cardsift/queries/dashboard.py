"""Dashboard queries for each analyst filter selection in ``queue_filters``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import dashboard
from cardsift.plans.analysts import refresh_dashboard
from cardsift.queries import common
from cardsift.sources.exports import QueueExport
from cardsift.sources.scratch import create_scratch_folder


def _load_selections(spark: SparkSession, folder: str) -> DataFrame:
    return common.table(spark, folder, "queue_filters")


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.selection_totals(filter_queue(spark, folder))


def normalize_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full review queue, normalized to the dashboard schema."""
    return dashboard.normalize_queue(common.load_review_queue(spark, folder))


def filter_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue rows matching each selection's category, date, amount and ID filters."""
    return dashboard.filter_queue(
        common.load_review_queue(spark, folder), _load_selections(spark, folder)
    )


def top_filtered_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top queue rows for each selection, up to that selection's row limit."""
    queue = common.load_review_queue_with_batch(spark, folder)
    return dashboard.top_filtered_queue(queue, _load_selections(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write each selection's headline metrics and panels, and return the headline metrics."""
    output_folder = create_scratch_folder(spark, "dashboard")
    panels = refresh_dashboard(
        common.load_review_queue(spark, folder),
        _load_selections(spark, folder),
        output_folder,
    )
    return panels["headline"]


def priority_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each selection's count and total amount for all three priorities."""
    return dashboard.priority_snapshot(
        _totals(spark, folder), _load_selections(spark, folder)
    )


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each selection's count and total amount per date."""
    return dashboard.daily_trend(_totals(spark, folder))


def priority_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each selection's priority counts per time window, time segment and date."""
    return dashboard.priority_pivot(_totals(spark, folder))


def priority_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each selection's priority shares per time window, time segment and date."""
    return dashboard.priority_mix(priority_pivot(spark, folder))


def amount_range_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return count, total, High count and min/max for all five amount ranges, per selection."""
    return dashboard.amount_range_profile(
        _totals(spark, folder), _load_selections(spark, folder)
    )


def amount_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each amount range's percentage of the count and total amount, per selection."""
    return dashboard.amount_shares(amount_range_profile(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for the category filters, in display order."""
    return dashboard.filter_options(common.load_review_queue(spark, folder))


def filter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum date and amount in the queue."""
    column_mapping = {
        "transaction_timestamp": "transaction_time",
        "amount": "transaction_amount",
    }
    transactions = common.load_dated_with_duplicates(spark, folder)
    return dashboard.filter_bounds(transactions.withColumnsRenamed(column_mapping))


def export_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full queue to CSV in review order and read the rows back."""
    export = QueueExport(spark, create_scratch_folder(spark, "export"))
    export.write(common.load_review_queue_with_batch(spark, folder))
    return export.read()


def _export_selections(spark: SparkSession, folder: str) -> QueueExport:
    export = QueueExport(spark, create_scratch_folder(spark, "export"))
    export.write_selections(
        common.load_review_queue_with_batch(spark, folder),
        _load_selections(spark, folder),
    )
    return export


def export_filtered_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Export each selection's full queue to a separate CSV and read the rows back."""
    return _export_selections(spark, folder).read_selections()


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Export each selection's queue and return its current export version and row count."""
    return _export_selections(spark, folder).manifest().drop("folder")


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Export each selection's queue and validate its files against the manifest control totals."""
    return _export_selections(spark, folder).validate()

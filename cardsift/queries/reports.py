"""Predefined reports, structured queries and natural-language questions over Gold."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import gold, reports
from cardsift.plans import analysts
from cardsift.queries import common
from cardsift.sources.exports import ReportExport
from cardsift.sources.scratch import materialize, create_scratch_folder


class _LazyGoldTables:
    """The four Gold tables, each built on first access. Bronze is scored at most once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._inputs = spark, folder

    @cached_property
    def _scored(self) -> DataFrame:
        return materialize(
            common.load_scored_transactions(*self._inputs).select(*gold.GOLD_INPUTS)
        )

    @cached_property
    def _totals(self) -> DataFrame:
        return materialize(gold.gold_totals(self._scored))

    @cached_property
    def daily_summary(self) -> DataFrame:
        return materialize(gold.daily_summary(self._totals))

    @cached_property
    def amount_bucket_summary(self) -> DataFrame:
        return materialize(gold.amount_bucket_summary(self._totals))

    @cached_property
    def risk_time_summary(self) -> DataFrame:
        return materialize(gold.risk_time_summary(self._totals))

    @cached_property
    def review_queue(self) -> DataFrame:
        return gold.review_queue(self._scored)


def top_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 transactions in review order."""
    return reports.top_review_queue(common.load_review_queue_with_batch(spark, folder))


def recent_high_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest High-priority transactions: 100 overall and 20 per time segment."""
    return reports.recent_high_priority(common.load_review_queue(spark, folder))


def high_value_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 highest-scoring High-priority Morning transactions with amounts above 500."""
    return reports.high_value_reviews(common.load_review_queue(spark, folder))


def largest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest transactions."""
    return reports.largest_transactions(common.load_review_queue(spark, folder))


def segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total amount per time segment, overall and by priority."""
    return reports.segment_totals(gold.risk_time_summary(common.totals(spark, folder)))


def busiest_risk_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 (time segment, time window, amount range, priority) groups by volume."""
    return reports.busiest_risk_cells(
        gold.risk_time_summary(common.totals(spark, folder))
    )


def ranges_by_high_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the amount ranges by High-priority transaction count."""
    return reports.ranges_by_high_priority(
        gold.amount_bucket_summary(common.totals(spark, folder))
    )


def daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily transaction count, total amount and historical fraud percentage."""
    return reports.daily_performance(
        gold.daily_volume(common.load_dated_transactions(spark, folder))
    )


def recent_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, total and average amount for the ten latest transaction dates."""
    return reports.recent_days(
        gold.daily_volume(common.load_dated_transactions(spark, folder))
    )


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest transaction date that Gold covers."""
    return reports.data_freshness(common.load_dated_with_duplicates(spark, folder))


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily performance report to CSV and return the file's lines."""
    export = ReportExport(spark, create_scratch_folder(spark, "export"))
    export.write(daily_performance(spark, folder), ["transaction_date"])
    return export.read_lines()


def gold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the queries in ``report_requests`` and return the outcome and row counts of each."""
    requests = common.table(spark, folder, "report_requests")
    gold_tables = _LazyGoldTables(spark, folder)
    output_folder = create_scratch_folder(spark, "requests")
    return analysts.serve_requests(gold_tables, requests, output_folder).drop(
        "executed_read"
    )


def answer_analyst_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each question in ``analyst_questions`` with Gold rows or a rejection reason."""
    questions = common.table(spark, folder, "analyst_questions")
    gold_tables = _LazyGoldTables(spark, folder)
    output_folder = create_scratch_folder(spark, "requests")
    return analysts.serve_questions(gold_tables, questions, output_folder)


def analyst_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all questions and structured queries, and return the stored request log."""
    request_tables = [
        common.table(spark, folder, name)
        for name in ("analyst_questions", "report_requests")
    ]
    gold_tables = _LazyGoldTables(spark, folder)
    output_folder = create_scratch_folder(spark, "requests")
    return analysts.serve_and_log(gold_tables, *request_tables, output_folder)

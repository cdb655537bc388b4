"""Gold refresh jobs: a full rebuild, or an incremental merge from the serving table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators import gold as summaries
from cardsift.operators.audit import filter_successes
from cardsift.plans.steps import write_concurrently
from cardsift.schemas import BATCH_KEY
from cardsift.sources.tables import AuditedTable
from cardsift.sources.warehouse import GoldTables
from cardsift.statuses import FAILED


def refresh_gold(gold: GoldTables) -> None:
    """Rebuild the summaries in one scan of the source, and publish them and the queue as views."""
    watermark = gold.source.audit.last_attempt()
    _store(gold, summaries.gold_totals(gold.source.read()), watermark)


def merge_gold(gold: GoldTables, restate: Collection[date] = ()) -> None:
    """Incrementally update Gold and its views. Late-arriving rows restate earlier dates.

    Only newly published batches are read and added to the stored totals. Dates in ``restate`` are
    recomputed, as are the dates of any merged batch that has since been rescored or withdrawn. The
    totals are stored with a high watermark on the source's audit, so nothing is merged twice.
    """
    source = gold.source
    last_watermark = gold.merged_until()
    if not last_watermark:
        return refresh_gold(gold)
    new_watermark = source.audit.last_attempt()
    audit_records = source.audit.scan()
    is_new = F.col("attempt") > last_watermark
    changes = audit_records.where(is_new & (F.col("status") != FAILED))
    stale_batches = filter_successes(audit_records.where(~is_new)).join(
        changes, list(BATCH_KEY), "left_semi"
    )
    # Safe to collect: valid times span 63 years, so there are at most 23,200 dates.
    affected_dates = (
        stale_batches.select(F.explode("transaction_dates")).distinct().collect()
    )
    dates = sorted({*restate, *(day for (day,) in affected_dates)})
    is_restated = F.col("transaction_date").isin(dates)

    partial_totals = [gold.totals.read().drop("merged_until").where(~is_restated)]
    if dates:
        partial_totals.append(summaries.gold_totals(read_dates(source, dates)))
    if (new_rows := source.read_if_any(source.committed().where(is_new))) is not None:
        partial_totals.append(summaries.gold_totals(new_rows.where(~is_restated)))
    return _store(gold, summaries.merge_totals(partial_totals), new_watermark)


def read_dates(serving: AuditedTable, dates: Collection[date]) -> DataFrame:
    """Read the serving table's rows for the given transaction dates.

    The audit lists each batch's dates, so writes with no matching date are pruned from the scan.
    """
    has_matching_date = F.exists("transaction_dates", lambda day: day.isin(*dates))
    df = serving.read(serving.committed().where(has_matching_date))
    return df.where(F.col("transaction_date").isin(*dates))


def date_index(serving: AuditedTable) -> DataFrame:
    """Return the read cost of restating each ``transaction_date``, using only the audit.

    ``batch_count`` is the number of batches containing the date, ``batch_row_count`` is their total
    row count across all dates, and ``write_count`` is the number of writes they span.
    """
    day = F.explode("transaction_dates").alias("transaction_date")
    batch_dates = serving.committed().select(day, "serving_row_count", "rows_attempt")
    return batch_dates.groupBy("transaction_date").agg(
        F.count("*").alias("batch_count"),
        F.sum("serving_row_count").alias("batch_row_count"),
        F.count_distinct("rows_attempt").alias("write_count"),
    )


def _store(gold: GoldTables, totals: DataFrame, watermark: int) -> None:
    """Write the totals and summaries, and register the Gold views.

    Every refresh rewrites all summaries, so none stays stale after an interrupted refresh.
    """
    totals = gold.totals.replace(totals.withColumn("merged_until", F.lit(watermark)))
    written = write_concurrently(
        totals.sparkSession,
        lambda: gold.daily_summary.replace(summaries.daily_summary(totals)),
        lambda: gold.amount_bucket_summary.replace(
            summaries.amount_bucket_summary(totals)
        ),
        lambda: gold.risk_time_summary.replace(summaries.risk_time_summary(totals)),
    )
    objects = summaries.GoldObjects(
        *written, summaries.review_queue(gold.source.view())
    )
    for name, df in objects._asdict().items():
        df.createOrReplaceTempView(name)

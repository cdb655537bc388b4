"""Streaming jobs over committed Bronze rows that tolerate any ordering, batching or lateness."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.operators import features, quality, scoring
from cardsift.operators.audit import filter_by_keys
from cardsift.operators.repeats import find_repeat_candidates, repeating_seconds
from cardsift.plans.gold import merge_gold
from cardsift.plans.publish import write_serving_rows
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import (
    BATCH_KEY,
    BRONZE,
    INT,
    PATTERN_COLUMNS,
    SILVER,
    schema,
    select_fields,
)
from cardsift.session import use_small_splits
from cardsift.skew import join_lookup
from cardsift.sources.filesystem import escape_glob
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.tables import AppendOnlyTable
from cardsift.sources.warehouse import Warehouse
from cardsift.streaming.runner import start_stream, start_writer
from cardsift.workers import RecordBatches, map_batches

_SECONDS_PER_DAY = 86_400


class RecordDeduplicator:
    """Emits each valid transaction once, deduplicating within and across files."""

    _SCHEMA = select_fields(
        SILVER, ("transaction_id", "transaction_timestamp", "amount", "class")
    )

    def __init__(
        self, warehouse: Warehouse, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
    ):
        self._warehouse = warehouse
        self._path = f"{warehouse.root}/streams/distinct_transactions"
        self._rules = rules

    def start(
        self, bronze_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query, tracking IDs in the state store and using the exactly-once file sink."""
        timestamped_df = features.add_event_time(
            quality.valid_rows_with_duplicates(bronze_df), self._rules
        )
        pre_deduped_df = map_batches(
            timestamped_df.select(self._SCHEMA.names),
            _deduplicate_before_shuffle,
            self._SCHEMA,
        )
        writer = pre_deduped_df.dropDuplicates(["transaction_id"]).writeStream.format(
            "parquet"
        )
        checkpoint = self._warehouse.checkpoint("record_dedupe")
        return start_writer(
            bronze_df, writer.option("path", self._path), checkpoint, poll_seconds
        )

    def read(self) -> DataFrame:
        """Return the deduplicated transactions written so far."""
        return self._warehouse.spark.read.schema(self._SCHEMA).parquet(
            escape_glob(self._path)
        )


def _deduplicate_before_shuffle(batches: RecordBatches) -> RecordBatches:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` has no map-side combine."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


class PatternAlerts:
    """Raises one alert for each repeated-pattern transaction as soon as its match has arrived.

    Seen rows are stored in a table because a hot key would become one huge value in keyed state.
    That table and the alerts are partitioned by day, and each micro-batch reads only the partitions
    within the pattern window of its rows. A replay adds only duplicates, which raise no new alerts.
    """

    _SEEN = (*BATCH_KEY, "transaction_id", "time", *PATTERN_COLUMNS)
    _ALERT = (*BATCH_KEY, "transaction_id", "transaction_timestamp", "amount")

    def __init__(
        self, warehouse: Warehouse, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
    ):
        def make_partitioned_table(
            name: str, columns: tuple[str, ...]
        ) -> AppendOnlyTable:
            table_schema = schema(select_fields(SILVER, columns), ("day", INT))
            return AppendOnlyTable(
                warehouse.spark,
                f"{warehouse.root}/streams/{name}",
                table_schema,
                ["day"],
            )

        self._seen = make_partitioned_table("seen_patterns", self._SEEN)
        self._alerts = make_partitioned_table("pattern_alerts", self._ALERT)
        self._checkpoint = warehouse.checkpoint("pattern_alerts")
        self._rules = rules

    def start(
        self, bronze_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Consume a stream of committed Bronze rows."""
        valid_df = quality.valid_rows_with_duplicates(bronze_df).select(*self._SEEN)
        return start_stream(valid_df, self._handle, self._checkpoint, poll_seconds)

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.read().drop("day")

    def _handle(self, micro_batch_df: DataFrame, _: int) -> None:
        def day_column(offset_seconds: int = 0) -> Column:
            return F.floor((F.col("time") + offset_seconds) / _SECONDS_PER_DAY).alias(
                "day"
            )

        window_seconds = self._rules.pattern_seconds
        attempt = self._seen.last_attempt() + 1
        new_df = self._seen.append(
            micro_batch_df.select("*", day_column()).hint("rebalance", "day"), attempt
        )
        # Safe to collect: valid times span 63 years, so there are at most 23,200 days.
        days = (
            new_df.select(
                F.explode(
                    F.sequence(day_column(-window_seconds), day_column(window_seconds))
                )
            )
            .distinct()
            .collect()
        )
        partition_filter = F.col("day").isin([day for (day,) in days])
        batch_keys_df = materialize(new_df.select(*BATCH_KEY).distinct())
        seen_df = join_lookup(
            self._seen.scan().where(partition_filter),
            batch_keys_df,
            BATCH_KEY,
            "left_semi",
        )
        candidates_df = materialize(
            find_repeat_candidates(
                seen_df, BATCH_KEY, window_seconds, F.col("attempt") == attempt
            )
        )

        repeats_df = materialize(
            repeating_seconds(candidates_df, BATCH_KEY, window_seconds)
        )
        flagged_df = join_lookup(
            candidates_df,
            repeats_df,
            [*BATCH_KEY, *PATTERN_COLUMNS, "time"],
            "left_semi",
        )
        alerts_df = (
            features.add_event_time(flagged_df, self._rules)
            .select(*self._ALERT, "day")
            .distinct()
        )
        existing_alerts_df = self._alerts.read().where(partition_filter)
        new_alerts_df = alerts_df.join(
            existing_alerts_df, [*BATCH_KEY, "transaction_id"], "left_anti"
        )
        self._alerts.append(new_alerts_df.hint("rebalance", "day"))


class GoldRefresh:
    """Keeps the serving and Gold tables up to date as Bronze rows arrive.

    Scoring needs a whole source batch, so micro-batches are staged first. Each source batch with
    new rows is scored once the backlog is drained, or every ``refresh_seconds`` during a long
    backlog. A replayed micro-batch adds only duplicates, which scoring removes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
        refresh_seconds: float = 1_800,
    ):
        self._warehouse = warehouse
        self._arrived = AppendOnlyTable(
            warehouse.spark, f"{warehouse.root}/streams/arrived_rows", BRONZE
        )
        log_schema = schema(select_fields(BRONZE, BATCH_KEY), ("rows_attempt", INT))
        self._arrived_pieces = warehouse.log("arrived_pieces", log_schema)
        self._scored_pieces = warehouse.log("scored_pieces", log_schema)
        self._rules = rules
        self._refresh_seconds = refresh_seconds
        self._refreshed_at = time.monotonic()

    def run(self, bronze_df: DataFrame, poll_seconds: int | None = None) -> None:
        """Stage all available rows and refresh. Repeat indefinitely if ``poll_seconds`` is set."""
        checkpoint = self._warehouse.checkpoint("gold_refresh")
        while True:
            # Each split is written as one file, and a large batch needs many files for parallelism.
            with use_small_splits(bronze_df.sparkSession):
                start_stream(bronze_df, self._store, checkpoint).awaitTermination()
            with scratch_scope(self._warehouse.spark):
                self._refresh()
            if not poll_seconds:
                return
            time.sleep(poll_seconds)

    def _store(self, micro_batch_df: DataFrame, _: int) -> None:
        attempt = self._arrived.last_attempt() + 1
        batch_keys_df = (
            self._arrived.append(micro_batch_df, attempt).select(*BATCH_KEY).distinct()
        )
        self._arrived_pieces.append(
            batch_keys_df.withColumn("rows_attempt", F.lit(attempt))
        )
        if time.monotonic() - self._refreshed_at >= self._refresh_seconds:
            self._refresh()

    def _refresh(self) -> None:
        staging_log_df = self._arrived_pieces.read()
        unscored_df = staging_log_df.join(
            self._scored_pieces.read(), staging_log_df.columns, "left_anti"
        )
        keys_df = materialize(
            staging_log_df.join(unscored_df, list(BATCH_KEY), "left_semi")
        ).toDF(*BATCH_KEY, "attempt")
        if (staged_df := self._arrived.scan_named(keys_df)) is not None:
            bronze_df = filter_by_keys(staged_df, keys_df)
            write_serving_rows(
                self._warehouse, scoring.silver_transactions(bronze_df, self._rules)
            )
            merge_gold(self._warehouse.gold)
            self._scored_pieces.append(unscored_df)
        self._refreshed_at = time.monotonic()

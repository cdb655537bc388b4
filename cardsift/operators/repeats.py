"""Detect repeats that per-batch scoring misses and bursts that span batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.categories import event_timestamp, priority_from_score
from cardsift.functions.measures import volume_rollup_aggregates, volume_aggregates
from cardsift.operators.batch_scope import SEQUENCE, BatchScope, SlicedBatchScope
from cardsift.operators.ordering import overlapping_blocks
from cardsift.operators.scoring import score
from cardsift.rules import DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import BATCH_KEY, PATTERN_COLUMNS
from cardsift.skew import join_lookup
from cardsift.sources.scratch import materialize


def find_missed_rapid_repeats(
    transactions_df: DataFrame,
    scope: BatchScope,
    rules: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Find same-amount repeats that the rapid-repeat rule misses because of an intervening row."""
    paired_df = scope.previous(
        scope.previous(transactions_df, "previous"), "partner", alike=["amount"]
    )
    gap = F.col("time") - F.col("partner.time")
    is_nonadjacent = F.col("partner.transaction_id") != F.col("previous.transaction_id")
    return paired_df.where((gap <= rules.rapid_repeat_seconds) & is_nonadjacent).select(
        *BATCH_KEY,
        "transaction_id",
        "amount",
        F.col("partner.transaction_id").alias("partner_transaction_id"),
        gap.alias("gap_seconds"),
    )


def find_repeat_candidates(
    stored_df: DataFrame, by: Sequence[str], reach: int, is_new: Column
) -> DataFrame:
    """Prefilter to both rows of every match within ``reach`` seconds that involves a new row.

    Most transactions have no match and are dropped by shuffling only a hash of the pattern and
    time block. A few false positives remain, and hash collisions can only add to them. Rows near
    the end of a block may be returned twice.
    """
    blocking_key = F.xxhash64(*by, *PATTERN_COLUMNS, "block")
    keyed_df = overlapping_blocks(stored_df, reach).withColumn("meeting", blocking_key)
    is_candidate = ((F.count("*") > 1) & F.bool_or(is_new)).alias("has_company")
    candidate_keys_df = (
        keyed_df.groupBy("meeting")
        .agg(is_candidate)
        .where("has_company")
        .select("meeting")
    )
    return join_lookup(
        keyed_df, materialize(candidate_keys_df), "meeting", "left_semi"
    ).select(stored_df.columns)


def repeating_seconds(
    transactions_df: DataFrame, by: Sequence[str], reach: int
) -> DataFrame:
    """Return each second in which a pattern repeats within ``reach``, with ``seconds_since_match``.

    Matches require different transaction IDs, so duplicate input rows have no effect. To limit
    skew, the window is partitioned by time block and processes one row per pattern and second.
    """
    pattern_key = [*by, *PATTERN_COLUMNS]
    has_multiple_ids = F.min("transaction_id") < F.max("transaction_id")
    per_second_df = transactions_df.groupBy("time", *pattern_key).agg(
        has_multiple_ids.alias("has_several")
    )
    previous_time = F.lag("time").over(
        Window.partitionBy(*pattern_key, "block").orderBy("time")
    )
    gap = F.when(F.col("has_several"), 0).otherwise(F.col("time") - previous_time)
    return (
        overlapping_blocks(per_second_df, reach)
        .withColumn("seconds_since_match", gap)
        .where(F.col("is_own_block") & (F.col("seconds_since_match") <= reach))
        .select(*pattern_key, "time", "seconds_since_match")
    )


def cross_batch_repeats(
    flagged_df: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Find pattern repeats left unflagged because the earlier transaction is in another batch.

    An unflagged row has no match in its own batch, so any match must come from another batch.
    """
    flag_col = "repeated_anonymized_pattern_flag"
    stored_df = materialize(
        flagged_df.select(*BATCH_KEY, *SEQUENCE, *PATTERN_COLUMNS, flag_col)
    )
    matches_df = repeating_seconds(stored_df, (), rules.pattern_seconds)
    missed_df = join_lookup(
        stored_df.where(~F.col(flag_col)), matches_df, [*PATTERN_COLUMNS, "time"]
    )
    return missed_df.select(
        *BATCH_KEY, "transaction_id", "amount", "seconds_since_match"
    )


def pattern_episodes(
    deduped_df: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Sessionize transactions by pattern, returning episodes of two or more transactions.

    Rows are pre-aggregated into time slots the size of the maximum gap, which cannot contain an
    episode boundary. Each pattern's window then scales with the time range, not the row count.
    """
    slot = F.floor(F.col("time") / (rules.pattern_seconds + 1)).alias("slot")
    slots_df = deduped_df.groupBy(slot, *PATTERN_COLUMNS).agg(
        F.min(F.struct(*SEQUENCE)).alias("first"),
        F.max("time").alias("last_time"),
        *volume_aggregates(),
        F.count_if(F.col("class") == 1).alias("historical_fraud_count"),
    )
    pattern_window = Window.partitionBy(*reversed(PATTERN_COLUMNS)).orderBy("slot")
    gaps = {
        "gap_before": F.col("first.time") - F.lag("last_time").over(pattern_window),
        "gap_after": F.lead("first.time").over(pattern_window) - F.col("last_time"),
    }
    is_new_episode = F.col("gap_before") > rules.pattern_seconds
    # Most transactions have no repeat, so filter them out before the final shuffle.
    has_repeat = (F.col("transaction_count") > 1) | (
        F.least(*gaps) <= rules.pattern_seconds
    )
    episodes_df = (
        slots_df.withColumns(gaps)
        .withColumn("episode", F.count_if(is_new_episode).over(pattern_window))
        .where(has_repeat)
        .groupBy(*PATTERN_COLUMNS, "episode")
        .agg(
            F.min("first").alias("first"),
            F.max("last_time").alias("last_time"),
            *volume_rollup_aggregates(),
            F.sum("historical_fraud_count").alias("historical_fraud_count"),
        )
    )
    return episodes_df.select(
        F.col("first.transaction_id").alias("first_transaction_id"),
        event_timestamp("first.time", rules).alias("started_at"),
        event_timestamp("last_time", rules).alias("ended_at"),
        "amount",
        "transaction_count",
        "transaction_amount",
        "historical_fraud_count",
    )


def rescore_whole_history(
    scored_df: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Rescore all transactions as a single batch and compare with their highest per-batch score."""
    deduped_df = scored_df.groupBy(*SEQUENCE, *PATTERN_COLUMNS).agg(
        F.max("review_score").alias("batch_review_score")
    )
    history_df = materialize(deduped_df.withColumn("history", F.lit(0)))
    rescored_df = score(history_df, SlicedBatchScope(history_df, ["history"]), rules)
    priority_changed = priority_from_score("batch_review_score", rules) != F.col(
        "review_priority"
    )
    return rescored_df.select(
        "transaction_id",
        "amount_percentile",
        "amount_z_score",
        "rapid_repeat_flag",
        "repeated_anonymized_pattern_flag",
        "review_score",
        "review_priority",
        "batch_review_score",
        priority_changed.alias("priority_changed"),
    )

"""Metrics for backtesting the review policy against historical fraud labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.categories import explode_literals
from cardsift.functions.measures import is_fraud, sum_amounts, coalesce_zero
from cardsift.operators.gold import review_queue
from cardsift.operators.ordering import top_per_group
from cardsift.operators.reports import review_order
from cardsift.rules import AMOUNT_RANGES, DEFAULT_SCORING_CONFIG, ScoringConfig
from cardsift.schemas import BATCH_KEY, FEATURES, MONEY_TOTAL
from cardsift.sources.scratch import materialize


def rule_effectiveness(
    scored: DataFrame, rules: ScoringConfig = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Compute how often each rule fires, and its hit rate, recall and lift on labelled fraud."""
    rule_aggregates = [
        F.struct(
            F.lit(rule.reason).alias("rule_reason"),
            F.count_if(F.expr(rule.condition)).alias("fired_count"),
            F.count_if(F.expr(rule.condition) & is_fraud()).alias("fraud_count"),
        )
        for rule in rules.score_rules
    ]
    counts = scored.agg(
        F.count("*").alias("all_rows"),
        F.count_if(is_fraud()).alias("all_fraud"),
        F.array(rule_aggregates).alias("rules"),
    )
    hit_rate = F.try_divide("fraud_count", "fired_count")
    return counts.select("all_rows", "all_fraud", F.inline("rules")).select(
        "rule_reason",
        "fired_count",
        "fraud_count",
        hit_rate.alias("hit_rate"),
        F.try_divide("fraud_count", "all_fraud").alias("recall"),
        F.try_divide(hit_rate, F.try_divide("all_fraud", "all_rows")).alias("lift"),
    )


def score_threshold_sweep(scored: DataFrame, max_score: int = 9) -> DataFrame:
    """Compute review workload, fraud coverage and false alarm rate at each score threshold.

    A transaction is flagged for review if its score is at or above the threshold.
    """
    score_totals = scored.groupBy("review_score").agg(
        F.count_if(is_fraud()).alias("fraud"),
        F.count_if(~is_fraud()).alias("legitimate"),
        F.sum(F.when(is_fraud(), F.col("amount"))).alias("amount"),
    )
    # Add a placeholder row so that every threshold appears even when the input is empty.
    placeholder = scored.sparkSession.range(1).select(F.lit(0).alias("review_score"))
    thresholds = score_totals.unionByName(
        placeholder, allowMissingColumns=True
    ).withColumn("threshold", explode_literals(range(max_score + 1)))

    def sum_flagged(column: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("review_score") >= F.col("threshold"), F.col(column)))
        )

    true_positives = sum_flagged("fraud")
    false_positives = sum_flagged("legitimate")
    return thresholds.groupBy("threshold").agg(
        (true_positives + false_positives).alias("flagged_count"),
        true_positives.alias("fraud_count"),
        sum_flagged("amount").cast(MONEY_TOTAL).alias("fraud_amount"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "hit_rate"
        ),
        F.try_divide(true_positives, F.sum("fraud")).alias("recall"),
        F.try_divide(false_positives, F.sum("legitimate")).alias("false_alarm_rate"),
    )


def daily_review_capacity(scored: DataFrame, capacity: int = 100) -> DataFrame:
    """Compute reviewed and missed totals if only each date's top ``capacity`` rows are reviewed."""
    queue = materialize(
        review_queue(scored, keep=[*BATCH_KEY, "transaction_date", "fraud_label"])
    )
    reviewed = top_per_group(
        queue, ["transaction_date"], review_order(queue), capacity, "place"
    )

    def aggregate_daily(df: DataFrame, output_col: str) -> DataFrame:
        metrics = F.struct(
            F.count("*").alias("rows"),
            F.count_if(is_fraud()).alias("fraud"),
            sum_amounts("if(fraud_label = 'Fraud', transaction_amount, 0)").alias(
                "fraud_amount"
            ),
            F.count_if(F.col("review_priority") == "High").alias("high"),
        )
        return df.groupBy("transaction_date").agg(metrics.alias(output_col))

    def get_unreviewed(metric: str) -> Column:
        return F.col("whole")[metric] - F.col("reviewed")[metric]

    joined = aggregate_daily(queue, "whole").join(
        aggregate_daily(reviewed, "reviewed"), "transaction_date"
    )
    return joined.select(
        "transaction_date",
        F.col("whole.rows").alias("transaction_count"),
        F.col("reviewed.rows").alias("reviewed_count"),
        F.col("reviewed.fraud").alias("reviewed_fraud_count"),
        get_unreviewed("fraud").alias("missed_fraud_count"),
        get_unreviewed("fraud_amount").cast(MONEY_TOTAL).alias("missed_fraud_amount"),
        get_unreviewed("high").alias("unreviewed_high_count"),
    )


def feature_profile_by_label(transactions: DataFrame) -> DataFrame:
    """Compute summary statistics for each anonymized feature, by historical label."""
    feature_values = transactions.unpivot(
        "fraud_label", list(FEATURES), "feature_name", "value"
    )
    return feature_values.groupBy("feature_name", "fraud_label").agg(
        F.count("*").alias("row_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("standard_deviation"),
        F.min("value").alias("minimum_value"),
        F.max("value").alias("maximum_value"),
    )


def amount_mix_drift(bucketed: DataFrame) -> DataFrame:
    """Compute each batch's population stability index (PSI) over the amount ranges.

    The baseline is the full history. Add-one smoothing keeps the index finite for empty ranges.
    """
    range_cols = [f"range_{i}" for i in range(len(AMOUNT_RANGES))]
    range_counts = [
        F.count_if(F.col("amount_bucket") == bucket).alias(name)
        for bucket, name in zip(AMOUNT_RANGES, range_cols)
    ]
    batch_size = F.count("*").alias("transaction_count")
    batch_counts = materialize(
        bucketed.groupBy(*BATCH_KEY).agg(batch_size, *range_counts)
    )
    baseline_counts = batch_counts.agg(
        *[coalesce_zero(F.sum(name)) + 1 for name in range_cols]
    ).first()

    def compute_psi_term(range_col: str, baseline_count: int) -> Column:
        actual = (F.col(range_col) + 1) / (F.col("transaction_count") + len(range_cols))
        expected = baseline_count / sum(baseline_counts)
        return (actual - expected) * F.log(actual / expected)

    psi = sum(map(compute_psi_term, range_cols, baseline_counts))
    return batch_counts.select(
        *BATCH_KEY, "transaction_count", psi.alias("stability_index")
    )

"""Cross-batch analysis of scoring gaps, duplicate transactions and rule effectiveness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import (
    clustering,
    evaluation,
    features,
    models,
    repeats,
    resends,
    scoring,
    sketches,
)
from cardsift.queries import common
from cardsift.schemas import FEATURES

# The benchmark model is trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2026, 9, 12)


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions published in multiple batches, with the overcounted amount for each."""
    return resends.duplicate_ids(common.load_valid_transactions(spark, folder))


def batch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of batches that share transactions."""
    return resends.batch_overlap(common.load_valid_transactions(spark, folder))


def resend_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group batches that are linked by shared transactions and must be corrected together."""
    return resends.resend_families(common.load_valid_transactions(spark, folder))


def rescore_whole_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every transaction against the full history and flag priority changes."""
    return repeats.rescore_whole_history(common.load_scored_transactions(spark, folder))


def cross_batch_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated patterns missed because the earlier transaction arrived in another file."""
    flagged = scoring.apply_to_valid_batches(
        common.committed(spark, folder), features.repeated_pattern
    )
    return repeats.cross_batch_repeats(flagged)


def hidden_rapid_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Find equal amounts within ten seconds that are missed because the rows are not adjacent."""
    return scoring.apply_to_valid_batches(
        common.committed(spark, folder), repeats.find_missed_rapid_repeats
    )


def pattern_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each pattern across all files so that analysts review each burst only once."""
    return repeats.pattern_episodes(common.distinct(spark, folder))


def rule_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each scoring rule fires and how much labelled fraud it detects."""
    return evaluation.rule_effectiveness(common.load_scored_transactions(spark, folder))


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review workload and labelled fraud coverage at every score threshold."""
    return evaluation.score_threshold_sweep(
        common.load_scored_transactions(spark, folder)
    )


def daily_review_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure what reviewing the top 100 queue rows per date would have covered and missed."""
    return evaluation.daily_review_capacity(
        common.load_scored_transactions(spark, folder)
    )


def feature_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, spread, min and max of each anonymized feature by historical label."""
    return evaluation.feature_profile_by_label(
        common.load_valid_transactions(spark, folder)
    )


def amount_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each batch's amount distribution from that of the full history."""
    return evaluation.amount_mix_drift(
        features.amount_bucket(common.load_valid_transactions(spark, folder))
    )


def approx_amount_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each transaction's amount percentile over all history, comparable across batches."""
    return sketches.approx_amount_percentile(
        common.load_valid_transactions(spark, folder)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amount per date."""
    return sketches.approx_amount_quantiles(
        common.load_dated_transactions(spark, folder)
    )


def approx_distinct_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct transactions and patterns per date."""
    return sketches.approx_distinct_patterns(
        common.load_dated_transactions(spark, folder)
    )


def approx_frequent_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent amounts, which are likely to cause coincidental rapid repeats."""
    return sketches.approx_frequent_amounts(
        common.load_valid_transactions(spark, folder)
    )


def feature_outlier_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's multivariate outlier distance over all 28 features."""
    return models.feature_outlier_distance(common.distinct(spark, folder))


def feature_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Build eight behaviour clusters as a proxy for the missing customer and merchant keys."""
    return clustering.feature_clusters(common.distinct(spark, folder))


def fit_rule_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit rule weights to the historical labels and return them with each rule's fixed points."""
    return models.fit_rule_weights(common.load_scored_transactions(spark, folder))


def label_model_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rule scores on holdout transactions with a model trained on earlier labels."""
    scored = scoring.scored_transactions(
        common.committed(spark, folder), carry=FEATURES
    )
    return models.label_model_benchmark(scored, HOLDOUT_START_DATE)

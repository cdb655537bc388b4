"""Approximate statistics over all history, using fixed-size, mergeable sketches to avoid sorts."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.schemas import BATCH_KEY, PATTERN_COLUMNS
from cardsift.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# This many counters keep the frequency error below 0.04% of the total row count.
_FREQUENCY_COUNTERS = 10_000


def approx_amount_percentile(
    transactions: DataFrame, num_buckets: int = 500
) -> DataFrame:
    """Estimate each amount's percentile over all history, to within about ``1 / num_buckets``.

    The estimate is the fraction of quantile boundaries at or below the amount, so it is a
    non-decreasing function of the amount alone.
    """
    df = materialize(transactions.select(*BATCH_KEY, "transaction_id", "amount"))
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = df.approxQuantile("amount", probabilities, 1 / _QUANTILE_ACCURACY)
    boundaries, counts = np.unique(quantiles or [0.0], return_counts=True)
    cumulative_counts = ", ".join(map(str, [0, *np.cumsum(counts)]))
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries.tolist(), np.inf],
        inputCol="amount",
        outputCol="cut",
    )
    estimate = F.expr(f"array({cumulative_counts})[CAST(cut AS INT)]") / num_buckets
    return bucketizer.transform(df).select(
        *df.columns, estimate.alias("estimated_percentile")
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per transaction date."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return transactions.groupBy("transaction_date").agg(
        F.count("*").alias("transaction_count"),
        quantiles[0].alias("amount_p50"),
        quantiles[1].alias("amount_p90"),
        quantiles[2].alias("amount_p99"),
    )


def approx_distinct_patterns(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct transactions and patterns per transaction date.

    Low cardinality indicates resends or a burst of repeated patterns.
    """
    sketch_inputs = {
        "distinct_transactions": F.col("transaction_id"),
        "distinct_patterns": F.xxhash64(*PATTERN_COLUMNS),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(value, _REGISTER_BITS)).alias(name)
        for name, value in sketch_inputs.items()
    ]
    return transactions.groupBy("transaction_date").agg(
        F.count("*").alias("transaction_count"), *estimates
    )


def approx_frequent_amounts(
    transactions: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return the amounts that occur in at least a ``min_support`` fraction of all rows.

    Amounts with slightly lower support may also be included.
    """
    # Lower the threshold by 10% so that an underestimate can't exclude a frequent amount.
    threshold = 0.9 * min_support
    num_candidates = int(2 / threshold)
    num_counters = max(_FREQUENCY_COUNTERS, 20 * num_candidates)
    summary = transactions.agg(
        F.count("*").alias("all_rows"),
        F.expr(f"approx_top_k(amount, {num_candidates}, {num_counters})").alias("top"),
    )
    return (
        summary.select("all_rows", F.inline("top"))
        .where(F.col("count") >= threshold * F.col("all_rows"))
        .select(F.col("item").alias("amount"), F.col("count").alias("estimated_count"))
    )

"""Utilities for handling data skew, where a single key may account for a third of all rows.

These helpers use data statistics to choose between equivalent execution plans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config key for the maximum number of rows from one group in a single task.
MAX_GROUP_ROWS_CONF = "spark.cardsift.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 2_000_000
# Up to this size, processing a group in one task is faster than scheduling extra stages.
_MIN_ROWS_TO_SPLIT = 25_000
# Maximum number of keys collected to the driver to build a filter.
_MAX_COLLECTED_KEYS = 2_000
# Skew in a stream can't be measured up front, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 32
_BYTES_TO_KEEP_A_CORE_BUSY = 16 << 20
_SKEW_CHECK_MIN_BYTES = 256 << 10


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the configured maximum number of rows from one group in a single task."""
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(rows: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return rows.sparkSession.sparkContext.defaultParallelism


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame) -> Any:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def is_broadcastable(rows: DataFrame, fan_out: int = 1) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate ignores generators, so ``fan_out`` says how many rows those make of one.
    """
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    return fan_out * _estimate_size_bytes(rows) <= max(threshold, 0)


def can_skip_skew_check(rows: DataFrame) -> bool:
    """Return whether the input is too small to justify an extra scan to measure skew."""
    return _estimate_size_bytes(rows) < _SKEW_CHECK_MIN_BYTES


def has_too_few_splits(rows: DataFrame) -> bool:
    """Return whether the input files are too small to provide one split per core."""
    split_bytes = min(
        _BYTES_TO_KEEP_A_CORE_BUSY, _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    return _estimate_size_bytes(rows) < get_parallelism(rows) * split_bytes


def repartition_small_input(
    rows: DataFrame, read_from: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough file splits and are returned without a shuffle.
    """
    is_small = has_too_few_splits(rows if read_from is None else read_from)
    return rows.repartition(get_parallelism(rows)) if is_small else rows


def _measure_key_skew(counts: DataFrame) -> tuple[dict[object, int], int]:
    """Return the row counts of the most frequent keys and the hot-key threshold.

    The threshold is the smallest of the session limit, a quarter of the counted rows and twice one
    core's share of them, with the last two floored at ``_MIN_ROWS_TO_SPLIT``. Below it, waiting for
    a straggler task is cheaper than splitting its work.
    """
    key_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_COLLECTED_KEYS))
    relative_threshold = sum(key_counts.values()) // max(
        4, get_parallelism(counts) // 2
    )
    return key_counts, min(
        get_max_group_rows(counts), max(relative_threshold, _MIN_ROWS_TO_SPLIT)
    )


class SkewSplit(NamedTuple):
    """Rows split by key skew. Each row is in exactly one part; a part known to be empty is None."""

    ordinary: DataFrame | None
    oversized: DataFrame | None


def split_hot_keys(
    rows: DataFrame, key: str, counts: DataFrame | None = None
) -> SkewSplit:
    """Separate rows with hot keys from the remaining rows.

    This scans the key column once unless ``counts`` is provided. Both parts are simple filters that
    support predicate pushdown. If there are too many hot keys to collect, all rows are treated as
    oversized.
    """
    key_counts, threshold = _measure_key_skew(
        rows.groupBy(key).count() if counts is None else counts
    )
    hot_keys = [value for value, count in key_counts.items() if count > threshold]
    if not hot_keys:
        return SkewSplit(rows, None)
    if len(hot_keys) == len(key_counts) or None in hot_keys:
        return SkewSplit(None, rows)
    is_hot_key = F.col(key).isin(hot_keys)
    return SkewSplit(
        rows.where(~is_hot_key | F.col(key).isNull()), rows.where(is_hot_key)
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    measured_on: DataFrame | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise, key skew is measured and hot keys are
    salted: their rows are distributed across tasks, and the matching lookup rows are replicated for
    each salt. AQE's skew join optimization is not a reliable substitute, because it skips joins
    whose other side comes directly from an aggregation.

    ``how`` is inner, left, left_semi or left_anti. For the last two, the lookup may contain
    duplicate keys. ``measured_on`` is an optional, cheaper DataFrame on which to measure skew. See
    ``is_broadcastable`` for ``fan_out``.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup_df = lookup_df.select(join_keys)
    if is_broadcastable(lookup_df, fan_out):
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    if is_semi_or_anti:
        lookup_df = lookup_df.distinct()

    if rows.isStreaming:
        salt_buckets = F.lit(_STREAM_SALT_BUCKETS)
    else:
        measured_df = rows if measured_on is None else measured_on
        key_counts, threshold = _measure_key_skew(
            measured_df.groupBy(F.xxhash64(*join_keys)).count()
        )
        hot_key_hashes = [
            key_hash for key_hash, count in key_counts.items() if count > threshold
        ]
        if not hot_key_hashes:
            return rows.join(lookup_df, join_keys, how)
        # Salts can hash to the same partition, so allocate several buckets per required task.
        hot_key_buckets = 8 * math.ceil(max(key_counts.values()) / threshold)
        # If even the least frequent collected key is hot, uncollected keys may be too, so salt all.
        default_buckets = (
            math.ceil(min(key_counts.values()) / threshold)
            if len(key_counts) == _MAX_COLLECTED_KEYS
            else 1
        )
        salt_buckets = F.when(
            F.xxhash64(*join_keys).isin(hot_key_hashes), hot_key_buckets
        ).otherwise(default_buckets)
    # Salt by partition ID, which can differ between identical rows and is stable across task retries.
    salted_df = rows.withColumn("salt", F.spark_partition_id() % salt_buckets)
    replicated_lookup_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "salt"], how).drop("salt")

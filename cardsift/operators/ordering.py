"""Ranking, row numbering and top-k without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.skew import join_lookup
from cardsift.sources.scratch import materialize

Order = Sequence[Column | str]


def top_rows(rows: DataFrame, order: Order, k: int, position_col: str) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    top_df = rows.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(position_col), "*"
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int, position_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each group before the shuffle, so
    skewed groups add no cost. Larger values fall back to a distributed sort.
    """
    group_limit_threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(group_limit_threshold):
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return rows.withColumn(position_col, row_number).where(F.col(position_col) <= k)
    numbered_df = number_rows(rows, [*by, *order], position_col)
    offsets_df = numbered_df.groupBy(*by).agg(
        (F.min(position_col) - 1).alias("rows_before")
    )
    row_number = F.col(position_col) - F.col("rows_before")
    top_df = join_lookup(numbered_df, offsets_df, by).where(row_number <= k)
    return top_df.select(*rows.columns, row_number.cast("int").alias(position_col))


def number_rows(rows: DataFrame, order: Order, position_col: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1, using a distributed sort."""
    return number_presorted_rows(
        rows.orderBy(*order), F.spark_partition_id(), position_col
    )


def number_presorted_rows(
    rows: DataFrame, chunk_id: Column, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number presorted rows by ``chunk_id``, then by the order a single task reads each chunk in.

    Numbering restarts at 1 for each ``by`` group. The offset window processes only one summary
    row per chunk.
    """
    row_id = F.monotonically_increasing_id()
    chunk_key = F.struct(*by, chunk_id.alias("order"))
    indexed_df = materialize(
        rows.withColumns({"piece": chunk_key, "place": row_id}), compact=True
    )
    chunks_df = indexed_df.groupBy("piece").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    chunk_window = Window.partitionBy(*(f"piece.{name}" for name in by)).orderBy(
        "piece"
    )
    rows_before = F.sum("size").over(chunk_window) - F.col("size")
    offsets_df = chunks_df.select(
        "piece", (rows_before - F.col("first") + 1).alias("shift")
    )
    row_number = (F.col("place") + F.col("shift")).alias(position_col)
    # Broadcast the offsets: Spark estimates their size from the input and would shuffle every row.
    return indexed_df.join(F.broadcast(offsets_df), "piece").select(
        row_number, *rows.columns
    )


def count_smaller_values(
    rows: DataFrame, by: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Return ``smaller_count`` (rows with a lower value) and ``group_size`` per group and value.

    Pre-aggregating by value avoids skew from frequent values. The running total is computed in
    two stages, within and across the buckets defined by ``band``, to avoid skew from large groups.
    ``band`` must be monotonically non-decreasing in the value.
    """
    counts_df = rows.groupBy(*by, value_col).count().withColumn("band", band)
    group_window = Window.partitionBy(*by)
    bands_df = (
        counts_df.groupBy(*by, "band")
        .agg(F.sum("count").alias("size"))
        .select(
            *by,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    smaller_in_band = F.sum("count").over(
        Window.partitionBy(*by, "band").orderBy(value_col)
    ) - F.col("count")
    return counts_df.join(bands_df, [*by, "band"]).select(
        *by,
        value_col,
        (F.col("below_band") + smaller_in_band).alias("smaller_count"),
        "group_size",
    )


def overlapping_blocks(df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Bucket ``time`` into overlapping blocks for windows of at most ``lookback_seconds``.

    Rows near the end of a block are replicated into the next one with ``is_own_block`` false, so
    a window partitioned by ``block`` covers the full lookback of that block's own rows.
    """
    block_seconds = max(3_600, 4 * lookback_seconds)
    own_block = F.floor(F.col("time") / block_seconds)
    last_block = F.floor((F.col("time") + lookback_seconds) / block_seconds)
    exploded_df = df.withColumn("block", F.explode(F.sequence(own_block, last_block)))
    return exploded_df.withColumn("is_own_block", F.col("block") == own_block)

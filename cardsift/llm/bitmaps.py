"""Bitmap pre-filtering to prune rows at scan time, before a highly selective join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap is capped at 2**21 64-bit words, regardless of the number of keys.
_INDEX_BITS = 21


def filter_by_bitmap(df: DataFrame, keys_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return all rows whose 64-bit ``key_hash`` appears in ``keys_df``, plus some false positives.

    The bitmap is broadcast to avoid shuffling ``df``. The false positive rate rises as the key
    count approaches 100 million, but there are no false negatives.
    """
    word_index = F.shiftrightunsigned(key_hash, 64 - _INDEX_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("slot")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_index == F.col("slot")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set).drop("slot", "bits")

"""Shared column expressions for document keys, text and tokenization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def text_digest() -> Column:
    """Return the text's 32-byte SHA-256 digest, used to identify exact duplicates."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def row_key() -> Column:
    """Return a join key for results that works even if an ID is null or shared by distinct texts."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def anti_join_keys(
    docs: DataFrame, rejected: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` whose key (default ``row_key``) is not in ``rejected.row_key``.

    Materialize ``rejected`` first so that Spark knows its size. Spark can then broadcast it if it
    is small, or otherwise split skewed partitions of the join.
    """
    key_name = unique_column_name(docs, "rejected_key")
    keys = rejected.select(F.col("row_key").alias(key_name))
    return docs.join(
        keys, (row_key() if key is None else key) == F.col(key_name), "left_anti"
    )

"""Detection of transactions duplicated across files, which whole-file fingerprints can't catch.

Every function takes standardized transactions, in which an ID occurs at most once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import sum_amounts
from cardsift.operators.checks import count_rows_by_key
from cardsift.operators.graphs import connected_components
from cardsift.schemas import BATCH_KEY, MONEY_TOTAL
from cardsift.skew import join_lookup
from cardsift.sources.scratch import materialize

# Approximate number of batches per side of a tile in the overlap self-join.
_TILE_SIZE = 500


def duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return the IDs that occur in multiple batches, with the amount Gold overcounts for each."""
    excess = F.col("amount") * (F.col("batch_count") - 1)
    return (
        transactions.groupBy("transaction_id")
        .agg(F.count("*").alias("batch_count"), F.max("amount").alias("amount"))
        .where(F.col("batch_count") > 1)
        .withColumn("excess_amount", excess.cast(MONEY_TOTAL))
    )


def _get_batch_membership(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``size`` of each ``batch``, and one row per (batch, shared ID) pair."""
    materialized = materialize(
        transactions.select(*BATCH_KEY, "transaction_id", "amount")
    )
    batch = F.struct(*BATCH_KEY).alias("batch")
    sizes = count_rows_by_key(materialized, BATCH_KEY, "size").select(batch, "size")
    shared = join_lookup(
        materialized, duplicate_ids(materialized), "transaction_id", "left_semi"
    )
    return sizes, materialize(shared.select(batch, "transaction_id", "amount"))


def batch_overlap(transactions: DataFrame, tile_size: int = _TILE_SIZE) -> DataFrame:
    """Return batch pairs that share transactions, with the shared fraction of the smaller batch.

    To avoid a transaction-level self-join, transactions are first aggregated by the set of batches
    that contain them. Each set is identified by the sum of its members' 128-bit digests. Batch
    pairs are then generated once per distinct set, with large sets split into tiles.
    """
    sizes, shared = _get_batch_membership(transactions)
    digest = F.sha2(F.to_json("batch"), 256)
    halves = [
        F.conv(F.substring(digest, pos, 16), 16, 10).cast("decimal(20,0)")
        for pos in (1, 17)
    ]
    batch_sets = shared.groupBy("transaction_id").agg(
        F.concat_ws(":", *map(F.sum, halves)).alias("holders"),
        F.ceil(F.count("*") / tile_size).alias("tiles"),
    )
    members = materialize(
        join_lookup(shared, batch_sets, "transaction_id")
        .groupBy("holders", "tiles", "batch")
        .agg(F.count("*").alias("ids"), F.sum("amount").alias("amount"))
    )
    assigned_tile = F.pmod(F.xxhash64("batch"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = members.select("*", assigned_tile.alias("row"), all_tiles.alias("column"))
    right = members.select(
        "holders",
        F.col("batch").alias("other"),
        all_tiles.alias("row"),
        assigned_tile.alias("column"),
    )
    pairs = (
        left.join(right, ["holders", "row", "column"])
        .where(F.col("batch") < F.col("other"))
        .groupBy("batch", "other")
        .agg(
            F.sum("ids").alias("shared_count"),
            sum_amounts("amount").alias("shared_amount"),
        )
    )
    # A batch that overlaps all others is a hot key on either side of its pairs.
    pairs = materialize(pairs)
    sizes = materialize(sizes)
    with_batch_size = join_lookup(pairs, sizes, "batch")
    other_sizes = sizes.toDF("other", "other_size")
    with_both_sizes = join_lookup(
        with_batch_size, other_sizes, "other", measured_on=pairs
    )
    return with_both_sizes.select(
        "batch.*",
        F.col("other.batch_id").alias("other_batch_id"),
        F.col("other.source_file").alias("other_source_file"),
        "shared_count",
        "shared_amount",
        (F.col("shared_count") / F.least("size", "other_size")).alias("containment"),
    )


def resend_families(transactions: DataFrame) -> DataFrame:
    """Group batches into families: connected components linked by shared transactions."""
    sizes, shared = _get_batch_membership(transactions)
    # Linking all batches that share an ID to one anchor batch connects them without pairwise edges.
    anchors = shared.groupBy("transaction_id").agg(F.min("batch").alias("anchor"))
    edges = join_lookup(shared, anchors, "transaction_id").select("batch", "anchor")
    roots = connected_components(edges).toDF("batch", "root")
    with_roots = sizes.join(roots, "batch", "left")
    members = materialize(
        with_roots.select("batch", F.coalesce("root", "batch").alias("root"))
    )
    families = members.groupBy("root").agg(
        F.min("batch").alias("first"), F.count("*").alias("family_size")
    )
    return join_lookup(members, families, "root").select(
        "batch.*",
        F.col("first.batch_id").alias("family_batch_id"),
        F.col("first.source_file").alias("family_source_file"),
        "family_size",
    )


def superseded_batches(transactions: DataFrame) -> DataFrame:
    """Return the batches that share a transaction with a later batch of the same file name.

    A batch's load time is the earliest ``load_ts`` of its rows. Only file names with more than one
    load time are checked, and no batch pairs are generated.
    """
    load_times = materialize(
        transactions.groupBy(*BATCH_KEY).agg(F.min("load_ts").alias("loaded_at"))
    )
    resend_flags = load_times.groupBy("source_file").agg(
        F.expr("min(loaded_at) < max(loaded_at) AS is_resent")
    )
    candidates = materialize(
        join_lookup(
            load_times, resend_flags.where("is_resent"), "source_file", "left_semi"
        )
    )
    candidate_rows = materialize(
        join_lookup(
            transactions.select(*BATCH_KEY, "transaction_id"), candidates, BATCH_KEY
        )
    )
    join_keys = ["source_file", "transaction_id"]
    latest = candidate_rows.groupBy(join_keys).agg(F.max("loaded_at").alias("latest"))
    return (
        join_lookup(candidate_rows, latest, join_keys)
        .where("loaded_at < latest")
        .select(*BATCH_KEY)
        .distinct()
    )

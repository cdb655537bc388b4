"""Token counting with a persistent per-tokenizer cache to avoid re-encoding the same text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.documents import text_or_empty
from cardsift.llm.subwords import JsonTokenizer
from cardsift.llm.tasks import map_column
from cardsift.skew import repartition_small_input, join_lookup
from cardsift.sources.filesystem import escape_glob, resolve_path
from cardsift.sources.scratch import materialize

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (without added special tokens).

    The cache is a Parquet table of counts keyed by the SHA-256 of the normalized text, partitioned
    by the tokenizer's version digest. Each uncached text is encoded for just one of its document
    IDs and appended once. Only rows that duplicate both ID and text are encoded again.
    Normalization only replaces null with an empty string (0 tokens), since any other change would
    affect a byte-level tokenizer. Duplicate rows get the same count, and empty input leaves the
    cache unchanged.

    Cache lookups and deduplication use only digests. Texts are re-read only if there are cache
    misses, and shuffled only if there are too many misses to broadcast.
    """
    spark = docs.sparkSession
    tokenizer = JsonTokenizer(tokenizer_file)
    partition_path = f"{cache_path}/tokenizer={tokenizer.version}"
    contents = docs.select("doc_id", text_or_empty().alias("text"))
    contents = contents.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(contents.select("doc_id", "digest", n_bytes))

    distinct_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    join_key = F.struct("doc_id", "digest")
    misses = distinct_digests.join(
        _read_cache(spark, partition_path), "digest", "left_anti"
    )
    misses = materialize(misses.select(join_key.alias("holder")))
    if not misses.isEmpty():
        broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
        uncached = contents.join(
            misses, join_key == F.col("holder"), "left_semi"
        ).select("digest", "text")
        new_counts = map_column(
            repartition_small_input(uncached, read_from=docs),
            "text",
            lambda texts: [pa.array(broadcast_tokenizer.value.encode(texts).lengths)],
            "n_tokens long",
        )
        new_counts.distinct().write.mode("append").parquet(partition_path)

    # Deduplicate because concurrent runs may append the same entry, with identical counts.
    counts = materialize(_read_cache(spark, partition_path).distinct())
    return join_lookup(digests, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    filesystem, resolved_path = resolve_path(spark, partition_path)
    filesystem.mkdirs(resolved_path)
    return spark.read.schema(_CACHE_SCHEMA).parquet(escape_glob(partition_path))

"""Store a corpus as one concatenated array of token IDs, with Elias-Fano coded document boundaries.

A store is a directory with two Parquet tables, so it works on any file system Spark supports:

- ``blocks``: the array, split at document boundaries. ``ids`` holds little-endian IDs of
  ``id_bytes`` each, and ``boundaries`` holds the start and end offsets of the block's documents.
  There is no per-document table of offsets or lengths.
- ``parts``: the array offset at which each partition's blocks begin. It is written last, so a store
  without it is incomplete.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm.documents import text_or_empty
from cardsift.llm.elias_fano import EliasFano
from cardsift.llm.ragged import Ragged
from cardsift.llm.subwords import PACKED_ID, JsonTokenizer
from cardsift.llm.tasks import chunk_by_size, slice_batches
from cardsift.skew import get_shuffle_partitions
from cardsift.sources.filesystem import escape_glob
from cardsift.workers import RecordBatches, map_batches

_BOUNDARIES_TYPE = pa.struct(
    zip(EliasFano._fields, [pa.int32(), *[pa.binary()] * 3], strict=True)
)
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "id_bytes": pa.int32(),
        "ids": pa.binary(),
        "boundaries": _BOUNDARIES_TYPE,
    }
)
_PART_SCHEMA = "part int, part_start long"
# Cap the partition count, since one row per partition is collected and broadcast.
_MAX_PARTS = 1 << 20
# Each block is a large row, so check the size after every row to keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    max_block_tokens: int = 1 << 19,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    An empty or null text is stored as just ``eos_id``. A text longer than ``max_block_tokens`` gets
    its own block. Null document IDs sort first, ties are broken by text hash, and duplicate rows
    are preserved. Empty input produces an empty store. ``path`` must not already contain a store.
    """
    spark = docs.sparkSession
    tokenizer = JsonTokenizer(tokenizer_file)
    id_bytes = (
        2 if max(eos_id, *tokenizer.library.get_vocab().values()) < 1 << 16 else 4
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_blocks(batches: RecordBatches) -> RecordBatches:
        tokens_written = 0
        for batch in slice_batches(batches, "text"):
            ids = broadcast_tokenizer.value.encode(batch["text"]).ending_with(eos_id)
            for chunk in chunk_by_size(ids.lengths, max_block_tokens):
                offsets = ids.offsets[chunk.start : chunk.stop + 1]
                doc_ids = batch["doc_id"][chunk]
                block = {
                    "part": batch["part"][0].as_py(),
                    "start_in_part": tokens_written + offsets[0],
                    "first_doc_id": pc.min(doc_ids).as_py(),
                    "last_doc_id": pc.max(doc_ids).as_py(),
                    "doc_ids": doc_ids.to_pylist(),
                    "n_tokens": offsets[-1] - offsets[0],
                    "id_bytes": id_bytes,
                    "ids": ids.values[offsets[0] : offsets[-1]]
                    .astype(f"<u{id_bytes}")
                    .tobytes(),
                    "boundaries": EliasFano.encode(offsets - offsets[0])._asdict(),
                }
                yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
            tokens_written += len(ids.values)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(min(get_shuffle_partitions(docs), _MAX_PARTS), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    blocks = map_batches(sorted_docs, encode_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    blocks.write.options(**_WRITE_OPTIONS).parquet(f"{path}/blocks")

    sizes = dict(
        sorted(_read_blocks(spark, path).groupBy("part").sum("n_tokens").collect())
    )
    starts = list(accumulate(sizes.values(), initial=0))[:-1]
    parts = spark.createDataFrame(
        pa.table({"part": list(sizes), "part_start": starts}), _PART_SCHEMA
    )
    parts.coalesce(1).write.parquet(f"{path}/parts")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{escape_glob(path)}/blocks"
    )


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is packed as little-endian unsigned 32-bit integers. Given an inclusive ``id_range``,
    only overlapping blocks are read, and only the matching documents' boundaries are decoded.
    """

    def decode_blocks(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from _unpack_block(
                    batch.slice(row_index, 1).to_pylist()[0], id_range
                )

    blocks = _read_blocks(spark, path)
    if id_range:
        min_id, max_id = id_range
        blocks = blocks.where(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{escape_glob(path)}/parts")
    with_offsets = blocks.join(F.broadcast(parts), "part")
    return map_batches(
        with_offsets,
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _unpack_block(block: dict, id_range: tuple[int, int] | None) -> RecordBatches:
    doc_indices = [
        index
        for index, doc_id in enumerate(block["doc_ids"])
        if id_range is None
        or (doc_id is not None and id_range[0] <= doc_id <= id_range[1])
    ]
    if not doc_indices:
        return
    offsets = EliasFano(**block["boundaries"]).at([*doc_indices, doc_indices[-1] + 1])
    block_token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
    ids = Ragged(block_token_ids[offsets[0] : offsets[-1]], offsets - offsets[0])
    yield pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()).take(doc_indices),
            "start": block["part_start"] + block["start_in_part"] + offsets[:-1],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(PACKED_ID),
        }
    )

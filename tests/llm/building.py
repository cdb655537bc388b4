"""Test corpus builders. All texts are synthetic, including the corrupted and toxic ones."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords \n\n",
    "It's 12,5 °C;\r\nÉTÉ ΣΑΣ é 漢字 😀 a  b  c ▁d▁ \x00\x1c e",
    "<|endoftext|> <s> </s> <unk> <|startoftext|>x",
    " " * 37 + "indented" + " " * 18,
    "a" * 3_000,
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row_key rejected_key leader copy score ids n_tokens fingerprint group words kept seed at "
    "digest part host wrapper statistics toxic quality held_out word count node size token term"
).split()
_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se ti vo wu za".split()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    seed: int, words: int = 80, syllables: tuple[int, int] = (1, 4)
) -> str:
    """Generate deterministic text from synthetic words, twelve per line."""
    rng = random.Random(seed)
    word_list = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(*syllables)))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(word_list[start : start + 12]) for start in range(0, words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, duplicate texts, rows and IDs, and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2),
        generate_text(2),
        generate_text(3),
    ]
    rows = list(enumerate(texts, start=-2))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(4)),
        (None, generate_text(5)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang, source])`` rows and add conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra"))).coalesce(
        2
    )


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents table in a folder."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )

"""Tests for the production queries and corpus pipeline on sample and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardsift.llm import queries
from cardsift.sources.scratch import materialize
from tests.building import values
from tests.llm.building import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_classifiers import make_labelled_data, make_toxic_text
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_tokens import SENTENCEPIECE_PROCESSOR, reference_token_ids

_PREDICTIONS_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.page_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,failed_rules:string",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.cached_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.piece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    queries.quality_scores: _PREDICTIONS_SCHEMA,
    queries.benchmark_overlaps: "doc_id:bigint,contaminated:boolean,n_items:bigint,"
    "n_short_items:bigint",
    queries.toxicity_scores: _PREDICTIONS_SCHEMA,
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,"
    "ids:binary",
}


@pytest.fixture(scope="module")
def results(spark, sample_folder, tmp_path_factory):
    """Run all queries concurrently on sample and empty tables; return (schema, rows) futures."""
    empty_folder = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_table(Path(sample_folder, f"{name}.parquet")).schema
        pq.write_table(schema.empty_table(), empty_folder / f"{name}.parquet")

    def run_query(query, folder):
        df = query(spark, folder)
        return df.schema, df.toArrow().to_pandas().set_index(df.columns[0]).sort_index()

    with ThreadPoolExecutor(3) as pool:
        folders = sample_folder, str(empty_folder)
        return {
            query: [pool.submit(run_query, query, folder) for folder in folders]
            for query in EXPECTED_SCHEMAS
        }


@pytest.fixture
def result(results):
    return lambda query: results[query][0].result()[1]


@pytest.fixture
def sample(sample_folder):
    def read_table(name):
        pdf = pd.read_parquet(Path(sample_folder, f"{name}.parquet"))
        return pdf.set_index(pdf.columns[0]).sort_index()

    return read_table


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_same_schema(results, query):
    (schema, sample_pdf), (empty_schema, empty_pdf) = (
        future.result() for future in results[query]
    )
    assert (
        schema.simpleString()
        == empty_schema.simpleString()
        == f"struct<{EXPECTED_SCHEMAS[query]}>"
    )
    assert len(sample_pdf) and sample_pdf.index.is_unique and empty_pdf.empty


def test_token_digests_match_reference_tokenizers(result, sample):
    texts = sample("documents").text.tolist()
    ids = [[*reference_token_ids(queries.WORD_TOKENIZER, text), 2] for text in texts]
    stored_tokens = result(queries.stored_token_ids)
    assert stored_tokens.ids_crc32.tolist() == [
        zlib.crc32(pack_token_ids(row)) for row in ids
    ]
    assert (stored_tokens.start + stored_tokens.n_tokens).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()

    lengths = [len(reference_token_ids(queries.BYTE_TOKENIZER, text)) for text in texts]
    token_counts = result(queries.cached_token_counts)
    assert token_counts.n_tokens.tolist() == lengths
    assert token_counts.over_limit.tolist() == [length > 512 for length in lengths]

    ids = SENTENCEPIECE_PROCESSOR.encode(texts, add_bos=True, add_eos=True)
    round_trip = result(queries.piece_round_trip)
    assert round_trip.ids_sha256.tolist() == [
        hashlib.sha256(pack_token_ids(row)).hexdigest() for row in ids
    ]
    decoded_digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in SENTENCEPIECE_PROCESSOR.decode(ids)
    ]
    assert round_trip.decoded_sha256.tolist() == decoded_digests


def test_extracts_article_text_blocks_from_sample_pages(result, sample):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, texts))

    articles = result(queries.page_articles)
    expected = sample("pages").html.map(extract_article_text)
    assert articles.text.tolist() == expected.tolist()
    assert articles.n_chars.tolist() == expected.map(len).tolist()


def test_fingerprints_are_simhashes_as_16_hex_digits(result, sample):
    texts = sample("documents").text[:100]
    expected = [f"{reference_simhash(text) % 2**64:016x}" for text in texts]
    assert result(queries.near_duplicates).fingerprint[:100].tolist() == expected


def test_quality_rules_match_labels_for_texts_meeting_min_length(result, sample):
    labelled = result(queries.quality_verdicts).join(sample("labels"), how="inner")
    labelled = labelled[labelled.n_words >= 50]
    assert labelled.kept[labelled.quality == 1].mean() > 0.98
    assert labelled.kept[labelled.quality == 0].mean() < 0.02


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.92),
    ],
)
def test_held_out_accuracy_meets_threshold(
    result, sample, query, label, folds, fold, accuracy
):
    scores = result(query)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % folds == fold for n in scores.index
    ]
    assert scores.predicted.tolist() == (scores.score >= 0.3).astype(int).tolist()
    held_out = scores[scores.held_out].join(sample("labels"), how="inner")
    assert (held_out.predicted == held_out[label]).mean() >= accuracy


def test_pipeline_stages_handle_edge_cases_and_preserve_extra_columns(spark, tmp_path):
    benchmark_text = generate_text(5_000, 20)
    toxic = [(1_000 + n, make_toxic_text(n)) for n in range(0, 400, 5)]
    clean = [(1_000 + n, generate_text(1_000 + n, 70)) for n in range(400) if n % 5]
    contaminated = (2_000, f"{generate_text(2_000, 60)} {benchmark_text}")
    near_duplicate = (2_001, clean[0][1].upper())
    make_labelled_data(spark, "toxic", lambda n: n % 5 == 0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    edge_case_rows = make_edge_case_rows()
    valid_length_rows = [
        row for row in edge_case_rows if len((row[1] or "").split()) >= 50
    ]
    distinct_rows = list(
        {text: (doc_id, text) for doc_id, text in reversed(valid_length_rows)}.values()
    )
    expected_by_stage = [
        [*edge_case_rows, *clean, contaminated, near_duplicate],
        [*valid_length_rows, *clean, contaminated, near_duplicate],
        [*distinct_rows, *clean, contaminated],
        [*distinct_rows, *clean],
    ]
    docs = make_documents_df(spark, toxic + expected_by_stage[0])
    columns = docs.columns
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        assert values(docs, "doc_id", "text") == sort_nulls_first(expected), name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert values(encoded, "doc_id", "ids") == sort_nulls_first(
        (
            doc_id,
            pack_token_ids(
                SENTENCEPIECE_PROCESSOR.encode(text, add_bos=True, add_eos=True)
            ),
        )
        for doc_id, text in expected_by_stage[-1]
    )

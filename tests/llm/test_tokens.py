"""Tests for subword encoding, the token store and the count cache against reference tokenizers."""

from __future__ import annotations

import json
import math
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsift.llm import sentence_pieces, subwords
from cardsift.llm.elias_fano import EliasFano
from cardsift.llm.prefix_table import PrefixTable
from cardsift.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from cardsift.llm.ragged import Ragged
from cardsift.llm.token_counts import count_tokens
from cardsift.llm.token_store import read_token_store, write_token_store
from tests.building import values
from tests.llm.building import (
    make_documents_df,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
    unpack_token_ids,
)

SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
CODEC = sentence_pieces.PieceCodec(PIECE_MODEL)
TOKENIZER_NAMES = WORD_TOKENIZER, BYTE_TOKENIZER
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(tokenizer_path(name)) for name in TOKENIZER_NAMES
}
MEMOIZED_TOKENIZERS = {name: subwords.JsonTokenizer(name) for name in TOKENIZER_NAMES}

_FRAGMENTS = [*" \n\r\t\x0b\x85\xa0 　▁́;.Σ7", "  ", "the", "'s", "<|endoftext|>"]
texts = st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)
hypothesis_settings = settings(deadline=None, max_examples=300, database=None)


def reference_token_ids(name, text):
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


def as_lists(ids):
    return [ids.values[start:stop].tolist() for start, stop in pairwise(ids.offsets)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@hypothesis_settings
@given(st.lists(texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, text_batch):
    encoded = MEMOIZED_TOKENIZERS[name].encode(pa.array(text_batch))
    assert as_lists(encoded) == [reference_token_ids(name, text) for text in text_batch]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_batched_word_encoding_preserves_word_boundaries(name):
    characters = list(map(chr, range(0x21, 0x250)))
    words = [f" {char}" for char in characters] + [
        f" a{char}'s{char}" for char in characters
    ]
    words += [
        " <|endoftext|>",
        " x<|endoftext|>y",
        "first",
        "\nsecond",
        "  third",
        " ",
        " last",
    ]
    assert MEMOIZED_TOKENIZERS[name]._encode_words(words) == [
        reference_token_ids(name, word) for word in words
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 50)
    tokenizer = subwords.JsonTokenizer(BYTE_TOKENIZER)
    for text in map(generate_text, range(6)):
        assert as_lists(tokenizer.encode(pa.array([text]))) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    tokenizer = subwords.JsonTokenizer(str(path))
    assert as_lists(tokenizer.encode(pa.array(["a\nb"]))) == [
        tokenizer.library.encode("a\nb").ids
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**40), min_size=1, max_size=300))
def test_elias_fano_supports_random_access(gaps):
    sequence = np.cumsum(gaps)
    reversed_indices = np.arange(len(gaps))[::-1]
    assert (
        EliasFano.encode(sequence).at(reversed_indices).tolist()
        == sequence[::-1].tolist()
    )


def test_elias_fano_size_is_near_entropy_bound():
    sequence = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 10_000))
    bits_per_element = 8 * sum(map(len, EliasFano.encode(sequence)[1:])) / len(sequence)
    assert bits_per_element <= math.log2(sequence[-1] / len(sequence)) + 2.6


def test_token_store_round_trip_preserves_documents_in_id_order(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(n, n % 9)) for n in range(300)),
    ]
    write_token_store(
        make_documents_df(spark, rows[::-1]), str(tmp_path), WORD_TOKENIZER, 2, 1_000
    )
    stored = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = sort_nulls_first(
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 2])
        for doc_id, text in rows
    )
    assert (
        sort_nulls_first((row.doc_id, unpack_token_ids(row.ids)) for row in stored)
        == expected
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    lengths = [len(unpack_token_ids(row.ids)) for row in stored]
    assert [row.n_tokens for row in stored] == lengths
    assert [row.start for row in stored] == list(accumulate(lengths, initial=0))[:-1]

    rows_in_range = read_token_store(
        spark, str(tmp_path), id_range=(170, 290)
    ).collect()
    assert sorted(rows_in_range) == [
        row for row in stored if 170 <= (row.doc_id or 0) <= 290
    ]


def test_token_store_widens_dtype_when_eos_id_exceeds_16_bits(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, [(1, None)]), str(tmp_path), WORD_TOKENIZER, 70_000
    )
    assert unpack_token_ids(read_token_store(spark, str(tmp_path)).first().ids) == [
        70_000
    ]


def test_count_tokens_appends_only_distinct_cache_misses(spark, tmp_path):
    def check_counts_and_get_cache_size(rows, name=BYTE_TOKENIZER):
        counts_df = count_tokens(make_documents_df(spark, rows), name, str(tmp_path))
        assert values(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_nulls_first(
            (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
            for doc_id, text in rows
        )
        return spark.read.parquet(str(tmp_path)).count()

    rows = make_edge_case_rows()
    distinct_count = len({text or "" for _, text in rows})
    assert check_counts_and_get_cache_size(rows) == distinct_count
    assert (
        check_counts_and_get_cache_size([*rows, (50, "new"), (51, "new")])
        == distinct_count + 1
    )
    cache_files = set(tmp_path.rglob("*"))
    assert (
        check_counts_and_get_cache_size(rows[:4]) == distinct_count + 1
        and set(tmp_path.rglob("*")) == cache_files
    )
    assert (
        check_counts_and_get_cache_size([(50, "new")], WORD_TOKENIZER)
        == distinct_count + 2
    )


@hypothesis_settings
@given(
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 6)),
    st.text("abcd"),
)
def test_prefix_table_matches_bpe_with_ties_and_unreachable_pieces(ranks, text):
    symbols = list(text)
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, index = min(merges)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    assert PrefixTable(ranks | dict.fromkeys("ab", 0)).segment(text) == symbols


@hypothesis_settings
@given(st.lists(texts, min_size=1, max_size=4))
def test_encode_matches_sentencepiece(text_batch):
    assert as_lists(
        CODEC.encode(pa.array(text_batch))
    ) == SENTENCEPIECE_PROCESSOR.encode(text_batch, add_bos=True, add_eos=True)


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 280) | st.integers(0, len(SENTENCEPIECE_PROCESSOR) - 1),
        min_size=1,
        max_size=9,
    )
)
def test_decode_matches_sentencepiece(ids):
    decoded = CODEC.decode(Ragged.from_lists([ids, []], subwords.PACKED_ID))
    assert decoded.to_pylist() == [SENTENCEPIECE_PROCESSOR.decode(ids), ""]


def test_document_round_trip_matches_sentencepiece(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = SENTENCEPIECE_PROCESSOR.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, SENTENCEPIECE_PROCESSOR.decode(ids), len(ids), ids))
    round_trip_rows = sentence_pieces.encode_and_decode(docs_df, PIECE_MODEL).collect()
    actual = [
        (row.doc_id, row.decoded, row.n_tokens, unpack_token_ids(row.ids))
        for row in round_trip_rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)

    encoded_df = sentence_pieces.encode_pieces(docs_df, PIECE_MODEL)
    encoded_df = encoded_df.union(spark.sql("SELECT 99, NULL, NULL"))
    decoded = values(
        sentence_pieces.decode_pieces(encoded_df, PIECE_MODEL), "doc_id", "text"
    )
    assert decoded == sort_nulls_first([*(row[:2] for row in expected), (99, "")])

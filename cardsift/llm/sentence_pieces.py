"""SentencePiece encoding and decoding for BPE models, using a prefix table.

The ``sentencepiece`` library reads the model file and normalises the text. Segmentation and
decoding are implemented here and match the library's output. ``ids`` columns hold little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.documents import text_or_empty
from cardsift.llm.prefix_table import PrefixTable
from cardsift.llm.ragged import Ragged
from cardsift.llm.subwords import (
    ASCII_SPACES,
    PACKED_ID,
    CachedWordEncoder,
    read_vocabulary,
)
from cardsift.llm.tasks import map_column
from cardsift.skew import repartition_small_input

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# Sentinel for BOS, EOS and padding IDs during decoding. This byte never occurs in valid UTF-8.
_CONTROL_BYTE = b"\xff"
_DECODE_ERROR_HANDLER = "cardsift-replace-each-byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


class PieceCodec:
    """Codec for one model. Broadcasting sends only the file; each worker builds its own tables."""

    def __init__(self, model_file: str) -> None:
        self._file = read_vocabulary(model_file)

    def __getstate__(self) -> dict[str, bytes]:
        return {"_file": self._file}

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token IDs, adding the BOS and EOS IDs."""
        model = self._model
        normalized = [
            model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids = self._memo.encode(pa.array(normalized, pa.large_string()))
        return ids.starting_with(model.bos_id()).ending_with(model.eos_id())

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text, replacing every invalid UTF-8 byte with U+FFFD."""
        bytes_by_id, strip_leading_space = self._spellings
        token_bytes = Ragged.from_binary(bytes_by_id.take(ids.values), np.uint8)
        rows = (
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
            .to_binary()
            .to_pylist()
        )
        texts = []
        for row, start in zip(rows, ids.offsets[:-1], strict=True):
            body = row.lstrip(_CONTROL_BYTE)
            if body and strip_leading_space[ids.values[start + len(row) - len(body)]]:
                body = body[1:]
            texts.append(
                "".join(
                    part.decode(errors=_DECODE_ERROR_HANDLER)
                    for part in body.split(_CONTROL_BYTE)
                )
            )
        return pa.array(texts, pa.string())

    def require_merge_type(self) -> None:
        """Raise ``ValueError`` if the library segments differently, as with a unigram model."""
        sample_text = "".join(list(self._ids_by_piece)[:2000])
        if self.encode(pa.array([sample_text])).values[
            1:-1
        ].tolist() != self._model.encode(sample_text):
            raise ValueError(
                "Only merge-type (BPE) models without user symbols are supported."
            )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._file)

    @cached_property
    def _ids_by_piece(self) -> dict[str, int]:
        """Map each non-special piece to its ID, with space markers replaced by plain spaces."""
        model = self._model
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_token_checks)
        }

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        model, vocab = self._model, self._ids_by_piece
        table = PrefixTable(
            {piece: -model.get_score(id_) for piece, id_ in vocab.items()}
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        has_byte_fallback = model.is_byte(byte_ids[0])
        unk_id = model.unk_id()

        def encode_word(word: str) -> list[int]:
            token_ids: list[int] = []
            for piece in table.segment(word):
                if piece in vocab:
                    token_ids.append(vocab[piece])
                elif has_byte_fallback:
                    token_ids += [byte_ids[byte] for byte in piece.encode()]
                elif token_ids[-1:] != [unk_id]:
                    token_ids.append(unk_id)
            return token_ids

        # Split only before whitespace that never follows a non-space within a piece or an UNK run.
        joined_chars = {
            char
            for piece in vocab
            for prev_char, char in pairwise(piece)
            if prev_char > " "
        }
        spaces = [
            space
            for space in ASCII_SPACES.decode()
            if has_byte_fallback or space in vocab
        ]
        delimiters = "".join(space for space in spaces if space not in joined_chars)
        return CachedWordEncoder(
            lambda words: [encode_word(word) for word in words], delimiters.encode()
        )

    @cached_property
    def _spellings(self) -> tuple[pa.Array, np.ndarray]:
        """Return each ID's bytes and whether to strip its leading space at the start of a text."""
        model = self._model
        bytes_by_id = []
        strip_leading_space = np.zeros(len(model), bool)
        adds_dummy_prefix = model.normalize("a").startswith(_SPACE_MARK)
        for id_ in range(len(model)):
            piece = model.id_to_piece(id_)
            if model.is_control(id_):
                bytes_by_id.append(_CONTROL_BYTE)
            elif model.is_unknown(id_):
                bytes_by_id.append(model.decode([id_]).encode())
            elif model.is_byte(id_):
                bytes_by_id.append(
                    bytes.fromhex(piece[3:5]).replace(_CONTROL_BYTE, "�".encode())
                )
            else:
                bytes_by_id.append(piece.replace(_SPACE_MARK, " ").encode())
                strip_leading_space[id_] = adds_dummy_prefix and piece.startswith(
                    _SPACE_MARK
                )
        return pa.array(bytes_by_id, pa.large_binary()), strip_leading_space


def _broadcast_codec(df: DataFrame, model_file: str) -> Broadcast[PieceCodec]:
    codec = PieceCodec(model_file)
    codec.require_merge_type()
    return df.sparkSession.sparkContext.broadcast(codec)


def _select_texts(docs: DataFrame) -> DataFrame:
    return repartition_small_input(
        docs.select("doc_id", text_or_empty().alias("text")), read_from=docs
    )


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode documents into ``doc_id``, ``n_tokens`` and packed ``ids``, including BOS and EOS.

    An empty or null text yields only those two IDs. Equally ranked merges apply left to right.
    """
    codec = _broadcast_codec(docs, model_file)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [pa.array(ids.lengths), ids.to_binary()]

    return map_column(_select_texts(docs), "text", encode, "n_tokens long, ids binary")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode packed ``ids`` and return ``doc_id`` and ``text`` (empty for null or empty IDs)."""
    codec = _broadcast_codec(encoded, model_file)
    packed_ids = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [codec.value.decode(Ragged.from_binary(ids, PACKED_ID))]

    return map_column(packed_ids, "ids", decode, "text string")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Return the ``encode_pieces`` columns and the round-tripped ``decoded`` text in one pass."""
    codec = _broadcast_codec(docs, model_file)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [pa.array(ids.lengths), ids.to_binary(), codec.value.decode(ids)]

    return map_column(
        _select_texts(docs),
        "text",
        round_trip,
        "n_tokens long, ids binary, decoded string",
    )

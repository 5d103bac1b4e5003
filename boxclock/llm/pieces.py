"""Encode and decode documents with a SentencePiece model."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

from boxclock.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_list_array,
)
from boxclock.llm.documents import text_or_empty
from boxclock.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    PieceType,
    PieceModel,
    with_whitespace_preserved,
)
from boxclock.llm.piece_viterbi import ViterbiSegmenter
from boxclock.llm.word_cache import WordCache, split_texts
from boxclock.llm.workers import map_batches, prepare_workers, read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(docs_df: DataFrame, model_file: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` for each full text, matching the output of the ``sentencepiece`` library.

    No BOS or EOS token is added, and null or empty text yields no pieces. Rows are encoded independently,
    regardless of ID, without a shuffle. Existing columns with these names are replaced; others are preserved.
    """
    model_bytes = _read_model(docs_df, model_file)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(model_bytes).encode(texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that uses the IDs.
    encoded_df = docs_df.withColumn(
        "piece_ids", encode.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


def decode_pieces(encoded_df: DataFrame, model_file: str = DEFAULT_MODEL) -> DataFrame:
    """Decode ``piece_ids`` to text, adding or replacing the ``decoded`` column.

    Null arrays are treated as empty, and control pieces are skipped. Null and out-of-vocabulary IDs map
    to the unknown piece. Invalid UTF-8 bytes become the Unicode replacement character.
    """
    model_bytes = _read_model(encoded_df, model_file)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_decoder(model_bytes).decode(ids)

    return encoded_df.withColumn(
        "decoded", make_valid_utf8(decode("piece_ids").cast("string"))
    )


def encode_and_verify_pieces(
    docs_df: DataFrame, model_file: str = DEFAULT_MODEL
) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether decoding restores the text).

    The round trip fails if the model's normalization changes the text or the text contains the word boundary marker.
    """
    model_bytes = _read_model(docs_df, model_file)

    # Encode and decode in one function, since chaining the two operators would need two Python workers per task.
    def encode_and_decode(batch: pa.RecordBatch) -> dict:
        ids = _get_encoder(model_bytes).encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "piece_ids": ids,
            "n_pieces": ids.value_lengths().cast(pa.int64()),
            "round_trip": pc.equal(
                _get_decoder(model_bytes).decode(ids), batch["text"].cast(pa.binary())
            ),
        }

    texts_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts_df,
        encode_and_decode,
        "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean",
    )


def _read_model(df: DataFrame, model_file: str) -> bytes:
    """Read the serialized model, validating it so an unsupported model fails on the driver instead of in every task."""
    prepare_workers(df.sparkSession)
    model_bytes = read_tokenizer_file(model_file)
    _model(model_bytes)
    return model_bytes


class _Encoder:
    """Normalizes text with ``sentencepiece``, then segments uncached words with a Viterbi search."""

    def __init__(self, content: bytes):
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        fallback_processor = SentencePieceProcessor(
            model_proto=with_whitespace_preserved(content)
        )
        self._cache = WordCache(
            ViterbiSegmenter(_model(content), fallback_processor.encode).encode
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        data, byte_offsets = from_binary(
            pa.array([self._normalize(text) for text in raw_texts], pa.binary())
        )
        byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
        marker_positions = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        words, offsets = split_texts(
            data,
            byte_offsets,
            marker_positions[np.diff(marker_positions, prepend=-4) > 3],
        )
        ids, id_offsets = from_lists(self._cache.encode(words))
        return to_list_array(ids, id_offsets[offsets])


class _Decoder:
    """Maps piece IDs to bytes with a lookup table whose second half holds the variants used at the start of a text."""

    def __init__(self, model: PieceModel):
        bytes_by_id = {
            piece_id: bytes([byte]) for byte, piece_id in model.byte_ids.items()
        }
        special_surfaces = bytes_by_id | {model.unknown_id: model.unknown_surface}

        def get_surface(piece_id: int, piece: str) -> bytes:
            is_normal = model.kinds[piece_id] == PieceType.NORMAL
            return (
                piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                if is_normal
                else special_surfaces.get(piece_id, b"")
            )

        initial_pieces = [
            piece.removeprefix(WORD_BOUNDARY_MARKER) if model.adds_prefix else piece
            for piece in model.pieces
        ]
        entries = (*enumerate(model.pieces), *enumerate(initial_pieces))
        self._surfaces = pa.array(
            [get_surface(piece_id, piece) for piece_id, piece in entries]
        )
        self._is_control = np.array(model.kinds) == PieceType.CONTROL
        self._unknown_id = model.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_control)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if len(control_positions := np.flatnonzero(self._is_control[ids])):
            ids = np.delete(ids, control_positions)
            offsets = offsets - np.searchsorted(control_positions, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = from_binary(self._surfaces.take(ids))
        return to_binary(data, byte_offsets[offsets])


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> _Encoder:
    return _Encoder(content)


@lru_cache(maxsize=1)
def _get_decoder(content: bytes) -> _Decoder:
    return _Decoder(_model(content))

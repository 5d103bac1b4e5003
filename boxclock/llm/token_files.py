"""Read and write a tokenized corpus with Simple-8b compressed token IDs.

A corpus folder contains two Parquet tables:

- ``shards`` has one file per ``doc_id`` range and one row per document, in ascending order. ``words``
  holds the document's little-endian Simple-8b words, in blocks of `TOKENS_PER_BLOCK` tokens.
  ``block_offsets`` holds the word offset of each block, followed by the end offset. ``start_in_shard``
  is the document's token offset within the file.
- ``index`` has one row per shard with its global token offset. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, least, lit, size, substring

from boxclock.llm import simple8b
from boxclock.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_list_array,
)
from boxclock.llm.byte_bpe import DEFAULT_TOKENIZER, load_byte_bpe, read_byte_bpe
from boxclock.llm.documents import DOCUMENT_KEY, select_key_and_text
from boxclock.llm.workers import prepare_workers

TOKENS_PER_BLOCK = 256

_SHARD_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, block_offsets array<int>, words binary"
_SHARD_INDEX_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs_df: DataFrame, path: str, end_id: int, tokenizer_file: str = DEFAULT_TOKENIZER
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs to a new folder in ascending ``doc_id`` order.

    No other special tokens are added, but any that appear literally in the text are encoded to their IDs.
    Null text is treated as empty and yields only ``end_id``. All rows are written: null document IDs sort
    first, and rows with duplicate IDs are ordered by text hash. Other columns are ignored.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    spark = docs_df.sparkSession
    tokenizer_bytes = read_byte_bpe(tokenizer_file)
    prepare_workers(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = load_byte_bpe(tokenizer_bytes).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            metadata_columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(metadata_columns | _pack_ids(ids, offsets))
            tokens_written += len(ids)

    sorted_df = (
        select_key_and_text(docs_df)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    texts_df = sorted_df.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    texts_df.mapInArrow(encode_shard, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="none"
    )

    shard_sizes_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and the token IDs of each stored document.

    Token IDs are returned both as the array ``ids`` and as ``id_bytes``, little-endian uint32 values that a
    training job can consume directly. Only the selected columns are decoded.
    """
    return _read_shards(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        arrow_udf(_decode_ids, "array<int>")("words").alias("ids"),
        arrow_udf(_decode_bytes, "binary")("words").alias("id_bytes"),
    )


def read_token_slices(
    spark: SparkSession, path: str, offset: int, length: int
) -> DataFrame:
    """Read ``doc_id`` and up to ``length`` ``ids`` per document from ``offset``, decoding only the required blocks."""
    if offset < 0 or length < 0:
        raise ValueError("a slice needs a non-negative start and length")
    n_blocks = size("block_offsets") - 1
    block_bounds = (
        offset // TOKENS_PER_BLOCK,
        -(-(offset + length) // TOKENS_PER_BLOCK),
    )
    start_byte, end_byte = (
        8 * col("block_offsets")[least(lit(block), n_blocks)] for block in block_bounds
    )
    ids = arrow_udf(_decode_ids, "array<int>")(
        substring("words", start_byte + 1, end_byte - start_byte)
    )
    return _read_shards(spark, path).select(
        "doc_id", F.slice(ids, offset % TOKENS_PER_BLOCK + 1, length).alias("ids")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    prepare_workers(spark)
    index_df = spark.read.schema(_SHARD_INDEX_SCHEMA).parquet(f"{path}/index")
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast(index_df), "shard")
    )
    return shards_df.withColumn("start", col("shard_start") + col("start_in_shard"))


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    n_blocks = -(-np.diff(offsets) // TOKENS_PER_BLOCK)
    block_starts = np.repeat(offsets[:-1], n_blocks) + TOKENS_PER_BLOCK * concat_ranges(
        0, n_blocks
    )
    words, word_offsets = simple8b.pack(ids, np.append(block_starts, len(ids)))
    doc_block_offsets = lengths_to_offsets(n_blocks)
    doc_word_offsets = word_offsets[doc_block_offsets]
    relative_offsets = word_offsets[
        concat_ranges(doc_block_offsets[:-1], n_blocks + 1)
    ] - np.repeat(doc_word_offsets[:-1], n_blocks + 1)
    return {
        "block_offsets": to_list_array(
            relative_offsets.astype(np.int32), lengths_to_offsets(n_blocks + 1)
        ),
        "words": to_binary(words.astype("<u8", copy=False), 8 * doc_word_offsets),
    }


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = from_binary(packed)
    ids, offsets_by_word = simple8b.unpack(data.view("<u8"))
    return ids, offsets_by_word[byte_offsets // 8]


def _decode_ids(packed: pa.Array) -> pa.Array:
    ids, offsets = _unpack_ids(packed)
    return to_list_array(ids.astype(np.int32), offsets)


def _decode_bytes(packed: pa.Array) -> pa.Array:
    ids, offsets = _unpack_ids(packed)
    return to_binary(ids.astype("<u4"), 4 * offsets)

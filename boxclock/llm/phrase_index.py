"""A positional inverted index of a corpus, stored as Parquet, for exact phrase and proximity search.

The index is partitioned by document: each batch of a few megabytes of text is a *segment* with its own
posting lists. Building it requires no shuffle, and even the most frequent term has a short posting list.
A search joins each query to the segments containing its rarest term, then intersects each segment's
posting lists, rarest term first, offset by each term's position in the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    struct,
    translate,
)

from boxclock.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_run_starts,
    to_list_array,
)
from boxclock.llm.documents import text_or_empty
from boxclock.llm.words import ALPHANUMERIC, Words
from boxclock.llm.workers import prepare_workers
from boxclock.operators.lookups import lookup
from boxclock.sources.folders import materialize

# Each segment has one row per term, plus a header row with a null term that holds the document IDs and start offsets.
_INDEX_SCHEMA = "segment long, term string, frequency int, positions array<int>, doc_ids array<long>, doc_starts array<int>"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_SENTINEL = 1 << 31


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return regexp_extract_all(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower()), lit(ALPHANUMERIC.pattern), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A phrase index stored at ``path``. Each indexed row is identified by its ``segment`` and ``row`` number."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word of every row into a new directory. Null text has no words; IDs may be null or duplicated."""
        prepare_workers(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        texts.mapInArrow(_build_segments, _INDEX_SCHEMA).write.option(
            "parquet.enable.dictionary", "false"
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``row``, ``doc_id`` and ``n_words`` for every indexed row."""
        docs = self._read().selectExpr(
            "segment", "doc_starts", "posexplode(doc_ids) AS (row, doc_id)"
        )
        return docs.selectExpr(
            "segment",
            "row",
            "doc_id",
            "bigint(doc_starts[row + 1] - doc_starts[row]) AS n_words",
        )

    def find(self, queries: DataFrame, slop: int = 0) -> DataFrame:
        """Find every in-order occurrence of each query's ``terms``, with at most ``slop`` intervening words in total.

        ``queries`` has a ``query_id`` and ``terms`` from `extract_terms`, and may be of any size. The result has
        ``query_id`` as a string, ``segment``, ``row``, ``doc_id``, and the 0-based ``first_word`` and
        ``last_word``. Only the shortest match is returned for each start position. Queries are
        deduplicated, and a query without terms matches nothing.
        """
        valid_queries = queries.filter(size("terms") > 0).select(
            col("query_id").cast("string"), "terms"
        )
        query_terms = materialize(valid_queries.distinct()).withColumn(
            "term", explode(array_distinct("terms"))
        )
        required_terms = materialize(
            query_terms.select("term")
            .union(self.spark.sql("SELECT string(NULL)"))
            .distinct()
        )

        def read_postings() -> DataFrame:
            index_df = self._read()
            return index_df.join(
                required_terms,
                index_df["term"].eqNullSafe(required_terms["term"]),
                "left_semi",
            )

        frequencies = (
            read_postings().groupBy("term").agg(F.sum("frequency").alias("frequency"))
        )
        rarest_term = F.min(struct("frequency", "term"))["term"].alias("term")
        query_anchors = materialize(
            lookup(query_terms, frequencies, "term")
            .groupBy("query_id", "terms")
            .agg(rarest_term)
        )
        probes = (
            self._read()
            .select("segment", "term")
            .join(query_anchors, "term")
            .drop("term")
        )

        def search(segment: pa.Table, segment_queries: pa.Table) -> pa.Table:
            return _search_segment(segment, segment_queries, slop)

        schema = "query_id string, segment long, row long, doc_id long, first_word long, last_word long"
        return (
            read_postings()
            .groupBy("segment")
            .cogroup(probes.groupBy("segment"))
            .applyInArrow(search, schema)
        )

    def _read(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self.path)


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        words = Words.of(batch["text"], ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        n_terms = len(encoded.dictionary)
        sorted_postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
        frequencies = np.bincount(term_ids, minlength=n_terms + 1)

        def build_header_column(values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.append(np.zeros_like(frequencies), len(values)).astype(np.int32),
                values,
            )

        yield pa.record_batch(
            {
                "segment": np.full(n_terms + 1, segment_id),
                "term": pa.concat_arrays(
                    [encoded.dictionary, pa.nulls(1, pa.string())]
                ),
                "frequency": frequencies.astype(np.int32),
                "positions": to_list_array(
                    sorted_postings.astype(np.int32), lengths_to_offsets(frequencies)
                ),
                "doc_ids": build_header_column(batch["doc_id"]),
                "doc_starts": build_header_column(pa.array(words.offsets, pa.int32())),
            }
        )


class _Postings:
    """The posting lists of one segment as a single sorted array of ``term_id << 32 | position``."""

    def __init__(self, posting_lists: pa.Array):
        self.positions, self.offsets = from_lists(posting_lists)
        self.sizes = np.diff(self.offsets)
        self._keys = np.append(
            lengths_to_row_indices(self.sizes) << 32 | self.positions,
            np.iinfo(np.int64).max,
        )

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of each term's first posting at or after the given position."""
        return np.searchsorted(self._keys, (term_ids << 32) + positions)

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.minimum(
            self._keys[self.seek(term_ids, positions)] - (term_ids << 32),
            _POSITION_SENTINEL,
        )


def _search_segment(segment: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    header_row = pc.index(segment["term"].is_null(), True).as_py()
    doc_ids = segment["doc_ids"][header_row].values
    doc_starts = segment["doc_starts"][header_row].values.to_numpy()
    postings = _Postings(segment["positions"].combine_chunks())
    query_terms = queries["terms"].combine_chunks()
    # Map terms missing from this segment to the header row, whose posting list is empty.
    term_ids = (
        pc.index_in(query_terms.flatten(), segment["term"])
        .fill_null(header_row)
        .to_numpy()
        .astype(np.int64)
    )
    offsets = lengths_to_offsets(query_terms.value_lengths().to_numpy())

    frequency_order = np.lexsort(
        (postings.sizes[term_ids], lengths_to_row_indices(np.diff(offsets)))
    )
    batch_ids = (
        np.cumsum(postings.sizes[term_ids[frequency_order[offsets[:-1]]]])
        // _CANDIDATE_BATCH_SIZE
    )
    matches = []
    for query_batch in np.split(
        np.arange(len(queries)), find_run_starts(batch_ids)[1:]
    ):
        candidates = _intersect_postings(
            postings, term_ids, offsets, frequency_order, query_batch, slop
        )
        matches.append(
            _find_shortest_matches(postings, term_ids, offsets, *candidates, slop)
        )
    query_idx, first_pos, last_pos = np.concatenate(matches, axis=1)
    row_idx = np.searchsorted(doc_starts, first_pos, "right") - 1
    query_idx, first_pos, last_pos, row_idx = np.stack(
        [query_idx, first_pos, last_pos, row_idx]
    )[:, last_pos < doc_starts[row_idx + 1]]
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_idx),
            "segment": np.full(len(row_idx), segment["segment"][header_row].as_py()),
            "row": row_idx,
            "doc_id": doc_ids.take(row_idx),
            "first_word": first_pos - doc_starts[row_idx],
            "last_word": last_pos - doc_starts[row_idx],
        }
    )


def _intersect_postings(
    postings: _Postings,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    frequency_order: np.ndarray,
    query_idx: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate query indices and starts, anchored on the rarest term, with every term within ``slop`` of its expected position."""
    lengths = np.diff(offsets)
    anchor_idx = frequency_order[offsets[query_idx]]
    sizes = postings.sizes[term_ids[anchor_idx]]
    anchor_pos = postings.positions[
        concat_ranges(postings.offsets[term_ids[anchor_idx]], sizes)
    ]
    start_pos = anchor_pos - np.repeat(anchor_idx - offsets[query_idx], sizes)
    query_idx, rank = np.repeat(query_idx, sizes), 1
    while rank < lengths[query_idx].max(initial=0):
        term_idx = frequency_order[
            offsets[query_idx] + np.minimum(rank, lengths[query_idx] - 1)
        ]
        expected_pos = start_pos + term_idx - offsets[query_idx]
        within_slop = (
            postings.next_position(term_ids[term_idx], expected_pos - slop)
            <= expected_pos + slop
        )
        query_idx = query_idx[within_slop]
        start_pos = start_pos[within_slop]
        rank = rank + 1
    return query_idx, start_pos


def _find_shortest_matches(
    postings: _Postings,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    query_idx: np.ndarray,
    start_pos: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Match terms in order from each occurrence of the first term. Return stacked query indices, first and last positions."""
    lower, upper = (
        postings.seek(term_ids[offsets[query_idx]], start_pos + shift)
        for shift in (-slop, 1)
    )
    packed_starts = (
        np.repeat(query_idx, upper - lower) << 32
        | postings.positions[concat_ranges(lower, upper - lower)]
    )
    query_idx, first_pos = np.divmod(np.unique(packed_starts), 1 << 32)
    last_pos = first_pos.copy()
    lengths = np.diff(offsets)[query_idx]
    for term_offset in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > term_offset)
        last_pos[active] = postings.next_position(
            term_ids[offsets[query_idx[active]] + term_offset], last_pos[active] + 1
        )
    return np.stack([query_idx, first_pos, last_pos])[
        :, last_pos - first_pos < lengths + slop
    ]

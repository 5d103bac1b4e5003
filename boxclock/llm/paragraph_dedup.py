"""Remove near-duplicate paragraphs and exact duplicate passages that appear in an earlier document.

Each paragraph gets a MinHash signature, split into LSH bands. Paragraphs that collide in a band are verified
by exact Jaccard similarity and clustered, and only the first document in a cluster keeps its paragraph.

LSH misses a passage embedded in other text, because the enclosing paragraphs are dissimilar. The same
join therefore also includes winnowing fingerprints (Schleimer et al. 2003), which any two occurrences
of a passage share. Only the windows around a shared fingerprint are then compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from boxclock.llm import arrays
from boxclock.llm.components import connected_components
from boxclock.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    bind_once,
    unpack_rows,
    join_document_results,
)
from boxclock.llm.joins import adaptive_skew_join, filter_duplicate_keys
from boxclock.llm.linking import (
    BlockingConfig,
    RowPredicate,
    link_groups,
    merge_buckets,
)
from boxclock.llm.steps import store
from boxclock.llm.words import NON_SPACE, Words, shingles, rolling_hashes
from boxclock.llm.workers import map_batches
from boxclock.operators.rows import union_by_name
from boxclock.sources.folders import materialized

_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_bytes int, keys array<long>"
_CANDIDATE_SCHEMA = """doc_id long, text_hash long,
    paragraphs array<struct<node: long, start: long, end: long, shingles: array<long>, bands: array<long>>>,
    windows array<struct<hash: long, start: long, end: long>>"""


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings. Words are split on ASCII whitespace, with A-Z lowercased.

    Each line is a paragraph. Paragraphs with fewer than ``min_words`` words are not compared, and an exact duplicate
    passage needs at least that many. ``recall`` is the collision probability of a pair exactly at the Jaccard ``threshold``.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 72

    def banding(self) -> tuple[int, int]:
        """Return the band count and hashes per band, using the longest (most selective) bands that meet the target recall."""
        for band_size in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // band_size + 1):
                if 1 - (1 - self.threshold**band_size) ** n_bands >= self.recall:
                    return n_bands, band_size
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def dedup_paragraphs(
    docs: DataFrame,
    repeats: DedupConfig = DedupConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Remove paragraphs and passages that also appear in a document with a lower ``doc_id``.

    Every input row is returned with the deduplicated ``text``, its ``removed_spans`` (``start`` and
    exclusive ``end``, as UTF-8 byte offsets in the original) and ``removed_bytes``; existing columns with these
    names are overwritten. A full copy of a long text becomes empty. Duplicates within one ID are kept, so
    duplicate rows get the same result. Rows with a null text or null ID are unchanged.
    """
    joined_df = join_document_results(
        docs, find_duplicate_spans(docs, repeats, blocking)
    )
    text = col("row.text")
    spans = coalesce("removed_spans", array())
    lengths = transform(spans, lambda span: span["end"] - span["start"])

    def drop_removed_spans(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(F.length(text_bytes)))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return unpack_rows(
        joined_df,
        text=when(size(spans) == 0, text).otherwise(
            array_join(bind_once(text.cast("binary"), drop_removed_spans), "")
        ),
        removed_spans=spans,
        removed_bytes=aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        ),
    )


def find_duplicate_spans(
    docs: DataFrame,
    repeats: DedupConfig = DedupConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return the sorted, disjoint ``removed_spans`` of each document that `dedup_paragraphs` changes."""
    texts = (
        select_key_and_text(docs)
        .withColumn("doc_id", col("doc_id").cast("long"))
        .dropna()
    )
    signatures = _compute_signatures(texts, repeats)
    keys = signatures.filter("doc_id = first_doc").selectExpr(
        "explode(keys) AS key", "doc_id"
    )
    collisions = filter_duplicate_keys(keys, ["key"])
    shared_keys = store(
        collisions.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("key").alias("shared_keys"))
    )
    candidate_docs = adaptive_skew_join(texts, shared_keys, ["doc_id"])
    candidates = store(
        map_batches(
            candidate_docs, partial(_extract_candidates, repeats), _CANDIDATE_SCHEMA
        )
    )

    windows = candidates.select(*DOCUMENT_KEY, inline("windows"))
    passages = filter_duplicate_keys(
        windows, ["hash"], F.min("doc_id").alias("first_doc")
    )
    paragraphs = _cluster_paragraphs(
        candidates.select(*DOCUMENT_KEY, inline("paragraphs")), repeats, blocking
    )
    full_text_spans = signatures.selectExpr(
        *DOCUMENT_KEY, "first_doc", "0L AS start", "n_bytes AS end"
    )
    duplicate_spans = (
        union_by_name(full_text_spans, passages, paragraphs)
        .filter("doc_id > first_doc")
        .select(*DOCUMENT_KEY, "start", "end")
    )
    return store(_merge_spans(duplicate_spans))


def _compute_signatures(texts: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return the join ``keys`` of each sufficiently long text, and ``first_doc``, the lowest ID with identical text."""
    dedup_keys = ["text_hash", "keys_hash"]
    with materialized(
        map_batches(texts, partial(_compute_join_keys, repeats), _SIGNATURE_SCHEMA)
    ) as materialized_df:
        signatures = materialized_df.filter("size(keys) > 0").withColumn(
            "keys_hash", xxhash64("keys")
        )
        first_docs = signatures.groupBy(*dedup_keys).agg(
            F.min("doc_id").alias("first_doc")
        )
        return store(adaptive_skew_join(signatures, first_docs, dedup_keys))


def _cluster_paragraphs(
    paragraphs: DataFrame, repeats: DedupConfig, blocking: BlockingConfig
) -> DataFrame:
    """Add the ``first_doc`` of each paragraph's cluster. Paragraphs with identical shingle sets share one node."""
    shingle_sets = paragraphs.select("node", "shingles", "bands").distinct()
    bands = shingle_sets.selectExpr(
        "explode(bands) AS band", "node", "size(shingles) AS size"
    )
    owners = (
        bands.groupBy("band")
        .agg(F.min("node").alias("owner"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    members = merge_buckets(
        store(
            adaptive_skew_join(bands, owners, ["band"]).select("node", "owner", "size")
        )
    )
    threshold = Fraction(repeats.threshold).limit_denominator(1_000_000)
    components = connected_components(
        link_groups(members, shingle_sets, threshold, _build_band_prefilter, blocking)
    )

    clustered = adaptive_skew_join(paragraphs, components, ["node"], "left").selectExpr(
        *DOCUMENT_KEY, "start", "end", "coalesce(component, node) AS component"
    )
    return adaptive_skew_join(
        clustered,
        clustered.groupBy("component").agg(F.min("doc_id").alias("first_doc")),
        ["component"],
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_id = count_if(col("start") > previous_max_end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    disjoint_spans = (
        spans.withColumn("number", group_id)
        .groupBy(*DOCUMENT_KEY, "number")
        .agg(merged_span.alias("span"))
    )
    return disjoint_spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("span")).alias("removed_spans")
    )


class _Signatures:
    """Paragraph LSH band keys and window fingerprints for a batch of texts."""

    def __init__(self, texts: pa.Array, repeats: DedupConfig):
        self.words = words = Words.of(texts, NON_SPACE)
        self.hashes = words.hashes()

        text_bytes, text_offsets = arrays.from_binary(texts)
        line_breaks = np.flatnonzero(text_bytes == ord("\n"))
        line_breaks += np.searchsorted(text_offsets, line_breaks, "right")
        line_offsets = np.union1d(
            np.searchsorted(words.starts, line_breaks), words.offsets
        )
        has_min_words = np.diff(line_offsets) >= repeats.min_words
        self.paragraph_starts = line_offsets[:-1][has_min_words]
        self.paragraph_ends = line_offsets[1:][has_min_words]
        lengths = self.paragraph_ends - self.paragraph_starts
        self.shingles = shingles(
            self.hashes, self.paragraph_starts, lengths, repeats.shingle_words
        )
        self.bands = _compute_band_keys(*self.shingles, *repeats.banding())

        n_windows = np.maximum(np.diff(words.offsets) - repeats.min_words + 1, 0)
        self.window_starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        self.fingerprints = _winnow_hashes(self.hashes, repeats.min_words)[
            self.window_starts
        ]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, word_indices, "right") - 1


def _compute_band_keys(
    shingle_hashes: np.ndarray, offsets: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return one row of band keys per set. Each MinHash function multiplies the shingle hashes by its own odd constant."""
    high_bits = (shingle_hashes >> 32).astype(np.uint32)
    multipliers = (
        arrays.mix_hash64(
            np.arange(1, n_bands * band_size + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    keys = np.zeros((n_bands, len(offsets) - 1), np.uint64)
    for hash_index, multiplier in enumerate(multipliers):
        band = hash_index // band_size
        keys[band] = arrays.mix_hash64(
            keys[band]
            + hash_index
            + np.minimum.reduceat(high_bits * multiplier, offsets[:-1])
        )
    return keys.T


def _winnow_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum n-gram hash in each window of words. Adjacent windows usually share the same minimum."""
    covered_words = max(window_size // 3, 1)
    min_hashes = rolling_hashes(hashes, covered_words)
    while covered_words < window_size:
        step = min(
            covered_words - max(window_size // 3, 1) + 1, window_size - covered_words
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
    return min_hashes


def _compute_join_keys(repeats: DedupConfig, batch: pa.RecordBatch) -> dict:
    signatures = _Signatures(batch["text"], repeats)
    run_starts = arrays.find_run_starts(
        signatures.fingerprints,
        signatures.window_starts - np.arange(len(signatures.window_starts)),
    )
    keys = np.concatenate(
        [signatures.bands.ravel(), signatures.fingerprints[run_starts]]
    )
    positions = np.concatenate(
        [
            np.repeat(signatures.paragraph_starts, signatures.bands.shape[1]),
            signatures.window_starts[run_starts],
        ]
    )
    order = np.argsort(positions, kind="stable")
    keys_per_text = arrays.distinct_in_rows(
        keys[order], np.searchsorted(positions[order], signatures.words.offsets)
    )
    doc_key_columns = {name: batch[name] for name in DOCUMENT_KEY}
    return doc_key_columns | {
        "n_bytes": pc.binary_length(batch["text"]),
        "keys": arrays.to_list_array(*keys_per_text),
    }


def _extract_candidates(repeats: DedupConfig, batch: pa.RecordBatch) -> dict:
    """Return the paragraphs and windows that share a join key with another document."""
    signatures = _Signatures(batch["text"], repeats)
    shared_keys = batch["shared_keys"].flatten()
    words = signatures.words

    def is_shared(keys: np.ndarray) -> np.ndarray:
        return (
            pc.is_in(keys.ravel().view(np.int64), shared_keys)
            .to_numpy(zero_copy_only=False)
            .reshape(keys.shape)
        )

    def group_spans_by_text(
        first_words: np.ndarray,
        ends: np.ndarray,
        id_fields: dict,
        **extra_fields: pa.Array,
    ) -> pa.ListArray:
        text_starts = words.text_starts[signatures.text_of(first_words)]
        fields = (
            id_fields
            | {
                "start": words.starts[first_words] - text_starts,
                "end": ends - text_starts,
            }
            | extra_fields
        )
        offsets = pa.array(np.searchsorted(first_words, words.offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    candidates = np.flatnonzero(is_shared(signatures.bands).any(axis=1))
    (values, offsets), starts = (
        signatures.shingles,
        signatures.paragraph_starts[candidates],
    )
    sizes = np.diff(offsets)[candidates]
    shingle_sets = arrays.distinct_in_rows(
        values[arrays.concat_ranges(offsets[candidates], sizes)],
        arrays.lengths_to_offsets(sizes),
    )
    text_ends = words.text_starts + pc.binary_length(batch["text"]).to_numpy()
    next_word_starts = np.append(words.starts, len(words.data))[
        signatures.paragraph_ends[candidates]
    ]
    paragraphs = group_spans_by_text(
        starts,
        np.minimum(next_word_starts, text_ends[signatures.text_of(starts)]),
        {
            "node": arrays.reduce_rows(
                np.add, arrays.mix_hash64(shingle_sets[0]), shingle_sets[1]
            ).view(np.int64)
        },
        shingles=arrays.to_list_array(*shingle_sets),
        bands=arrays.to_list_array(
            signatures.bands[candidates].ravel(),
            np.arange(len(candidates) + 1) * signatures.bands.shape[1],
        ),
    )

    starts = signatures.window_starts[is_shared(signatures.fingerprints)]
    last_words = starts + repeats.min_words - 1
    hashes = rolling_hashes(signatures.hashes, repeats.min_words)[starts].view(np.int64)
    windows = group_spans_by_text(
        starts, words.starts[last_words] + words.lengths[last_words], {"hash": hashes}
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "paragraphs": paragraphs,
        "windows": windows,
    }


def _build_band_prefilter(rows: pa.RecordBatch) -> RowPredicate:
    bands = arrays.from_lists(rows["bands"])[0].reshape(len(rows), -1)
    return lambda row, candidates: (bands[candidates] == bands[row]).any(axis=1)

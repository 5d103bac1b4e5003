"""Exact Jaccard similarity self-join of documents on their word shingles, using parity sketches.

A sketch is an array of lanes, and each shingle's hash is XORed into one of them. Shared shingles affect
two sketches identically, so their Hamming distance, counted in lanes, is at most the size of the symmetric
difference. If the threshold allows a difference of ``d``, then by the pigeonhole principle ``s`` of any
``d + s`` lanes are equal. Similar sets therefore collide in an equi-join on lanes even after each drops
its ``s - 1`` most frequent lanes, which are those that are empty or contain only boilerplate.

The number of lanes depends on a set's size band. A set that could match one in the next lower band is
also sketched for that band. Candidate pairs are prefiltered by the Hamming distance of a finer sketch
with one-bit lanes, and then verified on the 64-bit shingle hashes.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number

from boxclock.llm import arrays
from boxclock.llm.components import connected_components
from boxclock.llm.documents import text_or_empty
from boxclock.llm.joins import adaptive_skew_join, filter_duplicate_keys
from boxclock.llm.linking import (
    BlockingConfig,
    RowPredicate,
    link_groups,
    merge_buckets,
)
from boxclock.llm.steps import store
from boxclock.llm.words import NON_SPACE, Words, shingles
from boxclock.llm.workers import map_batches

_SKETCH_SCHEMA = "node long, n_shingles long, set_sum long, set_xor long, band int, lanes array<long>, lanes_below array<long>"
_FINE_BITS_PER_SHINGLE = 2


class _SizeBands:
    """Ranges of set sizes, wide enough that similar sets fall in the same or adjacent bands."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        limits = [1]
        while limits[-1] < 1 << 31:
            limits.append(math.ceil(limits[-1] * max(Fraction(3, 2), 1 / threshold)))
        self.limits = np.array(limits)
        self.spare_lanes = 4 + self.max_difference(self.limits) // 8
        self.lanes = self.max_difference(self.limits) + self.spare_lanes

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, the smaller having at most the given size."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Find connected components of documents whose shingle sets have Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    forms a single shingle; a null text or one without words matches nothing.

    For every input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    component) and ``n_connected`` (the number of other ids in its component). Rows that share an id
    are one node, linked through any of their texts. A null id has no component. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    bands = _SizeBands(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    sketches = store(
        map_batches(texts, partial(_sketch_batch, shingle_words, bands), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")

    fingerprint_columns = ["set_sum", "set_xor"]
    representatives = valid_sketches.groupBy(*fingerprint_columns).agg(
        F.min("node").alias("root"), count("*").alias("n_rows")
    )
    duplicate_edges = adaptive_skew_join(
        valid_sketches, representatives.filter("n_rows > 1"), fingerprint_columns
    ).select("node", "root")

    collisions = _find_lane_collisions(valid_sketches, bands).join(
        representatives.selectExpr("root AS node"), "node", "left_semi"
    )
    group_members = merge_buckets(store(collisions))
    candidates = adaptive_skew_join(
        texts, group_members.select("node"), ["node"], "left_semi"
    )
    shingle_sets = store(
        map_batches(
            candidates,
            partial(_shingle_batch, shingle_words),
            "node long, shingles array<long>",
        )
    )
    similarity_edges = link_groups(
        group_members,
        shingle_sets,
        bands.threshold,
        partial(_build_hamming_prefilter, bands.threshold),
        blocking,
    )

    components = connected_components(similarity_edges.union(duplicate_edges))
    labelled = sketches.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return adaptive_skew_join(
        labelled, components.groupBy("component").count(), ["component"], "left"
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "coalesce(`count`, 0) AS n_connected",
    )


def _find_lane_collisions(sketches: DataFrame, bands: _SizeBands) -> DataFrame:
    """Run the pigeonhole join: for each set, find the minimum node per shared lane, skipping its most frequent lanes."""
    both_bands_sql = "inline(array(struct(band, lanes), struct(band - 1 AS band, lanes_below AS lanes)))"
    lanes = sketches.selectExpr("node", both_bands_sql).selectExpr(
        "explode(lanes) AS lane", "node", "band"
    )
    shared_lanes = filter_duplicate_keys(
        lanes, ["lane"], F.min("node").alias("owner")
    ).repartition("node")
    frequency_rank = row_number().over(
        Window.partitionBy("node", "band").orderBy(desc("n_rows"), "lane")
    )
    spare_lanes, size_limit = (
        lit(values.tolist())[col("band")]
        for values in (bands.spare_lanes, bands.limits)
    )
    required_lanes = shared_lanes.withColumn("commonness", frequency_rank).filter(
        col("commonness") >= spare_lanes
    )
    return required_lanes.groupBy("node", "owner").agg(F.max(size_limit).alias("size"))


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, NON_SPACE)
    return arrays.distinct_in_rows(
        *shingles(
            words.hashes(), words.offsets[:-1], np.diff(words.offsets), shingle_words
        )
    )


def _shingle_batch(shingle_words: int, batch: pa.RecordBatch) -> dict:
    return {
        "node": batch["node"],
        "shingles": arrays.to_list_array(
            *_compute_shingle_sets(batch["text"], shingle_words)
        ),
    }


def _sketch_batch(shingle_words: int, bands: _SizeBands, batch: pa.RecordBatch) -> dict:
    hashes, offsets = _compute_shingle_sets(batch["text"], shingle_words)
    sizes = np.diff(offsets)
    band = np.searchsorted(bands.limits, sizes)
    lower_band = np.maximum(band - 1, 0)
    min_match_size = -(
        -sizes * bands.threshold.numerator // bands.threshold.denominator
    )
    needs_lower_band = (band > 0) & (min_match_size <= bands.limits[lower_band])
    return {
        "node": batch["node"],
        "n_shingles": sizes,
        "set_sum": arrays.reduce_rows(np.add, hashes, offsets).view(np.int64),
        "set_xor": arrays.reduce_rows(np.bitwise_xor, hashes, offsets).view(np.int64),
        "band": band.astype(np.int32),
        "lanes": _compute_lane_keys(hashes, sizes, band, bands),
        "lanes_below": _compute_lane_keys(
            hashes[np.repeat(needs_lower_band, sizes)],
            sizes * needs_lower_band,
            lower_band,
            bands,
        ),
    }


def _compute_lane_keys(
    hashes: np.ndarray, sizes: np.ndarray, band: np.ndarray, bands: _SizeBands
) -> pa.ListArray:
    """Sketch sorted sets and hash (band, lane index, value) into a join key for each leading lane a set needs."""
    lane_offsets = arrays.lengths_to_offsets(bands.lanes[band])
    # The high bits of a hash select its lane, so the sorted hashes of each lane are contiguous.
    lane_indices = (hashes >> 34).view(np.int64) * np.repeat(
        bands.lanes[band], sizes
    ) >> 30
    lane_indices += np.repeat(lane_offsets[:-1], sizes)
    run_starts = arrays.find_run_starts(lane_indices)
    lane_values = np.zeros(lane_offsets[-1], np.uint64)
    lane_values[lane_indices[run_starts]] = np.bitwise_xor.reduceat(hashes, run_starts)

    max_difference = bands.max_difference(np.minimum(sizes, bands.limits[band]))
    prefix_lengths = np.where(
        max_difference > 0, max_difference + bands.spare_lanes[band], 0
    )
    lane_ids = arrays.concat_ranges(band << 40, prefix_lengths).view(np.uint64)
    keys = lane_values[
        arrays.concat_ranges(lane_offsets[:-1], prefix_lengths)
    ] + arrays.mix_hash64(lane_ids)
    return arrays.to_list_array(keys, arrays.lengths_to_offsets(prefix_lengths))


def _build_hamming_prefilter(threshold: Fraction, rows: pa.RecordBatch) -> RowPredicate:
    hashes, offsets = arrays.from_lists(rows["shingles"])
    sizes = np.diff(offsets)
    n_bits = max(1 << int(_FINE_BITS_PER_SHINGLE * sizes.mean()).bit_length(), 64)
    lane_counts = np.bincount(
        arrays.lengths_to_row_indices(sizes) * n_bits + (hashes & n_bits - 1),
        minlength=len(rows) * n_bits,
    )
    sketches = np.packbits(lane_counts & 1).view(np.uint64).reshape(len(rows), -1)
    max_distance_ratio = (1 - threshold) / (1 + threshold)

    def is_within_distance(row: int, candidates: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        return (
            distances * max_distance_ratio.denominator
            <= (sizes[candidates] + sizes[row]) * max_distance_ratio.numerator
        )

    return is_within_distance

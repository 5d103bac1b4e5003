"""Turn LSH bucket collisions into verified links without materializing all pairs in a bucket.

Near-duplicates collide in many buckets. These buckets are merged into groups, so each set is shuffled about
once rather than once per bucket. Each group is split into blocks of bounded size, and each task compares two
blocks. A task emits at most one link per set and skips pairs that it has already connected.

A very large group is first compared against a single probe block. Members connected by that pass need not be
compared with each other, so the second pass compares only the remaining members against the whole group.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from boxclock.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)
from boxclock.llm.joins import adaptive_skew_join
from boxclock.llm.steps import store, materialize_with_metrics
from boxclock.llm.workers import prepare_workers

# A RowPredicate cheaply selects the candidates to verify for a row. A Prefilter builds one for a pair of blocks.
RowPredicate = Callable[[int, np.ndarray], np.ndarray]
Prefilter = Callable[[pa.RecordBatch], RowPredicate]


class BlockingConfig(NamedTuple):
    """Target block size and maximum block count for a single-pass comparison. Never affects the resulting components."""

    sets: int = 512
    shingles: int = 1 << 19
    direct_blocks: int = 16


def merge_buckets(collisions: DataFrame) -> DataFrame:
    """Merge buckets into groups ``(group, node, size)`` so that any two nodes in a bucket share a group.

    ``collisions`` holds each ``node``, the ``owner`` (minimum node) of each of its buckets, and the
    approximate ``size`` of its set. Each bucket is assigned to its owner's minimum owner. Stopping after
    one hop prevents spurious collisions from chaining the whole corpus into one group.
    """
    leaders = collisions.groupBy(col("node").alias("owner")).agg(
        F.min("owner").alias("leader")
    )
    with_leaders = adaptive_skew_join(collisions, leaders, ["owner"], "left")
    return store(
        with_leaders.groupBy(coalesce("leader", "owner").alias("group"), "node").agg(
            F.max("size").alias("size")
        )
    )


def link_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    prefilter: Prefilter,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return links ``(node, root)`` with the same connectivity as all within-group pairs with Jaccard index >= ``threshold``.

    ``members`` comes from `merge_buckets`. ``shingle_sets`` holds each ``node`` with its distinct, non-empty
    ``shingles`` and any other columns that ``prefilter`` reads.
    """
    prepare_workers(members.sparkSession)

    def compare_block_pair(
        key: tuple[pa.Scalar, ...], block_pair: pa.Table
    ) -> pa.Table:
        return _compare_blocks(
            *(value.as_py() for value in key), block_pair, threshold, prefilter
        )

    def compute_links(assignments: DataFrame) -> DataFrame:
        block_pairs = adaptive_skew_join(
            _explode_block_pairs(assignments), shingle_sets, ["node"]
        ).groupBy("group", "left_block", "right_block")
        return store(
            block_pairs.applyInArrow(
                compare_block_pair, "group long, node long, root long"
            )
        )

    load = greatest("size", lit(blocking.shingles // blocking.sets))
    n_blocks = ceil(F.sum(load) / blocking.shingles)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n"), n_blocks.alias("blocks")
    )
    with_blocks = adaptive_skew_join(
        members, group_sizes.filter("n > 1").drop("n"), ["group"]
    ).withColumns(
        {
            "block": pmod(xxhash64("node"), col("blocks")),
            "probing_blocks": when(
                col("blocks") <= blocking.direct_blocks, col("blocks")
            ).otherwise(1),
        }
    )
    assignments, metrics = materialize_with_metrics(
        with_blocks, waiting="count_if(block >= probing_blocks)"
    )
    links = compute_links(assignments)
    if metrics["waiting"]:
        deferred_members = assignments.filter("block >= probing_blocks").select(
            "group", "node", load.alias("load")
        )
        links = links.union(
            compute_links(
                _assign_blocks_unlinked_first(deferred_members, links, blocking)
            )
        )
    return links.select("node", "root")


def _assign_blocks_unlinked_first(
    deferred_members: DataFrame, links: DataFrame, blocking: BlockingConfig
) -> DataFrame:
    """Assign members to blocks, putting those not linked to their group's most common root in the probe blocks."""
    root_counts = links.groupBy("group", "root").count()
    top_roots = root_counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    core_members = adaptive_skew_join(links, top_roots, ["group", "root"]).select(
        "node", "group", lit(True).alias("in_core")
    )
    flagged_members = store(
        deferred_members.join(
            core_members.distinct(), ["node", "group"], "left"
        ).fillna({"in_core": False})
    )
    block_counts = flagged_members.groupBy("group").agg(
        ceil(expr("sum(IF(in_core, 0, load))") / blocking.shingles).alias(
            "probing_blocks"
        ),
        ceil(expr("sum(IF(in_core, load, 0))") / blocking.shingles).alias(
            "core_blocks"
        ),
    )
    return adaptive_skew_join(
        flagged_members, block_counts.filter("probing_blocks > 0"), ["group"]
    ).selectExpr(
        "group",
        "node",
        "probing_blocks",
        "probing_blocks + core_blocks AS blocks",
        "IF(in_core, probing_blocks + pmod(hash(node), core_blocks), pmod(hash(node), probing_blocks)) AS block",
    )


def _explode_block_pairs(assignments: DataFrame) -> DataFrame:
    """Replicate each member once per block pair it belongs to. A probe block is paired with every block in its group."""
    partner_expr = "explode(sequence(0, IF(block < probing_blocks, blocks, probing_blocks) - 1)) AS partner"
    return assignments.selectExpr("group", "node", "block", partner_expr).selectExpr(
        "group",
        "node",
        "block",
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    )


def _compare_blocks(
    group: int,
    left_block: int,
    right_block: int,
    block_pair: pa.Table,
    threshold: Fraction,
    prefilter: Prefilter,
) -> pa.Table:
    (batch,) = (
        block_pair.sort_by([("block", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    values, offsets = from_lists(batch["shingles"])
    sizes = np.diff(offsets)
    shingle_ids = pa.array(values).dictionary_encode().indices.to_numpy()
    n_left = int((batch["block"].to_numpy() == left_block).sum())
    is_candidate = prefilter(batch)
    roots = np.arange(len(batch))
    last_seen_row = np.full(len(shingle_ids), -1, np.int32)
    for row in range(n_left):
        first_candidate = row + 1 if left_block == right_block else n_left
        candidates = first_candidate + np.flatnonzero(
            roots[first_candidate:] != roots[row]
        )
        candidates = candidates[is_candidate(row, candidates)]
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        chunk_size = 4
        while len(candidates):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = 4 * chunk_size
            is_shared = (
                last_seen_row[shingle_ids[concat_ranges(offsets[chunk], sizes[chunk])]]
                == row
            )
            n_shared = reduce_rows(np.add, is_shared, lengths_to_offsets(sizes[chunk]))
            is_similar = (
                n_shared * threshold.denominator
                >= (sizes[row] + sizes[chunk] - n_shared) * threshold.numerator
            )
            merge_mask = np.zeros(len(batch), bool)
            merge_mask[roots[np.append(chunk[is_similar], row)]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
            candidates = candidates[roots[candidates] != roots[row]]
    nodes = batch["node"].to_numpy()
    linked_rows = np.flatnonzero(roots != np.arange(len(batch)))
    return pa.table(
        {
            "group": np.full(len(linked_rows), group),
            "node": nodes[linked_rows],
            "root": nodes[roots[linked_rows]],
        }
    )

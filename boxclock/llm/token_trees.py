"""Maintain exact token counts incrementally by re-encoding only the text around each edit.

Each document is split at pre-token boundaries into leaves of a few words. Its ``token_tree`` is a
segment tree over these leaves, stored as two arrays in heap order: node 1 is the root, node ``n`` has
children ``2n`` and ``2n + 1``, and each node holds the total ``chars`` and ``tokens`` of its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from boxclock.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from boxclock.llm.byte_bpe import DEFAULT_TOKENIZER, load_byte_bpe, read_byte_bpe
from boxclock.llm.documents import text_or_empty, unpack_rows
from boxclock.llm.workers import prepare_workers

EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_LEAF_WORDS = 16
_MAX_LEAF_WORDS = 4 * _LEAF_WORDS


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Tokenize each text once and add ``token_tree`` and ``n_tokens``. Persist the result to apply edits later.

    Null text is treated as empty. Rows are processed independently, regardless of ID, without a shuffle.
    Existing columns with these names are replaced; others are preserved.
    """
    tokenizer_bytes = read_byte_bpe(tokenizer_file)
    prepare_workers(docs_df.sparkSession)

    @arrow_udf(_TREE_TYPE)
    def build_trees(texts: pa.Array) -> pa.Array:
        prefix_sums, offsets = _compute_prefix_sums(texts, tokenizer_bytes)
        n_leaves = -(-np.diff(offsets) // _LEAF_WORDS)
        leaf_offsets = np.append(
            np.repeat(offsets[:-1], n_leaves)
            + _LEAF_WORDS * concat_ranges(0, n_leaves),
            offsets[-1],
        )
        return _to_tree_array(
            *_build_sum_trees(np.diff(prefix_sums[:, leaf_offsets]), n_leaves)
        )

    counted_df = docs_df.withColumn(
        "token_tree", build_trees(make_valid_utf8(text_or_empty()))
    )
    return counted_df.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


def apply_edits(
    counted_df: DataFrame, edits: Column, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Apply edits to ``text`` in the output of `count_tokens`, updating ``token_tree`` and ``n_tokens``.

    ``edits`` has type `EDITS_TYPE`. Each edit replaces the code points in ``[start, end)``, using zero-based
    positions in the original text. Positions are clamped to the text bounds. Edits are applied in position
    order, with ties in input order; an edit that overlaps an earlier one starts where that one ends.
    A null replacement deletes the range. Null edits and edits with null positions are skipped. Rows without
    edits keep their text, even if null. ``reencoded_chars`` is the number of characters re-encoded.
    """
    tokenizer_bytes = read_byte_bpe(tokenizer_file)
    prepare_workers(counted_df.sparkSession)

    @arrow_udf(f"text string, token_tree {_TREE_TYPE}, reencoded_chars long")
    def edit_documents(
        texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        return _edit_batch(texts, trees, edit_lists, tokenizer_bytes)

    edited = edit_documents(
        make_valid_utf8(col("text").cast("string")),
        "token_tree",
        edits.cast(EDITS_TYPE),
    )
    return unpack_rows(
        counted_df.select(struct("*").alias("row"), edited.alias("edited")),
        text=col("edited.text"),
        token_tree=col("edited.token_tree"),
        n_tokens=col("edited.token_tree.tokens")[1].cast("long"),
        reencoded_chars=col("edited.reencoded_chars"),
    )


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its span in the original text, and the edits within that span."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


class _TokenTree:
    """Segment tree for one document, stored as a row of character counts and a row of token counts."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @property
    def width(self) -> int:
        return self.nodes.shape[1] // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing a character position, clamped to the text bounds."""
        char_count = self.nodes[0].item
        width = self.width
        node = 1
        start = 0
        position = min(max(position, 0), char_count(1) - 1)
        while node < width:
            node *= 2
            if position >= start + char_count(node):
                start, node = start + char_count(node), node + 1
        return node - width, start, start + char_count(node)

    def regions(self, edits: list[tuple[int, int, str]]) -> list[_EditRegion]:
        """Return the regions to re-encode. A leaf boundary stays valid only if both adjacent characters are unchanged."""
        regions: list[_EditRegion] = []
        for edit in edits:
            (first_leaf, start, _), (last_leaf, _, end) = self.leaf_at(
                edit[0] - 1
            ), self.leaf_at(edit[1])
            if regions and first_leaf <= regions[-1].last_leaf:
                regions[-1].last_leaf, regions[-1].end = last_leaf, end
                regions[-1].edits.append(edit)
            else:
                regions.append(_EditRegion(first_leaf, last_leaf, start, end, [edit]))
        return regions

    def refill(self, region: _EditRegion, prefix_sums: np.ndarray) -> None:
        """Distribute re-encoded words, given as prefix sums, across a region's leaves, adding leaves on overflow."""
        first_node = self.width + region.first_leaf
        last_node = self.width + region.last_leaf
        n_words = prefix_sums.shape[1] - 1
        has_capacity = n_words <= _MAX_LEAF_WORDS * (last_node - first_node + 1)
        n_leaves = (
            last_node - first_node + 1 if has_capacity else n_words // _LEAF_WORDS
        )
        boundary_sums = prefix_sums.take(
            [leaf * n_words // n_leaves for leaf in range(n_leaves + 1)], axis=1
        )
        leaves = boundary_sums[:, 1:] - boundary_sums[:, :-1]
        if has_capacity:
            self.nodes[:, first_node : last_node + 1] = leaves
            self._sum_above(first_node, last_node)
        else:
            trailing_leaves = self.nodes[:, last_node + 1 :]
            leaves = np.hstack(
                [
                    self.nodes[:, self.width : first_node],
                    leaves,
                    trailing_leaves[:, trailing_leaves[0] > 0],
                ]
            )
            self.nodes, _ = _build_sum_trees(leaves, np.array([leaves.shape[1]]))

    def _sum_above(self, first_node: int, last_node: int) -> None:
        chars, tokens = self.nodes
        while first_node > 1:
            first_node = first_node // 2
            last_node = last_node // 2
            for node in range(first_node, last_node + 1):
                chars[node] = chars.item(2 * node) + chars.item(2 * node + 1)
                tokens[node] = tokens.item(2 * node) + tokens.item(2 * node + 1)


def _edit_batch(
    texts: pa.Array, tree_array: pa.Array, edit_lists: pa.Array, tokenizer_bytes: bytes
) -> pa.Array:
    (chars, offsets), (tokens, _) = map(from_lists, tree_array.flatten())
    trees = [
        _TokenTree(nodes)
        for nodes in np.split(np.stack([chars, tokens]), offsets[1:-1], axis=1)
    ]
    new_texts = texts.to_pylist()
    dirty_regions = []
    region_texts = []
    for row, (tree, raw_edits) in enumerate(zip(trees, edit_lists.to_pylist())):
        text = new_texts[row] or ""
        if not tree.width or tree.nodes[0, 1] != len(text):
            raise ValueError(
                "a text was changed without its token tree; count its tokens again"
            )
        if edits := list(_normalize_edits(raw_edits or [], len(text))):
            new_texts[row] = _apply_text_edits(text, 0, len(text), edits)
            # Process regions in reverse so inserted leaves do not shift the leaf indices of pending regions.
            for region in reversed(tree.regions(edits)):
                dirty_regions.append((row, region))
                region_texts.append(
                    _apply_text_edits(text, region.start, region.end, region.edits)
                )

    prefix_sums, word_offsets = _compute_prefix_sums(
        pa.array(region_texts, pa.string()), tokenizer_bytes
    )
    reencoded_chars = np.zeros(len(texts), np.int64)
    for (row, region), region_text, start, end in zip(
        dirty_regions, region_texts, word_offsets, word_offsets[1:]
    ):
        trees[row].refill(region, prefix_sums[:, start : end + 1])
        reencoded_chars[row] += len(region_text)
    updated_trees = _to_tree_array(
        np.hstack([tree.nodes for tree in trees]),
        lengths_to_offsets([2 * tree.width for tree in trees]),
    )
    fields = {
        "text": pa.array(new_texts, pa.string()),
        "token_tree": updated_trees,
        "reencoded_chars": reencoded_chars,
    }
    return pa.record_batch(fields).to_struct_array()


def _normalize_edits(
    edits: list[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    valid_edits = (
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        yield start, end, edit["replacement"] or ""


def _apply_text_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join(parts) + text[start:end]


def _compute_prefix_sums(
    texts: pa.Array, tokenizer_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix sums of character and token counts over a batch's words, and each text's word offset."""
    words, ids, offsets = load_byte_bpe(tokenizer_bytes).encode_words(texts)
    char_counts = pc.utf8_length(words).to_numpy()
    token_counts = ids.value_lengths().to_numpy()
    return (
        np.stack([lengths_to_offsets(char_counts), lengths_to_offsets(token_counts)]),
        offsets,
    )


def _build_sum_trees(
    leaves: np.ndarray, n_leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a batch of segment trees bottom-up, returning the concatenated nodes and each tree's offset."""
    level_widths = 1 << np.ceil(np.log2(np.maximum(n_leaves, 1))).astype(np.int64)
    offsets = lengths_to_offsets(2 * level_widths)
    nodes = np.zeros((2, offsets[-1]), np.int32)
    nodes[:, concat_ranges(offsets[:-1] + level_widths, n_leaves)] = leaves
    while (level_widths := level_widths // 2).any():
        tree_start = np.repeat(offsets[:-1], level_widths)
        node = concat_ranges(level_widths, level_widths)
        nodes[:, tree_start + node] = (
            nodes[:, tree_start + 2 * node] + nodes[:, tree_start + 2 * node + 1]
        )
    return nodes, offsets


def _to_tree_array(nodes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [to_list_array(sums, offsets) for sums in nodes], ["chars", "tokens"]
    )

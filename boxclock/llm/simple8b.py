"""Simple-8b: unsigned integers packed into 64-bit words (Anh and Moffat 2010, "Index compression using 64-bit words").

The top 4 bits of a word are the selector, which sets how many values the 60-bit payload holds, starting at
the least significant bit. Selector 0 is an escape for values wider than 60 bits: its word stores the top
4 bits and the next word stores the rest. Every word thus has a selector, so decoding can be vectorized.
"""

from __future__ import annotations

import numpy as np

from boxclock.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
_VALUES_PER_WORD = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS_PER_VALUE = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE, _SINGLE, _PAYLOAD_BITS = 0, 15, 60
_DENSEST_SELECTOR_BY_REMAINING = np.array(
    [
        1 + (_VALUES_PER_WORD[1:-1] > remaining).sum()
        for remaining in range(_VALUES_PER_WORD.max() + 1)
    ],
    np.uint8,
)


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack a ragged array of blocks into a ragged array of words. Blocks share no words, so they decode independently."""
    densest_selectors = _find_densest_selectors(values)
    chosen_selectors = np.zeros(len(values), np.uint8)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    # Each selector depends on the previous one in its block, so vectorize across blocks, one word per iteration.
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        chosen_selectors[cursors] = selectors = np.maximum(
            densest_selectors[cursors],
            _DENSEST_SELECTOR_BY_REMAINING.take(ends - cursors, mode="clip"),
        )
        cursors = cursors + _VALUES_PER_WORD[selectors]

    starts = np.flatnonzero(chosen_selectors > 0)
    selectors = chosen_selectors[starts]
    values = values.astype(np.uint64)
    words = np.empty(len(starts), np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        value_starts = starts[word_indices]
        bit_width = _BITS_PER_VALUE[selector]
        packed = values[value_starts] & (1 << bit_width) - 1 | selector << _PAYLOAD_BITS
        for slot in range(1, _VALUES_PER_WORD[selector]):
            packed |= values[slot:][value_starts] << slot * bit_width
        words[word_indices] = packed

    overflow_indices = np.flatnonzero(values >= 1 << _PAYLOAD_BITS)
    words = np.insert(
        words,
        np.searchsorted(starts, overflow_indices),
        values[overflow_indices] >> _PAYLOAD_BITS,
    )
    return words, np.searchsorted(starts, block_offsets) + np.searchsorted(
        overflow_indices, block_offsets
    )


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode any sequence of complete blocks, returning the values and each word's offset into them."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_VALUES_PER_WORD[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        value_starts = offsets[word_indices]
        packed = words[word_indices]
        bit_width = _BITS_PER_VALUE[selector]
        for slot in range(_VALUES_PER_WORD[selector]):
            values[slot:][value_starts] = (
                packed >> slot * bit_width & (1 << bit_width) - 1
            )
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[offsets[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values, offsets


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position. If a selector fits, all sparser ones do too."""
    selectors = np.full(len(values), _SINGLE, np.uint8)
    window_max = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        step = _VALUES_PER_WORD[selector] - _VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = window_max < 1 << _BITS_PER_VALUE[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    groups = (
        (selector, np.flatnonzero(selectors == selector))
        for selector in range(1, _SINGLE + 1)
    )
    return [
        (selector, word_indices)
        for selector, word_indices in groups
        if len(word_indices)
    ]

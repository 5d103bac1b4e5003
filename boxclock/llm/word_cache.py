"""Cache token ids per distinct word, since a small share of the vocabulary accounts for nearly all of a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxclock.llm.arrays import to_binary


def split_texts(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split a ragged array of UTF-8 texts at the given byte offsets. Return the words and their per-text offsets."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary(data, starts).view(pa.string()), np.searchsorted(
        starts, text_offsets
    )


class WordCache:
    """Cache of per-word token ids from ``encode``. Evicts the least frequently used half when over ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[dict_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._words) + np.arange(len(misses))
            new_words = dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        ids = self._ids.take(slots).take(dict_encoded.indices)

        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            to_keep = np.sort(
                np.argsort(self._uses, kind="stable")[len(self._uses) // 2 + 1 :]
            )
            self._words, self._ids, self._uses = (
                self._words.take(to_keep),
                self._ids.take(to_keep),
                self._uses[to_keep],
            )
        # Arrow's allocator would otherwise retain the memory of earlier copies of the cache.
        pa.default_memory_pool().release_unused()
        return ids

"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from boxclock.llm.arrays import (
    GOLDEN,
    from_binary,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

# Word patterns. Both behave the same in Java and treat every non-ASCII character as a word character.
NON_SPACE = re.compile(r"\S+", re.ASCII)
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with A-Z lower-cased.

    ``data`` holds the concatenated texts, each prefixed with a space, with every separator byte replaced by a space.
    Text ``i`` starts at byte ``text_starts[i]`` and contains the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, kind: re.Pattern[str]) -> Words:
        joined, bounds = from_binary(
            pc.binary_join_element_wise(
                b"", texts.cast(pa.binary()).fill_null(b""), b" "
            )
        )
        data = np.frombuffer(
            b"".join((joined, b" " * 8)).translate(_build_translation_table(kind)),
            np.uint8,
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        return cls(
            data,
            starts,
            edges[1::2] - edges[::2],
            bounds[:-1] + 1,
            np.searchsorted(starts, bounds),
        )

    def strings(self) -> pa.Array:
        return to_binary(
            self.data[self.data != _SPACE], lengths_to_offsets(self.lengths)
        ).view(pa.string())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded uint64."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix_hash64(self.heads() + self.lengths.view(np.uint64) * GOLDEN)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = self.lengths[pending] - offset
            hashes[pending] = mix_hash64(
                hashes[pending]
                + self._eight_bytes(self.starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] :][: self.lengths[index]]
            )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            (len(self.data) - 7,), "<u8", self.data, strides=(1,)
        )
        return unaligned_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` values starting at each position. Doubling the width takes ``log(size)`` passes."""
    windows, width = hashes, 1
    while width < size:
        step = min(width, size - width)
        combined = windows * GOLDEN
        combined ^= combined >> 29
        combined[: max(len(hashes) - step, 0)] += windows[step:]
        windows, width = combined, width + step
    return windows


def shingles(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ``size``-word shingles of each sequence into a ragged array. A shorter sequence yields one shingle."""
    n_shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    values = rolling_hashes(hashes, size)[concat_ranges(starts, n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for count in range(1, size):
        short = np.flatnonzero(counts == count)
        values[offsets[short]] = (
            rolling_hashes(hashes[concat_ranges(starts[short], counts[short])], count)[
                ::count
            ]
            + count
        )
    return values, offsets


@cache
def _build_translation_table(kind: re.Pattern[str]) -> bytes:
    return bytes(
        byte if byte > 127 or kind.match(chr(byte)) else _SPACE
        for byte in bytes(range(256)).lower()
    )

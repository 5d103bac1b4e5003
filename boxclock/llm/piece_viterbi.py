"""Tokenize words with a SentencePiece model using a batched Viterbi search.

Words are sorted by length and processed in lockstep, one character per step, so words of equal length
finish together. Each step looks up the hashes of all substrings ending at that position in the sorted
piece keys, then stores the highest-scoring match as the backpointer.

For a unigram model, the best path maximizes the sum of piece scores. BPE scores are merge priorities,
so their sum is meaningless. Instead, the BPE encoding is the unique segmentation in which every pair of
adjacent pieces would remain unmerged if encoded on its own (Berglund and van der Merwe 2023,
"Formalizing BPE Tokenization"). A BPE transition therefore scores 0 if that holds, and -inf otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from boxclock.llm.arrays import (
    GOLDEN,
    HashIndex,
    from_binary,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    to_list_array,
)
from boxclock.llm.piece_model import PieceModel

_NO_PIECE = -1
_MAX_STEPS = 256


class ViterbiSegmenter:
    """Encodes normalized words, using ``fallback_encode`` for unsplittable runs that are too long to batch."""

    def __init__(self, model: PieceModel, fallback_encode: Callable[[str], list[int]]):
        self._model = model
        self._encode_run = fallback_encode
        codepoint_to_id = {
            ord(piece): piece_id
            for piece, piece_id in model.normal_ids.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(
            max(codepoint_to_id) + 2, model.unknown_id, np.int32
        )
        self._character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
        self._character_hashes = mix_hash64(
            np.arange(1, len(model.pieces) + 1, dtype=np.uint64)
        )
        self._byte_ids = np.array(
            [model.byte_ids.get(byte, model.unknown_id) for byte in range(256)],
            np.int32,
        )

        normal_ids = np.array(list(model.normal_ids.values()))
        self._lengths = np.ones(len(model.pieces), np.int64)
        self._lengths[normal_ids] = lengths = np.array(
            [len(piece) for piece in model.normal_ids]
        )
        self._longest = int(lengths.max())
        self._scores = np.append(model.scores, -np.inf)
        self._scores[model.unknown_id] = self._scores[normal_ids].min() - 10

        char_hashes = self._character_hashes[
            self._characters("".join(model.normal_ids))
        ]
        chars_remaining = np.repeat(lengths - 1, lengths) - concat_ranges(0, lengths)
        self._hashes = self._character_hashes.copy()
        hash_terms = char_hashes * GOLDEN ** chars_remaining.view(np.uint64)
        self._hashes[normal_ids] = reduce_rows(
            np.add, hash_terms, lengths_to_offsets(lengths)
        )
        bigram_hashes = np.unique(
            (char_hashes[:-1] * GOLDEN + char_hashes[1:])[chars_remaining[:-1] > 0]
        )
        self._inner_pairs = HashIndex(
            bigram_hashes, np.ones(len(bigram_hashes)), missing=0
        )

        reachable_ids = self._trace_merges() if model.is_bpe else normal_ids
        self._pieces = HashIndex(
            self._hashes[reachable_ids], reachable_ids, missing=_NO_PIECE
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = from_binary(words)
        text = data.tobytes().decode()
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(char_offsets, byte_offsets)

        ends, ids = self._segment(text, word_offsets)
        is_unknown = ids == self._model.unknown_id
        offsets = np.searchsorted(ends, word_offsets)
        if self._model.byte_ids:
            repeats = np.where(
                is_unknown, char_offsets[ends + 1] - char_offsets[ends], 1
            )
            ids = np.repeat(ids, repeats)
            fallback_bytes = data[
                concat_ranges(char_offsets[ends[is_unknown]], repeats[is_unknown])
            ]
            ids[np.repeat(is_unknown, repeats)] = self._byte_ids[fallback_bytes]
        else:
            repeats = np.append(True, ~(is_unknown[1:] & is_unknown[:-1]))
            repeats[offsets[:-1]] = True
            ids = ids[repeats]
        return to_list_array(ids, lengths_to_offsets(repeats)[offsets])

    def _characters(self, text: str) -> np.ndarray:
        return self._character_ids.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )

    def _segment(
        self, text: str, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's last character index and ID, first splitting words at boundaries no piece can span."""
        backpointers = self._characters(text)
        char_hashes = self._character_hashes[backpointers]
        is_boundary = np.ones(len(text) + 1, bool)
        is_boundary[1:-1] = (
            self._inner_pairs.probe(char_hashes[:-1] * GOLDEN + char_hashes[1:]) == 0
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        is_batchable = lengths <= _MAX_STEPS
        self._search(
            char_hashes, backpointers, starts[is_batchable], lengths[is_batchable]
        )
        for start, length in zip(starts[~is_batchable], lengths[~is_batchable]):
            ids = self._encode_run(text[start : start + length])
            backpointers[start - 1 + np.cumsum(self._lengths[ids])] = ids

        is_piece_end = np.zeros(len(text), bool)
        cursors = boundaries[1:] - 1
        while len(cursors):
            is_piece_end[cursors] = True
            cursors = cursors - self._lengths[backpointers[cursors]]
            is_active = cursors >= starts
            cursors = cursors[is_active]
            starts = starts[is_active]
        ends = np.flatnonzero(is_piece_end)
        return ends, backpointers[ends]

    def _search(
        self,
        char_hashes: np.ndarray,
        backpointers: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Overwrite each character ID in ``backpointers`` with the last piece ID on the best path to that position."""
        starts = starts[np.argsort(-lengths.astype(np.int16), kind="stable")]
        active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        best_scores = np.zeros(len(char_hashes))
        # One column per run and one row per substring ending at the current character, longest first.
        hashes = np.zeros((0, len(starts)), np.uint64)
        for step, n_active in enumerate(active_counts):
            positions = starts[:n_active] + step
            prefix_hashes = hashes[max(len(hashes) - self._longest + 1, 0) :, :n_active]
            hashes = np.vstack(
                [
                    prefix_hashes * GOLDEN + char_hashes[positions],
                    char_hashes[positions],
                ]
            )
            candidates = np.append(
                self._pieces.probe(hashes[:-1].ravel()), backpointers[positions]
            )
            hits = np.flatnonzero(candidates != _NO_PIECE)
            piece_ids = candidates[hits]
            piece_lengths = self._lengths[piece_ids]
            prev_ends = positions[hits % n_active] - piece_lengths
            has_prev = piece_lengths <= step

            scores = np.full(len(candidates), -np.inf)
            if self._model.is_bpe:
                # Exactly one candidate is valid. The single character needs no check: it wins if all longer ones fail.
                to_check = np.flatnonzero(has_prev[:-n_active])
                scores[hits] = 0
                scores[
                    hits[
                        to_check[
                            self._would_merge(
                                backpointers[prev_ends[to_check]], piece_ids[to_check]
                            )
                        ]
                    ]
                ] = -np.inf
            else:
                scores[hits] = (
                    np.where(has_prev, best_scores[prev_ends], 0)
                    + self._scores[piece_ids]
                )
            best_indices = scores.reshape(-1, n_active).argmax(
                axis=0
            ) * n_active + np.arange(n_active)
            backpointers[positions], best_scores[positions] = (
                candidates[best_indices],
                scores[best_indices],
            )

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the BPE merges for each pair of pieces and return whether a cross-boundary merge would apply first."""
        would_merge = np.zeros(len(left), bool)
        pending_pairs = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(pending_pairs):
            merged_hashes = (
                self._last_hash[left] * self._first_shift[right]
                + self._first_hash[right]
            )
            cross_score = self._scores[self._pieces.probe(merged_hashes)]
            left_score = self._next[left]
            right_score = self._next[right]
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            would_merge[pending_pairs[crosses_boundary]] = True
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_first = left_score >= right_score
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
            pending_pairs = pending_pairs[active]
        return would_merge

    def _trace_merges(self) -> np.ndarray:
        """Record each piece's BPE merge sequence, one state per merge, and return the IDs of reachable pieces."""
        model = self._model
        states = []
        initial_states = []
        reachable_ids = []
        scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.normal_ids.items()
        }
        for piece_id, piece in enumerate(model.pieces):
            initial_states.append(len(states))
            symbols = list(piece) if piece in scores else []
            while len(symbols) > 1:
                priorities = [
                    scores.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (max_priority := max(priorities)) == -np.inf:
                    break
                states.append(
                    (
                        model.normal_ids[symbols[0]],
                        model.normal_ids[symbols[-1]],
                        max_priority,
                    )
                )
                merge_index = priorities.index(max_priority)
                symbols[merge_index : merge_index + 2] = [
                    symbols[merge_index] + symbols[merge_index + 1]
                ]
            states.append((piece_id, piece_id, -np.inf))
            if len(symbols) == 1:
                reachable_ids.append(piece_id)
        first_symbols, last_symbols, self._next = map(np.array, zip(*states))
        self._first_state = np.array(initial_states)
        self._first_hash, self._last_hash = (
            self._hashes[first_symbols],
            self._hashes[last_symbols],
        )
        self._first_shift = GOLDEN ** self._lengths[first_symbols].view(np.uint64)
        return np.array(reachable_ids)

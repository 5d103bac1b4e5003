"""Apply a byte-level BPE tokenizer from the ``tokenizers`` library word by word.

No pre-token crosses the boundary between a non-whitespace character and the whitespace after it, or
depends on text beyond that boundary. A text can therefore be split there into *words*, each with its
leading whitespace, whose concatenated token ids exactly match those of the whole text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from boxclock.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_list_array,
)
from boxclock.llm.word_cache import WordCache, split_texts
from boxclock.llm.workers import read_tokenizer_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_CALL = 256
_WHITE_SPACE = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITE_SPACE]
)


def read_byte_bpe(path: str) -> bytes:
    """Read a tokenizer file. Raises `ValueError` if the tokenizer cannot be applied word by word."""
    definition = read_tokenizer_file(path)
    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    is_plain_byte_level = pre_tokenizer.items() >= {
        ("type", "ByteLevel"),
        ("use_regex", True),
        ("add_prefix_space", False),
    }
    tokens_span_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        not is_plain_byte_level
        or tokens_span_whitespace
        or any(config[name] for name in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


@lru_cache(maxsize=1)
def load_byte_bpe(definition: bytes) -> ByteBpeEncoder:
    """Load the encoder, cached per worker process for reuse across tasks."""
    return ByteBpeEncoder(definition)


class ByteBpeEncoder:
    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._cache = WordCache(self._encode_new)

    def encode_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.ListArray, np.ndarray]:
        """Split the texts and return the words, each word's token ids, and each text's word offsets."""
        data, byte_offsets = from_binary(texts)
        space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        words, word_offsets = split_texts(
            data,
            byte_offsets,
            space_positions[~_MAY_END_WHITE_SPACE[data[space_positions - 1]]],
        )
        return words, self._cache.encode(words), word_offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        _, ids_per_word, word_offsets = self.encode_words(texts)
        ids, id_offsets = from_lists(ids_per_word)
        return ids, id_offsets[word_offsets]

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        id_list = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = [word_list[start : start + _WORDS_PER_CALL]]
            id_list += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, np.int32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), from_binary(words)[1]
            ),
        )

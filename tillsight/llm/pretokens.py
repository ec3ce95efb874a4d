"""Tokenizes text with a pre-token cache, so each worker encodes a word once rather than at every occurrence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillsight.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    hash_strings,
    concat_ranges,
)
from tillsight.llm.tokenizer_kinds import JsonTokenizer, SentencePieceTokenizer

# Approximate size at which a worker clears its pre-token cache.
CACHE_BYTES = 48 * 1024 * 1024
# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def read_tokenizer(path: str | None = None) -> str | bytes:
    """Read a tokenizer definition: text for a ``.json`` file, or bytes for a SentencePiece ``.model``.

    Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{file} is neither a .json nor a .model tokenizer.")
    return (
        file.read_text(encoding="utf-8")
        if file.suffix == ".json"
        else file.read_bytes()
    )


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded pre-tokens, stored as flat arrays sorted by 64-bit hash."""

    def __init__(self, definition: str | bytes, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = (
            JsonTokenizer(definition)
            if isinstance(definition, str)
            else SentencePieceTokenizer(definition)
        )
        self._cache_bytes = cache_bytes
        self._forget()

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and the offsets that delimit each text."""
        data, text_offsets, is_boundary = self._tokenizer.cut(texts)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, offsets).dictionary_encode(), np.searchsorted(
            offsets, text_offsets
        )

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct pre-tokens, returning their concatenated token ids and the token count of each."""
        if (
            sum(
                array.nbytes
                for array in (self._keys, self._starts, self._lengths, self._ids)
            )
            > self._cache_bytes
        ):
            self._forget()
        keys = hash_strings(pretokens)
        order = np.argsort(keys)
        positions = np.searchsorted(self._keys, keys[order])
        is_miss = self._keys[positions] != keys[order]
        misses = order[is_miss]
        insert_positions = positions[is_miss]
        token_ids, lengths = self._ask_library(pretokens.take(misses))
        self._keys = np.insert(self._keys, insert_positions, keys[misses])
        self._starts = np.insert(
            self._starts,
            insert_positions,
            len(self._ids) + sizes_to_offsets(lengths)[:-1],
        )
        self._lengths = np.insert(self._lengths, insert_positions, lengths)
        self._ids = np.append(self._ids, token_ids)

        entries = np.empty_like(positions)
        entries[order] = positions + sizes_to_offsets(is_miss)[:-1]
        return (
            self._ids[concat_ranges(self._starts[entries], self._lengths[entries])],
            self._lengths[entries],
        )

    def _forget(self) -> None:
        """Clear the cache, leaving a maximum-value sentinel key that keeps every search in bounds."""
        self._keys, self._ids = np.array([2**64 - 1], np.uint64), np.zeros(
            0, TOKEN_ID_DTYPE
        )
        self._starts, self._lengths = np.zeros(1, np.int32), np.zeros(1, np.int32)

    def _ask_library(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = (
            pretokens.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, lengths = self._tokenizer.encode(strings)
        return np.array(token_ids, TOKEN_ID_DTYPE), lengths

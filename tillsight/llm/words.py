"""Vectorised word tokenization for batches of texts, so operators avoid per-word Python loops."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    factorize_values,
    run_sums,
    to_utf8_bytes,
    translate_bytes,
)


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Masks of word bytes: everything except ASCII whitespace, or only digits, a-z and non-ASCII bytes.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
NOT_PUNCTUATION = _build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: ``ids`` index into ``distinct``, and ``bounds`` holds text offsets."""

    ids: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of word bytes. Texts must not be null."""
        data, text_offsets = to_utf8_bytes(texts)
        in_word = translate_bytes(data, word_bytes).view(bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        words = to_binary_array(
            data[in_word], sizes_to_offsets(ends + 1 - starts)
        ).dictionary_encode()
        ids = words.indices.to_numpy().astype(np.int64)
        return cls(
            ids,
            words.dictionary.view(pa.large_string()),
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def lower_cased(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Lowercase ASCII letters and split into words. Non-ASCII letters are unchanged."""
        return cls.of(pc.ascii_lower(texts), word_bytes)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self.ids))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return run_sums(word_values, self.bounds)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the regex."""
        return pc.match_substring_regex(self.distinct, pattern).to_numpy(
            zero_copy_only=False
        )[self.ids]

    def previous(self, word_values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag per-word values by one, using ``fill_value`` for the first word of each text."""
        shifted = np.roll(word_values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = fill_value
        return shifted

    def window_numbers(
        self, starts: np.ndarray, width: int, group_ids: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return an id for the ``width``-word n-gram at each start, shared only by equal n-grams in the same group."""
        ngram_ids = group_ids
        for offset in range(width):
            ngram_ids = factorize_values(
                ngram_ids * len(self.distinct) + self.ids[starts + offset]
            )
        return ngram_ids

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word n-gram that repeats within the same text."""
        starts = np.flatnonzero(self.remaining >= width)
        ngram_ids = self.window_numbers(starts, width, self.owners[starts])
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self.ids), bool)
        is_covered[repeated_starts[:, None] + np.arange(width)] = True
        return is_covered

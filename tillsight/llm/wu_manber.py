"""Wu-Manber (1994) multi-pattern search over sequences of word ids."""

import numpy as np

from tillsight.llm.arrays import mix64

_BLOCK_WORDS = 3
# The search is vectorised over many cursors, each of which scans this many positions.
_POSITIONS_PER_CURSOR = 256
_PREFIX_BITS = 32


class WuManber:
    """Finds all occurrences of a set of distinct patterns, given as the rows of a matrix.

    The hash of the block of words ending at a cursor indexes a shift table, which gives how far the cursor can advance
    without skipping a match. Where the shift is zero, candidate patterns with matching suffix and prefix hashes are
    verified word by word.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(_BLOCK_WORDS, self.length)
        self._shifts = np.full(
            16 * num_patterns + 1024, min(self.length - self._block + 1, 255), np.uint8
        )

        words = patterns.ravel()
        starts = np.arange(num_patterns) * self.length
        for block_end in range(self._block - 1, self.length):
            self._shifts[self._slots(words, starts + block_end)] = min(
                self.length - 1 - block_end, 255
            )
        keys = self._bucket_keys(words, starts + self.length - 1)
        self._by_bucket = np.argsort(keys)
        self._sorted_keys = keys[self._by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        ends = self._possible_ends(words)
        keys = self._bucket_keys(words, ends)
        bucket_cursors, bucket_stops = (
            np.searchsorted(self._sorted_keys, keys, side) for side in ("left", "right")
        )
        starts = ends - self.length + 1
        matched_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(bucket_cursors < bucket_stops)
        while len(pending):
            pattern_ids = self._by_bucket[bucket_cursors[pending]]
            is_match = (
                words[starts[pending, None] + np.arange(self.length)]
                == self._patterns[pattern_ids]
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            bucket_cursors[pending] += 1
            pending = pending[
                ~is_match & (bucket_cursors[pending] < bucket_stops[pending])
            ]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(words), _POSITIONS_PER_CURSOR)
        limits = np.minimum(cursors + _POSITIONS_PER_CURSOR, len(words))
        is_candidate = np.zeros(len(words), bool)
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            is_candidate[cursors[shifts == 0]] = True
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.flatnonzero(is_candidate)

    def _block_hashes(self, words: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(block_ends), np.uint64)
        for offset in range(self._block):
            hashes = mix64(hashes ^ words[block_ends - offset].astype(np.uint64))
        return hashes

    def _slots(self, words: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, block_ends) % len(self._shifts)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = self._block_hashes(words, ends - self.length + self._block)
        return self._slots(words, ends) << _PREFIX_BITS | prefix_hashes >> (
            64 - _PREFIX_BITS
        )

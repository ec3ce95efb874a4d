"""Elias-Fano encoding of a non-decreasing sequence, with vectorized lookups on the encoded data.

Each value's low bits are stored verbatim. Its high bits are stored in unary: value i sets bit ``high + i``. This
takes about 2 + log2(mean gap) bits per value.
"""

import numpy as np

from tillsight.llm.arrays import sizes_to_offsets


def encode(values: np.ndarray) -> np.ndarray:
    """Encode one or more sorted, non-negative values as 64-bit words: count, low-bit width, low bits, high bits."""
    values, indices = values.astype(np.uint64), np.arange(len(values), dtype=np.uint64)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low = _pack_bit_fields(values & ((1 << width) - 1), indices * width)
    high = _pack_bit_fields(np.ones_like(values), (values >> width) + indices)
    return np.concatenate([np.array([len(values), width], np.uint64), low, high])


class EliasFano:
    """A view of an encoded sequence. Only the cumulative bit counts per word are built in memory."""

    def __init__(self, words: np.ndarray) -> None:
        self._count = int(words[0])
        self._width = int(words[1])
        n_low_words = (self._count - 1) * self._width // 64 + 2
        self._low = words[2 : 2 + n_low_words]
        self._high = words[2 + n_low_words :]
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        word_index = np.searchsorted(self._ones_before, positions, "right") - 1
        high = (
            64 * word_index
            + _select_set_bit(
                self._high[word_index], positions - self._ones_before[word_index]
            )
            - positions
        )
        return high << self._width | self._low_bits(positions)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target (the length if none) and an exact-match mask."""
        high = np.minimum(targets >> self._width, self._zeros_before[-1] - 1)
        low = targets & ((1 << self._width) - 1)
        start = np.where(high > 0, self._count_up_to(np.maximum(high - 1, 0)), 0)
        bucket_end = self._count_up_to(high)
        stop = bucket_end.copy()
        active = np.flatnonzero(start < bucket_end)
        while len(active):
            middle = (start[active] + stop[active]) // 2
            is_below = self._low_bits(middle) < low[active]
            start[active[is_below]], stop[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[start[active] < stop[active]]
        return start, (start < bucket_end) & (
            self._low_bits(np.minimum(start, self._count - 1)) == low
        )

    def _count_up_to(self, high: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are <= ``high``, i.e. the set bits before the (``high`` + 1)-th zero."""
        word_index = np.searchsorted(self._zeros_before, high, "right") - 1
        return (
            64 * word_index
            + _select_set_bit(
                ~self._high[word_index], high - self._zeros_before[word_index]
            )
            - high
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        word_index = bit_offsets >> 6
        shift = (bit_offsets & 63).astype(np.uint8)
        combined = self._low[word_index] >> shift | self._low[word_index + 1] << 1 << (
            63 - shift
        )
        return combined.view(np.int64) & ((1 << self._width) - 1)


def _pack_bit_fields(fields: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Pack fields into 64-bit words at the given bit offsets, plus one padding word. Fields must not overlap."""
    word_index = (bit_offsets >> 6).astype(np.int64)
    shift = bit_offsets & 63
    words = np.zeros(word_index[-1] + 2, np.uint64)
    np.add.at(words, word_index, fields << shift)
    np.add.at(words, word_index + 1, fields >> 1 >> (63 - shift))
    return words


def _select_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position in each word of the set bit with the given zero-based rank, counting from the lowest bit."""
    positions = np.zeros(len(words), np.uint8)
    ranks = ranks.astype(np.uint8)
    for half_width in (32, 16, 8, 4, 2, 1):
        low_popcount = np.bitwise_count(words >> positions << (64 - half_width))
        in_upper_half = (ranks >= low_popcount).view(np.uint8)
        ranks -= low_popcount * in_upper_half
        positions += half_width * in_upper_half
    return positions

"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from those signatures.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a small bitmap for each MinHash value. Values shared
by two texts cancel in the XOR of their sketches, so its population count measures only their differences. This makes
the sketch most accurate for the highly similar pairs of interest, at 1/16 the size of a signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillsight.llm.arrays import sizes_to_offsets, hash_strings, mix64
from tillsight.llm.words import Words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_LSH_FALSE_NEGATIVE_RATE = 1e-5
# Reject a pair only if its sketch distance is this many standard deviations above that expected at the threshold.
_MAX_STD_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: words per shingle (``shingle_words``) and minimum Jaccard similarity (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                f"Shingles need a word or more, and the percentage must be from 5 to 100: {self}"
            )

    @property
    def band_rows(self) -> int:
        """The largest LSH band size that meets the false negative target, which minimizes false positives."""
        threshold = self.percent / 100
        return max(
            rows
            for rows in range(1, NUM_PERMUTATIONS + 1)
            if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows)
            <= _LSH_FALSE_NEGATIVE_RATE
        )

    @property
    def max_sketch_distance(self) -> int:
        """The maximum Hamming distance between the sketches of two near-duplicate candidates."""
        threshold = self.percent / 100
        flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        flips_variance = 4 * NUM_PERMUTATIONS * threshold * (1 - threshold)
        parity_bias = math.exp(-2 * flips / SKETCH_BITS)
        variance = parity_bias**2 * (flips_variance - flips) + SKETCH_BITS / 4 * (
            1 - parity_bias**2
        )
        return math.ceil(
            SKETCH_BITS / 2 * (1 - parity_bias)
            + _MAX_STD_DEVIATIONS * math.sqrt(variance)
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the offsets of each set.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` has one shingle, or none if it has no words.
    """
    words = Words.lower_cased(texts)
    word_hashes = np.append(
        hash_strings(words.distinct)[words.ids], np.zeros(shingle_words, np.uint64)
    )
    starts = np.flatnonzero(
        words.remaining >= np.minimum(words.counts, shingle_words)[words.owners]
    )
    shingles = np.zeros(len(starts), np.uint64)
    remaining = words.remaining[starts]
    for step in range(shingle_words):
        shingles = mix64(shingles ^ word_hashes[starts + step] * (remaining > step))
    shingles = shingles.view(np.int64)
    offsets = np.searchsorted(starts, words.bounds)
    for shingle_set in np.split(shingles, offsets[1:-1]):
        shingle_set.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature per set, holding its minimum under each permutation. Empty sets get zeros."""
    hashes = (shingles >> 32).astype(np.uint32) | 1
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    factors = mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | 1
    signatures = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint32)
    signatures[is_nonempty] = np.array(
        [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
    ).T
    return signatures


def band_keys(samples: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of ``band_rows`` MinHash values to an LSH key. Different bands get different keys."""
    bands = _hash_with_position(samples)[
        :, : NUM_PERMUTATIONS // band_rows * band_rows
    ].reshape(len(samples), -1, band_rows)
    return np.bitwise_xor.reduce(bands, axis=2).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return the odd sketch (parity bitmap) of each MinHash signature, packed into 64-bit words."""
    bits = (_hash_with_position(samples) % SKETCH_BITS).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(samples))[:, None]
    parities = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parities).view(np.int64).reshape(len(samples), -1)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each sketch in ``others``."""
    return np.bitwise_count((sketch ^ others).view(np.uint64)).sum(axis=-1)


def _hash_with_position(samples: np.ndarray) -> np.ndarray:
    """Hash each MinHash value together with its position in the signature."""
    return mix64(samples + (np.arange(NUM_PERMUTATIONS) << 32))

"""Stores one shard of an n-gram model as a trie of Elias-Fano sequences (Pibiri and Venturini, 2017).

Keys are 2-D arrays with one column per n-gram and one row per word position, so word ids can be of any size.
N-grams are stored in reverse order, so a path from the root walks backwards through the context.
Each level stores monotone child pointers for the previous level, its word ids as prefix sums, and a one-byte
quantisation code per node. Child lookup is a successor search for the word id plus the prefix sum at the start of
the sibling range.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillsight.llm import elias_fano
from tillsight.llm.arrays import sizes_to_offsets, run_offsets

_QUANTISATION_BINS = 256
_LEVEL_SCHEMA = pa.schema(
    {
        "pointers": pa.list_(pa.uint64()),
        "words": pa.list_(pa.uint64()),
        "codes": pa.list_(pa.uint8()),
        "values": pa.list_(pa.float64()),
    }
)


class Nodes(NamedTuple):
    """The sorted ``keys`` of one trie level, with optional ``values`` and the ``counts`` used to weight them."""

    keys: np.ndarray
    values: np.ndarray | None = None
    counts: np.ndarray | None = None


def key_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(keys.shape[1] + 1, bool)
    is_boundary[1:-1] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_boundary)


def sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the indices that sort all keys, and the group offsets in that order."""
    packed_keys = keys[0]
    for word_ids in keys[1:]:
        # Fall back to dense ranks, which preserve sort order, when the packed key would overflow int64.
        if _bit_width(packed_keys) + _bit_width(word_ids) > 63:
            packed_keys = np.unique(packed_keys, return_inverse=True)[1]
        if _bit_width(packed_keys) + _bit_width(word_ids) > 63:
            word_ids = np.unique(word_ids, return_inverse=True)[1]
        packed_keys = packed_keys << _bit_width(word_ids) | word_ids
    order = np.argsort(packed_keys)
    offsets = run_offsets(packed_keys[order])
    return keys.take(order[offsets[:-1]], axis=1), order, offsets


def serialize(levels: Sequence[Nodes]) -> pa.Buffer:
    """Serialize the trie levels to an in-memory Arrow IPC file."""
    rows = []
    for keys, values, counts in levels:
        pointers = key_run_offsets(keys[:-1])
        word_ids = keys[-1]
        deltas = np.diff(word_ids, prepend=0)
        deltas[pointers[:-1]] = word_ids[pointers[:-1]] + 1
        quantised = ([], []) if values is None else _quantise(values, counts)
        fields = (
            elias_fano.encode(pointers),
            elias_fano.encode(sizes_to_offsets(deltas)),
            *quantised,
        )
        rows.append(dict(zip(_LEVEL_SCHEMA.names, fields)))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _LEVEL_SCHEMA) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, _LEVEL_SCHEMA))
    return sink.getvalue()


class NgramTrie:
    """A trie that is queried directly from its serialized buffer, without decompression."""

    def __init__(self, file: pa.Buffer) -> None:
        levels = pa.ipc.open_file(file).get_batch(0)
        self._levels = [
            _Level(*(field.values.to_numpy() for field in row))
            for row in zip(*levels.columns)
        ]

    def longest_matches(self, keys: np.ndarray, defaults: np.ndarray) -> np.ndarray:
        """Return the deepest stored value on each key's path, or its default. Keys must be sorted and full-length."""
        values = defaults.copy()
        active = np.arange(len(defaults))
        nodes = np.zeros(len(defaults), np.int64)
        for level, word_ids in zip(self._levels, keys):
            lookups = np.array([nodes, word_ids[active]])
            offsets = key_run_offsets(lookups)
            nodes = np.repeat(
                level.children(*lookups.take(offsets[:-1], axis=1)), np.diff(offsets)
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if len(level.codes):
                values[active] = level.values[level.codes[nodes]]
        return values


class _Level:
    def __init__(
        self,
        pointers: np.ndarray,
        words: np.ndarray,
        codes: np.ndarray,
        values: np.ndarray,
    ) -> None:
        self._pointers = elias_fano.EliasFano(pointers)
        self._sums = elias_fano.EliasFano(words)
        self.codes, self.values = codes, values

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node index for each (parent, word) pair, or -1 if there is none."""
        offsets = run_offsets(parents)
        contexts = parents[offsets[:-1]]
        run_lengths = np.diff(offsets)
        base = self._sums[self._pointers[contexts]]
        end = self._pointers[contexts + 1]
        positions, is_equal = self._sums.successors(
            np.repeat(base, run_lengths) + words + 1
        )
        return np.where(
            is_equal & (positions <= np.repeat(end, run_lengths)), positions - 1, -1
        )


def _bit_width(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _quantise(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's equal-width bin and the bin means, weighted by count so errors cancel out over a text."""
    codes = np.rint(
        (values - values.min()) * (_QUANTISATION_BINS - 1) / (np.ptp(values) or 1)
    ).astype(np.uint8)
    return codes, np.bincount(codes, values * counts) / np.maximum(
        np.bincount(codes, counts), 1
    )

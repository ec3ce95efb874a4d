"""Counts document tokens within each partition, using a two-tier lookup of token counts per pre-token.

The first tier is a broadcast hash table of frequent pre-tokens. On a miss, the worker encodes the pre-token and
caches the result locally. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.llm.arrays import hash_strings, run_sums
from tillsight.llm.pretokens import CachingEncoder, read_tokenizer
from tillsight.llm.tasks import (
    iter_chunks,
    cache_per_worker,
    text_or_empty,
    with_text_metrics,
)

_SAMPLING_TASKS = 4


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    table_size: int = 2**17,
    sample_size: int = 10_000,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each untruncated text, excluding tokens the tokenizer would add.

    The broadcast table holds up to ``table_size`` of the most frequent pre-tokens in a sample of about ``sample_size``
    documents. These settings only affect which tier serves a lookup, never the resulting counts.

    Null or empty text has zero tokens. Special token strings follow the tokenizer library's behavior: one token for a
    ``.json`` file, plain text for a ``.model`` file. Each row is counted independently, regardless of its id.
    """
    tokenizer_spec = read_tokenizer(tokenizer_path)
    slots = TokenCountTable.slots_for(
        *frequent_pretokens(documents, tokenizer_spec, table_size, sample_size)
    )
    get_table = cache_per_worker(documents.sparkSession, TokenCountTable, *slots)
    get_encoder = cache_per_worker(
        documents.sparkSession, CachingEncoder, tokenizer_spec
    )

    def compute_counts(texts: pa.Array) -> dict:
        pretokens, offsets = get_encoder().split(texts)
        lengths = get_table().lengths(hash_strings(pretokens.dictionary))
        miss_indices = np.flatnonzero(lengths == 0)
        _, lengths[miss_indices] = get_encoder().encode(
            pretokens.dictionary.take(miss_indices)
        )
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": run_sums(lengths[pretokens.indices.to_numpy()], offsets),
        }

    return with_text_metrics(documents, compute_counts, "n_bytes long, n_tokens long")


def frequent_pretokens(
    documents: DataFrame, tokenizer_spec: str | bytes, limit: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and token counts of up to ``limit`` frequent pre-tokens. Each task emits at most that many."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, frequencies = CachingEncoder(tokenizer_spec), Counter()
        for chunk in iter_chunks(batches):
            pretokens, _ = encoder.split(chunk["text"])
            unique_pretokens = pretokens.dictionary.to_numpy(zero_copy_only=False)
            frequencies.update(
                dict(
                    zip(
                        unique_pretokens,
                        np.bincount(pretokens.indices.to_numpy()).tolist(),
                    )
                )
            )
            if len(frequencies) > 4 * limit:
                frequencies = Counter(dict(frequencies.most_common(limit)))
        frequent = {
            pretoken: count
            for pretoken, count in frequencies.most_common(limit)
            if count > 1
        }
        unique_pretokens = pa.array(frequent.keys(), pa.large_binary())
        columns = (
            hash_strings(unique_pretokens),
            encoder.encode(unique_pretokens)[1],
            np.array([*frequent.values()]),
        )
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns], ["key", "length", "count"]
        )

    texts_df = documents.select(text_or_empty().alias("text"))
    sample_df = texts_df.sample(
        min(1.0, sample_size / max(texts_df.count(), 1)), seed=0
    )
    candidates_df = sample_df.repartition(_SAMPLING_TASKS).mapInArrow(
        find_candidates, "key long, length long, count long"
    )
    totals = (
        candidates_df.toArrow()
        .group_by(["key", "length"])
        .aggregate([("count", "sum")])
    )
    top_pretokens = totals.sort_by([("count_sum", "descending")])[:limit]
    return (
        top_pretokens["key"].to_numpy().view(np.uint64),
        top_pretokens["length"].to_numpy(),
    )


class TokenCountTable:
    """An open-addressing hash table mapping a pre-token's 64-bit hash to its token count; 0 marks an empty slot."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        self._keys, self._lengths = keys, lengths

    @staticmethod
    def slots_for(
        keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the table's arrays from distinct keys at a load factor of about 0.5, skipping keys with no tokens."""
        keys = keys[lengths > 0]
        lengths = lengths[lengths > 0]
        size = 2 * len(keys) + 1
        slot_keys = np.zeros(size, np.uint64)
        slot_lengths = np.zeros(size, np.min_scalar_type(lengths.max(initial=0)))
        pending, slots = np.arange(len(keys)), keys % size
        while len(pending):
            is_empty = slot_lengths[slots] == 0
            slot_keys[slots[is_empty]] = keys[pending[is_empty]]
            is_inserted = slot_keys[slots] == keys[pending]
            slot_lengths[slots[is_inserted]] = lengths[pending[is_inserted]]
            pending = pending[~is_inserted]
            slots = (slots[~is_inserted] + 1) % size
        return slot_keys, slot_lengths

    def lengths(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 if the key is not in the table."""
        result = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = keys % len(self._keys)
        while len(pending):
            is_match = self._keys[slots] == keys[pending]
            result[pending[is_match]] = self._lengths[slots[is_match]]
            is_collision = ~is_match & (self._lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._keys)
        return result

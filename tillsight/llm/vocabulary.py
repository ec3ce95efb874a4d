"""Corpus word counts and the smoothed n-gram probabilities derived from them.

Words are counted in Spark and assigned ids by frequency rank. The most frequent words' ids are broadcast, and the
rest stay in a DataFrame. Words with equal counts have consecutive ids, so any task can look up the count of any id.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillsight.llm.arrays import sizes_to_offsets, hash_strings, run_offsets, run_sums
from tillsight.llm.ngram_trie import Nodes, key_run_offsets
from tillsight.llm.tasks import iter_chunks, cache_per_worker
from tillsight.llm.words import Words
from tillsight.runtime.sizes import limit_arrow_batch_size
from tillsight.runtime.workspace import stage

# END is the end-of-text token and doubles as the start-of-text context. UNSEEN is the out-of-vocabulary token.
END, UNSEEN, FIRST_WORD = range(3)
# Block size for counting and routing text.
BLOCK_BYTES = 4 * 1024 * 1024

# A context seen n times backs off to a shorter one with weight _PRIOR_STRENGTH * (1 + n) ** _PRIOR_GROWTH.
_PRIOR_STRENGTH, _PRIOR_GROWTH = 4.0, 0.8
# monotonically_increasing_id stores the row index in this many low bits, with the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class WordCounts:
    """The total token count, the per-worker vocabulary loader, and the hashes and ids of any words not broadcast."""

    tokens: int
    vocabulary: Callable[[], "Vocabulary"]
    rare_words: DataFrame | None


def count_words(texts: DataFrame, max_words: int) -> WordCounts:
    """Count words and end-of-text tokens, assign word ids, and broadcast at most ``max_words`` of them."""
    if max_words < 0:
        raise ValueError(f"A broadcast table holds 0 words or more, not {max_words}.")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, limit=BLOCK_BYTES):
            words = Words.lower_cased(block["text"])
            yield pa.record_batch(
                [hash_strings(words.distinct).view(np.int64), np.bincount(words.ids)],
                ["word", "count"],
            )

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_partition, "word long, count long")
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    count_histogram = (
        word_counts.groupBy("count")
        .agg(count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts, words_per_count = (column.to_numpy() for column in count_histogram.columns)
    is_rare = np.cumsum(words_per_count) > max_words
    is_frequent = col("count") > int(counts[is_rare].max(initial=0))
    frequent_words = (
        word_counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )

    counts = np.append([texts.count(), 0], counts)
    words_per_count = np.append([1, 1], words_per_count)
    vocabulary = cache_per_worker(
        texts.sparkSession,
        Vocabulary,
        frequent_words["word"].to_numpy(),
        counts,
        words_per_count,
    )
    rare_words = (
        _assign_word_ids(
            word_counts.filter(~is_frequent), FIRST_WORD + len(frequent_words)
        )
        if is_rare.any()
        else None
    )
    return WordCounts(int(counts @ words_per_count), vocabulary, rare_words)


class Vocabulary:
    """Encodes texts as word ids and converts n-gram counts to log-probability scores.

    Unigrams, including the out-of-vocabulary token, use add-0.5 smoothing. Each longer context is smoothed
    towards the next shorter one: P(w | context) = (count + prior * P(w | shorter)) / (context count + prior).
    """

    def __init__(
        self, word_hashes: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Build from the broadcast word hashes in id order. ``counts`` and ``sizes`` run-length encode all counts."""
        order = np.argsort(word_hashes)
        self._hashes = np.append(word_hashes[order], np.iinfo(np.int64).max)
        self._ids = np.append(order + FIRST_WORD, UNSEEN)
        self._run_counts = counts.astype(float)
        self._run_ends = np.cumsum(sizes)
        is_broadcast = self._run_ends <= FIRST_WORD + len(word_hashes)
        self._first_counts = np.repeat(
            self._run_counts[is_broadcast], sizes[is_broadcast]
        )
        self._has_all_words = is_broadcast.all()
        self._weight = counts @ sizes + 0.5 * (sizes.sum() - (counts[END] == 0))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids, with END after each text, and the distinct hashes to look up in the rare-word table.

        Those hashes get placeholder ids: -1 for the first, -2 for the second, and so on.
        """
        words = Words.lower_cased(texts)
        word_hashes = hash_strings(words.distinct).view(np.int64)
        indices = np.searchsorted(self._hashes, word_hashes)
        ids = np.where(self._hashes[indices] == word_hashes, self._ids[indices], UNSEEN)
        missing = np.flatnonzero((ids == UNSEEN) & ~self._has_all_words)
        ids[missing] = ~np.arange(len(missing))
        return np.insert(ids[words.ids], words.bounds[1:], END), word_hashes[missing]

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id in the training corpus."""
        counts = self._first_counts.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= len(self._first_counts))
        counts[rare_indices] = self._run_counts[
            np.searchsorted(self._run_ends, ids[rare_indices], "right")
        ]
        return counts

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability of each id."""
        return (self.counts(ids) + 0.5) / self._weight

    def unseen_pair_scores(self, keys: np.ndarray) -> np.ndarray:
        """Return the backoff score of each trigram, assuming its final bigram was never observed."""
        word, previous, _ = keys
        return np.log10(self._after_word(previous, word, 0))

    def trie_levels(self, keys: np.ndarray, counts: np.ndarray) -> list[Nodes]:
        """Build trie levels from sorted trigrams. All trigrams sharing a final bigram must be passed together.

        A token's score omits the normalising factor of its own two-word context and includes that of the next token
        (Heafield et al., 2012). The sum over a text is unchanged, and each score then needs only one shard.
        """
        offsets = key_run_offsets(keys[:2])
        bigrams = keys[:2].take(offsets[:-1], axis=1)
        bigram_counts = run_sums(counts, offsets)
        run_lengths = np.diff(offsets)
        word, previous = bigrams
        bigram_probs = self._after_word(previous, word, bigram_counts)
        prior = self._pair_prior(previous, word)
        backoff = np.where(word == END, 1, prior / (bigram_counts + prior))

        _, previous, first_word = keys
        scaled_counts = np.where(
            previous == END, 0, counts / self._pair_prior(first_word, previous)
        )
        return [
            Nodes(bigrams[:1, run_offsets(word)[:-1]]),
            Nodes(bigrams, np.log10(bigram_probs * backoff), bigram_counts),
            Nodes(
                keys,
                np.log10(
                    (np.repeat(bigram_probs, run_lengths) + scaled_counts)
                    * np.repeat(backoff, run_lengths)
                ),
                counts,
            ),
        ]

    def _after_word(
        self, previous: np.ndarray, word: np.ndarray, bigram_counts: np.ndarray | int
    ) -> np.ndarray:
        context_counts = self.counts(previous)
        prior = _prior_weight(context_counts)
        return (bigram_counts + prior * self.unigrams(word)) / (context_counts + prior)

    def _pair_prior(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the prior weight from the bigram's expected count under independence, which any shard can compute."""
        return _prior_weight(self.counts(first) * self.unigrams(second))


def trigram_keys(ids: np.ndarray) -> np.ndarray:
    """Return each token's trigram key: its id and the two preceding ids, padded with END at the start of a text."""
    previous = np.roll(ids, 1)
    return np.array([ids, previous, np.where(previous == END, END, np.roll(ids, 2))])


def _assign_word_ids(word_counts: DataFrame, first_id: int) -> DataFrame:
    """Assign each ``word`` a sequential ``id`` by descending count, then hash. Only partition sizes are collected."""
    sorted_words = word_counts.orderBy(desc("count"), "word")
    indexed_words = stage(
        sorted_words.select("word", monotonically_increasing_id().alias("place"))
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    row_index = col("place") % 2**_ROW_BITS
    partition_sizes = (
        indexed_words.groupBy(partition_id.alias("part")).count().toArrow()
    )
    offsets = first_id + sizes_to_offsets(
        np.bincount(partition_sizes["part"], partition_sizes["count"])
    )
    return indexed_words.select(
        "word", (get(lit(offsets.tolist()), partition_id) + row_index).alias("id")
    )


def _prior_weight(context_counts: np.ndarray) -> np.ndarray:
    return _PRIOR_STRENGTH * (1 + context_counts) ** _PRIOR_GROWTH

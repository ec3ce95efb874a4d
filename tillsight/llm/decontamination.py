"""Detect benchmark contamination in documents to keep evaluation data out of the training set.

Documents are matched against Wu-Manber tables built from the benchmark, so the search needs no corpus shuffle.
Tasks write the benchmark items to the shared folder, and each worker builds its own tables from those files.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    sha2,
    struct,
    unhex,
)

from tillsight.llm.arrays import lists, concat_ranges, run_offsets, flatten_list_array
from tillsight.llm.shared_files import (
    create_empty_folder,
    map_file,
    write_file_atomically,
)
from tillsight.llm.tasks import (
    chunk_ranges,
    cache_per_worker,
    scratch_name,
    text_or_empty,
    with_text_metrics,
)
from tillsight.llm.words import NOT_PUNCTUATION, Words
from tillsight.llm.wu_manber import WuManber
from tillsight.operators.sieve import split_by_bloom_filter
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.sizes import limit_arrow_batch_size
from tillsight.runtime.workspace import stage, staging_folder

_ITEMS_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.string()})
_HIT_COLUMN_TYPES = {
    "hit_starts": "array<long>",
    "hit_stops": "array<long>",
    "item_ids": "array<string>",
}
_CONTAMINATION_SCHEMA = ", ".join(
    ["n_words long", "n_hit long", *map(" ".join, _HIT_COLUMN_TYPES.items())]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    pass_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Add columns describing each full text's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each item is matched by its
    n-grams of ``window`` words, or in full if it is shorter. ``n_hit`` counts how many of a text's ``n_words`` are
    covered by a match. ``hit_starts`` and ``hit_stops`` give the matched spans as zero-based, half-open word ranges.
    ``item_ids`` lists the matched items, sorted as strings. A text is ``contaminated`` if it has hits and they cover
    at least ``min_hit_percent`` percent of its words.

    About ``pass_bytes`` of items are loaded at a time. A larger benchmark takes more passes, which does not affect
    the result. Each extra pass rescans the texts and writes only its hits.

    A null document or item text has no words. Items with a null id produce hits but are omitted from ``item_ids``,
    and duplicate item ids are listed once. Each row is searched independently, regardless of its id.
    """
    if window < 1:
        raise ValueError(f"A window holds at least one word, not {window}.")
    file_batches = _batch_benchmark_files(benchmark, pass_bytes)
    final_files = next(file_batches, [])
    hits = [stage(_hits_by_text(documents, files, window)) for files in file_batches]
    result = _search_documents(
        _join_hits(documents, hits) if hits else _with_empty_hits(documents),
        final_files,
        window,
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    distinct_item_ids = array_sort(array_distinct(array_compact("item_ids")))
    return result.withColumns(
        {"item_ids": distinct_item_ids, "contaminated": is_contaminated}
    )


class BenchmarkIndex:
    """N-gram index of benchmark items, with one matcher per pattern length so short patterns do not limit all shifts."""

    def __init__(self, files: list[str], window: int) -> None:
        batches = [
            pa.ipc.read_record_batch(map_file(file), _ITEMS_SCHEMA) for file in files
        ]
        self.item_ids, texts = (
            column.combine_chunks()
            for column in pa.Table.from_batches(batches, _ITEMS_SCHEMA).columns
        )
        words = Words.lower_cased(texts, NOT_PUNCTUATION)
        self._spellings = words.distinct
        self._searches = []
        lengths = np.minimum(words.counts, window)[words.owners]
        for length in np.unique(lengths):
            starts = np.flatnonzero((lengths == length) & (words.remaining >= length))
            ngram_ids = words.window_numbers(starts, length)
            starts = starts[np.argsort(ngram_ids, kind="stable")]
            offsets = run_offsets(np.sort(ngram_ids))
            patterns = np.lib.stride_tricks.sliding_window_view(
                words.ids.astype(np.int32), length
            )[starts[offsets[:-1]]]
            self._searches.append((WuManber(patterns), words.owners[starts], offsets))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a per-word hit mask, and the text and item indices of each distinct matching pair."""
        word_ids = (
            pc.index_in(words.distinct, self._spellings)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        is_hit = np.zeros(len(word_ids), bool)
        pairs = [np.zeros(0, np.int64)]
        for matcher, items, item_offsets in self._searches:
            starts, patterns = matcher.search(word_ids)
            in_one_text = words.remaining[starts] >= matcher.length
            starts = starts[in_one_text]
            patterns = patterns[in_one_text]
            for step in range(matcher.length):
                is_hit[starts + step] = True
            text_indices, patterns = np.divmod(
                np.unique(words.owners[starts] * len(items) + patterns), len(items)
            )
            item_counts = np.diff(item_offsets)[patterns]
            pairs.append(
                np.repeat(text_indices, item_counts) * len(self.item_ids)
                + items[concat_ranges(item_offsets[patterns], item_counts)]
            )
        return is_hit, *np.divmod(
            np.unique(np.concatenate(pairs)), max(len(self.item_ids), 1)
        )


def _batch_benchmark_files(benchmark: DataFrame, max_bytes: int) -> Iterator[list[str]]:
    """Write the items to files and return the paths in batches of at most ``max_bytes`` or one oversized item.

    Only file paths and sizes are collected to the driver.
    """
    spark = benchmark.sparkSession
    folder = create_empty_folder(spark, staging_folder(spark))

    def write_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + 16
            for rows in chunk_ranges(sizes, max_bytes):
                file = f"{folder}/items-{uuid.uuid4().hex}"
                write_file_atomically(file, batch[rows].cast(_ITEMS_SCHEMA).serialize())
                yield pa.record_batch(
                    {"file": [file], "size": [int(sizes[rows].sum())]}
                )

    limit_arrow_batch_size(spark)
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    manifest = items.mapInArrow(write_items, "file string, size long").collect()
    files = [row.file for row in manifest]
    sizes = np.array([row.size for row in manifest], np.int64)
    return (files[chunk] for chunk in chunk_ranges(sizes, max_bytes))


def _search_documents(documents: DataFrame, files: list[str], window: int) -> DataFrame:
    """Search the documents for the items in ``files`` and merge the matches into the existing hit columns."""
    index = cache_per_worker(documents.sparkSession, BenchmarkIndex, files, window)
    return with_text_metrics(
        documents, partial(_search, index), _CONTAMINATION_SCHEMA, *_HIT_COLUMN_TYPES
    )


def _hits_by_text(documents: DataFrame, files: list[str], window: int) -> DataFrame:
    """Return the ``digest`` and ``hits`` of each matching text, deduplicated by digest."""
    matched = _search_documents(
        _with_empty_hits(documents.select("text")), files, window
    ).filter("n_hit > 0")
    return matched.select(
        _text_digest().alias("digest"), struct(*_HIT_COLUMN_TYPES).alias("hits")
    ).dropDuplicates(["digest"])


def _join_hits(documents: DataFrame, hits: list[DataFrame]) -> DataFrame:
    """Join hits from earlier passes onto the documents. Rows ruled out by a Bloom filter bypass the join."""
    join_key = scratch_name("digest")
    by_text = (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(collect_list("hits"))
        .toDF(join_key, "hits")
    )
    merged = stage(
        by_text.select(
            join_key,
            *(flatten(f"hits.{name}").alias(name) for name in _HIT_COLUMN_TYPES),
        )
    )
    candidates, unmatched = split_by_bloom_filter(
        documents.drop(*_HIT_COLUMN_TYPES), _text_digest(), merged.select(join_key)
    )
    joined = skew_aware_left_join(
        candidates.withColumn(join_key, _text_digest()),
        merged,
        join_key,
        struct("*").cast("string"),
    )
    joined = joined.drop(join_key).withColumns(
        {name: coalesce(name, array()) for name in _HIT_COLUMN_TYPES}
    )
    return joined.union(_with_empty_hits(unmatched))


def _with_empty_hits(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: array().cast(data_type) for name, data_type in _HIT_COLUMN_TYPES.items()}
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _search(
    index: Callable[[], BenchmarkIndex],
    texts: pa.Array,
    hit_starts: pa.Array,
    hit_stops: pa.Array,
    item_ids: pa.Array,
) -> dict:
    """Search a batch of texts and merge the hits with those from previous passes."""
    words = Words.lower_cased(texts, NOT_PUNCTUATION)
    rows = np.arange(len(texts) + 1)
    is_hit, text_indices, item_indices = index().search(words)

    (prev_starts, prev_offsets), (prev_stops, _) = flatten_list_array(
        hit_starts
    ), flatten_list_array(hit_stops)
    word_offsets = np.repeat(words.bounds[:-1], np.diff(prev_offsets))
    is_hit[concat_ranges(word_offsets + prev_starts, prev_stops - prev_starts)] = True
    span_starts = np.flatnonzero(is_hit & ~words.previous(is_hit, False))
    span_ends = np.flatnonzero(is_hit & ~(np.roll(is_hit, -1) & (words.remaining > 1)))
    text_starts = words.bounds[words.owners[span_starts]]
    span_offsets = np.searchsorted(span_starts, words.bounds)

    text_indices = np.concatenate(
        [np.repeat(rows[:-1], item_ids.value_lengths().to_numpy()), text_indices]
    )
    merged_item_ids = pa.concat_arrays(
        [item_ids.flatten().cast(pa.string()), index().item_ids.take(item_indices)]
    )
    order = np.argsort(text_indices)
    return {
        "n_words": words.counts,
        "n_hit": words.totals(is_hit),
        "hit_starts": lists(span_starts - text_starts, span_offsets),
        "hit_stops": lists(span_ends + 1 - text_starts, span_offsets),
        "item_ids": lists(
            merged_item_ids.take(order), np.searchsorted(text_indices[order], rows)
        ),
    }

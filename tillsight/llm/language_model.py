"""A trigram language model that is built and queried in shards, so it never has to fit on one machine.

Trigrams are hash-partitioned by their last two words. Each shard is an Elias-Fano trie file in the shared folder.
For scoring, trigrams are shuffled to the tasks that memory-map those files, and only per-text sums are returned.
A small model, such as one of a reference corpus, is instead memory-mapped by every worker to avoid that shuffle.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, least, lit, struct, when
from pyspark.sql.types import StructType

from tillsight.llm import ngram_trie
from tillsight.llm.arrays import sizes_to_offsets, lists, mix64, run_offsets, run_sums
from tillsight.llm.parcels import PAYLOAD_SCHEMA, pack, unpack
from tillsight.llm.shared_files import (
    create_empty_folder,
    map_file,
    write_file_atomically,
)
from tillsight.llm.tasks import cache_per_worker, text_or_empty
from tillsight.llm.token_blocks import read_ids, stage_blocks
from tillsight.llm.vocabulary import (
    END,
    Vocabulary,
    WordCounts,
    count_words,
    trigram_keys,
)
from tillsight.runtime.workspace import (
    new_folder_path,
    release_shuffles,
    stage,
    staging,
)

# Scores are summed as integer multiples of this unit, so the result does not depend on summation order.
_SCORE_UNIT = 2.0**-24
# A shard is hot if a block's trigram count for it exceeds both this multiple of the per-shard mean and this minimum.
_CROWDED_FACTOR, _CROWDED_MINIMUM = 4, 256
_KEY_BATCH_SIZE = 300_000
_TRIGRAMS_SCHEMA = f"shard long, crowded boolean, {PAYLOAD_SCHEMA}"
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: word counts, the shard folder and each shard's file size (0 for a shard with no trigrams)."""

    words: WordCounts
    folder: str
    file_bytes: np.ndarray


def fit_language_model(
    documents: DataFrame,
    path: str | None = None,
    max_words: int = 1_000_000,
    shard_tokens: int = 1_000_000,
    min_shards: int = 16,
) -> LanguageModel:
    """Count every word and trigram in the full texts, and write the tries to a new folder.

    One shard is created per ``shard_tokens`` tokens. N-grams are kept for the entire vocabulary. Up to ``max_words``
    word ids are broadcast and the rest are joined, which affects speed and memory but not scores. Null text is treated
    as empty, and duplicate rows are each counted. A model fitted on no documents gives every token probability 1.
    """
    spark = documents.sparkSession
    texts = documents.select(text_or_empty().alias("text"))
    folder = create_empty_folder(
        spark, path or new_folder_path(spark, "language-model")
    )
    word_counts = count_words(texts, max_words)
    vocabulary = word_counts.vocabulary
    shard_count = max(min_shards, math.ceil(word_counts.tokens / shard_tokens))

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        content = ngram_trie.serialize(
            vocabulary().trie_levels(*_sum_by_trigram(batches))
        )
        write_file_atomically(_trie_path(folder, shard), content)
        yield pa.record_batch({"shard": [shard], "bytes": [content.size]})

    with staging(spark):
        partial_counts = _count_trigrams(
            *stage_blocks(texts, word_counts), shard_count, shard_tokens
        )
        manifest = stage(
            partial_counts.groupBy("shard").applyInArrow(
                build_shard, "shard long, bytes long"
            )
        ).toArrow()
    release_shuffles(spark)
    return LanguageModel(
        word_counts,
        folder,
        np.bincount(manifest["shard"], manifest["bytes"], shard_count).astype(
            np.uint32
        ),
    )


def score_texts(
    documents: DataFrame, model: LanguageModel, mapped_bytes: int = 256 * 1024 * 1024
) -> DataFrame:
    """Add the log10 probability of each row's full text and drop the ``text`` column.

    ``score`` uses the trigram model and ``base_score`` only its unigrams. ``n_known`` of the ``n_tokens`` were seen in
    training. A null or empty text has only the end token. Each row is scored independently, regardless of its id.

    A model whose files total less than ``mapped_bytes`` is memory-mapped by every worker. For a larger model, the
    trigrams are shuffled by shard. Both strategies produce bit-identical scores.
    """
    passthrough = struct("*").dropFields("text")
    texts = documents.drop(*_RESULT_COLUMNS).select(
        passthrough.alias("rows"), text_or_empty().alias("text")
    )
    blocks, id_folder = stage_blocks(texts, model.words)
    if model.file_bytes.sum() < mapped_bytes:
        scored = _score_blocks(
            blocks,
            id_folder,
            model,
            scores=_make_mmap_scorer(blocks.sparkSession, model),
        )
    else:
        scored = _score_blocks(blocks, id_folder, model).join(
            _trigram_scores(blocks, id_folder, model), "block"
        )
    return scored.select(
        explode(arrays_zip("rows", "sizes", "known", "bases", "scores"))
    ).select(
        "col.rows.*",
        col("col.sizes").alias("n_tokens"),
        col("col.known").alias("n_known"),
        col("col.bases").alias("base_score"),
        # Clamp to 0, since quantization can push a probability close to 1 slightly above it.
        least("col.scores", lit(0.0)).alias("score"),
    )


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/trie-{shard:08d}.arrow"


def _open_trie(folder: str, shard: int) -> ngram_trie.NgramTrie:
    return ngram_trie.NgramTrie(map_file(_trie_path(folder, shard)))


def _open_tries(folder: str, shards: list[int]) -> dict[int, ngram_trie.NgramTrie]:
    return {shard: _open_trie(folder, shard) for shard in shards}


def _score_trigram_keys(
    keys: np.ndarray, trie: ngram_trie.NgramTrie | None, vocabulary: Vocabulary
) -> np.ndarray:
    """Score the trigrams of one shard, in integer multiples of ``_SCORE_UNIT``."""
    distinct_keys, order, offsets = ngram_trie.sort_and_group_keys(keys)
    backoff_scores = vocabulary.unseen_pair_scores(distinct_keys)
    scores = (
        trie.longest_matches(distinct_keys, backoff_scores) if trie else backoff_scores
    )
    scaled_scores = np.empty(len(order), np.int64)
    scaled_scores[order] = np.repeat(np.rint(scores / _SCORE_UNIT), np.diff(offsets))
    return scaled_scores


def _count_trigrams(
    blocks: DataFrame, id_folder: str, shard_count: int, shard_tokens: int
) -> DataFrame:
    """Return packed partial trigram counts, with salted pre-aggregation for shards skewed by frequent bigrams."""

    def read_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (trigram_keys(ids) for _, ids in read_ids(batches, id_folder))

    def measure_hot_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys in read_block_keys(batches):
            shards, is_hot = _assign_shards(keys, shard_count)
            hot_shards, loads = np.unique(shards[is_hot], return_counts=True)
            yield pa.record_batch({"shard": hot_shards.astype(np.int64), "load": loads})

    loads = (
        blocks.mapInArrow(measure_hot_shards, "shard long, load long")
        .groupBy("shard")
        .agg(F.sum("load").alias("load"))
    )
    skewed_shards = (
        loads.filter(col("load") > shard_tokens).toArrow()["shard"].to_numpy()
    )

    def count_per_block(
        select_skewed: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys in read_block_keys(batches):
            salt = int(mix64(keys[0]).sum() % math.isqrt(shard_count))
            if len(skewed_shards):
                keys = keys.compress(
                    np.isin(_assign_shards(keys, shard_count)[0], skewed_shards)
                    == select_skewed,
                    axis=1,
                )
            keys, _, offsets = ngram_trie.sort_and_group_keys(keys)
            yield _pack_by_shard(salt, keys, np.diff(offsets), shard_count)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_by_shard(0, *_sum_by_trigram(batches), shard_count)

    direct, salted = (
        blocks.mapInArrow(partial(count_per_block, select_skewed), _TRIGRAMS_SCHEMA)
        for select_skewed in (False, True)
    )
    return (
        direct.union(
            salted.groupBy("shard", "block").applyInArrow(
                merge_counts, _TRIGRAMS_SCHEMA
            )
        )
        if len(skewed_shards)
        else direct
    )


def _assign_shards(keys: np.ndarray, shard_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's shard, hashed from its last two words, and whether a frequent bigram makes it hot."""
    word, previous, _ = keys
    # Pairs of large ids may collide, which is harmless: they just share a shard.
    shards = (mix64(word << 21 ^ previous) % shard_count).astype(
        np.min_scalar_type(shard_count)
    )
    hot_threshold = max(_CROWDED_FACTOR * len(shards) / shard_count, _CROWDED_MINIMUM)
    return shards, (np.bincount(shards) > hot_threshold)[shards]


def _pack_by_shard(
    block: int, keys: np.ndarray, values: np.ndarray, shard_count: int
) -> pa.RecordBatch:
    """Pack trigrams and their values into one payload per shard, preserving input order within each shard."""
    shards, is_hot = _assign_shards(keys, shard_count)
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    first_indices = order[offsets[:-1]]
    payloads = pack(
        np.full(len(first_indices), block),
        [*keys.take(order, axis=1), values[order]],
        offsets,
    )
    return pa.record_batch(
        {
            "shard": shards[first_indices].astype(np.int64),
            "crowded": is_hot[first_indices],
            **payloads,
        }
    )


def _sum_by_trigram(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the payloads and return the sorted distinct trigrams with their total counts."""
    keys = np.zeros((3, 0), np.int64)
    counts = np.zeros(0, np.int64)
    for _, columns in unpack(batches, _KEY_BATCH_SIZE):
        keys, order, offsets = ngram_trie.sort_and_group_keys(
            np.hstack([keys, columns[:-1]])
        )
        counts = run_sums(np.append(counts, columns[-1])[order], offsets)
    return keys, counts


def _score_blocks(
    blocks: DataFrame,
    id_folder: str,
    model: LanguageModel,
    **scorers: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per ``block``, with arrays of its documents' rows, unigram metrics and ``scorers`` outputs."""
    vocabulary = model.words.vocabulary

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (block, ids) in enumerate(read_ids([batch], id_folder)):
                offsets = np.append(0, np.flatnonzero(ids == END) + 1)
                per_document = {
                    "sizes": np.diff(offsets),
                    "known": run_sums(vocabulary().counts(ids) > 0, offsets),
                    "bases": np.add.reduceat(
                        np.log10(vocabulary().unigrams(ids)), offsets[:-1]
                    ),
                    **{name: scorer(ids) for name, scorer in scorers.items()},
                }
                list_columns = {
                    name: lists(values, [0, len(values)])
                    for name, values in per_document.items()
                }
                yield pa.record_batch(
                    {
                        "block": [block],
                        **list_columns,
                        "rows": batch["rows"].take([row_index]),
                    }
                )

    score_fields = ", ".join(f"{name} array<double>" for name in ("bases", *scorers))
    schema = StructType.fromDDL(
        f"block long, sizes array<long>, known array<long>, {score_fields}"
    )
    return blocks.mapInArrow(compute_metrics, schema.add(blocks.schema["rows"]))


def _make_mmap_scorer(
    spark: SparkSession, model: LanguageModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that scores a block's documents from its token ids, memory-mapping tries once per worker."""
    vocabulary = model.words.vocabulary
    shard_count = len(model.file_bytes)
    tries = cache_per_worker(
        spark, _open_tries, model.folder, np.flatnonzero(model.file_bytes).tolist()
    )

    def score_block(ids: np.ndarray) -> np.ndarray:
        keys = trigram_keys(ids)
        shards, _ = _assign_shards(keys, shard_count)
        order = np.argsort(shards, kind="stable")
        scaled_scores = np.empty(len(ids), np.int64)
        for start, stop in pairwise(run_offsets(shards[order])):
            indices = order[start:stop]
            scaled_scores[indices] = _score_trigram_keys(
                keys.take(indices, axis=1),
                tries().get(shards[indices[0]]),
                vocabulary(),
            )
        return (
            np.bincount(sizes_to_offsets(ids == END)[:-1], scaled_scores) * _SCORE_UNIT
        )

    return score_block


def _trigram_scores(
    blocks: DataFrame, id_folder: str, model: LanguageModel
) -> DataFrame:
    """Shuffle trigrams by shard for lookup, and return an array of document ``scores`` for each ``block``."""
    vocabulary = model.words.vocabulary
    folder = model.folder
    has_file = model.file_bytes > 0

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in read_ids(batches, id_folder):
            yield _pack_by_shard(
                block,
                trigram_keys(ids),
                sizes_to_offsets(ids == END)[:-1],
                len(has_file),
            )

    def score_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        trie = _open_trie(folder, shard) if has_file[shard] else None
        for block_ids, columns in unpack(batches, _KEY_BATCH_SIZE):
            scaled_scores = _score_trigram_keys(columns[:-1], trie, vocabulary())
            doc_indices = columns[-1]
            block_offsets = run_offsets(block_ids)
            doc_offsets = np.union1d(block_offsets, run_offsets(doc_indices))
            sums = [run_sums(scaled_scores, doc_offsets), doc_indices[doc_offsets[:-1]]]
            yield pa.record_batch(
                pack(
                    block_ids[block_offsets[:-1]],
                    sums,
                    np.searchsorted(doc_offsets, block_offsets),
                )
            )

    def merge_scores(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums, doc_indices = np.hstack(
            [columns for _, columns in unpack(batches, _KEY_BATCH_SIZE)]
        )
        yield pa.record_batch(
            {
                "block": [key[0].as_py()],
                "scores": [np.bincount(doc_indices, sums) * _SCORE_UNIT],
            }
        )

    # Any task can memory-map a shard's file, so lookups for hot shards are salted by block to spread the load.
    salt = when(col("crowded"), col("block"))
    lookups = (
        blocks.select("block", "ids")
        .mapInArrow(build_lookups, _TRIGRAMS_SCHEMA)
        .withColumn("turn", salt)
    )
    partial_scores = lookups.groupBy("shard", "turn").applyInArrow(
        score_shard, PAYLOAD_SCHEMA
    )
    return partial_scores.groupBy("block").applyInArrow(
        merge_scores, "block long, scores array<double>"
    )

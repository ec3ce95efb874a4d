"""Bin-packs tokenized documents into fixed-capacity training sequences, aiming for as few sequences as possible.

Spark builds a histogram of piece lengths, a packing plan is computed from it, and each piece is assigned a slot in
the plan by its global rank. Only the histogram is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    concat_ranges,
    run_sums,
)
from tillsight.llm.length_patterns import Plan, plan_sequences
from tillsight.llm.pretokens import TOKEN_ID_DTYPE, CachingEncoder, read_tokenizer
from tillsight.llm.tasks import iter_chunks, cache_per_worker, text_or_empty
from tillsight.operators.ordering import with_global_row_number
from tillsight.runtime.sizes import limit_arrow_batch_size
from tillsight.runtime.workspace import stage


def cut_pieces(
    documents: DataFrame,
    capacity: int,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Each row has ``doc_id``, a zero-based ``piece`` index, the piece's ``start`` offset in the document, its ``length``
    and its token ``ids`` as little-endian 32-bit integers. Only documents over the capacity are split, and only their
    first piece may be shorter than it. Null or empty text yields just the EOS token. Rows with null or duplicate ids
    are tokenized like any other.
    """
    if capacity < 1:
        raise ValueError(f"A sequence holds at least one token, not {capacity}.")
    limit_arrow_batch_size(documents.sparkSession)
    get_encoder = cache_per_worker(
        documents.sparkSession, CachingEncoder, read_tokenizer(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield _split_into_pieces(
                chunk["doc_id"],
                *_tokenize(get_encoder(), chunk["text"], eos_id),
                capacity,
            )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence; both start at 0 and leave no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Pieces of equal length are
    range-partitioned by a hash of their id, which avoids skew when most pieces have the same length.
    Other columns, such as the token ids, are excluded from that sort. Duplicate pieces each get their own slot, and
    empty input produces no sequences.
    """
    tiebreakers = xxhash64("doc_id", "piece").alias(
        "draw"
    ), monotonically_increasing_id().alias("row")
    staged = stage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("whole"), "length", *tiebreakers
        )
    )
    # The broadcast size is bounded by the capacity and the number of patterns, regardless of the number of pieces.
    runs = pieces.sparkSession.sparkContext.broadcast(
        _plan_to_runs(plan_sequences(_build_length_histogram(staged, capacity)))
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy() - 1
        run_index = np.searchsorted(runs.value[0], rank, "right") - 1
        first_rank, length, pieces_per_sequence, first_sequence_id, first_offset = (
            runs.value[:, run_index]
        )
        sequence_index, slot_index = np.divmod(rank - first_rank, pieces_per_sequence)
        sequence_id = first_sequence_id + sequence_index
        offset = first_offset + slot_index * length
        return pa.StructArray.from_arrays(
            [sequence_id, offset], ["sequence_id", "offset"]
        )

    ranked = with_global_row_number(
        staged.drop("whole"), ["length", "draw", "row"], "rank"
    )
    slots = ranked.select("row", assign_slots("rank").alias("place"))
    return staged.join(slots.hint("shuffle_hash"), "row").select("whole.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    encoder: CachingEncoder, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, each ending in ``eos_id``, and the token count per text."""
    pretokens, offsets = encoder.split(texts)
    dictionary_ids, dictionary_lengths = encoder.encode(pretokens.dictionary)
    indices = pretokens.indices.to_numpy()
    lengths = dictionary_lengths[indices]
    token_counts = run_sums(lengths, offsets)
    token_ids = dictionary_ids[
        concat_ranges(sizes_to_offsets(dictionary_lengths)[indices], lengths)
    ]
    return np.insert(token_ids, np.cumsum(token_counts), eos_id), token_counts + 1


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    stop = token_counts[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    length = np.minimum(stop, capacity)
    token_bytes = to_binary_array(
        token_ids, sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        stop - length,
        length,
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    counts = dict(
        pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _plan_to_runs(plan: Plan) -> np.ndarray:
    """Convert the plan to rank ranges: first rank, piece length, pieces per sequence, first sequence, first offset."""
    runs, sequence_id = [], 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, pieces_per_sequence in pattern:
            runs.append(
                (
                    length,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                    n_sequences * pieces_per_sequence,
                )
            )
            offset += length * pieces_per_sequence
        sequence_id += n_sequences
    *run_fields, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.stack([sizes_to_offsets(run_sizes)[:-1], *run_fields])

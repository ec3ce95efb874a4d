import math
from bisect import bisect_left, insort
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import create_df
from tillsight.llm.length_patterns import (
    fit_repeats,
    find_exact_fit_patterns,
    pack_residual,
    plan_sequences,
    round_repeats,
)
from tillsight.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from tillsight.llm.pretokens import read_tokenizer

RNG = np.random.default_rng(3)
LENGTHS = {
    "skewed": np.clip(RNG.lognormal(5, 0.8, 3000), 1, 512).astype(int),
    "tiny": RNG.integers(1, 9, 3000),
    "all over half": RNG.integers(257, 513, 300),
    "one length": np.full(1000, 171),
    "none": np.zeros(0, int),
}


def reference_best_fit(lengths: np.ndarray, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(plan: list) -> int:
    return sum(count for _, count in plan)


@pytest.mark.parametrize("name", LENGTHS)
def test_plan_packs_all_pieces_no_worse_than_best_fit(name):
    histogram = np.bincount(LENGTHS[name], minlength=513)
    plan = plan_sequences(histogram)
    packed_lengths = [
        length
        for pattern, count in plan
        for length, copies in pattern
        for _ in range(copies * count)
    ]
    assert sorted(packed_lengths) == sorted(LENGTHS[name])
    assert all(
        sum(length * copies for length, copies in pattern) <= 512 for pattern, _ in plan
    )
    assert (
        count_sequences(plan)
        <= reference_best_fit(LENGTHS[name], 512)
        == count_sequences(pack_residual(histogram))
    )


def test_fitted_patterns_beat_best_fit_when_greedy_is_suboptimal():
    histogram = np.bincount([40, 30, 30], minlength=101) * 10**10
    assert (
        count_sequences(plan_sequences(histogram))
        <= 10**10 + 1
        < 0.9 * count_sequences(pack_residual(histogram))
    )


def test_fitted_patterns_cover_most_of_large_histogram():
    histogram = (
        np.bincount(np.clip(RNG.lognormal(6.6, 0.7, 10**6), 1, 2048).astype(int)) * 1000
    )
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    assert (patterns.sum(axis=1) == 2048).all() and (repeats >= 0).all()
    assert (
        round_repeats(patterns, repeats, histogram, 0.5)[1].sum()
        < 0.15 * histogram.sum()
    )


def test_packed_sequences_preserve_document_token_ids(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" + " a" * 62),
        (2, "a" + " a" * 63),
        *[(n, generate_prose(n, n % 40)) for n in range(3, 200)],
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 0]
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, (start, stop) in enumerate(pairwise([0, *stops])):
            expected[doc_id, piece, start, tuple(ids[start:stop])] += 1

    packed_df = pack_pieces(cut_pieces(create_documents_df(spark, rows), 64), 64)
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    total_tokens = sum(len(piece[-1]) for piece in expected.elements())
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        max(map(len, sequences.values())) == 64
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= 1.01 * math.ceil(total_tokens / 64)


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        pack_pieces(
            create_df(
                spark, "doc_id long, piece int, length long", [(1, 0, 8), (2, 0, 9)]
            ),
            8,
        )

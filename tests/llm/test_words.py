"""Tests for the array helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lower_cased, split_words
from tillsight.llm.tasks import chunk_ranges, batch_by_size
from tillsight.llm.words import Words


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbÉ \t\n\v\x1c\xa0.")), st.integers(0, 2))
def test_splits_words_on_ascii_whitespace(texts, offset):
    words = Words.lower_cased(pa.array(texts, pa.string())[offset:])
    decoded = words.distinct.take(words.ids).to_pylist()
    actual = [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [split_words(lower_cased(text)) for text in texts[offset:]]


def test_chunks_respect_size_limit_unless_single_item_exceeds_it():
    assert list(chunk_ranges(np.array([4, 6, 0, 25, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batch_by_size(["ab", "c", "defg", "h"], len, 3)) == [
        ["ab", "c"],
        ["defg"],
        ["h"],
    ]

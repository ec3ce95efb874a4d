import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_cased,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan
from tillsight.llm import elias_fano
from tillsight.llm.language_model import fit_language_model, score_texts
from tillsight.llm.ngram_trie import NgramTrie, Nodes, serialize, sort_and_group_keys
from tillsight.llm.parcels import compress_columns, decompress_columns

END, UNSEEN = "end of text", "unseen word"


class ReferenceTrigramModel:
    """Token-by-token Python reference implementation of the smoothed trigram model."""

    def __init__(self, texts: list[str | None]) -> None:
        self.counts = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.grams, self.contexts = Counter(), Counter()
        for prev2, prev1, word in (
            trigram for text in texts for trigram in self.trigrams(text)
        ):
            self.grams.update([(prev1, word), (prev2, prev1, word)])
            self.contexts.update([(prev1,), (prev2, prev1)])

    def tokens(self, text: str | None) -> list[str]:
        return [*split_words(lower_cased(text)), END]

    def kind(self, word: str) -> str:
        return word if word == END or word in self.counts else UNSEEN

    def trigrams(self, text: str | None) -> list[tuple]:
        padded_tokens = [END, END, *map(self.kind, self.tokens(text))]
        return list(zip(padded_tokens, padded_tokens[1:], padded_tokens[2:]))

    def unigram(self, word: str) -> float:
        return (self.counts[word] + 0.5) / self.total

    def chance(self, prev2: str, prev1: str, word: str) -> float:
        probability = self.unigram(word)
        expected_count = self.contexts[prev2,] * self.unigram(prev1)
        for context, context_count in [
            ((prev1,), self.contexts[prev1,]),
            ((prev2, prev1), expected_count),
        ]:
            if len(context) == 1 or prev1 != END:
                prior = 4 * (1 + context_count) ** 0.8
                probability = (self.grams[*context, word] + prior * probability) / (
                    self.contexts[context] + prior
                )
        return probability

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        tokens = self.tokens(text)
        base_score = sum(math.log10(self.unigram(token)) for token in tokens)
        gain = sum(
            math.log10(self.chance(*trigram) / self.unigram(trigram[2]))
            for trigram in self.trigrams(text)
        )
        return (
            len(tokens),
            sum(token in self.counts for token in tokens),
            base_score,
            base_score + gain,
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 70) | st.integers(0, 2**45), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values = np.sort(values)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.array([*values, *(values + 1), *extra_targets])
    positions, is_equal = sequence.successors(targets)
    assert list(sequence[np.arange(len(values))]) == list(values)
    assert list(positions) == list(np.searchsorted(values, targets))
    assert list(is_equal) == list(np.isin(targets, values))


def test_trie_is_compact_and_returns_longest_match():
    rng = np.random.default_rng(2)
    trigrams, other_trigrams = (
        np.unique(rng.zipf(1.3, (50_000, 3)) % 2**21 @ [2**42, 2**21, 1])
        for _ in range(2)
    )
    bigrams = np.unique(trigrams >> 21)
    bigram_scores = -rng.uniform(0, 8, len(bigrams))
    trigram_scores = -rng.uniform(0, 8, len(trigrams))

    def unpack_ids(packed: np.ndarray, depth: int) -> np.ndarray:
        return np.array(
            [packed >> 21 * position & 2**21 - 1 for position in reversed(range(depth))]
        )

    scored_levels = Nodes(
        unpack_ids(bigrams, 2), bigram_scores, np.ones(len(bigrams))
    ), Nodes(unpack_ids(trigrams, 3), trigram_scores, np.ones(len(trigrams)))
    serialized = serialize(
        [Nodes(unpack_ids(np.unique(bigrams >> 21), 1)), *scored_levels]
    )
    lookup_keys = np.union1d(trigrams, other_trigrams)
    score_by_bigram = dict(zip(bigrams, bigram_scores))
    score_by_trigram = dict(zip(trigrams, trigram_scores))
    expected = [
        score_by_trigram.get(key, score_by_bigram.get(key >> 21, 1.0))
        for key in lookup_keys
    ]
    assert NgramTrie(serialized).longest_matches(
        unpack_ids(lookup_keys, 3), np.ones(len(lookup_keys))
    ) == pytest.approx(expected, abs=8 / 255)
    assert serialized.size < 4.5 * (len(trigrams) + len(bigrams))


@pytest.mark.parametrize("bits", [21, 32, 58])
def test_trie_distinguishes_ids_differing_only_in_high_bit(bits):
    lookup_keys = list(product([0, 1, 2**bits, 2**bits + 1], repeat=3))
    stored_keys = lookup_keys[::5]
    assert (
        list(zip(*sort_and_group_keys(np.array(lookup_keys[::-1] * 2).T)[0]))
        == lookup_keys
    )
    unigrams, bigrams, trigrams = (
        sort_and_group_keys(np.array(stored_keys).T[:depth])[0] for depth in (1, 2, 3)
    )
    trie = NgramTrie(
        serialize(
            [
                Nodes(unigrams),
                Nodes(bigrams),
                Nodes(trigrams, np.ones(len(stored_keys)), np.ones(len(stored_keys))),
            ]
        )
    )
    assert list(
        trie.longest_matches(np.array(lookup_keys).T, np.zeros(len(lookup_keys)))
    ) == [key in stored_keys for key in lookup_keys]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-129, 129), st.integers(-(2**62), 2**62)), min_size=1
    )
)
def test_column_compression_round_trips(rows):
    assert (
        list(zip(*decompress_columns(compress_columns(list(np.array(rows).T))))) == rows
    )


def test_probabilities_sum_to_one_in_every_context():
    model = ReferenceTrigramModel(["a b c a b d", "a b", "", "e b c a"])
    vocab = ["a", "b", "c", "d", "e", UNSEEN, END]
    assert [
        sum(model.chance(u, v, w) for w in vocab) for u in vocab for v in vocab
    ] == pytest.approx([1] * 49)


@pytest.mark.parametrize(
    ("max_words", "squeezed_from"), [(10**6, 1), (10**6, 10**6), (40, 300)]
)
def test_scores_match_reference(
    spark, as_if_large, tmp_path, monkeypatch, max_words, squeezed_from
):
    monkeypatch.setattr("tillsight.llm.parcels.MIN_SQUEEZED_ROWS", squeezed_from)
    # Simulate data skew: a single bigram accounts for a third of the bigrams in these texts.
    skewed_rows = [
        (n, " ".join(f"{word} of the" for word in generate_prose(n, 400).split()))
        for n in range(100, 160)
    ]
    train_rows = [
        *EDGE_CASE_ROWS,
        *skewed_rows[:50],
        *[(doc_id, generate_prose(doc_id % 30, 50)) for doc_id in range(60)],
    ]
    rows = [
        *train_rows,
        *skewed_rows[50:],
        (200, "Never seen never SEEN"),
        (201, generate_prose(777, 90)),
    ]
    model = fit_language_model(
        create_documents_df(spark, train_rows),
        str(tmp_path),
        max_words,
        shard_tokens=2000,
    )
    reference_model = ReferenceTrigramModel([text for _, text in train_rows])
    assert (
        model.words.tokens == reference_model.counts.total()
        and len(list(tmp_path.iterdir())) > 40
    )

    docs_df = create_documents_df(spark, list(enumerate(text for _, text in rows)))
    actual = sorted(score_texts(docs_df, model, mapped_bytes=0).collect())
    assert sorted(score_texts(docs_df, model).collect()) == actual
    expected = [
        (doc_id, *reference_model.scores(text)) for doc_id, (_, text) in enumerate(rows)
    ]
    assert_rows_equal([row[:4] for row in actual], [row[:4] for row in expected])
    for row, (*_, expected_score) in zip(actual, expected):
        assert row.score == pytest.approx(expected_score, abs=0.03 * row.n_tokens**0.5)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, as_if_large):
    train_rows = [
        (doc_id, f"first{doc_id} second{doc_id} {generate_prose(doc_id, 30)}")
        for doc_id in range(40)
    ]
    docs_df = create_documents_df(
        spark,
        [
            (-3, "first1 second1"),
            (-2, "first1 second2"),
            (-1, "never seen"),
            *train_rows,
        ],
    )
    models = (
        fit_language_model(create_documents_df(spark, train_rows), max_words=limit)
        for limit in (10**6, 10, 0)
    )
    full_broadcast, partial_broadcast, no_broadcast = (
        sorted(score_texts(docs_df, model).collect()) for model in models
    )
    assert full_broadcast == partial_broadcast == no_broadcast
    seen_bigram, unseen_bigram, unseen_words, *_ = no_broadcast
    assert seen_bigram.score - 1 > unseen_bigram.score > unseen_words.score


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(3)
    phrases = [generate_prose(seed, 5) for seed in range(40)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(61)]
    model = fit_language_model(create_documents_df(spark, list(enumerate(texts[1:]))))
    shuffled_text = " ".join(rng.sample(texts[0].split(), 100))
    original_row, shuffled_row = sorted(
        score_texts(
            create_documents_df(spark, [(0, texts[0]), (1, shuffled_text)]), model
        ).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < original_row.score - 50


def test_trigrams_are_shuffled_only_when_model_is_too_large_for_worker(
    spark, as_if_large, tmp_path
):
    corpus_df = create_documents_df(
        spark, [(doc_id, generate_prose(doc_id, 50)) for doc_id in range(20)]
    )
    model = fit_language_model(corpus_df, str(tmp_path))
    model_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    assert "hashpartitioning(shard" not in get_physical_plan(
        score_texts(corpus_df, model, mapped_bytes=model_bytes + 1)
    )
    assert "hashpartitioning(shard" in get_physical_plan(
        score_texts(corpus_df, model, mapped_bytes=model_bytes)
    )


@pytest.mark.parametrize("mapped_bytes", [0, 10**6])
def test_empty_model_scores_every_row_including_duplicate_and_null_ids(
    spark, mapped_bytes
):
    scored_df = score_texts(
        create_documents_df(spark, EDGE_CASE_ROWS),
        fit_language_model(create_documents_df(spark, [])),
        mapped_bytes,
    )
    assert_rows_equal(
        scored_df,
        [
            (doc_id, len(split_words(text)) + 1, 0, 0.0, 0.0)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )

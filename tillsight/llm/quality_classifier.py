"""Classifies text quality using weak supervision, without manual labels.

Overlapping labelling functions vote on each document, and a label model combines their votes into probabilistic labels
that train a linear classifier on hashed features. The classifier also scores documents where every function abstains.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillsight.llm.arrays import hash_strings, mix64
from tillsight.llm.tasks import (
    iter_chunks,
    cache_per_worker,
    text_or_empty,
    with_text_metrics,
)
from tillsight.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tillsight.llm.words import Words

FEATURE_COUNT = 2**16

# Each labelling function's vote and the SQL condition on the ``with_quality_signals`` columns that triggers it.
LABELLING_FUNCTIONS = {
    "symbols": (BAD, "symbolic > 0.2"),
    "few_plain_words": (BAD, "plain < 0.65"),
    "capitals": (BAD, "capitals > 0.5"),
    "repeated_phrases": (BAD, "repeated > 0.75"),
    "stutter": (BAD, "n_words >= 4 AND stuttered > 0.3"),
    "no_sentences": (BAD, "n_words >= 40 AND sentence_ends < 0.01"),
    "plain_and_varied": (
        GOOD,
        "plain > 0.85 AND capitals < 0.2 AND stuttered < 0.1 AND repeated < 0.6",
    ),
    "sentences": (
        GOOD,
        "sentence_ends BETWEEN 0.02 AND 0.5 AND symbolic < 0.05 AND stuttered < 0.1",
    ),
    "function_words": (
        GOOD,
        "n_words >= 10 AND short_lower BETWEEN 0.15 AND 0.7 AND repeated < 0.75",
    ),
}

_WORD_TYPE_PATTERNS = {
    "plain": (
        r"^[\p{Ps}\p{Pi}\"'¿¡]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’.,\-、。，]*[\p{Pe}\p{Pf}\"]?[.,;:!?]?[\p{Pe}\p{Pf}\"]?$"
    ),
    "symbolic": r"[#*$%&|<>{}=~^\\]|[!?]{2}",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "sentence_ends": r"[\p{L}\p{N}\p{Pe}][.!?。][\p{Pe}\p{Pf}\"]?$",
    "short_lower": r"^\p{Ll}{1,3}$",
}
# A word's shape is built by collapsing each run of lowercase letters, uppercase letters or digits to a placeholder.
_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{M}]+": "x",
    r"\p{Lu}{2,}": "XX",
    r"\p{Lu}": "X",
    r"\p{N}+": "9",
}
# Shapes are few and informative, so they get their own hash buckets to avoid collisions with the many rare words.
_SHAPE_FEATURE_COUNT = 2**14
_ROWS_PER_TASK = 5000
# A text's feature values and bias term sum to 5, which makes this step size safe for the logistic loss.
_STEPS, _STEP_SIZE, _RIDGE = 200, 0.8, 1e-5


@dataclass(frozen=True)
class QualityModel:
    """The classifier's weights and the label model used to train them."""

    weights: np.ndarray
    bias: float
    labels: LabelModel


def fit_quality_model(
    documents: DataFrame,
    labelling_functions: Mapping[str, tuple[int, str]] = LABELLING_FUNCTIONS,
    training_rows: int = 20_000,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on at most ``training_rows`` documents.

    Training rows are sampled by a hash of id and text from documents with at least one vote. Each task fits the
    classifier on a few thousand rows, and the weights are averaged. With no training rows, every text scores 0.5.
    """
    texts = documents.select(
        xxhash64("doc_id", "text").alias("draw"), text_or_empty().alias("text")
    )
    votes = array(
        *(
            when(expr(condition), vote).otherwise(ABSTAIN)
            for vote, condition in labelling_functions.values()
        )
    )
    label_model = fit_label_model(
        with_quality_signals(texts), votes, len(labelling_functions)
    )

    sampled = texts.filter(
        pmod("draw", lit(max(label_model.labelled_rows, 1))) < training_rows
    )
    labelled = with_quality_signals(sampled).filter(
        (col("n_words") > 0) & arrays_overlap(votes, lit([GOOD, BAD]))
    )
    training_set = (
        labelled.select("text", label_model.posterior(votes).alias("is_good"), "draw")
        .orderBy("draw")
        .limit(training_rows)
    )
    n_partitions = math.ceil(
        max(min(label_model.labelled_rows, training_rows), 1) / _ROWS_PER_TASK
    )
    task_weights = (
        training_set.repartition(n_partitions)
        .mapInArrow(_fit_scorer, "weights array<double>")
        .toArrow()["weights"]
        .to_numpy()
    )
    mean_weights = sum(task_weights, np.zeros(FEATURE_COUNT + 1)) / max(
        len(task_weights), 1
    )
    return QualityModel(mean_weights[:-1], float(mean_weights[-1]), label_model)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is good, and ``kept``, true if it meets the threshold.

    Texts that are null or have no words score 0. The score depends only on the text, so equal texts get equal scores.
    """
    get_weights = cache_per_worker(documents.sparkSession, np.asarray, model.weights)
    bias = model.bias

    def score_texts(texts: pa.Array) -> dict:
        words = Words.of(texts)
        weight_sums = np.bincount(
            words.owners,
            get_weights()[_hash_word_features(words)].sum(axis=0),
            len(texts),
        )
        logits = bias + weight_sums / np.maximum(words.counts, 1)
        return {"quality_score": np.where(words.counts > 0, _sigmoid(logits), 0.0)}

    scored = with_text_metrics(documents, score_texts, "quality_score double")
    return scored.withColumn("kept", col("quality_score") >= threshold)


def with_quality_signals(documents: DataFrame) -> DataFrame:
    """Add ``n_words`` and the fraction of words in each category used by the labelling functions.

    The categories are ``plain`` (letters or digits with ordinary punctuation), ``symbolic``, ``capitals``,
    ``sentence_ends``, ``short_lower`` (a proxy for function words), ``repeated`` (part of a repeated trigram) and
    ``stuttered`` (same as the previous word).
    """

    def compute_signals(texts: pa.Array) -> dict:
        words = Words.of(texts)
        masks = {
            name: words.matching(pattern)
            for name, pattern in _WORD_TYPE_PATTERNS.items()
        }
        masks |= {
            "repeated": words.in_repeated_window(3),
            "stuttered": _repeats_previous_word(words),
        }
        fractions = {
            name: words.totals(mask) / np.maximum(words.counts, 1)
            for name, mask in masks.items()
        }
        return {"n_words": words.counts, **fractions}

    fraction_schema = ", ".join(
        f"{name} double" for name in (*_WORD_TYPE_PATTERNS, "repeated", "stuttered")
    )
    return with_text_metrics(
        documents, compute_signals, f"n_words long, {fraction_schema}"
    )


def _repeats_previous_word(words: Words) -> np.ndarray:
    return words.ids == words.previous(words.ids, -1)


def _hash_word_features(words: Words) -> np.ndarray:
    """Return four hashed features per word: its shape, its shape bigram, its repetition type and the word itself."""
    shapes = words.distinct
    for pattern, placeholder in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, placeholder)
    shape_hash = hash_strings(shapes)[words.ids]
    repetition_hash = mix64(
        np.where(_repeats_previous_word(words), 2, words.in_repeated_window(3))
    )
    structural = (
        np.stack(
            [
                shape_hash,
                mix64(words.previous(shape_hash, 0)) ^ shape_hash,
                repetition_hash,
            ]
        )
        % _SHAPE_FEATURE_COUNT
    )
    lexical = _SHAPE_FEATURE_COUNT + hash_strings(words.distinct) % (
        FEATURE_COUNT - _SHAPE_FEATURE_COUNT
    )
    return np.vstack([structural, lexical[words.ids]]).astype(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_scorer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit logistic regression to the soft labels ``is_good`` using Nesterov momentum. The last weight is the bias."""
    sparse_entries, targets = [], np.zeros(0)
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        flat_indices, counts = np.unique(
            words.owners * FEATURE_COUNT + _hash_word_features(words),
            return_counts=True,
        )
        rows, features = np.divmod(flat_indices, FEATURE_COUNT)
        sparse_entries.append(
            (len(targets) + rows, features, counts / words.counts[rows])
        )
        targets = np.append(targets, chunk["is_good"])
    if not sparse_entries:
        return
    rows, features, values = map(np.concatenate, zip(*sparse_entries))
    weights = prev_weights = np.zeros(FEATURE_COUNT + 1)
    for step in range(_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = (
            _sigmoid(lookahead[-1] + np.bincount(rows, values * lookahead[features]))
            - targets
        )
        gradient = np.append(
            np.bincount(features, values * errors[rows], FEATURE_COUNT), errors.sum()
        ) / len(targets)
        prev_weights = weights
        weights = lookahead - _STEP_SIZE * (gradient + _RIDGE * lookahead)
    yield pa.record_batch({"weights": [weights]})

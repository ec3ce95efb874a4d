"""Quality classifier tests. The junk documents are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support import create_df
from tillsight.llm.quality_classifier import fit_quality_model, score_quality
from tillsight.llm.queries import quality_scores
from tillsight.llm.weak_labels import fit_label_model


def generate_junk(seed: int) -> str:
    words = generate_prose(seed, 80).split()
    variants = [
        " ".join(word + "$$$" for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(20)),
    ]
    return variants[seed // 5 % len(variants)]


def generate_corpus(ids: range) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document is junk."""
    return [
        (
            doc_id,
            (
                generate_prose(doc_id, 5 + doc_id % 200)
                if doc_id % 5
                else generate_junk(doc_id)
            ),
        )
        for doc_id in ids
    ]


def test_label_model_recovers_accuracies_and_downweights_weak_labellers(spark):
    rng = random.Random(1)
    accuracies = [0.97, 0.9, 0.7, 0.62, 0.6]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]

    def sample_vote(label: int, accuracy: float) -> int:
        return (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)

    votes = [
        ([sample_vote(label, accuracy) for accuracy in accuracies],)
        for label in true_labels
    ]
    model = fit_label_model(
        create_df(spark, "votes array<int>", votes),
        col("votes"),
        len(accuracies),
        good_share=0.7,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert (
        spark.range(1).select(model.posterior(lit([-1, 0, 0, 1, 1]))).first()[0] < 0.5
    )


def test_label_model_does_not_invert_unipolar_labeller(spark):
    # The first labeller is outvoted on a large group of duplicates; the second often votes when all others abstain.
    vote_counts = {
        (0, 0, 1, 1): 9000,
        (-1, 0, 1, 1): 3000,
        (-1, -1, 0, 0): 300,
        (0, -1, 0, 0): 300,
    }
    votes_df = create_df(
        spark,
        "votes array<int>",
        [(votes,) for votes, count in vote_counts.items() for _ in range(count)],
    )
    outvoted_accuracy, sole_voter_accuracy, *_ = fit_label_model(
        votes_df, col("votes"), 4
    ).accuracies
    assert outvoted_accuracy == 0.5 and sole_voter_accuracy > 0.8


def test_model_trained_on_bounded_sample_classifies_unseen_documents(spark):
    model = fit_quality_model(
        create_documents_df(spark, generate_corpus(range(1000))), training_rows=400
    )
    scored = score_quality(
        create_documents_df(spark, generate_corpus(range(5000, 5400))), model
    ).collect()
    # Every labeller abstains on one of the training documents.
    assert model.labels.labelled_rows == 999
    assert np.mean([row.kept == bool(row.doc_id % 5) for row in scored]) >= 0.99


def test_rejects_only_texts_without_words_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(doc_id, generate_prose(doc_id, 1 + doc_id)) for doc_id in range(100)],
        ],
    )
    rejected = (
        score_quality(docs_df, fit_quality_model(docs_df)).where("NOT kept").collect()
    )
    assert {row.doc_id: row.quality_score for row in rejected} == dict.fromkeys(
        [9001, 9002, 9003, None], 0.0
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_predictions_match_held_out_manual_labels(spark, data_dir, size):
    labels = pd.read_parquet(data_dir / size / "labels.parquet")
    scored = quality_scores(spark, str(data_dir / size)).toPandas().merge(labels)
    retention_rate = scored.groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.1

"""Estimate the accuracy of heuristic labelling functions from their agreement, without ground truth.

Each labelling function votes GOOD or BAD on a document, or abstains. Votes are modelled as conditionally independent,
with one accuracy per function: the one-coin model of Dawid and Skene (1979).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects a count per vote pattern, and n labelling functions produce up to 3 ** n patterns.
MAX_LABELLING_FUNCTIONS = 12

# Pseudo-count and mean of the accuracy prior, which stabilises estimates for functions that rarely vote.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.9
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Labelling function accuracies, the class prior for GOOD, and the number of documents with at least one vote."""

    accuracies: tuple[float, ...]
    good_share: float
    labelled_rows: int

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        weighted_votes = (
            votes[index] * float(_log_odds(accuracy))
            for index, accuracy in enumerate(self.accuracies)
        )
        return 1 / (
            1 + exp(-sum(weighted_votes, lit(float(_log_odds(self.good_share)))))
        )


def fit_label_model(
    df: DataFrame, votes: Column, num_functions: int, good_share: float = 0.5
) -> LabelModel:
    """Count the vote patterns over all rows and run expectation-maximisation on them until convergence.

    The class prior ``good_share`` is fixed rather than learned, and accuracies are clipped to at least 0.5. Otherwise
    a function that only ever votes BAD would be fitted as always wrong about the majority class.
    """
    if num_functions > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELLING_FUNCTIONS} labellers can be combined, not {num_functions}."
        )
    pattern_counts = sorted(
        row
        for row in df.select(votes.alias("votes")).groupBy("votes").count().collect()
        if any(row[0])
    )
    patterns = np.array([row[0] for row in pattern_counts]).reshape(-1, num_functions)
    counts = np.array([row[1] for row in pattern_counts])

    accuracies = np.full(num_functions, _PRIOR_ACCURACY)
    max_delta = 1.0
    while max_delta > _CONVERGENCE_TOLERANCE:
        prob_good = 1 / (
            1 + np.exp(-_log_odds(good_share) - patterns @ _log_odds(accuracies))
        )
        expected_correct = (counts * prob_good) @ (patterns == GOOD) + (
            counts * (1 - prob_good)
        ) @ (patterns == BAD)
        updated = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (patterns != ABSTAIN) + _PRIOR_VOTES
        )
        updated = np.maximum(updated, 0.5)
        accuracies, max_delta = updated, np.abs(updated - accuracies).max()
    return LabelModel(tuple(accuracies.tolist()), good_share, int(counts.sum()))


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))

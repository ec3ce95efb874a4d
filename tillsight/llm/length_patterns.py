"""Plan sequence packing from a length histogram: which lengths share a sequence, and how often.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost depends on the
sequence capacity rather than the number of segments to pack.
"""

import math
from bisect import bisect_left, insort

import numpy as np

# A pattern lists one sequence's (length, segment count) pairs in order. A plan lists (pattern, repeat count) pairs.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]

# Length triples that exactly fill a sequence are sampled evenly down to about this many before fitting.
MAX_PATTERN_TRIPLES = 40_000

_FITTING_STEPS = 300
# Fractional parts at which a fitted count rounds up. Low thresholds help sparse histograms, whose counts are small.
_ROUNDING_THRESHOLDS = (0.05, 0.2, 0.5, 1.0)


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return a plan that packs exactly ``histogram[n]`` segments of length n. The last index is the capacity."""
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    plans = []
    for threshold in _ROUNDING_THRESHOLDS:
        fitted, residual = round_repeats(patterns, repeats, histogram, threshold)
        plans.append(fitted + pack_residual(residual))
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return zero-padded rows of up to three observed lengths that exactly fill a sequence."""
    capacity = len(histogram) - 1
    stride = math.ceil(capacity**2 / 12 / MAX_PATTERN_TRIPLES)
    rows = []
    for shortest in range(capacity // 3 + 1):
        offset = shortest // 3 % stride
        middle = np.arange(
            shortest + offset, (capacity - shortest) // 2 + 1, stride if shortest else 1
        )
        rows.append(
            np.column_stack(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
            )
        )
    patterns = np.concatenate(rows)
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using weighted non-negative least squares.

    Each length's squared error is divided by its count, so that frequent lengths do not dominate the fit.
    Multiplicative updates reduce the error at every step and keep the counts non-negative.
    """
    weights = 1 / np.maximum(histogram, 1)
    weights[0] = 0
    slot_lengths = np.ascontiguousarray(patterns.T)
    target = (weights * histogram)[slot_lengths].sum(axis=0)
    repeats = np.ones(len(patterns))
    for _ in range(_FITTING_STEPS):
        predicted = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )
        repeats *= target / (weights * predicted)[slot_lengths].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray, threshold: float
) -> tuple[Plan, np.ndarray]:
    """Round repeat counts, largest first and capped by available segments. Return the plan and residual histogram."""
    rounded = np.floor(repeats + 1 - threshold).astype(np.int64)
    order = np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]
    plan, remaining = [], histogram.tolist()
    for lengths, target_count in zip(patterns[order].tolist(), rounded[order].tolist()):
        pattern = tuple(
            (length, lengths.count(length))
            for length in dict.fromkeys(lengths)
            if length
        )
        if count := min(
            target_count,
            *(remaining[length] // per_sequence for length, per_sequence in pattern),
        ):
            plan.append((pattern, count))
            for length, per_sequence in pattern:
                remaining[length] -= count * per_sequence
    return plan, np.array(remaining)


def pack_residual(histogram: np.ndarray) -> Plan:
    """Pack segments using best-fit decreasing, processing all sequences with the same pattern together."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, available = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            count = min(available, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    count,
                ),
            )
            if count < available:
                insort(bins, (free_space, pattern, available - count))
            remaining -= count * per_sequence
    return [(pattern, count) for _, pattern, count in bins if pattern]

"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures to estimate it (Ertl 2020)."""

import math
from typing import NamedTuple

import numpy as np

from quintrel.llm.hashing import GOLDEN_GAMMA, mix64, ngram_hashes, word_hashes


class Shingles(NamedTuple):
    """Sorted hashes of a text's distinct shingles and their relative frequencies."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, shingle_size: int) -> Shingles:
    """Return weighted lowercase word shingles. Text under `shingle_size` words, even if empty, yields one shingle."""
    words = word_hashes(text.lower().encode().split() or [b""])
    hashes, counts = np.unique(
        ngram_hashes(words, min(shingle_size, len(words))), return_counts=True
    )
    return Shingles(hashes, counts / counts.sum())


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute probability Jaccard similarity: the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    With uniform weights this equals standard Jaccard similarity. After sorting by y / x, the maximum is the first
    term for shingles up to i and the second term for the rest.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(right.weights[right_indices] / left.weights[left_indices])
    x = left.weights[left_indices[order]]
    y = right.weights[right_indices[order]]
    return float(
        np.sum(1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y))
    )


def compute_signature(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature: the hash of the earliest-arriving shingle in each register.

    The probability that two texts match in a register equals their similarity.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned to a random
    register. A shingle is pruned once its arrival time exceeds the largest per-register minimum, because it can no
    longer update any register. Arrivals are sampled in batches, which does not affect the result.
    """
    hashes, weights = shingles
    min_times = np.full(num_registers, np.inf)
    signature = np.zeros(num_registers, np.uint64)
    last_times, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = math.ceil(
            num_registers * (math.log(num_registers) + 2) / len(hashes)
        )
        random_bits = mix64(
            hashes
            + mix64(
                np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )[:, None]
        )
        interarrival_times = np.log(((random_bits >> 24) + 0.5) / 2.0**40) / -weights
        arrival_times = last_times + np.cumsum(interarrival_times, axis=0)
        register_indices = ((random_bits & 0xFFFFFF) * num_registers >> 24).astype(
            np.intp
        )
        np.minimum.at(min_times, register_indices.ravel(), arrival_times.ravel())
        arrival_indices, shingle_indices = np.nonzero(
            arrival_times == min_times[register_indices]
        )
        signature[register_indices[arrival_indices, shingle_indices]] = hashes[
            shingle_indices
        ]

        is_active = arrival_times[-1] < min_times.max()
        hashes = hashes[is_active]
        weights = weights[is_active]
        last_times = arrival_times[-1, is_active]
        num_drawn = num_drawn + batch_size
    return signature

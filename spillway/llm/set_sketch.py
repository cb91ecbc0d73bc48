"""Shingle sets and their SetSketch registers (Ertl, 2021).

Each set element generates exponentially spaced points and assigns each one to a random register. A register stores
the truncated negative logarithm of its smallest point. The sketch of a union is therefore the register-wise maximum,
and the probability that two sets have the same value in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from spillway.llm.batches import mix64

# The paper's base and rate for 16-bit registers, which support sets of up to 10^18 elements.
_BASE = 1.001
_RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")

# State increment for each element's pseudorandom stream: 2^64 divided by the golden ratio.
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_BATCH_SIZE = 64

# Reject a pair estimated below the similarity threshold when that estimate is at least e^16 times as likely as the
# threshold. The false negative rate for a pair exactly at the threshold is about 1 in 10^8.
_LOG_LIKELIHOOD_RATIO_THRESHOLD = 16.0


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    n_shingles = max(1, len(words) - width + 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, len(words) - n_shingles + 1):
        shingles = shingles * _STREAM_STEP + hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def sketch(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return one row of `n_registers` registers per set. An empty set yields all zeros."""
    registers = np.zeros((len(sets), n_registers), REGISTER_TYPE)
    for start in range(0, len(sets), _SKETCH_BATCH_SIZE):
        minima = _smallest_points(
            sets[start : start + _SKETCH_BATCH_SIZE], n_registers
        ) / (_RATE * n_registers)
        levels = np.floor(1 - np.log(minima) / np.log(_BASE))
        registers[start : start + _SKETCH_BATCH_SIZE] = levels.clip(
            0, np.iinfo(REGISTER_TYPE).max
        )
    return registers


def _smallest_points(sets: Sequence[np.ndarray], n_registers: int) -> np.ndarray:
    """Return the smallest point assigned to each register of each set.

    An element's points are increasing, so sampling stops once it can no longer lower any register. A set of n
    elements takes about n + n_registers * log(n_registers) draws.
    """
    elements = mix64(np.concatenate(sets))
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    minima = np.full((len(sets), n_registers), np.inf)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(
            n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64
        )
        random_bits = mix64(draw_indices[:, None] * _STREAM_STEP + elements)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        points = last_points - np.log(uniform).cumsum(axis=0)
        register_indices = (random_bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_indices * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        n_draws += len(draw_indices)
    return minima


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between a query sketch and each candidate sketch.

    Returns the maximum likelihood estimates and a mask of the candidates that may reach `threshold`. The likelihood
    uses the set sizes and the counts of greater, lesser and equal registers, which is more informative than equality
    alone. The formulas are the paper's closed forms for a base close to 1.
    """
    n_greater = (query > candidates).sum(axis=1)
    n_less = (query < candidates).sum(axis=1)
    n_equal = len(query) - n_greater - n_less
    u = query_size / (query_size + candidate_sizes)
    v = 1 - u

    def log_likelihood(similarity: np.ndarray | float) -> np.ndarray:
        outcomes = (
            (n_greater, u - v * similarity),
            (n_less, v - u * similarity),
            (n_equal, similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    left = u * u * (n_equal + n_less)
    right = v * v * (n_equal + n_greater)
    root = np.sqrt((left - right) ** 2 + 4 * n_greater * n_less * (u * v) ** 2)
    estimates = (left + right - root) / (2 * len(query) * u * v)
    passes_size_filter = np.minimum(u, v) >= threshold * np.maximum(u, v) - 1e-9
    near_threshold = (
        log_likelihood(estimates) - log_likelihood(threshold)
        < _LOG_LIKELIHOOD_RATIO_THRESHOLD
    )
    return estimates, passes_size_filter & ((estimates >= threshold) | near_threshold)

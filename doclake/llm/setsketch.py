"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register holds the minimum of an exponentially distributed hash over a set, quantized to a
power of ``BASE`` so that it fits in 16 bits. Sketches are merged by element-wise maximum. With a
base this close to 1, the register collision probability approximates the sets' Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

from doclake.llm.words import odd_multipliers, counts_to_offsets

REGISTERS = 128
BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")

_HASH_CHUNK_SIZE = 1 << 15


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per array of 64-bit hashes, or all zeros for an empty array.

    Hashes are processed in chunks that fit in the CPU cache, and the partial sketches are merged.
    """
    hashes = np.concatenate(sets)
    sizes = list(map(len, sets))
    set_ids = np.arange(len(sets)).repeat(sizes)
    registers = np.zeros((len(sets), REGISTERS), REGISTER_TYPE)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        rows, counts = np.unique(
            set_ids[start : start + _HASH_CHUNK_SIZE], return_counts=True
        )
        chunk_sketches = _truncated_minima(
            hashes[start : start + _HASH_CHUNK_SIZE], counts_to_offsets(counts)[:-1]
        )
        registers[rows] = merge_sketches(registers[rows], chunk_sketches)
    return registers


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of the two sets."""
    return np.maximum(left, right)


def estimate_jaccard_mle(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of the Jaccard similarity.

    The counts of greater, equal and smaller registers are multinomial given the similarity and the
    two set sizes. As the base approaches 1, the estimate has a closed form.
    """
    frac_greater = (left > right).mean(axis=-1)
    frac_smaller = (left < right).mean(axis=-1)
    size_ratio = left_size / right_size
    left_term = (1 - frac_greater) * size_ratio
    right_term = (1 - frac_smaller) / size_ratio
    return (
        left_term
        + right_term
        - np.sqrt((left_term - right_term) ** 2 + 4 * frac_greater * frac_smaller)
    ) / 2


def _truncated_minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    low = hashes.astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((REGISTERS, len(starts)), np.uint32)
    permuted = np.empty_like(low)
    for row, multiplier in zip(minima, odd_multipliers(REGISTERS).astype(np.uint32)):
        np.multiply(low, multiplier, out=permuted)
        permuted += high
        np.minimum.reduceat(permuted, starts, out=row)
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    return (
        np.floor(1 - np.log(exponential) / np.log(BASE))
        .clip(0, 2**16 - 1)
        .astype(REGISTER_TYPE)
    )

"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber 2017).

The high bits of a hash select its bucket. Each bucket has a 16-bit register that encodes its minimum hash as the
leading zero count plus one, followed by the ten bits after the first set bit. Empty buckets are stored as 0.
"""

import numpy as np

from milepost.llm.arrays import hash_pairs, offsets_to_list_indices, find_run_offsets

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_EXACT_BITS = 53
_BUCKET_NUMBERS = np.arange(BUCKETS, dtype=np.uint64)
_DENSIFICATION_ORDER = np.argsort(
    hash_pairs(_BUCKET_NUMBERS[:, None], _BUCKET_NUMBERS), axis=0
)


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. Hashes must be sorted within each set."""
    flat_indices = offsets_to_list_indices(offsets) * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = find_run_offsets(flat_indices)[:-1]
    suffix_bits = hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _EXACT_BITS
    ) | np.uint64(1)
    fraction, exponent = np.frexp(suffix_bits.astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    registers = np.zeros((len(offsets) - 1, BUCKETS), REGISTER_DTYPE)
    registers.ravel()[flat_indices[min_indices]] = (
        _EXACT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at `threshold` is at most `max_miss_rate`."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= max_miss_rate
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one row of LSH keys per non-empty sketch by hashing each band's index and `width` registers."""
    num_bands = BUCKETS // width
    densified = _densify(registers).astype(np.uint64)
    keys = _BUCKET_NUMBERS[:num_bands]
    for offset in range(width):
        keys = hash_pairs(keys, densified[:, offset : num_bands * width : width])
    return keys


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence (Shrivastava 2017).

    Without densification, unrelated short texts would match on most of a band because their buckets are mostly empty.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        fill_values = registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


class JaccardEstimator:
    """Estimates the Jaccard similarity of sets with known cardinalities, correcting for random register collisions."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray) -> None:
        self._registers = registers
        # For each set, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros.
        survival_probs = np.exp(
            sizes[:, None] * np.log1p(-(0.5 ** np.arange(_EXACT_BITS)) / BUCKETS)
        )
        self._chances = np.diff(survival_probs)

    def collisions(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the expected number of matching registers if the sets were disjoint."""
        return (
            self._chances[candidates]
            @ self._chances[query]
            * BUCKETS
            / 2**MANTISSA_BITS
        )

    def estimate(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_sketch = self._registers[query]
        candidate_sketches = self._registers[candidates]
        match_counts = ((candidate_sketches == query_sketch) & (query_sketch != 0)).sum(
            axis=1
        )
        return (match_counts - self.collisions(query, candidates)) / np.count_nonzero(
            candidate_sketches | query_sketch, axis=1
        )

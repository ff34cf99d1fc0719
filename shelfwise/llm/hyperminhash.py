"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

Each shingle is hashed into one of ``BUCKETS`` buckets. A bucket's 16-bit register summarizes its minimum hash as the
number of leading zeros and the ``MANTISSA_BITS`` bits after the first set bit. Sketches are densified so that LSH
banding also works for short texts: an empty bucket copies the register of another, chosen in a fixed random order
(Shrivastava, 2017). The top bit flags densified registers, which similarity estimates ignore.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 31
REGISTER = np.dtype("<u2")

_DENSIFIED_FLAG = 0x8000
_FRACTION_BITS = 52
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Expected collisions are summed over cells: register values that share a zero count and this many top mantissa bits.
_CELL_BITS = 2


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = _mix_hashes(shingles + word_hashes[offset : offset + n_shingles])
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class Sketcher:
    """Builds sketch registers from shingle sets, using a precomputed probe order per bucket for densification."""

    def __init__(self) -> None:
        sort_keys = _mix_hashes(
            _mix_hashes(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        ).reshape(BUCKETS, BUCKETS)
        np.fill_diagonal(sort_keys, 0)
        self._lenders = sort_keys.argsort(axis=1)
        self._turn_of_lender = np.ascontiguousarray(
            self._lenders.argsort(axis=1).T, np.uint16
        )

    def registers(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the registers for a shingle set from ``hash_shingles``. The set must not be empty."""
        buckets = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
        is_bucket_min = np.concatenate([[True], buckets[1:] != buckets[:-1]])
        filled = buckets[is_bucket_min]
        fraction = (shingles[is_bucket_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
            64 - _FRACTION_BITS
        )
        mantissa, bit_length = np.frexp(np.maximum(fraction.astype(float), 1))
        leading_zeros = np.minimum(_FRACTION_BITS - bit_length, MAX_LEADING_ZEROS)

        sparse = np.zeros(BUCKETS, REGISTER)
        sparse[filled] = (leading_zeros << MANTISSA_BITS) | (
            (2 * mantissa - 1) * 2**MANTISSA_BITS
        ).astype(int)
        dense = (
            sparse[
                self._lenders[
                    np.arange(BUCKETS), self._turn_of_lender[filled].min(axis=0)
                ]
            ]
            | _DENSIFIED_FLAG
        )
        dense[filled] = sparse[filled]
        return dense


class Sketches:
    """A batch of sketches prepared for comparison, built from their registers and exact set sizes."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray):
        self._registers = registers
        self._filled = registers < _DENSIFIED_FLAG
        self._cell_chances = _cell_chances(sizes)

    def jaccard(self, query: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard estimates of set ``query`` against ``others``, and the number of buckets used for each.

        Short registers can collide, so the number of matches expected between disjoint sets is subtracted.
        """
        n_matches = np.count_nonzero(
            (self._registers[others] == self._registers[query]) & self._filled[query],
            axis=1,
        )
        n_buckets = np.count_nonzero(self._filled[others] | self._filled[query], axis=1)
        bias = (
            BUCKETS
            * (self._cell_chances[others] @ self._cell_chances[query])
            / 2 ** (MANTISSA_BITS - _CELL_BITS)
        )
        return (n_matches - bias) / n_buckets, n_buckets


def _cell_chances(sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a bucket's minimum hash falls in each cell."""
    steps = 1 + np.arange(2**_CELL_BITS) / 2**_CELL_BITS
    edges = np.append(np.outer(2.0 ** np.arange(-MAX_LEADING_ZEROS - 1, 0), steps), 1)
    survival_probs = np.exp(np.outer(sizes, np.log1p(-edges / BUCKETS)))
    return survival_probs[:, :-1] - survival_probs[:, 1:]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))

"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, IEEE TKDE 2022).

The top bits of a hash select a bucket. A 16-bit register encodes each bucket's minimum hash as its
number of leading zeros and the ``MANTISSA_BITS`` bits after the first set bit. Densification
(Shrivastava, ICML 2017) copies registers into empty buckets so LSH banding works for small sets.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

SKETCH_DTYPE = np.dtype(
    [
        ("registers", "<u2", NUM_BUCKETS),
        ("filled", "u1", NUM_BUCKETS // 8),
        ("size", "<i8"),
    ]
)

_VALUE_BITS = 64 - BUCKET_BITS

# For each bucket, a fixed random ranking of the buckets to copy from when it is empty.
_DENSIFICATION_ORDER = (
    np.random.RandomState(0)
    .rand(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=1)
    .astype(np.uint8)
)


def build_sketch(hashes: np.ndarray) -> bytes:
    """Build a serialized sketch from a non-empty array of sorted, distinct hashes."""
    buckets, first_idx = np.unique(
        (hashes >> _VALUE_BITS).astype(np.uint8), return_index=True
    )
    fraction, exponent = np.frexp(
        (hashes[first_idx] & (1 << _VALUE_BITS) - 1).astype(float) + 1
    )
    leading_zeros = np.maximum(_VALUE_BITS - exponent, 0)
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(int) - (1 << MANTISSA_BITS)
    encoded = leading_zeros << MANTISSA_BITS | mantissa

    filled = np.zeros(NUM_BUCKETS, bool)
    registers = np.empty(NUM_BUCKETS, "<u2")
    filled[buckets], registers[buckets] = True, encoded
    registers[~filled] = encoded[
        _DENSIFICATION_ORDER[~filled].take(buckets, axis=1).argmin(axis=1)
    ]
    return np.array(
        (registers, np.packbits(filled), len(hashes)), SKETCH_DTYPE
    ).tobytes()


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each sketch pair.

    Corrects for chance collisions between truncated registers and ignores densified registers.
    """
    equal = np.packbits(left["registers"] == right["registers"], axis=1)
    n_matches = np.bitwise_count(equal & left["filled"] & right["filled"]).sum(axis=1)
    n_filled = np.bitwise_count(left["filled"] | right["filled"]).sum(axis=1)
    collision_rate = expected_collisions(left["size"], right["size"]) / n_filled
    return (
        np.maximum(n_matches / n_filled - collision_rate, 0) / (1 - collision_rate),
        n_filled,
    )


def expected_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions for disjoint sets of sizes ``n`` and ``m``.

    Each leading-zero count covers a hash range, which the mantissa divides into equal intervals.
    The probability that two minima fall in the same interval is the interval width times the
    integral of the product of their densities.
    """
    totals, inverse = np.unique(n + m - 1, return_inverse=True)
    bounds = 0.5 ** np.arange(BUCKET_BITS, 64)
    survival = np.exp(totals[:, None] * np.log1p(-bounds))
    per_bucket = (
        np.diff(survival, axis=1) @ (bounds[1:] / (1 << MANTISSA_BITS)) / totals
    )
    return NUM_BUCKETS * per_bucket[inverse] * n * m


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float, sigmas: float
) -> np.ndarray:
    """Return whether each pair could reach ``threshold``, given its set sizes and Jaccard estimate.

    The standard error reflects that buckets sample the union without replacement.
    """
    n, m = left["size"], right["size"]
    estimate, n_filled = estimate_jaccard(left, right)
    unsampled_fraction = np.maximum(1 - n_filled * (1 + threshold) / (n + m), 0)
    margin = (
        sigmas * np.sqrt(threshold * (1 - threshold) * unsampled_fraction / n_filled)
        + 2 / n_filled
    )
    return (estimate >= threshold - margin) & (
        np.minimum(n, m) / np.maximum(n, m) >= threshold
    )


def first_matching_band(
    left: np.ndarray, right: np.ndarray, band_registers: int
) -> np.ndarray:
    """Return the index of each sketch pair's first matching band. Assumes at least one matches."""
    equal = (left["registers"] == right["registers"])[
        :, : NUM_BUCKETS - NUM_BUCKETS % band_registers
    ]
    bands = equal.reshape(len(equal), NUM_BUCKETS // band_registers, band_registers)
    return bands.all(axis=2).argmax(axis=1)

"""b-bit MinHash signatures: the low bits of each MinHash value, packed into 64-bit words."""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Share = TypeVar("Share", np.ndarray, Column)


def field_lsb_mask(bits: int) -> int:
    """Return a signed 64-bit mask selecting the lowest bit of each ``bits``-wide field."""
    mask = sum(1 << offset for offset in range(0, 64, bits))
    return int(np.uint64(mask).view(np.int64))


def pack_low_bits(minhashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack the lowest ``bits`` bits of each matrix value into 64-bit words, row by row."""
    if 64 % bits or minhashes.shape[1] * bits % 64:
        raise ValueError("the kept bits must fill whole 64-bit words")
    fields = (minhashes & np.uint64(2**bits - 1)).reshape(
        len(minhashes), -1, 64 // bits
    )
    shifted = fields << np.arange(0, 64, bits, dtype=np.uint64)
    return np.bitwise_or.reduce(shifted, axis=2).view(np.int64)


def matching_field_fraction(
    left: np.ndarray, right: np.ndarray, bits: int
) -> np.ndarray:
    """Return the fraction of equal fields between packed signatures, using XOR and popcount."""
    diff_bits = folded = (left ^ right).view(np.uint64)
    for shift in range(1, bits):
        folded = folded | (diff_bits >> np.uint64(shift))
    mismatches = folded & np.int64(field_lsb_mask(bits)).view(np.uint64)
    return 1 - np.bitwise_count(mismatches).sum(axis=-1) * bits / (
        64 * mismatches.shape[-1]
    )


def corrected_similarity(match_rate: Share, bits: int) -> Share:
    """Return the unbiased Jaccard estimate, correcting for a collision probability of 2^-bits."""
    collision_prob = 2.0**-bits
    return (match_rate - collision_prob) / (1 - collision_prob)

"""A Bloom filter of bounded size, built by Spark and probed with NumPy."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

BITS_PER_KEY = 256
# Caps the filter at 32 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
MAX_ADDRESS_BITS = 28
# Each probe derives its bit address from a different part of the key.
PROBE_SHIFTS = (0, 18, 36)


class BloomFilter(NamedTuple):
    """Approximate set membership for uniformly distributed 64-bit keys, with no false negatives."""

    bits: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the set."""
        indices = np.flatnonzero(self._probe(keys >> PROBE_SHIFTS[0]))
        for shift in PROBE_SHIFTS[1:]:
            indices = indices[self._probe(keys[indices] >> shift)]
        return indices

    def _probe(self, addresses: np.ndarray) -> np.ndarray:
        byte_values = self.bits.take(addresses >> 3 & len(self.bits) - 1)
        return (byte_values >> (addresses.astype(np.uint8) & 7) & 1).view(np.bool_)


def build_bloom_filter(df: DataFrame, key: str, expected_keys: int) -> BloomFilter:
    """Build a Bloom filter from the values in column ``key``."""
    n_bits = 1 << min(
        max(expected_keys * BITS_PER_KEY, 64).bit_length(), MAX_ADDRESS_BITS
    )
    addresses = array(
        *[shiftright(key, shift).bitwiseAND(n_bits - 1) for shift in PROBE_SHIFTS]
    )
    bitset_words = (
        df.select(explode(addresses).alias("address"))
        .groupBy(shiftright("address", 6).alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(address % 64)))").alias("word"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[bitset_words["index"].to_numpy()] = bitset_words["word"].to_numpy()
    return BloomFilter(bits.view(np.uint8))

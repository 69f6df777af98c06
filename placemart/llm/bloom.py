"""A Bloom filter for 64-bit hashes, built with Spark and queried with NumPy."""

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftrightunsigned

# 32 MB. Exceeding the filter's capacity raises the false positive rate but never causes false negatives.
MAX_BITS = 2**28

_BITS_PER_HASH = 64
# Bit offsets at which the filter indices are extracted from each hash.
_SHIFTS = (0, 18, 36)


class BloomFilter(NamedTuple):
    """A probabilistic set of hashes that may return false positives."""

    bits: np.ndarray

    @classmethod
    def shared(cls, hashes_df: DataFrame) -> Broadcast:
        """Build a filter from a single-column DataFrame and broadcast it."""
        hashes_df = hashes_df.toDF("hash")
        num_bits = min(MAX_BITS, _BITS_PER_HASH << hashes_df.count().bit_length())
        bit_indices = array(
            *(
                shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
                for shift in _SHIFTS
            )
        )
        grouped_by_word = hashes_df.select(explode(bit_indices).alias("slot")).groupBy(
            expr("slot DIV 64 AS word")
        )
        nonzero_words = grouped_by_word.agg(
            expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
        ).toArrow()
        bits = np.zeros(num_bits // 64, "<i8")
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return hashes_df.sparkSession.sparkContext.broadcast(cls(bits.view(np.uint8)))

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_indices = (hashes >> shift).view(np.int64) & (8 * len(self.bits) - 1)
            matches = np.flatnonzero(
                self.bits[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices

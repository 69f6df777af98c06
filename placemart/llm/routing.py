"""Plan the shuffles that route packed counts to the shards that aggregate them.

A shard must fit in one task, so a large corpus needs many shards. A task writing to all of them would send only a few
keys to each, which defeats packing. Counts are therefore shuffled in hops, like the passes of a radix sort: a group
of senders merges its counts for one coarse shard, then repartitions them into finer shards. One hop handles about a
billion tokens, and each additional hop multiplies that by about 500.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# Target number of entries per shard. A task needs about 100 MB to merge them.
SHARD_ENTRIES = 1_500_000
# Shards shrink to keep all shuffle partitions busy, but not below this size, to avoid tiny messages.
_MIN_SHARD_ENTRIES = 150_000
# Each hop splits a shard into at most 2**FAN_OUT_BITS finer shards.
FAN_OUT_BITS = 9
# Shuffles with more entries are split into waves, so only one wave's shuffle files are on disk at a time.
WAVE_ENTRIES = 32_000_000
# Cap the number of waves because each one scans the entire source table.
MAX_WAVES = 4
# Size of each wave relative to the previous one. Waves shrink because earlier results also take up disk space.
_WAVE_RATIO = 0.8


class ShuffleHop(NamedTuple):
    """A shuffle that shards by the top ``bits`` of the key hash and splits a shard's senders into ``teams`` groups."""

    bits: int
    teams: int

    def by_team(self, requests: DataFrame) -> GroupedData:
        """Group rows by ``shard`` and ``team``, the hash bucket of their ``sender``."""
        return requests.withColumn(
            "team", pmod(xxhash64("sender"), lit(self.teams))
        ).groupBy("shard", "team")


class ShuffleWave(NamedTuple):
    """Wave ``number`` out of ``waves``, covering a contiguous range of the shards in the first ``hop``."""

    hop: ShuffleHop
    number: int = 0
    waves: int = 1

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that belong to this wave."""
        fractions = (1 - _WAVE_RATIO ** np.array([self.number, self.number + 1])) / (
            1 - _WAVE_RATIO**self.waves
        )
        start, stop = (
            round(fraction * 2**self.hop.bits) << (64 - self.hop.bits)
            for fraction in fractions
        )
        return np.flatnonzero((hashes >= start) & (hashes < stop))


def plan_hops(spark: SparkSession, entries: int) -> list[ShuffleHop]:
    """Plan the shuffle hops. The last has one sender group and enough shards to keep each within ``SHARD_ENTRIES``."""
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        entries // _MIN_SHARD_ENTRIES,
    )
    num_shards = max(-(-entries // SHARD_ENTRIES), parallelism, 2)
    total_bits = (num_shards - 1).bit_length()
    num_hops = -(-total_bits // FAN_OUT_BITS)
    return [
        ShuffleHop(bits, 2 ** (total_bits - bits))
        for bits in (total_bits * i // num_hops for i in range(1, num_hops + 1))
    ]


def plan_waves(entries: int) -> int:
    """Return the number of shuffle waves to use for the given number of entries."""
    return min(entries // WAVE_ENTRIES + 1, MAX_WAVES)

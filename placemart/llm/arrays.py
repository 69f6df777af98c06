"""NumPy utilities for Spark tasks: ragged arrays, 64-bit hashes and compact serialization for shuffles."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard

SHARD_COUNTS_SCHEMA = "sender bigint, shard bigint, counts binary"
# In low-cardinality data, short matches occur by chance and cost more to encode as back-references than as literals.
_ZSTD_LONG_MATCH_PARAMS = zstandard.ZstdCompressionParameters(
    compression_level=1, min_match=7, hash_log=6
)


class RaggedArray(NamedTuple):
    """Variable-length lists stored in one flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> Self:
        """Split ``values`` into consecutive lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build one range ``start, start + 1, ...`` for each start and size."""
        offsets = cls.of_sizes(starts, sizes).offsets
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Self]) -> Self:
        """Concatenate ragged arrays in order."""
        return cls.of_sizes(
            np.concatenate([p.values for p in parts]),
            np.concatenate([p.sizes for p in parts]),
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each list."""
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def span(self, index: int) -> slice:
        """Return the slice that selects list ``index`` from ``values``."""
        return slice(self.offsets[index], self.offsets[index + 1])

    def spread(self, per_list: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_list`` once for every value in the corresponding list."""
        return np.repeat(per_list, self.sizes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the list index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value`` within each list. Empty lists sum to 0."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), np.result_type(per_value, np.int64))
        totals[non_empty] = np.add.reduceat(
            per_value, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def only(self, mask: np.ndarray) -> Self:
        """Filter the values of each list with a boolean mask."""
        return self.of_sizes(self.values[mask], self.sums(mask))

    def to_arrow(self) -> pa.ListArray:
        """Convert lists of 64-bit values to an Arrow array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def find_sorted_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in a sorted array, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(sorted_keys, lookup_keys)
    return np.where(sorted_keys.take(indices, mode="clip") == lookup_keys, indices, -1)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits, to reduce CPU cache misses on lookup."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def argsort_with_run_starts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ``argsort`` and the ``run_start_mask`` of the sorted hashes.

    Optimized for hashes: after a plain sort with each index packed into the low bits, only ties need rechecking.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    sort_keys |= index_mask
    is_run_start = run_start_mask(sort_keys)
    ties = np.flatnonzero(~is_run_start)
    if np.array_equal(hashes.take(order.take(ties)), hashes.take(order.take(ties - 1))):
        return order, is_run_start
    order = order.take(np.argsort(hashes.take(order), kind="stable"))
    return order, run_start_mask(hashes.take(order))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``, optimized for hashes."""
    return argsort_with_run_starts(hashes)[0]


def assign_run_ids(order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return the run ID of each hash passed to ``argsort_with_run_starts``, in input order."""
    run_ids = np.empty(len(order), np.min_scalar_type(len(order)))
    run_ids[order] = np.cumsum(is_run_start, dtype=run_ids.dtype) - 1
    return run_ids.astype(np.int64)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the index of each input hash among them."""
    order, is_run_start = argsort_with_run_starts(hashes)
    return hashes.take(order.compress(is_run_start)), assign_run_ids(
        order, is_run_start
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the per-key sums of each column."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    return [
        sorted_keys[starts],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]


def pack_columns(
    *columns: np.ndarray, tuning: zstandard.ZstdCompressionParameters | None = None
) -> bytes:
    """Compress equal-length columns of non-negative integers to a size close to their entropy.

    Each byte plane of a column is compressed separately because high and low bytes have different distributions.
    """
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(
        level=1, compression_params=tuning
    ).compressobj(sum(widths) * len(columns[0]))
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths, strict=True):
        little_endian = np.ascontiguousarray(
            column, np.min_scalar_type(256**width - 1).newbyteorder("<")
        )
        for plane in (
            little_endian.view(np.uint8).reshape(-1, little_endian.itemsize).T[:width]
        ):
            parts += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack_columns`` into unsigned 64-bit integer columns."""
    return [column.astype(np.uint64, copy=False) for column in _unpack_narrow(packed)]


def _unpack_narrow(packed: bytes) -> list[np.ndarray]:
    widths = packed[1 : 1 + packed[0]]
    decompressed = np.frombuffer(
        zstandard.decompress(packed[1 + len(widths) :]), np.uint8
    )
    planes = decompressed.reshape(sum(widths), len(decompressed) // sum(widths))
    columns = []
    for start, stop in pairwise(accumulate(widths, initial=0)):
        column = planes[stop - 1].astype(np.min_scalar_type(256 ** (stop - start) - 1))
        for plane in planes[start : stop - 1][::-1]:
            column <<= 8
            column |= plane
        columns.append(column)
    return columns


def pack_small_ints(*columns: np.ndarray) -> bytes:
    """Like ``pack_columns``, but optimized for columns whose values are mostly 0 or 1.

    A base-3 code per row marks each value as 0, 1 or larger. Larger values take one byte, and more only on overflow.
    """
    codes = np.zeros(len(columns[0]), np.min_scalar_type(3 ** len(columns)))
    large_values = []
    for column in columns:
        is_large = column > 1
        codes *= 3
        codes += (column > 0).view(np.uint8)
        codes += is_large.view(np.uint8)
        large_values.append(column.compress(is_large))
    large_values = np.concatenate(large_values)
    parts = (
        codes,
        np.minimum(large_values, 255).astype(np.uint8),
        large_values.compress(large_values >= 255),
    )
    code_bytes, value_bytes, overflow_bytes = (
        pack_columns(part, tuning=_ZSTD_LONG_MATCH_PARAMS) for part in parts
    )
    return b"".join(
        [
            bytes([len(columns)]),
            len(code_bytes).to_bytes(4),
            len(value_bytes).to_bytes(4),
            code_bytes,
            value_bytes,
            overflow_bytes,
        ]
    )


def unpack_small_ints(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack_small_ints`` into int32 columns if all values are below 2**24, otherwise int64."""
    bounds = accumulate(
        [9, int.from_bytes(packed[1:5]), int.from_bytes(packed[5:9]), len(packed)]
    )
    codes, clipped_values, overflow_values = (
        _unpack_narrow(packed[start:stop])[0] for start, stop in pairwise(bounds)
    )
    large_values = clipped_values.astype(
        np.int32 if int(overflow_values.max(initial=0)) < 2**24 else np.int64
    )
    large_values[np.flatnonzero(clipped_values == 255)] = overflow_values
    digits = _ternary_digits(packed[0]).take(codes, axis=1)
    columns = digits.astype(large_values.dtype)
    columns.ravel()[np.flatnonzero(digits == 2)] = large_values
    return list(columns)


@cache
def _ternary_digits(width: int) -> np.ndarray:
    return np.indices([3] * width, np.uint8).reshape(width, -1)


def pack_counts(sorted_keys: np.ndarray, *counts: np.ndarray) -> bytes:
    """Serialize a count table keyed by hash. Keys are delta-encoded, with the random low 32 bits left uncompressed."""
    deltas = sorted_keys.astype(np.uint64)
    deltas[1:] -= sorted_keys[:-1]
    compressed = pack_columns(deltas >> 32, *counts, tuning=_ZSTD_LONG_MATCH_PARAMS)
    return b"".join(
        [len(deltas).to_bytes(4), deltas.astype("<u4").tobytes(), compressed]
    )


def unpack_counts(packed: bytes, narrow: bool = False) -> list[np.ndarray]:
    """Decode keys and counts from ``pack_counts``. Counts are uint64, or the smallest dtype that fits if ``narrow``."""
    low_bits = np.frombuffer(packed, "<u4", int.from_bytes(packed[:4]), 4)
    high_bits, *counts = _unpack_narrow(packed[4 + low_bits.nbytes :])
    keys = np.cumsum(high_bits.astype(np.uint64) << 32 | low_bits)
    return [
        keys,
        *(column if narrow else column.astype(np.uint64) for column in counts),
    ]


def merge_counts(parts: Iterable[pa.BinaryScalar]) -> list[np.ndarray]:
    """Merge packed count tables and return the keys and their summed counts."""
    columns = zip(*(unpack_counts(part.as_py()) for part in parts), strict=True)
    return sum_by_key(*map(np.concatenate, columns))


def partition_counts_by_shard(
    sender: int, shards: np.ndarray, sorted_keys: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Partition a count table by shard, returning one ``SHARD_COUNTS_SCHEMA`` row per non-empty shard."""
    columns = [sorted_keys, *map(narrowed, counts)]
    if (shards[1:] < shards[:-1]).any():
        order = np.argsort(narrowed(shards), kind="stable")
        shards, columns = shards[order], [column[order] for column in columns]
    starts = np.flatnonzero(run_start_mask(shards))
    shard_slices = (
        slice(start, stop) for start, stop in pairwise([*starts, len(shards)])
    )
    packed = [
        pack_counts(*(column[shard_slice] for column in columns))
        for shard_slice in shard_slices
    ]
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "shard": shards[starts].astype(np.int64),
            "counts": pa.array(packed, pa.binary()),
        }
    )

"""Pack tokenised documents into training sequences in a single pass with bounded memory.

Implements bounded-space best fit (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First",
2001). Each partition keeps a fixed number of windows open, adds each document to the best-fitting one, and emits the
fullest when none has room. Only the windows still open at the end are shuffled, to be merged with those of other
partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from operator import attrgetter
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemart.llm.frames import column_ddl, iter_chunks, store, sanitize_utf8
from placemart.llm.tokenization import ID_BYTES, Encoder
from placemart.parameters import require_positive

# Bytes of text to tokenise per chunk.
_ENCODED_BYTES = 2**21
# Number of partitions whose leftover windows are merged by a single task.
_MERGED_PARTITIONS = 8
# Size of the sequence ID range reserved for each partition and each merge group.
_ID_RANGE = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: up to ``length`` tokens per sequence and ``open_windows`` open windows per partition.

    A window that would be emitted with more than ``max_padding`` padding tokens is first filled with a prefix of the
    document that did not fit. Set ``max_padding`` to ``length`` to never split a document that fits in one sequence.
    """

    length: int = 4096
    open_windows: int = 64
    max_padding: int = 32


class DocumentSegment(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at offset ``start``."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split the segment into its first ``length`` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class _Window:
    free: int
    pieces: list[DocumentSegment] = field(default_factory=list)


_FREE_SPACE_KEY = attrgetter("free")


class BestFitPacker:
    """Tracks one task's open windows, sorted from fullest to emptiest. Windows are emitted as lists of segments."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._limit = packing.open_windows
        self._open: list[_Window] = []

    def place(
        self, segments: Iterable[DocumentSegment]
    ) -> Iterator[list[DocumentSegment]]:
        """Pack segments in input order, yielding windows as they close. Oversized segments fill whole windows first."""
        for segment in segments:
            while segment.length > self._packing.length:
                head, segment = segment.cut(self._packing.length)
                yield [head]
            if len(self._open) >= self._limit and segment.length > self._open[-1].free:
                fullest = self._open.pop(0)
                if fullest.free > self._packing.max_padding:
                    head, segment = segment.cut(fullest.free)
                    fullest.pieces.append(head)
                yield fullest.pieces
            best_index = bisect_left(self._open, segment.length, key=_FREE_SPACE_KEY)
            window = (
                self._open.pop(best_index)
                if best_index < len(self._open)
                else _Window(self._packing.length)
            )
            window.pieces.append(segment)
            window.free -= segment.length
            if window.free:
                insort(self._open, window, key=_FREE_SPACE_KEY)
            else:
                yield window.pieces

    def leftovers(self) -> list[list[DocumentSegment]]:
        """Return the segments of each window that is still open."""
        return [window.pieces for window in self._open]

    def drain(self) -> Iterator[list[DocumentSegment]]:
        """Repack the emptiest window into the others until at most one remains, then emit it."""
        while len(self._open) > 1:
            emptiest = self._open.pop()
            self._limit = len(self._open)
            yield from self.place(emptiest.pieces)
        yield from self.leftovers()


def pack_documents(
    docs: DataFrame, encoder: Encoder, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack ``text``, returning one row per segment. Every token belongs to exactly one segment.

    Each row has the document's ``doc_id`` and ``doc_tokens``, the segment's ``start`` in that document, its ``ids`` and
    ``length``, a ``sequence_id`` and its ``offset`` in that sequence. Sequence IDs are unique but not consecutive. At
    most one sequence per eight partitions needs more than ``max_padding`` padding tokens.

    Null or empty text produces only the end token. Duplicate rows and rows with a null ID are packed like any other.
    Other columns are ignored.
    """
    require_positive(length=packing.length, open_windows=packing.open_windows)
    placement_ddl = "length bigint, sequence_id bigint, offset bigint, merge bigint"
    schema = StructType.fromDDL(
        f"{column_ddl(docs, 'doc_id')}, doc_tokens bigint, start bigint, ids binary, {placement_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select("doc_id", sanitize_utf8())
    # Emitted and leftover windows must come from the same task attempt, so materialise them together.
    segments = store(
        texts.mapInArrow(
            partial(_pack_partition, broadcast_encoder, packing, arrow_schema), schema
        )
    )
    leftovers = segments.where("merge IS NOT NULL").groupBy("merge")
    merged_df = leftovers.applyInArrow(
        lambda group: _merge_leftovers(packing, arrow_schema, group), schema
    )
    return segments.where("merge IS NULL").unionByName(merged_df).drop("merge")


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = PackingConfig.length
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, segment start ``offsets`` and token ``ids``.

    The IDs are padded to ``length`` unless the token count is a power of two, which forms its own batch shape.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        unpadded_ids, lit(length * ID_BYTES), lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    ids = when(bit_count("n_tokens") == 1, unpadded_ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _pack_partition(
    encoder: Broadcast,
    packing: PackingConfig,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    packer = BestFitPacker(packing)
    sequence_ids = count(2 * partition_id * _ID_RANGE)
    for chunk in iter_chunks(batches, _ENCODED_BYTES):
        documents = zip(
            chunk["doc_id"].to_pylist(),
            encoder.value.encode(chunk["text"]),
            strict=True,
        )
        segments = (
            DocumentSegment(doc_id, len(ids) // ID_BYTES, 0, memoryview(ids))
            for doc_id, ids in documents
        )
        yield _to_record_batch(packer.place(segments), sequence_ids, layout)
    yield _to_record_batch(
        packer.leftovers(),
        sequence_ids,
        layout,
        merge=partition_id // _MERGED_PARTITIONS,
    )


def _merge_leftovers(
    packing: PackingConfig, layout: pa.Schema, leftovers: pa.Table
) -> pa.Table:
    """Repack leftover segments longest first (best-fit decreasing), since all of them are available up front."""
    rows = sorted(
        leftovers.to_pylist(),
        key=lambda row: (-row["length"], row["sequence_id"], row["offset"]),
    )
    segments = (
        DocumentSegment(
            row["doc_id"], row["doc_tokens"], row["start"], memoryview(row["ids"])
        )
        for row in rows
    )
    packer = BestFitPacker(packing)
    sequence_ids = count((2 * rows[0]["merge"] + 1) * _ID_RANGE)
    return pa.table(
        _to_record_batch(
            [*packer.place(segments), *packer.drain()], sequence_ids, layout
        )
    )


def _to_record_batch(
    windows: Iterable[list[DocumentSegment]],
    sequence_ids: Iterator[int],
    layout: pa.Schema,
    merge: int | None = None,
) -> pa.RecordBatch:
    rows = []
    for segments, sequence_id in zip(windows, sequence_ids, strict=False):
        offset = 0
        for segment in segments:
            placement = {
                "length": segment.length,
                "sequence_id": sequence_id,
                "offset": offset,
                "merge": merge,
            }
            # Copy to bytes because Arrow never releases a memoryview that it has converted.
            rows.append(segment._asdict() | placement | {"ids": bytes(segment.ids)})
            offset += segment.length
    return pa.RecordBatch.from_pylist(rows, layout)

"""Sequence packing for training data with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

Each document is assigned to the fill level that minimises the sum, over all levels, of the squared number of partially
filled sequences. This keeps an open sequence for every gap size, so most documents complete one exactly. The algorithm
is online, so each partition is packed as it is read and tokens are never shuffled.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blackspot.llm.batches import (
    batch_by_size,
    iter_values,
    to_list_array,
    with_memory_release,
    matrix_row_offsets,
    encode_utf8,
)
from blackspot.llm.encoders import load_encoder

SEQUENCE_LENGTH = 1024
ID_TYPE = np.dtype("<u4")

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)
_BYTES_PER_BATCH = 2**21
# Maximum number of tokens a task buffers to fill the gaps left at the end of its partition.
_MAX_BUFFER_SIZE = 2**22
# A sequence id stores the partition id in its high bits and a per-partition counter in its low bits.
_PARTITION_SHIFT = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    min_gap: int = 64,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one position in a sequence.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (sequences are filled contiguously from 0) and ``ids``, the token ids
    encoded as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Documents longer than a sequence are split. Only the last few documents of a partition are also split to fill
    remaining gaps of at least ``min_gap`` tokens; set ``min_gap`` to ``sequence_length`` to disable this. Rows are
    packed in hash order, so task retries are deterministic.

    A null or empty text yields only the end id. Invalid UTF-8 is decoded as U+FFFD. Every row is packed, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces no pieces.
    """
    encoder = load_encoder(documents.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            doc_ids = iter_values(batch["doc_id"])
            for texts in batch_by_size(iter_values(batch["data"]), _BYTES_PER_BATCH):
                ids, bounds = encoder.ids(texts)
                terminated_ids = np.insert(ids, bounds[1:], end_id).astype(
                    ID_TYPE, copy=False
                )
                for token_ids in np.split(
                    terminated_ids, (bounds + np.arange(len(bounds)))[1:-1]
                ):
                    yield Piece(next(doc_ids), len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(
            sequence_length,
            min_gap,
            TaskContext.get().partitionId() << _PARTITION_SHIFT,
        )
        rows = (
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.doc_tokens,
                sequence_id,
                offset,
                piece.ids.tobytes(),
            )
            for piece, sequence_id, offset in packer.pack(tokenize(batches))
        )
        for row_batch in batch_by_size(
            rows, _BYTES_PER_BATCH, size=lambda row: len(row[-1]) + 256
        ):
            yield pa.record_batch(list(zip(*row_batch)), schema=_PIECE_SCHEMA)

    texts = documents.select(
        col("doc_id").cast("bigint"), encode_utf8(col("text")).alias("data")
    )
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id", "data"))
    return sorted_texts.mapInArrow(
        with_memory_release(pack_partition), from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into one row per training sequence.

    ``input_ids`` is padded to ``sequence_length`` and ``n_tokens`` is the unpadded length. ``doc_ids`` and
    ``offsets`` give each piece's document and start position, for masking attention between documents.
    """

    @arrow_udf("array<int>")
    def pad_sequences(buffers: pa.Array) -> pa.Array:
        ids = np.full((len(buffers), sequence_length), pad_id, dtype=np.int32)
        for row, buffer in zip(ids, iter_values(buffers)):
            row[: len(buffer) // ID_TYPE.itemsize] = np.frombuffer(
                buffer, dtype=ID_TYPE
            )
        return to_list_array(ids.ravel(), matrix_row_offsets(ids))

    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    sequence_bytes = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        pad_sequences(sequence_bytes).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks the number of sequences at each fill level."""

    def __init__(self, capacity: int, min_gap: int, first_id: int = 0):
        self._capacity = capacity
        self._min_gap = min_gap
        self._next_id = first_id
        self._at_level: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters each level. Excludes empty and full sequences.
        self._leaving = np.array([0.0] + [np.inf] * capacity)
        self._entering = np.array([1.0] * capacity + [0.0])
        # Total size of the gaps large enough to justify splitting a document.
        self._room = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[Piece, int, int]]:
        """Yield ``(piece, sequence_id, offset)``, buffering enough tokens to fill the gaps left at the end."""
        buffer, buffered_tokens = deque(), 0
        for remainder in documents:
            while len(remainder.ids) >= self._capacity:
                full_piece, remainder = remainder.cut(self._capacity)
                yield self._place(full_piece, 0)
            if len(remainder.ids):
                buffer.append(remainder._replace(ids=remainder.ids.copy()))
                buffered_tokens += len(remainder.ids)
            while buffered_tokens > min(self._room, _MAX_BUFFER_SIZE):
                piece = buffer.popleft()
                buffered_tokens -= len(piece.ids)
                yield self._place(piece, self._best_level(len(piece.ids)))
        for piece in buffer:
            yield from self._fill_gaps(piece)

    def _fill_gaps(self, piece: Piece) -> Iterator[tuple[Piece, int, int]]:
        while self._room:
            min_level = 1 + int(np.isfinite(self._leaving[1:]).argmax())
            if min_level + len(piece.ids) <= self._capacity:
                break
            head, piece = piece.cut(self._capacity - min_level)
            yield self._place(head, min_level)
        yield self._place(
            piece, self._best_level(len(piece.ids), lowest=1 if self._room else 0)
        )

    def _best_level(self, length: int, lowest: int = 0) -> int:
        """Return the fill level where adding a piece minimises the sum of squares. Ties go to the highest level."""
        highest = self._capacity - length
        deltas = self._leaving[lowest : highest + 1] + self._entering[lowest + length :]
        return highest - int(deltas[::-1].argmin())

    def _place(self, piece: Piece, level: int) -> tuple[Piece, int, int]:
        if level:
            sequence_id = self._at_level[level].pop()
            self._recount(level, -1)
        else:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        if (new_level := level + len(piece.ids)) < self._capacity:
            self._at_level[new_level].append(sequence_id)
            self._recount(new_level, 1)
        return piece, sequence_id, level

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._at_level[level])
        gap = self._capacity - level
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._entering[level] = 1 + 2 * count
        if gap >= self._min_gap:
            self._room += delta * gap

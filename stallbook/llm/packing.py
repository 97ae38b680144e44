"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens belongs to size class ``k``, and a
sequence of class ``k`` has exactly ``k`` slots of one piece each. This requires no search and no data from other
partitions, so each task packs its own documents without a shuffle.

Plain harmonic packing can leave a sequence half empty. To reduce padding, documents are first split into pieces that
nearly fill their slots, and sequences still open at the end of a task are concatenated and rechunked.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import Batches, rows_to_batch, rechunk_batches
from stallbook.llm.frames import map_batches, select_aliased
from stallbook.llm.tokens import ENCODE_BATCH_BYTES, Encoder, Vocabulary

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int32(),
        "ids": pa.binary(),
    }
)

# Number of low bits in a sequence id that hold the per-partition counter. The high bits hold the partition id.
_SEQUENCE_BITS = 32


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["_Piece", "_Piece"]:
        """Split after ``length`` tokens. The head is copied so a buffered piece doesn't keep its batch in memory."""
        head = _Piece(
            self.doc_id, self.doc_tokens, self.start, self.ids[:length].astype("<u4")
        )
        return head, _Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 2048,
    max_slack: int = 16,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one ``PIECE_SCHEMA`` row per piece. ``start`` is its position in the document, ``offset`` its position in
    the sequence, and ``ids`` are little-endian uint32. ``size_class`` is null for sequences built from leftover pieces.

    A null or empty text produces one piece with only the EOS token, and a long text spans as many sequences as needed.
    Rows with a null or duplicate ``doc_id`` are also packed. Empty input produces empty output, and other columns
    are ignored.

    Args:
        max_slack: Maximum unused tokens in a piece's slot. Higher values mean fewer splits and more padding;
            when set to ``capacity``, only documents longer than a sequence are split.
        order: Sort keys applied before packing, so that sequence ids follow this order. Requires a shuffle.
    """
    sort_keys = {f"key_{index}": key for index, key in enumerate(order)}
    texts = select_aliased(
        docs, doc_id=F.col("doc_id").cast("bigint"), text="text", **sort_keys
    )
    if sort_keys:
        texts = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop(*sort_keys)
        )
    encoder = vocabulary.worker_encoder(docs.sparkSession)
    return map_batches(
        texts,
        partial(_pack_batches, encoder=encoder, capacity=capacity, max_slack=max_slack),
        PIECE_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble ``pack_documents`` output into one row per sequence, with padded ``ids`` and piece start ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return select_aliased(
        sequences, sequence_id="sequence_id", offsets="parts.offset", ids=padded
    )


def _pack_batches(
    batches: Batches, encoder: Callable[[], Encoder], capacity: int, max_slack: int
) -> Batches:
    open_by_class = defaultdict(list)
    sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
    for batch in rechunk_batches(batches, "text", ENCODE_BATCH_BYTES):
        ids, bounds = encoder().encode(batch["text"])
        full_sequences = []
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]), strict=True
        ):
            for piece in _split_by_size_class(
                _Piece(doc_id, len(token_ids), 0, token_ids), capacity, max_slack
            ):
                size_class = capacity // len(piece.ids)
                open_by_class[size_class].append(piece)
                if len(open_by_class[size_class]) == size_class:
                    full_sequences.append((size_class, open_by_class.pop(size_class)))
        yield rows_to_batch(
            _assign_sequence_offsets(full_sequences, sequence_ids), PIECE_SCHEMA
        )
    leftover_sequences = _concat_and_chunk(
        chain.from_iterable(open_by_class.values()), capacity
    )
    yield rows_to_batch(
        _assign_sequence_offsets(
            ((None, pieces) for pieces in leftover_sequences), sequence_ids
        ),
        PIECE_SCHEMA,
    )


def _split_by_size_class(
    remainder: _Piece, capacity: int, max_slack: int
) -> Iterator[_Piece]:
    """Split off the largest slot-sized piece until the remainder fills its own slot to within ``max_slack`` tokens."""
    while length := len(remainder.ids):
        size_class = capacity // length
        within_slack = size_class and capacity // size_class - length <= max_slack
        piece, remainder = remainder.split(
            length if within_slack else capacity // (size_class + 1)
        )
        yield piece


def _concat_and_chunk(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    """Fill sequences to ``capacity``, splitting pieces at sequence boundaries. The last sequence may be shorter."""
    sequence, remaining_capacity = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.split(remaining_capacity)
            sequence.append(piece)
            remaining_capacity -= len(piece.ids)
            if not remaining_capacity:
                yield sequence
                sequence, remaining_capacity = [], capacity
    if sequence:
        yield sequence


def _assign_sequence_offsets(
    sequences: Iterable[tuple[int | None, list[_Piece]]], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for size_class, pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, size_class, ids.tobytes()
            offset += len(ids)

"""Convert text to token ids with the ``tokenizers`` library.

Most words in a corpus are repeated, so texts are split into segments at boundaries that no token can span. Each
distinct segment is tokenized once per worker and cached. The ids are identical to those of the unsplit text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stallbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
)

# Bytes of text per batch. Larger batches have fewer distinct segments per byte.
ENCODE_BATCH_BYTES = 1 << 22

_REMEMBERED_BYTES = 1 << 25
_PIECES_PER_CALL = 1024

# Concatenated in every order to test whether a tokenizer's tokens can span a split point.
_PROBE_PARTS = ("the", "'s", "é", "7", ".", ",", " ", "\n", " ")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Attributes:
        definition: The tokenizer's JSON. It is shipped with tasks, so executors do not need the file.
        size: The exclusive upper bound on token ids.
        cuttable: Whether tokenizing segments gives the same ids as tokenizing full texts. If not, texts are not split.
    """

    definition: str
    end_id: int
    size: int
    cuttable: bool

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        size = max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
        unsplit_vocab = cls(definition, end_id, size, False)
        split_vocab = cls(definition, end_id, size, True)
        probes = pa.array(map("".join, product(_PROBE_PARTS, repeat=3)))
        return (
            split_vocab
            if np.array_equal(
                Encoder(unsplit_vocab).encode(probes)[0],
                Encoder(split_vocab).encode(probes)[0],
            )
            else unsplit_vocab
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def worker_encoder(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a function that gets or creates the worker-local encoder, so a job's tasks share its cache."""
        # Each worker retains its own copy of a broadcast value for as long as its tasks use it.
        encoder_cache = spark.sparkContext.broadcast([])

        def get_encoder() -> Encoder:
            if not encoder_cache.value:
                encoder_cache.value.append(Encoder(self))
            return encoder_cache.value[0]

        return get_encoder


class Encoder:
    """A batch text encoder with a size-bounded cache of segment token ids that is reused across batches."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of each text's token ids followed by ``end_id``. Null text is treated as empty."""
        data, text_offsets = to_ragged_bytes(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._vocabulary.cuttable
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_binary_array(data, split_points).dictionary_encode()
        cache_slots = self._slots_of(segments.dictionary)
        starts = self._bounds[cache_slots]
        segment_indices = segments.indices.to_numpy()
        lengths = (self._bounds[cache_slots + 1] - starts)[segment_indices]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, text_offsets)
        ]
        token_ids = np.insert(
            self._ids[concat_ranges(starts[segment_indices], lengths)],
            token_offsets[1:],
            self._vocabulary.end_id,
        )
        return token_ids, token_offsets + np.arange(len(token_offsets))

    def _slots_of(self, segments: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct segment, tokenizing and caching any misses first."""
        if self._ids.nbytes + self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        match_indices = pc.index_in(self._pieces, segments)
        cache_slots = np.full(len(segments), -1)
        cache_slots[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        cache_misses = segments.filter(cache_slots < 0)
        cache_slots[cache_slots < 0] = len(self._pieces) + np.arange(len(cache_misses))
        texts = cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL]
            token_ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._bounds = np.append(
            self._bounds,
            len(self._ids) + np.fromiter(map(len, token_ids), np.int64).cumsum(),
        )
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(token_ids), self._ids.dtype)
        )
        return cache_slots

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, self._vocabulary.id_type)
        self._bounds = np.zeros(1, np.int64)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where the text can be split.

    Splits fall before a space or newline that follows a visible character, and before a period or comma that follows
    a lowercase ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Characters with a UTF-8 lead byte in this range are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_split_point[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_split_point

"""Store a corpus as Huffman-encoded token ids, in files that support block-level random access.

All files share one Huffman code, built from corpus-wide token frequencies. File names sort in ``doc_id`` order, and
the ``manifest`` Parquet table lists each file with its first and last document id and its global token offset.

File layout (little-endian): a ``_HEADER_FORMAT`` header; one code-length byte per token id; one ``_DOCUMENT_DTYPE``
entry per document; one 64-bit checkpoint per block (its bit offset in the payload), plus one for the end of the
payload; and the payload itself.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    Batches,
    rows_to_batch,
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    rechunk_batches,
    slice_by_size,
    tuples,
)
from stallbook.llm.frames import map_batches, select_aliased, materialize
from stallbook.llm.huffman import (
    HuffmanCode,
    block_starts,
    blocks_per_document,
    limited_code_lengths,
)
from stallbook.llm.shared_files import (
    create_output_folder,
    open_file,
    write_file_atomically,
)
from stallbook.llm.tokens import ENCODE_BATCH_BYTES, Encoder, Vocabulary
from stallbook.operators.numbering import compute_prefix_sums
from stallbook.session import shuffle_partitions
from stallbook.storage.files import Location
from stallbook.storage.scratch import discard, scratch_scope

# Magic bytes, vocabulary size, tokens per block, document count, block count.
_HEADER_FORMAT = "<8sIIQQ"
_MAGIC = b"TOKHUFF1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype("<i8")

_DECODE_BATCH_TOKENS = 1 << 20

_TOKEN_IDS_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})
_TOKEN_COUNT_SCHEMA = pa.schema({"id": pa.int64(), "count": pa.int64()})
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "bits": pa.binary(),
        "checkpoints": pa.binary(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    max_code_bits: int = 18,
    block_ids: int = 512,
    file_bytes: int = 1 << 26,
) -> None:
    """Tokenize each ``text``, append the end-of-document token, and write to a new folder in ``doc_id`` order.

    Texts are tokenized once and Huffman-encoded before sorting, so only compressed bytes are shuffled.

    Null or empty text yields only the end-of-document token. A document is never split across files. Rows with
    duplicate ids are all written consecutively, and null ids sort last. Empty input yields an empty manifest.
    Other columns are ignored.
    """
    output_uri = create_output_folder(docs_df.sparkSession, folder)
    with scratch_scope():
        texts_df = select_aliased(
            docs_df, doc_id=F.col("doc_id").cast("bigint"), text="text"
        )
        tokenized_df = materialize(
            map_batches(
                texts_df,
                partial(
                    _tokenize, encoder=vocabulary.worker_encoder(docs_df.sparkSession)
                ),
                _TOKEN_IDS_SCHEMA,
            )
        )
        code = HuffmanCode(
            limited_code_lengths(
                _count_token_ids(tokenized_df, vocabulary), max_code_bits
            ),
            block_ids,
        )
        encoded_df = materialize(
            map_batches(
                tokenized_df,
                partial(_encode, code=code, id_type=vocabulary.id_type),
                _ENCODED_SCHEMA,
            )
        )
        discard(tokenized_df)

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("bits")]
        sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_partition = partial(
            _write_files, folder=output_uri, code=code, file_bytes=file_bytes
        )
        manifest_df = materialize(
            map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
        )
        compute_prefix_sums(
            manifest_df, ["file"], {"start": F.col("n_tokens")}
        ).rows.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).
    If ``between`` is set, only documents with an id in that inclusive range are returned, and only their blocks
    are read.
    """
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    if between:
        ends_before_range = F.coalesce(F.col("last_id") < between[0], F.lit(False))
        manifest_df = manifest_df.where(
            (F.col("first_id") <= between[1]) & ~ends_before_range
        )
    manifest_df = manifest_df.select("file", "start").repartition(
        shuffle_partitions(spark)
    )
    return map_batches(
        manifest_df,
        partial(_read_files, folder=Location(spark, folder).uri, between=between),
        _DECODED_SCHEMA,
    )


def _tokenize(batches: Batches, encoder: Callable[[], Encoder]) -> Batches:
    for batch in rechunk_batches(batches, "text", ENCODE_BATCH_BYTES):
        yield pa.record_batch(
            [batch["doc_id"], to_binary_array(*encoder().encode(batch["text"]))],
            schema=_TOKEN_IDS_SCHEMA,
        )


def _count_token_ids(tokenized_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count each token id in the corpus. The data collected to the driver is bounded by the vocabulary size."""
    vocabulary_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition_tokens(batches: Batches) -> Batches:
        partial_counts = np.zeros(vocabulary_size, np.int64)
        for batch in rechunk_batches(batches, "ids"):
            partial_counts += np.bincount(
                to_ragged_bytes(batch["ids"])[0].view(id_type),
                minlength=vocabulary_size,
            )
        yield pa.record_batch(
            [np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]],
            schema=_TOKEN_COUNT_SCHEMA,
        )

    totals = (
        map_batches(
            tokenized_df.select("ids"), count_partition_tokens, _TOKEN_COUNT_SCHEMA
        )
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return counts


def _encode(batches: Batches, code: HuffmanCode, id_type: np.dtype) -> Batches:
    for batch in rechunk_batches(batches, "ids", 1 << 17):
        data, offsets = to_ragged_bytes(batch["ids"])
        n_tokens = np.diff(offsets) // id_type.itemsize
        bits, byte_offsets, checkpoints = code.encode(data.view(id_type), n_tokens)
        checkpoint_offsets = lengths_to_offsets(
            blocks_per_document(n_tokens, code.block_ids)
        )
        encoded_columns = to_binary_array(bits, byte_offsets), to_binary_array(
            checkpoints.astype(_CHECKPOINT_DTYPE), checkpoint_offsets
        )
        yield pa.record_batch(
            [batch["doc_id"], n_tokens, *encoded_columns], schema=_ENCODED_SCHEMA
        )


def _write_files(
    batches: Batches, folder: str, code: HuffmanCode, file_bytes: int
) -> Batches:
    for file_index, docs in enumerate(
        _coalesce_batches(
            rechunk_batches(batches, "bits", min(file_bytes, 1 << 20)), file_bytes
        )
    ):
        file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}.tokens"
        write_file_atomically(f"{folder}/{file_name}", _serialize_file(docs, code))
        first_id = docs["doc_id"][0].as_py()
        last_id = docs["doc_id"][-1].as_py()
        yield rows_to_batch(
            [(file_name, first_id, last_id, docs["n_tokens"].to_numpy().sum())],
            _MANIFEST_SCHEMA,
        )


def _coalesce_batches(chunks: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_file(docs: pa.RecordBatch, code: HuffmanCode) -> bytes:
    n_tokens = docs["n_tokens"].to_numpy()
    entries = np.empty(len(docs), _DOCUMENT_DTYPE)
    entries["doc_id"] = docs["doc_id"].fill_null(0)
    entries["lacks_id"] = docs["doc_id"].is_null()
    entries["n_tokens"] = n_tokens
    payload, byte_offsets = to_ragged_bytes(docs["bits"])
    doc_bit_offsets = np.repeat(
        8 * byte_offsets[:-1], blocks_per_document(n_tokens, code.block_ids)
    )
    checkpoints = np.append(
        doc_bit_offsets
        + to_ragged_bytes(docs["checkpoints"])[0].view(_CHECKPOINT_DTYPE),
        8 * len(payload),
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(code.lengths),
        code.block_ids,
        len(docs),
        len(doc_bit_offsets),
    )
    return b"".join(
        [
            header,
            code.lengths,
            entries.tobytes(),
            checkpoints.astype(_CHECKPOINT_DTYPE),
            payload,
        ]
    )


def _read_files(
    batches: Batches, folder: str, between: tuple[int, int] | None
) -> Batches:
    for file_name, file_token_offset in chain.from_iterable(map(tuples, batches)):
        with open_file(f"{folder}/{file_name}") as file:
            yield from _read_file(file, file_token_offset, between)


def _read_file(
    file: pa.NativeFile, file_token_offset: int, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    magic, vocabulary_size, block_ids, n_docs, n_blocks = struct.unpack(
        _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("not a token file")
    code = HuffmanCode(np.frombuffer(file.read(vocabulary_size), np.uint8), block_ids)
    entries = np.frombuffer(
        file.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
    )
    checkpoints = np.frombuffer(
        file.read((n_blocks + 1) * _CHECKPOINT_DTYPE.itemsize), _CHECKPOINT_DTYPE
    )
    payload_offset = file.tell()

    n_tokens = entries["n_tokens"].astype(np.int64)
    token_offsets = file_token_offset + lengths_to_offsets(n_tokens)
    block_offsets = lengths_to_offsets(blocks_per_document(n_tokens, block_ids))
    block_sizes = np.diff(block_starts(n_tokens, block_ids), append=n_tokens.sum())
    selected_indices = np.arange(n_docs)
    if between:
        selected_indices = selected_indices[
            ~entries["lacks_id"]
            & (entries["doc_id"] >= between[0])
            & (entries["doc_id"] <= between[1])
        ]
    for start, stop in slice_by_size(n_tokens[selected_indices], _DECODE_BATCH_TOKENS):
        doc_indices = selected_indices[start:stop]
        block_slice = slice(
            block_offsets[doc_indices[0]], block_offsets[doc_indices[-1] + 1]
        )
        start_byte = checkpoints[block_slice.start] // 8
        end_byte = checkpoints[block_slice.stop] // 8
        data = file.read_at(end_byte - start_byte, payload_offset + start_byte)
        token_ids = code.decode(
            data, checkpoints[block_slice] - 8 * start_byte, block_sizes[block_slice]
        )
        doc_ids = pa.array(
            entries["doc_id"][doc_indices], mask=entries["lacks_id"][doc_indices]
        )
        columns = [
            doc_ids,
            token_offsets[doc_indices],
            n_tokens[doc_indices],
            to_binary_array(token_ids, lengths_to_offsets(n_tokens[doc_indices])),
        ]
        yield pa.record_batch(columns, schema=_DECODED_SCHEMA)

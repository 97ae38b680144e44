"""Tests that packing assigns every token to exactly one piece and fills sequences by harmonic size class."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.llm import jobs
from stallbook.llm.packing import pack_documents, build_padded_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    prose,
)

WORD_BPE_FILE = "word_bpe_49k.json"


def group_and_validate_sequences(pieces, capacity):
    """Group pieces by sequence, asserting that they are contiguous, fit the capacity and match their size class."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        if size_class := sequence_pieces[0].size_class:
            assert [capacity // piece.length for piece in sequence_pieces] == [
                size_class
            ] * size_class
    return sequences


@pytest.mark.parametrize("max_slack", [0, 2, 64])
def test_pieces_cover_every_token_exactly_once(spark, max_slack):
    rng = random.Random(5)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(rng, 20_000),
                *(prose(rng, rng.randint(1, 60)) for _ in range(300)),
            ]
        )
    )
    texts[None] = "no id"
    rows = [*texts.items(), (20, texts[20]), (20, texts[20])]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        jobs.load_packing_vocabulary(),
        capacity=64,
        max_slack=max_slack,
    )
    pieces = packed_df.collect()
    expected_ids = dict(
        zip(texts, reference_token_ids(WORD_BPE_FILE, texts.values(), 1), strict=True)
    )
    sequences = group_and_validate_sequences(pieces, 64)

    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    assert packed_tokens == Counter(
        (doc_id, len(expected_ids[doc_id]), *token)
        for doc_id, _ in rows
        for token in enumerate(expected_ids[doc_id])
    )
    assert all(
        64 // piece.size_class - piece.length <= max_slack
        for piece in pieces
        if piece.size_class
    )
    for sequence in build_padded_sequences(packed_df, 64, pad_id=9).collect():
        unpadded_bytes = b"".join(
            piece.ids for piece in sequences[sequence.sequence_id]
        )
        assert sequence.ids == unpadded_bytes + (9).to_bytes(4, "little") * (
            64 - len(unpadded_bytes) // 4
        )


def test_sequence_ids_follow_custom_order(spark, many_tasks):
    docs_df = make_documents_df(spark, [(doc_id, "a b c") for doc_id in range(200)])
    packed_df = pack_documents(
        docs_df, jobs.load_packing_vocabulary(), capacity=4, order=[-F.col("doc_id")]
    )
    assert [
        piece.doc_id
        for piece in sorted(packed_df.collect(), key=lambda p: p.sequence_id)
    ] == list(range(199, -1, -1))


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents_df(spark, []), jobs.load_packing_vocabulary()
    ).isEmpty()


def test_job_packs_reference_token_ids_with_under_one_percent_padding(
    spark, sample_dir, sample_documents
):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    expected_ids = dict(
        zip(texts, reference_token_ids(WORD_BPE_FILE, texts.values(), 1), strict=True)
    )
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_offsets[piece.doc_id]
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                expected_ids[piece.doc_id][piece.start : doc_offsets[piece.doc_id]],
                "<u4",
            )
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected_ids.items()
    }
    assert doc_offsets.total() > 0.99 * 2048 * len(
        group_and_validate_sequences(pieces, 2048)
    )

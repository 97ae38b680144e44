"""Test parity with the reference tokenizer, optimal length-limited Huffman coding and token file round trips."""

import heapq
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from stallbook.llm import jobs, tokens
from stallbook.llm.huffman import HuffmanCode, limited_code_lengths
from stallbook.llm.token_files import read_token_files, write_token_files
from stallbook.llm.tokens import Encoder, Vocabulary
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    prose,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    rng = random.Random(2)
    vocabulary = Vocabulary.load(name, end_id=1)
    fragments = [
        *"ab'sT1.,;!  \n\n\t\r \u0085 　éèΣİ̸́漢<",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    encoder = Encoder(vocabulary)
    assert vocabulary.cuttable
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        *(
            [("".join(rng.choices(fragments, k=12))) for _ in range(500)]
            for _ in range(8)
        ),
    ):
        assert encode_texts(encoder, texts) == reference_token_ids(name, texts, 1)


def test_text_is_not_chunked_when_tokens_span_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    vocabulary = Vocabulary.load("spanning.json", 70_000, str(tmp_path))
    assert encode_texts(Encoder(vocabulary), ["e e"]) == [[2, 0, 70_000]]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 2, 4, 9, 30, 100])
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    lengths = limited_code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_non_binding_length_limit_matches_huffman_cost():
    counts = np.random.default_rng(3).integers(0, 50, 300)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        cost += merged
    assert limited_code_lengths(counts, 20) @ counts == cost
    assert limited_code_lengths(np.array([0, 7, 0]), 4).tolist() == [0, 1, 0]
    with pytest.raises(ValueError, match="bits"):
        limited_code_lengths(counts, 8)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    data, offsets, checkpoints = code.encode(np.array([0, 1, 2, 3, 1]), np.array([5]))
    assert data[: offsets[-1]].tolist() == [0b10_0_110_11, 0b1_0_000000]
    assert checkpoints.tolist() == [0, 3, 9]
    assert code.decode(
        data.tobytes(), checkpoints[[2, 1]], np.array([1, 2])
    ).tolist() == [1, 2, 3]


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, tmp_path, many_tasks):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 150_000),
        *(prose(rng, 40) for _ in range(60)),
    ]
    rows = [
        *zip(range(-5, 10**12, 10**10), texts, strict=False),
        *[(10**12, "twice")] * 2,
        (None, "no id"),
    ]
    shuffled_df = make_documents_df(spark, rng.sample(rows, len(rows)))
    write_token_files(
        shuffled_df,
        str(tmp_path),
        Vocabulary.load(BYTE_BPE_FILE, 0),
        max_code_bits=11,
        block_ids=7,
        file_bytes=300,
    )
    assert len(list(tmp_path.glob("*.tokens"))) > 8

    token_ids = reference_token_ids(BYTE_BPE_FILE, [text for _, text in rows], 0)
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], next(offsets), len(ids), np.array(ids, "<u4").tobytes())
        for row, ids in zip(rows, token_ids)
    ]
    assert (
        list(
            map(
                tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect()
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            read_token_files(spark, str(tmp_path), between=(rows[20][0], 10**12))
        )
        == expected[20:-1]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_and_single_token_corpus(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), Vocabulary.load(BYTE_BPE_FILE, 0)
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 1, bytes(4))
    ] * len(rows)


def test_job_checksums_match_reference_token_ids(spark, sample_dir, sample_documents):
    token_ids = reference_token_ids(
        BYTE_BPE_FILE, [doc["text"] for doc in sample_documents], 0
    )
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    assert collect_sorted_rows(jobs.stored_token_ids(spark, sample_dir)) == [
        (doc["doc_id"], next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids in zip(sample_documents, token_ids, strict=True)
    ]

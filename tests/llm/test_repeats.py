"""Test that the sharded suffix array finds the same repeated spans as a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stallbook.llm import jobs
from stallbook.llm.difference_cover import build_suffix_array
from stallbook.llm.repeats import find_repeats, remove_repeats
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
)


def brute_force_repeated_spans(texts, width):
    """Yield each text's repeated byte spans and the bytes outside those spans."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + width])
        for data in texts
        for i in range(len(data) - width + 1)
    )
    for data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[hash(data[i : i + width])] > 1:
                mask[i : i + width] = b"\1" * width
        yield [run.span() for run in re.finditer(b"\1+", mask)], bytes(
            b for b, masked in zip(data, mask) if not masked
        )


def assert_matches_brute_force(spark, rows, width, **options):
    actual = find_repeats(make_documents_df(spark, rows), width, **options).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in actual)
    expected = zip(
        rows, brute_force_repeated_spans([text for _, text in rows], width), strict=True
    )
    assert Counter(
        (row.doc_id, *map(tuple, row.spans), bytes(row.kept_bytes)) for row in actual
    ) == Counter(
        (doc_id, *spans, kept_bytes) for (doc_id, _), (spans, kept_bytes) in expected
    )


@pytest.mark.parametrize("alphabet", [[1], [1, 2], [1, 2, 3, 256], [5, 2**40, 2**41]])
def test_suffixes_are_sorted(alphabet):
    rng = random.Random(6)
    for length in [*range(40), 300, 301, 302]:
        text = rng.choices(alphabet, k=length)
        assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
            range(length), key=lambda i: text[i:]
        )


def test_finds_repeats_at_length_threshold_and_in_edge_case_rows(spark):
    rng = random.Random(7)
    exact, short, spanning, duplicate = (
        rng.randbytes(200).hex()[:length] for length in (400, 399, 400, 400)
    )
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{exact}>{short}!",
        f"[{exact}]{short}?",
        spanning,
        spanning[:200],
        spanning[200:],
        "z" * 400,
        "y" * 401,
        "xw" * 3000,
        long_text,
        replace_random_words(rng, long_text[50_000:60_000], 20),
        "é" + "漢" * 134 + "é",
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (99, duplicate),
            (99, duplicate),
            (99, short),
            (None, exact),
        ],
        400,
    )


@pytest.mark.parametrize(("width", "shard_bytes"), [(1, 10**6), (13, 10**6), (12, 200)])
def test_finds_dense_repeats_even_when_anchors_overflow_shards(
    spark, no_broadcasts, width, shard_bytes
):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices(["a", "b", "é", "abababab"], k=rng.randint(0, 60)))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), width, shard_bytes=shard_bytes
    )


def test_remove_repeats_preserves_valid_utf8_and_columns_and_drops_emptied_documents(
    spark,
):
    # The repeat in the first two rows starts and ends mid-character: they share the last byte of the character
    # before the passage and the first byte of the character after it.
    rows = [
        (1, "a©0123456789éb"),
        (2, "cé0123456789èd"),
        (3, " 0123456789\n"),
        (4, None),
        (5, ""),
        (6, "clean é"),
    ]
    docs_df = make_documents_df(spark, rows)
    trimmed_df = remove_repeats(docs_df, 10)
    assert trimmed_df.columns == docs_df.columns
    assert [row[:3] for row in collect_sorted_rows(trimmed_df)] == [
        (*row, "extra") for row in [(1, "ab"), (2, "cd"), *rows[3:]]
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    expected = zip(
        sample_documents,
        brute_force_repeated_spans([doc["text"] for doc in sample_documents], 400),
        strict=True,
    )
    assert collect_sorted_rows(jobs.removed_repeats(spark, sample_dir)) == [
        (
            doc["doc_id"],
            (n_bytes := len(doc["text"].encode())),
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )
        for doc, (spans, kept_bytes) in expected
        for digest in [hashlib.sha256(kept_bytes).hexdigest()]
    ]

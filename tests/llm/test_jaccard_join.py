"""Tests that the parity-sketch join finds exactly the same groups as a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from stallbook.llm import jobs
from stallbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from stallbook.llm.parity_sketch import JaccardSimilarity, build_folded_sketch
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
)


def brute_force_clusters(rows, similarity):
    shingle_sets = []
    for _, text in rows:
        words, shingle_size = (
            text or ""
        ).encode().lower().split(), similarity.shingle_words
        shingle_sets.append(
            {
                b" ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = np.array([doc_id for doc_id, _ in rows])
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            labels[labels == max(labels[[i, j]])] = min(labels[[i, j]])
    return sorted(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            labels.tolist(),
            strict=True,
        )
    )


def generate_near_duplicate_texts(rng):
    """Generate copies of varying length around each threshold, transitive chains and unrelated texts sharing a prefix."""
    shared_prefix = prose(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two words", "ÜNÏ", "ünï"]
    for num_words in (4, 7, 12, 20, 33, 36, 66, 70, 130, 140, 270, 3000):
        text = prose(rng, num_words)
        texts += [
            replace_random_words(rng, text, rng.randint(0, num_words // 25 + 1))
            for _ in range(8)
        ]
        texts += [
            " ".join(text.split()[: round(num_words * fraction)])
            for fraction in (0.9, 0.86, 0.75, 0.64, 0.5)
        ]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    return texts + [
        f"{shared_prefix} {prose(rng, rng.randint(1, 40))}" for _ in range(60)
    ]


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-100, 10**6), len(texts)), texts, strict=True))


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sketches_bound_symmetric_difference_and_similar_sets_share_a_block_in_any_order(
    percent,
):
    rng = np.random.default_rng(percent)
    similarity = JaccardSimilarity(1, percent)
    for union_size in [*range(1, 150), 1000, 1024, 1100, 5000]:
        overlap = -(-union_size * percent // 100)
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        num_left_only = rng.integers(union_size - overlap + 1)
        token_sets = np.sort(tokens[: num_left_only + overlap]), np.sort(
            tokens[num_left_only:]
        )
        assert similarity.holds(*token_sets)
        assert (
            np.bitwise_count(
                build_folded_sketch(token_sets[0], 2)
                ^ build_folded_sketch(token_sets[1], 2)
            ).sum()
            <= union_size - overlap
        )

        band = min(map(len, token_sets)).bit_length()
        assert all(band in similarity.bands(len(token_set)) for token_set in token_sets)
        blocks = [similarity.blocks(token_set, band) for token_set in token_sets]
        num_shared = len(np.intersect1d(blocks[0][1], blocks[1][1]))
        assert num_shared and all(
            len(signatures) - num_shared < prefix_length
            for prefix_length, signatures in blocks
        )


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(4, 85), JaccardSimilarity(5, 80), JaccardSimilarity(2, 50)],
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(similarity.percent)
    rows = assign_random_ids(rng, generate_near_duplicate_texts(rng))
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), similarity)
    ) == brute_force_clusters(rows, similarity)


def test_tiling_large_group_preserves_connectivity(spark, no_broadcasts):
    rng = random.Random(15)
    similarity = JaccardSimilarity(4, 85)
    words = prose(rng, 200).split()
    # Edit positions come from a small pool, so each text shares blocks with many others but is similar to few.
    edit_sets = [set(rng.sample(range(5, 200, 8), 5)) for _ in range(250)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in edit_sets
    ]
    rows = assign_random_ids(
        rng,
        [
            *texts,
            *(
                replace_random_words(rng, " ".join(words), rng.randint(1, 6))
                for _ in range(100)
            ),
        ],
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), similarity, tile_shingles=600
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows, similarity)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rng = random.Random(16)
    long_text = prose(rng, 200_000)
    short_text = prose(rng, 200)
    rows = [
        (5, long_text),
        (3, replace_random_words(rng, long_text, 9)),
        (None, long_text),
        (3, short_text),
        (3, short_text),
        (8, None),
        (9, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "alone")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row[:2] for row in collect_sorted_rows(deduplicated_df)} == {
        rows[1],
        rows[3],
        rows[5],
        rows[6],
        (None, "alone"),
    }
    assert deduplicated_df.count() == 5
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    )
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (3, 3),
        (5, 3),
        (8, 8),
        (9, 9),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    assert collect_sorted_rows(
        jobs.duplicate_groups(spark, sample_dir)
    ) == brute_force_clusters(rows, JaccardSimilarity(4, 85))

"""Test that the threshold algorithm matches brute-force top-k search and terminates early when possible."""

import math
import random

import numpy as np
import pytest

from stallbook.llm import equivalent_sql, jobs
from stallbook.llm.threshold_search import SortedLists, quantize, top_inner_products
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import make_documents_df

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(1, 3), (3, 2), (20, 50), (4, 2**20), (4, 2**29)]
)
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, dimensions, largest):
    rng = random.Random(dimensions)
    vectors = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(dimensions)])
        for vec_id in range(-20, 200)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(200, 320)]
    vectors += [(320, [0] * dimensions), (330, []), (340, [1])]
    rng.shuffle(vectors)
    vectors_df = make_documents_df(
        spark, [*vectors, (400, None), (410, [1, None]), (None, [9])], SCHEMA
    )
    top_k_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        5,
        shard_rows=120,
        block_rows=16,
    )
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k([row for row in vectors if row[0] % 10 == 0], vectors, 5)
    )


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(10).normal(0, 1000, (20_000, 3)).round()
    queries = np.array([[3.0, -2, 1], [0, 5, 1]])
    result = SortedLists(np.arange(len(vectors)), vectors).search(
        np.array([-1, -1]), queries, 10
    )
    assert (np.sort(result.scores) == np.sort(queries @ vectors.T)[:, -10:]).all()
    assert result.scored.max() < len(vectors) / 5


def test_handles_fewer_than_k_rows_duplicates_and_empty_input(spark):
    vectors_df = make_documents_df(spark, [(1, [2]), (1, [2]), (2, [3])], SCHEMA)
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
        (2, 2, 1, 6),
    ]
    assert top_inner_products(vectors_df.limit(0), vectors_df, 20).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0), 20).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001, 0.02], None, [None], [math.nan], [1.0, -math.inf], []]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding", 64)).collect()] == [
        [32, -1, 1],
        *[None] * 4,
        [],
    ]


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.best_matches(spark, sample_dir), equivalent_sql.BEST_MATCHES, sample_dir
    )

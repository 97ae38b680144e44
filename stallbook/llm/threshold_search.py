"""Exact top-k inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards, each with one sorted list per dimension. A query scans each list in the
direction given by the sign of its component and computes the full score of every vector it encounters. The values at
the current depth give an upper bound on the score of any unseen vector, and the scan stops once that bound falls
below the query's k-th best score.

Queries are grouped into blocks that scan the lists together, doubling the depth at each step. A task holds one shard
and one block at a time, and emits at most k results per query.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.llm.frames import select_aliased, materialize_with_metrics

_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))

_NO_SCORE = np.iinfo(np.int64).min
_SCORE_BATCH_SIZE = 1 << 20


class SearchResults(NamedTuple):
    """Each query's top-k row indices (unordered), their scores, and the number of rows scored."""

    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    The result is null if the vector is null or has a null or non-finite component.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    *,
    shard_rows: int = 1 << 14,
    block_rows: int = 1 << 12
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller
    ``vec_id``, and a query never matches a row with its own id. Rows with a null id, vector or component are dropped.
    Shorter or empty vectors are zero-padded. Duplicate vectors are ranked separately, while queries are deduplicated
    by id, keeping the lexicographically largest vector. The result is empty if either input is empty.
    If a score could overflow 64 bits, an error is raised rather than returning an incorrect ranking.
    """
    vectors_df, vector_metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors_df), count=F.count("*")
    )
    queries_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries_df, query_metrics = materialize_with_metrics(queries_df, count=F.count("*"))
    n_shards = vector_metrics["count"] // shard_rows + 1
    n_blocks = query_metrics["count"] // block_rows + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(bucket_col, F.pmod(F.hash("vec_id"), n_buckets))
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    grouped_vectors = bucket_and_replicate(
        vectors_df, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    grouped_queries = bucket_and_replicate(
        queries_df, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    hits_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        partial(_search_shard, k=k), from_arrow_schema(_HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """A vector index with one sorted list per dimension. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> SearchResults:
        """Run the threshold algorithm for a block of queries. Unfilled result slots hold ``_NO_SCORE``."""
        shape = len(queries), k
        results = SearchResults(
            np.zeros(shape, np.int64),
            np.full(shape, _NO_SCORE),
            np.zeros(len(queries), np.int64),
        )
        active_indices = np.arange(len(queries))
        is_unseen = np.ones(len(self._ids), bool)
        depth = 0
        while len(active_indices) and is_unseen.any():
            active_queries = queries[active_indices]
            next_depth = min(2 * depth + 1, len(self._ids))
            is_scanned = np.zeros_like(is_unseen)
            is_scanned[
                self._rows[::-1][depth:next_depth, (active_queries >= 0).any(axis=0)]
            ] = True
            is_scanned[
                self._rows[depth:next_depth, (active_queries < 0).any(axis=0)]
            ] = True
            new_rows = np.flatnonzero(is_scanned & is_unseen)
            is_unseen[new_rows], depth = False, next_depth

            scores = (active_queries @ self._vectors[new_rows].T).astype(np.int64)
            scores[query_ids[active_indices, None] == self._ids[new_rows]] = _NO_SCORE
            _update_top_k(results, active_indices, new_rows, scores)

            # An unseen vector with a smaller id would win a tie, so the k-th score must strictly exceed the bound.
            upper_bounds = (
                np.maximum(active_queries, 0) @ self._values[-depth]
                + np.minimum(active_queries, 0) @ self._values[depth - 1]
            )
            active_indices = active_indices[
                results.scores[active_indices].min(axis=1) <= upper_bounds
            ]
        return results


def _update_top_k(
    results: SearchResults,
    active_indices: np.ndarray,
    new_rows: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge ``new_rows``, which must be in ascending order, into each active query's top-k results in place."""
    k = results.rows.shape[1]
    results.scored[active_indices] += len(new_rows)
    is_candidate = scores >= results.scores[active_indices].min(axis=1, keepdims=True)
    queries_to_trim = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 4 * k)
    is_candidate[queries_to_trim] = False
    is_candidate[
        queries_to_trim[:, None],
        np.argsort(~scores[queries_to_trim], axis=1, kind="stable")[:, :k],
    ] = True

    query_indices, candidate_indices = np.nonzero(is_candidate)
    all_query_indices = np.append(
        np.repeat(np.arange(len(active_indices)), k), query_indices
    )
    all_rows = np.append(results.rows[active_indices], new_rows[candidate_indices])
    all_scores = np.append(
        results.scores[active_indices], scores[query_indices, candidate_indices]
    )
    order = np.lexsort((all_rows, ~all_scores, all_query_indices))
    top_indices = order[
        np.searchsorted(all_query_indices[order], np.arange(len(active_indices)))[
            :, None
        ]
        + np.arange(k)
    ]
    results.rows[active_indices], results.scores[active_indices] = (
        all_rows[top_indices],
        all_scores[top_indices],
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = select_aliased(
        df,
        vec_id=F.col("vec_id").cast("bigint"),
        vector=F.col("vector").cast("array<bigint>"),
    )
    return df.where(
        F.isnotnull("vec_id")
        & F.forall("vector", lambda component: component.isNotNull())
    )


def _search_shard(block: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    return pa.Table.from_batches(
        (
            _iter_hit_batches(block, shard.sort_by("vec_id"), k)
            if len(block) and len(shard)
            else []
        ),
        _HIT_SCHEMA,
    )


def _iter_hit_batches(
    block: pa.Table, shard: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    matrix = _to_matrix(
        pa.chunked_array([*block["vector"].chunks, *shard["vector"].chunks])
    )
    queries, vectors = np.split(
        matrix.astype(_select_exact_dtype(*np.split(matrix, [len(block)]))),
        [len(block)],
    )
    query_ids = block["vec_id"].to_numpy()
    vector_ids = shard["vec_id"].to_numpy()
    sorted_lists = SortedLists(vector_ids, vectors)
    batch_size = max(_SCORE_BATCH_SIZE // len(vector_ids), 1)
    for start in range(0, len(queries), batch_size):
        results = sorted_lists.search(
            query_ids[start : start + batch_size],
            queries[start : start + batch_size],
            k,
        )
        query_indices, hit_indices = np.nonzero(results.scores != _NO_SCORE)
        hits = [
            query_ids[start + query_indices],
            vector_ids[results.rows[query_indices, hit_indices]],
            results.scores[query_indices, hit_indices],
        ]
        yield pa.record_batch(hits, schema=_HIT_SCHEMA)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes every inner product without rounding."""
    score_bound = np.abs(queries.astype(float)).max(axis=0) @ np.abs(
        vectors.astype(float)
    ).max(axis=0)
    for bits, dtype in ((23, np.float32), (52, np.float64), (62, np.int64)):
        if score_bound < 2**bits:
            return dtype
    raise OverflowError("inner products of these vectors may not fit 64 bits")

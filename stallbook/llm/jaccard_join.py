"""Group near-duplicate documents using an exact Jaccard similarity join on parity sketch blocks.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a block within a size band are candidates. Prefix filtering keeps only each node's rarest blocks,
   as many as the pigeonhole principle requires. Most nodes have that many unique blocks and are pruned, and
   boilerplate generates no candidates.
3. Nodes that share a block are bucketed by their smallest node id (``hub``). A task filters a bucket by Hamming
   distance, verifies close pairs on their shingles, and returns a spanning forest. Pairs are never materialized.
4. A bucket too large for one task is split into tiles. Comparing every tile with the first connects most nodes.
   Only the unresolved nodes, those outside the largest component, are then compared with all others, tile by tile.
"""

from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    Batches,
    rows_to_batch,
    lengths_to_offsets,
    rechunk_batches,
    tuples,
)
from stallbook.llm.frames import (
    ROW_KEY,
    with_hash_join_hint,
    map_batches,
    select_aliased,
    row_key,
    materialize,
    materialize_with_metrics,
    unwrap_rows,
    wrap_rows,
)
from stallbook.llm.parity_sketch import JaccardSimilarity
from stallbook.operators.components import find_component_roots
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import discard

_BAND_TYPE = pa.struct(
    {"band": pa.int8(), "enough": pa.int32(), "blocks": pa.list_(pa.int64())}
)
_SKETCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", *ROW_KEY, "n_shingles"], pa.int64()),
        "set": pa.binary(),
        "bands": pa.list_(_BAND_TYPE),
    }
)
_EDGE_SCHEMA = pa.schema({"first": pa.int64(), "second": pa.int64()})

_TILE_NODES = 512
_EDGE_BATCH_SIZE = 10_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id) per document.

    A null, empty or blank ``text`` has no shingles and matches nothing. Long texts are not truncated.
    Rows with duplicate or null ids are preserved; a group with only null ids has a null ``component_id``.
    Empty input produces empty output, and other columns are ignored. A task compares at most two tiles of about
    ``tile_shingles`` shingles at a time.
    """
    return _assign_components(docs, similarity, tile_shingles).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Keep one row with the smallest id per ``find_near_duplicate_groups`` group, with all columns unchanged."""
    components = _assign_components(docs, similarity, tile_shingles)
    duplicates = (
        components.groupBy(*ROW_KEY, "is_first")
        .count()
        .where("count > 1 or not is_first")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, repeated=F.count_if("is_first")
    )
    rows = wrap_rows(docs, **row_key("doc_id", "text")).join(
        with_hash_join_hint(duplicates.where("not is_first")), ROW_KEY, "left_anti"
    )
    return unwrap_rows(rows.dropDuplicates(ROW_KEY) if metrics["repeated"] else rows)


def _assign_components(
    docs: DataFrame, similarity: JaccardSimilarity, tile_shingles: int
) -> DataFrame:
    texts = select_aliased(
        docs,
        doc_id=F.col("doc_id").cast("bigint"),
        **row_key("doc_id", "text"),
        text=F.col("text").cast("binary"),
    )
    sketches = materialize(
        map_batches(
            texts, partial(_sketch_batches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    members = materialize(sketches.drop("bands"))
    by_shingle_set = sketches.where("n_shingles > 0").groupBy("set", "n_shingles")
    nodes = by_shingle_set.agg(
        F.min(F.struct(*ROW_KEY, "doc_id")).alias("first"),
        F.first("bands").alias("bands"),
    )
    node_sketches = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )
    discard(sketches)
    nodes = materialize(node_sketches.drop("bands"))
    buckets = _build_candidate_buckets(node_sketches)
    discard(node_sketches)

    roots = _find_connected_components(buckets, nodes, texts, similarity, tile_shingles)
    nodes_with_roots = nodes.join(roots, "node", "left").select(
        "set", "first", F.coalesce("root", "node").alias("root")
    )
    representatives = nodes_with_roots.groupBy("root").agg(
        F.min("first").alias("first")
    )
    set_representatives = materialize(
        skew_join(
            nodes_with_roots.drop("first"),
            representatives,
            ["root"],
            by=["set"],
            keys_like=roots,
        ).drop("root")
    )
    discard(nodes, buckets, roots)
    doc_key = F.struct(*ROW_KEY, "doc_id")
    representative = F.coalesce("first", doc_key)
    components = skew_join(members, set_representatives, ["set"], "left", by=["id"])
    return components.withColumns(
        {"component_id": representative.doc_id, "is_first": representative == doc_key}
    )


def _build_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(hub, node)`` rows such that any two similar nodes share a bucket. Each bucket includes its hub."""
    bands = nodes.select("node", F.inline("bands"))
    n_skippable = (F.size("blocks") - F.col("enough")).alias("spare")
    postings = (
        bands.select("node", "band", n_skippable, "blocks")
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    shared_blocks = materialize(postings.groupBy("block").count().where("count > 1"))

    # Prefix filter: skip each node's ``spare`` most frequent blocks. Unique blocks cannot match and are omitted.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", "band").orderBy(F.desc("count"), "block")
    )
    ranked_postings = skew_join(
        postings, shared_blocks, ["block"], by=["node"]
    ).withColumn("place", frequency_rank)
    prefix_postings = materialize(
        ranked_postings.where("place > spare").select("block", "node")
    )
    block_hubs = (
        prefix_postings.groupBy("block")
        .agg(F.min("node").alias("hub"), F.count("*").alias("nodes"))
        .where("nodes > 1")
    )
    buckets = materialize(
        skew_join(prefix_postings, block_hubs, ["block"], by=["node"])
        .select("hub", "node")
        .distinct()
    )
    discard(shared_blocks, prefix_postings)
    return buckets


def _find_connected_components(
    buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
) -> DataFrame:
    """Find the similarity edges in each bucket and return ``node`` and ``root`` from ``find_component_roots``."""
    candidates = nodes.join(
        buckets.groupBy("node").agg(F.collect_list("hub").alias("hubs")), "node"
    )
    candidates = candidates.select(
        "node", "n_shingles", "hubs", "first.id", "first.text_hash"
    )
    candidate_texts = materialize(
        texts.drop("doc_id")
        .join(with_hash_join_hint(candidates), ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )
    members = candidate_texts.select(
        F.explode("hubs").alias("hub"), "node", "n_shingles", "text"
    )

    def count_tiles(condition: Column) -> Column:
        tile_fraction = F.least(
            F.greatest(F.col("n_shingles") / tile_shingles, F.lit(1 / _TILE_NODES)),
            F.lit(1),
        )
        return F.ceil(F.sum(F.when(condition, tile_fraction).otherwise(0)))

    bucket_sizes = (
        members.groupBy("hub")
        .agg(count_tiles(F.lit(True)).alias("tiles"))
        .where("tiles > 2")
    )
    large_buckets, metrics = materialize_with_metrics(bucket_sizes, hubs=F.count("*"))
    members = skew_join(members, large_buckets, ["hub"], "left", by=["node"])
    tile_id = F.pmod(F.xxhash64("node"), "tiles")
    cells = F.when(tile_id == 0, F.sequence(F.lit(1), F.col("tiles") - 1)).otherwise(
        F.array(tile_id)
    )
    edges = materialize(
        _find_edges_in_cells(
            members.withColumn("label", F.col("node")), cells, similarity
        )
    )
    roots = find_component_roots(edges, "first", "second")
    if metrics["hubs"]:
        labelled = members.where("tiles is not null").join(roots, "node", "left")
        labelled = materialize(labelled.withColumn("label", F.coalesce("root", "node")))
        largest_components = (
            labelled.groupBy("hub", "label")
            .count()
            .groupBy("hub")
            .agg(F.expr("max((count, label)).label as bulk"))
        )
        annotated = skew_join(
            labelled, materialize(largest_components), ["hub"], by=["node"]
        )
        is_unresolved = F.col("label") != F.col("bulk")
        tile_counts = annotated.groupBy("hub").agg(
            count_tiles(is_unresolved).alias("loose"),
            count_tiles(~is_unresolved).alias("firm"),
        )
        annotated = skew_join(
            annotated,
            materialize(tile_counts.where("loose > 0")),
            ["hub"],
            by=["node"],
            keys_like=labelled,
        )
        extra_edges = _find_edges_in_cells(
            annotated, _cells_with_unresolved_tiles(is_unresolved), similarity
        )
        roots = find_component_roots(
            materialize(extra_edges.union(roots)), "first", "second"
        )
        discard(labelled)
    discard(candidate_texts, large_buckets, edges)
    return roots


def _cells_with_unresolved_tiles(is_unresolved: Column) -> Column:
    """Return a node's cell ids, one per tile pair with an unresolved tile. Unresolved tiles are numbered first."""
    n_unresolved = F.col("loose")
    n_tiles = F.col("loose") + F.col("firm")
    node_hash = F.xxhash64("node")
    tile_id = F.when(is_unresolved, F.pmod(node_hash, n_unresolved)).otherwise(
        n_unresolved + F.pmod(node_hash, "firm")
    )
    other_tiles = F.array_remove(
        F.sequence(
            F.lit(0), F.when(is_unresolved, n_tiles).otherwise(n_unresolved) - 1
        ),
        tile_id,
    )
    return F.transform(
        other_tiles,
        lambda other: F.least(tile_id, other) * n_tiles + F.greatest(tile_id, other),
    )


def _find_edges_in_cells(
    members: DataFrame, cells: Column, similarity: JaccardSimilarity
) -> DataFrame:
    """Repartition members by bucket and cell, and return edges between the labels connected within each cell."""
    cell_members = members.select(
        "hub", F.explode(cells).alias("cell"), "label", "text"
    )
    cell_members = cell_members.repartition("hub", "cell").sortWithinPartitions(
        "hub", "cell"
    )
    return map_batches(
        cell_members,
        partial(_find_edges_in_batches, similarity=similarity),
        _EDGE_SCHEMA,
    )


def _sketch_batches(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    for batch in rechunk_batches(batches, "text"):
        shingle_sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
        bands = [
            [
                (band, *similarity.blocks(shingle_set, band))
                for band in similarity.bands(len(shingle_set))
            ]
            for shingle_set in shingle_sets
        ]
        band_structs = rows_to_batch(
            chain.from_iterable(bands), pa.schema(_BAND_TYPE)
        ).to_struct_array()
        columns = [
            pa.array([len(shingles) for shingles in shingle_sets]),
            pa.array([xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]),
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(doc_bands) for doc_bands in bands]),
                band_structs,
            ),
        ]
        yield pa.record_batch(
            [*batch.drop_columns("text").columns, *columns], schema=_SKETCH_SCHEMA
        )


def _find_edges_in_batches(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    edges = set()
    for _, cell_rows in groupby(
        chain.from_iterable(map(tuples, rechunk_batches(batches, "text"))),
        itemgetter(0, 1),
    ):
        initial_labels, shingle_sets = zip(
            *((label, similarity.shingles(text)) for *_, label, text in cell_rows),
            strict=True,
        )
        labels = similarity.groups(list(shingle_sets), np.array(initial_labels))
        edges.update(
            edge
            for edge in zip(initial_labels, labels.tolist(), strict=True)
            if edge[0] != edge[1]
        )
        if len(edges) >= _EDGE_BATCH_SIZE:
            yield rows_to_batch(edges, _EDGE_SCHEMA)
            edges = set()
    yield rows_to_batch(edges, _EDGE_SCHEMA)

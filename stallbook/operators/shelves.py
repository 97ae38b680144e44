"""Find the top-ranked items in a group (a shelf) that a buyer doesn't own, without cross-joining buyers and items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import materialize_unless_small, skew_join
from stallbook.operators.numbering import add_row_numbers

# Requests join to items by block, so rows fan out in the join rather than in the shuffle before it.
_POSITIONS_PER_BLOCK = 16
_BLOCKS_PER_CHUNK = 256


def get_unowned_candidates(
    requests_df: DataFrame,
    shelf_items_df: DataFrame,
    owned_df: DataFrame,
    *,
    buyer: str,
    shelf: str,
    item: str,
    best_first: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """For each request, return candidates guaranteed to include the shelf's top ``count`` unowned items.

    For a buyer who owns ``n`` items, these are among the first ``n + count``, so only those are scanned. The
    result has the columns of ``requests_df`` and ``shelf_items_df``, and excludes owned items.

    Args:
        requests_df: One row per ``buyer`` and ``shelf`` to search.
        shelf_items_df: One row per ``shelf`` and ``item``. ``best_first`` must order them without ties.
        owned_df: One row per ``buyer`` and ``item``. It is read twice.
    """
    ranked_df = add_row_numbers(shelf_items_df, [shelf, *best_first], "_position")
    bounds_df = ranked_df.groupBy(shelf).agg(
        F.min("_position").alias("_first"), F.max("_position").alias("_last")
    )
    owned_counts_df = owned_df.groupBy(buyer).agg(F.count("*").alias("_owned"))

    ranges_df = skew_join(requests_df, bounds_df, [shelf], by=[buyer])
    ranges_df = skew_join(
        ranges_df, owned_counts_df, [buyer], "left", by=[shelf], keys_like=requests_df
    )
    scan_limit = F.coalesce("_owned", F.lit(0)) + count
    ranges_df = ranges_df.withColumn(
        "_last", F.least("_last", F.col("_first") + scan_limit - 1)
    )

    # Bulk buyers have long ranges, so split ranges into chunks and repartition before exploding them into blocks.
    chunk_starts = F.sequence(
        _block_index("_first"), _block_index("_last"), F.lit(_BLOCKS_PER_CHUNK)
    )
    chunks_df = materialize_unless_small(
        ranges_df.withColumn("_block", F.explode(chunk_starts)).repartition(
            buyer, shelf, "_block"
        )
    )
    blocks = F.sequence(
        "_block",
        F.least(_block_index("_last"), F.col("_block") + (_BLOCKS_PER_CHUNK - 1)),
    )
    probes_df = chunks_df.withColumn("_block", F.explode(blocks))

    lookup_df = ranked_df.drop(shelf).withColumn("_block", _block_index("_position"))
    candidates_df = skew_join(probes_df, lookup_df, ["_block"], by=[buyer]).where(
        "_position between _first and _last"
    )
    return candidates_df.drop("_block", "_position", "_first", "_last", "_owned").join(
        owned_df, [buyer, item], "left_anti"
    )


def _block_index(position_col: str) -> Column:
    return F.expr(f"{position_col} div {_POSITIONS_PER_BLOCK}")

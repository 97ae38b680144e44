"""Exact set-similarity join for item pairs with many shared buyers, without self-joining very large baskets.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Buyers are weighted by the size of their largest
basket. If an item must share ``k`` buyers with another item, at least one of them is not among its ``k - 1``
heaviest. Candidate pairs are therefore generated only from each item's light buyers. Its heavy buyers, whose
baskets would produce quadratically many pairs, are looked up afterwards for the candidates that can still
qualify. There are no false negatives.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.joins import materialize_unless_small, skew_join
from stallbook.session import shuffle_partitions
from stallbook.storage.scratch import stage

# Baskets that generate candidates are salted into buckets of about this many items, one bucket per task. Baskets
# that fit in one bucket are cheaper to self-join than to look up, so their buyers all get the same minimum weight.
_STRIP_ITEMS = 64

_PAIR = ("item_a", "item_b", "buyers_a", "buyers_b")


def find_pairs_with_shared_buyers(
    purchases_df: DataFrame,
    item_col: str,
    buyer_col: str,
    occasion_col: str | None = None,
    *,
    min_shared: int,
    min_jaccard: Decimal = Decimal(0),
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` that meet both thresholds, with ``shared``, ``buyers_a`` and ``buyers_b``.

    If ``occasion_col`` is given (a column with low cardinality per buyer, such as a date), a buyer is shared only
    if they bought both items on the same occasion. Duplicate purchases count once.
    """
    occasion = F.col(occasion_col) if occasion_col else F.lit(0)
    lines_df = purchases_df.select(
        F.col(item_col).alias("item"),
        F.col(buyer_col).alias("buyer"),
        occasion.alias("occasion"),
    )
    lines_df = stage(lines_df.distinct())
    weighted_df = _add_buyer_weights(lines_df)
    cutoffs_df = stage(_compute_weight_cutoffs(weighted_df, min_shared, min_jaccard))
    lines_df = stage(
        skew_join(weighted_df, cutoffs_df, ["item"], by=["buyer"], keys_like=lines_df)
    )

    def meets_thresholds(shared_count: Column) -> Column:
        union_size = F.col("buyers_a") + F.col("buyers_b") - shared_count
        return (shared_count >= min_shared) & (
            shared_count >= union_size * F.lit(min_jaccard)
        )

    pairs_df = _generate_candidate_pairs(
        lines_df.where("weight <= cutoff"),
        min_jaccard,
        once_per_buyer=occasion_col is not None,
    )
    candidates_df = stage(
        pairs_df.where(meets_thresholds(F.col("shared") + F.col("heavy"))).drop("heavy")
    )
    partial_counts_df = candidates_df.drop("item").unionByName(
        _count_shared_heavy_buyers(candidates_df, lines_df)
    )
    totals_df = partial_counts_df.groupBy(*_PAIR).agg(F.sum("shared").alias("shared"))
    return totals_df.where(meets_thresholds(F.col("shared"))).select(
        "item_a", "item_b", "shared", "buyers_a", "buyers_b"
    )


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return F.when(condition, F.col(if_true)).otherwise(F.col(if_false))


def _add_buyer_weights(lines_df: DataFrame) -> DataFrame:
    weights_df = (
        lines_df.groupBy("buyer", "occasion")
        .count()
        .groupBy("buyer")
        .agg(F.max("count").alias("weight"))
    )
    bulk_buyers_df = materialize_unless_small(
        weights_df.where(F.col("weight") > _STRIP_ITEMS)
    )
    return skew_join(lines_df, bulk_buyers_df, ["buyer"], "left", by=["item"]).fillna(
        {"weight": _STRIP_ITEMS}
    )


def _compute_weight_cutoffs(
    lines_df: DataFrame, min_shared: int, min_jaccard: Decimal
) -> DataFrame:
    """For each item with enough ``buyers``, compute the ``cutoff`` weight and the number of ``heavy`` buyers above it.

    The window runs over an item's distinct weights, not over its buyers.
    """
    histogram_df = lines_df.groupBy("item", "weight").agg(
        F.count_distinct("buyer").alias("count")
    )
    weight_desc_window = Window.partitionBy("item").orderBy(F.desc("weight"))
    cumulative_df = histogram_df.withColumns(
        {
            "heavy": F.sum("count").over(weight_desc_window) - F.col("count"),
            "buyers": F.sum("count").over(Window.partitionBy("item")),
        }
    )
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("buyers") * F.lit(min_jaccard))
    )
    valid_cutoffs_df = cumulative_df.where(
        (F.col("buyers") >= min_shared) & (F.col("heavy") < min_overlap)
    )
    return valid_cutoffs_df.groupBy("item", "buyers").agg(
        F.min("weight").alias("cutoff"), F.max("heavy").alias("heavy")
    )


def _generate_candidate_pairs(
    prefix_df: DataFrame, min_jaccard: Decimal, once_per_buyer: bool
) -> DataFrame:
    """Return pairs that share a buyer at or below both items' cutoffs, with the count of such buyers as ``shared``.

    Any other shared buyer is among the ``heavy`` buyers of ``item``, the member of the pair with the lower cutoff.
    """
    num_partitions = shuffle_partitions(prefix_df.sparkSession)
    num_buckets = F.least(F.ceil(F.col("weight") / _STRIP_ITEMS), F.lit(num_partitions))
    join_keys = ["buyer", "occasion", "strip"]
    item_cols = ("item", "buyers", "cutoff", "heavy")

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        aliased_cols = [F.col(name).alias(f"{name}_{suffix}") for name in item_cols]
        return prefix_df.select("buyer", "occasion", salt.alias("strip"), *aliased_cols)

    # The join's output is much larger than its input, so its partitions must not be coalesced by input size.
    left_df = build_join_side("a", F.pmod(F.xxhash64("item"), num_buckets)).repartition(
        num_partitions, *join_keys
    )
    right_df = build_join_side("b", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    size_filter = F.least("buyers_a", "buyers_b") >= F.floor(
        F.greatest("buyers_a", "buyers_b") * float(min_jaccard)
    )
    pairs_df = left_df.join(right_df, join_keys).where(
        (F.col("item_a") < F.col("item_b")) & size_filter
    )
    shared_count = F.count_distinct("buyer") if once_per_buyer else F.count("*")
    a_has_lower_cutoff = F.col("cutoff_a") <= F.col("cutoff_b")
    probe_cols = [
        _choose_column(a_has_lower_cutoff, f"{name}_a", f"{name}_b").alias(name)
        for name in ("item", "heavy")
    ]
    return pairs_df.groupBy(*_PAIR, *probe_cols).agg(shared_count.alias("shared"))


def _count_shared_heavy_buyers(
    candidates_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """For each candidate pair, count the heavy buyers of its ``item`` who also bought the other item."""
    bulk_groups = lines_df.where(F.col("weight") > _STRIP_ITEMS).groupBy(
        "item", "buyer", "weight", "cutoff"
    )
    bulk_purchases_df = stage(
        bulk_groups.agg(F.collect_list("occasion").alias("occasions"))
    )
    probes_df = skew_join(
        candidates_df,
        bulk_purchases_df.where("weight > cutoff"),
        ["item"],
        by=["item_a", "item_b"],
    )
    probes_df = probes_df.withColumn(
        "item", _choose_column(F.col("item") == F.col("item_a"), "item_b", "item_a")
    )
    lookup_df = bulk_purchases_df.select(
        "item", "buyer", F.col("occasions").alias("other_occasions")
    )
    matched_df = skew_join(
        probes_df, lookup_df, ["item", "buyer"], by=["item_a", "item_b"]
    )
    same_occasion_df = matched_df.where(
        F.arrays_overlap("occasions", "other_occasions")
    )
    return same_occasion_df.groupBy(*_PAIR).agg(F.count("*").alias("shared"))

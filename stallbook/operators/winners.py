"""Max, top-N and mode per group. Rows are reduced map-side first, so skewed groups add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest ``order_by`` values for each key, compared column by column with nulls lowest."""
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*order_by)).alias("winner"))
        .select(*key_cols, "winner.*")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark rewrites this pattern into a window group limit that runs both before and after the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.where(F.col(rank_col) <= n)


def most_frequent(
    df: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Return each group's most frequent non-null item as ``output_col``, breaking ties by the smallest item.

    Every group gets a row: the item is null if the group has only null items.
    """
    return most_frequent_from_counts(
        df.groupBy(group_col, item_col).count(),
        group_col,
        item_col,
        "count",
        output_col,
    )


def most_frequent_from_counts(
    counts_df: DataFrame, group_col: str, item_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Compute ``most_frequent`` from pre-aggregated input: one row per group and item, with its ``count_col``."""
    sort_key = F.when(
        F.col(item_col).isNotNull(), F.struct(-F.col(count_col), F.col(item_col))
    )
    return counts_df.groupBy(group_col).agg(F.min(sort_key)[item_col].alias(output_col))


def frequency_profile(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Return each group's most frequent item, with frequency and tie counts.

    Columns: ``top_item`` (the smallest of those tied), ``top_rows``, ``tied_items``, ``items`` and ``rows``.
    A null item has a row count of zero, so it is the top item only if the group has only null items.
    """
    counts_df = df.groupBy(group_col, item_col).agg(F.count(item_col).alias("top_rows"))
    histogram_df = counts_df.groupBy(group_col, "top_rows").agg(
        F.min(item_col).alias("top_item"), F.count("*").alias("tied_items")
    )
    return histogram_df.groupBy(group_col).agg(
        F.max_by("top_item", "top_rows").alias("top_item"),
        F.max("top_rows").alias("top_rows"),
        F.max_by("tied_items", "top_rows").alias("tied_items"),
        F.sum("tied_items").alias("items"),
        F.sum(F.col("top_rows") * F.col("tied_items")).alias("rows"),
    )
